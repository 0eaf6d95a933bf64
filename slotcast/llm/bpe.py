"""Encode text to BPE token ids and decode it back.

The most frequent words in a corpus are compiled, with their ids, into a minimal transducer that each
executor memory-maps. All other words go through exact BPE merging, so the lexicon only affects speed.

``token_ids`` packs little-endian uint32 values into one binary value, the format training data loaders
expect. Null ``text`` and ``token_ids`` are treated as empty. Each input row produces one output row, even
with a duplicate or null ``doc_id``. Other columns are ignored, and empty input produces empty output.
Texts are never split across tasks, so task memory grows with the longest text.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    Batches,
    to_list_array,
    get_bytes_and_offsets,
    rebatch_by_bytes,
)
from slotcast.llm.codec import Codec
from slotcast.llm.corpus import (
    select_id_and_text,
    limit_arrow_batch_size,
    get_most_frequent,
    materialize_and_free_shuffle,
    sanitize_text,
)
from slotcast.sources.files import Location
from slotcast.sources.workspace import create_scratch_dir

DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEXICON_WORDS = 2**17
_MAX_WORD_LENGTH = 64
# Each distinct word is looked up or merged once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 2**23
_TOKEN_ID_BYTES = 4


@dataclass(frozen=True)
class Lexicon:
    """A compiled tokenizer, distributed to executors as the Spark file ``file_name``."""

    file_name: str

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
        return self._apply(
            select_id_and_text(docs), "n_tokens long, token_ids binary", _encode
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` and return ``doc_id`` and ``decoded``. A truncated trailing id is ignored."""
        complete_ids = F.expr(
            f"coalesce(substring(token_ids, 1, length(token_ids) DIV {_TOKEN_ID_BYTES} * {_TOKEN_ID_BYTES}), X'')"
        )
        ids_df = encoded_df.select(
            F.col("doc_id").cast("long"), complete_ids.alias("token_ids")
        )
        return self._apply(ids_df, "decoded string", _decode)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning the columns of :meth:`encode` plus ``decoded``."""
        return self._apply(
            select_id_and_text(docs),
            "n_tokens long, token_ids binary, decoded string",
            _encode_and_decode,
        )

    def _apply(
        self, df: DataFrame, schema: str, step: Callable[[Codec, pa.Array], dict]
    ) -> DataFrame:
        return df.mapInArrow(
            partial(_apply_codec, self.file_name, step, df.columns[1]),
            f"doc_id long, {schema}",
        )


def compile_lexicon(
    docs: DataFrame, tokenizer_path: str | None = None, max_words: int = LEXICON_WORDS
) -> Lexicon:
    """Compile a tokenizer file into a lexicon of up to ``max_words`` of the most frequent words in ``docs``.

    ``tokenizer_path`` can be any location Spark can read. It defaults to ``word_bpe_49k.json`` in the
    local directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = (
        tokenizer_path
        or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).absolute().as_uri()
    )
    codec = Codec.from_definition(Location(spark, tokenizer_path).read_json())
    counts_df = (
        limit_arrow_batch_size(docs)
        .select(sanitize_text())
        .mapInArrow(_count_words, "word string, count long")
    )
    top_words_df = get_most_frequent(
        materialize_and_free_shuffle(
            counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        ),
        max_words,
    )
    scratch_dir = create_scratch_dir(spark)
    lexicon_file = scratch_dir / f"lexicon-{scratch_dir.name}.arrow"
    lexicon_file.write_bytes(
        codec.with_lexicon(top_words_df.toArrow()["word"].combine_chunks()).to_bytes()
    )
    spark.sparkContext.addFile(lexicon_file.url)
    return Lexicon(lexicon_file.name)


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", size=_CHUNK_BYTES):
        words, counts = pc.value_counts(
            pc.ascii_split_whitespace(batch["text"]).flatten()
        ).flatten()
        length_mask = pc.less_equal(pc.binary_length(words), _MAX_WORD_LENGTH)
        yield pa.record_batch({"word": words, "count": counts}).filter(length_mask)


def _apply_codec(
    file_name: str,
    step: Callable[[Codec, pa.Array], dict],
    column: str,
    batches: Batches,
) -> Batches:
    codec = Codec.map_file(SparkFiles.get(file_name))
    for batch in rebatch_by_bytes(batches, column, size=_CHUNK_BYTES):
        yield pa.record_batch({"doc_id": batch["doc_id"]} | step(codec, batch[column]))


def _encode(codec: Codec, texts: pa.Array) -> dict[str, pa.Array]:
    ids = codec.encode(texts)
    offsets = ids.offsets.to_numpy().astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets * _TOKEN_ID_BYTES),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers).cast(
        pa.binary()
    )
    return {"n_tokens": pa.array(np.diff(offsets)), "token_ids": packed}


def _decode(codec: Codec, packed: pa.Array) -> dict[str, pa.Array]:
    data, offsets = get_bytes_and_offsets(packed)
    return {
        "decoded": codec.decode(
            to_list_array(data.view("<u4"), offsets // _TOKEN_ID_BYTES)
        )
    }


def _encode_and_decode(codec: Codec, texts: pa.Array) -> dict[str, pa.Array]:
    encoded = _encode(codec, texts)
    return encoded | _decode(codec, encoded["token_ids"])
