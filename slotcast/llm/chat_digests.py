"""Checksums of the conversations in formatted trees, used to verify that formatting is lossless."""

from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.llm.batches import Batches, iter_rows
from slotcast.llm.chat_template import ChatTokenizer
from slotcast.llm.chat_trees import read_conversations

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "turns_text", "loss_sha256": "loss_text"}


def digest_conversations(trees: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """Return each conversation's sizes and two SHA-256 digests: all roles and texts, and the text in the loss mask.

    The parts of a long conversation are decoded in parallel. SHA-256 is sequential, so their texts are then
    streamed through a single task, which keeps only a few in memory at a time.
    """

    def decode_where(condition: str) -> DataFrame:
        return read_conversations(trees.where(condition), tokenizer).selectExpr(
            "conv_id",
            "offset",
            "bigint(size(turns)) AS n_turns",
            "bigint(length(loss_text)) AS loss_chars",
            "bigint(length(formatted)) AS formatted_chars",
            r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '') AS turns_text",
            "loss_text",
        )

    digest_exprs = (
        f"sha2({source_col}, 256) AS {name}"
        for name, source_col in _DIGEST_SOURCE_COLUMNS.items()
    )
    unsplit_df = decode_where("parts = 1").selectExpr(
        "conv_id", *_COUNT_COLUMNS, *digest_exprs
    )
    parts_df = (
        decode_where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "offset")
    )
    digests_df = unsplit_df.union(parts_df.mapInArrow(_digest_parts, unsplit_df.schema))
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _digest_parts(batches: Batches) -> Batches:
    for conv_id, parts in groupby(
        iter_rows(batches), lambda part: part["conv_id"].as_py()
    ):
        counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in parts:
            for name in _COUNT_COLUMNS:
                counts[name] += part[name].as_py()
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
                hashers[name].update(part[source_col].as_buffer())
        hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id} | counts | hex_digests])
