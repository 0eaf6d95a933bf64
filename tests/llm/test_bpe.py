import json
import os
import random
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from slotcast.llm.bpe import DEFAULT_TOKENIZER, compile_lexicon
from slotcast.llm.codec import Codec
from slotcast.llm.queries import token_digests
from slotcast.llm.transducer import compile_transducer
from tests.llm.corpora import (
    by_id,
    documents,
    generate_random_text,
    write_edge_case_documents,
)
from tests.support import make_df, values

EDGE_CASE_TEXTS = [
    "it's they'LL 'sam rock'n'roll 12345 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338",
    generate_random_text(0, 3_000).replace(" ", ""),
    "a" * 47 + " " + "a" * 48 + " " + "a" * 49 + " " + "!" * 301,
]


def get_tokenizer_path(filename: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path()))


def library_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, tmp_path):
    texts = write_edge_case_documents(
        tmp_path,
        *EDGE_CASE_TEXTS,
        generate_random_text("long", 20_000) + " the end" * 150_000,
    )
    actual = by_id(token_digests(spark, str(tmp_path)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_ids = library_ids(text)
        decoded = library().decode(token_ids, skip_special_tokens=False)
        digests = [
            sha256(content).hexdigest()
            for content in (pack_token_ids(token_ids), decoded.encode())
        ]
        assert list(actual[doc_id].values()) == [doc_id, len(token_ids), *digests]


def test_lexicon_does_not_change_token_ids(tmp_path):
    rng = random.Random(0)
    alphabet = [
        *"the and ing's 1. \n",
        *(chr(rng.randrange(limit)) for limit in (0x250, 0xD800) for _ in range(40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        " ",
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
    ]
    base_codec = Codec.from_definition(json.loads(get_tokenizer_path().read_text()))
    lexicon_words = pa.array(
        sorted({word for text in texts[::2] for word in text.split() if len(word) < 30})
    )
    (tmp_path / "lexicon").write_bytes(
        base_codec.with_lexicon(lexicon_words).to_bytes()
    )
    mmap_codec = Codec.map_file(str(tmp_path / "lexicon"))
    assert (
        mmap_codec.transducer.look_up(lexicon_words)[0].all()
        and not mmap_codec.transducer.arc_keys.flags.owndata
    )
    for codec in (base_codec, mmap_codec):
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(library_ids, texts)
        )


def test_transducer_shares_suffixes_and_matches_only_lexicon_words():
    lexicon = {
        b"walking": (1, 9),
        b"talking": (2, 9),
        b"walked": (1, 8),
        b"talked": (2, 8),
    }
    transducer = compile_transducer(lexicon)
    # Arcs for the two initial letters, 'alk', 'ing', 'ed' and one end-of-word marker.
    assert len(transducer.arc_keys) == 2 + 3 + 3 + 2 + 1
    is_known, token_ids = transducer.look_up(
        pa.array(["talked", "walk", "walking", "walkings", "", "\x00"])
    )
    assert is_known.tolist() == [True, False, True, False, False, False]
    assert token_ids.to_pylist() == [[2, 8], [], [1, 9], [], [], []]


def test_edge_case_rows_are_encoded_and_decoded_independently(large_spark):
    lexicon = compile_lexicon(documents(large_spark, []))
    encoded_df = lexicon.encode(
        documents(large_spark, ["Hello", "Hello", None], ids=[1, 1, None])
    )
    assert values(lexicon.decode(encoded_df)) == [
        (None, ""),
        (1, "hello</w>"),
        (1, "hello</w>"),
    ]
    malformed_df = make_df(
        large_spark,
        doc_id=[1, 2],
        token_ids=[None, pack_token_ids([0, 2**32 - 1, 1]) + b"\x01"],
    )
    assert values(lexicon.decode(malformed_df)) == [(1, ""), (2, '! "')]
    assert lexicon.round_trip(documents(large_spark, [])).count() == 0


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        Codec.from_definition(
            json.loads(get_tokenizer_path("byte_bpe_50k.json").read_text())
        )
