import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from slotcast.llm.queries import secret_spans
from slotcast.llm.secret_scan import RULES, find_secrets, redact_secrets
from slotcast.llm.trigrams import (
    TrigramIndexer,
    find_candidate_rows,
    build_trigram_query,
)
from tests.llm.corpora import by_id, documents, write_edge_case_documents
from tests.support import values

# All keys, tokens and passwords in this file are fake test data.
EDGE_CASE_TEXTS = [
    "😀é PassWord = 'abcdefghijkl' and API_KEY:abcdefghijk",
    "token=password: abcdefghijklmnop",
    "to\u212aen=abcdefghijklmnop paſſword=abcdefghijklmnop",
    "AKIA" + "0" * 14 + " AKIA" + "A" * 13 + " akia" + "Z" * 20 + " AKIA" + "1" * 16,
    f"{'a' * 15} {'b' * 16} secret={'c' * 40}",
    "filler " * 100_000 + 'apikey": "0123456789abcdef',
]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\nMADEUP==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_live_" + "X" * 24,
    "jwt": ".".join(["eyJ" + "X" * 10] * 3),
    "bearer": "Authorization: Bearer " + "X" * 20,
    "url_login": "://someone:madeup@",
}


def reference_secret_scan(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def find_index_candidates(pattern: str, texts: list[str]) -> set[int]:
    query = build_trigram_query(pattern)
    return set(
        find_candidate_rows(
            query, TrigramIndexer([query]).postings(pa.array(texts)), len(texts)
        )
    )


def test_indexed_scan_matches_full_scan(spark, tmp_path):
    texts = write_edge_case_documents(tmp_path, *EDGE_CASE_TEXTS)
    results = by_id(secret_spans(spark, str(tmp_path)))
    assert results.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = reference_secret_scan(text or "")
        spans = ",".join(":".join(map(str, finding)) for finding in expected)
        counts = [
            sum(finding[0] == kind for finding in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert list(results[doc_id].values()) == [
            doc_id,
            *counts,
            sha256(spans.encode()).hexdigest(),
            spans,
        ]


def test_detects_full_span_of_each_known_secret_format(spark):
    results = by_id(
        find_secrets(
            documents(spark, [f"é {secret} here" for secret in SAMPLE_SECRETS.values()])
        )
    )
    for doc_id, (kind, secret) in enumerate(SAMPLE_SECRETS.items()):
        assert results[doc_id]["findings"] == [
            {"kind": kind, "start": 2, "end": 2 + len(secret)}
        ]


def test_redaction_replaces_only_secrets(spark):
    text_with_secrets = f"é token={'a' * 20} and {'0' * 16}."
    long_text = "word " * 300_000
    docs = documents(
        spark,
        [
            text_with_secrets,
            text_with_secrets,
            long_text,
            long_text + text_with_secrets,
            "",
            None,
        ],
        ids=[1, 1, 2, 3, None, 5],
    )
    redacted_df = redact_secrets(docs.coalesce(1))
    redacted_text = "é [REDACTED] and [REDACTED]."
    assert redacted_df.columns == docs.columns
    expected = [
        (None, ""),
        (1, redacted_text),
        (1, redacted_text),
        (2, long_text),
        (3, long_text + redacted_text),
        (5, None),
    ]
    assert values(redacted_df.select("doc_id", "text")) == expected
    assert find_secrets(redacted_df).where("size(findings) > 0").count() == 0
    assert find_secrets(redact_secrets(documents(spark, []))).count() == 0


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if not build_trigram_query(rule.pattern)] == [
        "hex"
    ]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("api_?key", {0, 1}),
        (r"abc\d+xyz", {2}),
        ("(abc|key)+", {0, 1, 2, 3, 4}),
        ("a.c", set(range(7))),
    ],
)
def test_posting_lists_prune_candidates(pattern, expected):
    assert (
        find_index_candidates(
            pattern, ["APIKEY", "api_key", "xyz abc", "abc", "api key", "ab", "c"]
        )
        == expected
    )


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(0)

    def generate_regex(depth: int) -> str:
        if not depth:
            return rng.choice(
                [
                    "a",
                    "b",
                    "c",
                    "ab",
                    "abc",
                    "cab",
                    "B",
                    "[ab]",
                    "[^a]",
                    ".",
                    "é",
                    r"\b",
                    "(?=a)",
                ]
            )
        left = generate_regex(depth - 1)
        right = generate_regex(depth - 1)
        quantifier = rng.choice(["?", "*", "+", "{2}", "{4}", "{1,2}", "{0}"])
        patterns = [
            left + right,
            left + right,
            f"(?:{left}|{right})",
            f"({left}){quantifier}{right}",
            f"(?i:{left})",
        ]
        return rng.choice(patterns)

    texts = ["".join(rng.choices("aaabbccBé", k=rng.randrange(14))) for _ in range(400)]
    n_selective_queries = 0
    for pattern in (generate_regex(3) for _ in range(400)):
        candidates = find_index_candidates(pattern, texts)
        assert candidates >= {
            i for i, text in enumerate(texts) if re.search(pattern, text, re.A)
        }, pattern
        n_selective_queries += len(candidates) < len(texts)
    assert n_selective_queries > 50


def test_fully_redacts_private_key_regardless_of_line_separator(spark):
    # The key is fake test data.
    header = "-----BEGIN RSA PRIVATE KEY-----"
    footer = "-----END RSA PRIVATE KEY-----"
    lines = [
        header,
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: AES-128-CBC,00FF",
        "",
        "TWFkZSB1cA+/",
        "bm90IHJlYWw=",
        footer,
    ]
    keys = [
        separator.join(key_lines)
        for separator in ("\n", "\r\n", "\\n")
        for key_lines in (lines, lines[:-1])
    ]
    docs = documents(
        spark, (f'key = "{key}" and more' for key in [*keys, " ".join(lines)])
    )
    assert values(redact_secrets(docs).select("text").distinct()) == [
        'key = "[REDACTED]" and more'
    ]
