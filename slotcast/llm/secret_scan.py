"""Find and redact secrets with regular expressions, using a trigram index as a prefilter.

Each shard of texts is indexed within its partition, so no shuffle is needed. A rule runs only on the
texts that satisfy its trigram query. A rule with no required trigrams runs on every text.

Null text is treated as empty and has no findings. Every row is scanned independently and in full,
including duplicates and rows with a null id. Empty input produces empty output.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import Batches, rebatch_by_bytes
from slotcast.llm.corpus import (
    select_id_and_text,
    limit_arrow_batch_size,
    sanitize_text,
)
from slotcast.llm.spans import merge_spans
from slotcast.llm.trigrams import (
    TrigramIndexer,
    find_candidate_rows,
    build_trigram_query,
)

PLACEHOLDER = "[REDACTED]"
_FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class SecretRule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are discarded. Character classes
    such as ``\\w`` and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        # Match through the END line. For a truncated key, match its headers and Base64 lines, even if JSON-escaped.
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----"
        r"""|(?:(?:\s|\\[rn])++(?:[A-Za-z-]++: [\w,-]++|[A-Za-z0-9+/=]++)(?=[\r\n\\"]|$))*)""",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *+bearer ++[\w.~+/=-]{16,}"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``findings``, an array with the ``kind``, ``start`` and ``end`` of each match.

    Findings are sorted by start offset, then by rule order. Offsets are in code points and ``end`` is
    exclusive. Matches from different rules may overlap. Other input columns are ignored.
    """
    schema = "doc_id long, findings array<struct<kind: string, start: long, end: long>>"
    return select_id_and_text(docs).mapInArrow(
        partial(_scan_batches, _Scanner(rules)), schema
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``. Other columns and null texts are unchanged."""
    scanner = _Scanner(rules)

    @F.arrow_udf("string")
    def redact(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shard, findings in scanner.scan(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            rows = zip(shard["text"].to_pylist(), findings)
            yield pa.array(
                [
                    _redact_text(text, row_findings, placeholder)
                    for text, row_findings in rows
                ],
                pa.string(),
            )

    return limit_arrow_batch_size(docs).withColumn(
        "text", F.when(F.col("text").isNotNull(), redact(sanitize_text()))
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [
            (
                rule,
                re.compile(rule.pattern, re.ASCII),
                build_trigram_query(rule.pattern),
            )
            for rule in rules
        ]

    def scan(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, list[list[tuple[str, int, int]]]]]:
        """Rebatch the input into shards and yield each shard with its per-row findings."""
        indexer = TrigramIndexer(query for _, _, query in self._rules)
        for shard in rebatch_by_bytes(batches, "text"):
            postings, texts = indexer.postings(shard["text"]), shard["text"].to_pylist()
            findings = [[] for _ in texts]
            for rule, pattern, query in self._rules:
                for row in find_candidate_rows(query, postings, len(texts)).tolist():
                    for match in pattern.finditer(texts[row]):
                        if len(match[rule.group] or "") >= rule.min_length:
                            findings[row].append((rule.kind, *match.span()))
            yield shard, [
                sorted(row_findings, key=lambda finding: finding[1])
                for row_findings in findings
            ]


def _scan_batches(scanner: _Scanner, batches: Batches) -> Batches:
    for shard, findings in scanner.scan(batches):
        yield pa.record_batch(
            {"doc_id": shard["doc_id"], "findings": pa.array(findings, _FINDINGS_TYPE)}
        )


def _redact_text(
    text: str, findings: list[tuple[str, int, int]], placeholder: str
) -> str:
    offsets = [
        0,
        *(
            pos
            for span in merge_spans(finding[1:] for finding in findings)
            for pos in span
        ),
        len(text),
    ]
    return placeholder.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
