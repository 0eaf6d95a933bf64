"""Build boolean trigram queries from regular expressions and evaluate them on an inverted index (Cox, 2012).

A query is an AND of clauses, a clause is an OR of terms, and a term is an AND of trigrams. Any text
that matches the regex satisfies its query, so there are no false negatives. The empty query matches
every text. Trigrams are lowercased ASCII.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slotcast.llm.batches import get_bytes_and_offsets
from slotcast.llm.words import lowercase_ascii

Term = frozenset[str]
Query = frozenset[frozenset[Term]]

# Larger sets of alternatives add little selectivity, so they are not expanded.
_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
_EMPTY_STRING_SET = frozenset({""})


class _RegexInfo(NamedTuple):
    """Constraints on the matches of a subexpression.

    Every match satisfies ``query``, has a prefix in ``heads`` and has a suffix in ``tails``. If ``exact``
    is true, ``heads`` and ``tails`` both hold the full set of strings that the subexpression can match.
    """

    heads: frozenset[str] = _EMPTY_STRING_SET
    tails: frozenset[str] = _EMPTY_STRING_SET
    query: Query = frozenset()
    exact: bool = False

    def full_query(self) -> Query:
        return self.query | _any_of_query(self.heads) | _any_of_query(self.tails)


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for ``pattern``, assuming it is compiled with ``re.ASCII``."""
    return _analyze_sequence(_parser.parse(pattern, re.ASCII)).full_query()


class TrigramIndexer:
    """Builds an inverted index over a shard of texts, limited to the trigrams used by ``queries``."""

    def __init__(self, queries: Iterable[Query]):
        self._trigrams = sorted(
            {
                gram
                for query in queries
                for clause in query
                for term in clause
                for gram in term
            }
        )
        self._numbers = np.zeros(2**24, np.min_scalar_type(len(self._trigrams)))
        for trigram_id, trigram in enumerate(self._trigrams, 1):
            self._numbers[int.from_bytes(trigram.encode(), "little")] = trigram_id

    def postings(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each trigram's posting list: the sorted indices of the rows that contain it."""
        data, offsets = get_bytes_and_offsets(texts)
        padded = np.append(lowercase_ascii(data), np.zeros(3, np.uint8))
        trigram_ids = self._numbers.take(
            np.ndarray(len(data), "<u4", padded, strides=(1,)) & 0xFFFFFF
        )
        positions = np.flatnonzero(trigram_ids != 0)
        rows = np.searchsorted(offsets, positions, "right") - 1
        entries = np.unique(
            (trigram_ids[positions].astype(np.int64) << 32 | rows)[
                positions + 3 <= offsets[rows + 1]
            ]
        )
        split_points = np.searchsorted(
            entries, np.arange(2, len(self._trigrams) + 1) << 32
        )
        return dict(zip(self._trigrams, np.split(entries & 0xFFFFFFFF, split_points)))


def find_candidate_rows(
    query: Query, postings: dict[str, np.ndarray], n_rows: int
) -> np.ndarray:
    """Return the indices of the rows that satisfy ``query`` in a shard of ``n_rows`` rows."""
    rows = np.arange(n_rows)
    for clause in query:
        rows = reduce(
            np.union1d,
            (
                reduce(_intersect, (postings[gram] for gram in term), rows)
                for term in clause
            ),
        )
    return rows


def _intersect(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.intersect1d(left, right, assume_unique=True) if len(left) else left


def _any_of_query(strings: Iterable[str]) -> Query:
    terms = frozenset(
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    )
    return frozenset({terms}) if all(terms) else frozenset()


def _exact_info(strings: Iterable[str]) -> _RegexInfo:
    string_set = frozenset(strings)
    return _RegexInfo(string_set, string_set, exact=True)


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    return reduce(
        _concat_info,
        (_analyze_node(str(opcode), args) for opcode, args in nodes),
        _exact_info({""}),
    )


def _analyze_node(opcode: str, args) -> _RegexInfo:
    match opcode:
        case "LITERAL":
            return _analyze_node("IN", [(opcode, args)])
        case "IN":
            return _analyze_char_class(
                [(str(member_opcode), value) for member_opcode, value in args]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return _exact_info({""})
        case "SUBPATTERN" if not args[1] & re.UNICODE:
            return _analyze_sequence(args[3])
        case "ATOMIC_GROUP":
            return _analyze_sequence(args)
        case "BRANCH":
            return _alternate_info([_analyze_sequence(branch) for branch in args[1]])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count = args[0]
            max_count = args[1]
            body = _analyze_sequence(args[2])
            if (min_count, max_count) == (0, 1):
                return _alternate_info([body, _exact_info({""})])
            copies = [body] * min(min_count, 3)
            return reduce(
                _concat_info,
                copies if max_count == len(copies) else [*copies, _RegexInfo()],
                _exact_info({""}),
            )
    return _RegexInfo()


def _analyze_char_class(members: list[tuple]) -> _RegexInfo:
    if any(opcode not in ("LITERAL", "RANGE") for opcode, _ in members):
        return _RegexInfo()
    char_ranges = [
        (value, value) if opcode == "LITERAL" else value for opcode, value in members
    ]
    if any(last > 127 for _, last in char_ranges):
        return _RegexInfo()
    characters = {
        chr(code).lower()
        for first, last in char_ranges
        for code in range(first, last + 1)
    }
    return (
        _exact_info(characters)
        if len(characters) <= _MAX_CHAR_CLASS_SIZE
        else _RegexInfo()
    )


def _concat_info(left: _RegexInfo, right: _RegexInfo) -> _RegexInfo:
    query = left.query | right.query
    if len(left.tails) * len(right.heads) > _MAX_STRINGS:
        return _RegexInfo(
            left.heads,
            right.tails,
            query | _any_of_query(left.tails) | _any_of_query(right.heads),
        )
    cross_product = frozenset(
        suffix + prefix for suffix in left.tails for prefix in right.heads
    )
    if not left.exact and not right.exact:
        query |= _any_of_query(cross_product)
    prefixes = cross_product if left.exact else left.heads
    suffixes = cross_product if right.exact else right.tails
    return _RegexInfo(prefixes, suffixes, query, left.exact and right.exact)


def _alternate_info(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.exact for branch in branches):
        return _exact_info(string for branch in branches for string in branch.heads)
    queries = [branch.full_query() for branch in branches]
    if not all(queries):
        return _RegexInfo()
    # A branch implies all of its clauses, so it is safe to represent it by the most selective one.
    most_selective = (
        max(query, key=lambda clause: min(map(len, clause))) for query in queries
    )
    return _RegexInfo(query=frozenset({frozenset().union(*most_selective)}))
