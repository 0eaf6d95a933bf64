"""Find substrings shared by multiple pages using a token-level suffix array."""

import numpy as np

from slotcast.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    get_run_offsets,
)


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens, keeping only those whose prefix occurs more than once.

    Returns the suffix positions and the offsets of the groups with equal prefixes.

    Uses prefix doubling: each iteration sorts by a pair of ranks from the previous one. A suffix with a
    unique prefix can't be part of a longer repeat, so it is pruned, as is any suffix that extends into it.
    """
    positions = np.arange(len(tokens))
    keys = tokens
    prefix_len = 1
    while len(positions):
        order = np.argsort(keys)
        sizes = np.diff(get_run_offsets(keys[order]))
        suffixes = positions[order[np.repeat(sizes > 1, sizes)]]
        sizes = sizes[sizes > 1]
        if prefix_len == depth:
            return suffixes, lengths_to_offsets(sizes)
        step = min(prefix_len, depth - prefix_len)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = np.repeat(np.arange(1, len(sizes) + 1), sizes)
        positions = np.flatnonzero((ranks[:-step] > 0) & (ranks[step:] > 0))
        keys = ranks[positions] << 32 | ranks[positions + step]
        prefix_len = prefix_len + step
    return positions, np.zeros(1, np.int64)


def count_pages_per_ngram(
    tokens: np.ndarray, page_offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each token, count the pages that contain the n-gram starting at that token.

    ``tokens`` holds the concatenated token hashes of all pages, delimited by ``page_offsets``. Longer
    repeats appear as chains of repeated n-grams, and equal n-grams are adjacent in the suffix array.
    """
    page_ids = offsets_to_row_indices(page_offsets)
    suffixes, group_offsets = sort_suffixes(tokens, ngram_size)
    within_page = page_ids[suffixes] == page_ids[suffixes + ngram_size - 1]
    suffixes = suffixes[within_page]
    ngram_ids = offsets_to_row_indices(group_offsets)[within_page]
    page_counts = np.ones(len(tokens), np.int64)
    page_counts[suffixes] = count_distinct_pages(ngram_ids, page_ids[suffixes])[
        ngram_ids
    ]
    return page_counts


def count_distinct_pages(substring_ids: np.ndarray, page_ids: np.ndarray) -> np.ndarray:
    """Count the distinct pages in which each substring id occurs."""
    occurrences = np.sort(substring_ids.astype(np.int64) << 32 | page_ids)
    return np.bincount(occurrences[np.diff(occurrences, prepend=-1) > 0] >> 32)


def max_covering_page_count(page_counts: np.ndarray, ngram_size: int) -> np.ndarray:
    """For each token, return the maximum page count among the n-grams that cover it."""
    max_counts = page_counts.copy()
    for shift in range(1, ngram_size):
        np.maximum(max_counts[shift:], page_counts[:-shift], out=max_counts[shift:])
    return max_counts
