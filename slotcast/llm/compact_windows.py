"""Compact windows: the min-hashes of all passages of a text, as a few intervals (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each node is the minimum token of an interval. All passages
within the interval that contain that token have it as their min-hash, so the node represents all of them.
Only intervals at least as long as a passage matter, and a text of n tokens has about 2 n / width of those.
"""

from collections.abc import Sequence

import numpy as np

from slotcast.llm.words import GOLDEN_GAMMA, mix64

# Ties between equal tokens are broken by a hash of their position, which keeps the tree of a repetitive text shallow.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))


def compact_windows(
    priorities: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of the first passage and the position of the minimum token for each tree node, in text order.

    A passage is ``width`` tokens, compared by the upper 32 bits of their ``priorities``. A node covers the passages
    up to the next node's first passage, or to the end of its text. The trees of all texts are built level by level.
    """
    keys = np.append(
        priorities >> 32 << 32
        | np.arange(len(priorities), dtype=np.uint32) * _HASH_MULTIPLIER,
        np.uint64(0),
    )
    intervals = np.column_stack([offsets[:-1], offsets[1:]])
    window_starts = [offsets[:0]]
    min_positions = [offsets[:0]]
    while len(intervals := intervals[intervals[:, 1] - intervals[:, 0] >= width]):
        starts, ends = intervals.T
        minima = np.minimum.reduceat(keys[: ends[-1] + 1], intervals.ravel())[::2]
        minima = (minima.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(np.int64)
        window_starts.append(np.maximum(starts, minima - width + 1))
        min_positions.append(minima)
        intervals = np.column_stack([starts, minima, minima + 1, ends]).reshape(-1, 2)
    order = np.argsort(all_starts := np.concatenate(window_starts))
    return all_starts[order], np.concatenate(min_positions)[order]


def signature_runs(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seeds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect the windows of one tree per seed into runs of passages that share all their min-hashes.

    Returns the start of each run's first passage, its number of passages, and their signature.
    """
    multipliers = mix64(np.array(seeds, np.uint64) + GOLDEN_GAMMA) | np.uint64(1)
    trees = [
        compact_windows(tokens * multiplier, offsets, width)
        for multiplier in multipliers
    ]
    run_starts = np.unique(
        np.concatenate([window_starts for window_starts, _ in trees])
    )
    signatures = np.zeros(len(run_starts), np.uint64)
    for multiplier, (window_starts, min_positions) in zip(multipliers, trees):
        signatures += mix64(tokens[min_positions] * multiplier)[
            np.searchsorted(window_starts, run_starts, "right") - 1
        ]
    text_ends = offsets[np.searchsorted(offsets, run_starts, "right")] - width + 1
    return (
        run_starts,
        np.minimum(np.append(run_starts, len(tokens))[1:], text_ends) - run_starts,
        signatures,
    )
