"""Apply byte-pair encoding (BPE) merges: repeatedly replace the leftmost lowest-rank pair with a single symbol."""

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from slotcast.llm.batches import lengths_to_offsets, ranges

# Vectorized merging is quadratic in word length, so longer words use a heap instead.
_SHORT_WORD_LENGTH = 48
_TOMBSTONE = -1


class MergeTable:
    """BPE merge rules. The rule of rank ``i`` replaces ``pairs[i]``, packed as ``left << 32 | right``, with ``results[i]``."""

    def __init__(self, pairs: np.ndarray, results: np.ndarray):
        self._pairs = pd.Index(pairs)
        self._results = results

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting symbols and word offsets. Words must be non-empty."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        is_short = lengths <= _SHORT_WORD_LENGTH
        self._merge_side_by_side(symbols, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[word_slice] = self._merge_by_heap(symbols[word_slice].tolist())
        keep_mask = symbols != _TOMBSTONE
        return (
            symbols[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge words in place. Each vectorized pass applies the next merge to every word that still has one."""
        sentinel_rank = len(self._pairs)
        positions = ranges(starts, lengths)
        while len(positions):
            active_symbols = symbols[positions]
            offsets = lengths_to_offsets(lengths)
            ranks = self._pairs.get_indexer(
                active_symbols << 32 | np.roll(active_symbols, -1)
            )
            ranks[offsets[1:] - 1] = sentinel_rank
            ranks[ranks < 0] = sentinel_rank
            min_keys = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = min_keys >> 32 < sentinel_rank
            left = min_keys[has_merge] & 0xFFFFFFFF
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self._results[ranks[left]],
                _TOMBSTONE,
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, 2**32): rank for rank, pair in enumerate(self._pairs.tolist())
        }

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        symbols = [_TOMBSTONE, *word, _TOMBSTONE]
        ranks = self._ranks
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if ranks.get((symbols[pos], symbols[right])) != rank:
                continue
            symbols[pos], symbols[right] = int(self._results[rank]), _TOMBSTONE
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[right]] = pos
            for left in (prev_pos[pos], pos):
                if (pair := (symbols[left], symbols[next_pos[left]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return symbols[1:-1]
