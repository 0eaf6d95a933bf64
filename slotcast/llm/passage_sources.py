"""Verify text excerpts against all earlier excerpts in their group, within a single task.

The result equals an all-pairs comparison, but few pairs are compared. No single source can match more than
the union of all sources, so only the shingles matched by that union are candidates. Each candidate is first
checked against the earliest source that contains it. The rest use prefix filtering: a source can miss at most
k shingles of a similar passage, so it must contain one of any k + 1. Unresolved passages are checked against
a growing number of the sources that contain their rarest shingles, until no sources remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from slotcast.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_ranges_by_cost,
    ranges,
    get_run_offsets,
)
from slotcast.llm.words import GOLDEN_GAMMA, shingles, split_words

# Each pass multiplies the number of sources checked per shingle by this factor.
WIDENING_FACTOR = 16
# An excerpt's shingles are processed in sections of this size.
_SECTION_SIZE = 512
_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class PassageConfig:
    """Settings for repeated passage detection.

    A repeated passage has at least ``min_words`` words and shares enough shingles with its source to reach
    the Jaccard ``threshold``. It is detected if all ``band_hashes`` MinHash values match in one of the
    ``bands``, which is guaranteed for exact duplicates. An edit can change the hashes of a near-duplicate
    but not those of its neighbours, so ``margin_bytes`` on both sides of a match are also verified.
    ``tile_bytes`` limits how much text a task compares at a time and does not affect the result.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 2
    band_hashes: int = 2
    margin_bytes: int = 384
    tile_bytes: int = 2**21

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.min_words
            or min(self.bands, self.band_hashes) < 1
        ):
            raise ValueError(
                "a passage needs at least one shingle, one band and one hash"
            )
        if not 0 < self.threshold <= 1 or min(self.margin_bytes, self.tile_bytes) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and margins and tiles must be positive"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        return ceil(round(2 * self.width * self.threshold / (1 + self.threshold), 9))


class ShingledBatch:
    """The shingle hashes of a batch of texts, with the byte range of each shingle in its text."""

    def __init__(self, texts: pa.Array, config: PassageConfig):
        words, self.passages = split_words(texts), config
        self.hashes, self.bounds = shingles(
            words.hashes, words.bounds, config.shingle_words
        )
        self.rows = offsets_to_row_indices(self.bounds)
        first_words = ranges(words.bounds[:-1], np.diff(self.bounds))
        self.starts = words.starts[first_words] - words.origins[self.rows]
        self.ends = (
            words.ends[first_words + config.shingle_words - 1]
            - words.origins[self.rows]
        )

    def within(self, groups: np.ndarray) -> np.ndarray:
        """Return group-scoped keys, which match only for the same shingle in rows of the same group."""
        return hash_with_group(self.hashes, groups[self.rows])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of consecutive shingles selected by ``mask``."""
        positions = np.flatnonzero(mask)
        is_boundary = (
            np.diff(positions + self.rows[positions], prepend=-2, append=-2) != 1
        )
        return positions[is_boundary[:-1]], positions[is_boundary[1:]]

    def explicable(self, source_counts: np.ndarray) -> np.ndarray:
        """Flag the shingles that would be removed if one source contained every shingle with a nonzero count."""
        return _build_coverage_mask(
            len(source_counts),
            *find_similar_spans(source_counts > 0, self.bounds, self.passages)
        )

    def rarest(
        self, is_unresolved: np.ndarray, source_counts: np.ndarray
    ) -> np.ndarray:
        """Return the prefix-filter shingles: any source matching an unresolved passage contains at least one."""
        width = self.passages.width
        unresolved_cumsum = lengths_to_offsets(is_unresolved)
        is_selected = np.zeros(len(source_counts), bool)
        starts = _find_similar_passages(
            lengths_to_offsets(source_counts > 0), self.bounds, self.passages
        )
        starts = starts[unresolved_cumsum[starts + width] > unresolved_cumsum[starts]]
        for chunk_starts in np.array_split(
            starts[:, None], 1 + len(starts) * width // _CELLS_PER_BATCH
        ):
            order = np.argsort(
                source_counts[chunk_starts + np.arange(width)], kind="stable"
            )
            is_selected[
                chunk_starts + order[:, : width - self.passages.least_shared + 1]
            ] = True
        return np.flatnonzero(is_selected & (source_counts > 0))

    def sections(self, positions: np.ndarray) -> np.ndarray:
        """Return the start index of the section containing each position."""
        return (
            positions - (positions - self.bounds[self.rows[positions]]) % _SECTION_SIZE
        )

    def around(
        self, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each shingle range with the context needed to verify its passages and any chained to them."""
        padding = 3 * self.passages.width - self.passages.least_shared
        rows = self.rows[firsts]
        return np.maximum(firsts - padding, self.bounds[rows]), np.minimum(
            lasts + padding + 1, self.bounds[rows + 1]
        )


def hash_with_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) + groups.view(np.uint64) * GOLDEN_GAMMA).view(
        np.int64
    )


def flag_repeated_shingles(
    shingled: ShingledBatch,
    groups: np.ndarray,
    doc_ids: np.ndarray,
    is_source: np.ndarray,
    query_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Flag the shingles in ``query_mask`` whose passage occurs in a same-group source row of an earlier document.

    The rows of ``shingled`` must be sorted by ``groups`` and then by ``doc_ids``.
    """
    terms = (
        pa.array(shingled.within(groups))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
        << 32
    )
    postings = np.sort((terms | shingled.rows)[is_source[shingled.rows]])
    postings = postings[np.diff(postings, prepend=-1) > 0]
    doc_offsets = get_run_offsets(hash_with_group(doc_ids, groups))
    posting_starts = np.searchsorted(
        postings, np.arange(terms.max(initial=0) + 1, step=2**32)
    )[terms >> 32]
    source_counts = (
        np.searchsorted(
            postings,
            terms | doc_offsets[offsets_to_row_indices(doc_offsets)][shingled.rows],
        )
        - posting_starts
    )

    is_candidate = shingled.explicable(source_counts) & query_mask
    is_repeated = np.zeros(len(terms), bool)
    positions = np.flatnonzero(is_candidate)
    num_checked = 0
    while len(positions):
        limit = max(1, num_checked * WIDENING_FACTOR)
        unchecked_ranges = (
            posting_starts[positions] + num_checked,
            np.minimum(source_counts[positions], limit) - num_checked,
        )
        for starts, ends, source_rows in _pairs(
            shingled, positions, *unchecked_ranges, postings
        ):
            indices = ranges(starts, ends - starts)
            offsets = lengths_to_offsets(ends - starts)
            lookup_keys = terms[indices] | source_rows[offsets_to_row_indices(offsets)]
            is_shared = (
                postings[
                    np.minimum(
                        np.searchsorted(postings, lookup_keys), len(postings) - 1
                    )
                ]
                == lookup_keys
            )
            is_repeated[
                indices[
                    _build_coverage_mask(
                        len(indices),
                        *find_similar_spans(is_shared, offsets, shingled.passages)
                    )
                ]
            ] = True
        positions = shingled.rarest(is_candidate & ~is_repeated, source_counts)
        num_checked = limit
        positions = positions[source_counts[positions] > num_checked]
    return is_repeated & is_candidate


def find_similar_spans(
    is_shared: np.ndarray, offsets: np.ndarray, config: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last shingle of each chain of overlapping similar passages.

    Chains are trimmed to start and end on a shared shingle, and dropped if shorter than a minimum-length passage.
    """
    width = config.width
    shared_cumsum = lengths_to_offsets(is_shared)
    shared_positions = np.flatnonzero(is_shared)
    passage_starts = _find_similar_passages(shared_cumsum, offsets, config)
    firsts = shared_positions[shared_cumsum[passage_starts]]
    lasts = shared_positions[shared_cumsum[passage_starts + width] - 1]
    is_boundary = np.append(firsts, len(is_shared)) > np.append(-1, lasts)
    firsts = firsts[is_boundary[:-1]]
    lasts = lasts[is_boundary[1:]]
    is_long_enough = lasts - firsts + 1 >= width
    return firsts[is_long_enough], lasts[is_long_enough]


def _find_similar_passages(
    shared_cumsum: np.ndarray, offsets: np.ndarray, config: PassageConfig
) -> np.ndarray:
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - config.width + 1, 0))
    return starts[
        shared_cumsum[starts + config.width] - shared_cumsum[starts]
        >= config.least_shared
    ]


def _build_coverage_mask(
    length: int, firsts: np.ndarray, lasts: np.ndarray
) -> np.ndarray:
    mask = np.zeros(length, bool)
    mask[ranges(firsts, lasts - firsts + 1)] = True
    return mask


def _pairs(
    shingled: ShingledBatch,
    positions: np.ndarray,
    posting_starts: np.ndarray,
    counts: np.ndarray,
    postings: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of ``(starts, ends, source_rows)`` to compare, one entry per (section, source) pair."""
    for chunk_start, chunk_end in split_ranges_by_cost(counts, _CELLS_PER_BATCH):
        pair_positions = np.repeat(
            positions[chunk_start:chunk_end], counts[chunk_start:chunk_end]
        )
        pair_keys = (
            shingled.sections(pair_positions) << 32
            | postings[
                ranges(
                    posting_starts[chunk_start:chunk_end], counts[chunk_start:chunk_end]
                )
            ]
            % 2**32
        )
        order = np.argsort(pair_keys, kind="stable")
        run_offsets = get_run_offsets(pair_keys[order])
        starts, ends = shingled.around(
            pair_positions[order[run_offsets[:-1]]],
            pair_positions[order[run_offsets[1:] - 1]],
        )
        source_rows = pair_keys[order[run_offsets[:-1]]] % 2**32
        for batch_slice in (
            slice(*batch_range)
            for batch_range in split_ranges_by_cost(ends - starts, _CELLS_PER_BATCH)
        ):
            yield starts[batch_slice], ends[batch_slice], source_rows[batch_slice]
