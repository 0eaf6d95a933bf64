"""Nearest-centroid assignment for integer vectors, using norm-of-sum (ns) bounds (Newling and Fleuret, 2016).

Each vector stores an upper bound on the distance to its assigned centroid, a lower bound on the distance to
the other centroids of each group, and the round in which each bound was computed. A bound is loosened by the
*norm of the sum* of a centroid's moves since that round, i.e. its net displacement. An oscillating centroid
therefore leaves the bounds tight, whereas the sum of its per-round drifts would grow without limit.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Relative slack so that rounding, including the cast to float32, never makes a bound too tight.
_BOUND_TOLERANCE = 2.0**-20
_UNKNOWN_DISTANCE = np.iinfo(np.int64).max


class Round(NamedTuple):
    """The current centroids and their displacements from their positions in every round so far."""

    centroids: np.ndarray
    displacements: np.ndarray

    @classmethod
    def after(cls, history: list[np.ndarray]) -> "Round":
        displacements = (
            np.linalg.norm((history[-1] - previous).astype(np.float64), axis=1)
            for previous in history
        )
        return cls(history[-1], np.stack(list(displacements)) * (1 + _BOUND_TOLERANCE))


def bounds_dtype(num_groups: int) -> np.dtype:
    """Return the structured dtype of the per-vector state carried between rounds."""
    round_fields = [("upper_round", "<u2"), ("lower_round", "<u2", (num_groups,))]
    return np.dtype(
        [
            ("cluster", "<i4"),
            ("upper", "<f4"),
            ("lower", "<f4", (num_groups,)),
            *round_fields,
        ]
    )


def assign(vectors: np.ndarray, bounds: np.ndarray, current_round: Round) -> int:
    """Update ``bounds`` in place for the current round and return the number of distances computed.

    All-zero bounds are treated as uninitialized. If the loosened bounds cannot confirm an assignment, the
    distance to the assigned centroid is recomputed first, and then only the groups whose bound still fails
    are rescanned. Ties trigger a rescan and go to the lowest centroid index.
    """
    centroids = current_round.centroids
    round_idx = len(current_round.displacements) - 1
    groups = np.arange(bounds["lower"].shape[1])
    group_starts = groups * len(centroids) // len(groups)
    lower = (
        bounds["lower"]
        - np.maximum.reduceat(current_round.displacements, group_starts, axis=1)[
            bounds["lower_round"], groups
        ]
    )
    upper = (
        bounds["upper"]
        + current_round.displacements[bounds["upper_round"], bounds["cluster"]]
    )

    unconfirmed = np.flatnonzero(upper >= lower.min(axis=1))
    # Skip vectors with no positive lower bound: tightening their upper bound cannot prune any group.
    to_tighten = unconfirmed[lower[unconfirmed].max(axis=1) > 0]
    assigned_sq_dists = np.full(len(vectors), _UNKNOWN_DISTANCE)
    assigned_sq_dists[to_tighten] = paired_squared_distances(
        vectors[to_tighten], centroids[bounds["cluster"][to_tighten]]
    )
    upper[to_tighten] = np.sqrt(assigned_sq_dists[to_tighten]) * (1 + _BOUND_TOLERANCE)

    failed = unconfirmed[upper[unconfirmed] >= lower[unconfirmed].min(axis=1)]
    sq_dists = _rescan_failed_groups(
        vectors[failed], centroids, group_starts, upper[failed, None] >= lower[failed]
    )
    num_computed = np.count_nonzero(sq_dists < _UNKNOWN_DISTANCE)
    is_rescanned = sq_dists[:, group_starts] < _UNKNOWN_DISTANCE
    rows = np.arange(len(failed))
    previous = rows, bounds["cluster"][failed]
    sq_dists[previous] = np.minimum(sq_dists[previous], assigned_sq_dists[failed])
    nearest = (rows, sq_dists.argmin(axis=1))
    distances = np.where(sq_dists < _UNKNOWN_DISTANCE, np.sqrt(sq_dists), np.inf)
    upper[failed] = distances[nearest] * (1 + _BOUND_TOLERANCE)
    distances[nearest] = np.inf

    # A group that was not rescanned keeps its bound and round, unless the vector was reassigned away from it.
    new_lower = np.minimum.reduceat(distances, group_starts, axis=1)
    is_updated = is_rescanned | np.isfinite(new_lower)
    new_lower = np.where(
        is_rescanned, new_lower, np.minimum(new_lower, lower[failed])
    ) * (1 - _BOUND_TOLERANCE)
    bounds["lower"][failed] = np.where(is_updated, new_lower, bounds["lower"][failed])
    bounds["lower_round"][failed] = np.where(
        is_updated, round_idx, bounds["lower_round"][failed]
    )
    bounds["cluster"][failed] = nearest[1]
    bounds["upper"][unconfirmed], bounds["upper_round"][unconfirmed] = (
        upper[unconfirmed],
        round_idx,
    )
    return len(to_tighten) + int(num_computed)


def paired_squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from each vector to the centroid in the same row."""
    return _squared_norms(vectors - centroids)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each vector to each centroid, exact as long as it fits in 64 bits."""
    vector_sq_norms = _squared_norms(vectors)
    centroid_sq_norms = _squared_norms(centroids)
    # Matrix multiplication is much faster in float64, and exact while every dot product stays below 2 ** 53.
    dtype = (
        np.float64
        if max(vector_sq_norms.max(initial=0), centroid_sq_norms.max()) < 2**53
        else np.int64
    )
    dot_products = (vectors.astype(dtype) @ centroids.astype(dtype).T).astype(np.int64)
    return vector_sq_norms[:, None] - 2 * dot_products + centroid_sq_norms


def _rescan_failed_groups(
    vectors: np.ndarray,
    centroids: np.ndarray,
    group_starts: np.ndarray,
    failed_mask: np.ndarray,
) -> np.ndarray:
    """Compute squared distances to the groups whose bound failed. If most failed, one full scan is cheaper."""
    sq_dists = np.full((len(vectors), len(centroids)), _UNKNOWN_DISTANCE)
    needs_full_scan = 2 * failed_mask.sum(axis=1) > len(group_starts)
    sq_dists[needs_full_scan] = squared_distances(vectors[needs_full_scan], centroids)
    for group, (start, end) in enumerate(pairwise([*group_starts, len(centroids)])):
        rows = np.flatnonzero(failed_mask[:, group] & ~needs_full_scan)
        sq_dists[rows, start:end] = squared_distances(
            vectors[rows], centroids[start:end]
        )
    return sq_dists


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.int64)
