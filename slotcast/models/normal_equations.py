"""Build and solve the least squares normal equations from rows pre-aggregated by their categorical columns.

Each *group* holds its row count in ``_n``, the sums of the numeric terms and the target, and its active
indicator indices in ``ones``. Only the square system, whose size is bounded, is collected to the driver.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.session import together

_RANK_TOLERANCE = 1e-10


def solve_normal_equations(
    groups_df: DataFrame,
    terms: list[str],
    num_indicators: int,
    effect_col: str,
    within_scatter: np.ndarray,
) -> list[float]:
    """Return the coefficients of the terms and indicators after absorbing ``effect_col`` as a fixed effect.

    ``_target`` is appended as the last feature. ``within_scatter`` is the within-group scatter matrix of the
    terms and target, which cannot be recovered from the group sums.
    """
    dim = len(terms) + num_indicators + 1
    vectors_df = _build_sparse_sums(
        groups_df, terms, dim, f"{quoted(effect_col)} AS absorbed"
    )
    entries_df = vectors_df.selectExpr(
        "absorbed", "n", "inline(arrays_zip(positions, sums))"
    )
    totals_df = entries_df.groupBy("absorbed", "positions").agg(
        F.expr("sum(sums) AS sums"), F.expr("sum(n) AS n")
    )
    # The collected list is bounded: at most one entry per position, regardless of the category's row count.
    merged_df = totals_df.groupBy("absorbed").agg(
        F.expr("collect_list((positions, sums)) AS entry"), F.expr("max(n) AS n")
    )
    gram, absorbed_gram = together(
        groups_df.sparkSession,
        lambda: compute_gram_matrix(groups_df, terms, num_indicators, within_scatter),
        lambda: _sum_outer_products(
            merged_df.select("n", "entry.positions", "entry.sums"), dim
        ),
    )
    system = gram - absorbed_gram
    return build_least_norm_solver(system[:-1, :-1], np.diag(gram)[:-1])(
        system[:-1, -1]
    ).tolist()


def compute_gram_matrix(
    groups_df: DataFrame,
    terms: list[str],
    num_indicators: int,
    within_scatter: np.ndarray,
) -> np.ndarray:
    """Return the Gram matrix of the terms, indicators and target over the original, unaggregated rows."""
    dim = len(terms) + num_indicators + 1
    dense_indices = [*range(len(terms)), dim - 1]
    gram = _sum_outer_products(
        _build_sparse_sums(groups_df, terms, dim).hint("rebalance"), dim
    )
    gram[np.ix_(dense_indices, dense_indices)] += within_scatter
    return gram


def build_least_norm_solver(
    system: np.ndarray, sums_of_squares: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a solver for normal equations made singular by collinear features, scaling each by ``sums_of_squares``."""
    scale = np.sqrt(np.maximum(sums_of_squares, 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(system / np.outer(scale, scale))
    above_tolerance = eigenvalues > _RANK_TOLERANCE
    eigenvalues, eigenvectors = (
        eigenvalues[above_tolerance],
        eigenvectors[:, above_tolerance],
    )
    return (
        lambda rhs: eigenvectors
        @ (eigenvectors.T @ (rhs / scale) / eigenvalues)
        / scale
    )


def sum_cross_products(df: DataFrame, columns: list[str], divisor: str) -> np.ndarray:
    """Return the symmetric matrix of ``sum(a * b / divisor)`` for all pairs of ``columns``."""
    sum_exprs = (
        f"coalesce(sum({a} * {b} / {divisor}), 0)"
        for a, b in combinations_with_replacement(columns, 2)
    )
    upper = np.zeros((len(columns), len(columns)))
    upper[np.triu_indices(len(columns))] = df.selectExpr(*sum_exprs).first()
    return upper + np.triu(upper, 1).T


def _build_sparse_sums(
    groups_df: DataFrame, terms: list[str], dim: int, *extra_exprs: str
) -> DataFrame:
    dense_indices = [*range(len(terms)), dim - 1]
    return groups_df.selectExpr(
        *extra_exprs,
        "_n AS n",
        f"concat(array({', '.join(map(str, dense_indices))}), ones) AS positions",
        f"concat(array({', '.join([*terms, '_target'])}), array_repeat(double(_n), size(ones))) AS sums",
    )


def _sum_outer_products(vectors_df: DataFrame, dim: int) -> np.ndarray:
    """Return the sum of ``outer(v, v) / n`` over sparse vectors stored as ``positions`` and ``sums``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dim * dim)
        for batch in batches:
            lengths = batch["positions"].value_lengths().to_numpy().astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            positions = batch["positions"].flatten().to_numpy().astype(np.int64)
            values = batch["sums"].flatten().to_numpy() / np.sqrt(
                np.repeat(batch["n"].to_numpy(), lengths)
            )
            for length in np.unique(lengths):
                left, right = np.triu_indices(length)
                same_length_starts = starts[lengths == length, None]
                # Process vectors of equal length together, in chunks of about a million products.
                for chunk in np.array_split(
                    same_length_starts, 1 + same_length_starts.size * left.size // 2**20
                ):
                    a = (chunk + left).ravel()
                    b = (chunk + right).ravel()
                    np.add.at(
                        total, positions[a] * dim + positions[b], values[a] * values[b]
                    )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    cells = (
        vectors_df.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    unsymmetrized = np.zeros((dim, dim))
    unsymmetrized.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return unsymmetrized + unsymmetrized.T - np.diag(np.diag(unsymmetrized))
