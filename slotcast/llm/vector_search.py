"""Exact top-k inner product search using vector-approximation files (VA-files; Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into blocks, each with a compact VA-file: every dimension is quantized into
equal-width cells, and a vector is stored as one byte per dimension. A query scans only these files to compute
upper and lower bounds on each vector's score. The exact vectors are stored in a separate table and fetched only
for the remaining candidates, in descending order of upper bound across all blocks, until no other candidate can
reach the query's kth score.

Queries are also partitioned into blocks, and a task scans one tile (a vector block and a query block) at a time.
Nothing is collected to the driver, and task size is independent of table size and the number of duplicate vectors.
"""

from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from slotcast.llm.batches import Batches, iter_rows, ranges
from slotcast.llm.corpus import LARGE_ROW_PARQUET_OPTIONS
from slotcast.llm.vectors import (
    to_padded_matrix,
    has_integer_embeddings,
    select_valid_vectors,
)
from slotcast.operators.joins import skew_join
from slotcast.session import get_shuffle_partitions
from slotcast.sources.workspace import drop_scratch_tables, materialize

BLOCK_ROWS = 16_384
_MAX_BOUNDS_PER_BATCH = 2**20
_TILES_PER_TASK = 16
# The number of candidates fetched per query grows by this factor with each refinement pass.
_CANDIDATE_GROWTH_FACTOR = 16
# Keeps the bounds conservative despite float32 rounding, which occurs once per dimension plus a few more times.
_ROUNDING_TOLERANCE = 2.0**-22


class VectorIndex(NamedTuple):
    """The VA-``files`` (one row per block) and the exact ``vectors``. Both DataFrames can be saved."""

    files: DataFrame
    vectors: DataFrame


def build_index(
    vectors: DataFrame, bits: int = 8, block_rows: int = BLOCK_ROWS
) -> VectorIndex:
    """Build an index over ``vectors`` (``vec_id``, ``embedding``) with ``2 ** bits`` cells per dimension."""
    if not 1 <= bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")

    def quantize(block: pa.Table) -> pa.Table:
        return _quantize_block(block.sort_by("vec_id"), bits)

    valid_vectors = materialize(select_valid_vectors(vectors))
    schema = "block long, ids array<long>, earlier_copies array<long>, lows array<double>, widths array<double>"
    va_files = _group_by_block(valid_vectors, block_rows)[0].applyInArrow(
        quantize, f"{schema}, cells binary"
    )
    return VectorIndex(materialize(va_files, LARGE_ROW_PARQUET_OPTIONS), valid_vectors)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by the smaller ``vec_id``. If both sides have integer embeddings, scores are exact integers; a
    score that overflows 64 bits is null and is ranked by its double-precision value. Shorter vectors are
    zero-padded. On both sides, rows with a null id, a null vector, or a null or non-finite component are dropped,
    and rows are deduplicated by id, keeping the greatest vector. Other columns are ignored. The result is empty
    if either side is empty.
    """
    ranked = _select_top_k(
        refine_candidates(index, queries, k, skip_own_id, block_rows), k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def refine_candidates(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row, with its exact ``score``, for every candidate vector that had to be fetched for a query."""
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = materialize(select_valid_vectors(queries))
    pending = materialize(
        scan_candidates(index.files, valid_queries, k, skip_own_id, block_rows)
    )
    scored_dfs = []
    fetch_size = 2 * k
    while not scored_dfs or not pending.isEmpty():
        to_fetch = pending.withColumn(
            "turn", _rank_within_query(F.desc("ceiling"))
        ).where(F.col("turn") <= fetch_size)
        scored_dfs.append(materialize(_scored(to_fetch, valid_queries, index.vectors)))
        scored = reduce(DataFrame.union, scored_dfs)
        kth_scores = (
            _select_top_k(scored, k)
            .where(F.col("rank") == k)
            .select("query_id", "rough")
        )
        candidates = (
            pending.join(kth_scores, "query_id").where("ceiling >= rough").drop("rough")
        )
        previous = pending
        pending = materialize(
            candidates.join(scored_dfs[-1], ["query_id", "vec_id"], "left_anti")
        )
        drop_scratch_tables(previous)
        fetch_size *= _CANDIDATE_GROWTH_FACTOR
    drop_scratch_tables(pending, valid_queries)
    return scored


def scan_candidates(
    va_files: DataFrame, queries: DataFrame, k: int, skip_own_id: bool, block_rows: int
) -> DataFrame:
    """Return candidate pairs as ``query_id``, ``vec_id`` and ``ceiling``, an upper bound on the score.

    A vector is pruned if ``k`` other vectors in its block are guaranteed to rank higher.
    """

    def pack_queries(batch: pa.Table) -> pa.Table:
        ids = batch["vec_id"].to_numpy()
        matrix = to_padded_matrix(batch["embedding"].combine_chunks()).astype(
            np.float64
        )
        return pa.table(
            {
                "batch": batch["block"][:1],
                "query_ids": [ids],
                "queries": [matrix.tobytes()],
            }
        )

    (grouped_queries, num_batches), num_blocks = (
        _group_by_block(queries, block_rows),
        (va_files.agg(F.max("block")).first()[0] or 0) + 1,
    )
    num_tiles = num_blocks * num_batches
    num_tasks = max(
        min(4 * num_tiles, get_shuffle_partitions(va_files.sparkSession)),
        ceil(num_tiles / _TILES_PER_TASK),
    )
    packed_queries = grouped_queries.applyInArrow(
        pack_queries, "batch long, query_ids array<long>, queries binary"
    )
    join_sides = (
        df.selectExpr(
            "*", f"explode(sequence(0L, {count - 1}L)) AS {key_col}"
        ).repartition(num_tasks, "block", "batch")
        for df, key_col, count in (
            (va_files, "batch", num_batches),
            (packed_queries, "block", num_blocks),
        )
    )
    tiles = next(join_sides).join(next(join_sides).hint("merge"), ["block", "batch"])
    return tiles.mapInArrow(
        partial(_scan_tiles, k, skip_own_id),
        "query_id long, vec_id long, ceiling double",
    )


def _group_by_block(vectors: DataFrame, block_rows: int) -> tuple[GroupedData, int]:
    num_blocks = max(1, ceil(vectors.count() / block_rows))
    return (
        vectors.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
        ).groupBy("block"),
        num_blocks,
    )


def _rank_within_query(*order_by: Column) -> Column:
    return F.row_number().over(
        Window.partitionBy("query_id").orderBy(*order_by, "vec_id")
    )


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    return scored.withColumn(
        "rank", _rank_within_query(F.desc("rough"), F.desc("score"))
    ).where(F.col("rank") <= k)


def _scored(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each pair's ``score`` and ``rough``, a double approximation that is defined even on 64-bit overflow."""

    def dot_product_sql(sql_type: str) -> str:
        terms = f"zip_with(query, embedding, (a, b) -> try_multiply({sql_type}(coalesce(a, 0)), coalesce(b, 0)))"
        return (
            f"aggregate({terms}, {sql_type}(0), (total, term) -> try_add(total, term))"
        )

    with_queries = pairs.select("query_id", "vec_id").join(
        queries.toDF("query_id", "query"), "query_id"
    )
    joined = skew_join(
        with_queries, vectors, "vec_id", spread_by="query_id", keys_from=pairs
    )
    score_sql = dot_product_sql(
        "bigint"
        if has_integer_embeddings(queries) and has_integer_embeddings(vectors)
        else "double"
    )
    return joined.selectExpr(
        "query_id",
        "vec_id",
        f"{score_sql} AS score",
        f"coalesce(score, {dot_product_sql('double')}) AS rough",
    )


def _quantize_block(block: pa.Table, bits: int) -> pa.Table:
    matrix = to_padded_matrix(block["embedding"].combine_chunks())
    _, group_ids, counts = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    duplicate_ranks = np.empty(len(matrix), np.int64)
    duplicate_ranks[np.argsort(group_ids, kind="stable")] = ranges(
        np.zeros_like(counts), counts
    )
    # Divide first so that the difference between two finite values cannot overflow.
    scaled = matrix / 2**bits
    widths = np.ptp(scaled, axis=0)
    cells = np.minimum(
        (scaled - scaled.min(axis=0)) / np.where(widths, widths, 1) * 2**bits,
        2**bits - 1,
    )
    va_file = {
        "ids": block["vec_id"].to_numpy(),
        "earlier_copies": duplicate_ranks,
        "lows": matrix.min(axis=0).astype(np.float64),
        "widths": widths,
        "cells": cells.astype(np.uint8).tobytes(),
    }
    return pa.Table.from_pylist([{"block": block["block"][0].as_py()} | va_file])


def _scan_tiles(k: int, skip_own_id: bool, batches: Batches) -> Batches:
    effective_k = k + skip_own_id
    for tile in iter_rows(batches):
        ids, duplicate_ranks, lows, widths, query_ids = (
            tile[name].values.to_numpy()
            for name in ("ids", "earlier_copies", "lows", "widths", "query_ids")
        )
        # Duplicate vectors have equal scores, so only the first few copies can reach the top k.
        ids = ids[duplicate_ranks < effective_k]
        cells = np.frombuffer(tile["cells"].as_buffer(), np.uint8)
        cells = cells.reshape(-1, len(lows))[duplicate_ranks < effective_k]
        queries = np.frombuffer(tile["queries"].as_buffer()).reshape(len(query_ids), -1)
        shared_dims = slice(min(len(lows), queries.shape[1]))
        va_file = (
            cells[:, shared_dims].astype(np.float32),
            lows[shared_dims],
            widths[shared_dims],
        )
        for chunk in np.array_split(
            np.arange(len(queries)),
            ceil(len(queries) * len(ids) / _MAX_BOUNDS_PER_BATCH),
        ):
            query_idx, vector_idx, upper_bounds = _prune_candidates(
                queries[chunk, shared_dims], *va_file, effective_k
            )
            candidates = pa.record_batch(
                {
                    "query_id": query_ids[chunk][query_idx],
                    "vec_id": ids[vector_idx],
                    "ceiling": upper_bounds,
                }
            )
            yield (
                candidates.filter(query_ids[chunk][query_idx] != ids[vector_idx])
                if skip_own_id
                else candidates
            )


def _prune_candidates(
    queries: np.ndarray, cells: np.ndarray, lows: np.ndarray, widths: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, vector index and score upper bound of each remaining candidate pair.

    A pair is kept if its upper bound reaches the query's ``k``-th highest lower bound, or overflows.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        cell_weights = queries * widths
        scales = np.abs(cell_weights).max(axis=1, keepdims=True)
        cell_weights = (cell_weights / np.where(scales, scales, 1)).astype(np.float32)
        # Cells within a dimension have equal width, so all estimates for a query share the same error bound.
        estimates = cell_weights @ cells.T
        errors = np.abs(cell_weights).sum(axis=1) * (
            0.5 + (len(lows) + 4) * 2**8 * _ROUNDING_TOLERANCE
        )
        rounding_errors = (
            np.abs(queries) @ np.abs(lows) * len(lows) * _ROUNDING_TOLERANCE**2
        )
        kth_estimates = np.partition(estimates, -min(k, len(cells)), axis=1)[
            :, -min(k, len(cells))
        ]
        is_candidate = ~(
            estimates
            < (
                kth_estimates
                - 2 * (errors + rounding_errors / np.where(scales, scales, 1)[:, 0])
            )[:, None]
        )
        # If no dimension distinguishes the vectors for a query, they all tie, so keep only the first k.
        is_candidate[
            ~((queries != 0) & (widths > 0)).any(axis=1) & (rounding_errors < 1), k:
        ] = False
        query_idx, vector_idx = np.nonzero(is_candidate)
        offsets = queries @ (lows + widths / 2) + rounding_errors
        upper_bounds = offsets[query_idx] + scales[query_idx, 0] * (
            estimates[query_idx, vector_idx] + errors[query_idx]
        )
    return (
        query_idx,
        vector_idx,
        np.nan_to_num(upper_bounds, nan=np.inf, posinf=np.inf, neginf=np.inf),
    )
