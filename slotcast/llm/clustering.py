"""Exact k-means on integer vectors, using distance bounds to skip most distance computations.

The vectors are packed into blocks and written once as a bucketed table. Each round joins them, without shuffling
them, to a narrow state table of their bounds, and writes the next state table. The centroid sums are updated
incrementally from the vectors that changed cluster. Only centroids and their sums are broadcast or collected,
and a skewed cluster that holds most vectors is aggregated in as many tasks as it has blocks.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    Batches,
    to_list_array,
    iter_rows,
    rebatch_by_cost,
    get_run_offsets,
)
from slotcast.llm.corpus import LARGE_ROW_PARQUET_OPTIONS, limit_arrow_batch_size
from slotcast.llm.ns_bounds import Round, assign, bounds_dtype, paired_squared_distances
from slotcast.llm.vectors import (
    to_padded_matrix,
    has_integer_embeddings,
    select_valid_vectors,
)
from slotcast.sources.buckets import MAX_BUCKETS, write_buckets
from slotcast.sources.files import Location
from slotcast.sources.workspace import (
    Output,
    fingerprint,
    drop_scratch_tables,
    create_scratch_dir,
    materialize,
)

# The centroids are broadcast, so their components are capped at 32 MiB.
MAX_CENTROID_COMPONENTS = 2**22
_BUCKET_COMPONENTS = 2**25
_DISTANCE_BATCH_SIZE = 2**22
_BLOCK_SCHEMA = "block long, ids array<long>, type string, matrix binary"
_STATE_SCHEMA = "block long, bounds binary, distances long, changed array<int>, changes array<array<long>>"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings for vectors of length ``dimensions``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each
    vector stores one lower bound for each of at most ``bound_groups`` groups of centroids.
    """

    dimensions: int
    clusters: int
    rounds: int = 10
    seed: int = 0
    bound_groups: int = 8
    block_components: int = 2**19

    def __post_init__(self):
        if (
            min(self.dimensions, self.clusters, self.bound_groups) < 1
            or not 0 <= self.rounds < 2**16
        ):
            raise ValueError(
                f"k-means needs a dimension, a cluster, a bound and 0 to 65,535 rounds: {self}"
            )
        if self.clusters * max(self.dimensions, self.rounds) > MAX_CENTROID_COMPONENTS:
            raise ValueError(f"so many centroids are too large to broadcast: {self}")

    @property
    def greatest_component(self) -> int:
        """The maximum absolute component value for which a squared distance fits in 64 bits."""
        return math.isqrt((2**63 - 1) // self.dimensions) // 2


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids`` and the materialized ``members``: ``vec_id``, ``cluster`` and squared ``distance``.

    ``distances_computed`` holds, for each assignment step, the number of distances the bounds could not prune.
    """

    centroids: np.ndarray
    members: DataFrame
    distances_computed: list[int]


class _CentroidCheckpoint:
    """Per-round centroid checkpoints, keyed by the vectors and initial centroids, which fully determine them."""

    def __init__(self, location: Location, vectors: DataFrame, first: np.ndarray):
        checksum = vectors.selectExpr(
            "count(*)", "sum(CAST(xxhash64(vec_id, embedding) AS decimal(38, 0)))"
        ).first()
        self._location = location / fingerprint(repr((tuple(checksum), first.tolist())))
        self._first = first

    def latest(self, max_rounds: int) -> tuple[int, np.ndarray]:
        """Return the number of completed rounds, up to ``max_rounds``, and the centroids after them."""
        completed, last_version = 0, None
        while completed < max_rounds and (
            version := self._round(completed + 1).current()
        ):
            completed, last_version = completed + 1, version
        return completed, (
            np.array((last_version / "centroids.json").read_json(), np.int64)
            if last_version
            else self._first
        )

    def save(self, round_number: int, centroids: np.ndarray) -> None:
        with self._round(round_number).new_version() as version:
            (version / "centroids.json").write_json(centroids.tolist(), indent=None)

    def _round(self, round_number: int) -> Output:
        return Output(self._location / f"round-{round_number:05d}")


def cluster_vectors(
    vectors: DataFrame,
    kmeans: KMeansConfig,
    initial_centroids: np.ndarray | None = None,
    work_dir: str | None = None,
) -> ClusteringResult:
    """Cluster the integer ``embedding`` of each ``vec_id``, with exactly the same result as Lloyd's algorithm.

    Each round assigns every vector to the nearest centroid, breaking ties by lowest index, and replaces the centroid
    of each non-empty cluster with its mean, rounded down. A final assignment follows the last round or convergence.
    With fewer vectors than clusters there is one centroid per vector, and none for empty input.

    A row is dropped if its id, its vector or a component is null, if its length is not ``dimensions``, or if a
    component's magnitude exceeds ``greatest_component``. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored.

    ``initial_centroids`` replace the sampled ones and are returned unchanged for empty input. With zero rounds, this
    assigns new vectors to an existing clustering. If ``work_dir`` is set, the centroids are checkpointed after each
    round. A restart on the same vectors, or a run with more rounds, then resumes from the latest checkpoint; only
    its first assignment runs without bounds.
    """
    if not has_integer_embeddings(vectors):
        raise ValueError(
            "exact clustering needs integer components; scale and round them first"
        )
    provided = (
        None
        if initial_centroids is None
        else _validate_centroids(np.asarray(initial_centroids), kmeans)
    )
    spark = vectors.sparkSession
    limit = kmeans.greatest_component
    is_valid = f"size(embedding) = {kmeans.dimensions} AND forall(embedding, x -> x BETWEEN -{limit} AND {limit})"
    valid_df = select_valid_vectors(limit_arrow_batch_size(vectors).where(is_valid))
    scratch_dir = create_scratch_dir(spark)
    num_buckets = _bucket_count(vectors, kmeans)
    # Every block emits its own deltas in every round, so blocks must be full however the input is partitioned.
    packed = (
        valid_df.coalesce(num_buckets)
        .sortWithinPartitions("vec_id")
        .mapInArrow(partial(_pack_blocks, kmeans), _BLOCK_SCHEMA)
    )
    blocks = write_buckets(
        packed.repartition(num_buckets, "block"),
        "block",
        num_buckets,
        scratch_dir / "blocks",
        LARGE_ROW_PARQUET_OPTIONS,
    )

    seed_centroids = (
        _init_centroids(valid_df, blocks, kmeans) if provided is None else provided
    )
    if not len(seed_centroids) or (provided is not None and blocks.isEmpty()):
        scratch_dir.remove()
        return ClusteringResult(
            seed_centroids, spark.createDataFrame([], _ASSIGNMENT_SCHEMA), []
        )
    checkpoint = work_dir and _CentroidCheckpoint(
        Location(spark, str(work_dir)), vectors.where(is_valid), seed_centroids
    )
    completed_rounds, centroids = (
        checkpoint.latest(kmeans.rounds) if checkpoint else (0, seed_centroids)
    )
    history = [centroids]
    distance_counts = []
    state = None
    # The last column holds the vector count. Python integers keep the sums exact, with no overflow.
    sums = np.zeros((len(history[0]), kmeans.dimensions + 1), object)
    dtype = bounds_dtype(min(kmeans.bound_groups, len(sums)))
    while True:
        round_bc = spark.sparkContext.broadcast(tuple(Round.after(history)))
        prev_state = state
        assigned = _with_bounds(blocks.drop("ids"), prev_state).mapInArrow(
            partial(_assign_clusters, round_bc, dtype), _STATE_SCHEMA
        )
        state = materialize(assigned, LARGE_ROW_PARQUET_OPTIONS)
        round_bc.destroy()
        if prev_state:
            drop_scratch_tables(prev_state)
        distance_counts.append(_apply_cluster_deltas(state, sums))
        means = np.where(
            sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), history[-1]
        ).astype(np.int64)
        if completed_rounds + len(history) > kmeans.rounds or np.array_equal(
            means, history[-1]
        ):
            break
        if checkpoint:
            checkpoint.save(completed_rounds + len(history), means)
        history.append(means)

    centroids_bc = spark.sparkContext.broadcast(history[-1])
    members = materialize(
        _with_bounds(blocks, state).mapInArrow(
            partial(_emit_assignments, centroids_bc, dtype), _ASSIGNMENT_SCHEMA
        )
    )
    drop_scratch_tables(state)
    scratch_dir.remove()
    return ClusteringResult(history[-1], members, distance_counts)


def _validate_centroids(centroids: np.ndarray, kmeans: KMeansConfig) -> np.ndarray:
    limit = kmeans.greatest_component
    shape = (kmeans.clusters, kmeans.dimensions)
    if (
        centroids.shape != shape
        or centroids.dtype.kind not in "iu"
        or not -limit <= centroids.min() <= centroids.max() <= limit
    ):
        raise ValueError(
            f"the centroids to start from must be integers of at most {limit} in the shape {shape}"
        )
    return centroids.astype(np.int64)


def _bucket_count(vectors: DataFrame, kmeans: KMeansConfig) -> int:
    components = vectors.count() * kmeans.dimensions
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    target = max(
        min(cores, components // kmeans.block_components),
        math.ceil(components / _BUCKET_COMPONENTS),
    )
    return min(max(target, 1), MAX_BUCKETS)


def _init_centroids(
    valid_df: DataFrame, blocks: DataFrame, kmeans: KMeansConfig
) -> np.ndarray:
    sort_key = F.sha2(F.format_string(f"{kmeans.seed}:%d", "vec_id"), 256)
    ids = [
        row.vec_id
        for row in blocks.selectExpr("explode(ids) AS vec_id")
        .orderBy(sort_key)
        .take(kmeans.clusters)
    ]
    vectors_by_id = dict(valid_df.where(F.col("vec_id").isin(ids)).collect())
    return np.array([vectors_by_id[vec_id] for vec_id in ids], np.int64).reshape(
        -1, kmeans.dimensions
    )


def _with_bounds(blocks: DataFrame, state: DataFrame | None) -> DataFrame:
    if state is None:
        return blocks.withColumn("bounds", F.lit(None).cast("binary"))
    # A bucket's bounds fit in memory, so a hash join avoids shuffling or sorting its vectors.
    return blocks.join(state.select("block", "bounds").hint("shuffle_hash"), "block")


def _apply_cluster_deltas(state: DataFrame, sums: np.ndarray) -> int:
    """Add each cluster's deltas to ``sums`` in place, and return the number of distances computed in the round."""
    deltas = state.selectExpr("inline(arrays_zip(changed, changes))").selectExpr(
        "changed", "posexplode(changes)"
    )
    entries = deltas.union(state.selectExpr("-1", "0", "distances")).toDF(
        "cluster", "component", "change"
    )
    aggregated = entries.groupBy("cluster", "component").agg(
        F.expr("sum(CAST(change AS decimal(28, 0)))")
    )
    (_, _, num_distances), *totals = sorted(aggregated.collect())
    for cluster, component, delta in totals:
        sums[cluster, component] += int(delta)
    return int(num_distances)


def _pack_blocks(kmeans: KMeansConfig, batches: Batches) -> Batches:
    """Pack vectors into blocks keyed by their minimum id, downcasting components to the narrowest dtype that fits."""
    for batch in rebatch_by_cost(
        batches,
        lambda rows: np.full(len(rows), kmeans.dimensions),
        kmeans.block_components,
    ):
        ids = batch["vec_id"].to_numpy()
        matrix = to_padded_matrix(batch["embedding"])
        downcast = matrix.astype(
            np.min_scalar_type(-np.abs(matrix).max() - 1).newbyteorder("<")
        )
        block = {
            "block": ids[0],
            "ids": ids,
            "type": downcast.dtype.str,
            "matrix": downcast.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([block])


def _unpack_block(
    block: pa.StructScalar, centroids: np.ndarray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.frombuffer(block["matrix"].as_buffer(), block["type"].as_py()).reshape(
        -1, centroids.shape[1]
    )
    has_bounds = block["bounds"].is_valid
    return matrix, (
        np.frombuffer(block["bounds"].as_buffer(), kind).copy()
        if has_bounds
        else np.zeros(len(matrix), kind)
    )


def _assign_clusters(shared: Broadcast, kind: np.dtype, batches: Batches) -> Batches:
    current_round = Round(*shared.value)
    chunk_size = max(1, _DISTANCE_BATCH_SIZE // len(current_round.centroids))
    for block in iter_rows(batches):
        matrix, bounds = _unpack_block(block, current_round.centroids, kind)
        old_clusters = (
            bounds["cluster"].copy()
            if block["bounds"].is_valid
            else np.full(len(bounds), -1, np.int32)
        )
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(matrix), chunk_size)
        )
        num_distances = sum(
            assign(matrix[chunk], bounds[chunk], current_round) for chunk in chunks
        )
        changed, deltas = _compute_cluster_deltas(
            matrix, old_clusters, bounds["cluster"]
        )
        state_cols = {
            "block": [block["block"].as_py()],
            "bounds": [bounds.tobytes()],
            "distances": [num_distances],
        }
        cluster_deltas = to_list_array(
            deltas.ravel(), np.arange(len(changed) + 1) * deltas.shape[1]
        )
        delta_cols = {
            "changed": to_list_array(changed, [0, len(changed)]),
            "changes": to_list_array(cluster_deltas, [0, len(changed)]),
        }
        yield pa.record_batch(state_cols | delta_cols)


def _compute_cluster_deltas(
    matrix: np.ndarray, old_clusters: np.ndarray, new_clusters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clusters that gained or lost vectors, and the deltas to their sums and counts."""
    moved = np.flatnonzero(old_clusters != new_clusters)
    removed = moved[old_clusters[moved] >= 0]
    clusters = np.append(new_clusters[moved], old_clusters[removed])
    signs = np.repeat([1, -1], [len(moved), len(removed)])
    deltas = np.column_stack(
        [matrix[np.append(moved, removed)] * signs[:, None], signs]
    )
    if not len(moved):
        return clusters, deltas
    order = np.argsort(clusters)
    starts = get_run_offsets(clusters[order])[:-1]
    return clusters[order][starts], np.add.reduceat(deltas[order], starts)


def _emit_assignments(
    centroids: Broadcast, kind: np.dtype, batches: Batches
) -> Batches:
    for block in iter_rows(batches):
        matrix, bounds = _unpack_block(block, centroids.value, kind)
        clusters = np.ascontiguousarray(bounds["cluster"])
        distances = paired_squared_distances(matrix, centroids.value[clusters])
        yield pa.record_batch(
            {"vec_id": block["ids"].values, "cluster": clusters, "distance": distances}
        )
