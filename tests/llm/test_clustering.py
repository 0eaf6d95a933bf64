from dataclasses import replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.clustering import KMeansConfig, cluster_vectors
from slotcast.llm.ns_bounds import Round, assign, bounds_dtype
from slotcast.llm.queries import VECTOR_CLUSTERS_SQL, vector_clusters
from tests.llm.corpora import sample_rows, run_reference_sql, write_corpus
from tests.llm.test_vector_search import vectors
from tests.support import assert_same_rows, inject_failure_before_commit, values


def reference_kmeans(matrix: np.ndarray, config: KMeansConfig) -> tuple[list, list]:
    """Return the centroids and assignments from brute-force k-means, using arbitrary-precision Python integers."""
    rows = matrix.astype(object)
    order = sorted(
        range(len(rows)),
        key=lambda vec_id: sha256(f"{config.seed}:{vec_id}".encode()).hexdigest(),
    )
    centroids = rows[order[: config.clusters]]
    for remaining_rounds in reversed(range(config.rounds + 1)):
        distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        for cluster in set(labels) if remaining_rounds else ():
            centroids[cluster] = rows[labels == cluster].sum(axis=0) // int(
                (labels == cluster).sum()
            )
    return centroids.tolist(), list(
        zip(range(len(rows)), labels, distances.min(axis=1))
    )


def test_matches_reference_sql(spark, tmp_path):
    embedding = sample_rows("embeddings")[0]["embedding"]
    edge_cases = [
        None,
        [],
        embedding[1:],
        [*embedding, 0.0],
        [0.0] * 64,
        *[embedding] * 99,
    ]
    edge_cases += [
        [invalid_value, *embedding[1:]]
        for invalid_value in (None, float("nan"), float("-inf"), 900.0)
    ]
    write_corpus(
        tmp_path,
        "embeddings",
        [{"vec_id": 5_000 + i, "embedding": row} for i, row in enumerate(edge_cases)],
    )
    assert_same_rows(
        vector_clusters(spark, str(tmp_path)),
        run_reference_sql(VECTOR_CLUSTERS_SQL, tmp_path),
    )


@pytest.mark.parametrize(
    ("spread", "clusters", "rounds"), [(2, 7, 6), (10**8, 5, 3), (50, 1, 2), (50, 4, 0)]
)
def test_many_blocks_with_ties_and_duplicates_match_reference(
    large_spark, spread, clusters, rounds
):
    matrix = np.random.default_rng(0).integers(-spread, spread, (400, 3))
    matrix[::3] = matrix[0]
    config = KMeansConfig(
        3, clusters, rounds, seed=1, bound_groups=3, block_components=200
    )
    result = cluster_vectors(vectors(large_spark, matrix.tolist()), config)
    assert (result.centroids.tolist(), values(result.members)) == reference_kmeans(
        matrix, config
    )
    assert result.distances_computed[0] == 400 * clusters


def test_bounds_prune_most_distance_computations(spark):
    rng = np.random.default_rng(1)
    config = KMeansConfig(dimensions=8, clusters=12, rounds=6, bound_groups=12)
    matrix = rng.integers(-900, 900, (12, 8))[np.arange(1_500) % 12] + rng.integers(
        -150, 150, (1_500, 8)
    )
    result = cluster_vectors(vectors(spark, matrix.tolist()), config)
    assert values(result.members) == reference_kmeans(matrix, config)[1]
    assert (
        len(result.distances_computed) > 3
        and result.distances_computed[-1] < result.distances_computed[0] / 4
    )


def test_interrupted_run_resumes_from_last_checkpoint(spark, work_dir):
    matrix = np.random.default_rng(2).integers(-999, 999, (300, 2))
    config = KMeansConfig(2, 6, rounds=4)
    vectors_df = vectors(spark, matrix.tolist())
    inject_failure_before_commit(work_dir, "round-00003")
    with pytest.raises(InterruptedError):
        cluster_vectors(vectors_df, config, work_dir=work_dir)
    for rounds, expected_passes in ((4, 3), (1, 1)):
        resume_config = replace(config, rounds=rounds)
        result = cluster_vectors(
            vectors_df.repartition(3), resume_config, work_dir=work_dir
        )
        assert (result.centroids.tolist(), values(result.members)) == reference_kmeans(
            matrix, resume_config
        )
        assert len(result.distances_computed) == expected_passes


def test_checkpoints_from_different_input_are_not_reused(spark, work_dir):
    matrix = np.random.default_rng(3).integers(-999, 999, (50, 2))
    config = KMeansConfig(2, 1, rounds=1)
    for points in (matrix, matrix + 100):
        result = cluster_vectors(
            vectors(spark, points.tolist()), config, np.array([[5_000, 0]]), work_dir
        )
        assert result.centroids.tolist() == [
            (points.sum(axis=0) // len(points)).tolist()
        ]


def test_new_vectors_are_assigned_to_given_centroids(spark):
    initial_centroids = np.array([[0, 0], [10, 0], [10, 0]])
    config = KMeansConfig(2, 3, rounds=0)
    result = cluster_vectors(
        vectors(spark, [[5, 0], [9, 1], None]), config, initial_centroids
    )
    assert (
        values(result.members) == [(0, 0, 25), (1, 1, 2)]
        and (result.centroids == initial_centroids).all()
    )
    empty_result = cluster_vectors(vectors(spark, []), config, initial_centroids)
    assert (
        empty_result.members.count() == 0
        and (empty_result.centroids == initial_centroids).all()
    )
    for invalid_centroids in (
        initial_centroids[:2],
        initial_centroids / 2,
        initial_centroids * 2**40,
    ):
        with pytest.raises(ValueError, match="centroids to start from"):
            cluster_vectors(vectors(spark, []), config, invalid_centroids)


def test_oscillating_centroid_does_not_keep_loosening_bounds():
    matrix = np.array([[0], [100]])
    bounds = np.zeros(2, bounds_dtype(2))
    history = []
    distance_counts = []
    # Cumulative drift is 870, far more than the gap of 100, but no centroid is ever more than 30 from its start.
    for iteration in range(30):
        history.append(np.array([[iteration % 2 * 30], [100]]))
        distance_counts.append(assign(matrix, bounds, Round.after(history)))
    assert distance_counts == [4] + [0] * 29
    assign(matrix, bounds, Round.after([*history, np.array([[100], [100]])]))
    assert bounds["cluster"].tolist() == [0, 0]


def test_only_the_group_whose_bound_fails_is_rescanned():
    matrix = np.array([[0]])
    bounds = np.zeros(1, bounds_dtype(4))
    history = [np.array([10, 200, 300, 310, 400, 410, 500, 510])[:, None]]
    assign(matrix, bounds, Round.after(history))
    history.append(np.where(history[0] == 410, 5, history[0]))
    assert assign(matrix, bounds, Round.after(history)) == 1 + 2
    assert bounds["cluster"].tolist() == [5] and bounds["lower_round"].tolist() == [
        [1, 0, 1, 0]
    ]
    np.testing.assert_allclose(bounds["lower"], [[10, 300, 400, 500]], rtol=1e-5)


@pytest.mark.parametrize(
    ("spread", "groups"), [(3, 4), (3, 13), (60, 1), (60, 5), (10**8, 4)]
)
def test_bounds_never_prune_nearest_centroid_under_random_shifts(spread, groups):
    rng = np.random.default_rng(groups)
    bounds = np.zeros(300, bounds_dtype(groups))
    matrix = rng.integers(-spread, spread, (300, 2))
    history = [rng.integers(-spread, spread, (13, 2))]
    for _ in range(60):
        assign(matrix, bounds, Round.after(history))
        assert (
            bounds["cluster"]
            == ((matrix[:, None] - history[-1]) ** 2).sum(axis=2).argmin(axis=1)
        ).all()
        shifts = rng.integers(-(spread // 3), spread // 3 + 1, (13, 2))
        history.append(history[-1] + shifts * (rng.random((13, 1)) < 0.2))


def test_handles_invalid_rows_and_fewer_vectors_than_clusters(spark):
    config = KMeansConfig(dimensions=2, clusters=5)
    limit = config.greatest_component
    rows = [
        [1, 1],
        [1, 2],
        [1, 2],
        [limit, -limit],
        [9, 9],
        None,
        [1, None],
        [1],
        [0, limit + 1],
        [-(2**63), 0],
    ]
    result = cluster_vectors(
        vectors(spark, rows, ids=[1, 1, 1, 2, None, 4, 5, 6, 7, 8]), config
    )
    assert sorted(result.centroids.tolist()) == [[1, 2], [limit, -limit]]
    assert values(result.members.select("vec_id", "distance")) == [(1, 0), (2, 0)]


def test_empty_input_returns_no_clusters_and_float_vectors_are_rejected(spark):
    result = cluster_vectors(vectors(spark, []), KMeansConfig(2, 3))
    assert result.centroids.shape == (0, 2) and result.members.count() == 0
    with pytest.raises(ValueError, match="integer components"):
        cluster_vectors(vectors(spark, [[0.5]], kind=pa.float64()), KMeansConfig(1, 1))
