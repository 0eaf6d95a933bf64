import duckdb
import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from slotcast.llm.vector_search import build_index, refine_candidates, search
from tests.llm.corpora import sample_rows, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, values


def vectors(spark, embeddings: list, ids=None, kind: pa.DataType = pa.int64()):
    ids = pa.array(ids or range(len(embeddings)), pa.int64())
    return with_conflicting_columns(
        spark,
        pa.table({"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(kind))}),
    )


def test_results_match_reference_sql(spark, tmp_path):
    base_embedding = sample_rows("embeddings")[0]["embedding"]
    edge_cases = [
        None,
        [0.0] * 64,
        *(
            [invalid_value, *base_embedding[1:]]
            for invalid_value in (None, float("nan"), float("-inf"))
        ),
        *[base_embedding] * 9,
    ]
    write_corpus(
        tmp_path,
        "embeddings",
        [
            {"vec_id": 5_000 + 50 * i, "embedding": embedding}
            for i, embedding in enumerate(edge_cases)
        ],
    )
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet'"
    )
    assert_same_rows(
        nearest_vectors(spark, str(tmp_path)),
        connection.sql(NEAREST_VECTORS_SQL).to_arrow_table(),
    )


@pytest.mark.parametrize(("bits", "kind"), [(1, pa.int64()), (6, pa.float64())])
def test_multi_block_search_with_ties_matches_brute_force(large_spark, bits, kind):
    matrix = np.random.default_rng(0).integers(-3, 4, (300, 6))
    matrix[::3] = matrix[0]
    vectors_df = vectors(large_spark, matrix.tolist(), kind=kind)
    result_df = search(
        build_index(vectors_df, bits, block_rows=70),
        vectors_df.where("vec_id % 7 = 0"),
        k=4,
        block_rows=15,
    )
    expected = []
    for query_id in range(0, 300, 7):
        ranked = sorted(
            (-int(matrix[query_id] @ matrix[vec_id]), vec_id)
            for vec_id in range(300)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:4], 1)
        ]
    assert values(result_df) == expected


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    vectors_df = vectors(
        spark,
        [[2, 1], [2, 1], [3], [], [1, 1, 5], [9, 9], None, [None]],
        ids=[1, 1, 2, 3, 4, None, 6, 7],
    )
    result_df = search(
        build_index(vectors_df),
        vectors_df.where("vec_id IN (1, 6, 7)"),
        k=9,
        skip_own_id=False,
    )
    assert values(result_df) == [(1, 1, 2, 6), (1, 2, 1, 5), (1, 3, 4, 3), (1, 4, 3, 0)]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    non_empty_df = vectors(spark, [[1]])
    assert (
        search(build_index(empty_df), non_empty_df, k=1).count()
        == search(build_index(non_empty_df), empty_df, k=1).count()
        == 0
    )


def test_fetches_few_full_precision_vectors_despite_many_duplicates(spark):
    matrix = np.random.default_rng(0).normal(size=(3_000, 16))
    matrix[::3], matrix[100] = 3 * matrix[0], 0
    vectors_df = vectors(spark, matrix.tolist(), kind=pa.float64())
    index = build_index(vectors_df, block_rows=800)
    candidates_pdf = refine_candidates(
        index, vectors_df.where("vec_id % 100 = 0"), k=3
    ).toPandas()
    assert "embedding" not in index.files.columns and len(candidates_pdf) <= 30 * 4 * 4
    for query_id, query_candidates in candidates_pdf.groupby("query_id"):
        ranked_ids = np.argsort(
            -np.where(
                np.arange(3_000) == query_id,
                -np.inf,
                (matrix * matrix[query_id]).sum(1),
            ),
            kind="stable",
        )
        assert set(ranked_ids[:3]) <= set(query_candidates.vec_id)


def test_score_overflowing_int64_is_null_but_ranked_correctly(spark):
    vectors_df = vectors(
        spark, [[2**40, 1], [2**30, 0], [2**35, 0], [0, 5], [-(2**40), 0]]
    )
    result_df = search(build_index(vectors_df), vectors_df.where("vec_id = 0"), k=4)
    assert values(result_df) == [
        (0, 1, 2, None),
        (0, 2, 1, None),
        (0, 3, 3, 5),
        (0, 4, 4, None),
    ]
