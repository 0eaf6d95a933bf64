"""Jobs avoid redundant shuffles, materializations and joins of large tables."""

import math
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotcast.operators.splits import (
    with_random_row_numbers,
    random_split,
    with_chunk_roles,
)
from slotcast.plans.regressors import boost_regressor_by_chunk, qa_prediction_range
from slotcast.sources.workspace import materialize
from tests.support import values


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return total


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 5), Fraction(1)])
def test_random_split_shuffles_only_rows_near_split_boundary(large_spark, share):
    df = materialize(large_spark.range(3_001).selectExpr("nullif(id div 3, 7) AS line"))
    split_df = random_split(df, ["line"], test_share=share)
    assert 0 < count_shuffled_rows(split_df) < 300
    is_test = f"row_no <= {math.ceil(3_001 * share)}"
    expected_df = with_random_row_numbers(df, ["line"], 123).selectExpr(
        "coalesce(line, -1)", f"IF({is_test}, 'test', 'train')"
    )
    assert values(split_df.fillna(-1)) == values(expected_df)


def test_per_chunk_split_does_not_materialize_input(large_spark):
    df = (
        large_spark.range(1_000)
        .join(large_spark.range(1_000), "id")
        .selectExpr("id", "id div 100 AS chunk_no")
    )
    split_df = random_split(df, ["id"], per_chunk=True)
    assert not split_df.inputFiles()
    assert values(split_df.where("split = 'test'").groupBy("chunk_no").count()) == [
        (chunk, 20) for chunk in range(10)
    ]


def test_reused_chunks_do_not_recompute_row_numbers(either_spark):
    lines_df = either_spark.range(2_000).selectExpr(
        "(id div 2 - 500) * 4000000007 AS line", "id % 2 AS part"
    )
    df = lines_df.join(either_spark.range(2).toDF("part"), "part")
    reused_df, expected_df = (
        with_chunk_roles(df, ["line", "part"], 30, "prefix75", reused)
        for reused in (True, False)
    )
    assert "Window" not in reused_df._jdf.queryExecution().optimizedPlan().toString()
    assert reused_df.columns == expected_df.columns and values(reused_df) == values(
        expected_df
    )


def create_isolated_session(spark, checkpoint_dir: Path):
    """Create a session that disables auto-broadcast joins and writes scratch tables to ``checkpoint_dir``."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session._jconf.setConfString("spark.checkpoint.dir", str(checkpoint_dir))
    return session


def count_scratch_tables(checkpoint_dir: Path, *columns: str) -> int:
    """Count the scratch tables in ``checkpoint_dir`` whose schema contains all of ``columns``."""
    schemas = (
        pq.read_schema(next(table_dir.glob("part-*")))
        for table_dir in checkpoint_dir.glob("slotcast-scratch/*/table")
    )
    return sum(set(columns) <= set(schema.names) for schema in schemas)


def test_chunked_regressor_materializes_input_once(spark, odd_data, tmp_path):
    session = create_isolated_session(spark, tmp_path)
    scored_df = boost_regressor_by_chunk(
        session, odd_data, chunk_size=10**6, trees_per_stage=1, max_depth=1
    )
    assert count_scratch_tables(tmp_path, "hour_line", "impressions") == 1
    assert values(scored_df.selectExpr("chunk_no", "size(predictions)").distinct()) == [
        (1, 1)
    ]


def test_prediction_range_check_reuses_training_join_for_scoring(
    spark, odd_data, tmp_path, work_dir
):
    session = create_isolated_session(spark, tmp_path)
    trained_df = qa_prediction_range(session, odd_data, work_dir)
    assert count_scratch_tables(tmp_path, "start_date", "language_code") == 1
    loaded_df = qa_prediction_range(session, odd_data, work_dir)
    assert values(trained_df.drop("r2")) == values(loaded_df.drop("r2"))
    assert trained_df.first().r2 == pytest.approx(loaded_df.first().r2)
