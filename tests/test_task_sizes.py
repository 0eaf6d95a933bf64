"""Task sizes and disk usage as the input grows."""

import gzip
import re
from pathlib import Path

from slotcast.models.examples import Features, aggregate_weighted_examples
from slotcast.operators.joins import repartition_for_grouping, skew_join
from slotcast.operators.splits import with_file_order_numbers
from slotcast.plans.training_set import TRAINING_COLUMNS, append_training_file
from slotcast.sources.extract_lines import read_extract_lines
from slotcast.sources.files import Location, get_input_bytes
from slotcast.sources.matrices import read_matrices, write_matrices
from slotcast.sources.workspace import materialize
from tests.support import values


def make_large_table(spark, *columns: str):
    """Return a 12,000-row DataFrame and its task count, in a session configured to need more tasks than cores."""
    session = spark.newSession()
    num_tasks = 2 * spark.sparkContext.defaultParallelism + 9
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = materialize(session.range(12_000).selectExpr(*columns))
    session.conf.set("spark.slotcast.taskBytes", get_input_bytes(df) // num_tasks)
    return df, num_tasks


def test_grouping_repartitions_high_cardinality_keys_but_not_hot_keys(spark):
    df, num_tasks = make_large_table(
        spark, "id div 2 AS size", "id % 2 AS busy", "id AS target"
    )
    examples_df = aggregate_weighted_examples(
        df, Features(["size"]), "target", classify=False, weight=None
    )
    assert examples_df.rdd.getNumPartitions() >= num_tasks
    assert values(examples_df) == [(size, 2 * size + 0.5, 2) for size in range(6_000)]
    assert repartition_for_grouping(df, ["busy"]) is df


def test_row_numbering_partition_count_scales_with_input_size(spark):
    df, num_tasks = make_large_table(spark, "id * 1000 AS line")
    numbered_df = with_file_order_numbers(df, ["line"]).select("line", "row_no")
    assert numbered_df.rdd.getNumPartitions() >= num_tasks
    assert values(numbered_df) == [(1_000 * i, i + 1) for i in range(12_000)]


def test_dense_matrices_are_written_without_sorting(spark, tmp_path):
    sparse_cols = (
        "id AS label",
        "7 AS size",
        "array(1 + int(id % 2)) AS ones",
        "3 AS width",
    )
    df = spark.range(3).selectExpr("IF(id = 1, 'test', 'train') AS split", *sparse_cols)
    write_matrices(
        df, ["size"], 1, output_dir := Location(spark, str(tmp_path / "dense")), "gzip"
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().iterator()
    )
    write_plans = []
    while executions.hasNext():
        if str(tmp_path / "dense") in (
            plan := executions.next().physicalPlanDescription()
        ):
            write_plans.append(plan)
    assert write_plans and not any(re.search(r"\bSort\b", plan) for plan in write_plans)
    expected = [("test", 1, 7, 1, 1), ("train", 0, 7, 0, 1), ("train", 2, 7, 0, 1)]
    assert values(read_matrices(output_dir, ["size"], ["colour"])) == expected


def test_lines_across_file_splits_are_numbered_without_sorting(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, 1_501)))
    lines_df = read_extract_lines(session, str(tmp_path), "hourly")
    assert values(lines_df.select("file_line", "line_text")) == sorted(
        [(i, str(i)) for i in range(1, 1_501)] * 2
    )
    assert not re.search(
        r"Sort \[.*place#", lines_df._jdf.queryExecution().executedPlan().toString()
    )


def test_training_file_is_gzipped_csv_with_header(spark, odd_data, work_dir):
    assert not append_training_file(spark, odd_data, work_dir).isEmpty()
    files = list(Path(work_dir, "training_file").rglob("part-*"))
    headers = {
        gzip.decompress(file.read_bytes()).decode().partition("\n")[0] for file in files
    }
    assert headers == {",".join(TRAINING_COLUMNS)}


def test_skew_join_partition_count_scales_with_input_size(spark):
    df, num_tasks = make_large_table(
        spark, "id", "id % 3000 AS even", "IF(id % 2 = 0, 0, id % 3000) AS busy"
    )
    for join_key in ("even", "busy"):
        lookup_df = df.sparkSession.range(3_000).selectExpr(
            f"id AS {join_key}", "-id AS found"
        )
        joined_df = skew_join(df, lookup_df, join_key, spread_by="id").selectExpr(
            "id", f"found + {join_key}"
        )
        assert joined_df.rdd.getNumPartitions() >= num_tasks
        assert values(joined_df) == [(i, 0) for i in range(12_000)]
