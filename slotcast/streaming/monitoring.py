"""Streaming jobs that monitor prediction quality as scored rows arrive.

A job restarted with the same ``work_dir`` resumes from its checkpoint and applies each batch exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.metrics import (
    accuracy,
    count_confusion_cells,
    build_confusion_matrix,
    prediction_ranges,
    rollup_confusion_cells,
)
from slotcast.operators.ordering import with_running_totals, build_serial_buckets
from slotcast.plans.evaluation import CHUNK_KEYS, CHUNK_ACCURACY_SCHEMA, RUN_KEYS
from slotcast.session import cached, together
from slotcast.sources.growing_tables import UpsertTable, collect_distinct_names
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace
from slotcast.streaming.arrivals import DEFAULT_BATCHES, process_available_batches

CONFUSION_SCHEMA = "run_name string, actual bigint, predicted bigint, n bigint"
RANGE_SCHEMA = "run_name string, actual bigint, n bigint, min_prediction double, max_prediction double, squared_error double"
# Partition by run so that rows of completed runs are rarely rewritten.
RUN_PARTITION_EXPR = "pmod(xxhash64(run_name), 1024)"
# The number of chunks per run is unbounded, so chunks are also partitioned by range.
CHUNKS_PER_PARTITION = 2**16
CHUNK_PARTITION_EXPR = (
    f"chunk_no div {CHUNKS_PER_PARTITION} * 1024 + {RUN_PARTITION_EXPR}"
)
_CHUNK_METRICS_PATH = "streams/chunk_metrics"
_LOG_COLUMNS = ("chunk_no", "run_name", "learning_type", "actual", "prediction")


def stream_chunk_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track the accuracy of each scored chunk, with running totals and a confusion matrix per run.

    Running totals are computed at read time, because a late row changes them for all later chunks.
    """
    workspace = Workspace(spark, work_dir)
    state_dir = workspace / _CHUNK_METRICS_PATH
    chunks_table = UpsertTable(
        state_dir / "chunks",
        CHUNK_ACCURACY_SCHEMA,
        CHUNK_PARTITION_EXPR,
        _aggregate_chunk_metrics,
    )
    confusion_table = _get_confusion_table(workspace)

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(
            count_confusion_cells(
                batch_df.where("learning_type = 'classification'"), CHUNK_KEYS
            )
        ) as cells_df:
            affected_partitions = collect_distinct_names(
                cells_df, f"({CHUNK_PARTITION_EXPR}, {RUN_PARTITION_EXPR})"
            )
            together(
                spark,
                lambda: chunks_table.upsert(
                    batch,
                    accuracy(cells_df, CHUNK_KEYS),
                    {partition for partition, _ in affected_partitions},
                ),
                lambda: confusion_table.upsert(
                    batch, cells_df, {partition for _, partition in affected_partitions}
                ),
            )

    process_available_batches(
        Extracts(spark, data_dir),
        "prediction_log",
        _LOG_COLUMNS,
        state_dir,
        upsert_batch,
        batches,
    )
    chunks_df = chunks_table.read()
    sum_exprs = {
        "rows_seen": "n",
        "rows_right": "correct",
        "chunks_seen": "1L",
        "accuracies": "accuracy",
    }
    return with_running_totals(
        chunks_df,
        ["chunk_no"],
        sum_exprs,
        RUN_KEYS,
        build_serial_buckets(chunks_df, "chunk_no"),
    ).selectExpr(
        *chunks_df.columns,
        "rows_seen AS running_n",
        "rows_right / rows_seen AS running_accuracy",
        "accuracies / chunks_seen AS running_mean_accuracy",
    )


def read_running_confusion_matrix(workspace: Workspace) -> DataFrame:
    """Return each run's confusion matrix over the batches :func:`stream_chunk_metrics` has processed so far."""
    return build_confusion_matrix(_get_confusion_table(workspace).read(), RUN_KEYS)


def stream_prediction_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track the prediction range and mean squared error per run and actual value."""
    state_dir = Workspace(spark, work_dir) / "streams" / "prediction_range"
    ranges_table = UpsertTable(
        state_dir / "table",
        RANGE_SCHEMA,
        RUN_PARTITION_EXPR,
        _aggregate_prediction_ranges,
    )

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        ranges_table.upsert(batch, prediction_ranges(batch_df, RUN_KEYS))

    process_available_batches(
        Extracts(spark, data_dir),
        "prediction_log",
        _LOG_COLUMNS,
        state_dir,
        upsert_batch,
        batches,
    )
    return (
        ranges_table.read()
        .selectExpr("*", "squared_error / n AS mse")
        .drop("squared_error")
    )


def _get_confusion_table(workspace: Workspace) -> UpsertTable:
    location = workspace / _CHUNK_METRICS_PATH / "confusion"
    return UpsertTable(
        location,
        CONFUSION_SCHEMA,
        RUN_PARTITION_EXPR,
        lambda cells_df: rollup_confusion_cells(cells_df, RUN_KEYS),
    )


def _aggregate_chunk_metrics(parts: DataFrame) -> DataFrame:
    totals_df = parts.groupBy(*CHUNK_KEYS).agg(
        F.expr("sum(n) AS n"), F.expr("sum(correct) AS correct")
    )
    return totals_df.selectExpr("*", "correct / n AS accuracy")


def _aggregate_prediction_ranges(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*RUN_KEYS, "actual").agg(
        F.expr("sum(n) AS n"),
        F.expr("min(min_prediction) AS min_prediction"),
        F.expr("max(max_prediction) AS max_prediction"),
        F.expr("sum(squared_error) AS squared_error"),
    )
