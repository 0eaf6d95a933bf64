"""Streaming jobs that incrementally update the training table, daily totals and container dictionary.

A job restarted with the same ``work_dir`` resumes from its checkpoint and applies each batch exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.labels import magnitude_class
from slotcast.functions.nulls import MISSING
from slotcast.functions.times import parse_time
from slotcast.operators.ordering import with_running_totals, build_serial_buckets
from slotcast.plans.training_set import (
    TRAINING_COLUMNS,
    TRAINING_SCHEMA,
    join_profiles,
    build_labelled_profiles,
)
from slotcast.session import cached, together
from slotcast.sources.append_log import AppendLog
from slotcast.sources.growing_tables import UpsertTable
from slotcast.sources.tables import SCHEMAS, Extracts, get_declared_types
from slotcast.sources.workspace import Workspace, materialize
from slotcast.streaming.arrivals import DEFAULT_BATCHES, process_available_batches

DAILY_TOTALS_SCHEMA = "frozen_placement_id bigint, metrics_day date, n bigint, impressions bigint, last_hour timestamp_ntz, label int"
CONTAINER_SCHEMA = "container_id string, code bigint, first_line bigint, n bigint"
METRIC_COLUMNS = tuple(get_declared_types("placement_metrics"))
_DAILY_TOTALS_PATH = "streams/daily_totals"


def stream_training_set(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join incoming daily metric records to the placement profiles and append them to the training table."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    state_dir = workspace / "streams" / "training_set"
    training_table = AppendLog(state_dir / "table", TRAINING_SCHEMA)
    profiles_df = materialize(build_labelled_profiles(extracts, workspace))

    def append_batch(batch_df: DataFrame, batch: str) -> None:
        training_table.append(
            batch, join_profiles(batch_df, profiles_df).selectExpr(*TRAINING_COLUMNS)
        )

    process_available_batches(
        extracts, "placement_metrics", METRIC_COLUMNS, state_dir, append_batch, batches
    )
    return training_table.read()


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Aggregate incoming hourly records into labelled daily totals per placement.

    Totals are stored in a table partitioned by day rather than in streaming state. No watermark is
    needed, so late records are never dropped, and each rewrites only its own day's partition.
    """
    workspace = Workspace(spark, work_dir)
    state_dir = workspace / _DAILY_TOTALS_PATH
    quarantine_log = get_invalid_hour_log(workspace)
    totals_table = UpsertTable(
        state_dir / "table",
        DAILY_TOTALS_SCHEMA,
        "unix_date(metrics_day)",
        _aggregate_daily_totals,
    )

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        parsed_df = batch_df.withColumn("last_hour", parse_time(batch_df.metrics_hour))
        # Aggregate valid records by day and keep invalid ones separate in one pass, so timestamps are parsed once.
        invalid_row_keys = [
            F.expr(f"IF(last_hour IS NULL, {name}, NULL) AS {name}")
            for name in ("hour_line", "metrics_hour")
        ]
        partial_totals_df = parsed_df.groupBy(
            "frozen_placement_id",
            F.expr("date(last_hour) AS metrics_day"),
            *invalid_row_keys,
        ).agg(
            F.expr("count(*) AS n"),
            F.expr("sum(impressions) AS impressions"),
            F.expr("max(last_hour) AS last_hour"),
        )
        with cached(partial_totals_df):
            together(
                spark,
                lambda: totals_table.upsert(
                    batch,
                    partial_totals_df.where("hour_line IS NULL").drop(
                        "hour_line", "metrics_hour"
                    ),
                ),
                lambda: quarantine_log.append(
                    batch,
                    partial_totals_df.where("hour_line IS NOT NULL").select(
                        *batch_df.columns
                    ),
                ),
            )

    process_available_batches(
        Extracts(spark, data_dir),
        "hourly_metrics",
        tuple(get_declared_types("hourly_metrics")),
        state_dir,
        upsert_batch,
        batches,
    )
    return totals_table.read()


def get_invalid_hour_log(workspace: Workspace) -> AppendLog:
    """Return the log of hourly records that :func:`stream_daily_totals` quarantined for an unparseable hour."""
    return AppendLog(
        workspace / _DAILY_TOTALS_PATH / "quarantine", SCHEMAS["hourly_metrics"]
    )


def stream_container_dictionary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Assign a stable code to each new container in the incoming property records, and count its records."""
    state_dir = Workspace(spark, work_dir) / "streams" / "container_dictionary"
    dictionary_table = UpsertTable(
        state_dir / "table",
        CONTAINER_SCHEMA,
        "code div 10000000",
        _aggregate_container_counts,
    )

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        if dictionary_table.has(batch):
            return
        existing_df = dictionary_table.read().select("container_id", "code")
        grouped = batch_df.fillna({"container_id": MISSING}).groupBy("container_id")
        counts_df = grouped.agg(
            F.expr("min(property_line) AS first_line"), F.expr("count(*) AS n")
        )
        with cached(
            counts_df.join(existing_df, "container_id", "left")
        ) as containers_df:
            buckets = build_serial_buckets(containers_df, "first_line")
            ranked_df = with_running_totals(
                containers_df,
                ["first_line"],
                {"place": "bigint(code IS NULL)"},
                buckets=buckets,
            )
            code_expr = f"coalesce(code, {existing_df.count()} + place) AS code"
            dictionary_table.upsert(
                batch,
                materialize(
                    ranked_df.selectExpr("container_id", code_expr, "first_line", "n")
                ),
            )

    process_available_batches(
        Extracts(spark, data_dir),
        "placement_properties",
        ("property_line", "container_id"),
        state_dir,
        upsert_batch,
        batches,
    )
    return dictionary_table.read()


def _aggregate_daily_totals(parts: DataFrame) -> DataFrame:
    totals_df = parts.groupBy("frozen_placement_id", "metrics_day").agg(
        F.expr("sum(n) AS n"),
        F.expr("coalesce(sum(impressions), 0) AS impressions"),
        F.expr("max(last_hour) AS last_hour"),
    )
    return totals_df.withColumn("label", magnitude_class(totals_df.impressions, 6))


def _aggregate_container_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("container_id", "code").agg(
        F.expr("min(first_line) AS first_line"), F.expr("sum(n) AS n")
    )
