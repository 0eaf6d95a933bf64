"""Build the hourly dataset: hourly metrics joined to placement profiles, with the time since each placement started."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.nulls import UNKNOWN
from slotcast.functions.times import (
    seconds_to_hours,
    seconds_to_days,
    parse_time,
    seconds_between,
)
from slotcast.operators.joins import repartition_for_parallelism, merge, skew_join
from slotcast.plans.intake import ingest_lines
from slotcast.session import map_concurrently
from slotcast.sources.bucketed_extracts import read_bucketed_metrics
from slotcast.sources.extract_lines import LAYOUTS, read_extract_lines
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize

HOUR_ORDER = ("hour_line", "property_line")
LANGUAGE_ORDER = (*HOUR_ORDER, "language_code")
INTERVAL_COLUMNS = (
    *HOUR_ORDER,
    *(
        "frozen_placement_id",
        "impressions",
        "metrics_hour",
        "frozen_content_id",
        "guarantee_percentage",
    ),
    *("created_by_x", "component_name", "component_namespace", "created_by_y"),
    *("container_type", "container_id", "slot_names", "site", "start_date", "end_date"),
    *("days_interval", "hours_interval"),
)

_PAGE_COLUMNS = ("container_type", "container_id", "slot_names", "site")
_FILLED_CATEGORY_COLUMNS = {
    *_PAGE_COLUMNS,
    *(
        "component_name",
        "component_namespace",
        "created_by_y",
        "merchant_id",
        "language_code",
    ),
}


def build_raw_profiles(
    extracts: Extracts, *, language: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Return one row per property line with a matching placement and content, and optionally per content language.

    ``extra`` lists additional property columns to include. Nulls are not filled.
    """
    placements_df = extracts.read(
        "placement_metadata",
        "frozen_placement_id",
        "frozen_content_id",
        "guarantee_percentage",
        "created_by",
    )
    contents_df = extracts.read(
        "content_metadata",
        "frozen_content_id",
        "component_name",
        "component_namespace",
        "created_by",
    )
    properties_df = extracts.read(
        "placement_properties",
        "property_line",
        "frozen_placement_id",
        *_PAGE_COLUMNS,
        "start_date",
        "end_date",
        *extra,
    )
    profiles_df = _join_dimensions(placements_df, contents_df, properties_df)
    if not language:
        return profiles_df
    # The language join fans out the profiles, so their size is unknown until they are materialized.
    languages_df = extracts.read("content_language")
    return materialize(
        skew_join(
            profiles_df, languages_df, "frozen_content_id", spread_by="property_line"
        )
    )


def hourly_profiles(
    extracts: Extracts,
    *,
    clean: bool = True,
    language: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return profiles with null guarantees and placement authors set to zero; ``clean`` also fills null categories."""
    return _fill_profile_nulls(
        build_raw_profiles(extracts, language=language, extra=extra), clean
    )


def get_profile_fill_values(
    categorical_columns: Sequence[str],
) -> dict[str, str | float]:
    """Return null fill values: zero for guarantee and placement author, ``UNKNOWN`` for fillable ``categorical_columns``."""
    category_fill_values = {
        name: UNKNOWN
        for name in categorical_columns
        if name in _FILLED_CATEGORY_COLUMNS
    }
    return {"guarantee_percentage": 0.0, "created_by_x": "0"} | category_fill_values


def build_wide_profiles(
    extracts: Extracts, *, clean: bool = True, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the profiles for the wide dataset, which includes merchants and content languages."""
    return hourly_profiles(
        extracts, clean=clean, language=True, extra=["merchant_id", *extra]
    )


def join_hours(
    extracts: Extracts, profiles: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Join hourly metrics to profiles, adding the seconds, hours and whole days since ``start_date``.

    The metrics are read from the workspace's bucketed copy if one exists.
    """
    if bucketed_metrics := read_bucketed_metrics(extracts, workspace, "hourly_metrics"):
        return with_age_columns(
            bucketed_metrics.join(
                profiles,
                "hour_line",
                lambda df: _parse_timestamps(df, ["metrics_hour"]),
            )
        )
    metrics_df = extracts.read("hourly_metrics")
    parsed_df = _parse_timestamps(
        repartition_for_parallelism(metrics_df, "hour_line"), ["metrics_hour"]
    )
    return with_age_columns(
        skew_join(
            parsed_df,
            profiles,
            "frozen_placement_id",
            spread_by="hour_line",
            keys_from=metrics_df,
        )
    )


def with_age_columns(rows: DataFrame) -> DataFrame:
    """Add the seconds, hours and whole days from ``start_date`` to ``metrics_hour``."""
    rows = rows.withColumn(
        "seconds_interval", seconds_between(rows.start_date, rows.metrics_hour)
    )
    seconds = rows.seconds_interval
    return rows.withColumns(
        {
            "days_interval": seconds_to_days(seconds),
            "hours_interval": seconds_to_hours(seconds),
        }
    )


def build_interval_rows(extracts: Extracts) -> DataFrame:
    """Return the cleaned hourly dataset without writing it."""
    return join_hours(extracts, hourly_profiles(extracts))


def filter_trainable_rows(rows: DataFrame) -> DataFrame:
    """Keep the hourly rows usable for training: those with non-null ``impressions`` and ``hours_interval``."""
    # Use dropna because Spark would push an IS NOT NULL filter down to the scan and parse every timestamp twice.
    return rows.where("impressions IS NOT NULL").dropna(subset="hours_interval")


def run_interval_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    clean: bool,
    output_name: str,
) -> DataFrame:
    """Join hourly impressions to their placements, add the time since each started, and write the dataset.

    If ``clean`` is set, null categories are filled; otherwise rows containing nulls are dropped. The report
    written alongside the dataset counts unparseable timestamps.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    hourly_df = join_hours(extracts, hourly_profiles(extracts, clean=clean), workspace)
    return _write_dataset(hourly_df, INTERVAL_COLUMNS, clean, workspace, output_name)


def build_interval_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the hourly dataset with cleaning enabled, filling null categories with 'unknown_flag'."""
    return run_interval_dataset(
        spark, data_dir, work_dir, clean=True, output_name="interval_dataset"
    )


def build_interval_dataset_complete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the hourly dataset with cleaning disabled, keeping only complete rows."""
    return run_interval_dataset(
        spark, data_dir, work_dir, clean=False, output_name="interval_dataset_complete"
    )


def build_language_interval_dataset(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    clean: bool = True,
    language: bool = True,
    output_name: str = "language_interval_dataset",
) -> DataFrame:
    """Write the wide hourly dataset, with merchants, seconds since start and one row per content language."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    profiles_df = hourly_profiles(
        extracts, clean=clean, language=language, extra=["merchant_id"]
    )
    hourly_df = join_hours(extracts, profiles_df, workspace)
    return _write_dataset(
        hourly_df, get_wide_columns(language), clean, workspace, output_name
    )


def run_interval_dataset_from_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    clean: bool,
    output_name: str,
    hourly_dir: str = "hourly",
    placement_dir: str = "placement",
    content_dir: str = "content",
    properties_dir: str = "properties",
    swapped_hourly_dir: str | None = None,
) -> DataFrame:
    """Build the hourly dataset from four directories of headerless CSV files, quarantining malformed lines.

    Relative paths are resolved against ``data_dir``; a missing directory raises an error.
    ``swapped_hourly_dir`` holds additional hourly files with the hour column before the count. Nulls in
    placement lines are treated as zero, and duplicate lines and IDs are not deduplicated.
    """
    input_dirs = {
        "hourly": hourly_dir,
        "placement": placement_dir,
        "content": content_dir,
        "properties": properties_dir,
    }
    if swapped_hourly_dir:
        input_dirs["hourly_swapped"] = swapped_hourly_dir
    extracts = Extracts(spark, data_dir, input_dirs)
    workspace = Workspace(spark, work_dir)
    paths = {layout: extracts.locate(layout).path for layout in input_dirs}

    def ingest_extract(layout: str) -> DataFrame:
        lines_df = read_extract_lines(spark, paths[layout], layout)
        ingested_df = ingest_lines(
            lines_df,
            {layout: LAYOUTS[layout]},
            workspace,
            f"{output_name}/{layout}",
            layout == "placement",
        )
        return ingested_df.select(
            *LAYOUTS[layout].fields, F.xxhash64("file_name", "file_line").alias("line")
        )

    metrics_df, placements_df, contents_df, properties_df, *swapped_dfs = (
        map_concurrently(spark, ingest_extract, paths)
    )
    properties_df = properties_df.withColumnRenamed("line", "property_line")
    # Duplicate IDs fan out the profiles, so their size is unknown until they are materialized.
    profiles_df = materialize(
        _fill_profile_nulls(
            _join_dimensions(placements_df, contents_df, properties_df, repeats=True),
            clean,
        )
    )
    joined_df = skew_join(
        reduce(DataFrame.unionByName, swapped_dfs, metrics_df),
        profiles_df,
        "frozen_placement_id",
        spread_by="line",
    )
    return _write_dataset(
        with_age_columns(joined_df),
        INTERVAL_COLUMNS[len(HOUR_ORDER) :],
        clean,
        workspace,
        output_name,
    )


def get_wide_columns(language: bool = True) -> list[str]:
    return [
        *INTERVAL_COLUMNS,
        "merchant_id",
        *(["language_code"] if language else []),
        "seconds_interval",
    ]


def parse_schedule_times(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse each property line's start and end as timezone-naive timestamps, and flag lines that fail to parse.

    If ``strict`` is set, an unparseable value fails the job.
    """
    properties_df = Extracts(spark, data_dir).read(
        "placement_properties", "property_line", "start_date", "end_date"
    )
    return _parse_timestamps(
        properties_df, ["start_date", "end_date"], strict
    ).selectExpr(
        "property_line",
        "start_date AS start_time",
        "end_date AS end_time",
        "unreadable_start_date OR unreadable_end_date AS unreadable",
    )


def _join_dimensions(
    placements: DataFrame,
    contents: DataFrame,
    properties: DataFrame,
    repeats: bool = False,
) -> DataFrame:
    metadata_df = merge(
        placements, contents, "frozen_content_id", spread_by="frozen_placement_id"
    )
    parsed_properties_df = _parse_timestamps(properties, ["start_date", "end_date"])
    return skew_join(
        parsed_properties_df,
        materialize(metadata_df) if repeats else metadata_df,
        "frozen_placement_id",
        spread_by="property_line",
    )


def _fill_profile_nulls(profiles: DataFrame, clean: bool) -> DataFrame:
    return profiles.fillna(get_profile_fill_values(profiles.columns if clean else ()))


def _parse_timestamps(
    rows: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse string columns as timestamps, flagging non-null values that fail to parse in ``unreadable_<column>``."""
    flag_columns = {name: f"unreadable_{name}" for name in columns}
    not_null_exprs = {
        flag: F.expr(f"{name} IS NOT NULL") for name, flag in flag_columns.items()
    }
    parsed_df = rows.withColumns(
        not_null_exprs | {name: parse_time(rows[name], strict) for name in columns}
    )
    return parsed_df.withColumns(
        {
            flag: F.expr(f"{flag} AND {name} IS NULL")
            for name, flag in flag_columns.items()
        }
    )


def _write_dataset(
    rows: DataFrame,
    columns: Sequence[str],
    clean: bool,
    workspace: Workspace,
    name: str,
) -> DataFrame:
    if not name:
        raise ValueError("the data set needs an output name")
    parse_error_counts = Observation()
    flag_columns = [
        column for column in rows.columns if column.startswith("unreadable_")
    ]
    output_df = rows.observe(
        parse_error_counts,
        *(F.expr(f"count_if({flag}) AS {flag}") for flag in flag_columns),
    ).selectExpr(*columns)
    return workspace.output(name).write(
        output_df if clean else output_df.dropna(), parse_error_counts
    )
