"""Reconciliation joins that expose mismatches between the extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.joins import merge, skew_join
from slotcast.sources.tables import Extracts


def join_metrics_left(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "frozen_placement_id",
    how: str = "left",
) -> DataFrame:
    """Join hourly metrics to placement properties, keeping unmatched metric rows by default."""
    extracts = Extracts(spark, data_dir)
    metrics_df = extracts.read(
        "hourly_metrics", "hour_line", "frozen_placement_id", "impressions"
    )
    properties_df = extracts.read(
        "placement_properties",
        "property_line",
        "frozen_placement_id",
        "site",
        "slot_names",
    )
    joined_df = merge(metrics_df, properties_df, key, how, spread_by="hour_line")
    return joined_df.selectExpr(
        "hour_line",
        "property_line",
        "frozen_placement_id",
        "impressions",
        "site",
        "slot_names",
    )


def join_content_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join placements to content, keeping unused content and the ``created_by`` column from both sides."""
    extracts = Extracts(spark, data_dir)
    placements_df = extracts.read(
        "placement_metadata",
        "frozen_content_id",
        "frozen_placement_id",
        "guarantee_percentage",
        "created_by",
    )
    contents_df = extracts.read(
        "content_metadata", "frozen_content_id", "component_name", "created_by"
    )
    return merge(
        placements_df,
        contents_df,
        "frozen_content_id",
        "right",
        spread_by="frozen_placement_id",
    )


def join_placements_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join placement properties and metadata, recording in ``found_in`` which side each row came from."""
    extracts = Extracts(spark, data_dir)
    properties_df = extracts.read(
        "placement_properties",
        "frozen_placement_id",
        "property_line",
        "site",
        "container_id",
    )
    metadata_df = extracts.read(
        "placement_metadata",
        "frozen_placement_id",
        "frozen_content_id",
        "guarantee_percentage",
    )
    flagged_metadata_df = metadata_df.selectExpr("*", "true AS in_metadata")
    return merge(
        properties_df,
        flagged_metadata_df,
        "frozen_placement_id",
        "full",
        spread_by="property_line",
    ).selectExpr(
        "frozen_placement_id",
        "property_line",
        "IF(property_line IS NULL, 'metadata', IF(in_metadata, 'both', 'properties')) AS found_in",
        "frozen_content_id",
        "guarantee_percentage",
        "site",
        "container_id",
    )


def join_language_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each property row to its content's version in the same language, using a null-safe join."""
    extracts = Extracts(spark, data_dir)
    properties_df = extracts.read(
        "placement_properties", "property_line", "frozen_placement_id", "language"
    )
    placements_df = extracts.read(
        "placement_metadata", "frozen_placement_id", "frozen_content_id"
    ).dropna()
    property_content_df = merge(
        properties_df, placements_df, "frozen_placement_id", spread_by="property_line"
    )
    matched_df = merge(
        property_content_df.withColumnRenamed("language", "language_code"),
        extracts.read("content_language"),
        ["frozen_content_id", "language_code"],
        null_keys_match=True,
        spread_by="property_line",
    )
    return matched_df.selectExpr(
        "property_line", "frozen_placement_id", "frozen_content_id", "language_code"
    )


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each training set join drops and adds.

    The row-level joins are not executed: all results are derived from per-placement row counts.
    """
    extracts = Extracts(spark, data_dir)
    placements_df = extracts.read(
        "placement_metadata", "frozen_placement_id", "frozen_content_id", "creative_id"
    )
    placements_df = placements_df.selectExpr("*", "1L AS placement_metadata")
    for table, key in (
        ("content_metadata", "frozen_content_id"),
        ("creative_metadata", "creative_id"),
    ):
        lookup_df = extracts.read(table, key).selectExpr(key, f"1L AS {table}")
        placements_df = skew_join(
            placements_df, lookup_df, key, "left", spread_by="frozen_placement_id"
        )
    metric_counts_df, property_counts_df = (
        extracts.read(table, "frozen_placement_id")
        .groupBy("frozen_placement_id")
        .agg(F.expr(f"count(*) AS {table}"))
        for table in ("placement_metrics", "placement_properties")
    )
    # For each placement with metrics, one column per table holds the number of matching rows.
    match_counts_df = metric_counts_df.join(
        property_counts_df, "frozen_placement_id", "left"
    ).join(placements_df, "frozen_placement_id", "left")

    step_exprs, rows_in_expr = [], "placement_metrics"
    for table in (
        "placement_properties",
        "placement_metadata",
        "content_metadata",
        "creative_metadata",
    ):
        rows_out_expr = f"{rows_in_expr} * coalesce({table}, 0)"
        step_exprs.append(
            f"({len(step_exprs) + 1} AS step, '{table}' AS joined_table, sum({rows_in_expr}) AS rows_in,"
            f" sum(IF({table} IS NULL, {rows_in_expr}, 0)) AS rows_unmatched, sum({rows_out_expr}) AS rows_out)"
        )
        rows_in_expr = rows_out_expr
    audit_df = match_counts_df.selectExpr(
        f"inline(array({', '.join(step_exprs)}))"
    ).fillna(0)
    rows_added_expr = "rows_out - rows_in + rows_unmatched AS rows_added"
    return audit_df.selectExpr(
        "step", "joined_table", "rows_in", "rows_unmatched", rows_added_expr, "rows_out"
    )
