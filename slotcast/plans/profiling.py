"""Data profiling reports for the extracts and derived datasets."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import create_literal_df
from slotcast.operators.populations import IS_CONTROL
from slotcast.operators.statistics import (
    compute_median_from_counts,
    compute_medians,
    compute_modes,
    compute_column_profile,
    rank_by_count,
    unpivot_columns,
    get_string_columns,
    value_counts,
)
from slotcast.plans.hourly import build_interval_rows
from slotcast.plans.training_set import (
    CATEGORICAL_FEATURES,
    placement_profiles,
    get_training_rows,
    with_line_counts,
)
from slotcast.session import map_concurrently
from slotcast.sources.tables import Extracts, nullify_non_finite
from slotcast.sources.workspace import Workspace, read_table, write_report, materialize

PROFILED_TABLES = (
    *(
        "placement_metrics",
        "hourly_metrics",
        "placement_metadata",
        "placement_properties",
    ),
    *("content_metadata", "creative_metadata", "content_language"),
)
MEASURES = {
    "placement_metrics": "impressions",
    "hourly_metrics": "impressions",
    "placement_metadata": "guarantee_percentage",
    "placement_properties": "bullseye",
}
HIGH_CARDINALITY_COLUMNS = (
    "container_id",
    "component_name",
    "component_display_name",
    "slot_names",
    "frozen_placement_id",
)
# Daily impression buckets. Bounds are exclusive, so a count equal to a bound falls in no bucket.
IMPRESSION_RANGES = {
    "<10": "seen < 10",
    "10-100": "seen > 10 AND seen < 100",
    "100-1000": "seen > 100 AND seen < 1000",
    "1000-10000": "seen > 1000 AND seen < 10000",
    "10000-100000": "seen > 10000 AND seen < 100000",
}


def profile_columns(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return the type, role and null count of every column in the extracts."""
    extracts = Extracts(spark, data_dir)
    return _describe_tables(
        spark, tables, lambda table: compute_column_profile(extracts.read(table))
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and the maximum of each measure, as used for imputation and scaling."""
    extracts = Extracts(spark, data_dir)

    def compute_table_median(table: str) -> DataFrame:
        return compute_medians(extracts.read(table, MEASURES[table]), [MEASURES[table]])

    return _describe_tables(spark, MEASURES, compute_table_median)


def column_modes(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return the mode and distinct count of every string column in the extracts."""
    extracts = Extracts(spark, data_dir)

    def compute_table_modes(table: str) -> DataFrame:
        df = extracts.read(table)
        return compute_modes(df, get_string_columns(df))

    return _describe_tables(spark, tables, compute_table_modes)


def explore_training_set(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table_dir: str | None = None,
) -> DataFrame:
    """Report the shape, value counts, control rows and impression ranges of a training table, in one pass.

    ``table_dir`` is the path of a saved training table; if omitted, the rows are joined from the extracts.
    Column types are written to a report in the workspace.
    """
    training_df = (
        nullify_non_finite(read_table(spark, table_dir))
        if table_dir
        else get_training_rows(Extracts(spark, data_dir))
    )
    with Workspace(spark, work_dir).output(
        "reports/training_set_columns"
    ).new_version() as version:
        write_report(version, types=dict(training_df.dtypes))
    range_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in IMPRESSION_RANGES.items()
    )
    # A row is counted once in each section where its item or amount is non-null.
    section_exprs = [
        "'shape', 'rows', NULL",
        "'weblab', weblab, NULL",
        f"'control', IF({IS_CONTROL}, 'rows', NULL), NULL",
        f"'range', CASE WHEN weblab IS NULL THEN NULL {range_clauses} END, NULL",
        *(
            f"'{name}', NULL, double({name})"
            for name in ("impressions", "container_id_label", "guarantee_percentage")
        ),
    ]
    stacked_df = (
        training_df.selectExpr("*", "coalesce(impressions, 0) AS seen")
        .selectExpr(
            f"stack({len(section_exprs)}, {', '.join(section_exprs)}) AS (section, item, amount)",
            "1L AS n",
        )
        .where("item IS NOT NULL OR amount IS NOT NULL")
    )
    default_rows = [
        {"section": "shape", "item": "columns", "n": len(training_df.columns)},
        *(
            {"section": section, "item": "rows", "n": 0}
            for section in ("shape", "control")
        ),
        *({"section": "range", "item": name, "n": 0} for name in IMPRESSION_RANGES),
    ]
    defaults_df = create_literal_df(
        spark, default_rows, "section string, item string, amount double, n bigint"
    )
    return (
        stacked_df.unionByName(defaults_df)
        .groupBy("section", "item", "amount")
        .agg(F.expr("sum(n) AS n"))
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of every categorical column in the training set."""
    columns = [*CATEGORICAL_FEATURES, "container_id", "weblab"]
    return rank_by_count(
        value_counts(
            _build_weighted_profiles(Extracts(spark, data_dir)), columns, weight="lines"
        )
    )


def impressions_by_placement_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly impressions by container type and placement age in days."""
    hourly_df = build_interval_rows(Extracts(spark, data_dir)).where(
        "impressions IS NOT NULL"
    )
    group_cols = ["container_type", "days_interval"]
    # Grouping sets count each group's rows both by impressions and by placement in a single pass.
    grouping_sets = [[*group_cols, "impressions"], [*group_cols, "frozen_placement_id"]]
    counts_df = materialize(
        hourly_df.groupingSets(
            grouping_sets, *group_cols, "impressions", "frozen_placement_id"
        ).agg(F.expr("count(*) AS n"))
    )
    placement_counts_df = (
        counts_df.where("impressions IS NULL")
        .groupBy(*group_cols)
        .agg(F.expr("count(*) AS placements"))
    )
    impression_stats_df = compute_median_from_counts(
        counts_df.where("impressions IS NOT NULL AND days_interval IS NOT NULL").drop(
            "frozen_placement_id"
        ),
        group_cols,
        "impressions",
        F.expr("sum(n) AS n"),
        F.expr("sum(n * impressions) AS impressions"),
        F.expr("sum(IF(impressions < 10, n, 0)) / sum(n) AS low_share"),
    )
    return impression_stats_df.join(placement_counts_df, group_cols).selectExpr(
        *group_cols,
        "n",
        "placements",
        "impressions",
        "median_value AS median_impressions",
        "low_share",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality, per extract and overall, to choose between one-hot and label encoding.

    HyperLogLog sketches with 2**14 registers have about 1% error; the overall row merges the per-extract sketches.
    """
    extracts = Extracts(spark, data_dir)
    columns = [
        "frozen_placement_id",
        "frozen_content_id",
        "container_id",
        *CATEGORICAL_FEATURES,
    ]
    placements_df = extracts.read(
        "placement_metrics", "extract_name", "frozen_placement_id"
    ).distinct()
    unpivoted_df = unpivot_columns(
        placements_df.join(placement_profiles(extracts), "frozen_placement_id"),
        columns,
        ["extract_name"],
    )
    # Hash the values first, because the sketch would ignore empty strings.
    sketch_expr = F.expr("hll_sketch_agg(xxhash64(category), 14) AS sketch")
    sketches_df = unpivoted_df.groupBy("column_name", "extract_name").agg(sketch_expr)
    grouped_sketches = sketches_df.groupingSets(
        [["column_name", "extract_name"], ["column_name"]],
        "column_name",
        "extract_name",
    )
    return grouped_sketches.agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate")
    )


def approx_impression_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of hourly impressions per site, with a relative rank error of at most 0.0001."""
    hourly_df = build_interval_rows(Extracts(spark, data_dir)).where(
        "impressions IS NOT NULL"
    )
    probabilities_sql = ", ".join(f"{percent / 100}D" for percent in percents)
    quantiles_df = hourly_df.groupBy("site").agg(
        F.expr("count(*) AS n"),
        F.expr(
            f"percentile_approx(impressions, array({probabilities_sql}), 10000) AS estimates"
        ),
    )
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, percents))}), estimates)) AS (pct, estimate)"
    return quantiles_df.selectExpr("site", "n", explode_expr).selectExpr(
        "site", "pct", "n", "estimate"
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, least_percent: float = 1.0
) -> DataFrame:
    """Find the heavy hitters in the training rows, to suggest imputation values and detect data skew.

    Counting profiles weighted by their metric row count is as cheap as a sketch, and gives exact results.
    """
    counts_df = materialize(
        value_counts(
            _build_weighted_profiles(Extracts(spark, data_dir)),
            HIGH_CARDINALITY_COLUMNS,
            weight="lines",
        )
    )
    total_rows = (
        counts_df.where("column_name = 'frozen_placement_id'")
        .selectExpr("sum(n)")
        .scalar()
    )
    frequencies_df = counts_df.withColumnRenamed("n", "estimate").withColumn(
        "total_rows", total_rows
    )
    return frequencies_df.where(f"100 * estimate >= {least_percent} * total_rows")


def _build_weighted_profiles(extracts: Extracts) -> DataFrame:
    return with_line_counts(
        placement_profiles(extracts),
        extracts.read("placement_metrics", "frozen_placement_id"),
    )


def _describe_tables(
    spark: SparkSession, tables: Iterable[str], describe: Callable[[str], DataFrame]
) -> DataFrame:
    summary_dfs = map_concurrently(
        spark,
        lambda table: describe(table).selectExpr(f"{table!r} AS table_name", "*"),
        tables,
    )
    return reduce(DataFrame.unionByName, summary_dfs)
