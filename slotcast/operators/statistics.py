"""Exact column counts, medians and modes. Values are aggregated into counts before any sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from slotcast.functions.literals import create_literal_df, quoted
from slotcast.operators.ordering import with_row_numbers, with_running_totals


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns; all others are treated as categorical."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    data_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and its value as ``category``."""
    stack_args = ", ".join(
        f"{name!r}, CAST({quoted(name)} AS {data_type})" for name in columns
    )
    return df.selectExpr(
        *map(quoted, keep),
        f"stack({len(columns)}, {stack_args}) AS (column_name, category)",
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    data_type: str = "string",
) -> DataFrame:
    """Return the count ``n`` for each ``column_name`` and non-null ``category``, weighted by ``weight`` if given."""
    unpivoted_df = unpivot_columns(
        df, columns, [weight] if weight else [], data_type
    ).where("category IS NOT NULL")
    return unpivoted_df.groupBy("column_name", "category").agg(
        F.expr(f"sum({weight or '1L'}) AS n")
    )


def rank_by_count(counts_df: DataFrame) -> DataFrame:
    """Add a 1-based ``rank_no`` per column to value counts, most frequent first, with ties broken by ``category``."""
    ranked_df = with_row_numbers(
        counts_df.withColumn("_rarity", F.expr("-n")),
        ["_rarity", "category"],
        ["column_name"],
    )
    return ranked_df.selectExpr(*counts_df.columns, "row_no AS rank_no")


def compute_median_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's exact ``median_value`` from one row per distinct ``value_col`` value with its count ``n``.

    For an even number of values, the middle two are averaged. ``extra_aggs`` are additional aggregates to compute.
    """
    cumulative_df = with_running_totals(
        counts_df, [value_col], {"reached": "n"}, within=group_cols
    )
    lower_median = f"min({value_col}) FILTER (WHERE 2 * reached >= reached_total)"
    upper_median = f"min({value_col}) FILTER (WHERE 2 * reached > reached_total)"
    return cumulative_df.groupBy(*group_cols).agg(
        F.expr(f"{lower_median} / 2 + {upper_median} / 2 AS median_value"), *extra_aggs
    )


def compute_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each column's non-null count ``n``, exact ``median_value`` and ``max_value``."""
    counts_df = value_counts(df, columns, weight, "double").unionByName(
        _zero_counts(df, columns, "double")
    )
    extra_aggs = F.expr("sum(n) AS n"), F.expr("max(category) AS max_value")
    summary_df = compute_median_from_counts(
        counts_df, ["column_name"], "category", *extra_aggs
    )
    return summary_df.select("column_name", "n", "median_value", "max_value")


def compute_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``mode_value`` (the smallest if tied), its count ``n``, and ``distinct_values``."""
    counts_df = value_counts(df, columns).unionByName(
        _zero_counts(df, columns, "string")
    )
    return counts_df.groupBy("column_name").agg(
        F.expr("min(struct(-n, category)).category AS mode_value"),
        F.expr("max(n) AS n"),
        F.expr("count(category) AS distinct_values"),
    )


def compute_column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, role and null count, computed in a single pass."""
    numeric_cols = get_numeric_columns(df)
    structs_sql = ", ".join(
        f"({name!r} AS column_name, {position} AS column_no, {data_type!r} AS data_type,"
        f" '{'numeric' if name in numeric_cols else 'categorical'}' AS role,"
        f" count(*) AS n_rows, count(*) - count({quoted(name)}) AS null_count)"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    profile_df = df.selectExpr(f"inline(array({structs_sql}))")
    return profile_df.selectExpr(
        "*", "null_count > 0 AS any_null", "null_count = n_rows AS all_null"
    )


def _zero_counts(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Return a zero-count row per column, so that columns with no non-null values still appear in the result."""
    zero_rows = ({"column_name": name, "n": 0} for name in columns)
    return create_literal_df(
        df.sparkSession,
        zero_rows,
        f"column_name string, category {data_type}, n bigint",
    )
