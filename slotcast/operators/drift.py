"""Distribution drift between each period and all earlier periods combined.

Both metrics take value counts: one row per ``period``, ``column_name`` and ``category`` with its count ``n``.
For each period and column they return ``n``, ``n_earlier``, ``distance`` (null for the first period) and
``unseen_rows``, the number of rows whose value does not occur in any earlier period.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.operators.joins import skew_join
from slotcast.operators.ordering import with_running_totals
from slotcast.sources.workspace import materialize

_PERIOD_KEYS = ["column_name", "period_no"]
# Each window partition has at most one row per period, however frequent the value is in the source data.
_HISTORY_WINDOW = "PARTITION BY column_name, category ORDER BY period_no"


def compute_categorical_drift(counts_df: DataFrame) -> DataFrame:
    """Compute the total variation distance: half the sum of absolute differences in relative frequency.

    This equals the sum of the positive differences, so values absent from a period need no rows.
    """
    period_sizes_df, history_df = _with_historical_counts(counts_df)
    positive_diff_sql = (
        "IF(size_earlier > 0, greatest(n / size - earlier / size_earlier, 0), NULL)"
    )
    return _summarize_drift(
        history_df, F.expr(f"sum({positive_diff_sql})"), period_sizes_df
    )


def compute_numeric_drift(counts_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance: the maximum absolute difference between the two empirical CDFs."""
    period_sizes_df, history_df = _with_historical_counts(counts_df)
    intervals_df = history_df.selectExpr(
        "*",
        f"coalesce(lead(period_no) OVER ({_HISTORY_WINDOW}) - 1, periods) AS last_no",
    )
    forward_filled_df = intervals_df.selectExpr(
        "*", "explode(sequence(period_no, last_no)) AS later_no"
    ).selectExpr(
        "column_name",
        "later_no AS period_no",
        "category",
        "IF(later_no = period_no, n, 0) AS n",
        "IF(later_no = period_no, earlier, earlier + n) AS earlier",
    )
    cumulative_df = with_running_totals(
        materialize(forward_filled_df),
        ["category"],
        {"own": "n", "past": "earlier"},
        _PERIOD_KEYS,
    )
    return _summarize_drift(
        cumulative_df,
        F.expr("max(abs(own / own_total - try_divide(past, past_total)))"),
        period_sizes_df,
    )


def _with_historical_counts(counts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered periods with their sizes, and the counts with those and each value's ``earlier`` total."""
    counts_df = materialize(counts_df)
    periods_df = counts_df.groupBy("column_name", "period").agg(
        F.expr("sum(n) AS size")
    )
    cumulative_df = with_running_totals(
        materialize(periods_df),
        ["period"],
        {"period_no": "1L", "reached": "size"},
        ["column_name"],
    )
    period_sizes_df = materialize(
        cumulative_df.selectExpr(
            *_PERIOD_KEYS,
            "period",
            "size",
            "reached - size AS size_earlier",
            "period_no_total AS periods",
        )
    )
    joined_df = skew_join(
        counts_df, period_sizes_df, ["column_name", "period"], spread_by="category"
    )
    return period_sizes_df, joined_df.selectExpr(
        "*", f"sum(n) OVER ({_HISTORY_WINDOW}) - n AS earlier"
    )


def _summarize_drift(
    df: DataFrame, distance: Column, period_sizes_df: DataFrame
) -> DataFrame:
    unseen_count = F.expr("sum(IF(earlier = 0, n, 0)) AS unseen_rows")
    drift_df = (
        df.groupBy(*_PERIOD_KEYS)
        .agg(distance.alias("distance"), unseen_count)
        .join(period_sizes_df, _PERIOD_KEYS)
    )
    count_exprs = ["size AS n", "size_earlier AS n_earlier"]
    return drift_df.selectExpr(
        "period", "column_name", *count_exprs, "distance", "unseen_rows"
    )
