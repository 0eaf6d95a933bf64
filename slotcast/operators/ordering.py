"""Global row numbers and running totals, computed without a single-partition sort.

The sort order is split into consecutive buckets. A window computes prefix sums within each bucket, and the
bucket totals, a much smaller table, are summed the same way to give each bucket its offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.operators.joins import repartition_for_window
from slotcast.sources.files import is_simple_scan, fits_broadcast_threshold
from slotcast.sources.workspace import materialize


def build_serial_buckets(df: DataFrame, serial_col: str) -> list[str]:
    """Return bucket expressions for a sort order that starts with a serial number, such as a line or chunk number.

    Buckets are derived from the number's leading bits, so no pass over the data is needed. A bucket spans
    2**16 numbers and a coarse bucket spans 2**24 buckets, regardless of how the numbers are distributed.
    """
    shifts = (16,) if fits_broadcast_threshold(df) else (40, 16)
    return [f"shiftright(bigint({quoted(serial_col)}), {shift})" for shift in shifts]


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    within: Sequence[str] = (),
    buckets: Sequence[str] | None = None,
    reused: bool = False,
) -> DataFrame:
    """Add running totals of SQL expressions, ordered by ``order_by`` and grouped by the non-null ``within`` columns.

    Each name in ``sum_exprs`` becomes the cumulative sum including the current row, and ``<name>_total`` the
    group total. ``buckets`` are SQL expressions, from coarse to fine, that must be non-decreasing in the
    sort order. If they are omitted, large input is range-partitioned into buckets of roughly equal size.

    Bucketed input is read twice, so large input is materialized unless it is a simple scan. Keep its schema narrow.
    With ``reused``, the result is cheap to re-read and callers need not materialize it. Large input is then written
    only once, along with its per-bucket prefix sums, and is joined to the bucket offsets on read.
    """
    materialize_sums = reused and bool(buckets) and not fits_broadcast_threshold(df)
    if buckets is not None:
        bucket_cols = {
            f"_bucket{level}": F.expr(bucket) for level, bucket in enumerate(buckets)
        }
        materialize_input = bucket_cols and not (
            materialize_sums or fits_broadcast_threshold(df) or is_simple_scan(df)
        )
        df = (materialize(df) if materialize_input else df).withColumns(bucket_cols)
    elif fits_broadcast_threshold(df):
        bucket_cols = {}
    else:
        # Range boundaries are resampled on every evaluation, so materialize the bucket assignment.
        bucket_cols = {"_bucket0": F.spark_partition_id()}
        df = materialize(
            df.repartitionByRange(*within, *order_by).withColumns(bucket_cols)
        )
    df = df.withColumns({name: F.expr(expr) for name, expr in sum_exprs.items()})
    prefix_sums_df = _with_prefix_sums(
        df, list(within), list(bucket_cols), order_by, list(sum_exprs), materialize_sums
    )
    result_df = prefix_sums_df.withColumns(
        {name: F.expr(f"{name}_before + {name}") for name in sum_exprs}
    )
    result_df = result_df.drop(*bucket_cols, *(f"{name}_before" for name in sum_exprs))
    return materialize(result_df) if reused and not materialize_sums else result_df


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    buckets: Sequence[str] | None = None,
    reused: bool = False,
) -> DataFrame:
    """Add ``row_no``, a consecutive 1-based row number in ``order_by`` order, and ``row_count``, the group size."""
    numbered_df = with_running_totals(
        df, order_by, {"row_no": "1L"}, within, buckets, reused
    )
    return numbered_df.withColumnRenamed("row_no_total", "row_count")


def _with_prefix_sums(
    df: DataFrame,
    within: list[str],
    bucket_cols: list[str],
    order_by: Sequence[str],
    sum_cols: list[str],
    materialize_sums: bool = False,
) -> DataFrame:
    """Add ``<name>_before``, the sum of the preceding rows in the group, and ``<name>_total``, the group total."""
    partition_cols = within + bucket_cols
    window_spec = (
        f"PARTITION BY {quoted(*partition_cols)} " if partition_cols else ""
    ) + f"ORDER BY {quoted(*order_by)}"

    def window_sum_sql(name: str, frame_end: str) -> str:
        return f"coalesce(sum({name}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}), 0)"

    prefix_sums = {
        f"{name}_before": F.expr(window_sum_sql(name, "1 PRECEDING"))
        for name in sum_cols
    }
    if not bucket_cols:
        totals = {
            f"{name}_total": F.expr(window_sum_sql(name, "UNBOUNDED FOLLOWING"))
            for name in sum_cols
        }
        return repartition_for_window(df, partition_cols).withColumns(
            prefix_sums | totals
        )
    local_sums_df = repartition_for_window(df, partition_cols).withColumns(prefix_sums)
    if materialize_sums:
        df = local_sums_df = materialize(local_sums_df)
    bucket_totals_df = df.groupBy(*partition_cols).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in sum_cols)
    )
    if len(bucket_cols) > 1:
        bucket_totals_df = materialize(bucket_totals_df)
    offsets_df = _with_prefix_sums(
        bucket_totals_df, within, bucket_cols[:-1], bucket_cols[-1:], sum_cols
    ).drop(*sum_cols)
    offsets_df = offsets_df.withColumnsRenamed(
        {f"{name}_before": f"{name}_offset" for name in sum_cols}
    )
    joined_df = local_sums_df.join(
        materialize(offsets_df) if materialize_sums else offsets_df, partition_cols
    )
    result_df = joined_df.withColumns(
        {
            f"{name}_before": F.expr(f"{name}_offset + {name}_before")
            for name in sum_cols
        }
    )
    return result_df.drop(*(f"{name}_offset" for name in sum_cols))
