"""Distributed isotonic regression (non-decreasing least squares) for any number of points and groups.

The points are range-partitioned, and each task runs the pool adjacent violators algorithm (PAVA) to produce constant
*steps*. Adjacent ranges are then merged pairwise in a binary tree. Both sides of a merge are already monotonic, so
the merge creates one new step at the boundary, pooling the left steps above its level and the right steps below it.
That level is computed from running totals over the steps whose levels overlap. No task holds more than one range,
and the fitted curve remains a DataFrame.

Noisy data yields few steps. While they fit in half as many ranges, PAVA is rerun on them to skip merge tree levels.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.operators.joins import skew_join
from slotcast.operators.ordering import with_row_numbers, with_running_totals
from slotcast.sources.files import fits_broadcast_threshold
from slotcast.sources.workspace import drop_scratch_tables, materialize

POINTS_PER_RANGE = 2**18
_STEP_COLUMNS = ("step_no", "first", "last", "level", "next_first", "next_level")


@dataclass(frozen=True)
class MonotoneCurve:
    """An isotonic fit stored as ``steps``, numbered by ``step_no``, each with a constant ``level`` from ``first`` to ``last``.

    ``next_first`` and ``next_level`` refer to the following step. Any other columns are grouping keys, with
    one curve per group. The DataFrame can be saved and used to reconstruct the curve.
    """

    steps: DataFrame

    @classmethod
    def fit(
        cls,
        points_df: DataFrame,
        feature: str,
        weight: str,
        target_sum: str,
        group_cols: Sequence[str] = (),
        points_per_range: int = POINTS_PER_RANGE,
    ) -> "MonotoneCurve":
        """Fit the curve on a materialized DataFrame with one row per group and non-null ``feature`` value.

        The ``weight`` column holds each value's row count (positive), and ``target_sum`` the sum of its targets.
        """
        source_cols = {
            "first": feature,
            "last": feature,
            "weight": weight,
            "total": target_sum,
        }
        projected_df = points_df.selectExpr(
            *map(quoted, group_cols),
            *(f"double({quoted(old)}) AS {new}" for new, old in source_cols.items()),
        )
        num_ranges = max(1, math.ceil(projected_df.count() / points_per_range))
        steps_df = _pool_within_ranges(projected_df, list(group_cols), num_ranges)
        while (
            num_ranges > 1
            and (required_ranges := math.ceil(steps_df.count() / points_per_range))
            <= num_ranges // 2
        ):
            previous_df = steps_df
            steps_df = _pool_within_ranges(
                steps_df.drop("range_no"), list(group_cols), required_ranges
            )
            num_ranges = required_ranges
            drop_scratch_tables(previous_df)
        for height in range((num_ranges - 1).bit_length()):
            steps_df = _merge_adjacent_ranges(steps_df, list(group_cols), height)
        numbered_df = with_row_numbers(
            steps_df, ["first"], group_cols
        ).withColumnRenamed("row_no", "step_no")
        current_df = _materialize_if_large(
            numbered_df.select(
                *group_cols,
                "step_no",
                "first",
                "last",
                F.expr("total / weight AS level"),
            )
        )
        next_df = current_df.selectExpr(
            *group_cols,
            "step_no - 1 AS step_no",
            "first AS next_first",
            "level AS next_level",
        )
        return cls(current_df.join(next_df, [*group_cols, "step_no"], "left"))

    def apply(self, df: DataFrame, feature: str, output_col: str) -> DataFrame:
        """Add the fitted value as ``output_col``, interpolating linearly between steps and clamping outside their range.

        The result is null for a null feature or a group with no fitted curve. ``df`` is scanned twice.
        """
        group_cols = [name for name in self.steps.columns if name not in _STEP_COLUMNS]
        keyed_df = df.withColumn("_value", F.expr(f"double({quoted(feature)}) + 0D"))
        values_df = (
            keyed_df.select(*group_cols, "_value")
            .dropna()
            .distinct()
            .withColumn("is_asked", F.lit(True))
        )
        starts_df = self.steps.select(
            *group_cols, F.expr("first AS _value"), F.expr("false AS is_asked")
        )
        step_counts_df = with_running_totals(
            starts_df.union(values_df),
            ["_value", "is_asked"],
            {"passed": "bigint(NOT is_asked)"},
            group_cols,
        )
        assigned_df = step_counts_df.where("is_asked").select(
            *group_cols, "_value", F.expr("greatest(passed, 1) AS step_no")
        )
        # Halve before subtracting so that the difference between two finite values cannot overflow.
        fraction_sql = "coalesce(try_divide(_value / 2 - last / 2, next_first / 2 - last / 2), 0.5)"
        level_sql = f"IF(_value > last AND next_first IS NOT NULL, level + (next_level - level) * {fraction_sql}, level)"
        joined_df = skew_join(
            _materialize_if_large(assigned_df),
            self.steps,
            [*group_cols, "step_no"],
            spread_by="_value",
        )
        levels_df = _materialize_if_large(
            joined_df.select(*group_cols, "_value", F.expr(level_sql).alias(output_col))
        )
        return skew_join(keyed_df, levels_df, [*group_cols, "_value"], "left").select(
            *map(quoted, [*df.columns, output_col])
        )


def _materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it fits the broadcast threshold, where recomputing is cheaper than writing."""
    return df if fits_broadcast_threshold(df) else materialize(df)


def _pool_within_ranges(
    points_df: DataFrame, group_cols: list[str], num_ranges: int
) -> DataFrame:
    """Run PAVA on each range partition and return the resulting steps, tagged with ``range_no``."""

    def pool_adjacent_violators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps, schema = [], None
        for batch in batches:
            schema = batch.schema
            for *group, first, last, weight, total in zip(*batch.to_pydict().values()):
                while (
                    steps
                    and steps[-1][:-4] == group
                    and steps[-1][-1] / steps[-1][-2] >= total / weight
                ):
                    *_, first, _, previous_weight, previous_total = steps.pop()
                    weight = weight + previous_weight
                    total = total + previous_total
                steps.append([*group, first, last, weight, total])
        if steps:
            yield pa.record_batch(list(zip(*steps)), schema=schema)

    sorted_df = points_df.repartitionByRange(
        num_ranges, *group_cols, "first"
    ).sortWithinPartitions(*group_cols, "first")
    return materialize(
        sorted_df.mapInArrow(pool_adjacent_violators, points_df.schema).withColumn(
            "range_no", F.spark_partition_id()
        )
    )


def _merge_adjacent_ranges(
    steps_df: DataFrame, group_cols: list[str], height: int
) -> DataFrame:
    """Merge monotonic runs of ``2 ** height`` ranges pairwise into monotonic runs of twice as many ranges."""
    pair_keys = [*group_cols, "pair_no"]
    paired_df = steps_df.selectExpr(
        "*",
        "total / weight AS level",
        f"shiftright(range_no, {height + 1}) AS pair_no",
        f"getbit(range_no, {height}) = 1 AS is_right",
    )
    boundary_aggs = F.expr("max(IF(is_right, NULL, level)) AS top"), F.expr(
        "min(IF(is_right, level, NULL)) AS bottom"
    )
    violations_df = materialize(
        paired_df.groupBy(*pair_keys).agg(*boundary_aggs).where("top > bottom")
    )
    if violations_df.isEmpty():
        drop_scratch_tables(violations_df)
        return steps_df

    overlap_df = materialize(
        skew_join(paired_df, violations_df, pair_keys, spread_by="first").where(
            "level BETWEEN bottom AND top"
        )
    )
    # As the candidate level increases, right steps enter the pooled step and left steps drop out.
    sum_exprs = {
        f"{name}_moved": f"IF(is_right, {name}, -{name})"
        for name in ("weight", "total")
    }
    sum_exprs |= {
        f"{name}_left": f"IF(is_right, 0, {name})" for name in ("weight", "total")
    }
    is_lower_bound = "total_left_total + total_moved >= level * (weight_left_total + weight_moved) AND level < top"
    totals_by_pair = with_running_totals(
        overlap_df, ["level", "first"], sum_exprs, pair_keys
    ).groupBy(*pair_keys)
    cutoffs_df = materialize(
        totals_by_pair.agg(F.expr(f"max(IF({is_lower_bound}, level, bottom)) AS cut"))
    )

    is_pooled = "coalesce(IF(is_right, level <= cut, level > cut), false)"
    to_pool_df = skew_join(overlap_df, cutoffs_df, pair_keys, spread_by="first").where(
        is_pooled
    )
    pooled_df = to_pool_df.groupBy(*pair_keys).agg(
        *(F.expr(f"min({name}) AS {name}") for name in ("range_no", "first")),
        F.expr("max(last) AS last"),
        *(F.expr(f"sum({name}) AS {name}") for name in ("weight", "total")),
    )
    unchanged_df = skew_join(
        paired_df, cutoffs_df, pair_keys, "left", spread_by="first"
    ).where(f"NOT {is_pooled}")
    merged_df = materialize(
        unchanged_df.select(*steps_df.columns).union(
            pooled_df.select(*steps_df.columns)
        )
    )
    drop_scratch_tables(steps_df, violations_df, overlap_df, cutoffs_df)
    return merged_df
