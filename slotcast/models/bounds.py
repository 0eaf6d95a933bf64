"""Prediction intervals for counts in unseen groups, such as new placements.

Boosted trees predict log(1 + count). In-sample residuals underestimate the error, so residuals come from
group k-fold cross-validation: each fold is scored by a model trained on the other folds. Percentiles of these
out-of-fold residuals are added to the predictions of a final model trained on all rows.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.boosting import BoostedTrees, Boosting
from slotcast.models.examples import Features
from slotcast.models.stages import FittedStage
from slotcast.operators.joins import skew_join
from slotcast.session import map_concurrently
from slotcast.sources.files import Location
from slotcast.sources.workspace import drop_scratch_tables, materialize

DEFAULT_FOLDS = 3
# Log values and weights are quantized to this many steps per unit, so their sums don't depend on summation order.
_LOG_STEPS = 2**10
_WEIGHT_STEPS = 2**30
# Upper bound on the logarithm of a 64-bit count.
_MAX_LOG = 44


@dataclass(eq=False)
class Bounds(FittedStage):
    """Replaces the log-scale ``prediction`` with one non-negative count column per entry in ``offsets``."""

    offsets: Mapping[str, float]

    def save_state(self, location: Location) -> None:
        (location / "offsets.json").write_json(self.offsets)

    @classmethod
    def load_state(cls, location: Location) -> "Bounds":
        return cls((location / "offsets.json").read_json())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bound_cols = {
            name: F.expr(
                f"nvl2(prediction, expm1(least(greatest(prediction + {offset!r}D, 0), {_MAX_LOG})), NULL)"
            )
            for name, offset in self.offsets.items()
        }
        return dataset.withColumns(bound_cols).drop("prediction")


def fit_prediction_intervals(
    df: DataFrame,
    features: Features,
    count_col: str,
    group_col: str,
    percentiles: Sequence[int],
    boosting: Boosting,
    num_folds: int = DEFAULT_FOLDS,
) -> PipelineModel:
    """Fit a pipeline that adds one column per percentile (e.g. ``p10``). The columns are null if ``df`` is empty.

    Negative counts are clipped to 0. All rows are used, and every group has the same total weight. Otherwise,
    the error shared by all rows of a large group would dominate the intervals for every group.
    """
    if num_folds < 2 or not all(0 < percentile < 100 for percentile in percentiles):
        raise ValueError(
            "bounds need at least two folds, and percentiles between 0 and 100"
        )
    label = F.expr(
        f"rint(log1p(greatest({quoted(count_col)}, 0)) * {_LOG_STEPS}) / {_LOG_STEPS} AS label"
    )
    row_counts = materialize(
        df.groupBy(F.col(group_col).alias("_group"), *features.columns, label).agg(
            F.expr("count(*) AS _n")
        )
    )
    group_sizes = row_counts.groupBy("_group").agg(F.expr("sum(_n) AS _size"))
    weight_expr = f"ceil(_n / _size * {_WEIGHT_STEPS}) / {_WEIGHT_STEPS} AS _weight"
    fold_expr = f"pmod(xxhash64(_group), {num_folds}) AS _fold"
    examples = materialize(
        skew_join(row_counts, group_sizes, "_group").selectExpr(
            "*", weight_expr, fold_expr
        )
    )

    def fit_model(train_df: DataFrame) -> BoostedTrees:
        return BoostedTrees.fit(
            train_df, features, "label", boosting, classify=False, weight="_weight"
        )

    train_dfs = [examples.where(f"_fold <> {fold}") for fold in range(num_folds)]
    final_model, *fold_models = map_concurrently(
        df.sparkSession, fit_model, [examples, *train_dfs]
    )
    fold_predictions = (
        model.predict(examples.where(f"_fold = {fold}"))
        for fold, model in enumerate(fold_models)
    )
    offsets = _compute_error_percentiles(
        reduce(DataFrame.union, fold_predictions), sorted(percentiles)
    )
    drop_scratch_tables(row_counts, examples)
    return PipelineModel([*final_model.pipeline.stages, Bounds(offsets)])


def _compute_error_percentiles(
    scored: DataFrame, percentiles: Sequence[int]
) -> dict[str, float]:
    """Compute weighted percentiles of the residuals, or zeros if there are no residuals.

    The collected histogram has one row per quantized residual, so about 90,000 rows at most.
    """
    residual = F.expr(
        f"rint((label - least(greatest(prediction, 0), {_MAX_LOG})) * {_LOG_STEPS}) / {_LOG_STEPS}"
    )
    histogram = (
        scored.where("prediction IS NOT NULL")
        .groupBy(residual)
        .sum("_weight")
        .collect()
    )
    residuals, weights = zip(*sorted(histogram or [(0.0, 1.0)]))
    cumulative_weights = list(accumulate(weights))
    return {
        f"p{percentile}": residuals[
            bisect_left(cumulative_weights, cumulative_weights[-1] * percentile / 100)
        ]
        for percentile in percentiles
    }
