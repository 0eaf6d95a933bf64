"""Isotonic calibration of raw classification scores into probabilities that match observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models.isotonic import MonotoneCurve
from slotcast.operators.joins import skew_join
from slotcast.operators.metrics import IS_SCORED
from slotcast.operators.splits import IS_HELD_OUT_PLACEMENT
from slotcast.plans.evaluation import RUN_KEYS
from slotcast.sources.files import Location
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Output, Workspace, materialize

_CALIBRATION_MODEL_PATH = "models/calibration"
_IS_CLASSIFICATION = "learning_type = 'classification'"


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    least_positive: int = 1,
) -> DataFrame:
    """Fit and save a calibration curve for each classification run, and evaluate it on held-out placements.

    A row is positive if its class is at least ``least_positive``. ``chance`` is the calibrated probability from an
    isotonic regression on placements whose id is not divisible by five, and is null for a run with no such placements.
    ``held_out_error`` is the run's Brier score (mean squared error) on the remaining placements.
    """
    score_counts_df, curve = _fit(
        Extracts(spark, data_dir), Workspace(spark, work_dir), least_positive
    )
    calibrated_df = materialize(curve.apply(score_counts_df, "prediction", "chance"))
    squared_error_sql = "held_out_positives * pow(1 - chance, 2) + (n_held_out - held_out_positives) * pow(chance, 2)"
    errors_df = calibrated_df.groupBy(*RUN_KEYS).agg(
        F.expr(
            f"try_divide(sum({squared_error_sql}), sum(n_held_out)) AS held_out_error"
        )
    )
    evaluated_df = skew_join(
        calibrated_df, materialize(errors_df), RUN_KEYS, spread_by="prediction"
    )
    return evaluated_df.select(
        *RUN_KEYS, "prediction", "n_fitted", "n_held_out", "chance", "held_out_error"
    )


def apply_calibration(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Apply a saved calibration model to every logged classification score, including those with no outcome yet.

    Uses the model in ``model_dir`` if given, which must exist. Otherwise uses the workspace's, fitting it if needed.
    ``chance`` is null for null scores and for runs that the model does not cover.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    model_output = (
        Output(Location(spark, model_dir))
        if model_dir
        else workspace.output(_CALIBRATION_MODEL_PATH)
    )
    if not (model_dir or model_output.current()):
        _fit(extracts, workspace, least_positive=1)
    predictions_df = (
        extracts.read("prediction_log").where(_IS_CLASSIFICATION).drop("learning_type")
    )
    return MonotoneCurve(model_output.read()).apply(
        predictions_df, "prediction", "chance"
    )


def _fit(
    extracts: Extracts, workspace: Workspace, least_positive: int
) -> tuple[DataFrame, MonotoneCurve]:
    """Fit and save the curve, excluding held-out placements. Return the counts per run and score, and the curve."""
    scored_df = extracts.read("prediction_log").where(
        f"{_IS_CLASSIFICATION} AND {IS_SCORED}"
    )
    count_aggs = []
    for role, has_role in (
        ("fitted", f"NOT {IS_HELD_OUT_PLACEMENT}"),
        ("held_out", IS_HELD_OUT_PLACEMENT),
    ):
        count_aggs.append(F.expr(f"count_if({has_role}) AS n_{role}"))
        count_aggs.append(
            F.expr(
                f"count_if({has_role} AND actual >= {least_positive}) AS {role}_positives"
            )
        )
    score_counts_df = materialize(
        scored_df.groupBy(*RUN_KEYS, F.expr("prediction + 0D AS prediction")).agg(
            *count_aggs
        )
    )
    curve = MonotoneCurve.fit(
        score_counts_df.where("n_fitted > 0"),
        "prediction",
        "n_fitted",
        "fitted_positives",
        RUN_KEYS,
    )
    return score_counts_df, MonotoneCurve(
        workspace.output(_CALIBRATION_MODEL_PATH).write(
            curve.steps, least_positive=least_positive
        )
    )
