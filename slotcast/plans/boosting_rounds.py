"""Classifier jobs that tune the number of boosting rounds.

Within the training chunks, placements whose id is divisible by five are held out with the role 'check'. A trial model
is trained for the maximum number of rounds on the other training rows and evaluated every tenth round. The earliest
round with the lowest holdout log loss is selected, and the final model is refitted with that many rounds on both roles.
Neither fit uses the validation chunks. A rerun with the same ``work_dir`` and training rows skips retraining the trial.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.labels import (
    DEFAULT_THRESHOLD,
    above_threshold,
    magnitude_class,
)
from slotcast.functions.literals import create_literal_df
from slotcast.models.boosting import BoostedTrees, Boosting
from slotcast.models.rounds import ValidationCurve
from slotcast.models.search import Ledger
from slotcast.operators.splits import DEFAULT_CHUNK_SIZE, IS_HELD_OUT_PLACEMENT
from slotcast.plans.chunked_training import ChunkedRows
from slotcast.plans.chunks import SMALL_CHUNK_SIZE
from slotcast.plans.classifiers import (
    DAILY_FEATURES,
    PLACEMENT_FEATURES,
    build_chunked_control_rows,
)
from slotcast.plans.model_reports import build_model_name, report_classifier, save_model
from slotcast.plans.training_set import FILE_ORDER, get_first_joined_store
from slotcast.session import together
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize

# Many rounds of shallow trees learn as much as a few deep ones, and overfit more slowly.
_LONG_RUN_DEFAULTS = {
    "learning_rate": Boosting.learning_rate,
    "max_depth": 2,
    "chunk_size": SMALL_CHUNK_SIZE,
}
_ID_COLUMNS = (*FILE_ORDER, "frozen_placement_id", "role", "label")


def run_threshold_rounds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    threshold: int,
    most_rounds: int,
    chunk_size: int = 100_000,
) -> DataFrame:
    """Tune the rounds for predicting whether an unseen placement exceeds ``threshold`` daily impressions, then refit.

    Trains on the first 75% of the chunks. ``curve`` holds a row's probability under the trial model after every tenth
    round, and ``probability`` comes from the final model. Each is null if its model had no training rows.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting = Boosting(most_rounds, max_depth, learning_rate)
    label = above_threshold(F.col("impressions"), threshold)
    rows = build_chunked_control_rows(
        extracts, workspace, PLACEMENT_FEATURES, label, chunk_size, "prefix75"
    )
    scored_df = _tune_rounds_and_refit(
        rows, boosting, workspace, f"threshold{threshold}", curve_of=F.lit(1)
    )
    return scored_df.select(*_ID_COLUMNS, "curve", "best_rounds", "probability")


def choose_boosting_rounds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tune up to 200 rounds on held-out placements for predicting more than ten daily impressions, then refit."""
    return run_threshold_rounds(
        spark,
        data_dir,
        work_dir,
        **_LONG_RUN_DEFAULTS,
        threshold=DEFAULT_THRESHOLD,
        most_rounds=200,
    )


def run_digit_rounds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    most_rounds: int,
    classes: int = 6,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Tune the rounds for predicting the order of magnitude of an unseen placement's daily impressions, then refit.

    Validates on every tenth chunk. ``predicted`` is the final model's class, or null if there were no training rows.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting = Boosting(most_rounds, max_depth, learning_rate)
    label = magnitude_class(F.col("impressions"), classes)
    rows = build_chunked_control_rows(
        extracts, workspace, DAILY_FEATURES, label, chunk_size, "mod10"
    )
    scored_df = _tune_rounds_and_refit(rows, boosting, workspace, f"digits{classes}")
    return scored_df.select(*_ID_COLUMNS, "best_rounds", "predicted")


def choose_digit_classifier_rounds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tune up to 50 rounds per class on held-out placements for the six-class model, then refit."""
    return run_digit_rounds(
        spark, data_dir, work_dir, **_LONG_RUN_DEFAULTS, most_rounds=50
    )


def _tune_rounds_and_refit(
    rows: ChunkedRows,
    boosting: Boosting,
    workspace: Workspace,
    job: str,
    curve_of: Column | None = None,
) -> DataFrame:
    """Tune and refit, save the loss curve, final model and report, and return the scored rows with ``best_rounds``."""
    spark = workspace.spark
    train_df = materialize(rows.training_cases())
    ledger = Ledger(
        workspace / "searches" / job,
        train_df,
        asdict(rows.features),
        IS_HELD_OUT_PLACEMENT,
    )
    is_held_out = F.expr(IS_HELD_OUT_PLACEMENT)
    curve = ValidationCurve.fit(
        train_df, is_held_out, rows.features, boosting, "count", ledger=ledger
    )
    model = BoostedTrees.fit(
        train_df, rows.features, "label", curve.best, classify=True, weight="count"
    )
    model_name = (
        f"{build_model_name(job, boosting)}_rounds{curve.best.trees}of{boosting.trees}"
    )
    examples_df = (
        rows.cases if curve_of is None else curve.with_chances(rows.cases, curve_of)
    )
    predictions_df, *_ = together(
        spark,
        lambda: rows.with_outputs(model.predict(examples_df)),
        lambda: save_model(
            model,
            workspace.output(f"models/{model_name}"),
            get_first_joined_store(workspace),
        ),
        lambda: workspace.output(f"curves/{model_name}").write(
            _build_loss_curve_df(spark, curve), best_rounds=curve.best.trees
        ),
    )
    scored_df = predictions_df.selectExpr(
        "*", "'full' AS population", "int(prediction) AS predicted"
    )
    report_classifier(
        scored_df, workspace.output(f"reports/{model_name}"), ["full"], per_chunk=True
    )
    role = F.expr(f"IF(role = 'train' AND {IS_HELD_OUT_PLACEMENT}, 'check', role)")
    return scored_df.withColumns({"role": role, "best_rounds": F.lit(curve.best.trees)})


def _build_loss_curve_df(spark: SparkSession, curve: ValidationCurve) -> DataFrame:
    losses_by_column = {
        "train_loss": curve.train_losses,
        "check_loss": curve.check_losses,
    }
    points = (
        {"rounds": rounds}
        | {name: losses[index] for name, losses in losses_by_column.items() if losses}
        for index, rounds in enumerate(curve.rounds)
    )
    return create_literal_df(
        spark, points, "rounds int, train_loss double, check_loss double"
    )
