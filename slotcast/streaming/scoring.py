"""Streaming jobs that score incoming daily metric records.

A job restarted with the same ``work_dir`` resumes from its checkpoint and applies each batch exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models.boosting import Boosting
from slotcast.operators.metrics import accuracy, count_confusion_cells
from slotcast.operators.populations import IS_CONTROL
from slotcast.plans.classifiers import (
    materialize_control_profiles,
    open_incremental_classifier,
    label_metric_lines,
)
from slotcast.plans.population_models import full_model
from slotcast.plans.training_set import (
    FILE_ORDER,
    join_profiles,
    build_labelled_profiles,
)
from slotcast.session import together
from slotcast.sources.append_log import AppendLog
from slotcast.sources.files import Location
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize
from slotcast.streaming.arrivals import DEFAULT_BATCHES, process_available_batches
from slotcast.streaming.tables import METRIC_COLUMNS

_SCORED_SCHEMA = "metric_line bigint, property_line bigint, label int, predicted int"


class ScoreLog:
    """Append-only logs of scored rows and of per-batch confusion counts and accuracy."""

    def __init__(self, location: Location, schema: str = _SCORED_SCHEMA):
        self.rows = AppendLog(location / "scored", schema)
        self.confusion = AppendLog(
            location / "confusion",
            "batch string, actual bigint, predicted bigint, n bigint",
        )
        self.accuracy = AppendLog(
            location / "accuracy",
            "batch string, n bigint, correct bigint, accuracy double",
        )

    def append(self, batch: str, scored_df: DataFrame) -> None:
        self.rows.append(batch, scored_df)
        # Only a stream's last batch can be replayed, so the latest rows belong to this batch even after a restart.
        written_df = self.rows.latest().selectExpr(
            "bigint(label) AS actual", "double(predicted) AS prediction"
        )
        cells_df = count_confusion_cells(
            written_df.withColumn("batch", F.lit(batch)), ["batch"]
        )
        together(
            written_df.sparkSession,
            lambda: self.confusion.append(batch, cells_df),
            lambda: self.accuracy.append(batch, accuracy(cells_df, ["batch"])),
        )


def stream_score_metrics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score incoming daily metric records with a saved classifier, and store predicted and actual classes.

    All features are placement-level, so each profile is scored once and each batch only needs a join.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    model = full_model(extracts, workspace, model_dir)
    scored_df = model.predict(
        build_labelled_profiles(extracts, workspace).where(IS_CONTROL)
    )
    profiles_df = materialize(
        scored_df.selectExpr(
            "property_line", "frozen_placement_id", "int(prediction) AS predicted"
        )
    )
    state_dir = workspace / "streams" / "score_metrics"
    score_log = ScoreLog(state_dir)

    def score_batch(batch_df: DataFrame, batch: str) -> None:
        score_log.append(
            batch,
            join_profiles(label_metric_lines(batch_df), profiles_df).selectExpr(
                *FILE_ORDER, "label", "predicted"
            ),
        )

    process_available_batches(
        extracts, "placement_metrics", METRIC_COLUMNS, state_dir, score_batch, batches
    )
    return score_log.rows.read()


def stream_predict_then_learn(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trees_per_stage: int = Boosting.trees,
    max_depth: int = Boosting.max_depth,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score each incoming batch with the current classifier, then incrementally train it on that batch.

    Each control row's probability of ten or more impressions comes from a model not yet trained on
    that row; ``model_stages`` is the number of batches trained on so far. There is no prediction until
    the model has trained on one batch. Hyperparameter changes between runs apply only to future batches.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    profiles_df = materialize_control_profiles(extracts, workspace)
    state_dir = workspace / "streams" / "predict_then_learn"
    model = open_incremental_classifier(state_dir / "model")
    boosting = Boosting(trees_per_stage, max_depth)
    score_log = ScoreLog(
        state_dir, f"{_SCORED_SCHEMA}, probability double, model_stages int"
    )

    def score_and_train(batch_df: DataFrame, batch: str) -> None:
        # Scores are written before training, so a batch already in the model's stages is fully processed.
        if batch in model.stages:
            return
        labelled_df = label_metric_lines(batch_df)
        counts_df = materialize(
            labelled_df.groupBy("frozen_placement_id", "label").agg(
                F.expr("count(*) AS n")
            )
        )
        batch_profiles_df = profiles_df.join(
            counts_df, "frozen_placement_id", "left_semi"
        )
        probabilities_df = model.predict(batch_profiles_df).withColumnRenamed(
            "prediction", "probability"
        )
        prediction_exprs = [
            "int(probability > 0.5) AS predicted",
            "probability",
            f"{len(model.stages)} AS model_stages",
        ]
        score_log.append(
            batch,
            join_profiles(labelled_df, probabilities_df).selectExpr(
                *FILE_ORDER, "label", *prediction_exprs
            ),
        )
        model.learn(
            batch,
            profiles_df.join(counts_df, "frozen_placement_id"),
            "label",
            boosting,
            weight="n",
        )

    process_available_batches(
        extracts,
        "placement_metrics",
        METRIC_COLUMNS,
        state_dir,
        score_and_train,
        batches,
    )
    model.publish()
    return score_log.rows.read()
