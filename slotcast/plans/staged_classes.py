"""A multiclass classifier trained incrementally, one chunk at a time."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.labels import class_count, label_by_rule
from slotcast.models.boosting import Boosting
from slotcast.models.growing import IncrementalModel, softmax_loss
from slotcast.operators.dictionaries import DictionaryStore
from slotcast.operators.joins import skew_join
from slotcast.operators.splits import DEFAULT_CHUNK_SIZE
from slotcast.plans.chunked_training import ChunkedRows
from slotcast.plans.classifiers import DAILY_FEATURES, build_chunked_control_rows
from slotcast.plans.model_reports import report_classifier, build_staged_model_name
from slotcast.plans.training_set import (
    FILE_ORDER,
    get_or_build_fill_after_table,
    get_first_joined_store,
)
from slotcast.sources.files import Location
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize


def run_classifier_by_chunk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    trees_per_stage: int = Boosting.trees,
    label_rule: str = "class6",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a classifier incrementally, checkpointing after each chunk, and validate it on every tenth chunk.

    Return each control row's predicted class at every stage and its final class probabilities. The step
    size decays with each stage, so that no chunk dominates the earlier ones. A restart with the same
    settings resumes from the last saved stage. If ``model_dir`` is given, that model is only evaluated.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting = Boosting(trees_per_stage, max_depth, learning_rate)
    loss = softmax_loss(class_count(label_rule))
    model_name = build_staged_model_name(f"{label_rule}_by_chunk{chunk_size}", boosting)
    label_store = get_first_joined_store(workspace)
    if model_dir:
        model = IncrementalModel(Location(spark, model_dir), loss)
        label_store.adopt(
            DictionaryStore(Location(spark, model_dir) / "labels"), "container_id"
        )
        rows = _build_chunked_rows(extracts, workspace, label_rule, chunk_size)
    else:
        rows = _build_chunked_rows(extracts, workspace, label_rule, chunk_size)
        model_location = workspace / "models" / model_name
        DictionaryStore(model_location / "labels").adopt(label_store, "container_id")
        model = IncrementalModel(model_location, loss, DAILY_FEATURES)
        _train_on_chunks(model, rows, boosting)

    argmax_expr = "transform(predictions, chances -> int(array_position(chances, array_max(chances)) - 1))"
    predictions_df = model.predict_by_stage(rows.cases).selectExpr(
        *rows.key,
        f"IF(size(predictions) > 0, {argmax_expr}, NULL) AS predictions",
        "try_element_at(predictions, -1) AS probabilities",
    )
    scored_df = skew_join(
        rows.lines, materialize(predictions_df), rows.key, spread_by="metric_line"
    )
    final_stage_df = scored_df.selectExpr(
        "*", "'full' AS population", "try_element_at(predictions, -1) AS predicted"
    )
    report_classifier(
        final_stage_df,
        workspace.output(f"reports/{model_name}"),
        ["full"],
        per_chunk=True,
    )
    return scored_df.select(
        *FILE_ORDER, "chunk_no", "role", "label", "predictions", "probabilities"
    )


def boost_digit_classifier_by_chunk(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally train a six-class model of daily impressions on nine of ten chunks, and validate on the last."""
    workspace = Workspace(spark, work_dir)
    chunk_size = max(
        1,
        math.ceil(
            get_or_build_fill_after_table(Extracts(spark, data_dir), workspace).count()
            / 10
        ),
    )
    return run_classifier_by_chunk(
        spark,
        data_dir,
        workspace.location.path,
        learning_rate=Boosting.learning_rate,
        max_depth=3,
        chunk_size=chunk_size,
    )


def _build_chunked_rows(
    extracts: Extracts, workspace: Workspace, label_rule: str, chunk_size: int
) -> ChunkedRows:
    label = label_by_rule(label_rule, F.col("impressions"))
    return build_chunked_control_rows(
        extracts, workspace, DAILY_FEATURES, label, chunk_size, "mod10"
    )


def _train_on_chunks(
    model: IncrementalModel, rows: ChunkedRows, boosting: Boosting
) -> None:
    counts_df = (
        rows.lines.where("role = 'train'")
        .groupBy("chunk_no", *rows.key, "label")
        .count()
    )
    # Sort by chunk so that each training stage reads only its own chunk's files.
    train_df = materialize(
        counts_df.join(rows.cases, rows.key).orderBy("chunk_no", *rows.key)
    )
    for chunk_no in range(1, (train_df.agg(F.max("chunk_no")).first()[0] or 0) + 1):
        chunk_df = train_df.where(train_df.chunk_no == chunk_no)
        stage_weight = (len(model.stages) + 1) ** -0.5
        model.learn(
            f"chunk {chunk_no}",
            chunk_df,
            "label",
            boosting,
            weight="count",
            share=stage_weight,
        )
    model.publish()
