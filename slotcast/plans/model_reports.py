"""Model persistence and evaluation reports for the training jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.literals import create_literal_df
from slotcast.models.boosting import BoostedTrees, Boosting
from slotcast.operators.dictionaries import DictionaryStore
from slotcast.operators.metrics import (
    accuracy,
    build_classification_report,
    count_confusion_cells,
    build_confusion_matrix,
    compute_regression_metrics,
    rollup_confusion_cells,
    summarize_chunk_accuracy,
)
from slotcast.session import map_concurrently, together
from slotcast.sources.files import Location
from slotcast.sources.workspace import Output, write_report, write_table

DEFAULT_HYPERPARAMETERS = {
    "learning_rate": Boosting.learning_rate,
    "max_depth": Boosting.max_depth,
}


def build_model_name(job: str, boosting: Boosting) -> str:
    """Build a model name from the job and its hyperparameters. Each saved version adds a timestamp."""
    return f"{job}_rate{boosting.learning_rate}_depth{boosting.max_depth}"


def build_staged_model_name(job: str, boosting: Boosting) -> str:
    """Add the tree count to the model name. Staged models resume from their directory, so each config needs its own."""
    return f"{build_model_name(job, boosting)}_trees{boosting.trees}"


def save_model(
    model: BoostedTrees, output: Output, labels: DictionaryStore | None = None, **notes
) -> None:
    """Save a new model version with its container ``labels`` and preprocessing metadata (``notes``)."""
    with output.new_version() as version:
        tasks = [lambda: model.save(version)]
        if labels:
            tasks.append(lambda: save_labels(labels, version))
        together(version.spark, *tasks)
        (version / "notes.json").write_json(notes)


def save_labels(labels: DictionaryStore, version: Location) -> None:
    """Save the container label encoding alongside a model that uses it as a feature."""
    DictionaryStore(version / "labels").adopt(labels, "container_id")


def read_model_notes(version: Location) -> dict:
    return (version / "notes.json").read_json()


def load_model(spark: SparkSession, path: str, labels: DictionaryStore) -> BoostedTrees:
    """Load the current version of the daily model at ``path``, or the version it points to. Raise if it is missing.

    The model's container labels are imported into the ``labels`` store, so rows are encoded as they were in training.
    """
    version = Output(Location(spark, path)).require()
    labels.adopt(DictionaryStore(version / "labels"), "container_id")
    return BoostedTrees.load(version)


def report_classifier(
    scored_df: DataFrame,
    output: Output,
    populations: Sequence[str],
    per_chunk: bool = False,
) -> None:
    """Evaluate the validation chunks of rows with ``population``, ``chunk_no``, ``role``, ``label`` and ``predicted``.

    Per-chunk accuracy is saved as a table; ``per_chunk`` also saves each chunk's confusion matrix and classification
    report. The report holds the confusion matrix and classification report across all chunks, and the mean accuracy.
    """
    group_cols = ["population"]
    chunk_cols = ["population", "chunk_no"]
    validation_df = scored_df.where("role = 'validate'")
    predictions_df = validation_df.selectExpr(
        *chunk_cols, "bigint(label) AS actual", "double(predicted) AS prediction"
    )
    with output.new_version() as version:
        cells_df = write_table(
            count_confusion_cells(predictions_df, chunk_cols), version / "cells"
        )
        tables = {"chunk_accuracy": accuracy(cells_df, chunk_cols)}
        if per_chunk:
            tables |= {
                "chunk_confusion": build_confusion_matrix(cells_df, chunk_cols),
                "chunk_classes": build_classification_report(cells_df, chunk_cols),
            }
        # A population without a validation chunk still gets a row, with a null mean.
        populations_df = create_literal_df(
            version.spark,
            ({"population": name} for name in populations),
            "population string",
        )
        accuracy_df = tables["chunk_accuracy"].unionByName(
            populations_df, allowMissingColumns=True
        )
        summaries = {
            "accuracy": summarize_chunk_accuracy(accuracy_df, group_cols),
            "confusion": build_confusion_matrix(
                rollup_confusion_cells(cells_df, group_cols), group_cols
            ),
            "classes": build_classification_report(cells_df, group_cols),
        }
        publish(version, tables, summaries)


def report_classes(
    scored_df: DataFrame,
    output: Output,
    by: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the confusion matrix and classification report for rows with ``label``, ``prediction`` and count ``n``."""
    predictions_df = scored_df.selectExpr(
        by, "bigint(label) AS actual", "bigint(prediction) AS predicted", "n"
    )
    with output.new_version() as version:
        cells_df = write_table(
            rollup_confusion_cells(predictions_df, [by]), version / "cells"
        )
        publish(
            version,
            tables or {},
            {
                "confusion": build_confusion_matrix(cells_df, [by]),
                "classes": build_classification_report(cells_df, [by]),
            },
        )


def report_regressor(
    scored_df: DataFrame, output: Output, by: Sequence[str] = ()
) -> None:
    """Evaluate rows with ``chunk_no``, ``role``, ``actual`` and ``prediction``.

    Per-chunk R-squared is saved as a table, and per-role R-squared is written to the report.
    """
    group_cols = [*by, "role"]
    with output.new_version() as version:
        tables = {
            "chunk_fit": compute_regression_metrics(
                scored_df, [*group_cols, "chunk_no"]
            )
        }
        publish(
            version, tables, {"fit": compute_regression_metrics(scored_df, group_cols)}
        )


def publish(
    version: Location,
    tables: Mapping[str, DataFrame],
    summaries: Mapping[str, DataFrame],
) -> None:
    """Write ``tables`` (which grow with the data) as Parquet and ``summaries`` (a row per role or class) as a report."""

    def collect_or_write(name: str) -> list[dict] | None:
        if name in summaries:
            return [row.asDict() for row in sorted(summaries[name].collect(), key=str)]
        tables[name].write.parquet((version / name).path)
        return None

    results = map_concurrently(version.spark, collect_or_write, [*summaries, *tables])
    write_report(version, **dict(zip(summaries, results)))
