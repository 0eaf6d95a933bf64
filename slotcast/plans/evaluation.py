"""Model evaluation reports computed from the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.nulls import MISSING
from slotcast.operators.joins import skew_join
from slotcast.operators.metrics import (
    IS_SCORED,
    accuracy,
    build_classification_report,
    count_confusion_cells,
    build_confusion_matrix,
    prediction_ranges,
    compute_regression_metrics,
    summarize_chunk_accuracy,
)
from slotcast.operators.ordering import with_running_totals
from slotcast.sources.growing_tables import SegmentedTable, collect_distinct_names
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize

RUN_KEYS = ("run_name",)
CHUNK_KEYS = ("run_name", "chunk_no")
CHUNK_ACCURACY_SCHEMA = (
    "run_name string, chunk_no bigint, n bigint, correct bigint, accuracy double"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full confusion matrix for each classification run, summed over its chunks."""
    return build_confusion_matrix(
        count_confusion_cells(
            _read_prediction_log(spark, data_dir, "classification"), RUN_KEYS
        ),
        RUN_KEYS,
    )


def confusion_matrix_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confusion matrix for each scored chunk, covering the classes present in that chunk."""
    return build_confusion_matrix(
        count_confusion_cells(
            _read_prediction_log(spark, data_dir, "classification"), CHUNK_KEYS
        ),
        CHUNK_KEYS,
    )


def accuracy_by_chunk(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the per-chunk accuracy of each run, skipping runs that are already saved."""
    predictions_df = _read_prediction_log(spark, data_dir, "classification")
    run_names = collect_distinct_names(predictions_df, "run_name")
    accuracy_table = SegmentedTable(
        Workspace(spark, work_dir) / "chunk_accuracy", CHUNK_ACCURACY_SCHEMA
    )
    accuracy_table.append_each(
        accuracy(count_confusion_cells(predictions_df, CHUNK_KEYS), CHUNK_KEYS),
        "run_name",
        run_names,
    )
    return accuracy_table.read(run_names)


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classification runs by unweighted mean chunk accuracy and by pooled accuracy."""
    predictions_df = _read_prediction_log(spark, data_dir, "classification")
    chunk_accuracy_df = accuracy(
        count_confusion_cells(predictions_df, CHUNK_KEYS), CHUNK_KEYS
    )
    return summarize_chunk_accuracy(
        chunk_accuracy_df.unionByName(
            predictions_df.select(*RUN_KEYS), allowMissingColumns=True
        ),
        RUN_KEYS,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with accuracy and averages, for each run."""
    return build_classification_report(
        count_confusion_cells(
            _read_prediction_log(spark, data_dir, "classification"), RUN_KEYS
        ),
        RUN_KEYS,
    )


def classification_report_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a classification report for each scored chunk, to show where performance on a class degrades."""
    return build_classification_report(
        count_confusion_cells(
            _read_prediction_log(spark, data_dir, "classification"), CHUNK_KEYS
        ),
        CHUNK_KEYS,
    )


def accuracy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's per-site accuracy with the majority-class baseline.

    A placement's site is taken from its first property line, so the join does not duplicate scored rows.
    """
    properties_df = Extracts(spark, data_dir).read(
        "placement_properties", "property_line", "frozen_placement_id", "site"
    )
    sites_df = properties_df.groupBy("frozen_placement_id").agg(
        F.expr("min_by(site, property_line) AS site")
    )
    confusion_counts_df = count_confusion_cells(
        _read_prediction_log(spark, data_dir, "classification"),
        [*RUN_KEYS, "frozen_placement_id"],
    )
    class_counts_df = (
        confusion_counts_df.join(sites_df, "frozen_placement_id", "left")
        .fillna({"site": MISSING})
        .groupBy(*RUN_KEYS, "site", "actual")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(IF(predicted = actual, n, 0)) AS correct"),
            F.expr("sum(IF(predicted > actual, n, 0)) AS too_high"),
        )
    )
    return class_counts_df.groupBy(*RUN_KEYS, "site").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(correct) / sum(n) AS accuracy"),
        F.expr("sum(too_high) / sum(n) AS over_share"),
        F.expr("max(n) / sum(n) AS majority_share"),
    )


def choose_decision_threshold(
    spark: SparkSession, data_dir: str, *, least_positive: int = 1
) -> DataFrame:
    """Report precision and recall at every threshold of each classification run, with ROC AUC and the best threshold.

    Classes at or above ``least_positive`` are positive, as are predictions at or above the threshold. The best
    threshold is the highest one that maximizes accuracy. Tied predictions count half towards ``auc``.
    """
    predictions_df = _read_prediction_log(spark, data_dir, "classification").where(
        IS_SCORED
    )
    threshold_counts_df = predictions_df.groupBy(
        *RUN_KEYS, F.expr("0 - prediction AS descending")
    ).agg(
        F.expr(f"count_if(actual >= {least_positive}) AS positives"),
        F.expr(f"count_if(actual < {least_positive}) AS negatives"),
    )
    cumulative_columns = {"true_positives": "positives", "false_positives": "negatives"}
    curve_df = materialize(
        with_running_totals(
            threshold_counts_df, ["descending"], cumulative_columns, RUN_KEYS
        ).selectExpr("*", "0 - descending AS threshold")
    )
    run_stats_df = curve_df.groupBy(*RUN_KEYS).agg(
        F.expr("sum(negatives * (true_positives - positives / 2)) AS ordered_pairs"),
        F.expr("max((true_positives - false_positives, threshold)).threshold AS best"),
    )
    return skew_join(
        curve_df, materialize(run_stats_df), RUN_KEYS, spread_by="threshold"
    ).selectExpr(
        *RUN_KEYS,
        "threshold",
        *cumulative_columns,
        "true_positives / (true_positives + false_positives) AS precision_score",
        "try_divide(true_positives, true_positives_total) AS recall_score",
        "try_divide(false_positives, false_positives_total) AS false_positive_rate",
        "try_divide(ordered_pairs, double(true_positives_total) * false_positives_total) AS auc",
        "threshold = best AS is_best",
    )


def r2_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared for each scored chunk of each regression run."""
    return compute_regression_metrics(
        _read_prediction_log(spark, data_dir, "regression"), CHUNK_KEYS
    ).drop("mse")


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regression runs by mean squared error and pooled R-squared."""
    return compute_regression_metrics(
        _read_prediction_log(spark, data_dir, "regression"), RUN_KEYS
    )


def prediction_range_by_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum prediction per actual value for each regression run."""
    return prediction_ranges(
        _read_prediction_log(spark, data_dir, "regression"), RUN_KEYS
    ).drop("squared_error")


def _read_prediction_log(
    spark: SparkSession, data_dir: str, learning_type: str
) -> DataFrame:
    return (
        Extracts(spark, data_dir)
        .read("prediction_log")
        .where(f"learning_type = '{learning_type}'")
    )
