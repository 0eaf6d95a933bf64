"""Model evaluation metrics.

Classification metrics take confusion matrix *cells*: one row per group, ``actual`` and ``predicted`` class
with its count ``n``. Cells are small and additive, so the scored data is scanned only once.
Regression metrics take rows with ``actual`` and ``prediction`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.labels import nearest_class
from slotcast.functions.literals import quoted

IS_SCORED = "actual IS NOT NULL AND prediction IS NOT NULL"
SQUARED_ERROR = "(actual - prediction) * (actual - prediction)"
_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def count_confusion_cells(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count scored rows per confusion matrix cell, rounding ``prediction`` to the nearest class."""
    classified_df = scored_df.where(IS_SCORED).withColumn(
        "predicted", nearest_class(scored_df.prediction)
    )
    return classified_df.groupBy(*group_cols, "actual", "predicted").agg(
        F.expr("count(*) AS n")
    )


def rollup_confusion_cells(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate cell counts to a coarser grouping."""
    return cells_df.groupBy(*group_cols, "actual", "predicted").agg(
        F.expr("sum(n) AS n")
    )


def build_confusion_matrix(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a square, zero-filled confusion matrix for each group over the classes observed in that group."""
    # Referencing n and joining on a struct keep the cells_df subplan unchanged, so Spark computes it only once.
    keyed_df = cells_df.where("n > 0").selectExpr(
        f"struct({quoted(*group_cols)}) AS owner", "actual", "predicted"
    )
    classes_df = keyed_df.selectExpr(
        "owner", "explode(array(actual, predicted)) AS actual"
    ).distinct()
    class_pairs_df = classes_df.join(
        classes_df.withColumnRenamed("actual", "predicted"), "owner"
    )
    zero_cells_df = class_pairs_df.selectExpr(
        "owner.*", "actual", "predicted", "0L AS n"
    )
    return rollup_confusion_cells(cells_df.unionByName(zero_cells_df), group_cols)


def accuracy(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``correct`` and ``accuracy`` for each group."""
    counts_df = cells_df.groupBy(*group_cols).agg(
        F.expr("sum(n) AS n"), F.expr("sum(IF(actual = predicted, n, 0)) AS correct")
    )
    return counts_df.selectExpr("*", "try_divide(correct, n) AS accuracy")


def summarize_chunk_accuracy(
    chunk_accuracy_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean of chunk accuracies and the pooled accuracy, ignoring empty chunks."""
    return chunk_accuracy_df.groupBy(*group_cols).agg(
        F.expr("count(accuracy) AS chunks"),
        F.expr("coalesce(sum(n), 0) AS n"),
        F.expr("avg(accuracy) AS mean_chunk_accuracy"),
        F.expr("try_divide(sum(correct), sum(n)) AS pooled_accuracy"),
    )


def build_classification_report(
    cells_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    unpivoted_df = cells_df.selectExpr(
        *group_cols,
        "stack(2, actual, n, 0L, IF(actual = predicted, n, 0L), predicted, 0L, n, 0L)"
        " AS (class, support, guessed, correct)",
    )
    counts_df = unpivoted_df.groupBy(*group_cols, "class").agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("support", "guessed", "correct")
        )
    )
    class_metrics_df = counts_df.selectExpr(
        "*",
        "coalesce(try_divide(correct, guessed), 0) AS precision_score",
        "coalesce(try_divide(correct, support), 0) AS recall_score",
        "2 * correct / (guessed + support) AS f1_score",
    )
    formulas = {
        "accuracy": "sum(correct) / sum(support)",
        "macro avg": "avg({score})",
        "weighted avg": "sum({score} * support) / sum(support)",
    }
    entries_sql = ", ".join(
        f"('{entry}' AS entry, {', '.join(f'{formula.format(score=score)} AS {score}' for score in _SCORE_COLUMNS)})"
        for entry, formula in formulas.items()
    )
    summary_df = class_metrics_df.groupBy(*group_cols).agg(
        F.expr(f"array({entries_sql}) AS entries"), F.expr("sum(support) AS support")
    )
    per_class_df = class_metrics_df.selectExpr(
        *group_cols, "string(class) AS entry", *_SCORE_COLUMNS, "support"
    )
    return per_class_df.unionByName(
        summary_df.selectExpr(*group_cols, "inline(entries)", "support")
    )


def compute_regression_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mse`` and ``r2`` for each group. ``r2`` is null if ``actual`` is constant."""
    return (
        scored_df.where(IS_SCORED)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"avg({SQUARED_ERROR}) AS mse"),
            F.expr(f"1 - try_divide(avg({SQUARED_ERROR}), var_pop(actual)) AS r2"),
        )
    )


def prediction_ranges(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, the min and max prediction, and the total ``squared_error`` per group and ``actual`` value."""
    return (
        scored_df.where(IS_SCORED)
        .groupBy(*group_cols, "actual")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(prediction) AS min_prediction"),
            F.expr("max(prediction) AS max_prediction"),
            F.expr(f"sum({SQUARED_ERROR}) AS squared_error"),
        )
    )


def compute_r2_from_ranges(ranges_df: DataFrame) -> float | None:
    """Return the overall R-squared from :func:`prediction_ranges` output, or None if ``actual`` is constant."""
    mean_actual, has_variance = ranges_df.selectExpr(
        "sum(double(actual) * n) / sum(n)", "min(actual) < max(actual)"
    ).first()
    if not has_variance:
        return None
    return ranges_df.selectExpr(
        f"1 - sum(squared_error) / sum(n * pow(actual - ({mean_actual!r}D), 2))"
    ).first()[0]
