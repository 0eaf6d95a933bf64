"""Detect data drift between new extracts and those a model was trained on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.drift import compute_categorical_drift, compute_numeric_drift
from slotcast.operators.joins import skew_join
from slotcast.operators.statistics import unpivot_columns
from slotcast.plans.classifiers import materialize_control_profiles
from slotcast.plans.training_set import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from slotcast.session import together
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize

_PLACEMENT_KEY = "frozen_placement_id"


def feature_drift_by_extract(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure the drift of impressions and each feature in every extract against all earlier extracts.

    Extracts are ordered by name, and only control rows with non-null impressions are included. ``distance`` ranges
    from 0 to 1: the Kolmogorov-Smirnov statistic for numeric columns and the total variation distance for
    categorical ones. A large distance, or many ``unseen_rows``, indicates that the model needs retraining.
    """
    extracts = Extracts(spark, data_dir)
    profiles_df = materialize_control_profiles(extracts, Workspace(spark, work_dir))
    metrics_df = extracts.read("placement_metrics").where("impressions IS NOT NULL")
    period_metrics_df = metrics_df.withColumnRenamed("extract_name", "period")
    # Features come from profiles and impressions from metrics, so each side only needs the other's row counts as weights.
    metric_counts_df = period_metrics_df.groupBy(_PLACEMENT_KEY, "period").agg(
        F.expr("count(*) AS n")
    )
    features_df = materialize(
        skew_join(
            profiles_df, metric_counts_df, _PLACEMENT_KEY, spread_by="property_line"
        )
    )
    profile_counts_df = profiles_df.groupBy(_PLACEMENT_KEY).agg(F.expr("count(*) AS n"))
    targets_df = skew_join(
        period_metrics_df, profile_counts_df, _PLACEMENT_KEY, spread_by="metric_line"
    )

    numeric_counts_df = _count_values_by_period(
        targets_df, ["impressions"], "double"
    ).union(_count_values_by_period(features_df, NUMERIC_FEATURES, "double"))
    categorical_counts_df = _count_values_by_period(
        features_df, CATEGORICAL_FEATURES, "string"
    )
    numeric_drift_df, categorical_drift_df = together(
        spark,
        lambda: compute_numeric_drift(numeric_counts_df),
        lambda: compute_categorical_drift(categorical_counts_df),
    )
    return numeric_drift_df.union(categorical_drift_df).withColumnRenamed(
        "period", "extract_name"
    )


def _count_values_by_period(
    rows: DataFrame, columns: Sequence[str], kind: str
) -> DataFrame:
    unpivoted_df = unpivot_columns(rows, columns, ["period", "n"], kind)
    return unpivoted_df.groupBy("period", "column_name", "category").agg(
        F.expr("sum(n) AS n")
    )
