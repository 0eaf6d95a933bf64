"""Hourly impression forecasts, and prediction intervals for placements with no impression history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models.boosting import Boosting
from slotcast.models.bounds import fit_prediction_intervals
from slotcast.models.stages import save_pipeline
from slotcast.operators.joins import repartition_for_parallelism
from slotcast.operators.splits import IS_HELD_OUT_PLACEMENT
from slotcast.plans.classifiers import DAILY_FEATURES, materialize_control_profiles
from slotcast.plans.hourly import hourly_profiles, with_age_columns
from slotcast.plans.model_reports import publish, save_labels
from slotcast.plans.regressors import load_or_train_hourly_model
from slotcast.plans.training_set import FILE_ORDER, get_first_seen_store, join_metrics
from slotcast.sources.growing_tables import SegmentedTable
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize

FORECAST_SCHEMA = (
    "property_line bigint, forecast_hour timestamp_ntz, frozen_placement_id bigint, days_interval bigint, "
    "hours_interval double, prediction double"
)


def get_hourly_forecast_table(workspace: Workspace) -> SegmentedTable:
    """Return the table written by :func:`forecast_hourly_impressions`, with one segment per forecast day."""
    return SegmentedTable(workspace / "forecasts" / "hourly", FORECAST_SCHEMA)


def forecast_hourly_impressions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    day: str = "2024-03-12",
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast hourly impressions on ``day`` for every scheduled placement, including those with no history.

    A property line is scheduled from its start to its end, inclusive. A missing or unparseable start excludes
    the line, and a missing or unparseable end leaves it open-ended. A rerun overwrites only that day's forecast.
    """
    day = date.fromisoformat(day).isoformat()
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    model = load_or_train_hourly_model(extracts, workspace, model_dir)
    hour_literals = ", ".join(
        f"TIMESTAMP_NTZ '{day} {hour:02d}:00:00'" for hour in range(24)
    )
    profiles_df = repartition_for_parallelism(
        hourly_profiles(extracts), "property_line"
    )
    hourly_df = profiles_df.withColumn(
        "metrics_hour", F.expr(f"explode(array({hour_literals}))")
    )
    scheduled_df = with_age_columns(
        hourly_df.where(
            "metrics_hour BETWEEN start_date AND coalesce(end_date, metrics_hour)"
        )
    )
    forecast_df = model.predict(scheduled_df).withColumnRenamed(
        "metrics_hour", "forecast_hour"
    )
    forecast_table = get_hourly_forecast_table(workspace)
    forecast_table.replace(
        day,
        forecast_df.select(
            *(field.split()[0] for field in FORECAST_SCHEMA.split(", "))
        ),
    )
    return forecast_table.read([day])


def predict_impression_bounds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trees: int = 30,
    max_depth: int = Boosting.max_depth,
    learning_rate: float = Boosting.learning_rate,
) -> DataFrame:
    """Fit the 10th, 50th and 90th percentiles of daily impressions, and evaluate them on held-out placements.

    Every fifth placement is held out for validation; negative counts are clipped to 0. The model is saved as a
    Spark ML pipeline. The report gives the fraction of rows below, within and above the interval for each ``role``.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    profiles_df = materialize_control_profiles(extracts, workspace)
    boosting = Boosting(trees, max_depth, learning_rate)

    def join_impressions(df: DataFrame) -> DataFrame:
        return join_metrics(extracts, df, workspace).where("impressions IS NOT NULL")

    train_df = join_impressions(profiles_df.where(f"NOT {IS_HELD_OUT_PLACEMENT}"))
    model = fit_prediction_intervals(
        train_df,
        DAILY_FEATURES,
        "impressions",
        "frozen_placement_id",
        (10, 50, 90),
        boosting,
    )
    with workspace.output("models/impression_bounds").new_version() as version:
        DAILY_FEATURES.save(version)
        save_labels(get_first_seen_store(workspace), version)
        save_pipeline(model, version)

    role_expr = f"IF({IS_HELD_OUT_PLACEMENT}, 'validate', 'train') AS role"
    quantile_columns = ("p10", "p50", "p90")
    predictions_df = materialize(
        model.transform(profiles_df).selectExpr(
            "property_line", "frozen_placement_id", role_expr, *quantile_columns
        )
    )
    joined_df = join_impressions(predictions_df).select(
        *FILE_ORDER, "frozen_placement_id", "role", "impressions", *quantile_columns
    )
    scored_df = workspace.output("predictions/impression_bounds").write(joined_df)
    coverage_conditions = {
        "below": "< p10",
        "within": "BETWEEN p10 AND p90",
        "above": "> p90",
    }
    coverage_aggs = (
        F.expr(f"avg(int(greatest(impressions, 0) {condition})) AS {alias}")
        for alias, condition in coverage_conditions.items()
    )
    with workspace.output("reports/impression_bounds").new_version() as version:
        publish(
            version,
            {},
            {
                "shares": scored_df.groupBy("role").agg(
                    F.expr("count(*) AS n"), *coverage_aggs
                )
            },
        )
    return scored_df
