"""Least-squares and isotonic regression models of hourly impressions."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models.isotonic import MonotoneCurve
from slotcast.models.linear_stages import IndicatorEncoder, LeastSquares, Standardizer
from slotcast.models.stages import load_pipeline, save_pipeline
from slotcast.operators.joins import skew_join
from slotcast.plans.features import (
    LINEAR_NUMERIC_FEATURES,
    fit_linear_preprocessing,
    build_linear_profiles,
)
from slotcast.plans.hourly import (
    HOUR_ORDER,
    LANGUAGE_ORDER,
    hourly_profiles,
    build_interval_rows,
    join_hours,
    filter_trainable_rows,
    build_raw_profiles,
    with_age_columns,
)
from slotcast.plans.intake import read_positional_metrics
from slotcast.session import together
from slotcast.sources.extract_lines import LAYOUTS
from slotcast.sources.files import Location
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import (
    Output,
    Workspace,
    drop_scratch_tables,
    materialize,
)

POLYNOMIAL_NUMERIC_FEATURES = (
    "guarantee_percentage",
    "days_interval",
    "hours_interval",
)
POLYNOMIAL_CATEGORIES = (
    *(
        "created_by_x",
        "component_name",
        "component_namespace",
        "merchant_id",
        "slot_names",
    ),
    *("container_type", "site", "weblab", "bullseye", "container_id"),
)
_HAS_IMPRESSIONS = "impressions IS NOT NULL"
_LINEAR_MODEL_PATH = "models/linear"


def train_linear_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit hourly impressions by least squares on standardized numeric and one-hot encoded categorical features.

    The preprocessing stages and coefficients are saved as one Spark ML pipeline.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    profiles_df = build_linear_profiles(extracts)
    scored_df = _score_hourly_rows(
        _fit_linear_pipeline(extracts, workspace, profiles_df),
        extracts,
        workspace,
        profiles_df,
    )
    return scored_df.selectExpr(*LANGUAGE_ORDER, "impressions", "prediction")


def score_delivered_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_dir: str | None = None,
    files_dir: str | None = None,
    column_order: Sequence[str] = LAYOUTS["hourly"].fields,
) -> DataFrame:
    """Score newly delivered hourly files with a saved linear pipeline that includes its preprocessing.

    Lines are read from the headerless files in ``files_dir``, or else from ``extract_lines``. Invalid lines are
    quarantined. Valid lines are joined to their profiles and passed to the pipeline as is; nothing is refitted.
    If ``model_dir`` is given, the model must exist. Otherwise the workspace model is used, and trained if missing.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    if model_dir:
        version = Output(Location(spark, model_dir)).require()
    else:
        version = workspace.output(_LINEAR_MODEL_PATH).current()
    read_options = {"files_dir": files_dir, "column_order": column_order}
    pipeline, metrics_df, profiles_df = together(
        spark,
        lambda: (
            load_pipeline(version)
            if version
            else _fit_linear_pipeline(
                extracts, workspace, build_linear_profiles(extracts)
            )
        ),
        lambda: read_positional_metrics(
            spark, data_dir, workspace.location.path, **read_options
        ),
        lambda: build_raw_profiles(
            extracts, language=True, extra=["merchant_id", "weblab", "bullseye"]
        ),
    )
    scored_df = pipeline.transform(
        with_age_columns(
            skew_join(
                metrics_df, profiles_df, "frozen_placement_id", spread_by="file_line"
            )
        )
    )
    columns = [
        "file_line",
        "property_line",
        "language_code",
        "impressions",
        *LINEAR_NUMERIC_FEATURES.values(),
        "ones",
    ]
    predictions_df = workspace.output("predictions/delivered_files").write(
        scored_df.select("file_name", *columns, "prediction")
    )
    return predictions_df.drop("file_name")


def train_polynomial_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, degree: int = 2
) -> DataFrame:
    """Fit hourly impressions on polynomial terms of guarantee and age plus one-hot features, and save the pipeline."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    labeled_ids_df = (
        extracts.read("hourly_metrics")
        .where(_HAS_IMPRESSIONS)
        .select("frozen_placement_id")
        .distinct()
    )
    raw_profiles_df = build_raw_profiles(
        extracts, extra=["merchant_id", "weblab", "bullseye"]
    )
    profiles_df = materialize(
        raw_profiles_df.join(labeled_ids_df, "frozen_placement_id", "left_semi")
    )
    encoder = IndicatorEncoder(POLYNOMIAL_CATEGORIES).fit(profiles_df)
    labeled_df = join_hours(extracts, encoder.transform(profiles_df), workspace).where(
        _HAS_IMPRESSIONS
    )
    train_df = materialize(
        labeled_df.select("impressions", *POLYNOMIAL_NUMERIC_FEATURES, "ones")
    )
    scaler = Standardizer(
        {name: f"{name}_z" for name in POLYNOMIAL_NUMERIC_FEATURES}
    ).fit(train_df)
    regressor = LeastSquares(list(scaler.columns.values()), "impressions", degree).fit(
        scaler.transform(train_df)
    )
    drop_scratch_tables(train_df)
    pipeline = PipelineModel([encoder, scaler, regressor])
    with workspace.output(f"models/polynomial_degree{degree}").new_version() as version:
        save_pipeline(pipeline, version)
    return _score_hourly_rows(pipeline, extracts, workspace, profiles_df).selectExpr(
        *HOUR_ORDER, "impressions", "prediction"
    )


def train_isotonic_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    feature: str = "guarantee_percentage",
) -> DataFrame:
    """Fit and save a non-decreasing isotonic regression of hourly impressions on a numeric feature.

    The fit needs only the count and the sum for each distinct feature value. The model is saved as a step
    function table, which :class:`~slotcast.models.isotonic.MonotoneCurve` applies to other rows.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    profiles_df = hourly_profiles(extracts)
    if feature in profiles_df.columns:
        # For a placement-level feature, the metrics can be pre-aggregated before the join.
        grouped_metrics = (
            extracts.read("hourly_metrics")
            .where(_HAS_IMPRESSIONS)
            .groupBy("frozen_placement_id")
        )
        totals_df = grouped_metrics.agg(
            F.expr("count(*) AS n"), F.expr("sum(double(impressions)) AS impressions")
        )
        train_df = profiles_df.join(totals_df, "frozen_placement_id")
    else:
        labeled_df = join_hours(extracts, profiles_df, workspace).where(
            _HAS_IMPRESSIONS
        )
        train_df = labeled_df.dropna(subset=feature).withColumn("n", F.lit(1))
    grouped_by_feature = train_df.groupBy(F.col(feature).cast("double").alias(feature))
    points_df = materialize(
        grouped_by_feature.agg(
            F.expr("sum(n) AS n"), F.expr("sum(double(impressions)) AS total")
        )
    )
    steps_df = MonotoneCurve.fit(points_df, feature, "n", "total").steps
    curve = MonotoneCurve(
        workspace.output(f"models/isotonic_{feature}").write(steps_df)
    )
    return curve.apply(points_df, feature, "fitted").selectExpr(
        feature, "n", "total / n AS mean_impressions", "fitted"
    )


def fit_placement_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of hourly impressions against age in hours for each placement.

    The slope and intercept are null for placements with fewer than two distinct ages.
    """
    train_df = filter_trainable_rows(build_interval_rows(Extracts(spark, data_dir)))
    trends_df = train_df.groupBy("frozen_placement_id").agg(
        F.expr("count(*) AS n"),
        F.expr("min(hours_interval) < max(hours_interval) AS varies"),
        F.expr("regr_slope(impressions, hours_interval) AS slope"),
        F.expr("regr_intercept(impressions, hours_interval) AS intercept"),
    )
    return trends_df.selectExpr(
        "frozen_placement_id",
        "n",
        "IF(varies, slope, NULL) AS slope",
        "IF(varies, intercept, NULL) AS intercept",
    )


def fit_two_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hourly impressions (y) on guarantee (g) and age (h) in closed form, as a baseline for the larger models.

    The normal equations are solved from covariances computed in one pass. The coefficients and MSE are null
    if there is no unique solution.
    """
    train_df = filter_trainable_rows(build_interval_rows(Extracts(spark, data_dir)))
    variables_df = train_df.selectExpr(
        "guarantee_percentage AS g", "hours_interval AS h", "double(impressions) AS y"
    )
    moments_df = variables_df.selectExpr(
        "count(*) AS n",
        "min(g) < max(g) AND min(h) < max(h) AS varies",
        *(f"avg({name}) AS {name}" for name in "ghy"),
        *(
            f"covar_pop({a}, {b}) AS {a}{b}"
            for a, b in ("gg", "gh", "hh", "gy", "hy", "yy")
        ),
    )
    coefficients_df = moments_df.selectExpr(
        "*",
        "IF(varies AND n > 2 AND gg * hh - gh * gh > 1e-12 * gg * hh, gg * hh - gh * gh, NULL) AS determinant",
        "(gy * hh - hy * gh) / determinant AS guarantee_weight",
        "(hy * gg - gy * gh) / determinant AS hours_weight",
    )
    return coefficients_df.selectExpr(
        "n",
        "y - guarantee_weight * g - hours_weight * h AS intercept",
        "guarantee_weight",
        "hours_weight",
        "abs(yy - guarantee_weight * gy - hours_weight * hy) AS mse",
    )


def _fit_linear_pipeline(
    extracts: Extracts, workspace: Workspace, profiles: DataFrame
) -> PipelineModel:
    imputer, encoder, scaler = fit_linear_preprocessing(
        extracts, profiles, workspace
    ).stages
    labeled_df = join_hours(extracts, encoder.transform(profiles), workspace).where(
        _HAS_IMPRESSIONS
    )
    train_df = materialize(
        labeled_df.select("impressions", *LINEAR_NUMERIC_FEATURES, "ones")
    )
    regressor = LeastSquares(list(LINEAR_NUMERIC_FEATURES.values()), "impressions").fit(
        scaler.transform(train_df)
    )
    drop_scratch_tables(train_df)
    pipeline = PipelineModel([imputer, encoder, scaler, regressor])
    with workspace.output(_LINEAR_MODEL_PATH).new_version() as version:
        save_pipeline(pipeline, version)
    return pipeline


def _score_hourly_rows(
    pipeline: PipelineModel,
    extracts: Extracts,
    workspace: Workspace,
    profiles: DataFrame,
) -> DataFrame:
    """Score the hourly rows with non-null impressions. Categorical terms are computed once per imputed profile."""
    *_, encoder, scaler, regressor = pipeline.stages
    partial_scores_df = regressor.with_category_part(encoder.transform(profiles))
    return regressor.add_number_part(
        scaler.transform(
            join_hours(extracts, partial_scores_df, workspace).where(_HAS_IMPRESSIONS)
        )
    )
