"""Build numeric model features.

Categorical columns belong to the placement profile, so they are encoded before the metrics join
fans each profile out to one row per metric line.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.labels import one_based_class
from slotcast.functions.nulls import MISSING
from slotcast.functions.terms import expand_polynomial_terms
from slotcast.models.examples import MIN_LEAF_SHARE, Encoder, Features
from slotcast.models.linear_stages import Fills, IndicatorEncoder, StandardizerModel
from slotcast.models.stages import save_pipeline
from slotcast.operators.cleaning import Scaler
from slotcast.operators.encoding import Vocabulary, scale_by_chunk_maximum
from slotcast.operators.populations import IS_CONTROL
from slotcast.operators.splits import (
    DEFAULT_SEED,
    IS_HELD_OUT_PLACEMENT,
    random_split,
    with_chunk_numbers,
)
from slotcast.plans.dictionaries import load_or_build_vocabulary
from slotcast.plans.hourly import (
    HOUR_ORDER,
    LANGUAGE_ORDER,
    hourly_profiles,
    build_interval_rows,
    join_hours,
    get_profile_fill_values,
    build_wide_profiles,
)
from slotcast.plans.training_set import (
    CATEGORICAL_FEATURES,
    FILE_ORDER,
    NUMERIC_FEATURES,
    PLACEMENT_CATEGORIES,
    join_profiles,
    build_labelled_profiles,
    with_line_counts,
)
from slotcast.session import together
from slotcast.sources.matrices import write_matrices
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, materialize, write_table

HOURLY_INDICATORS = (
    "slot_names",
    "container_type",
    "component_name",
    "component_namespace",
    "site",
)
WIDE_CATEGORIES = (
    *("created_by_x", "merchant_id", "slot_names", "container_type", "language_code"),
    *("component_name", "component_namespace", "site", "container_id"),
)
INTERVAL_FEATURES = ("days_interval", "hours_interval", "seconds_interval")
WIDE_NUMERIC_FEATURES = ("guarantee_percentage", *INTERVAL_FEATURES)
LINEAR_CATEGORIES = (*WIDE_CATEGORIES[:-1], "weblab", "container_id")
# Input-to-output column names for the standardized numeric features and the encoded categorical features.
LINEAR_NUMERIC_FEATURES = {
    "guarantee_percentage": "guarantee_z",
    "bullseye": "bullseye_z",
    "days_interval": "days_z",
    "hours_interval": "hours_z",
    "seconds_interval": "seconds_z",
}
CODED_CATEGORIES = {
    "slot_names": "slot_code",
    "component_name": "name_code",
    "component_namespace": "namespace_code",
}
SCALED_CODES = {
    "slot_code": "slot_scaled",
    "name_code": "name_scaled",
    "namespace_code": "namespace_scaled",
}

MATRIX_CHUNK_SIZE = 100_000
CODE_CHUNK_SIZE = 500_000


def build_ordinal_encoded_rows(extracts: Extracts) -> tuple[DataFrame, Vocabulary]:
    """Return the uncleaned wide dataset with its categories ordinal-encoded, and the fitted vocabulary."""
    profiles_df = build_wide_profiles(extracts, clean=False)
    vocabulary = Vocabulary.fit(
        _with_hourly_line_counts(extracts, profiles_df), WIDE_CATEGORIES
    )
    encoded_df = vocabulary.encode(
        profiles_df, {name: name for name in WIDE_CATEGORIES}, spread_by="property_line"
    )
    hourly_df = join_hours(extracts, encoded_df).selectExpr(
        *HOUR_ORDER, "impressions", *WIDE_CATEGORIES, *WIDE_NUMERIC_FEATURES
    )
    return hourly_df, vocabulary


def build_linear_profiles(extracts: Extracts) -> DataFrame:
    """Build the wide profiles with the experiment (``weblab``) and audience segment (``bullseye``) columns."""
    return build_wide_profiles(extracts, extra=["weblab", "bullseye"]).fillna(
        {"weblab": MISSING}
    )


def fit_linear_preprocessing(
    extracts: Extracts, profiles: DataFrame, workspace: Workspace
) -> PipelineModel:
    """Fit the linear-model pipeline (null filling, one-hot encoding, then standardization) on all joined rows.

    Statistics are computed from weighted profiles and counts of distinct intervals, not from individual joined rows.
    """
    weighted_profiles_df = materialize(_with_hourly_line_counts(extracts, profiles))
    interval_counts_df = (
        join_hours(extracts, profiles, workspace).groupBy(*INTERVAL_FEATURES).count()
    )
    onehot_encoder, profile_scaler, interval_scaler = together(
        extracts.spark,
        lambda: IndicatorEncoder(LINEAR_CATEGORIES, len(LINEAR_NUMERIC_FEATURES)).fit(
            weighted_profiles_df
        ),
        lambda: Scaler.fit(
            weighted_profiles_df, ["guarantee_percentage", "bullseye"], weight="lines"
        ),
        lambda: Scaler.fit(
            materialize(interval_counts_df), INTERVAL_FEATURES, weight="count"
        ),
    )
    standardizer = StandardizerModel(
        LINEAR_NUMERIC_FEATURES, profile_scaler | interval_scaler
    )
    return PipelineModel(
        [
            Fills(get_profile_fill_values(LINEAR_CATEGORIES)),
            onehot_encoder,
            standardizer,
        ]
    )


def lookup_container_codes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Look up each hourly row's container code in the saved dictionary, using -1 for unknown containers."""
    extracts = Extracts(spark, data_dir)
    vocabulary = load_or_build_vocabulary(
        extracts, Workspace(spark, work_dir), ["container_id"], dictionary_dir
    )
    encoded_df = vocabulary.encode(
        hourly_profiles(extracts), {"container_id": "code"}, spread_by="property_line"
    )
    return join_hours(extracts, encoded_df).selectExpr(
        *HOUR_ORDER, "container_id", "code"
    )


def code_categories_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the wide hourly dataset, replacing each category with its rank among the observed values."""
    encoded_df, _ = build_ordinal_encoded_rows(Extracts(spark, data_dir))
    return encoded_df


def code_by_vocabulary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    chunk_size: int = CODE_CHUNK_SIZE,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Encode the higher-cardinality columns with saved vocabularies, and scale each code by its chunk's maximum."""
    extracts = Extracts(spark, data_dir)
    vocabulary = load_or_build_vocabulary(
        extracts, Workspace(spark, work_dir), list(CODED_CATEGORIES), dictionary_dir
    )
    encoded_df = vocabulary.encode(
        build_wide_profiles(extracts), CODED_CATEGORIES, spread_by="property_line"
    )
    hourly_df = join_hours(extracts, encoded_df).selectExpr(
        *LANGUAGE_ORDER, *(f"int({code}) AS {code}" for code in SCALED_CODES)
    )
    scaled_df = scale_by_chunk_maximum(
        materialize(with_chunk_numbers(hourly_df, LANGUAGE_ORDER, chunk_size)),
        SCALED_CODES,
    )
    return scaled_df.selectExpr(
        "row_no", *HOUR_ORDER, *SCALED_CODES, *SCALED_CODES.values()
    )


def onehot_strict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary on the full training set, save it, and one-hot encode the control rows."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    metrics_df = extracts.read("placement_metrics")
    profiles_df = materialize(
        with_line_counts(build_labelled_profiles(extracts, workspace), metrics_df)
    )
    vocabulary = Vocabulary.fit(profiles_df, CATEGORICAL_FEATURES)
    with workspace.output("encoders/training_categories").new_version() as version:
        vocabulary.save(version)
    encoded_df = vocabulary.with_indicators(
        profiles_df.where(IS_CONTROL),
        CATEGORICAL_FEATURES,
        len(NUMERIC_FEATURES),
        strict=True,
        spread_by="property_line",
    )
    joined_df = join_profiles(metrics_df.where("impressions IS NOT NULL"), encoded_df)
    return joined_df.selectExpr(*FILE_ORDER, *NUMERIC_FEATURES, "ones", "width")


def onehot_by_vocabulary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """One-hot encode hourly rows with saved vocabularies, so the vector width is independent of the data."""
    extracts = Extracts(spark, data_dir)
    vocabulary = load_or_build_vocabulary(
        extracts, Workspace(spark, work_dir), HOURLY_INDICATORS, dictionary_dir
    )
    encoded_df = vocabulary.with_indicators(
        hourly_profiles(extracts), HOURLY_INDICATORS, spread_by="property_line"
    )
    return join_hours(extracts, encoded_df).selectExpr(*HOUR_ORDER, "ones", "width")


def assemble_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_leaf_share: float = MIN_LEAF_SHARE,
) -> DataFrame:
    """Write a sparse tree-model feature vector per control profile with impression counts, and save the encoder.

    The encoder is fitted on placements whose ID is not divisible by five. It keeps values that cover at least
    ``min_leaf_share`` of their metric lines, since a tree cannot split on rarer ones; 0 keeps all values.
    The result is decoded from the written vectors: both numeric features, the active indices ``ones``, and ``width``.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    metrics_df = extracts.read("placement_metrics").where("impressions IS NOT NULL")
    control_df = with_line_counts(
        build_labelled_profiles(extracts, workspace).where(IS_CONTROL), metrics_df
    )
    profiles_df = materialize(
        control_df.withColumn(
            "role", F.expr(f"IF({IS_HELD_OUT_PLACEMENT}, 'validate', 'train')")
        )
    )
    train_df = profiles_df.where("role = 'train'")
    min_leaf_weight = (
        min_leaf_share * train_df.selectExpr("coalesce(sum(lines), 0)").first()[0]
    )
    encoder = Encoder.fit(
        train_df,
        Features(NUMERIC_FEATURES, CATEGORICAL_FEATURES),
        {"lines": min_leaf_weight},
    )
    with workspace.output("encoders/tree_features").new_version() as version:
        save_pipeline(PipelineModel([encoder]), version)

    metadata_columns = ["property_line", "frozen_placement_id", "role", "lines"]
    written_df = workspace.output("feature_vectors").write(
        encoder.transform(profiles_df).select(*metadata_columns, "features")
    )
    # Spark stores a vector as dense when that is more compact, in which case its size and indices are null.
    vectors_df = written_df.select(
        *metadata_columns, F.inline(F.array(F.unwrap_udt("features")))
    )
    slots_expr = "map_from_arrays(coalesce(indices, sequence(0, size(values) - 1)), values) AS slots"
    return vectors_df.selectExpr("*", slots_expr).selectExpr(
        *metadata_columns,
        *(
            f"coalesce(slots[{index}], 0) AS {name}"
            for index, name in enumerate(NUMERIC_FEATURES)
        ),
        f"map_keys(map_filter(slots, (slot, value) -> slot >= {len(NUMERIC_FEATURES)} AND value = 1)) AS ones",
        "coalesce(size, size(values)) AS width",
    )


def preprocess_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Prepare linear-model features: median-imputed, standardized numeric columns followed by one-hot categories.

    The fitted stages are saved as a Spark ML pipeline so the same preprocessing can be applied to new data.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    profiles_df = build_linear_profiles(extracts)
    pipeline = fit_linear_preprocessing(extracts, profiles_df, workspace)
    with workspace.output("encoders/linear_features").new_version() as version:
        save_pipeline(pipeline, version)
    _, onehot_encoder, standardizer = pipeline.stages
    features_df = standardizer.transform(
        join_hours(extracts, onehot_encoder.transform(profiles_df), workspace)
    )
    return features_df.select(
        *LANGUAGE_ORDER, *LINEAR_NUMERIC_FEATURES.values(), "ones", "width"
    )


def polynomial_terms(
    spark: SparkSession, data_dir: str, *, degree: int = 2
) -> DataFrame:
    """Expand guarantee percentage (x) and hours since start (y) into all polynomial terms up to ``degree``."""
    hourly_df = build_interval_rows(Extracts(spark, data_dir))
    terms = {"bias": F.lit(1.0)} | expand_polynomial_terms(
        {"x": hourly_df.guarantee_percentage, "y": hourly_df.hours_interval}, degree
    )
    return hourly_df.withColumns(terms).selectExpr(*HOUR_ORDER, *terms)


def export_feature_matrices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    chunk_size: int = MATRIX_CHUNK_SIZE,
    seed: int = DEFAULT_SEED,
    compression: str = "gzip",
) -> DataFrame:
    """Export the control rows as train and test matrices for an external trainer, with the label column first.

    The test matrix gets 20% of each chunk. The result contains the exported rows in sparse form.
    The matrices are mostly zeros, so they are compressed unless ``compression`` is 'none'.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    metrics_df = extracts.read("placement_metrics")
    profiles_df = materialize(
        with_line_counts(build_labelled_profiles(extracts, workspace), metrics_df)
    )
    vocabulary = Vocabulary.fit(profiles_df, PLACEMENT_CATEGORIES)
    encoded_df = vocabulary.with_indicators(
        profiles_df,
        PLACEMENT_CATEGORIES,
        len(NUMERIC_FEATURES),
        strict=True,
        spread_by="property_line",
    )
    joined_df = join_profiles(
        metrics_df.withColumn("label", one_based_class(metrics_df.impressions)),
        encoded_df,
    )
    columns = ["label", *NUMERIC_FEATURES, "ones", "width"]
    projected_df = joined_df.selectExpr(
        *FILE_ORDER, *columns, f"{IS_CONTROL} AS is_control"
    )
    control_df = (
        with_chunk_numbers(projected_df, FILE_ORDER, chunk_size)
        .where("is_control")
        .drop("row_no", "row_count")
    )
    split_df = random_split(control_df, FILE_ORDER, seed, per_chunk=True)
    sparse_df = split_df.selectExpr(*FILE_ORDER, "chunk_no", "split", *columns)
    with workspace.output("feature_matrices").new_version() as version:
        exported_df = write_table(sparse_df, version / "rows")
        write_matrices(
            exported_df,
            NUMERIC_FEATURES,
            len(PLACEMENT_CATEGORIES),
            version / "matrices",
            compression,
        )
        vocabulary.save(version)
        (version / "columns.json").write_json(
            dict.fromkeys(NUMERIC_FEATURES, 1) | dict(vocabulary.sizes)
        )
    return exported_df


def _with_hourly_line_counts(extracts: Extracts, profiles: DataFrame) -> DataFrame:
    return with_line_counts(
        profiles, extracts.read("hourly_metrics", "frozen_placement_id")
    )
