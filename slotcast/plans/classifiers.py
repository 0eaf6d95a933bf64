"""Impression-count classifiers configured through arguments instead of a configuration file.

Each ``run_`` job takes its hyperparameters from the caller. The corresponding ``train_`` job calls it
with defaults suited to a modest extract.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.labels import (
    DEFAULT_THRESHOLD,
    above_threshold,
    magnitude_class,
)
from slotcast.functions.literals import create_literal_df, complex_literal
from slotcast.functions.nulls import MISSING
from slotcast.models.boosting import BoostedTrees, Boosting
from slotcast.models.examples import Features
from slotcast.models.growing import LOGISTIC_LOSS, IncrementalModel
from slotcast.models.perceptron import EPOCHS, Perceptron
from slotcast.operators.populations import IS_CONTROL
from slotcast.operators.splits import DEFAULT_CHUNK_SIZE
from slotcast.plans.chunked_training import ChunkedRows
from slotcast.plans.chunks import SMALL_CHUNK_SIZE
from slotcast.plans.features import (
    WIDE_CATEGORIES,
    WIDE_NUMERIC_FEATURES,
    export_feature_matrices,
    build_ordinal_encoded_rows,
)
from slotcast.plans.hourly import LANGUAGE_ORDER, filter_trainable_rows
from slotcast.plans.model_reports import (
    DEFAULT_HYPERPARAMETERS,
    load_model,
    build_model_name,
    report_classifier,
    save_model,
    build_staged_model_name,
)
from slotcast.plans.training_set import (
    CATEGORICAL_FEATURES,
    FILE_ORDER,
    NUMERIC_FEATURES,
    PLACEMENT_CATEGORIES,
    get_or_build_fill_after_profiles,
    get_or_build_fill_after_table,
    get_first_joined_store,
    join_profiles,
    build_labelled_profiles,
)
from slotcast.session import together
from slotcast.sources.files import Location
from slotcast.sources.growing_tables import SegmentedTable, collect_distinct_names
from slotcast.sources.matrices import SPLITS, read_matrices
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace, create_scratch_dir, materialize

DAILY_FEATURES = Features(numbers=NUMERIC_FEATURES, categories=CATEGORICAL_FEATURES)
PLACEMENT_FEATURES = Features(numbers=NUMERIC_FEATURES, categories=PLACEMENT_CATEGORIES)
_MATRIX_CLASSES = range(6)


def run_threshold_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    threshold: int,
    trees: int = Boosting.trees,
    chunk_size: int = 100_000,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the first 75% of the chunks to predict whether a placement exceeds ``threshold`` daily impressions.

    If ``model_dir`` is given, the model saved there is evaluated instead of training a new one.
    """
    boosting = Boosting(trees, max_depth, learning_rate)
    return _train_chunked_classifier(
        Extracts(spark, data_dir),
        Workspace(spark, work_dir),
        name=build_model_name(f"threshold{threshold}", boosting),
        label=above_threshold(F.col("impressions"), threshold),
        features=PLACEMENT_FEATURES,
        boosting=boosting,
        chunk_size=chunk_size,
        split="prefix75",
        model_dir=model_dir,
    )


def train_threshold_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a classifier to predict whether a placement exceeds ten daily impressions, using 1,000-row chunks."""
    return run_threshold_classifier(
        spark,
        data_dir,
        work_dir,
        **DEFAULT_HYPERPARAMETERS,
        threshold=DEFAULT_THRESHOLD,
        chunk_size=SMALL_CHUNK_SIZE,
    )


def run_digit_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    trees: int = Boosting.trees,
    classes: int = 6,
    split: str = "mod10",
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a five- or six-class model to predict the order of magnitude of daily impressions.

    If ``model_dir`` is given, the model saved there is evaluated instead of training a new one.
    """
    boosting = Boosting(trees, max_depth, learning_rate)
    scored_df = _train_chunked_classifier(
        Extracts(spark, data_dir),
        Workspace(spark, work_dir),
        name=build_model_name(f"digits{classes}_{split}", boosting),
        label=magnitude_class(F.col("impressions"), classes),
        features=DAILY_FEATURES,
        boosting=boosting,
        chunk_size=chunk_size,
        split=split,
        model_dir=model_dir,
    )
    return scored_df.drop("probability")


def train_digit_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a six-class model of daily impressions, holding out every tenth 1,000-row chunk."""
    return run_digit_classifier(
        spark,
        data_dir,
        work_dir,
        **DEFAULT_HYPERPARAMETERS,
        chunk_size=SMALL_CHUNK_SIZE,
    )


def train_five_class_classifier(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a five-class model of daily impressions on the first 75% of the chunks, and validate on the later ones."""
    return run_digit_classifier(
        spark,
        data_dir,
        work_dir,
        **DEFAULT_HYPERPARAMETERS,
        classes=5,
        split="prefix75",
        chunk_size=SMALL_CHUNK_SIZE,
    )


def train_from_exported_matrices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trees: int = Boosting.trees,
    max_depth: int = Boosting.max_depth,
) -> DataFrame:
    """Train a six-class model on the exported training matrix, and return its confusion matrix for both splits."""
    workspace = Workspace(spark, work_dir)
    matrices_output = workspace.output("feature_matrices")
    if not matrices_output.current():
        export_feature_matrices(spark, data_dir, workspace.location.path)
    export_dir = matrices_output.require()
    columns = (export_dir / "columns.json").read_json()
    categorical_cols = [name for name in columns if name not in NUMERIC_FEATURES]
    features = Features(numbers=NUMERIC_FEATURES, categories=categorical_cols)
    boosting = Boosting(trees, max_depth)
    examples_df = materialize(
        read_matrices(export_dir / "matrices", NUMERIC_FEATURES, categorical_cols)
    )
    model = BoostedTrees.fit(
        examples_df.where("split = 'train'"),
        features,
        "label",
        boosting,
        classify=True,
        weight="n",
    )
    model_output = workspace.output(f"models/{build_model_name('matrices', boosting)}")
    save_model(model, model_output, columns=columns, export=export_dir.path)

    zero_rows = (
        {"split": split, "label": label, "predicted": predicted, "n": 0}
        for split in SPLITS
        for label in _MATRIX_CLASSES
        for predicted in _MATRIX_CLASSES
    )
    zero_counts_df = create_literal_df(
        spark, zero_rows, "split string, label int, predicted int, n bigint"
    )
    # A model with no training rows predicts null; count those rows under class 0.
    scored_df = model.predict(examples_df).selectExpr(
        "split", "label", "coalesce(int(prediction), 0) AS predicted", "n"
    )
    confusion_df = (
        scored_df.unionByName(zero_counts_df)
        .groupBy("split", "label", "predicted")
        .agg(F.expr("sum(n) AS n"))
    )
    return confusion_df.selectExpr(
        "*", "sum(n) OVER (PARTITION BY split) AS split_rows"
    )


def train_perceptron(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train a small neural network to predict whether a placement gets at least ten impressions in an hour.

    The ordinal encoding, standardization and network are saved as one pipeline, which can score unencoded rows.
    """
    workspace = Workspace(spark, work_dir)
    encoded_df, vocabulary = build_ordinal_encoded_rows(Extracts(spark, data_dir))
    train_df = materialize(
        filter_trainable_rows(encoded_df).withColumn(
            "label", magnitude_class(encoded_df.impressions, 2)
        )
    )
    model = Perceptron.fit(
        train_df, [*WIDE_CATEGORIES, *WIDE_NUMERIC_FEATURES], epochs=epochs
    )
    with workspace.output("models/perceptron").new_version() as version:
        model.save(version, vocabulary)
    observation = Observation()
    scored_df = model.predict(train_df).select(
        *LANGUAGE_ORDER, "label", "probability", "predicted"
    )
    log_loss = F.expr(
        "-avg(ln(greatest(IF(label = 1, probability, 1 - probability), 1e-15))) AS log_loss"
    )
    observed_df = scored_df.observe(
        observation, log_loss, F.expr("avg(int(label = predicted)) AS accuracy")
    )
    return workspace.output("predictions/perceptron").write(observed_df, observation)


def boost_classifier_by_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    trees_per_stage: int = Boosting.trees,
    max_depth: int = Boosting.max_depth,
) -> DataFrame:
    """Train a classifier incrementally: score each metric extract, then continue training the same model on it.

    Returns each control row's probability of ten or more impressions before and after its extract's training stage.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    profiles_df = materialize_control_profiles(extracts, workspace)
    boosting = Boosting(trees_per_stage, max_depth)
    labelled_df = label_metric_lines(extracts.read("placement_metrics"))
    counts_df = labelled_df.groupBy("frozen_placement_id", "extract_name", "label").agg(
        F.expr("count(*) AS n")
    )
    model = open_incremental_classifier(
        workspace / "models" / build_staged_model_name("by_extract", boosting)
    )
    examples_df = counts_df.join(profiles_df, "frozen_placement_id").select(
        "extract_name", "label", "n", *DAILY_FEATURES.columns
    )
    named_extracts_df = labelled_df.where("extract_name IS NOT NULL")
    # Each stage reads only its own segment, so its cost doesn't grow with the number of extracts.
    examples_table = SegmentedTable(create_scratch_dir(spark), examples_df.schema)
    extract_names = collect_distinct_names(named_extracts_df, "extract_name")
    examples_table.append_each(examples_df, "extract_name", extract_names)
    for extract_name in extract_names:
        model.learn(
            extract_name,
            examples_table.read([extract_name]),
            "label",
            boosting,
            weight="n",
        )
    model.publish()

    staged_df = labelled_df.withColumn(
        "stage",
        F.array_position(
            complex_literal(model.stages, "array<string>"), labelled_df.extract_name
        ),
    )
    stage_predictions_df = model.predict_by_stage(profiles_df).select(
        "property_line", "frozen_placement_id", "predictions"
    )
    return join_profiles(staged_df, materialize(stage_predictions_df)).selectExpr(
        *FILE_ORDER,
        "extract_name",
        "int(stage) AS stage",
        "label",
        "get(predictions, int(stage) - 2) AS p_before",
        "get(predictions, int(stage) - 1) AS p_after",
    )


def materialize_control_profiles(extracts: Extracts, workspace: Workspace) -> DataFrame:
    """Return the features of the control profiles, materialized because every stage or batch joins them."""
    profiles_df = build_labelled_profiles(extracts, workspace).where(IS_CONTROL)
    return materialize(
        profiles_df.selectExpr(
            "property_line", "frozen_placement_id", *DAILY_FEATURES.columns
        )
    )


def label_metric_lines(metrics_df: DataFrame) -> DataFrame:
    """Drop metric rows with null impressions and add ``label``, which is 1 for ten or more impressions."""
    return metrics_df.where("impressions IS NOT NULL").withColumn(
        "label", magnitude_class(metrics_df.impressions, 2)
    )


def open_incremental_classifier(location: Location) -> IncrementalModel:
    """Load or create the incrementally trained classifier at ``location``."""
    return IncrementalModel(location, LOGISTIC_LOSS, DAILY_FEATURES)


def build_chunked_control_rows(
    extracts: Extracts,
    workspace: Workspace,
    features: Features,
    label: Column,
    chunk_size: int,
    split: str,
) -> ChunkedRows:
    """Return the chunked control rows of the fill-after training table, with null categories set to 'missing'."""
    training_df = get_or_build_fill_after_table(extracts, workspace).fillna(
        MISSING, features.texts
    )
    profiles_df = get_or_build_fill_after_profiles(extracts, workspace).fillna(
        MISSING, features.texts
    )
    return ChunkedRows.of(
        training_df,
        features,
        label,
        chunk_size,
        split,
        needs_count=False,
        profiles=profiles_df,
    )


def _train_chunked_classifier(
    extracts: Extracts,
    workspace: Workspace,
    *,
    name: str,
    label: Column,
    features: Features,
    boosting: Boosting,
    chunk_size: int,
    split: str,
    model_dir: str | None,
) -> DataFrame:
    label_store = get_first_joined_store(workspace)
    pretrained_model = (
        load_model(extracts.spark, model_dir, label_store) if model_dir else None
    )
    rows = build_chunked_control_rows(
        extracts, workspace, features, label, chunk_size, split
    )
    if pretrained_model:
        predictions_df = rows.score(pretrained_model)
    else:
        model = rows.fit(boosting)
        model_output = workspace.output(f"models/{name}")
        predictions_df, _ = together(
            extracts.spark,
            lambda: rows.score(model),
            lambda: save_model(model, model_output, label_store),
        )
    scored_df = predictions_df.selectExpr(
        *FILE_ORDER,
        "chunk_no",
        "role",
        "label",
        "probability",
        "int(prediction) AS predicted",
    )
    full_population_df = scored_df.selectExpr("*", "'full' AS population")
    report_classifier(
        full_population_df,
        workspace.output(f"reports/{name}"),
        ["full"],
        per_chunk=True,
    )
    return scored_df
