"""Gradient-boosted regressors for hourly impressions.

Each ``run_`` job takes its hyperparameters from the caller. The matching ``train_`` job runs it
with defaults suited to a small extract. Categorical columns are encoded with the saved
vocabularies, which must already exist if ``dictionary_dir`` is given.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.models.boosting import BoostedTrees, Boosting
from slotcast.models.examples import Encoder, Features
from slotcast.models.growing import SQUARED_LOSS, IncrementalModel
from slotcast.operators.dictionaries import DictionaryStore
from slotcast.operators.encoding import Vocabulary, scale_by_chunk_maximum
from slotcast.operators.metrics import prediction_ranges, compute_r2_from_ranges
from slotcast.operators.splits import (
    in_early_stop,
    with_file_order_numbers,
    with_chunk_numbers,
    with_chunk_roles,
)
from slotcast.plans.chunks import SMALL_CHUNK_SIZE
from slotcast.plans.configuration import check_keys
from slotcast.plans.dictionaries import load_or_build_vocabulary
from slotcast.plans.features import (
    CODE_CHUNK_SIZE,
    CODED_CATEGORIES,
    HOURLY_INDICATORS,
    SCALED_CODES,
    WIDE_NUMERIC_FEATURES,
)
from slotcast.plans.hourly import (
    HOUR_ORDER,
    INTERVAL_COLUMNS,
    LANGUAGE_ORDER,
    hourly_profiles,
    join_hours,
    filter_trainable_rows,
    get_wide_columns,
    build_wide_profiles,
)
from slotcast.plans.model_reports import (
    DEFAULT_HYPERPARAMETERS,
    build_model_name,
    read_model_notes,
    report_regressor,
    save_model,
    build_staged_model_name,
)
from slotcast.session import together
from slotcast.sources.files import Location
from slotcast.sources.tables import Extracts, nullify_non_finite
from slotcast.sources.workspace import Output, Workspace, read_table, materialize

TIME_NUMERIC_FEATURES = ("guarantee_percentage", "days_interval", "hours_interval")
HOURLY_FEATURES = Features(numbers=TIME_NUMERIC_FEATURES, categories=HOURLY_INDICATORS)
_LOW_CARDINALITY_COLUMNS = ("container_type", "site", "language_code")
CODED_FEATURES = Features(
    numbers=TIME_NUMERIC_FEATURES,
    codes=tuple(CODED_CATEGORIES),
    categories=_LOW_CARDINALITY_COLUMNS,
)
SCALED_FEATURES = Features(
    numbers=(*TIME_NUMERIC_FEATURES, *SCALED_CODES.values()),
    categories=_LOW_CARDINALITY_COLUMNS,
)


def run_hourly_regressor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    clean: bool = True,
    trees: int = Boosting.trees,
    chunk_size: int = 10_000,
    early_stop: bool = False,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Predict hourly impressions from elapsed time and one-hot encoded categories.

    Every tenth chunk is held out for validation. ``early_stop`` limits a trial run to the first eleven chunks.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting = Boosting(trees, max_depth, learning_rate)
    model, features_df = _fit_hourly_regressor(
        extracts, workspace, boosting, chunk_size, clean, early_stop, dictionary_dir
    )
    model_name = build_model_name("hourly", boosting)
    scored_df, _ = together(
        spark,
        lambda: _score_and_save(
            model, features_df, [*HOUR_ORDER, "chunk_no"], workspace, model_name
        ),
        lambda: save_model(model, workspace.output(f"models/{model_name}")),
    )
    return scored_df


def train_hourly_regressor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict hourly impressions from time and one-hot features, holding out every tenth chunk of 1,000 rows."""
    return run_hourly_regressor(
        spark,
        data_dir,
        work_dir,
        **DEFAULT_HYPERPARAMETERS,
        chunk_size=SMALL_CHUNK_SIZE,
    )


def run_coded_regressor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    trees: int = Boosting.trees,
    chunk_size: int = CODE_CHUNK_SIZE,
    scaled_codes: bool = False,
    early_stop: bool = False,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Predict hourly impressions, label-encoding high-cardinality categories and one-hot encoding the rest.

    ``scaled_codes`` divides each code by the maximum code in its chunk.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting = Boosting(trees, max_depth, learning_rate)
    model, features_df = _fit_coded_regressor(
        extracts,
        workspace,
        boosting,
        chunk_size,
        scaled_codes,
        early_stop,
        dictionary_dir,
    )
    model_name = build_model_name("scaled" if scaled_codes else "coded", boosting)
    scored_df, _ = together(
        spark,
        lambda: _score_and_save(
            model,
            features_df,
            ["row_no", *LANGUAGE_ORDER, "chunk_no"],
            workspace,
            model_name,
        ),
        lambda: save_model(
            model,
            workspace.output(f"models/{model_name}"),
            scaled_codes=scaled_codes,
            chunk_size=chunk_size,
        ),
    )
    return scored_df.drop("chunk_no")


def train_coded_regressor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict hourly impressions from time and category codes, holding out every tenth chunk of 1,000 rows."""
    return run_coded_regressor(
        spark,
        data_dir,
        work_dir,
        **DEFAULT_HYPERPARAMETERS,
        chunk_size=SMALL_CHUNK_SIZE,
    )


def train_scaled_regressor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the coded regressor on codes scaled per chunk, for comparison with the unscaled model."""
    return run_coded_regressor(
        spark,
        data_dir,
        work_dir,
        **DEFAULT_HYPERPARAMETERS,
        chunk_size=SMALL_CHUNK_SIZE,
        scaled_codes=True,
    )


def run_container_regressor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learning_rate: float,
    max_depth: int,
    clean: bool,
    language: bool,
    trees: int = Boosting.trees,
    chunk_size: int = 5_000_000,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Predict hourly impressions with merchant, language and a scaled container code as additional features."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting = Boosting(trees, max_depth, learning_rate)
    order_cols = LANGUAGE_ORDER if language else HOUR_ORDER
    one_hot_cols = [
        "merchant_id",
        *HOURLY_INDICATORS,
        *(["language_code"] if language else []),
    ]
    container_vocabulary, vocabulary = together(
        spark,
        lambda: load_or_build_vocabulary(
            extracts, workspace, ["container_id"], dictionary_dir
        ),
        lambda: load_or_build_vocabulary(
            extracts, workspace, one_hot_cols, dictionary_dir
        ),
    )
    profiles = hourly_profiles(
        extracts, clean=clean, language=language, extra=["merchant_id"]
    )
    encoded_df = container_vocabulary.encode(
        profiles, {"container_id": "code"}, spread_by="property_line"
    )
    joined_df = join_hours(extracts, encoded_df, workspace)
    valid_df = (
        filter_trainable_rows(joined_df)
        if clean
        else joined_df.dropna(subset=get_wide_columns(language))
    )
    projected_df = valid_df.selectExpr(
        *HOUR_ORDER, "impressions", "code", *WIDE_NUMERIC_FEATURES, *one_hot_cols
    )
    scaled_df = scale_by_chunk_maximum(
        materialize(with_chunk_numbers(projected_df, order_cols, chunk_size)),
        {"code": "container_scaled"},
    )
    features_df = scaled_df.fillna({"container_scaled": 0.0})
    features = Features(
        numbers=("container_scaled", *WIDE_NUMERIC_FEATURES), categories=one_hot_cols
    )
    model = _fit(features_df, features, boosting, vocabulary)
    with workspace.output(
        f"models/{build_model_name('container', boosting)}"
    ).new_version() as version:
        together(
            spark,
            lambda: model.save(version),
            lambda: container_vocabulary.save(version / "containers"),
        )
    return model.predict(features_df).selectExpr(
        *order_cols, "container_scaled", "impressions", "prediction"
    )


def train_container_regressor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict hourly impressions directly from the raw extracts, with cleaning and the language feature enabled."""
    return run_container_regressor(
        spark, data_dir, work_dir, **DEFAULT_HYPERPARAMETERS, clean=True, language=True
    )


def boost_regressor_by_chunk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    chunk_size: int | None = None,
    trees_per_stage: int = Boosting.trees,
    max_depth: int = 3,
    dictionary_dir: str | None = None,
) -> DataFrame:
    """Train a regressor incrementally, checkpointing after each chunk, and return each row's prediction per stage.

    Without a ``chunk_size``, the rows are split into four chunks. The update from the n-th chunk
    is weighted by 1/n, so that the last chunk does not dominate the model.
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    boosting = Boosting(trees_per_stage, max_depth)
    vocabulary, numbered_df = together(
        spark,
        lambda: load_or_build_vocabulary(
            extracts, workspace, HOURLY_INDICATORS, dictionary_dir
        ),
        lambda: with_file_order_numbers(
            _build_hourly_rows(extracts, workspace), HOUR_ORDER, reused=True
        ),
    )
    row_count = numbered_df.count()
    rows_per_chunk = chunk_size or max(1, math.ceil(row_count / 4))
    model_location = (
        workspace
        / "models"
        / build_staged_model_name(f"by_chunk{rows_per_chunk}", boosting)
    )
    model = IncrementalModel(model_location, SQUARED_LOSS, HOURLY_FEATURES, vocabulary)
    for stage, start_row in enumerate(range(1, row_count + 1, rows_per_chunk), start=1):
        chunk_predicate = (
            f"row_no BETWEEN {start_row} AND {start_row + rows_per_chunk - 1}"
        )
        model.learn(
            chunk_predicate,
            numbered_df.where(chunk_predicate),
            "impressions",
            boosting,
            share=1 / stage,
        )
    model.publish()
    chunk_no_expr = f"int((row_no - 1) div {rows_per_chunk} + 1) AS chunk_no"
    return model.predict_by_stage(numbered_df).selectExpr(
        *HOUR_ORDER, chunk_no_expr, "impressions", "predictions"
    )


@dataclass(frozen=True)
class RangeCheck:
    """Configuration for :func:`qa_prediction_range`, read from a JSON parameter file.

    ``model`` is the path of a saved regressor and ``data`` the path of a wide dataset. The column list
    at ``columns`` and the ``dictionaries`` are validated against those the model was trained with.
    A null ``model`` defaults to the workspace's coded model and a null ``data`` to the extracts;
    a null ``columns`` or ``dictionaries`` skips that validation.
    """

    model: str | None
    columns: str | None
    data: str | None
    dictionaries: str | None = None

    @classmethod
    def read(cls, location: Location) -> "RangeCheck":
        parameters = location.read_json()
        check_keys(parameters, cls)
        return cls(**parameters)

    def verify(self, spark: SparkSession, encoder: Encoder) -> None:
        """Raise ``ValueError`` if the configured columns or dictionaries do not match the model's ``encoder``."""
        if self.columns:
            expected = Features(**Location(spark, self.columns).read_json())
            if expected.columns != encoder.features.columns:
                raise ValueError(
                    f"the model was not trained on the columns in {self.columns}"
                )
        if self.dictionaries:
            actual = encoder.vocabulary
            store = DictionaryStore(Location(spark, self.dictionaries))
            expected = Vocabulary.of(store.load(list(actual.sizes)), list(actual.sizes))
            if (expected.sizes, expected.short) != (actual.sizes, actual.short):
                raise ValueError(
                    f"the model was not trained with the dictionaries in {self.dictionaries}"
                )


def qa_prediction_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    parameter_path: str | None = None,
) -> DataFrame:
    """Evaluate a saved regressor on a full dataset and write the prediction range for each actual impression count."""
    config = (
        RangeCheck.read(Location(spark, parameter_path))
        if parameter_path
        else RangeCheck(None, None, None)
    )
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    if config.model:
        version = Output(Location(spark, config.model)).require()
        eval_df = None
    else:
        version, eval_df = _get_or_train_coded_model(extracts, workspace)
    model = BoostedTrees.load(version)
    metadata = read_model_notes(version)
    config.verify(spark, model.encoder)

    if config.data:
        eval_df = nullify_non_finite(read_table(spark, config.data))
    elif eval_df is None:
        eval_df = join_hours(extracts, build_wide_profiles(extracts), workspace)
    if metadata.get("scaled_codes"):
        eval_df = _encode_and_scale_categories(
            _build_coded_chunks(eval_df, metadata["chunk_size"]),
            model.encoder.vocabulary,
        )
    ranges_df = materialize(
        prediction_ranges(
            model.predict(filter_trainable_rows(eval_df)).withColumnRenamed(
                "impressions", "actual"
            )
        )
    )
    report_df = ranges_df.drop("squared_error").withColumn(
        "r2", F.lit(compute_r2_from_ranges(ranges_df)).cast("double")
    )
    return workspace.output("reports/prediction_ranges").write(report_df)


def load_or_train_hourly_model(
    extracts: Extracts, workspace: Workspace, model_dir: str | None = None
) -> BoostedTrees:
    """Load the model in ``model_dir``, or else the workspace's :func:`train_hourly_regressor` model, training it if missing."""
    if model_dir:
        return BoostedTrees.load(Output(Location(extracts.spark, model_dir)).require())
    output = workspace.output(f"models/{build_model_name('hourly', Boosting())}")
    if version := output.current():
        return BoostedTrees.load(version)
    model, _ = _fit_hourly_regressor(extracts, workspace, Boosting(), SMALL_CHUNK_SIZE)
    save_model(model, output)
    return model


def _fit_hourly_regressor(
    extracts: Extracts,
    workspace: Workspace,
    boosting: Boosting,
    chunk_size: int,
    clean: bool = True,
    early_stop: bool = False,
    dictionary_dir: str | None = None,
) -> tuple[BoostedTrees, DataFrame]:
    """Fit the hourly regressor and return it with its projected training and validation rows."""
    vocabulary, profiles = together(
        extracts.spark,
        lambda: load_or_build_vocabulary(
            extracts, workspace, HOURLY_INDICATORS, dictionary_dir
        ),
        lambda: hourly_profiles(extracts, clean=clean),
    )
    encoder = Encoder(HOURLY_FEATURES, vocabulary)
    joined_df = join_hours(
        extracts, encoder.with_text_codes(profiles, "property_line"), workspace
    )
    valid_df = (
        filter_trainable_rows(joined_df)
        if clean
        else joined_df.dropna(subset=INTERVAL_COLUMNS)
    )
    features_df = _materialize_chunks(
        encoder.narrowed(valid_df, [*HOUR_ORDER, "impressions"]),
        HOUR_ORDER,
        chunk_size,
        early_stop,
    )
    return (
        _fit(
            features_df.where("role = 'train'"), HOURLY_FEATURES, boosting, vocabulary
        ),
        features_df,
    )


def _get_or_train_coded_model(
    extracts: Extracts, workspace: Workspace
) -> tuple[Location, DataFrame | None]:
    """Return the location of the :func:`train_coded_regressor` model, training it if the workspace has none.

    After training, also return all trainable rows of the wide dataset so the caller can avoid repeating the join.
    """
    output = workspace.output(f"models/{build_model_name('coded', Boosting())}")
    features_df = None
    if not output.current():
        model, features_df = _fit_coded_regressor(
            extracts, workspace, Boosting(), SMALL_CHUNK_SIZE
        )
        save_model(model, output, scaled_codes=False, chunk_size=SMALL_CHUNK_SIZE)
    return output.require(), features_df


def _build_hourly_rows(extracts: Extracts, workspace: Workspace) -> DataFrame:
    valid_df = filter_trainable_rows(
        join_hours(extracts, hourly_profiles(extracts), workspace)
    )
    return valid_df.selectExpr(*HOUR_ORDER, "impressions", *HOURLY_FEATURES.columns)


def _fit_coded_regressor(
    extracts: Extracts,
    workspace: Workspace,
    boosting: Boosting,
    chunk_size: int,
    scaled_codes: bool = False,
    early_stop: bool = False,
    dictionary_dir: str | None = None,
) -> tuple[BoostedTrees, DataFrame]:
    """Fit the coded regressor and return it with its training and validation rows."""
    vocabulary, profiles = together(
        extracts.spark,
        lambda: load_or_build_vocabulary(
            extracts, workspace, CODED_FEATURES.texts, dictionary_dir
        ),
        lambda: build_wide_profiles(extracts),
    )
    encoder = Encoder(SCALED_FEATURES if scaled_codes else CODED_FEATURES, vocabulary)
    encoded_df = encoder.with_text_codes(profiles, "property_line")
    passthrough_cols = [*LANGUAGE_ORDER, "impressions"]
    if scaled_codes:
        joined_df = filter_trainable_rows(
            join_hours(
                extracts,
                vocabulary.encode(encoded_df, CODED_CATEGORIES, "property_line"),
                workspace,
            )
        )
        input_cols = [
            *TIME_NUMERIC_FEATURES,
            *SCALED_CODES,
            *_LOW_CARDINALITY_COLUMNS,
            *encoder.code_columns.values(),
        ]
        chunked_df = _materialize_chunks(
            joined_df.select(*dict.fromkeys(passthrough_cols + input_cols)),
            LANGUAGE_ORDER,
            chunk_size,
            early_stop,
        )
        features_df = encoder.narrowed(
            _scale_codes(chunked_df), [*passthrough_cols, "row_no", "chunk_no", "role"]
        )
    else:
        projected_df = encoder.narrowed(
            filter_trainable_rows(join_hours(extracts, encoded_df, workspace)),
            passthrough_cols,
        )
        features_df = _materialize_chunks(
            projected_df, LANGUAGE_ORDER, chunk_size, early_stop
        )
    return (
        _fit(
            features_df.where("role = 'train'"), encoder.features, boosting, vocabulary
        ),
        features_df,
    )


def _build_coded_chunks(wide_df: DataFrame, chunk_size: int) -> DataFrame:
    projected_df = filter_trainable_rows(wide_df).selectExpr(
        *HOUR_ORDER, "impressions", *CODED_FEATURES.columns
    )
    return _materialize_chunks(projected_df, LANGUAGE_ORDER, chunk_size)


def _materialize_chunks(
    rows: DataFrame,
    order_cols: Sequence[str],
    chunk_size: int,
    early_stop: bool = False,
) -> DataFrame:
    """Assign chunk numbers and split roles, materializing the result because both training and scoring read it."""
    chunked_df = with_chunk_roles(rows, order_cols, chunk_size, "mod10", reused=True)
    return materialize(chunked_df.where(in_early_stop())) if early_stop else chunked_df


def _encode_and_scale_categories(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return _scale_codes(vocabulary.encode(rows, CODED_CATEGORIES, spread_by="row_no"))


def _scale_codes(coded: DataFrame) -> DataFrame:
    return scale_by_chunk_maximum(coded, SCALED_CODES).fillna(
        0.0, list(SCALED_CODES.values())
    )


def _fit(
    rows: DataFrame, features: Features, boosting: Boosting, vocabulary: Vocabulary
) -> BoostedTrees:
    return BoostedTrees.fit(
        rows, features, "impressions", boosting, classify=False, vocabulary=vocabulary
    )


def _score_and_save(
    model: BoostedTrees,
    rows: DataFrame,
    id_cols: list[str],
    workspace: Workspace,
    name: str,
) -> DataFrame:
    predictions_df = model.predict(rows).selectExpr(
        *id_cols, "role", "impressions", "prediction"
    )
    scored_df = workspace.output(f"predictions/{name}").write(predictions_df)
    report_regressor(
        scored_df.withColumnRenamed("impressions", "actual"),
        workspace.output(f"reports/{name}"),
    )
    return scored_df
