"""Spark ML estimators and fitted models for preprocessing and least squares.

    pipeline = Pipeline(stages=[
        Standardizer({"age": "age_z"}),
        IndicatorEncoder(["site", "page"], first_position=1),
        LeastSquares(["age_z"], label="impressions"),
    ])
    pipeline.fit(df).save(path)

Unlike Spark's built-in stages, these use the exact median and the population standard deviation, and support
categorical columns with more distinct values than fit on one machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.least_squares import LinearModel, cast_categories_to_string
from slotcast.models.stages import FittedStage
from slotcast.operators.cleaning import Scaler
from slotcast.operators.encoding import Vocabulary
from slotcast.sources.files import Location

# Metadata key on the ``ones`` column that stores the start of each indicator block and the end of the last one.
_BLOCK_BOUNDS = "block_bounds"


@dataclass(eq=False)
class Fills(FittedStage):
    """Fills nulls in the given columns with constants."""

    values: Mapping[str, str | float]

    def save_state(self, location: Location) -> None:
        (location / "fills.json").write_json(self.values)

    @classmethod
    def load_state(cls, location: Location) -> "Fills":
        return cls((location / "fills.json").read_json())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.fillna(
            {quoted(name): value for name, value in self.values.items()}
        )


@dataclass(eq=False)
class StandardizerModel(FittedStage):
    """Imputes and standardizes columns using training statistics. ``columns`` maps input names to output names."""

    columns: Mapping[str, str]
    scaler: Scaler

    def save_state(self, location: Location) -> None:
        (location / "columns.json").write_json(self.columns)
        self.scaler.save(location)

    @classmethod
    def load_state(cls, location: Location) -> "StandardizerModel":
        return cls((location / "columns.json").read_json(), Scaler.load(location))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                output_col: self.scaler.scaled(input_col)
                for input_col, output_col in self.columns.items()
            }
        )


@dataclass(eq=False)
class IndicatorModel(FittedStage):
    """One-hot encodes categorical columns, adding ``ones`` (the active indices) and ``width`` (the total feature count).

    Each vocabulary column has its own block of indices and is returned as a string, with nulls replaced by
    'missing'. Unseen values have no active index.
    """

    vocabulary: Vocabulary
    first_position: int = 0

    def save_state(self, location: Location) -> None:
        (location / "first_position.json").write_json(self.first_position)
        self.vocabulary.save(location)

    @classmethod
    def load_state(cls, location: Location) -> "IndicatorModel":
        return cls(
            Vocabulary.load(location), (location / "first_position.json").read_json()
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = list(self.vocabulary.sizes)
        encoded_df = self.vocabulary.with_indicators(
            cast_categories_to_string(dataset, columns), columns, self.first_position
        )
        bounds = list(
            accumulate(self.vocabulary.sizes.values(), initial=self.first_position)
        )
        return encoded_df.withMetadata("ones", {_BLOCK_BOUNDS: bounds})


@dataclass(eq=False)
class LeastSquaresModel(FittedStage):
    """Adds ``prediction`` from the standardized numeric features and ``ones``. It is null if the training set was empty."""

    block_bounds: Sequence[int]
    model: LinearModel

    def with_category_part(self, df: DataFrame) -> DataFrame:
        """Add the categorical contribution to ``prediction``. It needs only ``ones``, so it can run before a fan-out join."""
        # Temporarily rename these columns, since the model uses the same names to encode its low-cardinality blocks.
        block_cols = _get_block_position_columns(self.block_bounds)
        temp_names = {"ones": "_ones", "width": "_width"}
        scored_df = self.model.with_category_part(
            df.withColumns(block_cols).withColumnsRenamed(temp_names)
        )
        return scored_df.withColumnsRenamed(
            {new: old for old, new in temp_names.items()}
        ).drop(*block_cols)

    def add_number_part(self, df: DataFrame) -> DataFrame:
        """Add the numeric contribution to the partial ``prediction`` from :meth:`with_category_part`."""
        return self.model.add_number_part(df)

    def save_state(self, location: Location) -> None:
        (location / "blocks.json").write_json(self.block_bounds)
        self.model.save(location)

    @classmethod
    def load_state(cls, location: Location) -> "LeastSquaresModel":
        return cls((location / "blocks.json").read_json(), LinearModel.load(location))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.add_number_part(self.with_category_part(dataset))


class _DataclassParams(Estimator):
    """Base class for estimators whose parameters are dataclass fields."""

    def __post_init__(self):
        Estimator.__init__(self)


@dataclass(eq=False)
class Standardizer(_DataclassParams):
    """Computes each column's median, mean and standard deviation. ``columns`` maps input names to output names."""

    columns: Mapping[str, str]

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        return StandardizerModel(self.columns, Scaler.fit(dataset, list(self.columns)))


@dataclass(eq=False)
class IndicatorEncoder(_DataclassParams):
    """Assigns an index to each distinct value of ``columns``, in code-point order starting at ``first_position``."""

    columns: Sequence[str]
    first_position: int = 0

    def _fit(self, dataset: DataFrame) -> IndicatorModel:
        vocabulary = Vocabulary.fit(
            cast_categories_to_string(dataset, self.columns), self.columns
        )
        return IndicatorModel(vocabulary, self.first_position)


@dataclass(eq=False)
class LeastSquares(_DataclassParams):
    """Regresses ``label`` on polynomial terms of ``numbers`` up to ``degree`` and on the indicators in ``ones``.

    Rows with a null label are dropped. The input is scanned twice.
    """

    numbers: Sequence[str]
    label: str
    degree: int = 1

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        bounds = dataset.schema["ones"].metadata[_BLOCK_BOUNDS]
        block_cols = _get_block_position_columns(bounds)
        labeled_df = dataset.where(f"{quoted(self.label)} IS NOT NULL").withColumns(
            block_cols
        )
        model = LinearModel.fit(
            labeled_df,
            Scaler.identity(self.numbers),
            list(block_cols),
            self.label,
            self.degree,
        )
        return LeastSquaresModel(bounds, model)


def _get_block_position_columns(bounds: Sequence[int]) -> dict[str, Column]:
    """Return one column per block holding its active index from ``ones``, or null if there is none."""
    return {
        f"_block{i}": F.expr(
            f"get(filter(ones, one -> one >= {start} AND one < {end}), 0)"
        )
        for i, (start, end) in enumerate(pairwise(bounds))
    }
