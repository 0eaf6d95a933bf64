"""Convert DataFrame rows into weighted feature vectors for training tree models.

Vectors are sparse: numeric features come first, followed by a one-hot block for each categorical column.
Vector metadata marks the one-hot features as binary, so Spark's trees skip the threshold search for them.
Spark's trees store every vector densely, so datasets too large for that are binned by column instead.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.binned import BinnedDataset, binned_examples
from slotcast.models.stages import FittedStage
from slotcast.operators.encoding import Vocabulary
from slotcast.operators.joins import repartition_for_grouping
from slotcast.operators.splits import DEFAULT_SEED
from slotcast.operators.statistics import unpivot_columns
from slotcast.session import cached, enable_checkpoints
from slotcast.sources.files import Location

MAX_CLASSES = 64
# Spark's trees use four bytes per example per vector slot, and the driver holds metadata for every slot.
MAX_WIDTH = 2**17
# Minimum fraction of the total training weight in each leaf.
MIN_LEAF_SHARE = 1e-4

# Start with a few small partitions and add more only once they become large. Sizes are measured in vector slots.
_BASE_PARTITIONS = 8
_SMALL_PARTITION_SIZE = 2**21
_LARGE_PARTITION_SIZE = 2**25
# Per-example overhead in addition to the feature vector.
_OVERHEAD_SLOTS_PER_EXAMPLE = 32
# Maximum total number of slots to train on with Spark ML, which amounts to 128 MiB per ensemble.
_VECTOR_SLOTS = 2**25


@dataclass(frozen=True)
class Features:
    """A model's input columns, grouped by encoding.

    ``numbers`` are used as is. String columns are either ordinal-encoded and treated as numeric (``codes``)
    or one-hot encoded (``categories``).
    """

    numbers: Sequence[str] = ()
    categories: Sequence[str] = ()
    codes: Sequence[str] = ()

    @property
    def texts(self) -> list[str]:
        return [*self.categories, *self.codes]

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.texts]

    @property
    def ordered(self) -> list[str]:
        """The numeric and ordinal columns, which take one vector slot each and precede the one-hot blocks."""
        return [*self.numbers, *self.codes]

    def save(self, location: Location) -> None:
        (location / "columns.json").write_json(asdict(self))

    @classmethod
    def load(cls, location: Location) -> "Features":
        return cls(**(location / "columns.json").read_json())


@dataclass(eq=False)
class Encoder(FittedStage):
    """Adds the ``features`` vector column. Null and out-of-vocabulary values get code -1 and an all-zero one-hot block."""

    features: Features
    vocabulary: Vocabulary

    def __post_init__(self):
        super().__post_init__()
        if self.width > MAX_WIDTH:
            raise ValueError(
                f"{self.width} features are more than the {MAX_WIDTH} that trees can take; raise the least share "
                f"of a leaf, or use the largest of {dict(self.vocabulary.sizes)} by its codes"
            )

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Features,
        min_leaf_weights: Mapping[str, float] | None = None,
    ) -> "Encoder":
        """Fit an encoder on the string values in ``rows``.

        ``min_leaf_weights`` maps each weight column to its minimum leaf weight. No tree can split on a category
        that falls below all of these minimums, so it is left out of the one-hot encoding. This bounds the vector
        width regardless of cardinality, without removing any valid split.
        """
        if not (features.categories and min_leaf_weights):
            return cls(features, Vocabulary.fit(rows, features.texts))
        # The tolerance keeps values that miss the minimum only because of floating-point rounding.
        min_weight_sql = " OR ".join(
            f"sum({name}) >= {minimum * (1 - 1e-9)!r}D"
            for name, minimum in min_leaf_weights.items()
        )
        grouped = unpivot_columns(
            rows, features.texts, keep=list(min_leaf_weights)
        ).groupBy("column_name", "category")
        flagged_df = grouped.agg(F.expr(f"{min_weight_sql} AS fills_leaf"))
        vocabulary_df = flagged_df.where(
            flagged_df.fills_leaf | flagged_df.column_name.isin(*features.codes)
        )
        return cls(features, Vocabulary.of_values(vocabulary_df, features.texts))

    @property
    def width(self) -> int:
        return self._block_bounds[-1]

    def with_codes(self, rows: DataFrame) -> DataFrame:
        """Index strings and cast numbers. This first step of ``transform`` may join; its output is compact enough to shuffle."""
        numeric_columns = {
            self._slot_columns[name]: F.expr(f"double({quoted(name)})")
            for name in self.features.numbers
        }
        return (
            rows if self.is_narrow(rows) else self.with_text_codes(rows)
        ).withColumns(numeric_columns)

    def with_text_codes(
        self, rows: DataFrame, spread_by: str | None = None
    ) -> DataFrame:
        """Add the ``code_columns``. This is cheapest before a join duplicates the string values."""
        return self.vocabulary.encode(rows, self.code_columns, spread_by)

    def narrowed(self, encoded_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Project encoded rows to ``keep_columns`` and the features, with codes in place of strings.

        The result trains and scores like the full rows. A feature hash preserves the examples' grouping and order.
        """
        keyed_df = encoded_df.withColumn("_key", _hash_features(self.features))
        return keyed_df.selectExpr(
            *map(quoted, dict.fromkeys([*keep_columns, *self.narrow_columns]))
        )

    def is_narrow(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` was produced by :meth:`narrowed`."""
        return bool(self.features.texts) and set(self.narrow_columns) <= set(
            rows.columns
        )

    @property
    def code_columns(self) -> dict[str, str]:
        """Mapping from each string column to its code column."""
        return {name: self._slot_columns[name] for name in self.features.texts}

    @property
    def narrow_columns(self) -> list[str]:
        return [*self.features.numbers, *self.code_columns.values(), "_key"]

    def with_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the feature vectors. This second step of ``transform`` preserves partitioning and row order."""
        sizes = {
            self._slot_columns[name]: self.vocabulary.sizes[name]
            for name in self.features.categories
        }
        sizes = {code: size for code, size in sizes.items() if size}
        # Map all unknown values to one extra trailing level, which the one-hot encoder drops.
        levels = (
            F.expr(f"IF({code} < 0, {size}, {code})").alias(
                f"{code}_level", metadata=_nominal_metadata(size + 1)
            )
            for code, size in sizes.items()
        )
        df = encoded_df.select("*", *levels)
        one_hot_columns = {f"{code}_level": f"{code}_block" for code in sizes}
        if one_hot_columns:
            df = (
                OneHotEncoder(
                    inputCols=list(one_hot_columns),
                    outputCols=list(one_hot_columns.values()),
                )
                .fit(df)
                .transform(df)
            )
        input_columns = [
            *map(self._slot_columns.get, self.features.ordered),
            *one_hot_columns.values(),
        ]
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol="features", handleInvalid="keep"
        ).transform(df)
        return assembled_df.drop(
            *self._slot_columns.values(), *one_hot_columns, *one_hot_columns.values()
        )

    def meanings(self, slots: Iterable[int]) -> dict[int, tuple[str, str | None]]:
        """Map the given vector slots to their source column and, for one-hot slots, their category value."""
        slots, ordered_columns = set(slots), self.features.ordered
        offsets = dict(zip(self.features.categories, self._block_bounds))
        codes = {
            name: [
                slot - offset
                for slot in slots
                if 0 <= slot - offset < self.vocabulary.sizes[name]
            ]
            for name, offset in offsets.items()
        }
        one_hot_slots = {
            offsets[name] + code: (name, value)
            for name, code, value in self.vocabulary.decode(codes)
        }
        return {
            slot: (ordered_columns[slot], None)
            for slot in slots
            if slot < len(ordered_columns)
        } | one_hot_slots

    def save_state(self, location: Location) -> None:
        self.features.save(location)
        self.vocabulary.save(location)

    @classmethod
    def load_state(cls, location: Location) -> "Encoder":
        return cls(Features.load(location), Vocabulary.load(location))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_vectors(self.with_codes(dataset))

    @property
    def _slot_columns(self) -> dict[str, str]:
        return {
            column: f"_input{index}"
            for index, column in enumerate(self.features.columns)
        }

    @property
    def _block_bounds(self) -> list[int]:
        sizes = (self.vocabulary.sizes[name] for name in self.features.categories)
        return list(accumulate(sizes, initial=len(self.features.ordered)))


@dataclass(frozen=True)
class TrainingExamples:
    """Training data, either as cached ``vectors`` (``features``, ``label``, ``weight``) or in ``binned`` form.

    ``classes`` is None for regression.
    """

    encoder: Encoder
    vectors: DataFrame | None
    count: int
    classes: Sequence[int] | None
    binned: BinnedDataset | None = None


def aggregate_weighted_examples(
    rows: DataFrame, features: Features, label: str, classify: bool, weight: str | None
) -> DataFrame:
    """Aggregate rows with identical features into weighted examples: one per class, or one with the mean ``label``.

    The training objective is unchanged, and the many rows of a high-traffic placement reduce to a few.
    """
    rows = repartition_for_grouping(rows, features.columns)
    row_weight = quoted(weight) if weight else "1L"
    total_weight = F.expr(f"sum({row_weight}) AS weight")
    if classify:
        return rows.groupBy(*features.columns, F.expr(f"{quoted(label)} AS label")).agg(
            total_weight
        )
    mean_label = F.expr(
        f"sum(double({quoted(label)}) * {row_weight}) / sum({row_weight}) AS label"
    )
    return rows.groupBy(*features.columns).agg(mean_label, total_weight)


def choose_partition_count(examples: int, width: int) -> int:
    """Return the number of partitions for the examples, sized for the dense storage that tree training uses."""
    total_slots = examples * (width + _OVERHEAD_SLOTS_PER_EXAMPLE)
    return max(
        1,
        min(math.ceil(total_slots / _SMALL_PARTITION_SIZE), _BASE_PARTITIONS),
        math.ceil(total_slots / _LARGE_PARTITION_SIZE),
    )


def fit_as_vectors(examples: int, width: int) -> bool:
    """Return whether the dataset is small enough to train with Spark ML's trees."""
    return examples * (width + _OVERHEAD_SLOTS_PER_EXAMPLE) <= _VECTOR_SLOTS


@contextmanager
def training_vectors(
    examples: DataFrame, encoder: Encoder, count: int
) -> Iterator[DataFrame]:
    """Yield the ``count`` examples with their feature columns assembled into vectors, cached within the context.

    Partitioning and sort order depend only on row content, so the same rows always produce the same model.
    """
    enable_checkpoints(examples.sparkSession)
    # Duplicate a single example: Spark caps the bin count at the example count, and a binary feature needs two bins.
    partitioned_df = _encode_and_repartition(
        examples.union(examples) if count == 1 else examples, encoder, count
    )
    with cached(encoder.with_vectors(partitioned_df).drop("_key")) as vectors:
        yield vectors


def bin_training_examples(
    examples: DataFrame,
    encoder: Encoder,
    count: int,
    label_columns: Sequence[str],
    weight_totals: Mapping[str, float],
    num_ensembles: int,
    seed: int,
) -> AbstractContextManager[BinnedDataset]:
    """Encode and bin the examples. ``weight_totals`` maps the weight column of each label to its sum."""
    input_columns = encoder._slot_columns
    features = encoder.features
    numeric_columns = [input_columns[name] for name in features.ordered]
    cardinalities = {
        input_columns[name]: encoder.vocabulary.sizes[name]
        for name in features.categories
    }
    return binned_examples(
        _encode_and_repartition(examples, encoder, count),
        count,
        numeric_columns,
        cardinalities,
        label_columns,
        weight_totals,
        num_ensembles,
        seed,
    )


@contextmanager
def training_examples(
    rows: DataFrame,
    features: Features,
    label: str,
    classify: bool,
    vocabulary: Vocabulary | None = None,
    weight: str | None = None,
    min_leaf_share: float = MIN_LEAF_SHARE,
    seed: int = DEFAULT_SEED,
) -> Iterator[TrainingExamples]:
    """Aggregate ``rows`` into weighted training examples, cached within the context.

    If ``vocabulary`` is omitted, one is fitted on the rows, excluding categories too rare for ``min_leaf_share``.
    If it is given, ``rows`` may be the output of :meth:`Encoder.narrowed`. ``seed`` is the trees' random seed.
    """
    encoder = Encoder(features, vocabulary) if vocabulary else None
    grouping_features = (
        Features(encoder.narrow_columns)
        if encoder and encoder.is_narrow(rows)
        else features
    )
    with cached(
        aggregate_weighted_examples(rows, grouping_features, label, classify, weight)
    ) as examples_df:
        by_class = examples_df.groupBy(
            F.expr("label" if classify else "NULL").alias("label")
        )
        class_stats = by_class.agg(
            F.expr("count(*) AS examples"), F.expr("sum(weight) AS weight")
        ).take(MAX_CLASSES + 1)
        if len(class_stats) > MAX_CLASSES:
            raise ValueError(
                f"the label has more than {MAX_CLASSES} classes; train a regressor on it instead"
            )
        count = sum(row.examples for row in class_stats)
        total_weight = sum(row.weight for row in class_stats)
        classes = sorted(row.label for row in class_stats) if classify else None
        encoder = encoder or Encoder.fit(
            examples_df, features, {"weight": min_leaf_share * total_weight}
        )
        if fit_as_vectors(count, encoder.width):
            with training_vectors(examples_df, encoder, count) as vectors:
                yield TrainingExamples(encoder, vectors, count, classes)
        else:
            num_ensembles = len(class_stats) if len(class_stats) > 2 else 1
            with bin_training_examples(
                examples_df,
                encoder,
                count,
                ["label"],
                {"weight": total_weight},
                num_ensembles,
                seed,
            ) as binned:
                examples_df.unpersist()
                yield TrainingExamples(encoder, None, count, classes, binned)


def _encode_and_repartition(
    examples: DataFrame, encoder: Encoder, count: int
) -> DataFrame:
    partition_key = (
        F.col("_key")
        if encoder.is_narrow(examples)
        else _hash_features(encoder.features)
    )
    encoded_df = (
        encoder.with_codes(examples)
        .withColumn("_key", partition_key)
        .drop(*encoder.features.columns)
    )
    return encoded_df.repartition(
        choose_partition_count(count, encoder.width), "_key"
    ).sortWithinPartitions("_key", "label")


def _hash_features(features: Features) -> Column:
    return F.expr(f"xxhash64({quoted(*features.columns)})")


def _nominal_metadata(num_levels: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_levels}}
