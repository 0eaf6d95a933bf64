"""Training examples as blocks of bin indices, with one entry per categorical feature instead of one-hot indicators."""

import math
import pickle
import sys
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock, Semaphore

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from slotcast.models.draws import sample_examples
from slotcast.session import cached, enable_checkpoints

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 64
# Approximate sample size for numeric bin thresholds, as in Spark ML. All examples are still binned and trained on.
_THRESHOLD_SAMPLE_SIZE = 10_000
_EXAMPLES_PER_BLOCK = 2**15
# Task size is the number of examples times the number of ensembles.
_MIN_TASK_SIZE = 2**18
_MAX_TASK_SIZE = 2**23
# Each running fit caches the blocks with its own scores, so concurrent fits on a dataset are throttled
# beyond this many examples in total.
_MAX_EXAMPLES_PER_PASS = 2**26


class LRUCache:
    """A thread-safe cache shared by concurrent fits. Keeps the 32 most recently used entries."""

    _KEPT = 32

    def __init__(self):
        self._values, self._turn = {}, Lock()

    def setdefault[Value](self, key: Hashable, default: Value) -> Value:
        with self._turn:
            value = self._values[key] = self._values.pop(key, default)
            if len(self._values) > self._KEPT:
                del self._values[next(iter(self._values))]
            return value


@dataclass(frozen=True)
class BinnedDataset:
    """Cached ``blocks``, each holding a (feature, example) matrix of bin indices and lists of label and weight arrays.

    Numeric features come first and are binned at their ``edges``. A categorical value's bin is its code, or the last
    bin if it has no code. For each label/weight pair, ``thresholds`` holds the candidate split points and ``totals``
    the total weight. All fits on this dataset share two caches: ``chances`` (random streams by seed) and ``grown``
    (fitted trees by hyperparameters).
    """

    spark: SparkSession
    blocks: RDD
    bin_counts: Sequence[int]
    edges: Sequence[np.ndarray]
    thresholds: Sequence[Sequence[np.ndarray]]
    totals: Sequence[float]
    turns: Semaphore
    chances: LRUCache = field(default_factory=LRUCache)
    grown: LRUCache = field(default_factory=LRUCache)


@contextmanager
def binned_examples(
    coded: DataFrame,
    count: int,
    numbers: Sequence[str],
    categories: Mapping[str, int],
    labels: Sequence[str],
    weights: Mapping[str, float],
    ensembles: int,
    seed: int,
) -> Iterator[BinnedDataset]:
    """Bin the ``count`` examples and cache them for the duration of the ``with`` block.

    The result is partitioned for training ``ensembles`` ensembles at a time. ``categories`` maps each encoded column
    to its cardinality, and ``weights`` maps each label's weight column to its sum.
    """
    spark = coded.sparkSession
    sample_fraction = min(1.0, _THRESHOLD_SAMPLE_SIZE / count)
    enable_checkpoints(spark)
    category_exprs = (
        f"int(IF({name} < 0, {size}, {name})) AS {name}"
        for name, size in categories.items()
    )
    projected = coded.selectExpr(
        *numbers,
        *category_exprs,
        *(f"double({name}) AS {name}" for name in (*labels, *weights)),
    )
    with cached(projected):
        sample = sample_examples(
            projected.select(*numbers, *weights), sample_fraction, seed
        ).toArrow()
        thresholds = [
            [
                _compute_bin_thresholds(
                    _to_finite_array(sample[name]),
                    _to_finite_array(sample[weight_col]),
                    sample_fraction * total,
                )
                for name in numbers
            ]
            for weight_col, total in weights.items()
        ]
        edges = [
            np.unique(np.concatenate(feature_thresholds))
            for feature_thresholds in zip(*thresholds)
        ]
        bin_counts = [size + 1 for size in (*map(len, edges), *categories.values())]

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                bins = [
                    np.searchsorted(feature_edges, _to_finite_array(table[name]))
                    for name, feature_edges in zip(numbers, edges)
                ]
                bins += [table[name].to_numpy() for name in categories]
                labels_and_weights = (
                    [_downcast(_to_finite_array(table[name])) for name in names]
                    for names in (labels, weights)
                )
                block = (
                    np.stack(bins).astype(np.min_scalar_type(max(bin_counts))),
                    *labels_and_weights,
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

        packed = projected.coalesce(
            _choose_task_count(spark, count * ensembles)
        ).mapInArrow(pack_blocks, "block binary")
        blocks = packed.rdd.map(lambda row: pickle.loads(row.block)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        blocks.count()
    try:
        fit_semaphore = Semaphore(max(2, _MAX_EXAMPLES_PER_PASS // count))
        yield BinnedDataset(
            spark,
            blocks,
            bin_counts,
            edges,
            thresholds,
            list(weights.values()),
            fit_semaphore,
        )
    finally:
        blocks.unpersist()


def _choose_task_count(spark: SparkSession, total_size: int) -> int:
    """Choose a low task count, since each tree level runs a job. Once all cores are busy, use full waves of tasks."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        math.ceil(total_size / _MIN_TASK_SIZE),
        cores * math.ceil(total_size / (cores * _MAX_TASK_SIZE)),
    )


def _compute_bin_thresholds(
    numbers: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return midpoints that split the sampled values into bins of roughly equal weight.

    Zero is assigned the part of ``expected_weight`` that the nonzero values do not account for.
    """
    values, inverse = np.unique(numbers[numbers != 0], return_inverse=True)
    weight_sums = np.bincount(inverse, weights[numbers != 0])
    if (zero_weight := expected_weight - weight_sums.sum()) > 100 * len(
        inverse
    ) * sys.float_info.epsilon:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        weight_sums = np.insert(weight_sums, zero_idx, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_weights = np.cumsum(weight_sums).tolist()
    if len(midpoints) < MAX_BINS:
        return midpoints
    thresholds = []
    target_weight = expected_weight / MAX_BINS
    for midpoint, weight_before, weight_after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(weight_before - target_weight) < abs(weight_after - target_weight):
            thresholds.append(midpoint)
            target_weight += expected_weight / MAX_BINS
    return np.array(thresholds)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _EXAMPLES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _to_finite_array(column: pa.ChunkedArray) -> np.ndarray:
    if not np.isfinite(values := column.to_numpy()).all():
        raise ValueError(
            "trees cannot learn from a number, label or weight that is null, NaN or infinite"
        )
    return values


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to uint8 or float32 if that is lossless, preferring the smaller dtype."""
    with np.errstate(invalid="ignore", over="ignore"):
        return next(
            (
                converted
                for converted in map(values.astype, (np.uint8, np.float32))
                if (converted == values).all()
            ),
            values,
        )
