"""Model weights sharded into stripes of rows in a table, and updated by the tasks that aggregate the gradients."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from slotcast.llm.batches import Batches
from slotcast.sources.workspace import drop_scratch_tables, materialize

GRADIENT_SCHEMA = "stripe long, task long, rows binary, values binary"
FAN_IN = 256
_STRIPE_ROWS = 2**12
_STRIPES_PER_TASK = 32
# Sentinel task ID for a stripe's state (weights and curvatures), which is shuffled together with its gradients.
_STATE_TASK_ID = -1
# Floating-point data compresses poorly.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
}


class OptimizerStep(NamedTuple):
    """Update rule that adds ``rate * gradient / (curvature + damping)`` to a weight and clips it to +/- ``limit``.

    The curvature is an exponentially decayed sum of the observed and expected counts of the weight's outcome.
    """

    rate: float
    damping: float
    limit: float

    def take(
        self,
        weights: np.ndarray,
        curvature: np.ndarray,
        gradient: np.ndarray,
        observed: np.ndarray,
    ) -> None:
        curvature[:] = curvature / 2 + np.maximum(observed - gradient / 2, 0)
        weights[:] = np.clip(
            weights + self.rate * gradient / (curvature + self.damping),
            -self.limit,
            self.limit,
        )


class WeightTable:
    """A zero-initialized weight array of the given ``shape``. Each row spans the last axis."""

    def __init__(
        self, shape: tuple[int, ...], step: OptimizerStep, fan_in: int = FAN_IN
    ):
        self._shape = shape
        self._step = step
        self._fan_in = fan_in
        self._stripes = math.ceil(math.prod(shape[:-1]) / _STRIPE_ROWS)
        self._state: DataFrame | None = None

    def update(self, gradients: DataFrame, tasks: int) -> np.ndarray:
        """Sum the gradients from ``tasks`` tasks, apply one optimizer step, and return the weights as float16.

        Gradients are summed by tree aggregation, merging at most ``fan_in`` gradients per stripe at each node.
        """
        width = self._shape[-1]
        previous_state = self._state
        while tasks > self._fan_in:
            regrouped = gradients.withColumn(
                "task", (gradients.task / self._fan_in).cast("long")
            )
            regrouped = regrouped.repartition("stripe", "task").sortWithinPartitions(
                "stripe", "task"
            )
            gradients = regrouped.mapInArrow(
                partial(_merge_gradients, width), GRADIENT_SCHEMA
            )
            tasks = -(-tasks // self._fan_in)
        if previous_state:
            gradients = gradients.union(
                previous_state.selectExpr(
                    "stripe", f"{_STATE_TASK_ID}L", "binary(NULL)", "values"
                )
            )
        partitioned = gradients.repartition(
            math.ceil(self._stripes / _STRIPES_PER_TASK), "stripe"
        )
        updated_state = partitioned.sortWithinPartitions("stripe", "task").mapInArrow(
            partial(_update_weights, width, self._step),
            "stripe long, values binary, published binary",
        )
        self._state = materialize(updated_state, _UNCOMPRESSED_WRITE_OPTIONS)
        if previous_state:
            drop_scratch_tables(previous_state)
        weights = np.zeros((self._stripes, _STRIPE_ROWS * width), np.float16)
        for stripe, weight_bytes in self._state.select("stripe", "published").collect():
            weights[stripe] = np.frombuffer(weight_bytes, np.float16)
        return weights.ravel()[: math.prod(self._shape)].reshape(self._shape)


def to_gradient_stripes(sums: np.ndarray) -> Batches:
    """Split this task's gradients and observed counts (two float32 matrices) into stripes, skipping unobserved rows."""
    for stripe, start in enumerate(range(0, sums.shape[1], _STRIPE_ROWS)):
        yield from _pack_nonzero_rows(
            stripe,
            TaskContext.get().partitionId(),
            sums[:, start : start + _STRIPE_ROWS],
        )


def _pack_nonzero_rows(stripe: int, task_id: int, sums: np.ndarray) -> Batches:
    if len(row_indices := np.flatnonzero(sums[1].any(axis=1))):
        packed = {
            "rows": row_indices.astype(np.uint16).tobytes(),
            "values": sums[:, row_indices].tobytes(),
        }
        yield pa.RecordBatch.from_pylist([{"stripe": stripe, "task": task_id} | packed])


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _accumulate_row(sums: np.ndarray, row: dict) -> None:
    row_indices = np.frombuffer(row["rows"], np.uint16) if row["rows"] else slice(None)
    sums[:, row_indices] += np.frombuffer(row["values"], np.float32).reshape(
        2, -1, sums.shape[2]
    )


def _merge_gradients(width: int, batches: Batches) -> Batches:
    for key, rows in groupby(_rows(batches), lambda row: (row["stripe"], row["task"])):
        sums = np.zeros((2, _STRIPE_ROWS, width), np.float32)
        for row in rows:
            _accumulate_row(sums, row)
        yield from _pack_nonzero_rows(*key, sums)


def _update_weights(width: int, step: OptimizerStep, batches: Batches) -> Batches:
    for stripe, rows in groupby(_rows(batches), lambda row: row["stripe"]):
        state, sums = np.zeros((2, 2, _STRIPE_ROWS, width), np.float32)
        for row in rows:
            _accumulate_row(state if row["task"] == _STATE_TASK_ID else sums, row)
        step.take(*state, *sums)
        packed = {
            "values": state.tobytes(),
            "published": state[0].astype(np.float16).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([{"stripe": stripe} | packed])
