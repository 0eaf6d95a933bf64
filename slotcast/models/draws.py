"""Random sampling of examples and features for tree training.

Sampling uses Spark's own random number generators, seeded as in Spark ML. A seed therefore behaves the same for
small datasets, which are trained with Spark ML, and large ones, which use histogram-based boosting.
"""

import math
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def sample_examples(examples: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample a fraction ``share`` of the examples for computing the bin thresholds of numeric features."""
    if share >= 1:
        return examples
    spark, jdf = examples.sparkSession, examples._jdf
    sampled_rdd = jdf.javaRDD().sample(
        False,
        share,
        spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt(),
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )


class NodeRandomStream:
    """Generates ``width`` uniform random numbers per tree node.

    Trees with the same seed share the stream, regardless of depth, learning rate and feature fraction.
    """

    _LEAST_NODES = 15
    # Maximum number of values cached for reuse by other trees. Values for later nodes are regenerated on demand.
    _KEPT = 2**20

    def __init__(self, spark: SparkSession, width: int, seed: int):
        self.width = width
        self._spark = spark
        self._generator = spark._jvm.java.util.Random(seed)
        self._turn = Lock()
        self._seeds: list[int] = []
        self._kept: list[np.ndarray] = []

    def of(self, start: int, end: int) -> list[np.ndarray]:
        """Return the random numbers for nodes ``start`` (inclusive) to ``end`` (exclusive)."""
        with self._turn:
            if len(self._kept) < min(end, capacity := self._KEPT // self.width):
                self._kept += self._draw(
                    len(self._kept),
                    min(max(end, len(self._kept) + self._LEAST_NODES), capacity),
                )
            return self._kept[start:end] + self._draw(max(start, len(self._kept)), end)

    def _draw(self, start: int, end: int) -> list[np.ndarray]:
        if start >= end:
            return []
        self._seeds += [
            self._generator.nextLong() for _ in range(len(self._seeds), end)
        ]
        rand_exprs = (
            f"transform(sequence(1, {self.width}), slot -> rand({seed}L))"
            for seed in self._seeds[start:end]
        )
        ((random_values,),) = self._spark.sql(
            f"SELECT array({', '.join(rand_exprs)}) AS chances FROM VALUES (0)"
        ).collect()
        return list(np.array(random_values))


class FeatureSubsetSampler:
    """Samples the feature vector indices that each node of a tree may split on."""

    def __init__(self, random_stream: NodeRandomStream, share: float):
        self._chances = random_stream
        self._width = random_stream.width
        self._offered = math.ceil(share * random_stream.width)

    def ranks(self, start: int, num_nodes: int) -> np.ndarray:
        """Return each feature's position in the subset (infinity if excluded) for ``num_nodes`` nodes from ``start``."""
        ranks = np.full((num_nodes, self._width), np.inf)
        np.put_along_axis(
            ranks, self._offers(start, num_nodes), np.arange(self._offered), axis=1
        )
        return ranks

    def _offers(self, start: int, num_nodes: int) -> np.ndarray:
        """Draw a reservoir sample of feature indices for each node."""
        reservoirs = np.tile(np.arange(self._offered), (num_nodes, 1))
        remaining = np.arange(self._offered, self._width)
        if num_nodes and len(remaining):
            positions = (
                np.array(self._chances.of(start, start + num_nodes))[
                    :, : len(remaining)
                ]
                * (remaining + 1)
            ).astype(int)
            node_idx, selected_idx = np.nonzero(positions < self._offered)
            np.maximum.at(
                reservoirs.ravel(),
                node_idx * self._offered + positions[node_idx, selected_idx],
                remaining[selected_idx],
            )
        return reservoirs
