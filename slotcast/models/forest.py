"""Represent fitted Spark trees as plain lists, so that a single expression can score any number of ensembles.

Chaining Spark ML models adds a query plan node per model, and hundreds of nodes overwhelm the optimizer.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.models.examples import Encoder, Features

_DEBUG_STRING_PATTERN = re.compile(
    r"Tree \d+ \(weight (\S+)\)|If \(feature (\d+) (?:<= (\S+)|in \{(\S+)\})\)|Predict: (\S+)|Else"
)


class Node(NamedTuple):
    """A split on ``column`` with child indices ``yes`` and ``no``, or a leaf that predicts ``value``.

    A numeric feature takes the ``yes`` branch if it is at most ``value``, a categorical one if it equals ``value``.
    """

    column: str | None
    value: float | str
    yes: int
    no: int


class Forest(NamedTuple):
    """The trees of one ensemble. Splits use column names and raw values, so no encoder or vocabulary is needed."""

    roots: list[int]
    nodes: list[Node]

    @classmethod
    def of(
        cls,
        model: "GBTClassificationModel | GBTRegressionModel | Forest",
        encoder: Encoder,
        factor: float = 1.0,
    ) -> "Forest":
        """Extract the trees of a model trained on the ``encoder``'s vectors, scaling all predictions by ``factor``."""
        if isinstance(model, Forest):
            nodes = [
                (
                    node._replace(value=factor * node.value)
                    if node.column is None
                    else node
                )
                for node in model.nodes
            ]
            return cls(model.roots, nodes)
        matches = _DEBUG_STRING_PATTERN.findall(model.toDebugString)
        features_by_slot = encoder.meanings(
            int(slot) for _, slot, *_ in matches if slot
        )
        roots = []
        nodes = []
        split_stack = []
        tree_weight = 0.0
        for weight, slot, threshold, levels, prediction in matches:
            node_index = len(nodes)
            if weight:
                tree_weight = factor * float(weight)
                roots.append(node_index)
            elif prediction:
                nodes.append(
                    Node(None, tree_weight * float(prediction), node_index, node_index)
                )
            elif slot:
                column, category = features_by_slot[int(slot)]
                nodes.append(
                    Node(
                        column,
                        float(threshold) if threshold else category,
                        node_index + 1,
                        node_index + 1,
                    )
                )
                split_stack.append((node_index, "yes" if levels == "0.0" else "no"))
            else:
                split_index, else_branch = split_stack.pop()
                nodes[split_index] = nodes[split_index]._replace(
                    **{else_branch: node_index}
                )
        return cls(roots, nodes)

    def part(self, start: int, end: int) -> "Forest":
        """Return the trees from ``start`` (inclusive) to ``end`` (exclusive) as a new forest."""
        node_start, *_, node_end = [*self.roots, len(self.nodes)][start : end + 1]
        nodes = [
            node._replace(yes=node.yes - node_start, no=node.no - node_start)
            for node in self.nodes[node_start:node_end]
        ]
        return Forest([root - node_start for root in self.roots[start:end]], nodes)


class StagedForests:
    """An append-only sequence of stages, each with one forest per output, broadcast to the executors.

    Query plans hold only broadcast handles. Consecutive stages share a broadcast, and two broadcasts are merged
    when the newer has more than half as many stages as the older. This keeps about log n broadcasts, and
    appending a stage rarely rebroadcasts an earlier one.
    """

    def __init__(self, spark: SparkSession, features: Features):
        self._spark = spark
        self._features = features
        self._stages: list[Sequence[Forest]] = []
        self._runs: list[tuple[int, Broadcast]] = []

    def extend(self, stages: Sequence[Sequence[Forest]]) -> None:
        if not (run_length := len(stages)):
            return
        self._stages += stages
        while self._runs and self._runs[-1][0] < 2 * run_length:
            previous_length, broadcast = self._runs.pop()
            run_length += previous_length
            # Spark resends the data if an existing plan still references this broadcast.
            broadcast.unpersist()
        flattened = _flatten_forests(self._stages[-run_length:], self._features)
        self._runs.append((run_length, self._spark.sparkContext.broadcast(flattened)))

    def running_scores(self, last_only: bool = False, kind: str = "string") -> Column:
        """Return an array of cumulative scores per output for each stage, or for the last stage only.

        Ordinal columns must already be encoded. Categorical columns are cast to the SQL type ``kind`` for comparison.
        """
        if not self._stages:
            return F.expr("CAST(array() AS array<array<double>>)")
        broadcasts = [broadcast for _, broadcast in self._runs]
        num_outputs = len(self._stages[0])
        ordered_columns = self._features.ordered

        @F.arrow_udf("array<array<double>>")
        def score(*columns: pa.Array) -> pa.Array:
            row_indices = np.arange(len(columns[0]))
            numeric_arrays = [
                column.to_numpy(zero_copy_only=False)
                for column in columns[: len(ordered_columns)]
            ]
            totals = np.zeros((num_outputs, len(row_indices)))
            history = []
            for split_values, stages in (broadcast.value for broadcast in broadcasts):
                categoricals = zip(columns[len(ordered_columns) :], split_values)
                codes = [
                    pc.index_in(column, pa.array(values, column.type)).fill_null(-1)
                    for column, values in categoricals
                ]
                flat_features = np.concatenate(
                    [*numeric_arrays, *codes], dtype=np.float64
                )
                for forests in stages:
                    for total, (roots, feature_indices, low, high, yes, no) in zip(
                        totals, forests
                    ):
                        nodes = np.repeat(roots[:, None], len(row_indices), axis=1)
                        while ((yes_children := yes[nodes]) != nodes).any():
                            feature_values = flat_features[
                                feature_indices[nodes] * len(row_indices) + row_indices
                            ]
                            nodes = np.where(
                                (low[nodes] <= feature_values)
                                & (feature_values <= high[nodes]),
                                yes_children,
                                no[nodes],
                            )
                        for leaf_values in high[nodes]:
                            total += leaf_values
                    history += [] if last_only else [totals.copy()]
            cumulative_scores = np.stack(history or [totals]).transpose(2, 0, 1)
            stage_scores = pa.FixedSizeListArray.from_arrays(
                cumulative_scores.ravel(), num_outputs
            )
            return pa.FixedSizeListArray.from_arrays(
                stage_scores, cumulative_scores.shape[1]
            ).cast(pa.list_(pa.list_(pa.float64())))

        numeric_columns = (
            F.expr(f"double({quoted(name)})") for name in ordered_columns
        )
        return score(
            *numeric_columns,
            *(F.expr(f"{kind}({quoted(name)})") for name in self._features.categories),
        )


def score_forests(
    spark: SparkSession,
    forests: Sequence[Forest],
    features: Features,
    kind: str = "string",
) -> Column:
    """Return an array column with each forest's prediction. Ordinal columns must already be encoded."""
    staged_forests = StagedForests(spark, features)
    staged_forests.extend([forests])
    return staged_forests.running_scores(last_only=True, kind=kind)[0]


def score_narrowed_rows(
    spark: SparkSession, forests: Sequence[Forest], encoder: Encoder
) -> Column:
    """Like :func:`score_forests`, but for rows from ``encoder.narrowed``, so no strings are sent to Python workers."""
    features = encoder.features
    code_columns = encoder.code_columns
    nodes = [node for forest in forests for node in forest.nodes]
    split_values = {
        name: sorted({node.value for node in nodes if node.column == name})
        for name in features.categories
    }
    codes = {
        name: encoder.vocabulary.codes_of(name, values)
        for name, values in split_values.items()
    }

    def encode_node(node: Node) -> Node:
        value = codes[node.column][node.value] if node.column in codes else node.value
        return node._replace(
            column=code_columns.get(node.column, node.column), value=value
        )

    encoded_forests = [
        Forest(roots, list(map(encode_node, forest_nodes)))
        for roots, forest_nodes in forests
    ]
    encoded_features = Features(
        features.numbers,
        *(
            [code_columns[name] for name in names]
            for names in (split_values, features.codes)
        ),
    )
    return score_forests(spark, encoded_forests, encoded_features, kind="bigint")


def _flatten_forests(
    stages: Sequence[Sequence[Forest]], features: Features
) -> tuple[list[list[str]], list[list[tuple]]]:
    """Return each categorical column's split values, and each forest as arrays of single-feature range checks.

    A categorical value is encoded as its index in the split values. A leaf stores its prediction as the upper bound.
    """
    index_by_column = {
        name: index
        for index, name in enumerate([*features.ordered, *features.categories])
    }
    split_values: dict[str, dict[str, int]] = {name: {} for name in features.categories}

    def to_range(column: str | None, value: float | str) -> tuple[float, float]:
        if column not in split_values:
            return -np.inf, value
        code = split_values[column].setdefault(value, len(split_values[column]))
        return code, code

    def to_arrays(forest: Forest) -> tuple:
        columns, values, yes, no = zip(*forest.nodes)
        low, high = np.array(list(map(to_range, columns, values)), np.float64).T.copy()
        feature_indices = [index_by_column.get(column, 0) for column in columns]
        return (
            np.array(forest.roots),
            np.array(feature_indices),
            low,
            high,
            np.array(yes),
            np.array(no),
        )

    arrays = [[to_arrays(forest) for forest in stage] for stage in stages]
    return [list(values) for values in split_values.values()], arrays
