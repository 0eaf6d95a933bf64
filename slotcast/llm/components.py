"""Connected components, both distributed over an edge DataFrame and in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.joins import skew_join
from slotcast.sources.workspace import materialize


def connected_components(edge_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the minimum node of its component, for every non-root node with an edge.

    ``edge_df`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until only stars are left. The number of steps is logarithmic in the component size, the edge
    table never grows, and a node's neighbours are never collected in a single task.
    """
    id_cols = edge_df.columns
    edges = edge_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    ).where("node != root")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        parents = _get_min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = skew_join(edges, parents, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        min_neighbours = _get_min_neighbours(large_star)
        sibling_edges = (
            skew_join(large_star, min_neighbours, "node")
            .where("root != lowest")
            .select("root", "lowest")
        )
        edges = materialize(
            min_neighbours.union(sibling_edges).toDF("node", "root").distinct()
        )
    return edges


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, given the edges between ``left`` and ``right``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
