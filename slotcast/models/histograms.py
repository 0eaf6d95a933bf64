"""Histogram-based gradient boosting for datasets too large for Spark ML, which stores four bytes per indicator per row.

Each tree level takes one aggregation: tasks sum weights and residuals by node and bin, and splits are chosen
from these histograms. The cost scales with the number of columns rather than indicators, and all ensembles of
a model share the pass. Only the lower-weight sibling is aggregated; the other is derived by histogram
subtraction from the parent. Loss functions, candidate splits and split gains match Spark ML.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from itertools import accumulate, batched, pairwise
from threading import Lock
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

from slotcast.models.binned import BinnedDataset
from slotcast.models.draws import FeatureSubsetSampler, NodeRandomStream
from slotcast.models.examples import Encoder
from slotcast.models.forest import Forest, Node

if TYPE_CHECKING:
    from slotcast.models.boosting import Boosting

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum (node, bin) sums per pass, at 16 bytes each. This also bounds what is collected to the driver.
_MAX_SUMS_PER_PASS = 2**20
_NODES_PER_KEY = 64
_CHECKPOINT_ROUNDS = 20
# Shrinkage is not applied to the first tree, so the first two trees are independent of the learning rate.
_INITIAL_ROUNDS = 2
# Histogram subtraction can leave rounding error in an empty bin. A leaf with this weight fraction exceeds that error.
_NEGLIGIBLE_WEIGHT_FRACTION = 1e-9

# An ensemble's target: the index of its label and weight, and the one-vs-rest positive class (None for regression).
EnsembleSpec = tuple[int, int | None]


def fit_boosted_forests(
    binned: BinnedDataset,
    encoder: Encoder,
    boosting: "Boosting",
    specs: Sequence[EnsembleSpec],
) -> list[Forest]:
    """Fit one forest per spec on all examples. Each predicts the label, or half the log-odds of the positive class.

    Cached trees are reused from a recent fit that differs only in the number of trees.
    Fits that also differ in learning rate share only the initial rounds.
    """
    splits = _CandidateSplits(binned, boosting)
    rounds = []
    pending_updates = []
    persisted_rdds = []
    tree_cache = binned.grown.setdefault((replace(boosting, trees=1), *specs), {})
    initial_cache_and_lock = binned.grown.setdefault(
        ("opening", replace(boosting, trees=1, learning_rate=1), *specs), ({}, Lock())
    )
    blocks = binned.blocks
    step_sizes = [1.0] + [boosting.learning_rate / 2] * (boosting.trees - 1)
    with binned.turns:
        try:
            for round_idx, step_size in enumerate(step_sizes):
                cache, lock = (
                    initial_cache_and_lock
                    if round_idx < _INITIAL_ROUNDS
                    else (tree_cache, nullcontext())
                )
                with lock:
                    if round_idx not in cache:
                        if pending_updates:
                            blocks, pending_updates = (
                                blocks.map(partial(_moved, pending_updates)).persist(
                                    StorageLevel.MEMORY_AND_DISK
                                ),
                                [],
                            )
                            persisted_rdds.append(blocks)
                            if round_idx % _CHECKPOINT_ROUNDS == 0:
                                blocks.checkpoint()
                        seed, trees = boosting.seed + round_idx, [
                            _Tree(spec) for spec in specs
                        ]
                        random_stream = binned.chances.setdefault(
                            seed, NodeRandomStream(binned.spark, encoder.width, seed)
                        )
                        while any(tree.open for tree in trees):
                            _grow_level(
                                blocks,
                                trees,
                                splits,
                                FeatureSubsetSampler(
                                    random_stream, boosting.feature_share
                                ),
                            )
                            while len(persisted_rdds) > 1:
                                persisted_rdds.pop(0).unpersist()
                        cache[round_idx] = trees
                rounds.append(cache[round_idx])
                pending_updates.append(
                    [
                        (tree.routes(splits), step_size * np.array(tree.values))
                        for tree in rounds[-1]
                    ]
                )
        finally:
            for rdd in persisted_rdds:
                rdd.unpersist()
    return [_build_forest(trees, step_sizes, splits, encoder) for trees in zip(*rounds)]


class _CandidateSplits:
    """One candidate split per bin. Numeric features go left at or below the bin, categorical features only in it."""

    def __init__(self, binned: BinnedDataset, boosting: "Boosting"):
        self.boosting = boosting
        self.numbers = len(binned.edges)
        self.starts = list(accumulate(binned.bin_counts, initial=0))
        self.columns = np.repeat(np.arange(len(binned.bin_counts)), binned.bin_counts)
        self.high = np.concatenate([np.arange(count) for count in binned.bin_counts])
        self.low = np.where(self.columns < self.numbers, 0, self.high)
        self.edges = [
            float(edge)
            for column_edges in binned.edges
            for edge in (*column_edges, np.inf)
        ]
        is_indicator = (self.columns >= self.numbers) & (
            self.high + 1 < np.take(binned.bin_counts, self.columns)
        )
        self.slots = np.where(
            self.columns < self.numbers,
            self.columns,
            self.numbers + np.cumsum(is_indicator) - 1,
        )
        self._leaf_weights = [
            boosting.min_leaf_share * total for total in binned.totals
        ]
        self._usable = np.tile(is_indicator, (len(binned.totals), 1))
        for usable, thresholds in zip(self._usable, binned.thresholds):
            for start, edges, column_thresholds in zip(
                self.starts, binned.edges, thresholds
            ):
                usable[start + np.searchsorted(edges, column_thresholds)] = True

    def best(
        self, sums: np.ndarray, label_idx: int, ranks: np.ndarray
    ) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield the best split of each node with positive gain, as a tuple of node index, split index,
        left mean, right mean and whether the left child has more weight.
        """
        if not self._usable[label_idx].any():
            return
        left = sums.copy()
        right = np.empty_like(sums)
        ranks = ranks[:, self.slots]
        for column, (start, end) in enumerate(pairwise(self.starts)):
            cumulative = sums[:, start:end].cumsum(axis=1)
            if column < self.numbers:
                left[:, start:end] = cumulative
            right[:, start:end] = cumulative[:, -1:] - left[:, start:end]
        with np.errstate(divide="ignore", invalid="ignore"):
            left_mean = left.imag / left.real
            right_mean = right.imag / right.real
            min_weight = np.minimum(left.real, right.real)
            gains = (
                left.real
                * right.real
                * ((left_mean - right_mean) / (left.real + right.real)) ** 2
            )
        is_valid = (
            self._usable[label_idx]
            & np.isfinite(ranks)
            & (min_weight > 0)
            & (min_weight >= self._leaf_weights[label_idx])
        )
        gains = np.where(is_valid & (gains >= self.boosting.min_split_gain), gains, 0)
        # Floating-point sums depend on summation order, so use a tolerance to keep tie-breaking deterministic.
        best_splits = np.where(
            gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9), ranks, np.inf
        ).argmin(axis=1)
        for node_idx, split in enumerate(best_splits):
            if gains[node_idx, split] > 0:
                idx = node_idx, split
                yield node_idx, split, left_mean[idx], right_mean[idx], left.real[
                    idx
                ] > right.real[idx]


class _Tree:
    """A tree under construction. ``tests`` maps each internal node to its split and left child; the right child is next.

    ``rests`` maps each open node derived by histogram subtraction to its parent's histogram and the sibling to subtract.
    """

    def __init__(self, spec: EnsembleSpec):
        self.goal = spec
        self.values = [0.0]
        self.open = [0]
        self.depth = 0
        self.drawn = 0
        self.tests: dict[int, tuple[int, int]] = {}
        self.rests: dict[int, tuple[np.ndarray, int]] = {}

    def routes(self, splits: _CandidateSplits) -> tuple:
        """Return the depth and each node's column, left bin range and left child. Leaves route every bin to themselves."""
        columns = np.zeros(len(self.values), np.intp)
        children = np.arange(len(self.values))
        low = np.zeros_like(columns)
        high = np.full_like(columns, splits.high.max())
        for node, (split, child) in self.tests.items():
            columns[node], children[node] = splits.columns[split], child
            low[node], high[node] = splits.low[split], splits.high[split]
        return self.depth, columns, low, high, children

    def split(
        self,
        nodes: Sequence[int],
        histograms: Sequence[np.ndarray],
        splits: _CandidateSplits,
        sampler: FeatureSubsetSampler,
    ):
        """Split the ``nodes`` that have positive gain and queue their children for the next level."""
        aggregated_sums, min_residuals, max_residuals = histograms
        sums_by_node = dict(
            zip((node for node in nodes if node not in self.rests), aggregated_sums)
        )
        for node in self.rests.keys() & nodes:
            parent_sums, sibling = self.rests.pop(node)
            sums_by_node[node] = parent_sums - sums_by_node[sibling]
        sums = np.stack([sums_by_node[node] for node in nodes])
        if not self.depth:
            root_sum = sums[0, : splits.starts[1]].sum()
            self.values[0] = root_sum.imag / root_sum.real
        splittable = np.flatnonzero(
            (min_residuals < max_residuals) & (self.depth < splits.boosting.max_depth)
        )
        best_splits = splits.best(
            sums[splittable], self.goal[0], sampler.ranks(self.drawn, len(splittable))
        )
        for idx, split, left_mean, right_mean, left_is_heavier in best_splits:
            child = len(self.values)
            self.tests[nodes[splittable[idx]]] = split, child
            self.values += [left_mean, right_mean]
            if self.depth + 1 < splits.boosting.max_depth:
                # The order of the open nodes determines which feature subset each one is assigned.
                left_is_lower = (
                    splits.columns[split] < splits.numbers or left_mean < right_mean
                )
                self.open[:0] = (
                    (child + 1, child) if left_is_lower else (child, child + 1)
                )
                if (
                    splits.boosting.min_leaf_share >= _NEGLIGIBLE_WEIGHT_FRACTION
                    and len(self.rests) * sums.shape[1] < _MAX_SUMS_PER_PASS
                ):
                    heavier, lighter = (
                        (child, child + 1) if left_is_heavier else (child + 1, child)
                    )
                    self.rests[heavier] = sums[splittable[idx]].copy(), lighter
        self.drawn += len(splittable)


def _grow_level(
    blocks: RDD,
    trees: Sequence[_Tree],
    splits: _CandidateSplits,
    sampler: FeatureSubsetSampler,
) -> None:
    open_nodes = [
        (tree_idx, node) for tree_idx, tree in enumerate(trees) for node in tree.open
    ]
    routes = []
    for tree in trees:
        routes.append(tree.routes(splits))
        tree.open = []
    # An even batch size keeps siblings in the same batch.
    for batch in batched(
        open_nodes, 2 * max(1, _MAX_SUMS_PER_PASS // (2 * splits.starts[-1]))
    ):
        requests: dict[int, tuple] = {}
        for tree_idx, node in batch:
            *_, needs_sums, nodes = requests.setdefault(
                tree_idx, (trees[tree_idx].goal, routes[tree_idx], [], [])
            )
            needs_sums.append(node not in trees[tree_idx].rests)
            nodes.append(node)
        partial_sums = blocks.mapPartitions(
            partial(_compute_histograms, requests, splits.starts)
        )
        num_histograms = sum(sum(needs_sums) for *_, needs_sums, _ in requests.values())
        if (
            num_histograms * splits.starts[-1] * blocks.getNumPartitions()
            <= _MAX_SUMS_PER_PASS
        ):
            histograms = partial_sums.reduceByKeyLocally(_merge_histograms)
        else:
            histograms = partial_sums.reduceByKey(
                _merge_histograms, 1 + len(batch) // _NODES_PER_KEY
            ).collectAsMap()
        for tree_idx, (*_, nodes) in requests.items():
            chunks = (
                histograms[tree_idx, chunk_start]
                for chunk_start in range(0, len(nodes), _NODES_PER_KEY)
            )
            trees[tree_idx].split(
                nodes,
                [np.concatenate(arrays) for arrays in zip(*chunks)],
                splits,
                sampler,
            )
    for tree in trees:
        tree.depth += 1


def _compute_histograms(
    wanted: Mapping[int, tuple], starts: Sequence[int], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield a partition's min and max residual for each ``wanted`` node, plus per-bin sums where requested.

    Sums are complex numbers, so one addition accumulates both the weight (real) and the weighted residual (imaginary).
    """
    buffers = {}
    for tree_idx, (_, routes, needs_sums, nodes) in wanted.items():
        offsets = np.full(len(routes[-1]), -1)
        num_nodes = len(routes[-1])
        offsets[np.compress(needs_sums, nodes)] = (
            np.arange(sum(needs_sums)) * starts[-1]
        )
        sums = np.zeros((sum(needs_sums), starts[-1]), complex)
        buffers[tree_idx] = (
            offsets,
            sums,
            np.full(num_nodes, np.inf),
            np.full(num_nodes, -np.inf),
        )
    for bins, labels, weights, *scores in blocks:
        for tree_idx, ((label_idx, positive_class), routes, *_) in wanted.items():
            offsets, sums, min_residuals, max_residuals = buffers[tree_idx]
            residuals = _compute_residuals(
                labels[label_idx], positive_class, scores[tree_idx] if scores else None
            )
            if routes[0]:
                leaves = _route_to_leaves(bins, routes)
                np.minimum.at(min_residuals, leaves, residuals)
                np.maximum.at(max_residuals, leaves, residuals)
                selected_rows = np.flatnonzero((offsets >= 0).take(leaves))
                weight = weights[label_idx].take(selected_rows)
                residuals = residuals.take(selected_rows)
                row_offsets = offsets.take(leaves.take(selected_rows))
                cell_indices = (
                    row_offsets + column.take(selected_rows) for column in bins
                )
            else:
                min_residuals[0], max_residuals[0] = min(
                    min_residuals[0], residuals.min()
                ), max(max_residuals[0], residuals.max())
                weight = weights[label_idx]
                cell_indices = (column.astype(np.intp) for column in bins)
            increments = weight.astype(complex)
            increments.imag = weight * residuals
            for start, column in zip(starts, cell_indices):
                np.add.at(sums.ravel()[start:], column, increments)
    for tree_idx, (_, sums, min_residuals, max_residuals) in buffers.items():
        *_, needs_sums, nodes = wanted[tree_idx]
        for chunk_start in range(0, len(nodes), _NODES_PER_KEY):
            chunk_end = chunk_start + _NODES_PER_KEY
            chunk_sums = sums[
                sum(needs_sums[:chunk_start]) : sum(needs_sums[:chunk_end])
            ]
            yield (tree_idx, chunk_start), [
                chunk_sums,
                min_residuals[nodes[chunk_start:chunk_end]],
                max_residuals[nodes[chunk_start:chunk_end]],
            ]


def _merge_histograms(
    some: Sequence[np.ndarray], others: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        merge(left, right)
        for merge, left, right in zip((np.add, np.minimum, np.maximum), some, others)
    ]


def _compute_residuals(
    labels: np.ndarray, positive_class: int | None, scores: np.ndarray | None
) -> np.ndarray:
    """Return the next tree's targets: the label (+1/-1 for classification) in round one, then the negative loss gradient."""
    targets = (
        labels.astype(np.float64)
        if positive_class is None
        else 2.0 * (labels == np.float64(positive_class)) - 1
    )
    if scores is None:
        return targets
    with np.errstate(over="ignore"):
        return (
            2 * (targets - scores)
            if positive_class is None
            else 4 * targets / (1 + np.exp(2 * targets * scores))
        )


def _route_to_leaves(bins: np.ndarray, routes: tuple) -> np.ndarray:
    depth, columns, low, high, children = routes
    row_indices, low, spans = (
        np.arange(bins.shape[1]),
        low.astype(bins.dtype),
        (high - low).astype(bins.dtype),
    )
    # Bins are unsigned, so a bin below the range wraps around and a single comparison checks both bounds.
    nodes = children[0] + (bins[columns[0]] - low[0] > spans[0])
    offsets = columns * len(row_indices)
    for _ in range(depth - 1):
        row_bins = bins.take(offsets.take(nodes) + row_indices)
        nodes = children.take(nodes) + (row_bins - low.take(nodes) > spans.take(nodes))
    return nodes


def _moved(rounds: Sequence[Sequence[tuple]], block: tuple) -> tuple:
    """Return the block with each ensemble's scores updated by the trees in ``rounds``."""
    bins, labels, weights, *scores = block
    for updates in rounds:
        deltas = (
            values.take(_route_to_leaves(bins, routes)) for routes, values in updates
        )
        scores = list(map(np.add, scores, deltas) if scores else deltas)
    return bins, labels, weights, *scores


def _build_forest(
    trees: Sequence[_Tree],
    step_sizes: Sequence[float],
    splits: _CandidateSplits,
    encoder: Encoder,
) -> Forest:
    features_by_slot = encoder.meanings(
        int(splits.slots[split]) for tree in trees for split, _ in tree.tests.values()
    )
    roots, nodes = [], []
    for tree, step_size in zip(trees, step_sizes):
        roots.append(root := len(nodes))
        for node, value in enumerate(tree.values):
            if node in tree.tests:
                split, child = tree.tests[node]
                column, category = features_by_slot[splits.slots[split]]
                split_value = splits.edges[split] if category is None else category
                nodes.append(Node(column, split_value, root + child, root + child + 1))
            else:
                nodes.append(
                    Node(None, float(step_size * value), root + node, root + node)
                )
    return Forest(roots, nodes)
