"""Numerical routines for a hashed maximum-entropy language model with a hierarchical (class-factored) softmax.

A word's probability is the product of the conditional probabilities along the path from the root, through nested
classes, to the word. Each factor is a softmax over eight children. Its logits are the children's log frequencies
plus one row of weights per context feature, looked up by hashing the feature together with the class.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from slotcast.llm.batches import lengths_to_offsets, offsets_to_row_indices
from slotcast.llm.words import GOLDEN_GAMMA, mix64

BRANCHING_FACTOR = 8
_ONES = np.ones(BRANCHING_FACTOR, np.float32)


class Network(NamedTuple):
    """The class hierarchy and weights of the model.

    ``parents`` and ``slots`` give each node's parent class and child index, for words first and then classes.
    Both are -1 for a root.

    A feature is a tuple of distances back from the predicted word: (1, 2) is a trigram and (2,) is a
    skip-gram. ``weights`` holds one hashed table per feature.
    """

    parents: np.ndarray
    slots: np.ndarray
    priors: np.ndarray
    features: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return context hashes of shape (features, tokens). Positions before the start of a text use a padding token."""
        tokens, positions = (
            tokens.astype(np.int64),
            np.arange(len(tokens)) - offsets[offsets_to_row_indices(offsets)],
        )
        lags = {lag for feature in self.features for lag in feature}
        lagged_tokens = {
            lag: ((np.roll(tokens, lag) + 1) * (positions >= lag)).view(np.uint64)
            for lag in lags
        }
        hashes = np.ones((len(self.features), len(tokens)), np.uint64)
        for feature_hashes, feature in zip(hashes, self.features):
            for lag in feature:
                feature_hashes[:] = feature_hashes * GOLDEN_GAMMA + lagged_tokens[lag]
        return (mix64(hashes) >> 16).view(np.int64)

    def log10_probabilities(
        self, words: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each word given its context, normalized over the words in its tree."""
        log_probs = np.zeros(len(words))
        for positions, _, target_indices, exp_logits in self._decisions(
            words, contexts
        ):
            log_probs[positions] += np.log10(
                exp_logits.ravel()[target_indices] / (exp_logits @ _ONES)
            )
        return log_probs

    def add_gradient(
        self,
        words: np.ndarray,
        contexts: np.ndarray,
        gradient: np.ndarray,
        observed_counts: np.ndarray,
    ) -> None:
        """Accumulate the log-likelihood gradient, and how often each weight's child was the target, in place."""
        for _, feature_rows, target_indices, residuals in self._decisions(
            words, contexts
        ):
            residuals *= (-1 / (residuals @ _ONES))[:, None]
            residuals.ravel()[target_indices] += 1
            slots = target_indices & (BRANCHING_FACTOR - 1)
            for rows, sums, counts in zip(feature_rows, gradient, observed_counts):
                # Viewing pairs of floats as complex numbers halves the cost of the scatter-add.
                for sum_pairs, residual_pairs in zip(
                    sums.view(np.complex64).T, residuals.view(np.complex64).T
                ):
                    np.add.at(sum_pairs, rows, residual_pairs)
                np.add.at(
                    counts.ravel(), rows * BRANCHING_FACTOR + slots, np.float32(1)
                )

    def _decisions(
        self, words: np.ndarray, contexts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]]:
        """Traverse the tree from the words up to the root, one level at a time.

        Yields the positions of the active words, their weight rows per feature, the flat indices of the target
        children, and the exponentiated logits of all children.
        """
        class_offset = len(self.parents) - len(self.priors)
        row_mask = self.weights.shape[1] - 1
        positions, nodes = np.arange(len(words)), words
        while len(positions):
            classes = self.parents[nodes]
            feature_rows = [
                (context[positions] + classes) & row_mask for context in contexts
            ]
            logits = self.priors.take(classes, 0)
            for table, rows in zip(self.weights, feature_rows):
                logits += table.take(rows, 0)
            yield positions, feature_rows, np.arange(
                len(positions)
            ) * BRANCHING_FACTOR + self.slots[nodes], np.exp(logits, logits)
            has_parent = self.parents[classes + class_offset] >= 0
            positions, nodes = positions[has_parent], classes[has_parent] + class_offset


def init_network(
    trees: Sequence[np.ndarray], features: tuple[tuple[int, ...], ...], table_bits: int
) -> Network:
    """Initialize a network that predicts each word in proportion to its mass, regardless of context.

    ``trees`` holds the masses of disjoint sets of words, which are numbered consecutively. The classes of each
    set form a Huffman tree, so frequent words have short paths.
    """
    word_offsets = lengths_to_offsets([len(masses) for masses in trees])
    class_offsets = lengths_to_offsets(
        [max(1, -(-(len(masses) - 1) // (BRANCHING_FACTOR - 1))) for masses in trees]
    )
    parents, slots = np.full((2, word_offsets[-1] + class_offsets[-1]), -1)
    priors = np.full((class_offsets[-1], BRANCHING_FACTOR), -np.inf, np.float32)
    for masses, word_start, (class_start, class_end) in zip(
        trees, word_offsets.tolist(), pairwise(class_offsets.tolist())
    ):
        heap = list(zip(masses.tolist(), count(word_start)))
        heapq.heapify(heap)
        for class_id in range(class_start, class_end):
            num_children = len(heap) - (class_end - class_id - 1) * (
                BRANCHING_FACTOR - 1
            )
            child_masses, children = map(
                np.array, zip(*(heapq.heappop(heap) for _ in range(num_children)))
            )
            parents[children], slots[children] = class_id, np.arange(num_children)
            priors[class_id, :num_children] = np.log(child_masses / child_masses.sum())
            heapq.heappush(
                heap, (float(child_masses.sum()), int(word_offsets[-1]) + class_id)
            )
    return Network(
        parents,
        slots,
        priors,
        features,
        np.zeros((len(features), 2**table_bits, BRANCHING_FACTOR), np.float16),
    )
