"""Predict a posterior over domains for each text, where class 0 is unwanted text.

Markers flag texts that a single word identifies as unwanted. Softmax regression on hashed words classifies the rest.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    rebatch_by_bytes,
)
from slotcast.llm.corpus import filter_ids
from slotcast.llm.markers import Markers, learn_markers
from slotcast.llm.words import TokenizedTexts, split_words
from slotcast.sources.workspace import materialize

UNWANTED_CLASS = 0
_BATCH_ROWS = 128
# Damps the first updates of a rare word's weights, so that they cannot overfit its documents.
_INITIAL_SQUARED_GRADIENT = 0.3


@dataclass(frozen=True)
class DomainClassifier:
    """A domain classifier trained on at most ``sample_rows`` labelled documents, sampled by a hash of their id.

    Each text is a binary bag of words, hashed to ``2 ** feature_bits`` features. Only those features and the
    distinct word prefixes are collected to the driver. A marker must occur in at least ``marker_support`` unwanted
    texts of the sample, and these must make up at least ``marker_purity`` of the texts that contain it.
    """

    sample_rows: int = 4_000
    feature_bits: int = 16
    epochs: int = 8
    learning_rate: float = 6.0
    marker_support: int = 10
    marker_purity: float = 0.95

    def posteriors(
        self, docs: DataFrame, labels: DataFrame, num_domains: int
    ) -> DataFrame:
        """Train on ``labels`` and return ``doc_id``, ``n_tokens`` and ``posteriors`` for each text.

        ``labels`` has ``doc_id`` and an integer ``domain``. A domain missing from the sample gets zero probability.
        With no labels at all, the posterior is uniform.
        """
        matched_labels = labels.join(docs, "doc_id", "left_semi")
        sampled_labels = materialize(
            matched_labels.orderBy(F.xxhash64("doc_id")).limit(self.sample_rows)
        )
        featurize = partial(_featurize, self.feature_bits)
        features_df = filter_ids(docs, sampled_labels).mapInArrow(
            featurize, "doc_id long, words array<int>, heads array<long>"
        )
        sample = features_df.join(sampled_labels, "doc_id").toArrow().sort_by("doc_id")
        markers, weights = self._fit(sample, num_domains)
        # A broadcast does not ship code, so it must not contain instances of this package's classes.
        model_bc = docs.sparkSession.sparkContext.broadcast((weights, *markers))
        schema = "doc_id long, n_tokens long, posteriors array<double>"
        return docs.mapInArrow(partial(_classify, self.feature_bits, model_bc), schema)

    def _fit(self, sample: pa.Table, num_domains: int) -> tuple[Markers, np.ndarray]:
        prefix_lists = sample["heads"].combine_chunks()
        prefixes = prefix_lists.flatten().to_numpy().view(np.uint64)
        offsets = lengths_to_offsets(prefix_lists.value_lengths().to_numpy())
        is_unwanted = sample["domain"].to_numpy() == UNWANTED_CLASS
        markers = learn_markers(
            prefixes, offsets, is_unwanted, self.marker_support, self.marker_purity
        )
        return markers, self._fit_softmax(
            sample.filter(~markers.found_in(prefixes, offsets)), num_domains
        )

    def _fit_softmax(self, sample: pa.Table, num_domains: int) -> np.ndarray:
        """Fit the softmax weights with AdaGrad on the log loss. The last feature is the bias."""
        weights = np.zeros((2**self.feature_bits + 1, num_domains))
        words = sample["words"].combine_chunks()
        labels = sample["domain"].to_numpy()
        if not len(sample):
            return weights
        weights[-1, np.bincount(labels, minlength=num_domains) == 0] = -np.inf
        squared_gradients = np.full_like(weights, _INITIAL_SQUARED_GRADIENT)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for rows in np.array_split(
                rng.permutation(len(sample)), max(len(sample) // _BATCH_ROWS, 8)
            ):
                batch = words.take(rows)
                features, offsets = batch.values.to_numpy(), batch.offsets.to_numpy()
                errors = (
                    np.eye(num_domains)[labels[rows]]
                    - _softmax(weights, features, offsets)
                ) * _l2_scale_factors(offsets)
                active_features, inverse = np.unique(features, return_inverse=True)
                gradient = np.column_stack(
                    [
                        np.bincount(inverse, column)
                        for column in errors[offsets_to_row_indices(offsets)].T
                    ]
                )
                squared_gradients[active_features] += gradient**2
                weights[active_features] += (
                    self.learning_rate
                    * gradient
                    / np.sqrt(squared_gradients[active_features])
                )
        return weights.astype(np.float32)


def _features(words: TokenizedTexts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text, including the bias, and their offsets."""
    rows = np.arange(len(words.bounds))
    bias = 1 << bits
    hashed = (words.hashes >> (64 - bits)).view(np.int64)
    packed_keys = np.sort(
        np.append(
            offsets_to_row_indices(words.bounds) << (bits + 1) | hashed,
            rows[:-1] << (bits + 1) | bias,
        )
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return packed_keys & (2 * bias - 1), np.searchsorted(
        packed_keys, rows << (bits + 1)
    )


def _l2_scale_factors(offsets: np.ndarray) -> np.ndarray:
    """Return the factors that scale each text's feature vector to unit L2 norm."""
    return 1 / np.sqrt(np.diff(offsets))[:, None]


def _softmax(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    logits = np.add.reduceat(
        weights.take(features, 0), offsets[:-1]
    ) * _l2_scale_factors(offsets)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _featurize(bits: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text"):
        words = split_words(batch["text"])
        features, offsets = _features(words, bits)
        prefixes = [
            pd.unique(words.heads[start:end]).view(np.int64)
            for start, end in pairwise(words.bounds)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": to_list_array(features.astype(np.int32), offsets),
                "heads": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )


def _classify(bits: int, shared: Broadcast, batches: Batches) -> Batches:
    weights, *marker_fields = shared.value
    markers = Markers(*marker_fields)
    for batch in rebatch_by_bytes(batches, "text"):
        words = split_words(batch["text"])
        marker_probs = markers.purity * markers.found_in(words.heads, words.bounds)
        posteriors = _softmax(weights, *_features(words, bits)) * (
            1 - marker_probs[:, None]
        )
        posteriors[:, UNWANTED_CLASS] += marker_probs
        posterior_lists = to_list_array(
            posteriors.ravel(), np.arange(len(batch) + 1) * posteriors.shape[1]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(words.bounds),
                "posteriors": posterior_lists,
            }
        )
