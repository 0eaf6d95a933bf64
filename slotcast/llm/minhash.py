"""MinHash signatures and early pruning of candidate pairs with BayesLSH (Satuluri and Parthasarathy, 2012)."""

from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa

from slotcast.llm.batches import lengths_to_offsets
from slotcast.llm.words import GOLDEN_GAMMA, mix64, shingles, split_words

VALUE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are a candidate pair if all MinHash values in at least one band match. Their signatures are then
    compared ``step`` values at a time, and the pair is pruned once the posterior probability of reaching
    ``threshold`` falls below ``tolerance``. With the defaults, the false negative rate is about 5e-6 for a
    pair exactly at the threshold, and below 1e-8 at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the tolerance in [0, 1)"
            )
        if min(self.shingle_words, self.bands, self.band_values, self.step) < 1:
            raise ValueError(
                "shingle words, bands, band values and step must be positive"
            )

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and per-text offsets. Texts shorter than a shingle are padded to yield exactly one."""
        words = split_words(texts)
        pad_lengths = np.maximum(self.shingle_words - np.diff(words.bounds), 0)
        padded = np.insert(
            words.hashes, np.repeat(words.bounds[1:], pad_lengths), GOLDEN_GAMMA
        )
        return shingles(
            padded, words.bounds + lengths_to_offsets(pad_lengths), self.shingle_words
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per text: the low 16 bits of its minimum shingle hash under each permutation."""
        multipliers = (
            mix64(np.arange(1, self.values + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        min_hashes = [
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), offsets[:-1]
            )
            for multiplier in multipliers
        ]
        return np.stack(min_hashes, axis=1).astype(VALUE_TYPE)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, returning LSH bucket keys of shape (bands, texts)."""
        multipliers = mix64(np.arange(1, self.band_values + 1, dtype=np.uint64))
        return np.ascontiguousarray(
            (signatures.reshape(-1, self.bands, self.band_values) @ multipliers).T
        )

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum number of matches among ``num_compared`` values for a pair to survive pruning.

        Under a uniform prior, m matches give the posterior Beta(m + 1, num_compared - m + 1). Its mass above the
        threshold equals the binomial probability of at most m successes in num_compared + 1 trials with p = threshold.
        """
        trials, posterior = num_compared + 1, 0.0
        for matches in range(num_compared if self.threshold < 1 else 0):
            log_binom_coeff = (
                lgamma(trials + 1) - lgamma(matches + 1) - lgamma(trials - matches + 1)
            )
            posterior += exp(
                log_binom_coeff
                + matches * log(self.threshold)
                + (trials - matches) * log(1 - self.threshold)
            )
            if posterior >= self.tolerance:
                return matches
        return num_compared

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs of row indices that pass the Bayesian test at every comparison step."""
        matches = np.zeros(len(left), np.int64)
        for start in range(0, self.values, self.step):
            values = np.ascontiguousarray(signatures[:, start : start + self.step])
            matches += np.count_nonzero(
                values.take(left, 0) == values.take(right, 0), axis=1
            )
            keep_mask = matches >= self.least_matches(start + values.shape[1])
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right
