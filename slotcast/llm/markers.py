"""Learn markers: word prefixes, such as the stem of an insult, where a single match is enough to flag a text.

In a model that weights all words of a text, one such word is diluted when the text is long. Markers are
therefore learned separately, as a greedy set cover of the positively labelled texts.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from slotcast.llm.batches import lengths_to_offsets, offsets_to_row_indices
from slotcast.llm.words import LOW_BYTE_MASKS

_STEM_MASKS = LOW_BYTE_MASKS[4:]


class Markers(NamedTuple):
    """``stems`` are word prefixes of four to eight bytes. ``purity`` is their precision: P(positive | text matches)."""

    stems: np.ndarray
    purity: float

    def found_in(self, prefixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the texts that contain a marker, given the first eight bytes of each word."""
        prefix_ids, unique_prefixes = pd.factorize(prefixes)
        is_marker = np.any(
            [np.isin(unique_prefixes & mask, self.stems) for mask in _STEM_MASKS],
            axis=0,
        )
        return np.diff(lengths_to_offsets(is_marker[prefix_ids])[offsets]) > 0


def learn_markers(
    prefixes: np.ndarray,
    offsets: np.ndarray,
    is_positive: np.ndarray,
    support: int,
    purity: float,
) -> Markers:
    """Greedily select the stems with the highest gain: newly covered positive texts minus newly covered negative texts.

    A stem must occur in at least ``support`` positive texts and have a precision of at least ``purity``. A group of
    duplicate texts yields a single marker rather than one for each of its rare words.
    """
    prefix_ids, unique_prefixes = pd.factorize(prefixes)
    stem_ids, stems = pd.factorize((unique_prefixes[:, None] & _STEM_MASKS).ravel())
    stem_row_keys = np.sort(
        stem_ids.reshape(-1, len(_STEM_MASKS))[prefix_ids] << 32
        | offsets_to_row_indices(offsets)[:, None],
        axis=None,
    )
    stem_ids, rows = np.divmod(
        stem_row_keys[np.diff(stem_row_keys, prepend=-1) > 0], 2**32
    )
    doc_freqs = np.bincount(stem_ids)
    positive_counts = np.bincount(stem_ids, is_positive[rows])
    is_eligible = (
        (positive_counts >= support) & (positive_counts >= purity * doc_freqs)
    )[stem_ids]
    stem_ids = stem_ids[is_eligible]
    rows = rows[is_eligible]
    selected = []
    is_covered = np.zeros(len(is_positive), bool)
    row_weights = np.where(is_positive, 1, -1)
    while (gains := np.bincount(stem_ids, (row_weights * ~is_covered)[rows])).max(
        initial=0
    ) > 0:
        # Break ties by support, since the most frequent stem is the most likely to generalize.
        candidates = np.flatnonzero(gains == gains.max())
        selected.append(candidates[positive_counts[candidates].argmax()])
        is_covered[rows[stem_ids == selected[-1]]] = True
    return Markers(
        stems[selected], (is_positive[is_covered].sum() + 1) / (is_covered.sum() + 2)
    )
