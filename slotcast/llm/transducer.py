"""A minimal acyclic finite-state transducer that maps words to id sequences (Mihov and Maurel, 2000).

Each arc consumes a byte and emits the ids common to all words that pass through it. Emitting ids as
early as possible lets words that end in the same bytes and ids share their suffix states.
"""

from collections.abc import Mapping
from functools import cache
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    ranges,
)

# Words never contain spaces, so a space is safe to use as the end-of-word marker.
_END_OF_WORD = b" "


class Transducer(NamedTuple):
    """A transducer stored as flat arrays, which can be memory-mapped. The last state is the start state.

    Arcs are sorted by their key, ``state * 256 + byte``. Arc ``i`` transitions to ``targets[i]`` and
    emits ``outputs[output_bounds[i]:output_bounds[i + 1]]``.
    """

    arc_keys: np.ndarray
    targets: np.ndarray
    output_bounds: np.ndarray
    outputs: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found in the lexicon, and their ids. Traversal is vectorized across words."""
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(words.cast(pa.binary()), b"", _END_OF_WORD)
        )
        is_known = np.zeros(len(words), bool)
        arcs_taken = np.zeros(len(data), np.int64)
        active_rows = np.arange(len(words) if len(self.arc_keys) else 0)
        states = np.repeat(self.arc_keys[-1:] >> 8, len(active_rows))
        positions = offsets[active_rows]
        while len(active_rows):
            keys = states << 8 | data[positions]
            arcs = np.searchsorted(self.arc_keys[:-1], keys)
            arcs_taken[positions] = arcs
            has_arc = self.arc_keys[arcs] == keys
            at_end = positions == offsets[active_rows + 1] - 1
            is_known[active_rows[has_arc & at_end]] = True
            has_next = has_arc & ~at_end
            active_rows = active_rows[has_next]
            states = self.targets[arcs[has_next]]
            positions = positions[has_next] + 1
        path_lengths = np.diff(offsets) * is_known
        arcs = arcs_taken[ranges(offsets[:-1], path_lengths)]
        output_lengths = self.output_bounds[arcs + 1] - self.output_bounds[arcs]
        ids = self.outputs[ranges(self.output_bounds[arcs], output_lengths)]
        return is_known, to_list_array(
            ids, lengths_to_offsets(output_lengths)[lengths_to_offsets(path_lengths)]
        )


def compile_transducer(lexicon: Mapping[bytes, tuple[int, ...]]) -> Transducer:
    """Compile ``lexicon`` into a transducer, deduplicating states with identical arcs. Words must not contain spaces."""
    states: dict[tuple, int] = {(): 0}

    @cache
    def build_suffix_state(suffix: bytes) -> int:
        """Return the state that consumes ``suffix`` without output. A word's ids are all emitted once its prefix is unique."""
        arc = (
            (suffix[0], build_suffix_state(suffix[1:]), ())
            if suffix
            else (ord(_END_OF_WORD), 0, ())
        )
        return states.setdefault((arc,), len(states))

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(words, lambda word: word[depth : depth + 1]):
            branch = list(group)
            if len(branch) > 1:
                common_ids = commonprefix([lexicon[word] for word in branch])
                target = build_state(branch, depth + 1, len(common_ids))
            else:
                common_ids = lexicon[branch[0]]
                target = build_suffix_state(branch[0][depth + 1 :]) if byte else 0
            arcs.append((ord(byte or _END_OF_WORD), target, common_ids[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted(lexicon), 0, 0)
    arcs = [
        (state << 8 | byte, target, ids)
        for out_arcs, state in states.items()
        for byte, target, ids in out_arcs
    ]
    return Transducer(
        np.array([key for key, _, _ in arcs], np.int64),
        np.array([target for _, target, _ in arcs], np.int64),
        lengths_to_offsets(np.array([len(ids) for _, _, ids in arcs], np.int64)),
        np.array([token for _, _, ids in arcs for token in ids], np.int32),
    )
