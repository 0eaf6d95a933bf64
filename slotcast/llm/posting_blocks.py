"""Per-shard inverted index with geometrically blocked posting lists (based on Bruch et al., 2024).

Term ids are assigned by descending document frequency. Each posting list longer than one block is clustered by
document similarity, and the clusters are split into blocks. A block's *summary* is the element-wise maximum of
its document vectors, quantized up to one byte, so its dot product with a query is an upper bound on their scores.

A query traverses its posting lists starting from the rarest term. A document seen for the first time contains
none of the rarer query terms, so a summary only needs the dimensions for its own term and more frequent ones.
The longest lists therefore have the shortest summaries. A block is skipped only if its upper bound is below
the score threshold.
"""

from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_row_indices,
    ranges,
)
from slotcast.llm.words import lowercase_ascii

# Upper bound on an impact, which is a term's score contribution per unit of query weight.
MAX_IMPACT = 10**6
_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_SKETCH_WIDTH = 32
# Memory budget for the dense vectors used to build block summaries.
_DENSE_BYTES = 2**24


class BlockingConfig(NamedTuple):
    """Posting lists get one cluster per ``cluster_size`` documents and at most ``block_size`` documents per block.

    Summaries use at most ``summary_bytes`` per posting in the shard, about twice what prose needs. A list that
    exceeds this budget or fits in one block has only a list-level bound, so it is either skipped or fully scanned.
    """

    block_size: int = 32
    cluster_size: int = 128
    summary_bytes: int = 32


class Terms(NamedTuple):
    """Tokenized texts: concatenated term bytes (``letters``), term ``ends`` and per-text term offsets (``bounds``)."""

    letters: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        content, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_term = _IS_TERM_BYTE.take(content)
        starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
        return cls(
            content[in_term],
            np.cumsum(ends - starts),
            np.searchsorted(starts, text_offsets),
        )


class Shard:
    """The index of one shard, stored as arrays with the names and dtypes in ``TYPES``.

    ``letters`` and ``lengths`` store the vocabulary, ``holders`` each term's document frequency, and ``peaks`` its
    maximum impact quantized to one byte. ``rows`` and ``impacts`` are the postings in term order. The most frequent
    terms also have ``blocks``, whose ``members`` are padded with a sentinel row index, and one row of ``summaries``
    per dimension.
    """

    TYPES = {
        **{"doc_ids": "<i8", "rows": "<u2", "impacts": "<i4"},
        **{"letters": "u1", "lengths": "<i4", "holders": "<i4", "peaks": "u1"},
        **{"block_size": "<i4", "blocks": "<i4", "members": "<u2", "summaries": "u1"},
    }
    MAX_DOCUMENTS = 2**15

    def __init__(self, **arrays: np.ndarray):
        vars(self).update(arrays)

    @classmethod
    def build(
        cls,
        doc_ids: np.ndarray,
        terms: Terms,
        dampings: np.ndarray,
        config: BlockingConfig,
    ) -> "Shard":
        """Index documents that contain at least one term in total. A term with frequency ``tf`` has the impact
        ``MAX_IMPACT * 1000 * tf // (1000 * tf + damping)``.
        """
        encoded = build_term_array(
            lowercase_ascii(terms.letters), np.diff(terms.ends, prepend=0)
        ).dictionary_encode()
        occurrences = encoded.indices.to_numpy().astype(
            np.int64
        ) << 16 | offsets_to_row_indices(terms.bounds)
        posting_keys, term_freqs = np.unique(occurrences, return_counts=True)
        doc_freqs = np.bincount(posting_keys >> 16)
        term_order = np.argsort(-doc_freqs, kind="stable")
        posting_order = ranges(
            lengths_to_offsets(doc_freqs)[term_order], doc_freqs[term_order]
        )
        doc_freqs = doc_freqs[term_order]
        rows = (posting_keys[posting_order] & 0xFFFF).astype(np.uint16)
        term_freqs = term_freqs[posting_order]
        impacts = MAX_IMPACT * 1000 * term_freqs // (1000 * term_freqs + dampings[rows])
        offsets = lengths_to_offsets(doc_freqs)
        quantized_impacts = (-(-impacts // _QUANTIZATION_STEP)).astype(np.uint8)

        blocks_by_term, summaries = _build_posting_blocks(
            rows, quantized_impacts, offsets, len(doc_ids), config
        )
        term_bytes, term_offsets = get_bytes_and_offsets(
            encoded.dictionary.take(term_order)
        )
        return cls(
            doc_ids=doc_ids,
            rows=rows,
            impacts=impacts,
            letters=term_bytes,
            lengths=np.diff(term_offsets),
            holders=doc_freqs,
            peaks=np.maximum.reduceat(quantized_impacts, offsets[:-1]),
            block_size=np.array([config.block_size]),
            blocks=np.array([len(blocks) for blocks in blocks_by_term], np.int64),
            members=np.concatenate([*blocks_by_term, rows[:0]], axis=None),
            summaries=np.concatenate([*summaries, quantized_impacts[:0]], axis=None),
        )

    @classmethod
    def unpack(cls, row: pa.StructScalar) -> "Shard":
        """Deserialize a shard from whichever :meth:`pack` columns are present in ``row``."""
        return cls(
            **{
                name: np.frombuffer(row[name].as_buffer(), cls.TYPES[name])
                for name in row
                if name in cls.TYPES
            }
        )

    def pack(self) -> dict[str, bytes]:
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in self.TYPES.items()
        }

    def find(self, query_terms: pa.Array) -> np.ndarray:
        """Return the term id of each of the distinct ``query_terms``, or -1 if it is not in the shard."""
        positions = pc.index_in(
            build_term_array(self.letters, self.lengths),
            query_terms.cast(pa.large_binary()),
        )
        term_ids = np.full(len(query_terms), -1)
        term_ids[positions.drop_null()] = np.flatnonzero(positions.is_valid())
        return term_ids

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the documents that were not pruned. ``term_ids`` must be ascending.

        The result includes every document that reaches both ``floor`` and the shard's ``k``-th highest score.
        """
        upper_bounds = np.cumsum(weights * self.peaks[term_ids]) * _QUANTIZATION_STEP
        is_unseen = np.arange(len(self.doc_ids) + 1) < len(self.doc_ids)
        scored_rows = [self.rows[:0]]
        scores = np.empty(0, np.int64)
        for i in reversed(range(len(term_ids))):
            if upper_bounds[i] < floor:
                break
            term_id, remaining = term_ids[i], slice(i + 1)
            rows = posting_list = self.rows[
                self._list_bounds[term_id] : self._list_bounds[term_id + 1]
            ]
            if term_id < len(self.blocks):
                members, summaries = self._blocks_of(term_id)
                rows = members[
                    weights[remaining]
                    @ summaries[term_ids[remaining]]
                    * _QUANTIZATION_STEP
                    >= floor
                ]
            scored_rows.append(np.sort(rows[is_unseen[rows]]))
            is_unseen[posting_list] = False
            if len(scored_rows[-1]):
                scores = np.append(
                    scores,
                    weights[remaining]
                    @ self._impacts_of(term_ids[remaining], scored_rows[-1]),
                )
                floor = (
                    max(floor, np.partition(scores, -k)[-k])
                    if len(scores) >= k
                    else floor
                )
        return self.doc_ids[np.concatenate(scored_rows)], scores

    def _blocks_of(self, term_id: int) -> tuple[np.ndarray, np.ndarray]:
        (block_start, summary_start), (block_end, summary_end) = self._block_bounds[
            term_id : term_id + 2
        ]
        members = self.members.reshape(-1, self.block_size[0])[block_start:block_end]
        return members, self.summaries[summary_start:summary_end].reshape(
            term_id + 1, -1
        )

    def _impacts_of(self, term_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        lookup_keys = term_ids[:, None] << 16 | rows
        positions = np.minimum(
            self._cells.searchsorted(lookup_keys), len(self._cells) - 1
        )
        return np.where(
            self._cells[positions] == lookup_keys, self.impacts[positions], 0
        )

    @cached_property
    def _list_bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.holders)

    @cached_property
    def _cells(self) -> np.ndarray:
        return offsets_to_row_indices(self._list_bounds) << 16 | self.rows

    @cached_property
    def _block_bounds(self) -> np.ndarray:
        """Start offsets of each term's blocks and of their summaries."""
        return np.column_stack(
            [
                lengths_to_offsets(self.blocks),
                lengths_to_offsets(self.blocks * np.arange(1, len(self.blocks) + 1)),
            ]
        )


def build_term_array(term_bytes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(term_bytes),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _build_posting_blocks(
    rows: np.ndarray,
    quantized_impacts: np.ndarray,
    offsets: np.ndarray,
    num_docs: int,
    config: BlockingConfig,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Split the long posting lists into blocks and return the blocks and their summaries."""
    doc_freqs = np.diff(offsets)
    num_lists = min(
        np.count_nonzero(doc_freqs > config.block_size), _DENSE_BYTES // num_docs
    )
    dense = np.zeros((num_docs + 1, num_lists), np.uint8)
    dense[
        rows[: offsets[num_lists]], offsets_to_row_indices(offsets[: num_lists + 1])
    ] = quantized_impacts[: offsets[num_lists]]

    # A random projection approximately preserves the angles and norms of the IDF-weighted document vectors.
    rng = np.random.default_rng(0)
    idf = np.log((num_docs + 1) / doc_freqs[:num_lists, None])
    projection = (rng.standard_normal((num_lists, _SKETCH_WIDTH)) * idf).astype(
        np.float32
    )
    sketches = np.concatenate(
        [chunk @ projection for chunk in np.array_split(dense, 16)]
    )
    unit_sketches = sketches / np.maximum(
        np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9
    )
    l1_norms = dense.sum(axis=1, dtype=np.int64)

    blocks_by_term = []
    summaries = []
    remaining_bytes = config.summary_bytes * len(rows)
    for term_id, (start, end) in enumerate(pairwise(offsets[: num_lists + 1].tolist())):
        members = rows[start:end]
        centres = members[
            rng.integers(len(members), size=max(2, len(members) // config.cluster_size))
        ]
        blocks = _split_clusters(
            members,
            (unit_sketches[members] @ unit_sketches[centres].T).argmax(axis=1),
            l1_norms,
            config,
        )
        if (remaining_bytes := remaining_bytes - len(blocks) * (term_id + 1)) < 0:
            break
        blocks_by_term.append(blocks)
        summaries.append(dense[blocks.T, : term_id + 1].max(axis=0).T)
    return blocks_by_term, summaries


def _split_clusters(
    members: np.ndarray,
    clusters: np.ndarray,
    l1_norms: np.ndarray,
    config: BlockingConfig,
) -> np.ndarray:
    """Split each cluster into padded, fixed-size blocks of documents with similar L1 norms."""
    sizes = np.bincount(clusters)
    padded_offsets = lengths_to_offsets(
        -(-sizes // config.block_size) * config.block_size
    )
    blocks = np.full(padded_offsets[-1], len(l1_norms) - 1, members.dtype)
    blocks[ranges(padded_offsets[:-1], sizes)] = members[
        np.lexsort((l1_norms[members], clusters))
    ]
    return blocks.reshape(-1, config.block_size)
