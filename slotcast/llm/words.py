"""Vectorized tokenization of text batches into 64-bit word and shingle hashes.

Words are delimited by ASCII whitespace. Hashing is case-insensitive for the ASCII letters A to Z only.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.batches import lengths_to_offsets, get_bytes_and_offsets, ranges

# 2**64 divided by the golden ratio: an odd constant whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedTexts(NamedTuple):
    """A tokenized batch, in which text ``i`` has words ``bounds[i]:bounds[i + 1]`` and starts at byte ``origins[i]``.

    ``heads`` holds the first eight bytes of each word as a little-endian integer.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    heads: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def split_words(texts: pa.Array) -> TokenizedTexts:
    # Pad each text with eight spaces so that an eight-byte read is safe at any position in a word.
    content, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" " * 8)
    )
    in_word = (content != ord(" ")) & (content - ord("\t") > ord("\r") - ord("\t"))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    hashes, prefixes = _compute_hashes_and_prefixes(
        lowercase_ascii(content), starts, ends - starts
    )
    return TokenizedTexts(
        hashes,
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        text_offsets[:-1],
        prefixes,
    )


def lowercase_ascii(content: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in an array of UTF-8 bytes."""
    return content + (content - ord("A") < 26).view(np.uint8) * np.uint8(32)


def shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order, and the per-text offsets into them."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + num_windows]
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return mix64(combined[ranges(bounds[:-1], counts)]), lengths_to_offsets(counts)


def _compute_hashes_and_prefixes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    uint64_view = np.ndarray(max(len(content) - 7, 0), "<u8", content, strides=(1,))

    def hash_chunks(
        offsets: np.ndarray, bytes_left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_GAMMA), chunks

    hashes, prefixes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    chunk_offsets = 8 * ranges(np.ones_like(long_word_idx), extra_chunk_counts)
    extra_hashes, _ = hash_chunks(
        starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
    )
    hashes[long_word_idx] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes, prefixes
