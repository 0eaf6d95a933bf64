"""A BPE tokenizer with end-of-word suffixes, stored as flat arrays, for batch encoding and decoding.

The arrays and a transducer of frequent words are serialized to one Arrow file, which the workers on a
machine memory-map and share. Only the Unicode normalizer and pre-tokenizer come from the
``tokenizers`` library, since they must match its version of the Unicode tables.
"""

import json
import re
from collections.abc import Mapping
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotcast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    split_ranges_by_cost,
)
from slotcast.llm.merges import MergeTable
from slotcast.llm.transducer import Transducer, compile_transducer

_MERGE_BATCH_BYTES = 2**18
# Most words are Latin-1 letters followed by punctuation. A vectorized fast path pre-tokenizes these.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^[{_PLAIN_LETTERS}]*[[:punct:]]*$"


class Codec:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``; decoding keeps special tokens.

    A *word* is a run of characters in the raw text, delimited by ASCII whitespace. The tokenizer drops whitespace,
    so a text's ids are the concatenated ids of its words. Each word is split into *pre-tokens*, and BPE merges
    are applied to each pre-token independently.
    """

    def __init__(self, arrays: Mapping[str, pa.Array]):
        self._arrays = dict(arrays)
        self._merges = MergeTable(
            self._numbers("merge_pairs"), self._numbers("merge_results")
        )
        self.transducer = Transducer(*map(self._numbers, Transducer._fields))

    @classmethod
    def from_definition(cls, definition: dict) -> "Codec":
        """Build a codec with an empty transducer from a parsed tokenizer file."""
        model = definition["model"]
        _require_word_end_bpe(definition)
        vocab = model["vocab"] | {
            added["content"]: added["id"] for added in definition["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        splitter_config = definition | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        arrays = {
            "tokens": pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.string(),
            ),
            "special_ids": pa.array(
                [added["id"] for added in definition["added_tokens"]], pa.int32()
            ),
            "byte_ids": pa.array(
                [vocab[char] for char in _build_byte_alphabet()], pa.int32()
            ),
            "last_byte_ids": pa.array(
                [
                    vocab[char + model["end_of_word_suffix"]]
                    for char in _build_byte_alphabet()
                ]
            ),
            "merge_pairs": pa.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
            ),
            "merge_results": pa.array(
                [vocab[left + right] for left, right in merges], pa.int32()
            ),
            "splitter": pa.array([json.dumps(splitter_config)]),
        }
        codec = cls(arrays | _transducer_to_arrays(compile_transducer({})))
        test_inputs = pa.array(
            [_PLAIN_LETTERS + punctuation, "a b\n", *codec._specials[0]]
        )
        if codec.encode(test_inputs) != codec._merge_any(test_inputs):
            raise ValueError(
                "the tokenizer must lower the case, part letters from punctuation and drop white space"
            )
        return codec

    @classmethod
    def map_file(cls, path: str) -> "Codec":
        """Load a codec by memory-mapping a local file, without copying its arrays."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls({name: batch[name].values for name in batch.column_names})

    def with_lexicon(self, words: pa.Array) -> "Codec":
        """Return a copy of this codec with ``words`` compiled into its transducer."""
        lexicon = dict(
            zip(
                words.cast(pa.binary()).to_pylist(),
                map(tuple, self._merge_words(words).to_pylist()),
            )
        )
        return Codec(self._arrays | _transducer_to_arrays(compile_transducer(lexicon)))

    def to_bytes(self) -> bytes:
        batch = pa.record_batch(
            {
                name: to_list_array(array, lengths_to_offsets([len(array)]))
                for name, array in self._arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        in_lexicon, lexicon_ids = self.transducer.look_up(words.dictionary)
        word_ids = _interleave_lists(
            in_lexicon,
            lexicon_ids.filter(in_lexicon),
            self._merge_words(words.dictionary.filter(~in_lexicon)),
        )
        return _concat_lists(
            word_ids.take(words.indices), word_lists.offsets.to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping out-of-vocabulary ids."""
        id_to_token = self._arrays["tokens"]
        flat_ids = ids.flatten().to_numpy()
        tokens = id_to_token.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(id_to_token)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        return pc.binary_join(to_list_array(tokens, offsets), " ")

    def _numbers(self, name: str) -> np.ndarray:
        return self._arrays[name].to_numpy()

    def _merge_words(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        merged = [
            self._merge_portion(words[start:end])
            for start, end in split_ranges_by_cost(sizes, _MERGE_BATCH_BYTES)
        ]
        return pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()

    def _merge_portion(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        return _interleave_lists(
            is_plain,
            self._merge_plain(words.filter(is_plain)),
            self._merge_any(words.filter(~is_plain)),
        )

    def _merge_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words, whose pre-tokens are their lowercased letters and their trailing punctuation."""
        lowercased = pc.utf8_lower(words)
        data, word_offsets = get_bytes_and_offsets(lowercased)
        letter_bytes = pc.binary_length(
            pc.ascii_rtrim(lowercased, punctuation)
        ).to_numpy()
        split_points = np.append(
            np.column_stack([word_offsets[:-1], word_offsets[:-1] + letter_bytes]),
            len(data),
        )
        offsets = split_points[np.diff(split_points, prepend=-1) > 0]
        merged = to_list_array(
            *self._merges.apply(self._symbols(data, offsets), offsets)
        )
        return _concat_lists(merged, np.searchsorted(offsets, word_offsets))

    def _merge_any(self, words: pa.Array) -> pa.ListArray:
        by_word = list(map(self._parts, words.to_pylist()))
        pretokens = [
            pretoken for word_pretokens in by_word for pretoken in word_pretokens
        ]
        # A special token gets a one-symbol placeholder, which is overwritten with its id below.
        strings = [
            pretoken if isinstance(pretoken, str) else "!" for pretoken in pretokens
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings))
        )
        data = self._bytes_by_character[
            np.frombuffer("".join(strings).encode("utf-16-le"), "<u2")
        ]
        symbols = self._symbols(data, offsets)
        special_indices = [
            i for i, pretoken in enumerate(pretokens) if not isinstance(pretoken, str)
        ]
        symbols[offsets[special_indices]] = [pretokens[i] for i in special_indices]
        merged = to_list_array(*self._merges.apply(symbols, offsets))
        return _concat_lists(
            merged,
            lengths_to_offsets(np.fromiter(map(len, by_word), np.int64, len(by_word))),
        )

    def _symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map each byte to its token id, using the end-of-word variant for the last byte of each pre-token."""
        symbols = self._numbers("byte_ids")[data]
        symbols[offsets[1:] - 1] = self._numbers("last_byte_ids")[data[offsets[1:] - 1]]
        return symbols

    def _parts(self, word: str) -> list[str | int]:
        """Split a word into pre-tokens, with one character per byte. Special tokens are returned as their ids."""
        normalize, pre_tokenize = self._splitter
        special_ids, pattern = self._specials
        pretokens: list[str | int] = []
        for segment in pattern.split(word):
            pretokens += (
                [special_ids[segment]]
                if segment in special_ids
                else [pretoken for pretoken, _ in pre_tokenize(normalize(segment))]
            )
        return pretokens

    @cached_property
    def _splitter(self):
        tokenizer = Tokenizer.from_str(self._arrays["splitter"][0].as_py())
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        return normalize, tokenizer.pre_tokenizer.pre_tokenize_str

    @cached_property
    def _specials(self) -> tuple[dict[str, int], re.Pattern]:
        ids = self._arrays["special_ids"]
        special_ids = dict(
            zip(self._arrays["tokens"].take(ids).to_pylist(), ids.to_pylist())
        )
        longest_first = sorted(special_ids, key=len, reverse=True)
        return special_ids, re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _bytes_by_character(self) -> np.ndarray:
        table = np.zeros(512, np.uint8)
        table[list(map(ord, _build_byte_alphabet()))] = np.arange(256)
        return table


def _require_word_end_bpe(definition: dict) -> None:
    model = definition["model"]
    unsupported = [
        definition["decoder"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
    ]
    unsupported += [
        added[flag]
        for added in definition["added_tokens"]
        for flag in ("single_word", "normalized")
    ]
    if (
        model["type"] != "BPE"
        or not model.get("end_of_word_suffix")
        or not definition["pre_tokenizer"]
        or any(unsupported)
    ):
        raise ValueError(
            "only a plain byte-level BPE tokenizer with word ends and without a decoder is supported"
        )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, others to the next unused code point."""
    unused = iter(range(256, 512))
    return [
        char if char.isprintable() and char != " " else chr(next(unused))
        for char in map(chr, range(256))
    ]


def _transducer_to_arrays(transducer: Transducer) -> dict[str, pa.Array]:
    return {name: pa.array(values) for name, values in transducer._asdict().items()}


def _interleave_lists(
    mask: np.ndarray, where_true: pa.ListArray, where_false: pa.ListArray
) -> pa.ListArray:
    """Interleave two list arrays according to ``mask``, preserving the order within each."""
    indices = np.where(mask, np.cumsum(mask), len(where_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([where_true, where_false]).take(indices)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
