"""Chat template and tokenizer for formatting, escaping, tokenizing and parsing conversation turns."""

import base64
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import permutations
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE uses to split text before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long texts are chunked at word boundaries, which leaves tokens unchanged. Only words longer than a chunk are split.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?= \S))|.{8192}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
# Opening and closing turn delimiters for each role.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings around a turn, and whose texts are learned.

    A role without ``marks`` of its own is written out between the first two ``other_marks``. Inside a text,
    a backslash is put after the first character of every control string, and every backslash is doubled.
    With ``learn_closing``, the mark that ends a learned turn is learned too.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self):
        reserved_chars = {"\\", *(delimiter[:1] for delimiter in self.controls)}
        if any(
            len(delimiter) < 2
            or delimiter[0] == "\\"
            or reserved_chars & set(delimiter[1:])
            for delimiter in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no start of another inside"
            )
        if any(
            delimiter.startswith(other)
            for delimiter, other in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> list[str]:
        return [
            *(delimiter for pair in self.marks.values() for delimiter in pair),
            *self.other_marks,
        ]

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parts(self, turn: Turn) -> list[str]:
        """The formatted turn as control strings with an escaped text between each two. The last text is its own."""
        if turn.role in self.marks:
            opening, closing = self.marks[turn.role]
            return [opening, self.escape(turn.text), closing]
        opening, separator, closing = self.other_marks
        return [
            opening,
            self.escape(turn.role),
            separator,
            self.escape(turn.text),
            closing,
        ]

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into turns. Raise ``ValueError`` if this template could not produce it."""
        role_by_opening = {opening: role for role, (opening, _) in self.marks.items()}
        turns = []
        _, *segments = self._control.split(formatted)
        for delimiter, text, prev_text in zip(
            segments[::2], segments[1::2], ["", *segments[1::2]]
        ):
            if delimiter in role_by_opening or delimiter == self.other_marks[1]:
                turns.append(
                    Turn(
                        role_by_opening.get(delimiter, self.unescape(prev_text)),
                        self.unescape(text),
                    )
                )
        if "".join(part for turn in turns for part in self.parts(turn)) != formatted:
            raise ValueError("the text is no conversation in this template")
        return turns

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, ["\\", *self.controls])))


@dataclass(frozen=True)
class ChatTokenizer:
    """A byte-level vocabulary, which loses nothing of a text, followed by one id per control string."""

    template: ChatTemplate
    encoding: tiktoken.Encoding

    @classmethod
    def load(
        cls, ranks_path: str | None = None, template: ChatTemplate = ChatTemplate()
    ) -> "ChatTokenizer":
        """Load a local ``.tiktoken`` file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        special_tokens = {
            delimiter: token_id
            for token_id, delimiter in enumerate(
                template.controls, start=max(ranks.values()) + 1
            )
        }
        encoding = tiktoken.Encoding(
            path.stem,
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        return cls(template, encoding)

    def encode(self, turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask of a formatted turn."""
        *parts, closing = self.template.parts(turn)
        ids: list[int] = []
        for delimiter, text in zip(parts[::2], parts[1::2]):
            ids.append(self.encoding.encode_single_token(delimiter))
            text_start = len(ids)
            for chunk in _CHUNK_PATTERN.findall(text):
                ids += self.encoding.encode_ordinary(chunk)
        ids.append(self.encoding.encode_single_token(closing))
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[text_start : None if self.template.learn_closing else -1] = (
            turn.role in self.template.learned_roles
        )
        return np.array(ids, np.int32), loss_mask

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist(), errors="strict")
