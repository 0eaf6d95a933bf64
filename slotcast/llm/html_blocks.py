"""Parse possibly malformed HTML into text blocks annotated with structural metadata."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# Page regions, as indicated by the markup. When regions are nested, the higher value takes precedence.
PLAIN, MAIN, ARTICLE, FURNITURE = range(4)

# Inline elements don't end a block, void elements have no content, and raw-text or invisible content is skipped.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.I)
    for name in ("script", "style", "textarea", "title")
}
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_PAGE_LEVEL_TAGS = ("html", "body", "main")
_CONTAINER_TAGS = frozenset("article body div main section".split())
_PHRASING_TAGS = _INLINE_TAGS | _VOID_TAGS | _INVISIBLE_TAGS
# Opening one of these tags implicitly closes the current element if it has the same name.
_AUTO_CLOSING_TAGS = frozenset("a dd dt li p td th tr".split())
# Keywords in a class, id or role that indicate boilerplate, followed by neutral ones that only describe layout.
_COMMENT_WORDS = frozenset(["comment", "comments"])
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar social "
    "sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form global icons item left links list main "
    "page panel post posts primary reader right secondary section signup site slot stories text thread top unit user "
    "widget wrap wrapper".split()
)
_LABEL_WORD_PATTERN = re.compile("[a-z]+")

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.I | re.S | re.A,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_CHARREF_PATTERN = re.compile(r"(?<=&#)(?=\d{9})0*(\d{1,8})\d*", re.A)


class Block(NamedTuple):
    """A text block. ``markup`` lists the tags since the previous block; ``container`` is its container element's id.

    ``doubts`` is a boilerplate score: the number of ancestors that are forms or have boilerplate labels. Some sites
    wrap the whole page in such an element, so the score is only meaningful relative to the page's other blocks.
    """

    text: str
    markup: str
    region: int
    doubts: int
    container: int
    mostly_links: bool


class _Element(NamedTuple):
    name: str
    region: int
    doubts: int
    container: int
    unseen: bool


def parse_blocks(page: str) -> list[Block]:
    """Return non-empty text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while tag := _MARKUP_PATTERN.search(page, pos):
        if tag.start() > pos:
            parser.add_text(page[pos : tag.start()])
        pos = tag.end()
        is_end_tag, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            parser.close(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            end_tag = _RAW_TEXT_END_PATTERNS[name].search(page, pos)
            pos = end_tag.start() if end_tag else len(page)
        else:
            parser.open(name, attributes)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", PLAIN, 0, 0, False)]
        self._open_names = Counter()
        self._containers = self._link_chars = 0
        self._texts: list[str] = []
        self._tags: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            self._texts.append(
                html.unescape(_LONG_CHARREF_PATTERN.sub(r"\1", text))
                if "&" in text
                else text
            )
            if self._open_names["a"]:
                self._link_chars += len(self._texts[-1].strip())

    def open(self, name: str, attributes: str) -> None:
        current_tag = self._stack[-1].name
        if (name == current_tag and name in _AUTO_CLOSING_TAGS) or (
            current_tag == "p" and name not in _PHRASING_TAGS
        ):
            self.close(current_tag)
        _, region, boilerplate_score, container_id, is_invisible = self._stack[-1]
        labels, is_hidden = _parse_labels(attributes) if attributes else ((), False)
        is_invisible = is_invisible or is_hidden or name in _INVISIBLE_TAGS
        if name not in _INLINE_TAGS and not is_invisible:
            self.end_block()
            self._tags.append(f"<{'.'.join((name, *labels[:1]))}>")
            boilerplate_words = (
                frozenset().union(*map(_get_boilerplate_words, labels))
                if name not in _PAGE_LEVEL_TAGS
                else ()
            )
            region = _classify_region(name, labels, boilerplate_words, region)
            boilerplate_score = boilerplate_score + bool(
                boilerplate_words or name == "form"
            )
            if name in _CONTAINER_TAGS:
                container_id = self._containers = self._containers + 1
        if name not in _VOID_TAGS and not (
            name in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            self._stack.append(
                _Element(name, region, boilerplate_score, container_id, is_invisible)
            )
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block-level element."""
        if name in _INLINE_TAGS:
            while (
                self._open_names[name]
                and self._stack[-1].name in _INLINE_TAGS
                and self._pop() != name
            ):
                pass
        elif self._open_names[name]:
            while self._pop() != name:
                pass
        elif name in ("br", "p") and not self._stack[-1].unseen:
            self.end_block()

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, *metadata, _ = self._stack[-1]
            self.blocks.append(
                Block(
                    text,
                    " ".join(self._tags),
                    *metadata,
                    2 * self._link_chars > len(text),
                )
            )
            self._tags = []
        self._texts, self._link_chars = [], 0

    def _pop(self) -> str:
        name, *_, is_invisible = self._stack[-1]
        if name not in _INLINE_TAGS and not is_invisible:
            self.end_block()
            self._tags.append(f"</{name}>")
        self._stack.pop()
        self._open_names[name] -= 1
        return name


def _parse_labels(attributes: str) -> tuple[list[str], bool]:
    """Return an element's labels (class, role, itemprop and id values) and whether it is hidden."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(
        values.get(name, "") for name in ("class", "role", "itemprop", "id")
    ).split()
    return labels, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")


def _get_boilerplate_words(label: str) -> frozenset[str]:
    """Return a label's boilerplate keywords, or an empty set if any other word is not a layout word.

    This avoids false positives such as 'share-price'.
    """
    words = frozenset(_LABEL_WORD_PATTERN.findall(label))
    return (
        words & _BOILERPLATE_WORDS
        if words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
        else frozenset()
    )


def _classify_region(
    name: str, labels: list[str], boilerplate_words: Iterable[str], parent_region: int
) -> int:
    if name in ("html", "body"):
        return parent_region
    if name == "main":
        # Don't inherit FURNITURE here, or an unclosed menu would mark the rest of the page as boilerplate.
        return ARTICLE if parent_region == ARTICLE else MAIN
    is_page_header = parent_region == PLAIN and (
        name == "header" or "header" in labels or "site-header" in labels
    )
    if (
        is_page_header
        or name in _BOILERPLATE_TAGS
        or _COMMENT_WORDS.intersection(boilerplate_words)
    ):
        return FURNITURE
    return (
        max(parent_region, ARTICLE)
        if name == "article" or "articlebody" in labels
        else parent_region
    )
