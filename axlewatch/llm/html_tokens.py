"""Tokenize possibly malformed HTML into a balanced stream of block tags and text.

Missing end tags are inserted and unmatched ones are ignored. Inline markup is flattened into the surrounding
text unless it has a boilerplate name. Scripts, styles, comments and the title are skipped.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from axlewatch.llm.html_names import (
    ARTICLE_TAGS,
    BOILERPLATE_TAGS,
    contains_article,
    extract_names,
    has_article_name,
    has_boilerplate_name,
)

MAX_NESTING_DEPTH = 48

# Element names from the HTML standard, grouped by layout and parsing rules.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "option": {"option"},
}
_ALLOWED_IN_PARAGRAPH = _INLINE_TAGS | {
    "button",
    "select",
    "svg",
    "math",
    "object",
    "audio",
    "video",
    "picture",
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|title|textarea|noscript|template|iframe)(?![\w-]){_ATTRIBUTES}.*?(?:</(?P=raw)[^>]*>|\Z)
    |(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*(\d{1,8})\d*")


class OpenTag(NamedTuple):
    """A block's start tag. ``names`` holds its classes, id and role, plus ``hidden`` if it is not displayed."""

    tag: str
    names: str


class Text(NamedTuple):
    """Decoded, whitespace-normalized text between two block tags, with the number of characters inside links."""

    text: str
    link_chars: int


CLOSE = None

Token = OpenTag | Text | None


def _decode_entities(source: str) -> str:
    # Python rejects very long integer strings. Truncate to eight digits, which already exceeds any code point.
    return (
        html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", source))
        if "&" in source
        else source
    )


class _TokenBuilder:
    """Accumulates a page's ``tokens``, tracking the stack of open blocks and the current text buffer."""

    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.is_deep = False
        self._opened: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def read_text(self, source: str) -> None:
        if source:
            self._pieces.append(_decode_entities(source))
            self._link_chars += self._in_link * len(self._pieces[-1])

    def read_start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return self.read_text(" " if tag in ("br", "hr") else "")
        self._in_link = "href" in attributes.lower() if tag == "a" else self._in_link
        names = extract_names(attributes)
        if tag in _INLINE_TAGS and not has_boilerplate_name(names):
            return
        self._end_text()
        while self._opened and _is_implicitly_closed_by(self._opened[-1], tag):
            self.close_down_to(len(self._opened) - 1)
        self._depths[tag].append(len(self._opened))
        self._opened.append(tag)
        self.is_deep |= len(self._opened) > MAX_NESTING_DEPTH
        self.tokens.append(OpenTag(tag, names))

    def read_end(self, tag: str) -> None:
        self._in_link &= tag in _INLINE_TAGS and tag != "a"
        if depths := self._depths.get(tag):
            self.close_down_to(depths[-1])
        elif tag not in _INLINE_TAGS:
            self._end_text()

    def close_down_to(self, depth: int) -> None:
        self._end_text()
        while len(self._opened) > depth:
            self._depths[self._opened.pop()].pop()
            self.tokens.append(CLOSE)

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.tokens.append(Text(text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0


def _is_implicitly_closed_by(open_tag: str, tag: str) -> bool:
    return (
        tag not in _ALLOWED_IN_PARAGRAPH
        if open_tag == "p"
        else tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())
    )


def _summarize_blocks(tokens: list[Token]) -> dict[int, tuple[int, set[str]]]:
    """Map each block's start token index to its subtree height and the ``ARTICLE_TAGS`` it contains."""
    summaries, stack = {}, [(0, set())]
    for index, token in reversed(list(enumerate(tokens))):
        if token is CLOSE:
            stack.append((0, set()))
        elif isinstance(token, OpenTag):
            height, tags = stack.pop()
            height, tags = summaries[index] = height + 1, tags | ARTICLE_TAGS & {
                token.tag
            }
            stack[-1] = max(stack[-1][0], height), stack[-1][1] | tags
    return summaries


def _classify_block(block: OpenTag, subtree_tags: set[str]) -> str | None:
    """Return the content category implied by a block's markup, or None if there is none."""
    if (
        block.tag in BOILERPLATE_TAGS or has_boilerplate_name(block.names)
    ) and not contains_article(subtree_tags):
        return "boilerplate"
    if block.tag in ARTICLE_TAGS:
        return block.tag
    return "content" if has_article_name(block.names) else None


def _drop_redundant_wrappers(tokens: list[Token]) -> Iterator[Token]:
    summaries = _summarize_blocks(tokens)
    stack = [(True, {None})]
    for index, token in enumerate(tokens):
        should_keep = True
        if isinstance(token, OpenTag):
            (height, tags), seen_categories = summaries[index], stack[-1][1]
            if min(len(stack), height) > MAX_NESTING_DEPTH:
                category = _classify_block(token, tags)
                should_keep = category not in seen_categories
                seen_categories = seen_categories | {category}
            stack.append((should_keep, seen_categories))
        elif token is CLOSE:
            should_keep, _ = stack.pop()
        if should_keep:
            yield token


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, preserving all text and the article and boilerplate markers at any depth.

    Unbounded nesting would overflow the stack. A block with ``MAX_NESTING_DEPTH`` levels both above and below it
    therefore has its tags dropped if it has no category, or repeats the category of another such block enclosing it.
    """
    builder, offset = _TokenBuilder(), 0
    for markup in _MARKUP.finditer(page):
        builder.read_text(page[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            builder.read_end(markup["name"].lower())
        elif markup["name"]:
            builder.read_start(markup["name"].lower(), markup["attributes"])
    builder.read_text(page[offset:])
    builder.close_down_to(0)
    return (
        list(_drop_redundant_wrappers(builder.tokens))
        if builder.is_deep
        else builder.tokens
    )
