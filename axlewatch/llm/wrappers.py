"""Wrapper induction with union-free regular expressions over HTML tokens (Crescenzi, Mecca and Merialdo, 2001).

Each page is parsed into an expression that matches it. Aligning two expressions yields one that matches the pages
of both: differing texts become slots, unmatched terms become optional, and repeating terms become groups. Each
term also tracks text statistics, which are later used to separate article content from template boilerplate.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby

import xxhash

from axlewatch.llm.html_tokens import OpenTag, Text, Token

TEXT = "#text"
GROUP = "#group"
FLOW = "flow"
# Wildcard slots that replace the rare terms of a body: one for their prose, and one for all their other text.
ANY_PROSE = "#prose"
ANY_BOX = "#box"
TEXT_SAMPLES = 16
MAX_WRAPPER_SIZE = 1000

# Prose blocks can appear in any order, so they are modelled as a repeated group of optional terms.
PROSE_TAGS = frozenset(
    f"{TEXT} p h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split()
)

_MAX_RECORD_TERMS = 4
# A term is rare if it occurs less than once per this many pages.
_RARE_TERM_RATIO = 32


@dataclass(eq=False)
class Term:
    """A text node, an element containing ``body``, or a ``GROUP`` whose body occurs one or more times.

    A text node sums ``chars`` and ``link_chars`` over all ``occurrences`` and keeps the smallest hashes of its values.
    ``places`` holds the indexes of the texts that it matched on the current page.
    """

    tag: str
    names: str = ""
    body: list["Term"] = field(default_factory=list)
    optional: bool = False
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    samples: list[int] = field(default_factory=list)
    places: list[int] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.body)

    def is_record_group(self) -> bool:
        """Return whether this is a group of fixed-structure records, such as a comment list, rather than prose."""
        return self.tag == GROUP and self.names != FLOW

    def distinct_texts(self) -> float:
        """Return the distinct value count: exact below ``TEXT_SAMPLES``, otherwise a k-minimum-values estimate."""
        if len(self.samples) < TEXT_SAMPLES:
            return len(self.samples)
        return min(
            self.occurrences,
            max(TEXT_SAMPLES, (TEXT_SAMPLES - 1) * 2**32 / self.samples[-1]),
        )

    def pattern(self) -> str:
        """Render the expression as a string, with ``#text`` for constant text and ``#slot`` for variable text."""
        body = "".join(term.pattern() for term in self.body)
        if self.tag == GROUP:
            return f"({body}){'*' if self.optional else '+'}"
        if self.tag == TEXT:
            body = TEXT if len(self.samples) == 1 else "#slot"
        else:
            body = (
                f"<{' '.join(filter(None, (self.tag, self.names)))}>{body}</{self.tag}>"
            )
        return f"({body})?" if self.optional else body

    def to_json(self) -> str:
        """Serialize the expression and its statistics, excluding the page-specific ``places``."""

        def encode_term(term: Term) -> list:
            stats = [term.occurrences, term.chars, term.link_chars, term.samples]
            return [term.tag, term.names, term.body, term.optional, *stats]

        return json.dumps(
            self, default=encode_term, separators=(",", ":"), check_circular=False
        )

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialize an expression written by ``to_json``."""

        def decode_term(tag: str, names: str, body: list, *rest: object) -> Term:
            return cls(tag, names, [decode_term(*fields) for fields in body], *rest)

        return decode_term(*json.loads(text))


def build_page_expression(tokens: Iterable[Token]) -> tuple[Term, list[str]]:
    """Return a page's expression, with repetitions collapsed into groups, and its texts."""
    stack, texts = [Term("html")], []
    for token in tokens:
        if isinstance(token, Text):
            text_hash = xxhash.xxh32_intdigest(token.text.encode())
            stats = {
                "chars": len(token.text),
                "link_chars": token.link_chars,
                "samples": [text_hash],
            }
            stack[-1].body.append(Term(TEXT, places=[len(texts)], **stats))
            texts.append(token.text)
        elif isinstance(token, OpenTag):
            stack.append(Term(token.tag, token.names))
        else:
            element = stack.pop()
            element.body = _collapse_repeats(element.body)
            stack[-1].body.append(element)
    stack[0].body = _collapse_repeats(stack[0].body)
    return stack[0], texts


def merge(wrapper: Term, other: Term) -> Term:
    """Generalize ``wrapper`` in place to match everything ``other`` matches. ``other`` must not be reused."""
    wrapper.optional |= other.optional
    wrapper.occurrences += other.occurrences
    wrapper.places += other.places
    if wrapper.tag == TEXT:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        wrapper.samples = sorted({*wrapper.samples, *other.samples})[:TEXT_SAMPLES]
    else:
        wrapper.body = [
            merge(*pair) if all(pair) else _mark_optional(pair[0] or pair[1])
            for pair in align(wrapper, other)
        ]
    return wrapper


def align(wrapper: Term, other: Term) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned pairs of terms from the two bodies, pairing unmatched terms with None."""
    left_body, right_body = wrapper.body, other.body
    if _alignment_keys(left_body) == _alignment_keys(right_body):
        yield from zip(left_body, right_body)
    elif (wrapper.tag, wrapper.names) == (GROUP, FLOW):
        left, right = dict(zip(_alignment_keys(left_body), left_body)), dict(
            zip(_alignment_keys(right_body), right_body)
        )
        yield from ((left.get(key), right.get(key)) for key in sorted(left | right))
    else:
        left_body, right_body = _group_single_records(
            left_body, like=right_body
        ), _group_single_records(right_body, like=left_body)
        matcher = SequenceMatcher(
            None,
            _alignment_keys(left_body),
            _alignment_keys(right_body),
            autojunk=False,
        )
        for (
            opcode,
            left_start,
            left_end,
            right_start,
            right_end,
        ) in matcher.get_opcodes():
            left, right = (
                left_body[left_start:left_end],
                right_body[right_start:right_end],
            )
            if opcode == "equal":
                yield from zip(left, right)
            else:
                yield from [(term, None) for term in left] + [
                    (None, term) for term in right
                ]


def generalize_wrapper(
    wrapper: Term, find_prose: Callable[[Term], Iterable[Term]]
) -> Term:
    """Pool the rarest terms of ``wrapper`` into wildcard slots if it has more than ``MAX_WRAPPER_SIZE`` terms.

    The slots preserve all statistics, tracking the texts that ``find_prose`` returns for a container separately.
    Common terms are always kept, as are up to ``MAX_WRAPPER_SIZE`` of the most frequent rare terms that recur.
    """

    def find_rare_children(term: Term) -> list[Term]:
        threshold = min(term.occurrences, wrapper.occurrences / _RARE_TERM_RATIO)
        body = term.body[1:] if _is_keyed_by_prefix(term) else term.body
        return [
            child
            for child in body
            if child.occurrences < threshold and child.tag not in (ANY_PROSE, ANY_BOX)
        ]

    terms = list(wrapper.walk())
    if len(terms) <= MAX_WRAPPER_SIZE:
        return wrapper
    counts = sorted(
        (child.occurrences for term in terms for child in find_rare_children(term)),
        reverse=True,
    )
    cutoff = counts[MAX_WRAPPER_SIZE] if len(counts) > MAX_WRAPPER_SIZE else 1
    for term in wrapper.walk():
        if rare_terms := {
            child for child in find_rare_children(term) if child.occurrences <= cutoff
        }:
            _pool_rare_terms(term, rare_terms, find_prose)
    return wrapper


def _pool_rare_terms(
    term: Term, rare_terms: set[Term], find_prose: Callable[[Term], Iterable[Term]]
) -> None:
    terms_to_pool = rare_terms | {
        child for child in term.body if child.tag in (ANY_PROSE, ANY_BOX)
    }
    pooled = Term(
        term.tag, term.names, [child for child in term.body if child in terms_to_pool]
    )
    term.body = [child for child in term.body if child not in terms_to_pool]
    prose_terms = set(find_prose(pooled))
    non_prose_terms = {node for node in pooled.walk() if node.tag == TEXT} - prose_terms
    for tag, slots in ((ANY_BOX, non_prose_terms), (ANY_PROSE, prose_terms)):
        if slots:
            slot = reduce(merge, slots)
            term.body.append(
                Term(tag, body=[slot], optional=True, occurrences=slot.occurrences)
            )


def _mark_optional(term: Term) -> Term:
    term.optional = True
    return term


def _is_keyed_by_prefix(term: Term) -> bool:
    return not term.names and term.tag in (GROUP, "div", "td", "tr")


def _alignment_key(term: Term) -> tuple:
    """Return the key that terms are aligned on. Records and unnamed containers are also keyed by their first child."""
    if term.body and _is_keyed_by_prefix(term):
        first_child = term.body[0]
        return (
            term.tag,
            term.names,
            *_alignment_key(first_child)[2 if first_child.is_record_group() else 0 :],
        )
    return term.tag, term.names


def _alignment_keys(terms: list[Term]) -> list[tuple]:
    return [_alignment_key(term) for term in terms]


def _group_single_records(terms: list[Term], like: list[Term]) -> list[Term]:
    """Wrap a record in a group wherever it occurs once in ``terms`` but repeats in ``like``."""
    terms, keys = list(terms), _alignment_keys(terms)
    for group in like:
        if group.is_record_group() and _alignment_key(group) not in keys:
            record_keys, size = _alignment_keys(group.body), len(group.body)
            if (
                pos := next(
                    (
                        pos
                        for pos in range(len(keys))
                        if keys[pos : pos + size] == record_keys
                    ),
                    None,
                )
            ) is not None:
                terms[pos : pos + size] = [
                    Term(
                        GROUP,
                        body=terms[pos : pos + size],
                        occurrences=terms[pos].occurrences,
                    )
                ]
                keys[pos : pos + size] = [_alignment_key(terms[pos])]
    return terms


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of prose or matching records into a repeated group. Table columns are kept separate."""
    if len(terms) == 1 and terms[0].tag == TEXT:
        return terms
    sequence = []
    for is_prose, run in groupby(terms, key=lambda term: term.tag in PROSE_TAGS):
        if is_prose:
            prose_terms = [
                _mark_optional(reduce(merge, group))
                for _, group in groupby(
                    sorted(run, key=_alignment_key), key=_alignment_key
                )
            ]
            run = [Term(GROUP, FLOW, prose_terms)]
        sequence += run
    keys, collapsed, pos = _alignment_keys(sequence), [], 0
    while pos < len(sequence):
        periods = range(1, min(_MAX_RECORD_TERMS, (len(sequence) - pos) // 2) + 1)
        period = next(
            (
                size
                for size in periods
                if keys[pos : pos + size] == keys[pos + size : pos + 2 * size]
            ),
            None,
        )
        if period is None or sequence[pos].tag == "td":
            collapsed.append(sequence[pos])
            pos += 1
            continue
        end = pos + period
        while keys[end : end + period] == keys[pos : pos + period]:
            end += period
        record = [
            reduce(merge, sequence[pos + field_index : end : period])
            for field_index in range(period)
        ]
        collapsed.append(Term(GROUP, body=record))
        pos = end
    return collapsed
