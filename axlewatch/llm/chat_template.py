"""A chat template defined by a grammar, so that messages cannot inject template markup.

    conversation = { opener label separator body closer gap }
    label, body  = { escape any-character | a character that starts no control string }

Every rendered turn is validated by parsing it and comparing the result with the input. Content that does not
round-trip is escaped more aggressively until it does.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the template."""


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``end`` are the code point offsets of its escaped body in the rendered text."""

    role: str
    text: str
    start: int
    end: int


class ChatTemplate:
    """Renders and parses turns, by default as ``### User: Hello</turn>``. Roles without a label use the role name."""

    def __init__(
        self,
        opener: str = "### ",
        separator: str = ": ",
        closer: str = "</turn>",
        gap: str = "\n",
        escape: str = "\\",
        labels: Mapping[str, str] = ROLE_LABELS,
    ):
        if len(escape) != 1 or any(
            not marker or escape in marker for marker in (opener, separator, closer)
        ):
            raise ValueError(
                "markers must not be empty, and the escape must be one character that is in none of them"
            )
        self._opener = opener
        self._separator = separator
        self._closer = closer
        self._gap = gap
        self._escape = escape
        self._labels = dict(labels)
        self._roles = {label: role for role, label in labels.items()}
        self._escaped = re.compile(f"{re.escape(escape)}(.)", re.DOTALL)
        self._body_controls = self._any_of(opener, closer, escape)
        self._label_controls = self._any_of(separator, opener, closer, escape)

    def render(self, role: str, text: str) -> str:
        """Render one turn with the least escaping needed to parse back to ``role`` and ``text``."""
        label = self._labels.get(role, role)
        if self._round_trips(unescaped := self._frame(label, text), role, text):
            return unescaped
        labels = self._spellings(label, self._label_controls)
        bodies = self._spellings(text, self._body_controls)
        for candidate in product(labels, bodies):
            if self._round_trips(escaped := self._frame(*candidate), role, text):
                return escaped
        raise ChatSyntaxError(f"the label {label!r} is ambiguous in this template")

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns in a single left-to-right pass without backtracking."""
        turns, offset = [], 0
        while offset < len(rendered):
            label_start = self._skip(rendered, offset, self._opener)
            label_end = self._next_marker(rendered, label_start, self._label_controls)
            start = self._skip(rendered, label_end, self._separator)
            end = self._next_marker(rendered, start, self._body_controls)
            offset = self._skip(rendered, end, self._closer + self._gap)
            label = rendered[label_start:label_end]
            body = rendered[start:end]
            turns.append(
                Turn(
                    self._roles.get(label, self.unescape(label)),
                    self.unescape(body),
                    start,
                    end,
                )
            )
        return turns

    def unescape(self, content: str) -> str:
        """Decode the escape sequences in a rendered label or body."""
        return self._escaped.sub(r"\1", content)

    @staticmethod
    def _any_of(*literals: str) -> re.Pattern:
        return re.compile("|".join(map(re.escape, literals)))

    def _frame(self, label: str, body: str) -> str:
        return f"{self._opener}{label}{self._separator}{body}{self._closer}{self._gap}"

    def _spellings(self, content: str, control_pattern: re.Pattern) -> Iterator[str]:
        """Yield ``content`` unchanged, then with control strings escaped, then with every character escaped."""
        yield content
        yield re.sub(f"(?={control_pattern.pattern})", lambda _: self._escape, content)
        yield "".join(self._escape + character for character in content)

    def _round_trips(self, rendered: str, role: str, text: str) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == [(role, text)]
        except ChatSyntaxError:
            return False

    def _next_marker(
        self, rendered: str, offset: int, control_pattern: re.Pattern
    ) -> int:
        while match := control_pattern.search(rendered, offset):
            if match[0] != self._escape:
                return match.start()
            offset = match.end() + 1
        return len(rendered)

    @staticmethod
    def _skip(rendered: str, offset: int, marker: str) -> int:
        if not rendered.startswith(marker, offset):
            raise ChatSyntaxError(f"expected {marker!r} at character {offset}")
        return offset + len(marker)
