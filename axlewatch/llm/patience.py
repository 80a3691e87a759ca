"""Patience alignment of two sequences of words."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` with strictly increasing second elements, using patience sorting."""
    tail_values = []
    tail_indices = []
    predecessors = []
    for index, (_, value) in enumerate(pairs):
        pos = bisect_left(tail_values, value)
        predecessors.append(tail_indices[pos - 1] if pos else None)
        tail_values[pos : pos + 1], tail_indices[pos : pos + 1] = [value], [index]
    subsequence = []
    index = tail_indices[-1] if pairs else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the position pairs of matching words in ``text`` and ``template``, increasing in both.

    Words that occur exactly once in each are anchors, and their longest increasing subsequence is kept. Each gap
    is aligned the same way, as common words become unique within it. A gap's common prefix and suffix match first.
    """
    matches = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (i, j), (end_i, end_j) = gaps.pop()
        while i + 1 < end_i and j + 1 < end_j and text[i + 1] == template[j + 1]:
            i, j = i + 1, j + 1
            matches.append((i, j))
        while (
            i + 1 < end_i and j + 1 < end_j and text[end_i - 1] == template[end_j - 1]
        ):
            end_i, end_j = end_i - 1, end_j - 1
            matches.append((end_i, end_j))
        text_positions, template_positions = _unique_word_positions(
            text, i + 1, end_i
        ), _unique_word_positions(template, j + 1, end_j)
        candidates = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            matches += anchors
            gaps += pairwise([(i, j), *anchors, (end_i, end_j)])
    return sorted(matches)
