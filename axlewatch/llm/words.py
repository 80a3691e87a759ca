"""Cutting texts into words, as column expressions and as arrays inside a task.

A word is a run of characters other than the space and the ASCII controls from tab to carriage return.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20

_NOT_ALPHANUMERIC = r"[^\pL\pM\pN]"


def sanitize_text(text: Column | str) -> Column:
    """``text`` with null taken for empty, and with any bytes that are not UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: Column | str) -> Column:
    """The array of a text's words; empty for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """The number of a text's words; 0 for null."""
    return F.size(split_words(text)).cast("long")


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices with about ``size`` bytes of whole texts each, which bound a task's working memory."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)] if len(texts) else []):
        yield slice(start, end)
        # Workers outlive their tasks, and Arrow would keep the freed buffers for good.
        pa.default_memory_pool().release_unused()


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers, mapped one to one onto random-looking ones by the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _replace_non_alphanumeric(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _NOT_ALPHANUMERIC, " ")


def alphanumeric_spans(texts: pa.Array) -> Iterator[Iterator[tuple[int, int]]]:
    """For each text, the code points at which its ``Words.alphanumeric`` start and end."""
    return (
        (word.span() for word in re.finditer("[^ ]+", text))
        for text in _replace_non_alphanumeric(texts).to_pylist()
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts. Those of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Work on spellings is done once per entry of the vocabulary, which is far shorter than the texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Words":
        """The non-empty strings in each list."""
        pieces = lists.flatten()
        filled = pc.binary_length(pieces).to_numpy() > 0
        encoded = pieces.filter(filled).dictionary_encode()
        offsets = lengths_to_offsets(filled)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """The words of ``texts``, which are not null."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """The runs of letters and digits in ``texts``, in lower case."""
        words = cls.split(texts)
        parts = cls.from_lists(
            pc.ascii_split_whitespace(
                pc.utf8_lower(_replace_non_alphanumeric(words.vocabulary))
            )
        )
        counts = parts.lengths()[words.codes]
        codes = parts.codes[concat_ranges(parts.offsets[words.codes], counts)]
        return cls(parts.vocabulary, codes, lengths_to_offsets(counts)[words.offsets])

    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """64-bit hashes of all runs of ``width`` words, and the offsets at which each text's hashes start.

        A text with fewer words has its whole sequence as its only shingle, and one without words has none.
        """
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        lengths = self.lengths()
        # Zeros after each text fill up its shingle if it is short, and keep shingles from spanning two texts.
        starts = lengths_to_offsets(lengths + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hashes[self.codes]
        rolled = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolled *= np.uint64(0x9E3779B97F4A7C15)
            rolled += padded[shift : shift + len(rolled)]
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        return splitmix64_finalize(
            rolled[concat_ranges(starts[:-1], counts)]
        ), lengths_to_offsets(counts)
