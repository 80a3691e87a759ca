"""Detect license statements in full texts by patience alignment against known templates, without a shuffle.

Alignment only runs on passages that contain enough of a template's words, in any order, to reach the minimum
coverage. This bag-of-words prefilter has no false negatives and is vectorized across texts.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.llm.corpus import read_table
from axlewatch.llm.license_texts import LICENSE_TEMPLATES, LICENSE_KEYWORDS
from axlewatch.llm.patience import Pair, align
from axlewatch.llm.words import Words, alphanumeric_spans, iter_chunks, sanitize_text

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


class _LicenseTemplate(NamedTuple):
    """A template encoded as word ids. At least ``needed`` must match, including all at the ``naming`` positions."""

    license: str
    words: list[int]
    needed: int
    naming: set[int]


class _Match(NamedTuple):
    """An aligned passage from word ``first`` to word ``last``, scored by ``merit``: matched minus unmatched words."""

    merit: int
    license: str
    coverage: float
    first: int
    last: int


class LicenseScanner:
    """Finds passages that cover ``min_coverage`` of a template, in order, within ``max_span_ratio`` times its length."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
        keywords: str = LICENSE_KEYWORDS,
        min_coverage: float = 0.8,
        max_span_ratio: float = 1.5,
    ):
        names, texts = zip(
            *[(name, text) for name, texts in templates.items() for text in texts]
        )
        template_words = Words.alphanumeric(pa.array(texts))
        if (
            not 0 < min_coverage <= 1 <= max_span_ratio
            or not template_words.lengths().all()
        ):
            raise ValueError(
                "coverage must be a share, the stretch at least 1, and no wording empty"
            )
        self._vocabulary = template_words.vocabulary.to_pylist()
        self._stretch = max_span_ratio
        self._wordings = []
        for name, word_ids in zip(
            names, np.split(template_words.codes, template_words.offsets[1:-1])
        ):
            keyword_positions = {
                pos
                for pos, word_id in enumerate(word_ids)
                if self._vocabulary[word_id] in keywords.split()
            }
            min_matches = math.ceil(round(min_coverage * len(word_ids), 9))
            self._wordings.append(
                _LicenseTemplate(
                    name, word_ids.tolist(), min_matches, keyword_positions
                )
            )

    def findings(self, text: Column | str) -> Column:
        """Return an array of findings in text order: license, coverage and the code point range [``start``, ``end``).

        Among overlapping matches, the one with the highest score (matched minus unmatched words) is kept, with
        ties broken by license name. A null or empty text has no findings.
        """

        @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
        def find_licenses(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    result
                    for chunk in iter_chunks(texts)
                    for result in self.scan(texts[chunk])
                ],
                pa.list_(_FINDING_TYPE),
            )

        return find_licenses(sanitize_text(text))

    def scan(self, texts: pa.Array) -> Iterator[list[tuple]]:
        """Return an iterator over the ``findings`` of each text in ``texts``."""
        words = Words.alphanumeric(texts)
        vocab_size = len(self._vocabulary)
        word_ids = (
            pc.index_in(words.vocabulary, pa.array(self._vocabulary))
            .fill_null(vocab_size)
            .to_numpy()[words.codes]
        )
        flat_indices = words.owners() * (vocab_size + 1) + word_ids
        counts = np.bincount(
            flat_indices, minlength=len(texts) * (vocab_size + 1)
        ).reshape(-1, vocab_size + 1)
        matches = [[] for _ in range(len(texts))]
        for template in self._wordings:
            unique_ids, template_counts = np.unique(template.words, return_counts=True)
            for row in np.flatnonzero(
                np.minimum(counts[:, unique_ids], template_counts).sum(axis=1)
                >= template.needed
            ):
                matches[row] += self._matches(
                    word_ids[words.offsets[row] : words.offsets[row + 1]], template
                )
        spans = alphanumeric_spans(
            texts.filter([bool(row_matches) for row_matches in matches])
        )
        return (
            _select_non_overlapping(row_matches, next(spans)) if row_matches else []
            for row_matches in matches
        )

    def _matches(
        self, word_ids: np.ndarray, template: _LicenseTemplate
    ) -> Iterator[_Match]:
        """Align the template with every passage that starts on one of its words and contains enough of the others."""
        length = len(template.words)
        template_counts = Counter(template.words)
        max_length = math.ceil(length * self._stretch)
        hits = np.flatnonzero(np.isin(word_ids, template.words))
        ends = hits[template.needed - 1 :]
        exact_match_end = 0
        for start in hits[: len(ends)][ends - hits[: len(ends)] < max_length].tolist():
            # Also try the short window: one that extends into a second copy has no unique words to anchor on.
            for end in (start + length, start + max_length):
                passage = word_ids[start:end].tolist()
                if (
                    start < exact_match_end
                    or (Counter(passage) & template_counts).total() < template.needed
                ):
                    continue
                pairs = align(passage, template.words)
                if len(pairs) >= template.needed and template.naming <= {
                    pos for _, pos in pairs
                }:
                    match = _match(template, pairs, start)
                    exact_match_end = (
                        match.last + 1 if match.merit == length else exact_match_end
                    )
                    yield match


def _match(template: _LicenseTemplate, pairs: list[Pair], start: int) -> _Match:
    first = start + pairs[0][0]
    last = start + pairs[-1][0]
    unmatched = len(template.words) + (last - first + 1) - 2 * len(pairs)
    return _Match(
        len(pairs) - unmatched,
        template.license,
        len(pairs) / len(template.words),
        first,
        last,
    )


def _select_non_overlapping(
    matches: list[_Match], word_spans: Iterator[tuple[int, int]]
) -> list[tuple]:
    spans = list(islice(word_spans, max(match.last for match in matches) + 1))
    covered, findings = np.zeros(len(spans), bool), []
    for match in sorted(
        matches, key=lambda match: (-match.merit, match.license, match.first)
    ):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            findings.append(
                (
                    match.license,
                    match.coverage,
                    spans[match.first][0],
                    spans[match.last][1],
                )
            )
    return sorted(findings, key=lambda finding: finding[2])


def with_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add or replace a ``findings`` column with the licenses in each ``text``. No rows are shuffled or dropped."""
    return docs.withColumn("findings", (scanner or LicenseScanner()).findings("text"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with their coverage and positions."""
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct("findings.license")), ",").alias(
            "licenses"
        ),
        F.coalesce(F.array_max("findings.coverage"), F.lit(0.0)).alias("best_coverage"),
        "findings",
    )
