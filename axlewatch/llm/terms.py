"""A TF-IDF vector space over the terms that discriminate between two classes of text.

A term is a lowercased alphanumeric word or a stem of a longer one. Stems are fixed-length prefixes, which match
inflected forms in any language. Over the full vocabulary, similarity would reflect shared topics or typos, so
only terms that are discriminative for the positive class get their own dimension. All other words share
dimension 0, so the relative weight of the discriminative terms grows with their density in the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.llm.block_max import Vector
from axlewatch.llm.words import Words, iter_chunks
from axlewatch.storage.scratch import materialize

STEM_LENGTHS = (4, 6)
OTHER_WORDS = "<other>"


def _spellings(words: Words) -> pa.Array:
    """Return the vocabulary followed by its stems at each stem length, with null for words no longer than the stem."""
    vocabulary = words.vocabulary.cast(pa.string())

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        return pc.if_else(pc.greater(pc.utf8_length(vocabulary), length), stems, None)

    return pa.concat_arrays([vocabulary, *map(extract_stems, STEM_LENGTHS)])


def _count_terms(
    words: Words, term_ids: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term ids and counts, sorted by text and term, given the ids of the ``_spellings`` entries."""
    occurrences = term_ids.reshape(1 + len(STEM_LENGTHS), -1)[:, words.codes]
    keys, counts = np.unique(
        (words.owners() * n_terms + occurrences)[occurrences >= 0], return_counts=True
    )
    return *np.divmod(keys, max(n_terms, 1)), counts


def _count_selected_terms(
    texts: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.alphanumeric(texts)
    term_ids = (
        pc.index_in(_spellings(words), pa.array(terms)).fill_null(-1).to_numpy().copy()
    )
    ids_by_word = term_ids.reshape(1 + len(STEM_LENGTHS), -1)
    ids_by_word[0, (ids_by_word < 0).all(axis=0)] = terms.index(OTHER_WORDS)
    return _count_terms(words, term_ids, len(terms))


def select_discriminative_terms(
    examples: DataFrame, limit: int | None, min_evidence: float, min_lift: float
) -> list[str]:
    """Return the terms associated with texts whose ``label`` is 1, strongest first, up to an optional ``limit``.

    A term must be at least ``min_lift`` times as frequent in positive texts as in negative ones, and Dunning's
    log-likelihood ratio for that difference must reach ``min_evidence``. It must also occur in more than one
    positive text. Term frequency within a text is log-scaled.
    """

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                words = Words.alphanumeric(batch["text"][chunk])
                encoded = _spellings(words).dictionary_encode()
                n_terms = len(encoded.dictionary)
                text_indices, term_ids, counts = _count_terms(
                    words, encoded.indices.fill_null(-1).to_numpy(), n_terms
                )
                positive = batch["label"][chunk].to_numpy()[text_indices]
                frequency = 1 + np.log(counts)
                weights = {
                    "texts": positive,
                    "inside": frequency * positive,
                    "outside": frequency * (1 - positive),
                }
                sums = {
                    name: np.bincount(term_ids, weight, n_terms).astype(float)
                    for name, weight in weights.items()
                }
                yield pa.record_batch({"term": encoded.dictionary, **sums})

    partial_counts = examples.mapInArrow(
        count_by_class, "term string, texts double, inside double, outside double"
    )
    term_stats = materialize(
        partial_counts.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in partial_counts.columns[1:]]
        )
    )
    positive_total, negative_total = term_stats.agg(
        F.sum("inside"), F.sum("outside")
    ).first()
    if not positive_total or not negative_total:
        return []

    def compute_class_llr(column: str, class_total: float) -> Column:
        expected = (F.col("inside") + F.col("outside")) * (
            class_total / (positive_total + negative_total)
        )
        return F.coalesce(
            2 * F.col(column) * F.log(F.col(column) / expected), F.lit(0.0)
        )

    llr = F.round(
        compute_class_llr("inside", positive_total)
        + compute_class_llr("outside", negative_total),
        6,
    )
    meets_min_lift = (
        F.col("inside") / positive_total >= min_lift * F.col("outside") / negative_total
    )
    selected = term_stats.filter(
        (F.col("texts") > 1) & meets_min_lift & (llr >= min_evidence)
    )
    return [term for _, term in sorted(selected.select(-llr, "term").collect())[:limit]]


@dataclass(frozen=True)
class TermSpace:
    """The ``terms`` that have a dimension, ``OTHER_WORDS`` first, and their inverse document frequencies."""

    terms: Sequence[str]
    idf: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, selected_terms: Sequence[str]) -> "TermSpace":
        """Fit IDF weights on all ``texts``. Each task emits one row per term, plus one for its document count."""
        terms = [OTHER_WORDS, *selected_terms]

        def count_document_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(terms) + 1, np.int64)
            for batch in batches:
                counts[-1] += len(batch)
                for chunk in iter_chunks(batch["text"]):
                    counts += np.bincount(
                        _count_selected_terms(batch["text"][chunk], terms)[1],
                        minlength=len(counts),
                    )
            yield pa.record_batch(
                {"term": np.flatnonzero(counts), "texts": counts[counts > 0]}
            )

        partial_counts = texts.select("text").mapInArrow(
            count_document_frequencies, "term long, texts long"
        )
        totals = dict(partial_counts.groupBy("term").sum("texts").collect())
        counts = np.array([totals.get(term_id, 0) for term_id in range(len(terms) + 1)])
        return cls(terms, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))

    def vectors(self, texts: pa.Array) -> Iterator[Vector]:
        """Yield the L2-normalized TF-IDF vector of each full text. A text without words yields an empty vector.

        Weights are count times IDF. The ``OTHER_WORDS`` count is log-scaled so that it does not dominate the vector.
        """
        for chunk in iter_chunks(texts):
            text_indices, term_ids, counts = _count_selected_terms(
                texts[chunk], self.terms
            )
            weights = (
                np.where(term_ids == 0, 1 + np.log(counts), counts) * self.idf[term_ids]
            )
            weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
            for start, end in pairwise(
                np.searchsorted(
                    text_indices, np.arange(chunk.stop - chunk.start + 1)
                ).tolist()
            ):
                yield Vector(term_ids[start:end], weights[start:end])
