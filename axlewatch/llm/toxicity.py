"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Neighbours are found by exact TF-IDF cosine search, and their votes are weighted by inverse squared distance.
Platt scaling, fitted on leave-one-out votes, converts the vote to a probability. The example index is bounded
in size and broadcast, so scoring a corpus requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.llm.block_max import BlockMaxIndex, Vector
from axlewatch.llm.corpus import read_table
from axlewatch.llm.minhash import SimilarityConfig, shingle_sets, sketch_texts
from axlewatch.llm.rows import map_rows, unwrap, wrap
from axlewatch.llm.shipping import broadcast
from axlewatch.llm.terms import TermSpace, select_discriminative_terms
from axlewatch.llm.words import sanitize_text
from axlewatch.storage.scratch import materialize

THRESHOLD = 0.5
FOLDS = 5

_MIN_DISTANCE = 0.05
_PAIRS_PER_BATCH = 10_000
_VECTOR_CACHE_SIZE = 10_000
_VECTOR_SCHEMA = "doc_id long, label int, terms array<long>, weights array<double>"
_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "label": pa.int32(), "cosine": pa.float64()})
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``max_examples`` caps the labelled training rows, which are sampled by a hash of their id.

    This also bounds the index size. Every discriminative term gets a dimension unless ``max_terms`` is set.
    ``min_evidence`` and ``min_lift`` are passed to ``select_discriminative_terms``; the default ``min_evidence``
    is the critical value for a significance level of 0.001.
    """

    max_examples: int = 50_000
    max_terms: int | None = None
    min_evidence: float = 10.83
    min_lift: float = 4.0
    neighbours: int = 15
    shown_neighbours: int = 3


@dataclass(frozen=True)
class _ExampleIndex:
    """The indexed examples, with the id and label at each position."""

    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray

    def searcher(self, k: int):
        """Return a top-``k`` search function with an LRU cache, since most non-toxic texts have the same vector."""

        @lru_cache(_VECTOR_CACHE_SIZE)
        def search(terms: tuple, weights: tuple) -> tuple[np.ndarray, np.ndarray]:
            return self.index.search(
                Vector(np.array(terms, np.int64), np.array(weights)), k
            )

        return search

    def vote(self, positions: np.ndarray, cosines: np.ndarray) -> float:
        """Return the distance-weighted fraction of toxic neighbours, or 0 if there are no neighbours."""
        weights = (1 - cosines + _MIN_DISTANCE) ** -2
        return (
            float(weights @ self.labels[positions] / weights.sum())
            if len(positions)
            else 0.0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The model fitted by ``fit_toxicity``. A document's score depends only on its text."""

    space: TermSpace
    examples: Broadcast
    slope: float
    intercept: float
    settings: ToxicitySettings

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``score``, from 0 to 1, and its nearest examples as ``evidence``.

        A text that is null or has no words has no neighbours, and is scored as if all its neighbours were non-toxic.
        """

        @F.arrow_udf(
            "score double, evidence array<struct<doc_id:long,label:int,cosine:double>>"
        )
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            examples = self.examples.value
            evidence_slice = slice(self.settings.shown_neighbours)
            search = examples.searcher(self.settings.neighbours)
            for texts in batches:
                search_results = [
                    search(tuple(terms), tuple(weights))
                    for terms, weights in self.space.vectors(texts)
                ]
                votes = np.array(
                    [examples.vote(*neighbours) for neighbours in search_results]
                )
                evidence = [
                    list(
                        zip(
                            examples.doc_ids[positions],
                            examples.labels[positions],
                            cosines[evidence_slice],
                        )
                    )
                    for positions, cosines in search_results
                ]
                columns = [
                    pa.array(_logistic(self.slope * votes + self.intercept)),
                    pa.array(evidence, _EVIDENCE_TYPE),
                ]
                yield pa.StructArray.from_arrays(columns, ["score", "evidence"])

        return score_texts(sanitize_text(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``predicted`` (0 or 1) and ``evidence`` to every row, replacing columns of those names."""
        scored = wrap(docs, verdict=self.judge("text")).select("row", "verdict.*")
        predictions = scored.withColumn(
            "predicted", (F.col("score") >= THRESHOLD).cast("int")
        )
        return unwrap(predictions, "score", "predicted", "evidence")

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that are not predicted to be toxic, unchanged."""
        return docs.filter(self.judge("text")["score"] < THRESHOLD)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on the ``docs`` that ``labels`` marks as ``toxic`` 0 or 1. Document frequencies come from all ``docs``.

    Null ids and labels are ignored, conflicting labels resolve to toxic, and duplicates count once. Ties between
    neighbours are broken deterministically. With no toxic examples, every score is near 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    sample = _sample_examples(texts, labels, settings.max_examples)
    space = TermSpace.fit(
        texts,
        select_discriminative_terms(
            sample, settings.max_terms, settings.min_evidence, settings.min_lift
        ),
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            terms, weights = map(pa.array, zip(*space.vectors(batch["text"])))
            yield batch.select(["doc_id", "label"]).append_column(
                "terms", terms
            ).append_column("weights", weights)

    vectors = materialize(sample.mapInArrow(vectorize, _VECTOR_SCHEMA))
    examples = broadcast(
        docs.sparkSession, _build_index(vectors.toArrow(), len(space.terms))
    )
    return ToxicityModel(
        space, examples, *_calibrate(vectors, examples, settings.neighbours), settings
    )


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of doc_id, text and label, deduplicated so that a repeated text counts about once.

    A row is dropped only if it is a near duplicate of a retained row with the same label.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("label")
    )
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = texts.join(F.broadcast(doc_labels), "doc_id")
    sample = materialize(
        labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    duplicate_ids = set()
    for pairs in (
        _find_near_duplicate_pairs(sample, SimilarityConfig())
        .toArrow()
        .sort_by("doc_id")
        .to_batches(_PAIRS_PER_BATCH)
    ):
        for doc_id, first_id in zip(
            pairs["doc_id"].to_pylist(), pairs["first"].to_pylist()
        ):
            if first_id not in duplicate_ids:
                duplicate_ids.add(doc_id)
    duplicates = sample.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(duplicate_ids, pa.int64())})
    )
    return sample.join(F.broadcast(duplicates), "doc_id", "left_anti")


def _find_near_duplicate_pairs(
    sample: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each doc_id with ``first``, the lowest same-label id in each of its LSH buckets, if Jaccard-similar."""
    sketches = (
        sketch_texts(sample, config)
        .filter("n_shingles > 0")
        .join(F.broadcast(sample.drop("text")), "doc_id")
    )
    bucket = F.explode(F.array_append("bands", F.xxhash64("digest"))).alias("bucket")
    banded = materialize(sketches.select("doc_id", "label", bucket))
    bucket_stats = banded.groupBy("bucket", "label").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    candidates = banded.join(
        materialize(bucket_stats.filter("members > 1")), ["bucket", "label"]
    ).filter("doc_id > first")
    pairs = materialize(candidates.select("doc_id", "first").distinct())

    candidate_ids = pairs.select(
        F.explode(F.array("doc_id", "first")).alias("doc_id")
    ).distinct()
    shingles = materialize(
        shingle_sets(sample.join(F.broadcast(candidate_ids), "doc_id"), config)
    )
    pair_shingles = pairs.join(shingles, "doc_id").join(
        shingles.toDF("first", "first_shingles"), "first"
    )
    intersection_size = F.size(F.array_intersect("shingles", "first_shingles")).cast(
        "long"
    )
    union_size = F.size("shingles") - intersection_size + F.size("first_shingles")
    return pair_shingles.filter(
        100 * intersection_size >= config.percent * union_size
    ).select("doc_id", "first")


def _build_index(table: pa.Table, n_terms: int) -> _ExampleIndex:
    """Index the examples sorted by their highest-weighted term, so that each block holds similar examples."""
    vectors = [
        Vector(*pair)
        for pair in zip(table["terms"].to_numpy(), table["weights"].to_numpy())
    ]
    top_terms = [
        terms[weights.argmax()] if len(terms) else -1 for terms, weights in vectors
    ]
    doc_ids = table["doc_id"].to_numpy()
    labels = table["label"].to_numpy()
    order = np.lexsort((doc_ids, [len(terms) for terms, _ in vectors], top_terms))
    return _ExampleIndex(
        BlockMaxIndex([vectors[i] for i in order], n_terms),
        doc_ids[order],
        labels[order],
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(vectors: DataFrame, examples: Broadcast, k: int) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on the examples' leave-one-out votes."""

    def leave_one_out(rows: Iterator[tuple]) -> Iterator[tuple]:
        search = examples.value.searcher(k + 1)
        for doc_id, label, terms, weights in rows:
            positions, cosines = search(tuple(terms), tuple(weights))
            neighbours = np.flatnonzero(examples.value.doc_ids[positions] != doc_id)[:k]
            yield round(
                examples.value.vote(positions[neighbours], cosines[neighbours]), 3
            ), label

    vote_counts = (
        map_rows(vectors, leave_one_out, "vote double, label int")
        .groupBy("vote", "label")
        .count()
        .collect()
    )
    # Two unanimous pseudo-observations per class keep the fit finite, even if the real data is scarce or separable.
    votes, labels, counts = np.array(
        [*sorted(vote_counts), (0.0, 0.05, 2), (1.0, 0.95, 2)], float
    ).T
    design = np.stack([votes, np.ones_like(votes)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = _logistic(design @ coefficients)
        hessian = design.T * (counts * scores * (1 - scores)) @ design
        step = np.linalg.solve(hessian, design.T @ (counts * (labels - scores)))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are reserved for measuring accuracy."""
    return F.crc32(F.concat_ws("", doc_id)) % FOLDS == 0


def fit_on_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on a corpus's documents and labels, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity by its nearest labelled examples, training on 80% of the labels."""
    scored = fit_on_corpus(spark, data_dir).score(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "evidence"
    )
