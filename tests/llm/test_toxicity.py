"""Tests for toxicity scoring. The "insults" are synthetic nonsense words."""

import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest

from axlewatch.llm.block_max import BlockMaxIndex, Vector
from axlewatch.llm.corpus import read_table
from axlewatch.llm.toxicity import ToxicitySettings, fit_toxicity, toxicity_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, records, to_sorted_tuples

INSULTS = ["grumph", "snarkle", "blorty", "skronkish", "skronked"]


def _labels(spark, pairs):
    return make_df(spark, pairs, "doc_id long, toxic int")


def _generate_toxic_text(rng, n_words):
    return (
        f"{prose(rng, n_words)} {' '.join(rng.choices(INSULTS, k=n_words // 40 + 2))}"
    )


@pytest.fixture(scope="module")
def texts():
    """Return 400 synthetic texts, of which every fifth is toxic."""
    rng = random.Random(1)
    return [
        (prose if i % 5 else _generate_toxic_text)(rng, rng.randint(40, 300))
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    pairs = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (9999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(_labels(spark, pairs)),
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_index_search_returns_exact_top_k(k):
    rng = np.random.default_rng(2)
    dense = (
        rng.integers(1, 4, (3050, 40))
        * (rng.random((3050, 40)) < np.geomspace(0.5, 0.002, 40))
        / 4
    )
    vectors = [Vector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors[:3000], 40, block_size=16)
    for row, query in zip(dense[3000:], vectors[3000:]):
        scores = dense[:3000] @ row
        top_k = sorted(np.flatnonzero(scores), key=lambda position: -scores[position])[
            :k
        ]
        assert [actual.tolist() for actual in index.search(query, k)] == [
            top_k,
            scores[top_k].tolist(),
        ]


def test_index_search_prunes_low_scoring_blocks(monkeypatch):
    vectors = [
        Vector(np.array([0]), np.array([1 / (1 + position)]))
        for position in range(10_000)
    ]
    index = BlockMaxIndex(vectors, 1, block_size=10)
    scored_blocks = []
    score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda query, blocks: scored_blocks.extend(blocks) or score(query, blocks),
    )
    assert index.search(vectors[0], 3)[0].tolist() == [0, 1, 2]
    assert len(scored_blocks) < 10


def test_classifies_unlabelled_texts_without_shuffle(spark, texts, model):
    scored = model.score(documents(spark, texts))
    assert "Exchange" not in physical_plan(scored)
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in records(scored))


def test_evidence_matches_exact_nearest_neighbours_with_corpus_wide_idf(
    spark, texts, model
):
    vocabulary = set(model.space.terms)

    def count_terms(text):
        word_variants = [
            [word, *[f"{word[:n]}*" for n in (4, 6) if len(word) > n]]
            for word in re.findall(r"\w+", text.lower())
        ]
        return Counter(
            term
            for variants in word_variants
            for term in vocabulary.intersection(variants) or ["<other>"]
        )

    term_counts = list(map(count_terms, texts))
    doc_freq = Counter(term for counts in term_counts for term in counts)
    matrix = np.array(
        [[counts[term] for term in doc_freq] for counts in term_counts], float
    )
    oov_index = list(doc_freq).index("<other>")
    matrix[:, oov_index] = 1 + np.log(matrix[:, oov_index])
    matrix *= [1 + math.log(401 / (1 + doc_freq[term])) for term in doc_freq]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for row in records(model.score(documents(spark, texts))):
        cosines = matrix[:300] @ matrix[row.doc_id]
        assert [cosine for _, _, cosine in row.evidence] == pytest.approx(
            sorted(cosines)[:-4:-1]
        )
        for doc_id, label, cosine in row.evidence:
            assert (label, cosine) == (doc_id % 5 == 0, pytest.approx(cosines[doc_id]))


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    toxic_at_the_end = _generate_toxic_text(random.Random(3), 100_000)
    rows = [
        *EDGE_CASE_TEXTS,
        {"doc_id": None, "text": toxic_at_the_end},
        {"doc_id": 1, "text": toxic_at_the_end, "lang": None},
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = [row.score for row in records(model.score(docs))]
    assert (
        all(0 <= score < 0.1 for score in scores[:-2])
        and 0.9 < scores[-1] == scores[-2] <= 1
    )
    assert to_sorted_tuples(model.drop_toxic(docs)) == to_sorted_tuples(
        docs.limit(len(EDGE_CASE_TEXTS))
    )


def test_heavily_duplicated_example_does_not_make_benign_words_toxic(spark, texts):
    rng = random.Random(4)
    near_duplicates = [f"{texts[0]} {prose(rng, 2)}" for _ in range(300)]
    labels = _labels(
        spark,
        [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(700)],
    )
    model = fit_toxicity(documents(spark, texts + near_duplicates), labels)
    assert len(model.examples.value.doc_ids) < 405
    assert (
        model.drop_toxic(
            documents(spark, [re.sub("|".join(INSULTS), "", texts[0])])
        ).count()
        == 1
    )


def test_retains_all_toxic_terms_in_large_vocabulary(spark):
    common = " ".join(f"{i:04d}" for i in range(2100))
    rare = " ".join(INSULTS)
    rng = random.Random(5)
    toxic = [" ".join(rng.sample(words, len(words))) for words in [common.split()] * 8]
    toxic += [
        " ".join(f"{insult} {prose(rng, 1)}" for insult in INSULTS) for _ in range(6)
    ]
    texts = toxic + [prose(rng, 1000) for _ in range(100)]
    labels = _labels(
        spark, [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    )
    model = fit_toxicity(documents(spark, texts), labels)
    assert len({*common.split(), *INSULTS}.intersection(model.space.terms)) == 2105
    assert [
        row.predicted
        for row in records(model.score(documents(spark, [rare, prose(rng, 50)])))
    ] == [1, 0]


def test_index_size_scales_with_postings_not_terms_times_blocks():
    vectors = [Vector(np.array([term]), np.array([1.0])) for term in range(20_000)]
    assert len(pickle.dumps(BlockMaxIndex(vectors, len(vectors)))) < 100 * len(vectors)


def test_example_is_dropped_only_if_a_near_duplicate_is_retained(spark):
    rng = random.Random(6)
    passage = prose(rng, 100)
    words = prose(rng, 230).split()
    shared_prefix_texts = [f"{passage} {prose(rng, 60)}" for _ in range(50)]
    # The middle text is 86% similar to each of the other two, which are only 73% similar to each other.
    chain = [" ".join(words[start : start + 200]) for start in (0, 15, 30)]
    texts = [
        *shared_prefix_texts,
        *chain,
        chain[2],
        shared_prefix_texts[7],
        shared_prefix_texts[7],
    ]
    labels = _labels(
        spark, [(doc_id, int(doc_id == 55)) for doc_id in range(len(texts))]
    )
    retained_ids = fit_toxicity(documents(spark, texts), labels).examples.value.doc_ids
    assert len(retained_ids) == 53
    assert sorted(retained_ids) == [*range(50), 50, 52, 55]


def test_fit_respects_max_examples_and_max_terms(spark, texts):
    labels = _labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)])
    model = fit_toxicity(
        documents(spark, texts), labels, ToxicitySettings(max_examples=60, max_terms=3)
    )
    assert (len(model.examples.value.doc_ids), len(model.space.terms)) == (60, 4)


@pytest.mark.parametrize(
    "rows, pairs",
    [([], []), (EDGE_CASE_TEXTS, []), (EDGE_CASE_TEXTS, [(0, 0), (1, 0)])],
)
def test_predicts_non_toxic_without_toxic_examples(spark, rows, pairs):
    docs = documents(spark, rows)
    assert [
        row.predicted
        for row in records(fit_toxicity(docs, _labels(spark, pairs)).score(docs))
    ] == [0] * len(rows)


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    scored = toxicity_scores(spark, sample_dir).filter("held_out")
    rows = records(scored.join(read_table(spark, sample_dir, "labels"), "doc_id"))
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.75
    assert np.mean([(row.score - row.toxic) ** 2 for row in rows]) < 0.04
