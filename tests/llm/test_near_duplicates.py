import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from axlewatch.llm import near_duplicates as module
from axlewatch.llm.components import connected_components
from axlewatch.llm.corpus import read_table
from axlewatch.llm.minhash import SimilarityConfig, sketch_texts
from axlewatch.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    extract_shingles,
    with_conflicting_columns,
    word,
)
from tests.support import assert_rows, make_df, records, to_sorted_tuples


def _find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def _brute_force_duplicate_groups(texts, width, threshold_pct):
    shingles = {doc_id: extract_shingles(text, width) for doc_id, text in texts.items()}

    def is_similar(left, right):
        n_shared = len(left & right)
        return n_shared and 100 * n_shared >= threshold_pct * (
            len(left) + len(right) - n_shared
        )

    roots = _find_component_roots(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def _edited(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words) - n_edits), n_edits):
        words[index : index + 1] = rng.choice(
            [[], [word(rng)], [words[index], word(rng)]]
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "width, percent, growth", [(3, 85, 32), (5, 80, 32), (2, 90, 2)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, percent, growth):
    """Cover clusters and chains of edits around the similarity threshold, and texts that share a long passage.

    A low pivot growth factor makes even small buckets count as oversized.
    """
    monkeypatch.setattr(module, "_PIVOT_GROWTH", growth)
    rng = random.Random(width)
    texts = list(EDGE_CASE_TEXTS)
    for n_words in (40, 120, 400):
        original = prose(rng, n_words)
        texts += [
            _edited(rng, original, rng.randint(1, n_words // 20)) for _ in range(90)
        ]
    for _ in range(60):
        texts.append(_edited(rng, texts[-1], 6))
    passage = prose(rng, 100)
    texts += [f"{passage} {prose(rng, rng.randint(1, 60))}" for _ in range(120)] + [
        passage.upper(),
        passage,
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(width, percent)
    )
    assert_rows(
        groups_df, _brute_force_duplicate_groups(dict(enumerate(texts)), width, percent)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = dict(
        to_sorted_tuples(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    assert_rows(
        near_duplicates(spark, sample_dir), _brute_force_duplicate_groups(texts, 3, 85)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), SimilarityConfig(1, 85))
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each ``_PairVerifier.links`` call."""
    pair_counts = []
    original_links = module._PairVerifier.links

    def spy_on_links(verifier, pairs):
        pair_counts.append(pairs.count())
        return original_links(verifier, pairs)

    monkeypatch.setattr(module._PairVerifier, "links", spy_on_links)
    return pair_counts


def test_comparisons_are_bounded_for_many_near_duplicates_and_shared_passages(
    spark, compared
):
    rng = random.Random(4)
    original = prose(rng, 150)
    passage = prose(rng, 100)
    texts = [_edited(rng, original, 1) for _ in range(2000)] + [
        f"{passage} {prose(rng, 30)}" for _ in range(2000)
    ]
    assert near_duplicate_groups(documents(spark, texts)).filter("kept").count() == 2001
    assert sum(compared) < SimilarityConfig().banding()[0] * len(texts)


def test_avoids_all_pairs_comparison_for_variants_just_below_threshold(spark, compared):
    rng, texts = random.Random(8), []
    template = prose(rng, 40).split()
    for doc_id in range(1500):
        index = rng.randrange(4, 36)
        texts.append(
            " ".join([*template[:index], f"entry{doc_id}", *template[index + 1 :]])
        )
    groups_df = near_duplicate_groups(documents(spark, texts), SimilarityConfig(3, 85))
    assert_rows(groups_df, _brute_force_duplicate_groups(dict(enumerate(texts)), 3, 85))
    assert sum(compared) < SimilarityConfig(3, 85).banding()[0] * len(texts)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    long_text = prose(random.Random(5), 100_000)
    rows = [
        (3, long_text),
        (3, long_text),
        (4, long_text + " end"),
        (None, long_text),
        (None, "other"),
        (5, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(
        to_sorted_tuples(deduped_df)
    ) <= set(to_sorted_tuples(docs_df))
    assert Counter(row.doc_id for row in records(deduped_df)) == {
        3: 1,
        None: 2,
        5: 1,
        6: 1,
    }
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_odd_sketches_accurately_estimate_high_jaccard_similarity(spark):
    rng, config = random.Random(6), SimilarityConfig()
    originals = [prose(rng, 500) for _ in range(200)]
    pairs = [(text, _edited(rng, text, rng.randint(1, 12))) for text in originals]
    left_df, right_df = (
        sketch_texts(documents(spark, side).select("doc_id", "text"), config)
        for side in zip(*pairs)
    )
    joined_df = left_df.join(
        right_df.select("doc_id", F.col("sketch").alias("other")), "doc_id"
    )
    errors = []
    for doc_id, estimate in to_sorted_tuples(
        joined_df.select("doc_id", config.estimate(F.col("sketch"), F.col("other")))
    ):
        left, right = (extract_shingles(text, 5) for text in pairs[doc_id])
        errors.append(estimate - len(left & right) / len(left | right))
    assert abs(np.mean(errors)) < 0.005 and np.std(errors) < 0.025


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_banding_bounds_false_negative_rate(percent):
    n_bands, rows_per_band = SimilarityConfig(percent=percent).banding()
    assert (
        n_bands * rows_per_band <= 256
        and (1 - (percent / 100) ** rows_per_band) ** n_bands <= 1e-6
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(300, 600), 300)),
        *[(999, leaf) for leaf in range(600, 800)],
    ]
    edges += [
        (rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(250)
    ] + [(5000, 5000)]
    roots = _find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(make_df(spark, edges, "one long, other long"))
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
