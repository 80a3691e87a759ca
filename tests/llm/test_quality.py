"""Tests for document quality filtering. All low-quality samples are synthetic."""

import math
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from axlewatch.llm import quality
from axlewatch.llm.corpus import read_table
from axlewatch.llm.quality import drop_low_quality, evaluate_quality, quality_rules
from axlewatch.llm.robust import RobustCovariance, chi_square_cdf, chi_square_quantile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, records, to_sorted_tuples


def _assert_counts_match_sql(quality_df, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = pa.table(
            connection.sql(
                (Path(quality.__file__).parent / "sql/text_statistics.sql").read_text()
            )
        )
    assert_rows(quality_df.select(expected.column_names), to_sorted_tuples(expected))


def _numbered_words(n_words, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def test_counts_and_base_rules_at_threshold_boundaries(spark):
    phrase = _numbered_words(9, "r")
    cases = {
        _numbered_words(19): (19, 0, 0, True),
        _numbered_words(20): (20, 0, 0, False),
        "a " * 8: (8, 0, 0, True),
        "a " * 9: (9, 0, 9, True),
        f"{phrase} {_numbered_words(42)} {phrase}": (60, 0, 18, False),
        f"{phrase} {_numbered_words(41)} {phrase}": (59, 0, 18, True),
        "x <|\n \nx <|\n \nx <|\r\nx <|": (8, 2, 0, True),
    }
    docs = documents(spark, [*cases, *EDGE_CASE_TEXTS])
    result = evaluate_quality(docs)
    actual = {
        row.doc_id: (row.n_words, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        for row in records(result)
    }
    assert [actual[doc_id] for doc_id in range(len(cases))] == list(cases.values())
    _assert_counts_match_sql(result, docs)


def test_sample_corpus_matches_reference_sql_and_labels(spark, sample_dir):
    result = quality_rules(spark, sample_dir)
    _assert_counts_match_sql(result, read_table(spark, sample_dir, "documents"))
    rows = records(result.join(read_table(spark, sample_dir, "labels"), "doc_id"))
    assert not any(row.kept for row in rows if row.base_failed)
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        >= 0.99
    )
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.05


def test_detects_outliers_per_source_and_handles_edge_cases(spark):
    rng = random.Random(1)

    def generate_table_text():
        return " | ".join(prose(rng, 120).split())

    valid = [{"text": prose(rng, rng.randint(30, 400))} for _ in range(140)]
    valid += [{"text": generate_table_text(), "source": "tables"} for _ in range(50)]
    valid += [
        {"text": prose(rng, 90), "source": None},
        {"text": prose(rng, 90), "lang": None},
    ]
    valid += [
        {"text": prose(rng, 50_000)},
        *[{"doc_id": None, "text": prose(rng, 90)}] * 2,
    ]
    invalid = [{"text": generate_table_text()} for _ in range(15)] + [
        {"text": prose(rng, 99).upper()} for _ in range(15)
    ]
    invalid += [
        {"doc_id": None, "text": generate_table_text(), "source": "tiny"},
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, valid + invalid))
    assert to_sorted_tuples(drop_low_quality(docs)) == to_sorted_tuples(
        docs.limit(len(valid))
    )


def test_drop_low_quality_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert chi_square_quantile(0.999, 1) == pytest.approx(10.828, abs=1e-3)


def _estimate_by_sorting(points, support_fraction):
    """Compute a reference MCD estimate: run row-level concentration steps from many random starts, then reweight."""

    def estimate(rows, fraction):
        return rows.mean(axis=0), np.cov(rows.T, bias=True) * fraction / chi_square_cdf(
            chi_square_quantile(fraction, 3), 5
        )

    def mahalanobis_sq(centre, covariance):
        return np.einsum(
            "ij,jk,ik->i", points - centre, np.linalg.inv(covariance), points - centre
        )

    rng, candidates = np.random.default_rng(0), []
    for _ in range(30):
        fit = estimate(rng.choice(points, 5, replace=False), support_fraction)
        for _ in range(30):
            fit = estimate(
                points[
                    np.argsort(mahalanobis_sq(*fit))[
                        : math.ceil(support_fraction * len(points))
                    ]
                ],
                support_fraction,
            )
        candidates.append(fit)
    best = min(candidates, key=lambda fit: np.linalg.det(fit[1]))
    return estimate(
        points[mahalanobis_sq(*best) <= chi_square_quantile(0.975, 3)], 0.975
    )


def test_robust_covariance_matches_multistart_reference_with_clustered_outliers(spark):
    rng = np.random.default_rng(2)
    true_cov = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    cohorts = []
    for shift in (0, 50):
        inliers = rng.multivariate_normal([0, 0, 0], true_cov, 1500)
        outliers = rng.normal([3, -3, 0], 0.3, (500, 3))
        cohorts.append(np.concatenate([inliers, outliers]) + shift)
    rows = [
        (cohort, *point)
        for cohort, points in enumerate(cohorts)
        for point in points.tolist()
    ]
    points = make_df(
        spark,
        [*rows, *[(2, 1.0, 1.0, 1.0)] * 3],
        "cohort long, x double, y double, z double",
    )
    estimator = RobustCovariance(dict.fromkeys("xyz", 0.01))
    estimates = estimator.fit(points)
    for actual in records(estimates.filter("cohort < 2")):
        centre, covariance = _estimate_by_sorting(cohorts[actual.cohort], 0.6)
        assert actual.centre == pytest.approx(centre, abs=0.02)
        assert np.linalg.inv(np.reshape(actual.inverse, (3, 3))) == pytest.approx(
            covariance, rel=0.03, abs=0.03
        )
    outliers_df = estimator.with_distances(points, estimates).filter(
        "squared_distance > 30"
    )
    assert_rows(outliers_df.groupBy("cohort").count(), [(0, 500), (1, 500)])
