"""Tests for the models against NumPy reference results and on held-out data."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from axlewatch.models.driving_styles import cluster_profiles, driving_style_clusters
from axlewatch.models.health_outliers import health_window_outliers, score_windows
from axlewatch.models.overheat_risk import (
    RiskModel,
    build_examples,
    overheat_prediction,
)
from axlewatch.sources.recording import Recording
from tests.support import (
    assert_rows,
    at,
    make_df,
    query_duckdb,
    make_reading,
    readings_frame,
    records,
    to_sorted_tuples,
    vehicles_frame,
)


def _build_design_matrix(rows, *predictors):
    return np.column_stack([np.ones(len(rows)), *[rows[name] for name in predictors]])


def _fit_least_squares(rows, *predictors):
    coefficients, _, rank, _ = np.linalg.lstsq(
        _build_design_matrix(rows, *predictors), rows.engine_temp
    )
    return coefficients.tolist() if rank == 3 else [None] * 3


def _compute_roc_auc(scores, labels):
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_health_scores(spark, data_dir):
    features_sql = """SELECT device_id, time_bucket(INTERVAL 10 MINUTE, ts) AS start,
        [avg(engine_temp), max(engine_temp), avg(speed)] AS figures
        FROM clean_archive GROUP BY ALL HAVING count(*) >= 5"""
    windows = records(query_duckdb(data_dir, features_sql))
    centred = np.array([window.figures for window in windows])
    centred -= centred.mean(axis=0)
    scores = (
        (centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred)
        .sum(axis=1)
        .tolist()
    )
    expected = [
        (window.device_id, window.start, score, score > 16.27)
        for window, score in zip(windows, scores)
    ]
    assert_rows(health_window_outliers(spark, data_dir), expected)


@pytest.mark.parametrize(
    "figures",
    [lambda i: (90.1 + i % 5, 91.3 + i % 5, i), lambda i: (90 + i % 5, 99 + i, 0.1)],
)
def test_scores_are_null_when_covariance_is_singular(spark, figures):
    windows = make_df(
        spark,
        map(figures, range(20)),
        "mean_temp double, max_temp double, mean_speed double",
    )
    assert_rows(score_windows(windows), [(None, False)] * 20)


def test_risk_model_outperforms_margin_baseline_on_holdout(spark, sample_dir):
    holdout_sql = """SELECT device_id, ts, engine_temp - max_safe_temp AS margin,
            bool_or(is_alert) OVER ahead::INT AS label
        FROM listed_archive WHERE max_safe_temp IS NOT NULL AND ts >= '2025-03-08'
        WINDOW ahead AS (PARTITION BY device_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 5 MINUTE FOLLOWING)
        QUALIFY NOT is_alert"""
    expected = query_duckdb(sample_dir, holdout_sql)
    scored = overheat_prediction(spark, sample_dir).toArrow()
    assert_rows(
        scored.drop_columns("risk"), to_sorted_tuples(expected.drop_columns("margin"))
    )
    expected = expected.to_pandas()
    scored = scored.to_pandas()
    assert _compute_roc_auc(scored.risk, scored.label) > _compute_roc_auc(
        expected.margin, expected.label
    )
    assert (
        scored.risk.between(0, 1).all()
        and abs(scored.risk.mean() - scored.label.mean()) < 0.05
    )


def test_features_do_not_leak_future_data(spark, awkward_dir):
    recording = Recording(spark, awkward_dir)
    before_cutoff = F.col("ts") < datetime(2025, 3, 9, tzinfo=UTC)
    full_history_examples = build_examples(
        recording.clean_archive(), recording.vehicles()
    ).where(before_cutoff)
    point_in_time_examples = build_examples(
        recording.clean_archive().where(before_cutoff), recording.vehicles()
    )
    assert_rows(
        point_in_time_examples.drop("label"),
        to_sorted_tuples(full_history_examples.drop("label")),
    )


def test_risk_defaults_to_half_without_training_data(spark, warehouse):
    examples = build_examples(
        readings_frame(spark, [make_reading("a", at(0))]),
        vehicles_frame(spark, {"device_id": "a"}),
    )
    RiskModel(warehouse).train(examples, datetime(2025, 1, 1, tzinfo=UTC))
    assert_rows(
        RiskModel(warehouse).score(examples).select("label", "risk"), [(0, 0.5)]
    )


def test_devices_are_assigned_to_nearest_centroid(spark, data_dir):
    profiles_sql = """SELECT device_id, avg(speed) FILTER (speed > 0) AS moving, avg((speed = 0)::INT) AS idle
        FROM clean_archive GROUP BY device_id HAVING count(*) >= 20 AND moving IS NOT NULL"""
    clustered = driving_style_clusters(spark, data_dir)
    assert_rows(
        clustered.drop("cluster"),
        to_sorted_tuples(query_duckdb(data_dir, profiles_sql)),
    )
    devices = clustered.toArrow().to_pandas()
    features = devices[["moving_speed", "idle_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(devices.cluster).mean()
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids.moving_speed.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == devices.cluster).all()
    assert_rows(
        cluster_profiles(clustered.drop("cluster").repartition(5)),
        to_sorted_tuples(clustered),
    )


@pytest.mark.parametrize(
    "speeds", [[], [30.0] * 4, [30.0, 50.0] * 3, [30.0] * 200 + [30.000001, 90.0]]
)
def test_cluster_count_matches_distinct_profile_count(spark, speeds):
    rows = [(str(index), speed, 0.1) for index, speed in enumerate(speeds)]
    clustered = cluster_profiles(
        make_df(spark, rows, "device_id string, moving_speed double, idle_share double")
    )
    assert_rows(clustered, [(*row, sorted(set(speeds)).index(row[1])) for row in rows])
