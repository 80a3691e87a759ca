"""Multivariate outlier detection for health windows, even when each individual metric is within its limits."""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.summaries import HEALTH_WINDOW
from axlewatch.operators.watermarked import fixed_windows
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize_with_metrics

MIN_WINDOW_READINGS = 5
# 0.1% of windows exceed this if the features are normally distributed (chi-squared, 3 degrees of freedom).
OUTLIER_THRESHOLD = 16.27

_FEATURES = ("mean_temp", "max_temp", "mean_speed")
# Relative variation below this, in any direction, is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def build_window_features(readings: DataFrame) -> DataFrame:
    """Compute unrounded features per device and 10-minute window, dropping windows with too few readings."""
    windows = readings.groupBy(
        "device_id", fixed_windows(HEALTH_WINDOW)("ts").alias("window")
    ).agg(
        F.count("*").alias("readings"),
        F.avg("engine_temp").alias("mean_temp"),
        F.max("engine_temp").alias("max_temp"),
        F.avg("speed").alias("mean_speed"),
    )
    eligible_windows = windows.filter(F.col("readings") >= MIN_WINDOW_READINGS)
    return eligible_windows.select(
        "device_id", F.col("window.start").alias("window_start"), *_FEATURES
    )


def _squared_mahalanobis(
    columns: Sequence[str], means: np.ndarray, covariance: np.ndarray
) -> Column:
    """Return the squared Mahalanobis distance, or null if ``covariance`` is singular or undefined (no rows)."""
    stddevs = np.sqrt(np.diag(covariance))
    if not (stddevs > _SINGULARITY_TOLERANCE * np.abs(means)).all():
        return F.lit(None).cast("double")
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return F.lit(None).cast("double")
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    deviations = [F.col(name) - mean for name, mean in zip(columns, means.tolist())]
    components = [
        reduce(operator.add, map(operator.mul, deviations, weights))
        for weights in whitening.tolist()
    ]
    return reduce(operator.add, [component * component for component in components])


def score_windows(windows: DataFrame) -> DataFrame:
    """Score each window by its squared Mahalanobis distance from the global mean, and flag outliers."""
    windows, metrics = materialize_with_metrics(
        windows,
        means=F.array(*map(F.avg, _FEATURES)),
        covariance=F.array(
            *[F.array(*[F.covar_pop(x, y) for y in _FEATURES]) for x in _FEATURES]
        ),
    )
    score = _squared_mahalanobis(
        _FEATURES,
        np.array(metrics["means"], float),
        np.array(metrics["covariance"], float),
    )
    scored = windows.withColumn("score", score).drop(*_FEATURES)
    return scored.withColumn(
        "outlier", F.coalesce(F.col("score") > OUTLIER_THRESHOLD, F.lit(False))
    )


def health_window_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive's 10-minute health windows by their distance from the fleet baseline."""
    return score_windows(
        build_window_features(Recording(spark, data_dir).clean_archive())
    )
