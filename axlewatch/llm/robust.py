"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

The estimate is the mean and covariance of the most concentrated subset of a cohort, which prevents outliers from
being masked by an inflated covariance. Starting from the coordinate-wise median, each concentration step (C-step;
Rousseeuw and Van Driessen, 1999) selects the rows nearest to the current estimate and refits on them.

Cohorts are never sorted. Moments are pre-aggregated into narrow distance bins before the shuffle, and bins are
selected, nearest first, until they cover enough rows; the last bin gets a fractional weight.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlewatch.operators.joins import enrich
from axlewatch.storage.scratch import materialize, materialize_with_metrics

_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975
_LOG_DETERMINANT_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF with ``dof`` degrees of freedom at ``value``, which must be positive."""
    shape, half = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) with ``dof`` degrees of freedom at ``probability``."""
    low, high = 0.0, 500.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _invert_matrix(matrix: Column, dim: int) -> Column:
    """Compute the ``inverse`` and ``log_determinant`` of a row-major positive definite matrix by Gauss-Jordan sweeps."""

    def sweep(state: Column, k: Column) -> Column:
        cells = state["inverse"]
        pivot = F.get(cells, k * dim + k)

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / dim).cast("int")
            column = index % dim
            eliminated = (
                cell
                - F.get(cells, row * dim + k) * F.get(cells, k * dim + column) / pivot
            )
            pivot_row_value = F.when(column == k, 1 / pivot).otherwise(cell / pivot)
            return (
                F.when(row == k, pivot_row_value)
                .when(column == k, -cell / pivot)
                .otherwise(eliminated)
            )

        log_determinant = state["log_determinant"] + F.log(pivot)
        return F.struct(
            F.transform(cells, update_cell).alias("inverse"),
            log_determinant.alias("log_determinant"),
        )

    initial_state = F.struct(
        matrix.alias("inverse"), F.lit(0.0).alias("log_determinant")
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(dim - 1)), initial_state, sweep)


class RobustCovariance:
    """Fits and applies MCD estimates on rows with a ``cohort`` column and the feature columns named in ``floors``.

    These columns must be non-null. The square of each feature's floor is added to its variance, which keeps the
    matrix invertible when most of a cohort shares one value (e.g. duplicates) or it has fewer rows than features.
    ``support`` is the fraction of a cohort used for the estimate; the rest may be arbitrary outliers.
    """

    def __init__(
        self, floors: Mapping[str, float], support: float = 0.6, max_steps: int = 20
    ):
        if not 0.5 <= support < 1 or min(floors.values()) <= 0:
            raise ValueError(
                "support must be at least 0.5 and below 1, and floors must be positive"
            )
        self._features = [F.col(name) for name in floors]
        self._floors = list(floors.values())
        self._support = support
        self._max_steps = max_steps
        self._axes = range(len(floors))
        self._pairs = list(combinations_with_replacement(self._axes, 2))
        centred = [
            feature - F.col("centre")[axis]
            for axis, feature in enumerate(self._features)
        ]
        inverse = F.col("inverse")
        terms = [
            inverse[i * len(floors) + j] * centred[i] * centred[j] * (1 + (i != j))
            for i, j in self._pairs
        ]
        self._squared_distance = F.greatest(sum(terms), F.lit(0.0))
        self._moments = {
            f"sum_{axis}": feature for axis, feature in enumerate(self._features)
        }
        self._moments |= {
            f"sum_{i}_{j}": self._features[i] * self._features[j]
            for i, j in self._pairs
        }

    def fit(self, df: DataFrame) -> DataFrame:
        """Return each cohort's ``members``, ``centre``, and the ``inverse`` and ``log_determinant`` of its covariance.

        C-steps run until the mean log-determinant converges, up to ``max_steps``. A final reweighting step
        includes all inliers, recovering the statistical efficiency lost by fitting on the support alone.
        """
        preceding_bins = (
            Window.partitionBy("cohort")
            .orderBy("bin")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rows_needed = F.ceil(F.col("members") * self._support) - F.coalesce(
            F.sum("rows").over(preceding_bins), F.lit(0)
        )
        support_weight = F.least(
            F.greatest(rows_needed / F.col("rows"), F.lit(0.0)), F.lit(1.0)
        )
        estimates = materialize(self._medians(df))
        previous_log_det = math.inf
        for _ in range(self._max_steps):
            updated = self._step(df, estimates, support_weight, self._support)
            estimates, metrics = materialize_with_metrics(
                updated, mean=F.coalesce(F.avg("log_determinant"), F.lit(0.0))
            )
            if previous_log_det - metrics["mean"] < _LOG_DETERMINANT_TOLERANCE:
                break
            previous_log_det = metrics["mean"]
        max_inlier_bin = (
            math.log1p(chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes)))
            * _BINS_PER_LOG_UNIT
        )
        inlier_weight = F.when(F.col("bin") <= max_inlier_bin, 1.0).otherwise(
            support_weight
        )
        return materialize(
            self._step(df, estimates, inlier_weight, _REWEIGHTING_QUANTILE)
        )

    def with_distances(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add each row's Mahalanobis ``squared_distance`` from its cohort's centre, and the cohort size as ``members``."""
        salted = df.withColumn("_spread", F.hash(*df.columns))
        joined = enrich(salted, estimates, ["cohort"], "_spread")
        return joined.select(
            *df.columns, "members", self._squared_distance.alias("squared_distance")
        )

    def _medians(self, df: DataFrame) -> DataFrame:
        # Rounding to a tenth of the floor bounds the number of distinct values that an exact median has to count.
        resolutions = [floor / 10 for floor in self._floors]
        centre = [
            F.median(F.round(feature / step)) * step
            for feature, step in zip(self._features, resolutions)
        ]
        diagonal = [
            (i == j) / self._floors[i] ** 2 for i, j in product(self._axes, repeat=2)
        ]
        medians = df.groupBy("cohort").agg(
            F.count("*").alias("members"), F.array(*centre).alias("centre")
        )
        return medians.withColumn("inverse", F.lit(diagonal))

    def _step(
        self, df: DataFrame, estimates: DataFrame, bin_weight: Column, coverage: float
    ) -> DataFrame:
        """Refit from weighted distance bins, assumed to hold the central ``coverage`` fraction of a normal cohort."""
        distance_bin = F.floor(F.log1p("squared_distance") * _BINS_PER_LOG_UNIT)
        bins = (
            self.with_distances(df, estimates)
            .groupBy("cohort", "members", distance_bin.alias("bin"))
            .agg(
                F.count("*").alias("rows"),
                *[F.sum(value).alias(name) for name, value in self._moments.items()],
            )
            .withColumn("weight", bin_weight)
        )
        means = bins.groupBy("cohort", "members").agg(
            *[
                F.expr(f"sum(weight * {name}) / sum(weight * rows) AS {name}")
                for name in self._moments
            ]
        )
        n_features = len(self._axes)
        consistency_factor = coverage / chi_square_cdf(
            chi_square_quantile(coverage, n_features), n_features + 2
        )
        covariance_exprs = [
            f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j}) * {consistency_factor}D + {(i == j) * self._floors[i] ** 2}D"
            for i, j in product(self._axes, repeat=2)
        ]
        inverted = _invert_matrix(F.array(*map(F.expr, covariance_exprs)), n_features)
        centre = F.array(*[f"sum_{axis}" for axis in self._axes])
        return means.select(
            "cohort", "members", centre.alias("centre"), F.inline(F.array(inverted))
        )
