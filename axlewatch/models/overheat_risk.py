"""Early-warning model for the probability that a vehicle within its temperature limit overheats within five minutes."""

import math
import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import with_vehicle_attributes
from axlewatch.models.temperature import TRAINING_END
from axlewatch.operators.totals import count_of, max_of, min_of, sum_of
from axlewatch.operators.trailing import with_trailing, with_upcoming
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize
from axlewatch.storage.tables import SnapshotTable, Warehouse

HORIZON = timedelta(minutes=5)
LOOKBACK = timedelta(minutes=10)

# Just enough regularization to keep the weights finite when the classes are perfectly separable.
_REGULARIZATION = 1e-4


def features() -> dict[str, Column]:
    """Return feature expressions over the output of ``build_examples``. Margins are in degrees above the limit."""
    return {
        "margin": F.col("margin"),
        "mean_margin": F.col("margin_sum") / F.col("recent"),
        "highest_margin": F.col("highest_margin"),
        "lowest_margin": F.col("lowest_margin"),
        "speed": F.col("speed"),
        "mean_speed": F.col("speed_sum") / F.col("recent"),
        "is_standing": (F.col("speed") == 0).cast("double"),
        "just_started": 1 / F.col("recent"),
    }


def build_examples(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the readings within their vehicle's temperature limit, with trailing aggregates and a ``label``.

    The label is 1 if the device exceeds the limit within the horizon. No other column uses future data.
    """
    readings_with_limit = with_vehicle_attributes(
        readings, vehicles, "max_safe_temp"
    ).filter(F.col("max_safe_temp").isNotNull())
    margins = readings_with_limit.select(
        "device_id",
        "ts",
        "speed",
        (F.col("engine_temp") - F.col("max_safe_temp")).alias("margin"),
    )
    label_aggregates = {"label": max_of(F.when(F.col("margin") > 0, 1))}
    labelled = with_upcoming(
        margins, ["device_id"], "ts", HORIZON, label_aggregates
    ).fillna(0, ["label"])
    trailing_aggregates = {
        "recent": count_of("margin"),
        "margin_sum": sum_of("margin"),
        "highest_margin": max_of("margin"),
        "lowest_margin": min_of("margin"),
        "speed_sum": sum_of("speed"),
    }
    return with_trailing(
        labelled, ["device_id"], "ts", LOOKBACK, trailing_aggregates
    ).filter(F.col("margin") <= 0)


class RiskModel:
    """A logistic regression, saved as a table of weights so that scoring is a plain column expression."""

    def __init__(self, warehouse: Warehouse):
        self.weights = SnapshotTable(
            warehouse, "models.overheat_risk", "The weights of the overheat risk model."
        )

    def train(self, examples: DataFrame, training_end: datetime) -> None:
        """Fit and save the model on the ``examples`` whose label horizon ends before ``training_end``.

        If either class is missing, fall back to an intercept-only model of the smoothed overheat rate.
        """
        feature_cols = features()
        training = examples.filter(F.col("ts") < training_end - HORIZON).withColumns(
            feature_cols
        )
        num_positive, num_negative = training.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        weights = {
            "intercept": math.log((num_positive + 1) / (num_negative + 1))
        } | dict.fromkeys(feature_cols, 0.0)
        if num_positive and num_negative:
            vectors = VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(training)
            model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-5).fit(vectors)
            weights = {"intercept": model.intercept} | dict(
                zip(feature_cols, model.coefficients.toArray().tolist())
            )
        one_row = examples.sparkSession.range(1, numPartitions=1)
        self.weights.replace(
            one_row.select(
                *[F.lit(weight).alias(name) for name, weight in weights.items()]
            )
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted ``risk`` to ``examples`` using the saved weights."""
        weights = self.weights.read().first()
        terms = [weights[name] * value for name, value in features().items()]
        return examples.withColumn(
            "risk",
            1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(weights.intercept)))),
        )


def overheat_prediction(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on readings before ``training_end``, and return ``label`` and ``risk`` for the remaining examples."""
    recording = Recording(spark, data_dir)
    examples = materialize(
        build_examples(recording.clean_archive(), recording.vehicles())
    )
    model = RiskModel(Warehouse.fresh(spark))
    model.train(examples, training_end)
    return model.score(examples.filter(F.col("ts") >= training_end)).select(
        "device_id", "ts", "label", "risk"
    )
