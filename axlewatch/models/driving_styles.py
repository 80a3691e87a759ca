"""Usage profiles: devices grouped by how fast they move and how much they idle."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize, materialize_with_metrics

NUM_STYLES = 3
MIN_PROFILE_READINGS = 20
STYLE_SEED = 42

_FEATURES = ("moving_speed", "idle_share")
_DEVICES_PER_PARTITION = 250_000
# A trait that varies by less than this share of its size differs only by rounding.
_CONSTANT_TOLERANCE = 1e-12
_NUM_RESTARTS = 20


def profile_devices(readings: DataFrame) -> DataFrame:
    """The mean speed while moving and the share of standing readings of each device that has enough."""
    is_moving = F.col("speed") > 0
    # A decimal sum does not depend on the order of rows, so every run clusters exactly the same points.
    moving_speed = F.avg(F.when(is_moving, F.col("speed").cast("decimal(21,18)"))).cast(
        "double"
    )
    profiles = readings.groupBy("device_id").agg(
        moving_speed.alias("moving_speed"),
        (F.count_if(~is_moving) / F.count("*")).alias("idle_share"),
        F.count("*").alias("readings"),
    )
    return profiles.filter(
        (F.col("readings") >= MIN_PROFILE_READINGS) & F.col("moving_speed").isNotNull()
    ).drop("readings")


def cluster_profiles(
    profiles: DataFrame, styles: int = NUM_STYLES, seed: int = STYLE_SEED
) -> DataFrame:
    """Add ``cluster`` by k-means on the standardized traits, numbered from 0 by rising mean moving speed."""
    figures = {
        f"{kind.__name__}_{name}": kind(name)
        for name in _FEATURES
        for kind in (F.avg, F.stddev_pop)
    }
    profiles, found = materialize_with_metrics(
        profiles, devices=F.count("*"), **figures
    )

    def standardized(name: str) -> Column:
        mean = found[f"avg_{name}"]
        spread = found[f"stddev_pop_{name}"]
        return (
            (F.col(name) - mean) / spread
            if spread and spread > _CONSTANT_TOLERANCE * abs(mean)
            else F.lit(0.0)
        )

    scaled = profiles.withColumn("point", F.array(*map(standardized, _FEATURES)))
    wanted = scaled.select("point").distinct().limit(styles).count()
    if wanted < 2:
        return profiles.withColumn("cluster", F.lit(0))

    # The first centres are drawn per partition, so the layout must follow from the data alone.
    partitions = math.ceil(found["devices"] / _DEVICES_PER_PARTITION)
    arranged = scaled.repartition(partitions, "device_id").sortWithinPartitions(
        "device_id"
    )
    points = arranged.withColumn("features", array_to_vector("point"))
    for attempt in range(_NUM_RESTARTS):
        model = KMeans(k=wanted, seed=seed + attempt, tol=0.0, maxIter=300).fit(points)
        assigned = materialize(
            model.transform(points).select(*profiles.columns, "prediction")
        )
        centres = assigned.groupBy("prediction").agg(*map(F.avg, _FEATURES)).collect()
        if len(centres) == wanted:
            slowest_first = F.lit(
                [
                    centre.prediction
                    for centre in sorted(centres, key=lambda row: row[1:])
                ]
            )
            number = (
                F.array_position(slowest_first, F.col("prediction")).cast("int") - 1
            )
            return assigned.select(*profiles.columns, number.alias("cluster"))
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_NUM_RESTARTS} attempts"
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's usage profile, from slow town work to fast long-distance driving."""
    return cluster_profiles(profile_devices(Recording(spark, data_dir).clean_archive()))
