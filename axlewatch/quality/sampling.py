"""Stratified sampling for manual audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from axlewatch.fleet.readings import READING_COLUMNS, READING_KEY
from axlewatch.sources.recording import Recording

READINGS_PER_DEVICE = 20
SAMPLE_SEED = 42


def sample_per_device(
    readings: DataFrame, size: int = READINGS_PER_DEVICE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` readings per device. ``weight`` is the number of readings each represents.

    The rows with the lowest seeded hashes are selected, so the sample is deterministic. Spark ranks within each
    task first, and shuffles only ``size`` readings per device and task.
    """
    hash_window = Window.partitionBy("device_id").orderBy(
        F.xxhash64(F.lit(seed), *READING_KEY), "ts"
    )
    sampled = readings.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= size
    )
    weights = readings.groupBy("device_id").agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "device_id").select(*readings.columns, "weight")


def sample_readings_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit sample of clean readings, stratified by device so high-volume devices do not dominate."""
    return sample_per_device(
        Recording(spark, data_dir).clean_archive().select(*READING_COLUMNS)
    )
