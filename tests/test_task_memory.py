"""Task count scales with archive size, so per-task memory stays bounded."""

import pytest
from pyspark.sql import functions as F

from axlewatch.analytics.sensors import find_stuck_temperatures
from axlewatch.operators import partitions
from axlewatch.quality.archive import score_devices
from axlewatch.storage.scratch import materialize
from tests.costs import measured
from tests.support import assert_rows

READINGS_PER_DEVICE = 1000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "INPUT_BYTES_PER_TASK", 2**18)


def _generate_readings(spark, num_devices):
    """Generate readings 30 seconds apart. Each device's temperature is constant for the first 20, then alternates."""
    reading_index = F.col("id") % READINGS_PER_DEVICE
    ts = F.timestamp_seconds(30 * F.col("id"))
    readings_df = spark.range(num_devices * READINGS_PER_DEVICE).select(
        F.col("id").alias("reading_id"),
        F.floor(F.col("id") / READINGS_PER_DEVICE).cast("string").alias("device_id"),
        ts.alias("ts"),
        ts.alias("ingested_at"),
        F.when(reading_index < 20, 80.0)
        .otherwise(90.0 + reading_index % 2)
        .alias("engine_temp"),
        *[F.lit(10.0).alias(name) for name in ("speed", "latitude", "longitude")],
    )
    return materialize(readings_df)


def test_stuck_sensor_detection_task_memory_is_bounded_at_10x_input(spark):
    def measure_task_memory(num_devices):
        archive_df = _generate_readings(spark, num_devices)
        with measured(spark) as metrics:
            stuck_df = find_stuck_temperatures(archive_df).select(
                "device_id", "readings", "engine_temp"
            )
            assert_rows(
                stuck_df, [(str(device), 20, 80.0) for device in range(num_devices)]
            )
        return metrics.task_memory

    assert measure_task_memory(500) < 2 * measure_task_memory(50)


def test_device_scoring_task_memory_is_bounded_at_10x_input(spark):
    def measure_task_memory(num_devices):
        archive_df = _generate_readings(spark, num_devices)
        with measured(spark) as metrics:
            expected = [
                (str(device), READINGS_PER_DEVICE, 0, 0, 0, 0, 0.0)
                for device in range(num_devices)
            ]
            assert_rows(score_devices(archive_df), expected)
        return metrics.task_memory

    assert measure_task_memory(500) < 2 * measure_task_memory(50)


def test_resent_readings_loaded_twice_are_not_double_counted(spark):
    resent_df = _generate_readings(spark, 1).withColumns(
        dict.fromkeys(["ts", "ingested_at"], F.timestamp_seconds(F.lit(0)))
    )
    assert_rows(
        score_devices(resent_df.union(resent_df)),
        [("0", READINGS_PER_DEVICE, 0, READINGS_PER_DEVICE - 1, 0, 0, 0.0)],
    )
