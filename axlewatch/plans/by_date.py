"""Date-partitioned tables of archived readings, updated one partition at a time."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import current_vehicles
from axlewatch.fleet.readings import ARCHIVE_ORDER, clean, has_key
from axlewatch.fleet.summaries import build_daily_summary, device_health
from axlewatch.functions.clock import date_literal, utc_date
from axlewatch.sources.recording import Recording
from axlewatch.sources.replay import split_into_loads
from axlewatch.storage.tables import DatePartitionedTable, Warehouse

ARCHIVE_LOAD_CUTS = (
    datetime(2025, 3, 5, 12, tzinfo=UTC),
    datetime(2025, 3, 8, tzinfo=UTC),
)


class IncrementalSummary:
    """Maintains the daily depot summary by recomputing only the date partitions affected by each load."""

    def __init__(self, warehouse: Warehouse):
        self.loaded = DatePartitionedTable(
            warehouse,
            "bronze.readings_by_date",
            "Every loaded copy of a reading.",
            "bronze",
        )
        self.summary = DatePartitionedTable(
            warehouse,
            "gold.depot_days",
            "Reading counts and means by date and current depot.",
            "gold",
        )

    def apply(self, batch: DataFrame, vehicles: DataFrame) -> set[date]:
        """Append a ``batch`` of archive rows, recompute the affected dates, and return those dates.

        Each date is fully recomputed from its stored rows, since a late-arriving duplicate may supersede
        an earlier row. This also makes the summary idempotent: a batch applied twice is counted once.
        """
        affected_dates = self.loaded.append(
            batch.filter(has_key()).withColumn("date", utc_date("ts"))
        )
        affected_rows = self.loaded.read().filter(
            F.col("date").isin([date_literal(day) for day in sorted(affected_dates)])
        )
        readings = clean(affected_rows, ARCHIVE_ORDER)
        self.summary.replace_dates(
            build_daily_summary(readings, current_vehicles(vehicles, "depot")),
            affected_dates,
        )
        return affected_dates


def backfill_health(warehouse: Warehouse, readings: DataFrame) -> DatePartitionedTable:
    """Write the health windows of clean ``readings``, overwriting only their date partitions."""
    table = DatePartitionedTable(
        warehouse,
        "gold.device_health_by_date",
        "Health windows of archived readings.",
        "gold",
    )
    table.replace_dates(
        device_health(readings).withColumn("date", utc_date("window_start"))
    )
    return table


def compact_readings(warehouse: Warehouse, readings: DataFrame) -> DatePartitionedTable:
    """Write clean ``readings`` partitioned by date, sorted by device and time to cluster each device's rows."""
    table = DatePartitionedTable(
        warehouse, "silver.telemetry_by_date", "Clean archived readings.", "silver"
    )
    table.replace_dates(
        readings.withColumn("date", utc_date("ts")), order=("device_id", "ts")
    )
    return table


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ARCHIVE_LOAD_CUTS
) -> DataFrame:
    """Load the archive in batches split at ``cutoffs`` and return the resulting daily summary."""
    recording = Recording(spark, data_dir)
    incremental_summary = IncrementalSummary(Warehouse.fresh(spark))
    for batch in split_into_loads(recording.archive(), "ingested_at", cutoffs):
        incremental_summary.apply(batch, recording.vehicles())
    summary = incremental_summary.summary.read()
    return summary.select("date", *summary.drop("date").columns)


def device_health_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-minute health windows for the whole archive, leaving no window open."""
    return (
        backfill_health(
            Warehouse.fresh(spark), Recording(spark, data_dir).clean_archive()
        )
        .read()
        .drop("date")
    )


def compact_readings_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a clean, date-partitioned table and return statistics for each partition."""
    table = compact_readings(
        Warehouse.fresh(spark), Recording(spark, data_dir).clean_archive()
    )
    by_file_and_device = table.read().groupBy(
        "date", F.col("_metadata.file_name").alias("file"), "device_id"
    )
    device_stats = by_file_and_device.agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    return device_stats.groupBy("date").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
        F.count_distinct("file").alias("file_count"),
    )
