"""Depot-level dashboard metrics."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import (
    current_vehicles,
    is_overheating,
    with_vehicle_attributes,
)
from axlewatch.functions.clock import DAY, HOUR, elapsed, utc_date
from axlewatch.sources.recording import Recording
from axlewatch.storage.tables import DatePartitionedTable, Warehouse

REPORT_TIME = datetime(2025, 3, 10, tzinfo=UTC)
QUANTILES = {"p50_temp": 0.5, "p95_temp": 0.95, "p99_temp": 0.99}

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Limits the relative rank error of approximate quantiles to 0.1%.
_QUANTILE_ACCURACY = 1000


def roll_up_depots(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute averages and reading, device and alert counts by date and depot, by date, by depot, and overall.

    Pre-aggregates to one row per device and day so the cube does not expand every reading into four rows.
    """
    enriched = with_vehicle_attributes(readings, vehicles, "depot", "max_safe_temp")
    device_days = enriched.groupBy(
        utc_date("ts").alias("date"), "depot", "device_id"
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(is_overheating()).alias("alerts"),
        F.sum("speed").alias("speed"),
        F.sum("engine_temp").alias("engine_temp"),
    )
    levels = F.lit(["date_depot", "date", "depot", "total"])
    cube = device_days.cube("date", "depot").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.sum("alerts").alias("alerts"),
        *[
            (F.sum(name) / F.sum("readings")).alias(f"avg_{name}")
            for name in ("speed", "engine_temp")
        ],
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
    )
    return cube.select("level", *cube.columns[:-1])


def find_inactive_vehicles(
    readings: DataFrame, vehicles: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return registered vehicles with no clean reading in the ``lookback`` window before ``as_of``."""
    last_seen = (
        readings.filter(F.col("ts") < as_of)
        .groupBy("device_id")
        .agg(F.max("ts").alias("last_ts"))
    )
    fleet = current_vehicles(vehicles, "depot", "driver_id").join(
        last_seen, "device_id", "left"
    )
    inactive = fleet.filter(
        F.col("last_ts").isNull() | (F.col("last_ts") < as_of - lookback)
    )
    return inactive.withColumn("silent_hours", elapsed("last_ts", F.lit(as_of), HOUR))


class ActivitySketches:
    """HyperLogLog sketches of active devices per depot and date, mergeable across days without rescanning readings."""

    def __init__(self, warehouse: Warehouse):
        self.table = DatePartitionedTable(
            warehouse,
            "gold.activity_sketches",
            "Sketches of each day's active devices.",
            "gold",
        )

    def update(self, readings: DataFrame, vehicles: DataFrame) -> None:
        """Overwrite the sketches for the dates in ``readings``, which must contain all data for those dates."""
        depot_days = with_vehicle_attributes(readings, vehicles, "depot").groupBy(
            "depot", utc_date("ts").alias("date")
        )
        # Hash the ID because the sketch ignores empty strings, which are valid IDs.
        sketch = F.hll_sketch_agg(F.xxhash64("device_id"), _HLL_LG_CONFIG_K)
        self.table.replace_dates(
            depot_days.agg(F.count("*").alias("readings"), sketch.alias("devices"))
        )

    def active_devices(self) -> DataFrame:
        """Estimate daily and trailing seven-day distinct device counts for each stored depot and date."""
        week_window = (
            Window.partitionBy("depot").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
        )
        return self.table.read().select(
            "depot",
            "date",
            "readings",
            F.hll_sketch_estimate("devices").alias("day_devices"),
            F.hll_sketch_estimate(F.hll_union_agg("devices").over(week_window)).alias(
                "week_devices"
            ),
        )


def estimate_percentiles(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Estimate median and tail temperatures per date and depot using mergeable, bounded-size sketches."""
    depot_days = with_vehicle_attributes(readings, vehicles, "depot").groupBy(
        utc_date("ts").alias("date"), "depot"
    )
    estimates = F.percentile_approx(
        "engine_temp", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    percentile_columns = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return depot_days.agg(F.count("*").alias("readings"), *percentile_columns)


def depot_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard KPIs per day and depot, with subtotals and a grand total."""
    recording = Recording(spark, data_dir)
    return roll_up_depots(recording.clean_archive(), recording.vehicles())


def silent_vehicles(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report registered vehicles with no valid reading in the last day, including those that never sent one."""
    recording = Recording(spark, data_dir)
    return find_inactive_vehicles(
        recording.clean_archive(), recording.vehicles(), as_of
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active vehicles per depot from stored daily sketches."""
    recording = Recording(spark, data_dir)
    sketches = ActivitySketches(Warehouse.fresh(spark))
    sketches.update(recording.clean_archive(), recording.vehicles())
    return sketches.active_devices()


def approx_temp_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily median and tail engine temperatures per depot, which the summary's averages do not show."""
    recording = Recording(spark, data_dir)
    return estimate_percentiles(recording.clean_archive(), recording.vehicles())
