"""Driving analytics: trips, engine time, idling and driver scorecards."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DRIVERS, is_overheating, with_vehicle_attributes
from axlewatch.fleet.readings import device_timeline, engine_kept_running
from axlewatch.fleet.rules import TOP_SPEED_KMH, has_fuel_level
from axlewatch.functions.clock import (
    is_within_interval,
    elapsed,
    micros_between,
    utc_date,
)
from axlewatch.functions.geo import distance_km, implied_kmh, is_located
from axlewatch.operators.runs import LegMetrics, find_runs
from axlewatch.operators.sequences import with_previous
from axlewatch.operators.totals import count_of, max_of
from axlewatch.sources.recording import Recording

MIN_IDLE_DURATION = timedelta(minutes=3)
SPEED_LIMIT_KMH = 100
HARD_BRAKE_KMH = 20
HARD_BRAKE_WINDOW = timedelta(seconds=3)


def summarize_trips(readings: DataFrame) -> DataFrame:
    """Return one summary row per trip. The distance excludes legs with an impossible implied speed."""

    def valid_distance_km(origin: Column, destination: Column) -> Column:
        return F.when(
            implied_kmh(origin, destination) <= TOP_SPEED_KMH,
            distance_km(origin, destination),
        )

    trips = find_runs(
        readings,
        device_timeline(),
        ["ts"],
        engine_kept_running,
        totals={
            "readings": count_of("ts"),
            "max_speed": max_of("speed"),
            "max_engine_temp": max_of("engine_temp"),
        },
        legs=LegMetrics(
            ["ts", "latitude", "longitude"], is_located(), valid_distance_km
        ),
    )
    return trips.select(
        "device_id",
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        "readings",
        F.col("length").alias("distance_km"),
        "max_speed",
        "max_engine_temp",
    )


def compute_daily_usage(readings: DataFrame) -> DataFrame:
    """Compute engine time, idle time, time-weighted speed and fuel used per device and date.

    Each interval between consecutive readings in a trip uses the speed and date of the earlier reading.
    """
    lagged = with_previous(readings, device_timeline(), ["ts", "speed", "fuel_pct"])
    intervals = lagged.filter(engine_kept_running(F.col("previous"), F.struct("ts")))
    duration_micros = micros_between("previous.ts", "ts")
    speed = F.col("previous.speed")
    has_both_levels = has_fuel_level("previous.fuel_pct") & has_fuel_level()
    fuel_drop = F.when(has_both_levels, F.col("previous.fuel_pct") - F.col("fuel_pct"))
    return intervals.groupBy("device_id", utc_date("previous.ts").alias("date")).agg(
        (F.sum(duration_micros) / 1e6).alias("engine_seconds"),
        (F.sum(F.when(speed == 0, duration_micros).otherwise(0)) / 1e6).alias(
            "idle_seconds"
        ),
        (F.sum(speed * duration_micros) / F.sum(duration_micros)).alias(
            "weighted_speed"
        ),
        F.sum(F.greatest(fuel_drop, F.lit(0.0))).alias("fuel_used"),
    )


def find_idle_periods(
    readings: DataFrame, min_duration: timedelta = MIN_IDLE_DURATION
) -> DataFrame:
    """Find periods of at least ``min_duration`` in which a vehicle was stationary with its engine running."""
    duration_seconds = elapsed("first_ts", "last_ts")
    periods = find_runs(
        readings,
        device_timeline(),
        ["ts", "latitude", "longitude"],
        engine_kept_running,
        totals={"readings": count_of("ts")},
        member=F.col("speed") == 0,
        keep=duration_seconds >= min_duration.total_seconds(),
    )
    return periods.select(
        "device_id",
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        duration_seconds.alias("idle_seconds"),
        "readings",
        F.col("first_latitude").alias("latitude"),
        F.col("first_longitude").alias("longitude"),
    )


def score_drivers(
    readings: DataFrame, vehicles: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Count speeding, hard braking and overheating events per driver, using current vehicle assignments."""
    speed_drop = F.round(F.col("previous.speed") - F.col("speed"), 2)
    is_hard_brake = is_within_interval("previous.ts", "ts", HARD_BRAKE_WINDOW) & (
        speed_drop >= HARD_BRAKE_KMH
    )
    lagged = with_previous(readings, device_timeline(), ["ts", "speed"])
    assigned = with_vehicle_attributes(
        lagged, vehicles, "driver_id", "max_safe_temp"
    ).filter(F.col("driver_id").isNotNull())
    scores = assigned.groupBy("driver_id").agg(
        F.count_distinct("device_id").alias("devices"),
        F.count("*").alias("readings"),
        F.count_if(F.col("speed") > SPEED_LIMIT_KMH).alias("speeding"),
        F.count_if(is_hard_brake).alias("hard_brakes"),
        F.count_if(is_overheating()).alias("alerts"),
    )
    driver_names = DRIVERS.current(drivers).select(
        "driver_id", F.col("name").alias("driver_name")
    )
    return scores.join(driver_names, "driver_id", "left").select(
        "driver_id", "driver_name", *scores.columns[1:]
    )


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's trips with their distance, maximum speed and maximum temperature."""
    return summarize_trips(Recording(spark, data_dir).clean_archive())


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage per vehicle, based on elapsed time rather than reading counts."""
    return compute_daily_usage(Recording(spark, data_dir).clean_archive())


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location and duration of vehicle idle periods."""
    return find_idle_periods(Recording(spark, data_dir).clean_archive())


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speeding, hard braking and overheating counts per driver."""
    recording = Recording(spark, data_dir)
    return score_drivers(
        recording.clean_archive(), recording.vehicles(), recording.drivers()
    )
