"""Sensor time series analytics: jumps, stuck values, smoothing and resampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.readings import device_timeline, engine_kept_running
from axlewatch.fleet.rules import TOP_SPEED_KMH, has_fuel_level
from axlewatch.functions.clock import MINUTE, floor_div, to_micros, micros_between
from axlewatch.functions.geo import distance_km, implied_kmh, is_located
from axlewatch.operators.runs import find_runs
from axlewatch.operators.sequences import with_previous
from axlewatch.operators.totals import count_of, max_of, sum_of
from axlewatch.operators.trailing import with_trailing
from axlewatch.sources.recording import Recording

MIN_FUEL_JUMP_PERCENT = 10
# Over shorter distances, GPS noise alone can produce a high implied speed.
MIN_POSITION_JUMP_KM = 1
MIN_STUCK_READINGS = 10
MIN_STUCK_DURATION = timedelta(minutes=5)
ROLLING_WINDOW = timedelta(minutes=10)


def find_fuel_jumps(
    readings: DataFrame, min_change_pct: float = MIN_FUEL_JUMP_PERCENT
) -> DataFrame:
    """Find fuel levels that differ from the device's previous valid level by at least ``min_change_pct`` of the tank."""
    lagged = with_previous(
        readings.filter(has_fuel_level()), device_timeline(), ["ts", "fuel_pct"]
    )
    raw_change = F.col("fuel_pct") - F.col("previous.fuel_pct")
    rounded_change = F.round(raw_change, 2)
    # Rounding is slow, so the first condition short-circuits it for nearly all readings.
    jumps = lagged.filter(
        (F.abs(raw_change) > min_change_pct - 0.01)
        & (F.abs(rounded_change) >= min_change_pct)
    )
    return jumps.select(
        "device_id",
        "ts",
        F.col("previous.ts").alias("previous_ts"),
        F.when(rounded_change > 0, "refuel").otherwise("loss").alias("kind"),
        F.col("previous.fuel_pct").alias("fuel_before"),
        F.col("fuel_pct").alias("fuel_after"),
        rounded_change.alias("fuel_change"),
    )


def find_position_jumps(readings: DataFrame) -> DataFrame:
    """Find GPS fixes that imply an impossible speed from the device's previous fix."""
    fix_columns = ["ts", "latitude", "longitude"]
    origin = F.col("previous")
    destination = F.struct(*fix_columns)
    legs = with_previous(
        readings.filter(is_located()), device_timeline(), fix_columns
    ).select(
        "device_id",
        "ts",
        origin["ts"].alias("previous_ts"),
        distance_km(origin, destination).alias("distance_km"),
        implied_kmh(origin, destination).alias("implied_kmh"),
    )
    return legs.filter(
        (F.col("distance_km") > MIN_POSITION_JUMP_KM)
        & (F.col("implied_kmh") > TOP_SPEED_KMH)
    )


def find_stuck_temperatures(readings: DataFrame) -> DataFrame:
    """Find long runs of identical temperature readings. An engine shutdown does not end a run."""
    runs = find_runs(
        readings,
        device_timeline(),
        ["ts", "engine_temp"],
        lambda reading, next_reading: reading["engine_temp"]
        == next_reading["engine_temp"],
        totals={"readings": count_of("ts")},
        keep=(F.col("readings") >= MIN_STUCK_READINGS)
        & (micros_between("first_ts", "last_ts") >= to_micros(MIN_STUCK_DURATION)),
    )
    return runs.select(
        "device_id",
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        "readings",
        F.col("first_engine_temp").alias("engine_temp"),
    )


def resample(readings: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Linearly interpolate speed and temperature at each multiple of ``interval`` within a trip."""
    value_columns = ["speed", "engine_temp"]
    lagged = with_previous(readings, device_timeline(), ["ts", *value_columns])
    current_micros = F.unix_micros("ts")
    prev_micros = F.unix_micros("previous.ts")
    # Each reading generates the ticks in (previous.ts, ts]; a trip's first reading covers only its own timestamp.
    lower_bound = F.when(
        engine_kept_running(F.col("previous"), F.struct("ts")), prev_micros
    ).otherwise(current_micros - 1)
    first_tick = floor_div(lower_bound, to_micros(interval)) + 1
    last_tick = floor_div(current_micros, to_micros(interval))
    ticks = lagged.withColumn(
        "tick",
        F.explode(F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))),
    )
    tick_micros = F.col("tick") * to_micros(interval)
    is_interpolated = tick_micros != current_micros

    def interpolate(name: str) -> Column:
        start, end = F.col("previous")[name], F.col(name)
        return F.when(
            is_interpolated,
            start
            + (end - start)
            * ((tick_micros - prev_micros) / (current_micros - prev_micros)),
        ).otherwise(end)

    return ticks.select(
        "device_id",
        F.timestamp_micros(tick_micros).alias("ts"),
        *[interpolate(name).alias(name) for name in value_columns],
        is_interpolated.alias("interpolated"),
    )


def with_rolling_temperature_stats(
    readings: DataFrame, window_duration: timedelta = ROLLING_WINDOW
) -> DataFrame:
    """Return each reading with its device's temperature count, mean and maximum over the trailing ``window_duration``."""
    aggregates = {
        "readings": count_of("ts"),
        "sum": sum_of("engine_temp"),
        "max": max_of("engine_temp"),
    }
    return with_trailing(
        readings, ["device_id"], "ts", window_duration, aggregates
    ).select(
        "device_id",
        "ts",
        "engine_temp",
        F.col("readings").alias("window_readings"),
        (F.col("sum") / F.col("readings")).alias("rolling_avg_temp"),
        F.col("max").alias("rolling_max_temp"),
    )


def fuel_level_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refuelling events and sudden fuel losses, such as leaks or theft."""
    return find_fuel_jumps(Recording(spark, data_dir).clean_archive())


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impossible jumps between positions that individually pass location validation."""
    return find_position_jumps(Recording(spark, data_dir).clean_archive())


def stuck_temp_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature sensors stuck at a valid value, which pass range checks and mask overheating."""
    return find_stuck_temperatures(Recording(spark, data_dir).clean_archive())


def resample_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to one-minute intervals for charts and comparisons."""
    return resample(Recording(spark, data_dir).clean_archive()).withColumnRenamed(
        "ts", "minute_ts"
    )


def rolling_temp_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 10-minute temperature statistics to distinguish sustained heat from isolated spikes."""
    return with_rolling_temperature_stats(Recording(spark, data_dir).clean_archive())
