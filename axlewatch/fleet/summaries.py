"""Batch and streaming transformations that build the three gold tables from clean readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import is_overheating
from axlewatch.functions.clock import utc_date
from axlewatch.functions.means import (
    finalize_mean,
    merge_means,
    partial_mean,
    rounded_mean,
)
from axlewatch.operators.joins import enrich
from axlewatch.operators.watermarked import aggregate_closed_windows, fixed_windows

HEALTH_WINDOW = timedelta(minutes=10)
# Watermark delay for windowed aggregations over the clean table.
WINDOW_DELAY = timedelta(minutes=15)

_DAILY_MEANS = ("speed", "engine_temp", "fuel_pct")


def device_health(readings: DataFrame) -> DataFrame:
    """Compute mean and max temperature and speed, to one decimal place, per device and 10-minute window."""
    agg_exprs = []
    for name in ("engine_temp", "speed"):
        agg_exprs += [
            rounded_mean(name).alias(f"avg_{name}"),
            F.round(F.max(name), 1).alias(f"max_{name}"),
        ]
    agg_exprs.append(F.count("*").alias("reading_count"))
    return aggregate_closed_windows(
        readings,
        ["device_id"],
        "ts",
        fixed_windows(HEALTH_WINDOW),
        agg_exprs,
        WINDOW_DELAY,
    )


def overheat_alerts(
    readings: DataFrame, vehicles: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return an alert for each overheating reading, enriched with vehicle attributes and the driver's name.

    The dimensions are not deduplicated, so duplicate vehicle or driver rows produce duplicate alerts.
    """
    alert_cols = ("ts", "device_id", "engine_temp", "max_safe_temp")
    telemetry_cols = ("speed", "latitude", "longitude")
    vehicle_cols = ("make", "model", "depot", "driver_id")
    vehicle_limits = vehicles.select("device_id", "max_safe_temp", *vehicle_cols)
    driver_names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    alerts = enrich(readings, vehicle_limits, ["device_id"], "ts").filter(
        is_overheating()
    )
    return enrich(alerts, driver_names, ["driver_id"], "ts", "left").select(
        *alert_cols, *telemetry_cols, *vehicle_cols, "driver_name"
    )


def build_daily_summary(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the reading count and mean speed, temperature and fuel level per UTC date and depot.

    A reading is counted once per matching row in ``vehicles``. Readings are pre-aggregated by device and
    day to keep the join small and avoid skew from high-volume devices.
    """
    daily_device_stats = readings.groupBy(
        utc_date("ts").alias("date"), "device_id"
    ).agg(
        F.count("*").alias("readings"),
        *[partial_mean(name).alias(name) for name in _DAILY_MEANS],
    )
    mean_exprs = [
        finalize_mean(merge_means(name)).alias(f"avg_{name}") for name in _DAILY_MEANS
    ]
    stats_with_depot = daily_device_stats.join(
        vehicles.select("device_id", "depot"), "device_id"
    )
    return stats_with_depot.groupBy("date", "depot").agg(
        F.sum("readings").alias("readings"), *mean_exprs
    )
