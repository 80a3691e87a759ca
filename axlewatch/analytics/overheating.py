"""Historical overheating analytics: point-in-time alerts, episodes, vehicle rankings and model comparisons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import (
    UPLOAD_ORDER,
    current_vehicles,
    is_overheating,
    with_vehicle_attributes,
)
from axlewatch.fleet.readings import device_timeline, engine_kept_running
from axlewatch.operators.joins import as_of_join, enrich
from axlewatch.operators.runs import find_runs
from axlewatch.operators.sequences import Series, with_running_totals
from axlewatch.operators.totals import count_of, min_of, sum_of
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize

TOP_VEHICLES_PER_DEPOT = 5
TAIL_PERCENTILE = 95


def find_point_in_time_alerts(
    readings: DataFrame, vehicles: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Find alerts using the temperature limit, depot, driver and driver name uploaded as of each reading's timestamp."""
    limits = vehicles.select(
        "device_id", *UPLOAD_ORDER, "max_safe_temp", "depot", "driver_id"
    )
    driver_names = drivers.select(
        "driver_id", *UPLOAD_ORDER, F.col("name").alias("driver_name")
    )
    # Pre-filter before the as-of join: most readings are within even their device's lowest historical limit.
    min_limits = limits.groupBy("device_id").agg(
        F.min("max_safe_temp").alias("max_safe_temp")
    )
    candidates = enrich(readings, min_limits, ["device_id"], "ts").filter(
        is_overheating()
    )
    enriched = as_of_join(
        candidates.select("device_id", "ts", "engine_temp"),
        limits,
        "device_id",
        "ts",
        UPLOAD_ORDER,
    )
    return as_of_join(
        enriched.filter(is_overheating()), driver_names, "driver_id", "ts", UPLOAD_ORDER
    )


def find_alert_episodes(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Group consecutive alerts into episodes. A reading within the limit or an engine shutdown ends an episode."""
    enriched = with_vehicle_attributes(readings, vehicles, "max_safe_temp").filter(
        F.col("max_safe_temp").isNotNull()
    )
    peak_sort_key = F.struct((-F.col("engine_temp")).alias("coolness"), "ts")
    episodes = find_runs(
        enriched,
        device_timeline(),
        ["ts", "max_safe_temp"],
        engine_kept_running,
        totals={"alerts": count_of("ts"), "peak": min_of(peak_sort_key)},
        member=is_overheating(),
    )
    return episodes.select(
        "device_id",
        F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"),
        "alerts",
        (-F.col("peak.coolness")).alias("peak_temp"),
        F.col("peak.ts").alias("peak_ts"),
        F.col("first_max_safe_temp").alias("max_safe_temp"),
    )


def rank_vehicles(
    readings: DataFrame, vehicles: DataFrame, top_n: int = TOP_VEHICLES_PER_DEPOT
) -> DataFrame:
    """Return the ``top_n`` devices per depot, ranked by alert count and then peak temperature."""
    enriched = with_vehicle_attributes(readings, vehicles, "depot", "max_safe_temp")
    device_stats = enriched.groupBy("depot", "device_id").agg(
        F.count_if(is_overheating()).alias("alerts"),
        F.count("*").alias("readings"),
        F.max("engine_temp").alias("peak_temp"),
    )
    rank_window = Window.partitionBy("depot").orderBy(
        F.desc("alerts"), F.desc("peak_temp"), "device_id"
    )
    ranked = device_stats.filter(F.col("alerts") > 0).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= top_n).select(
        "depot", "place", *device_stats.columns[1:]
    )


def compare_models(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute vehicle, reading and alert counts and the exact 95th percentile temperature per make and model.

    The percentile comes from a cumulative histogram of distinct temperatures, so no task sorts a model's readings.
    """
    model_columns = ["make", "model"]
    fleet = current_vehicles(vehicles, *model_columns, "max_safe_temp")
    temperature_counts = readings.groupBy("device_id", "engine_temp").agg(
        F.count("*").alias("readings")
    )
    enriched = materialize(
        enrich(temperature_counts, fleet, ["device_id"], "engine_temp")
    )
    totals = (
        enriched.unionByName(
            fleet.withColumn("readings", F.lit(0)), allowMissingColumns=True
        )
        .groupBy(F.struct(*model_columns).alias("key"))
        .agg(
            F.count_if(F.col("readings") == 0).alias("vehicle_count"),
            F.count_distinct(F.when(is_overheating(), F.col("device_id"))).alias(
                "overheated_vehicles"
            ),
            F.sum("readings").alias("readings"),
            F.sum(F.when(is_overheating(), F.col("readings")).otherwise(0)).alias(
                "alerts"
            ),
        )
    )
    histogram = enriched.groupBy(
        F.struct(*model_columns).alias("key"), "engine_temp"
    ).agg(F.sum("readings").alias("at_temp"))
    temperature_series = Series(
        ["key"], F.col("engine_temp"), F.floor(F.col("engine_temp") * 10)
    )
    cumulative = with_running_totals(
        histogram, temperature_series, {"at_or_below": sum_of("at_temp")}
    )
    reaches_percentile = 100 * F.col("at_or_below") >= TAIL_PERCENTILE * F.col(
        "readings"
    )
    by_model = totals.join(cumulative, "key", "left").groupBy(totals.columns)
    return by_model.agg(
        F.try_divide("alerts", "readings").alias("alert_rate"),
        F.min(F.when(reaches_percentile, F.col("engine_temp"))).alias(
            "p95_engine_temp"
        ),
    ).select("key.*", *totals.columns[1:], "alert_rate", "p95_engine_temp")


def alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point-in-time alerts, unaffected by later changes to the vehicle and driver dimensions."""
    recording = Recording(spark, data_dir)
    return find_point_in_time_alerts(
        recording.clean_archive(), recording.vehicles(), recording.drivers()
    )


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per-reading alerts into episodes with their time range and peak temperature."""
    recording = Recording(spark, data_dir)
    return find_alert_episodes(recording.clean_archive(), recording.vehicles())


def top_overheating_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five vehicles with the most overheating alerts per depot, to prioritize maintenance."""
    recording = Recording(spark, data_dir)
    return rank_vehicles(recording.clean_archive(), recording.vehicles())


def model_overheat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overheating frequency and severity per make and model."""
    recording = Recording(spark, data_dir)
    return compare_models(recording.clean_archive(), recording.vehicles())
