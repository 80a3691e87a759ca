"""Vehicle and driver dimension issues that cause dropped readings, duplicate alerts or missing driver names."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES, Dimension
from axlewatch.operators.joins import enrich
from axlewatch.operators.sequences import Series, with_running_totals
from axlewatch.operators.totals import sum_of
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize


def find_unregistered_devices(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Find reporting devices with no vehicle record, suggesting a known id that differs only in case or padding."""
    normalized_id = F.translate(F.trim("device_id"), ascii_lowercase, ascii_uppercase)
    device_stats = readings.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    registered_ids = vehicles.select("device_id").distinct()
    unregistered = device_stats.join(
        registered_ids, "device_id", "left_anti"
    ).withColumn("spelling", normalized_id)
    id_lookup = vehicles.groupBy(normalized_id.alias("spelling")).agg(
        F.min("device_id").alias("likely_device_id")
    )
    return unregistered.join(id_lookup, "spelling", "left").select(
        *device_stats.columns, "likely_device_id"
    )


def audit_dimensions(vehicles: DataFrame, drivers: DataFrame) -> DataFrame:
    """Find duplicate ids, orphaned driver references and drivers assigned to multiple devices."""

    def summarize_by_id(
        dimension: Dimension, records: DataFrame, id_column: str
    ) -> DataFrame:
        variants = (
            records.filter(F.col(id_column).isNotNull())
            .groupBy(dimension.columns)
            .count()
        )
        return variants.groupBy(F.col(id_column).alias("id")).agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variants"),
            (F.min(dimension.key) < F.max(dimension.key)).alias("spans_keys"),
        )

    is_duplicate = F.col("row_count") > 1
    known_drivers = summarize_by_id(DRIVERS, drivers, "driver_id")
    assigned_drivers = summarize_by_id(VEHICLES, vehicles, "driver_id")
    findings = {
        "repeated_device": summarize_by_id(VEHICLES, vehicles, "device_id").filter(
            is_duplicate
        ),
        "repeated_driver": known_drivers.filter(is_duplicate),
        "missing_driver": assigned_drivers.join(known_drivers, "id", "left_anti"),
        "shared_driver": assigned_drivers.filter("spans_keys"),
    }
    labeled = [
        df.select(F.lit(name).alias("finding"), "id", "row_count", "variants")
        for name, df in findings.items()
    ]
    return reduce(DataFrame.unionByName, labeled)


def count_duplicate_alerts(
    readings: DataFrame, vehicles: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Find devices with more ``alerts`` than ``hot_readings`` due to join fan-out from duplicate dimension keys.

    The alerts are never materialized. Records are counted per device and threshold, and a running total over
    each device's thresholds and temperatures then gives the number of alerts for a reading at that temperature.
    """
    driver_counts = (
        DRIVERS.as_loaded(drivers).groupBy("driver_id").agg(F.count("*").alias("names"))
    )
    vehicle_records = VEHICLES.as_loaded(vehicles).dropna(
        subset=["device_id", "max_safe_temp"]
    )
    assignments = vehicle_records.groupBy(
        "device_id", "max_safe_temp", "driver_id"
    ).agg(F.count("*").alias("lines"))
    thresholds = (
        enrich(assignments, driver_counts, ["driver_id"], "device_id", "left")
        .groupBy(
            "device_id", F.col("max_safe_temp").cast("double").alias("engine_temp")
        )
        .agg(F.sum(F.col("lines") * F.coalesce("names", F.lit(1))).alias("copies"))
    )
    temp_counts = readings.groupBy("device_id", "engine_temp").agg(
        F.count("*").alias("readings")
    )
    combined = materialize(
        temp_counts.unionByName(thresholds, allowMissingColumns=True)
    )
    # On ties, sort thresholds after readings, because a reading equal to a threshold does not exceed it.
    temp_series = Series(
        ["device_id"],
        F.struct("engine_temp", F.isnull("readings")),
        F.floor("engine_temp"),
    )
    overheated = with_running_totals(
        combined, temp_series, {"per_reading": sum_of("copies")}
    ).filter(F.col("per_reading") > 0)
    device_counts = overheated.groupBy("device_id").agg(
        F.sum("readings").alias("hot_readings"),
        F.sum(F.col("readings") * F.col("per_reading")).alias("alerts"),
    )
    return device_counts.withColumn(
        "surplus", F.col("alerts") - F.col("hot_readings")
    ).filter(F.col("surplus") > 0)


def unknown_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices whose readings are missing from alerts and summaries because no vehicle matches them."""
    recording = Recording(spark, data_dir)
    return find_unregistered_devices(recording.clean_archive(), recording.vehicles())


def dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and orphaned keys in the vehicle and driver dimensions."""
    recording = Recording(spark, data_dir)
    return audit_dimensions(recording.vehicles(), recording.drivers())


def alert_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's excess alerts caused by duplicate vehicle or driver records."""
    recording = Recording(spark, data_dir)
    return count_duplicate_alerts(
        recording.clean_messages(), recording.vehicles(), recording.drivers()
    )
