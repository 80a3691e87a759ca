"""Quality reports on unvalidated archived readings: faulty devices, conflicting duplicates and sensor drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.readings import MEASUREMENTS, READING_KEY, RESEND_DELAY, has_key
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.functions.clock import is_within_interval, utc_date
from axlewatch.functions.geo import is_located
from axlewatch.functions.logic import is_true
from axlewatch.functions.means import is_finite
from axlewatch.operators.joins import enrich
from axlewatch.operators.partitions import repartition_by_input_size
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize

# Count each reading's resends across this many salt buckets so that a hot key cannot overload one task.
_DEDUP_SALTS = 1024


def score_devices(archive: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Count each device's received readings and how many were invalid, resent, delayed or lacked a location."""
    quality_flags = {
        "invalid": ~is_true(bounds.is_valid()),
        "delayed": is_true(~is_within_interval("ts", "ingested_at", RESEND_DELAY)),
        "unlocated": ~is_true(is_located()),
    }
    flagged = archive.filter(F.col("device_id").isNotNull()).withColumns(quality_flags)
    salt = F.pmod(F.xxhash64("reading_id"), F.lit(_DEDUP_SALTS)).alias("heat")
    readings = repartition_by_input_size(
        flagged.select("reading_id", *READING_KEY, salt, *quality_flags),
        *READING_KEY,
        "heat"
    ).distinct()
    salted_counts = readings.groupBy(*READING_KEY, "heat").agg(
        F.count("*").alias("copies"),
        *[F.count_if(name).alias(name) for name in quality_flags]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("copies", *quality_flags)]
    key_counts = (
        repartition_by_input_size(salted_counts, *READING_KEY)
        .groupBy(*READING_KEY)
        .agg(*sum_exprs)
    )
    return key_counts.groupBy("device_id").agg(
        F.sum("copies").alias("received"),
        F.sum("invalid").alias("invalid"),
        F.sum(F.when(F.col("ts").isNotNull(), F.col("copies") - 1).otherwise(0)).alias(
            "resent"
        ),
        F.sum("delayed").alias("delayed"),
        F.sum("unlocated").alias("unlocated"),
        (F.sum("invalid") / F.sum("copies")).alias("invalid_share"),
    )


def find_conflicts(archive: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Find readings with conflicting duplicates, flagging those where keeping the first drops all valid copies."""
    keyed = archive.filter(has_key())
    resend_flags = keyed.groupBy(*READING_KEY).agg(
        (F.min("reading_id") < F.max("reading_id")).alias("was_resent")
    )
    duplicates = enrich(
        keyed, materialize(resend_flags.filter("was_resent")), READING_KEY, "reading_id"
    )
    variants = duplicates.groupBy(*READING_KEY, *MEASUREMENTS).agg(
        F.count_distinct("reading_id").alias("copies"),
        F.min("reading_id").alias("reading_id"),
    )
    is_valid = is_true(bounds.is_valid())
    duplicate_stats = variants.groupBy(*READING_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min("reading_id").alias("first_reading_id"),
        (~F.min_by(is_valid, "reading_id") & F.bool_or(is_valid)).alias(
            "valid_copy_lost"
        ),
    )
    return duplicate_stats.filter(F.col("variants") > 1)


def profile_measurements(archive: DataFrame) -> DataFrame:
    """Compute null counts, non-finite counts and finite-value statistics per ingestion date and measurement."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.lit(name).alias("measurement"),
            F.count("*").alias("readings"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(~is_finite(value)).alias("non_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_pop(finite_value).alias("stddev_value"),
        )

    readings = archive.select(
        "reading_id", utc_date("ingested_at").alias("date"), *MEASUREMENTS
    )
    by_date = readings.dropDuplicates(["reading_id"]).groupBy("date")
    return by_date.agg(
        F.array(*map(profile_column, MEASUREMENTS)).alias("profiles")
    ).select("date", F.inline("profiles"))


def device_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate, late and unlocated readings per device to identify units that need replacing."""
    return score_devices(Recording(spark, data_dir).archive())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that were resent with different values."""
    return find_conflicts(Recording(spark, data_dir).archive())


def measurement_profile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement by day, for setting bounds and detecting sensor drift."""
    return profile_measurements(Recording(spark, data_dir).archive())
