"""Quality reports on message validation results and payload schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES
from axlewatch.fleet.readings import (
    BROKER_ORDER,
    MEASUREMENTS,
    READING_COLUMNS,
    READING_KEY,
)
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds, has_measurements
from axlewatch.functions.clock import utc_date
from axlewatch.functions.geo import is_located
from axlewatch.functions.json_text import (
    field_name,
    field_type,
    json_schema_signature,
    deduplicate_entries,
    parse_untyped,
    extract_single_object,
)
from axlewatch.functions.logic import first_failed_check, is_true
from axlewatch.functions.means import is_finite
from axlewatch.operators.dedup import first_per_key, mark_first
from axlewatch.operators.expectations import count_expectation_results
from axlewatch.quality.broker import offset_block
from axlewatch.sources.recording import Recording


def count_rule_results(
    parsed: DataFrame,
    vehicles: DataFrame,
    drivers: DataFrame,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> DataFrame:
    """Count passed and failed rows per table and rule. Readings are deduplicated first, as in the stream."""
    readings = first_per_key(
        parsed.select(*READING_COLUMNS, *BROKER_ORDER),
        ("ts", "device_id"),
        BROKER_ORDER,
    )
    counts_by_table = {
        "silver.telemetry": count_expectation_results(readings, bounds.expectations()),
        "silver.vehicles": count_expectation_results(
            VEHICLES.as_loaded(vehicles), VEHICLES.expectations()
        ),
        "silver.drivers": count_expectation_results(
            DRIVERS.as_loaded(drivers), DRIVERS.expectations()
        ),
    }
    labeled = [
        counts.select(F.lit(table).alias("table_name"), "*")
        for table, counts in counts_by_table.items()
    ]
    return reduce(DataFrame.unionByName, labeled)


def classify_messages(parsed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Assign each message an ``outcome``: its first failed check if any, otherwise duplicate or clean."""
    failure_reason = first_failed_check(
        {
            "malformed": F.col("well_formed"),
            **bounds.checks(),
            "missing_measurement": has_measurements(),
        }
    )
    validated = parsed.select(*BROKER_ORDER, *READING_KEY, failure_reason.alias("flaw"))
    ranked = mark_first(
        validated,
        ("ts", "device_id"),
        BROKER_ORDER,
        F.xxhash64("msg_partition", offset_block()),
    )
    outcome = F.coalesce(
        "flaw", F.when(F.col("is_first"), "clean").otherwise("duplicate")
    )
    return ranked.select(
        "msg_partition", "msg_offset", *READING_KEY, outcome.alias("outcome")
    )


def count_rejects(parsed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Count rejected messages and distinct devices per broker date and reason, with the share of daily traffic."""
    validated = parsed.withColumns(
        {"date": utc_date("broker_ts"), "reject_reason": bounds.reject_reason()}
    )
    is_rejected = F.col("reject_reason").isNotNull()
    counts = validated.groupBy("date", "reject_reason").agg(
        F.count("*").alias("rejected"),
        F.count_distinct(F.when(is_rejected, F.col("device_id"))).alias("devices"),
    )
    daily_total = F.sum("rejected").over(Window.partitionBy("date"))
    return counts.withColumn("share", F.col("rejected") / daily_total).filter(
        is_rejected
    )


def count_check_results(
    parsed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Count ``messages`` per combination of check results, with one column per reject reason plus ``is_valid``.

    A reason's column is true if its check failed, and null if a missing measurement prevents evaluating it.
    """
    failure_flags = [
        (~condition).alias(reason) for reason, condition in bounds.checks().items()
    ]
    return parsed.groupBy(*failure_flags, bounds.is_valid().alias("is_valid")).agg(
        F.count("*").alias("messages")
    )


def find_invalid_locations(readings: DataFrame) -> DataFrame:
    """Find ``readings`` that fail the location rule, with their ``problem``: missing, not_finite or off_the_globe."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    reason = first_failed_check(
        {
            "missing": latitude.isNotNull() & longitude.isNotNull(),
            "not_finite": is_finite(latitude) & is_finite(longitude),
            "off_the_globe": is_located(),
        }
    )
    return readings.filter(~is_true(is_located())).select(
        *READING_KEY, latitude, longitude, reason.alias("problem")
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type, flagging whether the reading schema expects each.

    Nearly all payloads share a few schema signatures, so only one payload per signature is parsed.
    """
    payloads = messages.select(
        "broker_ts", F.col("payload").cast("string").alias("text")
    )
    with_signature = payloads.withColumn("shape", json_schema_signature(F.col("text")))
    schemas = with_signature.groupBy(
        F.hash("shape"), "shape", F.when(F.col("shape").isNull(), F.col("text"))
    ).agg(
        F.count("*").alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
        parse_untyped(F.any_value("text")).alias("enclosed"),
    )
    objects = schemas.withColumn(
        "object", F.explode(F.array(extract_single_object(F.col("enclosed"))))
    )
    entries = objects.select("*", F.inline(deduplicate_entries(F.col("object"))))
    fields = entries.withColumns(
        {
            "field_name": field_name(F.col("key")),
            "json_type": field_type(F.col("value")),
        }
    )
    name = F.col("field_name")
    json_type = F.col("json_type")
    is_string_field = name.isin(*READING_KEY) & json_type.isin("string", "null")
    is_number_field = name.isin(*MEASUREMENTS) & json_type.isin("number", "null")
    return fields.groupBy(name, json_type).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        (is_string_field | is_number_field).alias("expected"),
    )


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass/fail row counts for each of the four named quality rules."""
    recording = Recording(spark, data_dir)
    return count_rule_results(
        recording.parsed_messages(), recording.vehicles(), recording.drivers()
    )


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of every message, including those that reach neither the clean table nor quarantine."""
    return classify_messages(Recording(spark, data_dir).parsed_messages())


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of quarantined messages by reject reason."""
    return count_rejects(Recording(spark, data_dir).parsed_messages())


def validity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which checks fail together or evaluate to null, since quarantine records only one reason."""
    return count_check_results(Recording(spark, data_dir).parsed_messages())


def location_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that are kept in the clean table despite an invalid location."""
    return find_invalid_locations(Recording(spark, data_dir).clean_messages())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: new fields, renamed fields and type mismatches that are otherwise silently ignored."""
    return profile_fields(Recording(spark, data_dir).messages())
