"""Serialization, parsing, deduplication and validation of telemetry readings.

A *message* has a ``payload`` and a position in the broker's log: ``broker_ts``, ``msg_partition`` and
``msg_offset``. A *reading* is keyed by ``device_id`` and ``ts`` and has five measurements.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.functions.clock import (
    is_within_interval,
    format_timestamp,
    parse_timestamp,
)
from axlewatch.functions.json_text import (
    parse_with_sentinel,
    extract_single_object,
    nullify_nonstandard_infinities,
)
from axlewatch.operators.dedup import first_per_key
from axlewatch.operators.sequences import Series

READING_KEY = ("device_id", "ts")
MEASUREMENTS = ("speed", "engine_temp", "fuel_pct", "latitude", "longitude")
READING_COLUMNS = (*READING_KEY, *MEASUREMENTS)
BROKER_ORDER = ("broker_ts", "msg_partition", "msg_offset")
ARCHIVE_ORDER = ("reading_id",)

# Watermark delay for the clean table: how long it accepts late readings and retains deduplication state.
RESEND_DELAY = timedelta(minutes=10)
# A device with no readings for longer than this is assumed to have been switched off.
ENGINE_OFF_GAP = timedelta(minutes=10)

_PAYLOAD_SCHEMA = f"struct<device_id string, ts string, {', '.join(f'{name} double' for name in MEASUREMENTS)}>"


def with_serialized_timestamp(readings: DataFrame) -> DataFrame:
    """Serialize ``ts`` in the format that devices send, unless it is already a string."""
    is_string = dict(readings.dtypes)["ts"] == "string"
    return (
        readings
        if is_string
        else readings.withColumn("ts", format_timestamp(F.col("ts")))
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Replace the reading columns with a JSON ``payload`` that preserves nulls and microseconds."""
    payload = F.to_json(F.struct(*READING_COLUMNS), {"ignoreNullFields": "false"})
    return (
        with_serialized_timestamp(readings)
        .withColumn("payload", payload)
        .drop(*READING_COLUMNS)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the reading columns from each payload and a ``well_formed`` flag, leaving ``ts`` as a string.

    All reading columns are null unless the payload is a single JSON object. A measurement with the wrong
    type becomes null without affecting the other fields.
    """
    payload_json = nullify_nonstandard_infinities(
        F.col("payload").cast("string"), MEASUREMENTS
    )
    parsed_df = messages.withColumn(
        "_enclosed", parse_with_sentinel(payload_json, _PAYLOAD_SCHEMA, "device_id")
    )
    fields = extract_single_object(F.col("_enclosed"), "device_id")
    # explode blocks predicate pushdown, which could otherwise make Spark parse a payload once per field.
    exploded_df = parsed_df.select(
        *messages.columns, F.explode(F.array(fields)).alias("_fields")
    )
    return exploded_df.select(
        *messages.columns,
        "_fields.*",
        F.col("_fields").isNotNull().alias("well_formed"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and parse ``ts`` as a timestamp (null if unparseable). Supports batch and streaming."""
    return decode_messages(messages).withColumn("ts", parse_timestamp(F.col("ts")))


def has_key() -> Column:
    """Return whether both key columns, ``device_id`` and ``ts``, are non-null."""
    return F.col("device_id").isNotNull() & F.col("ts").isNotNull()


def clean(
    readings: DataFrame, order_by: Sequence[str], bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Deduplicate readings, keeping the first row per key by ``order_by``, then drop invalid rows.

    As in the cleaning stream, an invalid first row suppresses later valid duplicates.
    """
    return first_per_key(
        readings.filter(has_key()), ("ts", "device_id"), order_by
    ).filter(bounds.is_valid())


def rejected(readings: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Return all readings that fail a check, including duplicates, with their ``reject_reason``."""
    return readings.withColumn("reject_reason", bounds.reject_reason()).filter(
        F.col("reject_reason").isNotNull()
    )


def device_timeline() -> Series:
    """Return a ``Series`` partitioned by device and ordered by event time."""
    return Series.in_time(["device_id"], "ts")


def engine_kept_running(reading: Column, next_reading: Column) -> Column:
    """Return whether two consecutive readings, given as structs with ``ts``, belong to the same trip."""
    return is_within_interval(reading["ts"], next_reading["ts"], ENGINE_OFF_GAP)
