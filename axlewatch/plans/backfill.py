"""Batch jobs that backfill the clean table with readings the stream did not deliver."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.readings import (
    BROKER_ORDER,
    READING_COLUMNS,
    READING_KEY,
    clean,
    parse_messages,
)
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.functions.clock import MINUTE, elapsed
from axlewatch.operators.dedup import first_per_key
from axlewatch.plans.daily_runs import clean_daily
from axlewatch.plans.flows import (
    CLEAN_COLUMNS,
    MERGED,
    catch_up_silver,
    filter_new_readings,
    read_raw_messages,
    with_ingested_at,
)
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize


def _append_to_clean(
    warehouse: FleetWarehouse, new_readings: DataFrame, origin: str
) -> int:
    warehouse.clean.pin(MERGED, "yes")
    return warehouse.clean.append(
        new_readings.select(*CLEAN_COLUMNS), f"{origin}-{uuid4().hex}"
    )


def merge_archive(warehouse: FleetWarehouse, readings: DataFrame) -> int:
    """Insert the clean archived ``readings`` that are missing, and return the inserted row count.

    The write is atomic, so the merge is safe to retry after any failure. If the message for a merged
    reading arrives later, the cleaning stream does not write a duplicate.
    """
    return _append_to_clean(
        warehouse,
        filter_new_readings(warehouse, readings.select(*CLEAN_COLUMNS)),
        "archive",
    )


def repair_timestamps(parsed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Return otherwise valid readings with unparseable timestamps, using the broker timestamp instead.

    A resent message has the same payload but a later broker timestamp, so deduplicate by payload first.
    """
    repaired = (
        parsed.filter(F.col("ts").isNull())
        .withColumn("ts", F.col("broker_ts"))
        .filter(bounds.is_valid())
    )
    deduplicated = first_per_key(repaired, ["payload"], BROKER_ORDER).drop("payload")
    return first_per_key(deduplicated, READING_KEY, BROKER_ORDER)


def _insert_missing(
    warehouse: FleetWarehouse, readings: DataFrame, origin: str
) -> DataFrame:
    inserted = materialize(filter_new_readings(warehouse, readings))
    _append_to_clean(warehouse, inserted, origin)
    return inserted


def replay_invalid_timestamps(
    warehouse: FleetWarehouse, parsed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Insert the missing readings that ``repair_timestamps`` recovers, and return them.

    ``parsed`` comes from the raw table, as the quarantine table has neither payloads nor broker timestamps.
    """
    return _insert_missing(warehouse, repair_timestamps(parsed, bounds), "repair")


def recover_late_readings(
    warehouse: FleetWarehouse, parsed: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Insert the clean readings that the cleaning stream dropped as late, and return them.

    The stream must already have processed all ``parsed`` messages, or it would insert duplicates.
    Alerts and the daily summary pick up the readings at the next refresh; closed health windows are not updated.
    """
    candidates = parsed.filter(bounds.admits()).select(*CLEAN_COLUMNS, *BROKER_ORDER)
    return _insert_missing(warehouse, clean(candidates, BROKER_ORDER, bounds), "late")


def recover_from_raw(
    warehouse: FleetWarehouse,
    bounds: Bounds = DEFAULT_BOUNDS,
    since: datetime | None = None,
) -> dict[str, int]:
    """Recover late and invalid-timestamp readings from the raw table, and return the inserted count for each.

    Must not run concurrently with a refresh. If ``since`` is set, messages with an earlier broker timestamp
    are ignored, even when deduplicating later ones.
    """
    catch_up_silver(warehouse, bounds)
    parsed = parse_messages(read_raw_messages(warehouse, since))
    return {
        "late": recover_late_readings(warehouse, parsed, bounds).count(),
        "bad_timestamp": replay_invalid_timestamps(warehouse, parsed, bounds).count(),
    }


def _build_clean_warehouse(recording: Recording) -> FleetWarehouse:
    warehouse = FleetWarehouse.fresh(recording.spark)
    warehouse.clean.append(
        with_ingested_at(recording.clean_messages()).select(*CLEAN_COLUMNS),
        "stream-recorded",
    )
    return warehouse


def archive_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after merging in the archive, with each reading's ``origin``: stream or archive."""
    recording = Recording(spark, data_dir)
    warehouse = _build_clean_warehouse(recording)
    merge_archive(warehouse, recording.clean_archive())
    origin = F.substring_index("batch_label", "-", 1)
    return warehouse.clean.read_labelled().select(
        *READING_COLUMNS, origin.alias("origin")
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings rejected only for an invalid timestamp into the clean table, and return those inserted."""
    recording = Recording(spark, data_dir)
    inserted = replay_invalid_timestamps(
        _build_clean_warehouse(recording), with_ingested_at(recording.parsed_messages())
    )
    return inserted.select(*READING_COLUMNS, "msg_partition", "msg_offset")


def late_readings_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from the message log the readings that daily runs drop as late, and return them with their delay."""
    recording = Recording(spark, data_dir)
    warehouse = FleetWarehouse.fresh(spark)
    clean_daily(warehouse, recording.messages())
    inserted = recover_late_readings(
        warehouse, with_ingested_at(recording.parsed_messages())
    )
    return inserted.select(
        *READING_COLUMNS, elapsed("ts", "broker_ts", MINUTE).alias("delay_minutes")
    )
