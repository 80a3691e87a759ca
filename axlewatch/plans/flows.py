"""One flow per table. Each ``start_`` function resumes from the table's checkpoint.

Without ``every``, a flow processes the available input and stops. With it, the flow runs continuously,
using ``every`` as its trigger interval.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewatch.fleet.dimensions import DIMENSIONS, VEHICLES
from axlewatch.fleet.readings import (
    BROKER_ORDER,
    READING_COLUMNS,
    READING_KEY,
    parse_messages,
    rejected,
)
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.fleet.summaries import (
    build_daily_summary,
    device_health,
    overheat_alerts,
)
from axlewatch.functions.clock import utc_date
from axlewatch.operators.dedup import first_per_key
from axlewatch.plans.first_copies import Backlog, DeduplicationFlow
from axlewatch.plans.list_loads import read_dimension_records
from axlewatch.plans.rule_log import checked
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.storage.scratch import as_stream, materialize_with_metrics
from axlewatch.storage.streams import QueryGroup, await_queries

CLEAN_COLUMNS = (*READING_COLUMNS, "ingested_at")

# Table metadata flags: batch jobs have merged rows into the clean table, and raw table partitions have expired.
MERGED = "merged"
INCOMPLETE = "incomplete"

# Maps message columns to raw table columns, in table order.
_RAW_COLUMN_MAPPING = {
    "payload": "raw_payload",
    "broker_ts": "event_hub_ts",
    "msg_partition": "partition",
    "msg_offset": "offset",
}


def with_ingested_at(rows: DataFrame) -> DataFrame:
    """Add the processing time as ``ingested_at``. In a stream, it stays the same when a micro-batch is retried."""
    return rows.withColumn("ingested_at", F.current_timestamp())


def as_messages(raw: DataFrame) -> DataFrame:
    """Rename raw table columns to the message schema, keeping ``ingested_at`` and ``broker_date``."""
    return raw.withColumnsRenamed(
        {
            raw_name: message_name
            for message_name, raw_name in _RAW_COLUMN_MAPPING.items()
        }
    )


def read_raw_messages(
    warehouse: FleetWarehouse, since: datetime | None = None
) -> DataFrame:
    """Read messages from the raw table, optionally only those with a broker timestamp at or after ``since``."""
    raw = warehouse.raw.read()
    if since:
        raw = raw.filter(
            (F.col("broker_date") >= utc_date(F.lit(since)))
            & (F.col("event_hub_ts") >= since)
        )
    return as_messages(raw).drop("broker_date")


def read_raw_stream(warehouse: FleetWarehouse) -> DataFrame:
    """Read the raw table as a message stream. Filtering on ``broker_date`` enables partition pruning."""
    return as_messages(warehouse.raw.read_stream())


def start_ingest(
    warehouse: FleetWarehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Store every message as text, so downstream tables can be rebuilt after broker retention expires."""
    decoded = messages.withColumn(
        "payload", F.make_valid_utf8(F.col("payload").cast("string"))
    )
    raw = with_ingested_at(
        decoded.select(*_RAW_COLUMN_MAPPING).withColumnsRenamed(_RAW_COLUMN_MAPPING)
    )
    return warehouse.raw.append_stream(
        raw.withColumn("broker_date", utc_date("event_hub_ts")), every
    )


def filter_new_readings(warehouse: FleetWarehouse, readings: DataFrame) -> DataFrame:
    """Return ``readings`` whose device and timestamp are not in the clean table, scanning only their dates."""
    readings, metrics = materialize_with_metrics(
        readings,
        dates=F.collect_set(warehouse.clean.date_of("ts")),
        earliest=F.min(F.unix_micros("ts")),
    )
    existing = warehouse.clean.read_dates(metrics["dates"]).filter(
        F.col("ts") >= F.timestamp_micros(F.lit(metrics["earliest"]))
    )
    return readings.join(existing, list(READING_KEY), "left_anti")


def build_cleaning_flow(
    warehouse: FleetWarehouse, messages: DataFrame, bounds: Bounds = DEFAULT_BOUNDS
) -> DeduplicationFlow:
    """Build the flow that deduplicates a stream of ``messages`` and appends valid readings to the clean table."""
    table = warehouse.clean

    def parse_candidates(messages_df: DataFrame) -> DataFrame:
        return (
            parse_messages(messages_df)
            .filter(bounds.admits())
            .select(*CLEAN_COLUMNS, *BROKER_ORDER)
        )

    def write_batch(deduplicated: DataFrame, batch_label: str) -> None:
        with checked(
            warehouse,
            table,
            deduplicated.select(*CLEAN_COLUMNS),
            bounds.expectations(),
            batch_label,
        ) as valid:
            # Stream state does not include merged readings, which may be newer than the watermark.
            table.append(
                filter_new_readings(warehouse, valid) if table.noted(MERGED) else valid,
                batch_label,
            )

    table.create(parse_candidates(messages).select(*CLEAN_COLUMNS).schema)
    table.pin("bounds", str(bounds))
    return DeduplicationFlow(table, messages, parse_candidates, write_batch)


def start_quarantine(
    warehouse: FleetWarehouse,
    messages: DataFrame,
    bounds: Bounds = DEFAULT_BOUNDS,
    every: timedelta | None = None,
    parsed: DataFrame | None = None,
) -> StreamingQuery:
    """Quarantine streamed ``messages`` that fail validation. This is stateless and requires no shuffle.

    If ``parsed`` provides a stream of their parsed readings, a triggered first run uses it instead.
    """

    def select_rejects(readings: DataFrame) -> DataFrame:
        return rejected(readings, bounds).select(*CLEAN_COLUMNS, "reject_reason")

    rejects = select_rejects(parse_messages(messages))
    warehouse.quarantine.create(rejects.schema)
    warehouse.quarantine.pin("bounds", str(bounds))
    return warehouse.quarantine.append_stream(
        rejects, every, None if parsed is None else select_rejects(parsed)
    )


def _quarantine_and_deduplicate(
    warehouse: FleetWarehouse, bounds: Bounds, stored: DataFrame
) -> Backlog:
    """Parse the ``stored`` raw messages once, both to quarantine rejects and to deduplicate readings.

    Deduplication candidates share ``reject_no`` 0. Each reject is also emitted with a unique number, so duplicate
    rejects are all retained. That number is the row's position in the scan, which is stable across task retries.
    """
    reject_id = F.when(
        bounds.reject_reason().isNotNull(), F.monotonically_increasing_id() + 1
    )
    parsed = parse_messages(stored).select(
        *CLEAN_COLUMNS, *BROKER_ORDER, reject_id.alias("reject_no")
    )
    group_ids = F.array(F.when(bounds.admits(), 0), "reject_no")
    exploded = parsed.withColumn("reject_no", F.explode(group_ids)).filter(
        F.col("reject_no").isNotNull()
    )
    is_reject = F.col("reject_no") > 0
    # Putting reject_no first in the key clusters rejects in each file, so the quarantine scan skips the other pages.
    deduplicated, metrics = materialize_with_metrics(
        first_per_key(exploded, ("reject_no", *READING_KEY), BROKER_ORDER),
        newest=F.max(F.when(~is_reject, F.unix_millis("ts"))),
    )
    await_queries(
        start_quarantine(
            warehouse,
            read_raw_stream(warehouse),
            bounds,
            parsed=as_stream(deduplicated).filter(is_reject),
        )
    )
    return Backlog(deduplicated.filter(~is_reject).drop("reject_no"), metrics["newest"])


def catch_up_silver(warehouse: FleetWarehouse, bounds: Bounds = DEFAULT_BOUNDS) -> None:
    """Bring the clean and quarantine tables up to date with the raw table. Ingestion must not run concurrently."""
    messages = read_raw_stream(warehouse)
    flow = build_cleaning_flow(warehouse, messages, bounds)
    with QueryGroup() as quarantine_queries:
        if not flow.has_backlog():
            quarantine_queries.add(start_quarantine(warehouse, messages, bounds))
        flow.catch_up(
            lambda: read_raw_messages(warehouse),
            partial(_quarantine_and_deduplicate, warehouse, bounds),
        )
        quarantine_queries.wait()


def start_health(
    warehouse: FleetWarehouse, every: timedelta | None = None
) -> StreamingQuery:
    """Append each device's health windows as they close."""
    return warehouse.health.append_stream(
        device_health(warehouse.clean.read_stream()), every
    )


def start_alerts(
    warehouse: FleetWarehouse,
    every: timedelta | None = None,
    latest_lines: bool = False,
    **extra: Column
) -> StreamingQuery:
    """Append alerts for new clean readings, with any ``extra`` columns. Existing alerts are never updated.

    Dimensions are reloaded for each micro-batch. A stream-static join would keep the file listing
    from query start and miss vehicles added while the query runs.
    """

    def build_alerts(readings: DataFrame) -> DataFrame:
        dimension_dfs = [
            read_dimension_records(warehouse, dimension, latest_lines)
            for dimension in DIMENSIONS
        ]
        return overheat_alerts(readings, *dimension_dfs).withColumns(extra)

    return warehouse.alerts.append_batches(
        warehouse.clean.read_stream(), build_alerts, every
    )


def recompute_summary(warehouse: FleetWarehouse, latest_lines: bool = False) -> None:
    """Overwrite the entire daily summary, since a new vehicle record also affects past dates."""
    warehouse.summary.replace(
        build_daily_summary(
            warehouse.clean.read(),
            read_dimension_records(warehouse, VEHICLES, latest_lines),
        )
    )


def start_summary(
    warehouse: FleetWarehouse, every: timedelta, latest_lines: bool = False
) -> StreamingQuery:
    """Recompute the daily summary whenever the clean table or the vehicle dimension receives new rows."""
    readings, vehicles = (
        table.read_stream().select("device_id")
        for table in (warehouse.clean, warehouse.vehicles)
    )
    return warehouse.summary.follow(
        readings.union(vehicles),
        lambda *_: recompute_summary(warehouse, latest_lines),
        every,
    )
