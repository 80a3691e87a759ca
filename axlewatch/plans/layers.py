"""Jobs that build a single table and only its upstream dependencies from a recording."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES, Dimension
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.plans import flows
from axlewatch.plans.list_loads import append_dimension
from axlewatch.plans.refresh import rebuild
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.messages import Topic
from axlewatch.sources.recording import Recording
from axlewatch.storage.streams import await_queries

TIGHTER_BOUNDS = Bounds(speed=(0, 160), engine_temp=(60, 130))


def build_raw_warehouse(recording: Recording) -> FleetWarehouse:
    """Create a warehouse and ingest the recorded messages into its raw table."""
    warehouse = FleetWarehouse.fresh(recording.spark)
    await_queries(flows.start_ingest(warehouse, recording.message_stream()))
    return warehouse


def build_clean_warehouse(
    recording: Recording, *dimensions: Dimension
) -> FleetWarehouse:
    """Create a warehouse, stream the recorded messages into its clean table, and load ``dimensions``.

    A recording is already a durable copy of the log, so it is used in place of the raw table.
    """
    warehouse = FleetWarehouse.fresh(recording.spark)
    cleaning_flow = flows.build_cleaning_flow(
        warehouse, flows.with_ingested_at(recording.message_stream())
    )
    cleaning_flow.catch_up(lambda: flows.with_ingested_at(recording.messages()))
    for dimension in dimensions:
        append_dimension(
            warehouse, dimension, recording.table(dimension.name), "recorded"
        )
    return warehouse


def bronze_telemetry_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table: one row per message, unparsed and unfiltered."""
    return (
        build_raw_warehouse(Recording(spark, data_dir)).raw.read().drop("broker_date")
    )


def broker_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a topic from its earliest offset and report message counts, offset ranges and gaps per partition.

    This is the acceptance test for a new broker connection. The topic is configured through the environment
    (see ``Topic.from_environment``); if none is set, the recorded log is ingested instead.
    """
    recording = Recording(spark, data_dir)
    topic = Topic.from_environment(os.environ)
    warehouse = FleetWarehouse.fresh(spark)
    await_queries(
        flows.start_ingest(
            warehouse, topic.read_stream(spark) if topic else recording.message_stream()
        )
    )
    return (
        warehouse.raw.read()
        .groupBy("partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias(
                "skipped_offsets"
            ),
            F.min("event_hub_ts").alias("first_ts"),
            F.max("event_hub_ts").alias("last_ts"),
        )
    )


def silver_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table: the first occurrence of each reading in the raw table, if it is valid."""
    warehouse = build_raw_warehouse(Recording(spark, data_dir))
    flows.build_cleaning_flow(warehouse, flows.read_raw_stream(warehouse)).catch_up(
        lambda: flows.read_raw_messages(warehouse)
    )
    return warehouse.clean.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table: every raw message that fails validation, with its reject reason."""
    warehouse = build_raw_warehouse(Recording(spark, data_dir))
    await_queries(flows.start_quarantine(warehouse, flows.read_raw_stream(warehouse)))
    return warehouse.quarantine.read()


def gold_device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the health table: closed 10-minute windows per device. Windows in the last 15 minutes stay open."""
    warehouse = build_clean_warehouse(Recording(spark, data_dir))
    await_queries(flows.start_health(warehouse))
    return warehouse.health.read()


def gold_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert table: overheating readings enriched with vehicle and driver details."""
    warehouse = build_clean_warehouse(Recording(spark, data_dir), VEHICLES, DRIVERS)
    await_queries(flows.start_alerts(warehouse))
    return warehouse.alerts.read()


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table: reading counts and means per date and depot."""
    warehouse = build_clean_warehouse(Recording(spark, data_dir), VEHICLES)
    flows.recompute_summary(warehouse)
    return warehouse.summary.read()


def rebuild_with_new_rules(
    spark: SparkSession, data_dir: str, bounds: Bounds = TIGHTER_BOUNDS
) -> DataFrame:
    """Build the tables with the default bounds, rebuild them with ``bounds``, and return the new summary."""
    recording = Recording(spark, data_dir)
    warehouse = build_raw_warehouse(recording)
    append_dimension(warehouse, VEHICLES, recording.vehicles(), "recorded")
    rebuild(warehouse, DEFAULT_BOUNDS)
    rebuild(warehouse, bounds)
    return warehouse.summary.read()
