"""Monitors that append a row when an event-time window closes. State for open windows is checkpointed."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewatch.fleet.dimensions import current_vehicles, is_overheating
from axlewatch.fleet.readings import ENGINE_OFF_GAP, parse_messages
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.fleet.summaries import HEALTH_WINDOW, WINDOW_DELAY
from axlewatch.functions.clock import to_micros, period_number
from axlewatch.operators.joins import enrich
from axlewatch.operators.watermarked import (
    aggregate_closed_windows,
    fixed_windows,
    sessions,
    detect_inactivity,
)
from axlewatch.plans.layers import build_clean_warehouse
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.recording import Recording
from axlewatch.storage.streams import await_queries
from axlewatch.storage.tables import BatchAppendTable, StreamTable, Warehouse

DEPOT_WINDOW = timedelta(minutes=30)
OFFLINE_AFTER = timedelta(minutes=30)
# Twice the devices' baseline invalid message rate of 5%.
ALARM_PERCENT = 10


def depot_periods(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Pre-aggregate a batch of readings by current depot and 10-minute period, keeping each group's latest ``ts``."""
    vehicle_dim = current_vehicles(vehicles, "depot", "max_safe_temp").withColumn(
        "is_listed", F.lit(True)
    )
    # Left join: readings from unmatched devices count towards no depot, but must still advance the watermark.
    enriched_df = enrich(readings, vehicle_dim, ["device_id"], "ts", "left")
    temperature = F.when(F.col("is_listed"), F.col("engine_temp"))
    return enriched_df.groupBy(
        "depot", period_number("ts", HEALTH_WINDOW).alias("period")
    ).agg(
        F.max("ts").alias("ts"),
        F.count(temperature).alias("readings"),
        F.count_if(is_overheating()).alias("alerts"),
        F.sum(temperature).alias("temperature_sum"),
        F.max(temperature).alias("max_engine_temp"),
    )


def depot_health(periods: DataFrame) -> DataFrame:
    """Aggregate ``depot_periods`` into per-depot health metrics over 30-minute windows that slide every 10 minutes."""
    aggs = [
        F.sum("readings").alias("readings"),
        F.sum("alerts").alias("alerts"),
        F.try_divide(F.sum("temperature_sum"), F.sum("readings")).alias(
            "avg_engine_temp"
        ),
        F.max("max_engine_temp").alias("max_engine_temp"),
    ]
    window = fixed_windows(DEPOT_WINDOW, HEALTH_WINDOW)
    return aggregate_closed_windows(
        periods, ["depot"], "ts", window, aggs, WINDOW_DELAY
    ).filter(F.col("readings") > 0)


def finished_trips(readings: DataFrame) -> DataFrame:
    """Sessionize readings into trips, emitting each trip when its session window closes."""
    aggs = [
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.max("engine_temp").alias("max_engine_temp"),
    ]
    trips = aggregate_closed_windows(
        readings, ["device_id"], "ts", sessions(ENGINE_OFF_GAP), aggs, WINDOW_DELAY
    )
    return trips.drop("window_start", "window_end")


def offline_events(readings: DataFrame, after: timedelta = OFFLINE_AFTER) -> DataFrame:
    """Emit an event each time a device is inactive for longer than ``after``, even if it never reports again."""
    return detect_inactivity(
        readings, ["device_id"], "ts", after, ["speed"], WINDOW_DELAY
    ).select(
        "device_id",
        F.col("ts").alias("last_ts"),
        F.timestamp_micros(F.unix_micros("ts") + to_micros(after)).alias("offline_at"),
        F.col("speed").alias("last_speed"),
    )


def failure_windows(messages: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Compute the invalid message rate per 10-minute window, using broker time to avoid device clock skew."""
    total_count = F.count("*")
    failed_count = total_count - F.count_if(bounds.is_valid())
    aggs = [
        total_count.alias("messages"),
        failed_count.alias("failed"),
        (failed_count / total_count).alias("failed_share"),
        (100 * failed_count > ALARM_PERCENT * total_count).alias("alarm"),
    ]
    parsed_df = parse_messages(messages)
    return aggregate_closed_windows(
        parsed_df, [], "broker_ts", fixed_windows(HEALTH_WINDOW), aggs, WINDOW_DELAY
    )


@dataclass(frozen=True)
class WindowMonitor:
    """Writes the closed windows produced by ``compute(*inputs)`` to a gold table."""

    table_name: str
    comment: str
    compute: Callable[..., DataFrame]

    def table(self, warehouse: Warehouse) -> StreamTable:
        """Return the monitor's output table in ``warehouse``."""
        return StreamTable(warehouse, self.table_name, self.comment, "gold")

    def start(
        self, warehouse: Warehouse, *inputs: object, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start appending to the output table, resuming from the checkpoint."""
        return self.table(warehouse).append_stream(self.compute(*inputs), every)

    def run(self, warehouse: Warehouse, *inputs: object) -> DataFrame:
        """Process all available input and return the full output table."""
        table = self.table(warehouse)
        await_queries(table.append_stream(self.compute(*inputs)))
        return table.read()


DEPOT_HEALTH = WindowMonitor(
    "gold.depot_health", "Each depot's last half hour, every 10 minutes.", depot_health
)
TRIPS = WindowMonitor("gold.trips", "Finished trips.", finished_trips)
OFFLINE_EVENTS = WindowMonitor(
    "gold.offline_events", "Devices that fell silent.", offline_events
)
MESSAGE_QUALITY = WindowMonitor(
    "gold.message_quality", "Invalid messages per 10 minutes.", failure_windows
)


def depot_period_table(warehouse: Warehouse) -> BatchAppendTable:
    """Return the intermediate ``depot_periods`` table that the depot health monitor reads."""
    return BatchAppendTable(
        warehouse,
        "silver.depot_periods",
        "Totals per depot and 10 minutes, batch by batch.",
        "silver",
    )


def start_depot_health(
    warehouse: FleetWarehouse,
    load_vehicles: Callable[[], DataFrame],
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Start the per-depot pre-aggregation query and the sliding-window query that consumes its output.

    ``load_vehicles`` is called per micro-batch. A stream-static join would keep using the vehicle list from startup.
    """
    readings = warehouse.clean.read_stream()
    periods = depot_period_table(warehouse)
    preagg_query = periods.append_batches(
        readings, lambda batch_df: depot_periods(batch_df, load_vehicles()), every
    )
    preagg_query.processAllAvailable()
    return [
        preagg_query,
        DEPOT_HEALTH.start(warehouse, periods.read_stream(), every=every),
    ]


def stream_sliding_depot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-depot load and overheating metrics over 30-minute windows that slide every 10 minutes."""
    recording = Recording(spark, data_dir)
    warehouse = build_clean_warehouse(recording)
    await_queries(*start_depot_health(warehouse, recording.vehicles))
    return DEPOT_HEALTH.table(warehouse).read()


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed trips in the recorded message stream."""
    warehouse = build_clean_warehouse(Recording(spark, data_dir))
    return TRIPS.run(warehouse, warehouse.clean.read_stream())


def stream_offline_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an offline event for each time a device sent no valid reading for 30 minutes."""
    warehouse = build_clean_warehouse(Recording(spark, data_dir))
    return OFFLINE_EVENTS.run(warehouse, warehouse.clean.read_stream())


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid message rate per 10-minute window, with an alarm when it exceeds twice the baseline."""
    recording = Recording(spark, data_dir)
    return MESSAGE_QUALITY.run(FleetWarehouse.fresh(spark), recording.message_stream())
