"""Stateful overheat alerts. State is persisted in tables, so it survives restarts."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from axlewatch.fleet.dimensions import is_overheating, with_vehicle_attributes
from axlewatch.functions.clock import DAY, to_micros, micros_between, period_number
from axlewatch.operators.joins import enrich
from axlewatch.operators.throttle import throttle
from axlewatch.operators.totals import count_of, min_of, sum_of
from axlewatch.operators.trailing import with_trailing
from axlewatch.plans.layers import build_clean_warehouse
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize, materialize_with_count
from axlewatch.storage.streams import await_queries
from axlewatch.storage.tables import BatchAppendTable, SnapshotTable

NOTIFICATION_COOLDOWN = timedelta(minutes=10)
ALERT_LOOKBACK = timedelta(minutes=5)


class _AlertConsumer(ABC):
    """Passes the alerts in each micro-batch of clean readings to ``process``, which appends to ``table``."""

    table: BatchAppendTable
    columns: str

    def __init__(self, warehouse: FleetWarehouse):
        self.warehouse = warehouse

    @abstractmethod
    def process(self, alerts: DataFrame, label: str) -> None:
        """Process one micro-batch of alerts. A batch retried after a failure keeps its ``label``."""

    def start(
        self, load_vehicles: Callable[[], DataFrame], every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query. ``load_vehicles`` reloads the uploaded vehicle records for each micro-batch."""

        def write_batch(batch_df: DataFrame, label: str) -> None:
            df = with_vehicle_attributes(
                batch_df, load_vehicles(), "max_safe_temp", "depot"
            ).filter(is_overheating())
            alerts, count = materialize_with_count(
                df.select("device_id", "ts", "engine_temp", "max_safe_temp", "depot")
            )
            if count:
                self.process(alerts, label)

        self.table.create(StructType.fromDDL(self.columns))
        return self.table.follow(self.warehouse.clean.read_stream(), write_batch, every)


class NotificationMonitor(_AlertConsumer):
    """Throttles notifications to one per device per ``cooldown``. Suppressed alerts do not extend the cooldown."""

    columns = "device_id string, ts timestamp, engine_temp double, max_safe_temp int, depot string"

    def __init__(
        self, warehouse: FleetWarehouse, cooldown: timedelta = NOTIFICATION_COOLDOWN
    ):
        super().__init__(warehouse)
        self.wait = cooldown
        self.table = BatchAppendTable(
            warehouse,
            "gold.notifications",
            "Overheat alerts that were sent out.",
            "gold",
        )
        self.last_sent = SnapshotTable(
            warehouse, "ops.last_notified", "When each device was last reported."
        )

    def process(self, alerts: DataFrame, label: str) -> None:
        """Emit the alerts outside the cooldown. The only state is each device's last notification time."""
        self.last_sent.create(
            StructType.fromDDL("device_id string, last_sent timestamp")
        )
        is_due = F.col("last_sent").isNull() | (
            micros_between("last_sent", "ts") >= to_micros(self.wait)
        )
        due_alerts = (
            enrich(alerts, self.last_sent.read(), ["device_id"], "ts", "left")
            .filter(is_due)
            .drop("last_sent")
        )
        notifications = materialize(throttle(due_alerts, "device_id", "ts", self.wait))
        self.table.append(notifications, label)
        self.last_sent.merge(
            notifications.select("device_id", F.col("ts").alias("last_sent")),
            lambda df: df.groupBy("device_id").agg(
                F.max("last_sent").alias("last_sent")
            ),
        )


class AlertLeadUpMonitor(_AlertConsumer):
    """Enriches alerts with device metrics over the ``lookback`` window, using readings available at processing time."""

    columns = (
        "device_id string, ts timestamp, engine_temp double, "
        "prior_readings bigint, prior_avg_speed double, prior_min_temp double"
    )

    def __init__(self, warehouse: FleetWarehouse, lookback: timedelta = ALERT_LOOKBACK):
        if lookback > DAY:
            raise ValueError("a lead-up cannot be longer than a day")
        super().__init__(warehouse)
        self.span = lookback
        self.table = BatchAppendTable(
            warehouse,
            "gold.alert_lead_ups",
            "What preceded each overheat alert.",
            "gold",
        )

    def nearby_readings(self, alerts: DataFrame) -> DataFrame:
        """Return clean readings in each alert's ``span``-sized time bucket and the previous one, pruning by date."""
        clean = self.warehouse.clean
        lookback_start = F.timestamp_micros(F.unix_micros("ts") - to_micros(self.span))
        window_bounds = alerts.select(
            "device_id", F.explode(F.array(lookback_start, "ts")).alias("ts")
        )
        (dates,) = window_bounds.agg(F.collect_set(clean.date_of("ts"))).first()
        period = period_number("ts", self.span).alias("period")
        join_keys = materialize(window_bounds.select("device_id", period).distinct())
        return enrich(
            clean.read_dates(dates).select("*", period),
            join_keys,
            join_keys.columns,
            "ts",
        ).drop("period")

    def process(self, alerts: DataFrame, label: str) -> None:
        """Append alerts with their lookback metrics. History comes from the clean table, so it spans earlier runs."""
        readings = self.nearby_readings(alerts)
        history = readings.select(
            "device_id", "ts", "speed", F.col("engine_temp").alias("prior_temp")
        )
        timeline = history.unionByName(
            alerts.select("device_id", "ts", "engine_temp"), allowMissingColumns=True
        )
        aggs = {
            "readings": count_of("speed"),
            "speeds": sum_of("speed"),
            "prior_min_temp": min_of("prior_temp"),
        }
        windowed_df = with_trailing(
            timeline, ["device_id"], "ts", self.span, aggs, include_current=False
        )
        enriched_alerts = windowed_df.filter(F.col("engine_temp").isNotNull()).select(
            "device_id",
            "ts",
            "engine_temp",
            F.coalesce("readings", F.lit(0)).alias("prior_readings"),
            F.try_divide("speeds", "readings").alias("prior_avg_speed"),
            "prior_min_temp",
        )
        self.table.append(enriched_alerts, label)


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overheat notifications for the recorded messages, at most one per vehicle every 10 minutes."""
    recording = Recording(spark, data_dir)
    monitor = NotificationMonitor(build_clean_warehouse(recording))
    await_queries(monitor.start(recording.vehicles))
    return monitor.table.read()


def stream_alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts with five-minute lookback metrics, which distinguish hard driving from cooling system failure."""
    recording = Recording(spark, data_dir)
    monitor = AlertLeadUpMonitor(build_clean_warehouse(recording))
    await_queries(monitor.start(recording.vehicles))
    return monitor.table.read()
