"""A live table with the last known state of each device."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewatch.fleet.rules import has_fuel_level
from axlewatch.functions.geo import is_located
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.recording import Recording
from axlewatch.sources.replay import DailyReplay
from axlewatch.storage.streams import await_queries
from axlewatch.storage.tables import SnapshotTable, Warehouse

_STATE_COMPONENTS = ("engine", "fuel", "place")


class LatestState:
    """Tracks each device's latest reading, latest valid fuel level and latest valid position.

    Each component has its own timestamp, and a merge keeps the latest of each. A late reading therefore never
    overwrites a newer one, and merges are idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = SnapshotTable(
            warehouse,
            "gold.latest_state",
            "The last known state of each device.",
            "gold",
        )

    def start(
        self, readings: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of clean ``readings`` into the state table."""

        def get_latest_state(df: DataFrame) -> DataFrame:
            return df.groupBy("device_id").agg(
                *[F.max(component).alias(component) for component in _STATE_COMPONENTS]
            )

        updates = readings.select(
            "device_id",
            F.struct("ts", "speed", "engine_temp").alias("engine"),
            F.when(has_fuel_level(), F.struct("ts", "fuel_pct")).alias("fuel"),
            F.when(is_located(), F.struct("ts", "latitude", "longitude")).alias(
                "place"
            ),
        )
        self.table.create(updates.schema)
        return self.table.follow(
            updates,
            lambda batch_df, _: self.table.merge(batch_df, get_latest_state),
            every,
        )

    def read(self) -> DataFrame:
        """Return the state as one flattened row per device."""
        return self.table.read().select(
            "device_id",
            F.col("engine.ts").alias("last_ts"),
            "engine.speed",
            "engine.engine_temp",
            "fuel.fuel_pct",
            F.col("place.ts").alias("position_ts"),
            "place.latitude",
            "place.longitude",
        )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded clean readings, one run per broker date, and return the final state table."""
    recording = Recording(spark, data_dir)
    state = LatestState(FleetWarehouse.fresh(spark))
    replay = DailyReplay(recording.clean_messages(), "broker_ts")
    for _ in replay.days():
        await_queries(state.start(replay.stream))
    if not state.table.exists():
        await_queries(state.start(replay.stream))
    return state.read()
