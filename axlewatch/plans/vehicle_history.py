"""The deduplicated vehicle dimension: current state (SCD Type 1) and history (SCD Type 2)."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewatch.fleet.dimensions import UPLOAD_ORDER, VEHICLES
from axlewatch.operators.csv_records import read_by_header
from axlewatch.operators.dedup import last_per_key
from axlewatch.operators.sequences import (
    Series,
    with_global_order,
    with_previous,
    with_running_totals,
)
from axlewatch.operators.totals import count_of
from axlewatch.plans.rule_log import checked
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.landing import LandingArea
from axlewatch.sources.recording import Recording
from axlewatch.sources.replay import split_into_loads
from axlewatch.storage.scratch import materialize
from axlewatch.storage.tables import BatchAppendTable, SnapshotTable, Warehouse

UPLOAD_CUTS = (datetime(2025, 3, 3, tzinfo=UTC), datetime(2025, 3, 8, tzinfo=UTC))


class CurrentVehicles:
    """Maintains a table with the latest vehicle record for each device."""

    def __init__(self, warehouse: FleetWarehouse):
        self.warehouse = warehouse
        self.table = SnapshotTable(
            warehouse, "silver.vehicles_current", "The latest line of each device."
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert ``updates``, keeping the latest record per device. Repeated or out-of-order loads are safe."""
        updates = updates.select(*VEHICLES.columns, *UPLOAD_ORDER)
        with checked(
            self.warehouse,
            self.table,
            updates,
            VEHICLES.expectations(),
            f"load-{uuid4().hex}",
        ) as valid:
            self.table.merge(materialize(valid), VEHICLES.current)


def build_scd2_versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per device and period of unchanged attributes, numbered from 1.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    """
    uploads = last_per_key(
        records.filter(F.col("device_id").isNotNull()),
        ["device_id", "landed_at"],
        ["row_id"],
    )
    changes = uploads.select(
        "device_id", F.struct(*VEHICLES.attributes).alias("attributes"), "landed_at"
    )
    device_series = Series.in_time(["device_id"], "valid_from")
    lagged = with_previous(
        changes.withColumnRenamed("landed_at", "valid_from"),
        device_series,
        ["attributes"],
    )
    has_changed = ~F.col("attributes").eqNullSafe(F.col("previous.attributes"))
    version_starts = materialize(
        lagged.filter(has_changed).select("device_id", "attributes.*", "valid_from")
    )
    versions = with_running_totals(
        version_starts, device_series, {"version_no": count_of("valid_from")}
    )
    return with_previous(versions, device_series.reversed(), ["valid_from"]).select(
        *VEHICLES.columns,
        F.col("version_no").cast("int"),
        "valid_from",
        F.col("previous.valid_from").alias("valid_to"),
    )


class VehicleHistory:
    """Maintains the SCD Type 2 table that ``build_scd2_versions`` derives from all uploaded records."""

    def __init__(self, warehouse: Warehouse):
        self.lines = BatchAppendTable(
            warehouse, "bronze.vehicle_lines", "Every uploaded vehicle line.", "bronze"
        )
        self.table = SnapshotTable(
            warehouse, "silver.vehicle_versions", "Each device's attributes over time."
        )

    def apply(self, updates: DataFrame) -> None:
        """Recompute the versions of the devices in ``updates``, leaving other devices unchanged.

        All earlier records are retained, so repeated or out-of-order uploads still produce the correct history.
        """
        self.lines.append(updates, f"upload-{uuid4().hex}")
        affected_devices = updates.select("device_id").distinct()
        versions = build_scd2_versions(
            self.lines.read().join(affected_devices, "device_id", "left_semi")
        )
        if self.table.exists():
            versions = versions.unionByName(
                self.table.read().join(affected_devices, "device_id", "left_anti")
            )
        self.table.replace(versions)


class VehicleUploads:
    """Streams files from the vehicle landing folder into the ``history`` and ``current`` tables."""

    def __init__(self, warehouse: FleetWarehouse):
        self.warehouse = warehouse
        self.history = VehicleHistory(warehouse)
        self.current = CurrentVehicles(warehouse)

    def start(
        self, landing: LandingArea, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start ingesting new files. Records are ordered by file time, file name and position in the file."""
        columns = "line.*", "landed_at"

        def process_batch(batch: DataFrame, _label: str) -> None:
            numbered, order = with_global_order(batch, ["file_name", "record_no"])
            updates = numbered.select(*columns, order.position.alias("row_id"))
            self.history.apply(updates)
            self.current.apply(updates)

        records = read_by_header(
            landing.read_stream(VEHICLES), VEHICLES.types, "file_name", "landed_at"
        )
        self.history.lines.create(
            records.select(*columns, F.lit(0).cast("long").alias("row_id")).schema
        )
        return self.history.lines.follow(
            records.drop("rescued_values"), process_batch, every
        )


def vehicles_upsert(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = UPLOAD_CUTS
) -> DataFrame:
    """Replay the uploads in batches split at ``cutoffs`` and return the current row for each device."""
    current = CurrentVehicles(FleetWarehouse.fresh(spark))
    for batch in split_into_loads(
        Recording(spark, data_dir).vehicles(), "landed_at", cutoffs
    ):
        current.apply(batch)
    return current.table.read()


def vehicle_versions(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = UPLOAD_CUTS[1:]
) -> DataFrame:
    """Replay the uploads in batches split at ``cutoffs`` and return each vehicle's SCD Type 2 history."""
    history = VehicleHistory(Warehouse.fresh(spark))
    for batch in split_into_loads(
        Recording(spark, data_dir).vehicles(), "landed_at", cutoffs
    ):
        history.apply(batch)
    return history.table.read()
