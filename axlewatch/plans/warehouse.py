"""Table definitions for the bronze, silver and gold layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES, Dimension
from axlewatch.storage.tables import (
    BatchAppendTable,
    LogTable,
    ReadingTable,
    SnapshotTable,
    StreamTable,
    Table,
    Warehouse,
    SchemaEvolvingTable,
)

RULE_LOG_COLUMNS = (
    "run_id string, logged_at timestamp, table_name string, batch_label string, "
    "rule string, action string, passed bigint, failed bigint"
)
RESCUED_COLUMNS = "table_name string, file_name string, id string, position int, column string, value string"


class FleetWarehouse(Warehouse):
    """The eight pipeline tables maintained by a refresh, plus the operational log tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "",
        stream_settings: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, root, schema_prefix, stream_settings)
        self.raw = LogTable(
            self,
            "bronze.telemetry_raw",
            "Every message as it arrived, with its broker position.",
            "bronze",
        )
        self.clean = ReadingTable(
            self,
            "silver.telemetry",
            "The first copy of each reading, if valid.",
            "silver",
        )
        self.quarantine = StreamTable(
            self,
            "silver.telemetry_quarantine",
            "Readings that broke a check, and which one.",
            "silver",
        )
        self.vehicles = SchemaEvolvingTable(
            self, "silver.vehicles", "Every uploaded vehicle line that has a device id."
        )
        self.drivers = SchemaEvolvingTable(
            self, "silver.drivers", "Every uploaded driver line that has a driver id."
        )
        self.health = StreamTable(
            self,
            "gold.device_health",
            "Temperature and speed of each device, window by window.",
            "gold",
        )
        self.alerts = BatchAppendTable(
            self,
            "gold.overheat_alerts",
            "When and where an engine ran too hot, and who drove.",
            "gold",
        )
        self.summary = SnapshotTable(
            self,
            "gold.fleet_daily_summary",
            "Reading counts and means by date and depot.",
            "gold",
        )
        self.rule_log = BatchAppendTable(
            self, "ops.rule_log", "Rows that passed and failed each rule, run by run."
        )
        self.rescued = BatchAppendTable(
            self, "ops.rescued_values", "Values in the lists' files that fit no column."
        )

    def dimension(self, dimension: Dimension) -> BatchAppendTable:
        """Return the table that stores ``dimension``."""
        return {VEHICLES.name: self.vehicles, DRIVERS.name: self.drivers}[
            dimension.name
        ]

    def tables(self) -> list[Table]:
        """Return the eight pipeline tables in dependency order."""
        silver = [self.clean, self.quarantine, self.vehicles, self.drivers]
        return [self.raw, *silver, self.health, self.alerts, self.summary]

    def rule_totals(self) -> DataFrame:
        """Return the ``passed`` and ``failed`` row counts per ``run_id``, table and rule."""
        self.rule_log.create(StructType.fromDDL(RULE_LOG_COLUMNS))
        by_rule = self.rule_log.read().groupBy("run_id", "table_name", "rule", "action")
        return by_rule.agg(
            F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
        )

    def rescued_values(self) -> DataFrame:
        """Return the dimension values that did not fit the schema, with their source file and record ``id``."""
        self.rescued.create(StructType.fromDDL(RESCUED_COLUMNS))
        return self.rescued.read()

    def inventory(self) -> DataFrame:
        """Return each table's name and row count, with its quality property and comment from the catalog."""

        def describe_table(table: Table) -> DataFrame:
            return table.read().select(
                F.lit(table.name).alias("table_name"),
                F.lit(table.stored_property("quality")).cast("string").alias("quality"),
                F.lit(
                    self.spark.catalog.getTable(table.catalog_name).description
                ).alias("table_comment"),
                F.count("*").alias("row_count"),
            )

        return reduce(DataFrame.unionByName, map(describe_table, self.tables()))
