"""Access to a recording: a directory of raw fleet inputs, each a Parquet file or directory ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES, Dimension
from axlewatch.fleet.readings import ARCHIVE_ORDER, BROKER_ORDER, clean, parse_messages
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.sources.messages import MESSAGE_SCHEMA
from axlewatch.storage.streams import UNLIMITED_FILE_AGE_OPTIONS


def _dimension_schema(dimension: Dimension) -> str:
    columns_ddl = ", ".join(
        f"{name} {type_name}" for name, type_name in dimension.types.items()
    )
    return f"row_id bigint, {columns_ddl}, landed_at timestamp"


SCHEMAS = {
    "telemetry_messages": MESSAGE_SCHEMA,
    "sensor_readings": (
        "reading_id bigint, device_id string, ts timestamp, speed double, engine_temp double, "
        "fuel_pct double, latitude double, longitude double, ingested_at timestamp"
    ),
    "vehicles": _dimension_schema(VEHICLES),
    "drivers": _dimension_schema(DRIVERS),
    "landing_files": "file_id bigint, folder string, file_name string, landed_at timestamp, csv_text string",
}


@dataclass(frozen=True)
class Recording:
    """Reads and writes the input datasets in ``folder``, using the schemas in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input dataset."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def write(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as a new dataset, selecting and casting the schema's columns. Fails if it already exists."""
        columns = [
            df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
        df.select(columns).write.parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a dataset as a stream that emits all rows in its first micro-batch."""
        # The file stream source rejects a single file path, but accepts a glob that matches one file.
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def messages(self) -> DataFrame:
        """Read the raw broker messages."""
        return self.table("telemetry_messages")

    def message_stream(self) -> DataFrame:
        """Read the raw broker messages as a ``stream``."""
        return self.stream("telemetry_messages")

    def parsed_messages(self) -> DataFrame:
        """Return all messages with their payloads parsed into reading columns."""
        return parse_messages(self.messages())

    def clean_messages(self) -> DataFrame:
        """Return validated, deduplicated readings from the broker messages, with their partitions and offsets."""
        return clean(
            self.parsed_messages().drop("payload", "well_formed"), BROKER_ORDER
        )

    def archive(self) -> DataFrame:
        """Return the archived readings, which are typed but not validated or deduplicated."""
        return self.table("sensor_readings")

    def clean_archive(self, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
        """Deduplicate the archived readings, keeping the first occurrence if it is within ``bounds``."""
        return clean(self.archive(), ARCHIVE_ORDER, bounds)

    def courier_archive(self) -> DataFrame:
        """Return the archived readings of hired couriers. Requires the optional ``courier_readings`` dataset."""
        return self.spark.read.schema(SCHEMAS["sensor_readings"]).parquet(
            self._path("courier_readings")
        )

    def vehicles(self) -> DataFrame:
        """Read the full upload history of the vehicle dimension."""
        return self.table(VEHICLES.name)

    def drivers(self) -> DataFrame:
        """Read the full upload history of the driver dimension."""
        return self.table(DRIVERS.name)

    def uploads(self) -> DataFrame:
        """Read the manually edited CSV files, one row per file."""
        return self.table("landing_files")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
