"""Catalog tables backed by plain Parquet directories, designed so that interrupted jobs can be retried.

Each table is stored under ``<root>/<schema>/<table>/<version>/``, which contains its ``data``, its streaming
checkpoint (``progress``) and its schema file. The latest version with a schema file is the current one,
so a session with an empty catalog can rediscover the tables. Each table supports one writer at a time,
and the file system must support atomic directory renames.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from threading import RLock
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType, StructField, StructType

from axlewatch.functions.clock import to_interval_string, utc_date
from axlewatch.storage.files import Location, ManagedFolder
from axlewatch.storage.scratch import create_scratch_folder, scratch_scope
from axlewatch.storage.streams import (
    default_stream_settings,
    await_queries,
    session_settings,
)

ROWS_PER_FILE = 5_000_000

_SCHEMA_FILE = "columns.ddl"
_STAGING_NAME = "draft"
_HOME_PROPERTY = "axlewatch.home"
# A streaming query captures the session config at startup, so threads must not start queries concurrently.
_start_lock = RLock()

BatchWriter = Callable[[DataFrame, str], object]


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A per-run handle to the tables under ``root``.

    ``schema_prefix`` is prepended to every schema name so that multiple warehouses can share a catalog.
    ``stream_settings`` are Spark SQL settings for the streaming queries that write to this warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "",
        stream_settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root).uri()
        self.schema_prefix = schema_prefix
        with _start_lock:
            self.stream_settings = {
                **default_stream_settings(spark, self.root),
                **(stream_settings or {}),
            }
        self.run_id = uuid4().hex

    @classmethod
    def fresh(
        cls, spark: SparkSession, stream_settings: Mapping[str, str] | None = None
    ) -> Self:
        """Create an empty warehouse in the cluster's shared scratch directory, with a unique schema prefix."""
        return cls.within(
            spark, create_scratch_folder(spark, "warehouse"), stream_settings
        )

    @classmethod
    def within(
        cls,
        spark: SparkSession,
        root: ManagedFolder,
        stream_settings: Mapping[str, str] | None = None,
    ) -> Self:
        """Create a warehouse in a new directory, deriving the schema prefix from the directory name."""
        return cls(spark, str(root), root.name.replace("-", "_") + "_", stream_settings)

    def next_run(self, run_id: str) -> Self:
        """Return a handle to the same tables for a subsequent run with the given ``run_id``."""
        warehouse = type(self)(
            self.spark, self.root, self.schema_prefix, self.stream_settings
        )
        warehouse.run_id = run_id
        return warehouse

    @contextmanager
    def redrafting(self, *tables: "Table") -> Iterator[None]:
        """Stage a full rebuild of ``tables`` while other readers continue to see the current versions.

        If the block succeeds, all staged versions are committed atomically. Otherwise none is committed.
        """
        staging_id = f"{_STAGING_NAME}{uuid4().hex[:16]}"
        try:
            for table in tables:
                table.switch_draft(staging_id)
            yield
            self.acceptance(staging_id).make_folder()
        finally:
            for table in tables:
                table.switch_draft(None)

    def acceptance(self, staging_id: str) -> Location:
        """Return the commit marker directory. Creating it commits the versions staged under ``staging_id``."""
        return Location(self.spark, f"{self.root}/_accepted/{staging_id}")


class Table:
    """A table named ``schema.table``, with a comment and an optional ``quality`` property."""

    _storage_clause = ""

    def __init__(
        self, warehouse: Warehouse, name: str, comment: str, quality: str | None = None
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.catalog_name = warehouse.schema_prefix + name
        self.comment = comment
        self.quality = quality
        self._home = Location(self.spark, f"{warehouse.root}/{name.replace('.', '/')}")
        self._registered_version: str | None = None
        self._draft: str | None = None
        self._catalog_lock = RLock()

    def version(self) -> str | None:
        """Return the name of the current version, or None if the table has not been created."""
        newest_first = filter(self._is_visible, reversed(self._version_names()))
        return next(
            (
                name
                for name in newest_first
                if (self._home / f"{name}/{_SCHEMA_FILE}").exists()
            ),
            None,
        )

    def exists(self) -> bool:
        """Return whether any run has created the table."""
        return self.version() is not None

    def create(self, schema: StructType) -> None:
        """Create the table and its catalog schema if they do not exist."""
        with self._catalog_lock:
            if not self.exists():
                self._publish(self._new_version(), schema)
            self._register()

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        self._register()
        self.spark.catalog.refreshTable(self.catalog_name)
        return self.spark.table(self.catalog_name)

    def pin(self, setting: str, value: str) -> None:
        """Persist a ``setting`` that the data depends on, rejecting any other value until the table is reset."""
        if (pinned_value := self.noted(setting)) is None:
            self._current(f"{setting}.txt").write_text(value)
        elif pinned_value != value:
            raise ValueError(
                f"{self.name} has the {setting} '{pinned_value}'; rebuild it to change them to '{value}'"
            )

    def noted(self, setting: str) -> str | None:
        """Return the pinned value of ``setting``, or None if it is not pinned."""
        setting_file = self._current(f"{setting}.txt")
        return setting_file.read_text() if setting_file.exists() else None

    def has_progress(self) -> bool:
        """Return whether the checkpoint contains offsets. A stream that has never received input has none."""
        return bool((self._progress() / "offsets").names())

    def switch_draft(self, staging_id: str | None) -> None:
        """Switch to the versions of ``staging_id`` under a separate catalog name, or to committed versions if None."""
        if self._draft:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name}")
        self.catalog_name = (
            self.warehouse.schema_prefix
            + self.name
            + (f"_{staging_id}" if staging_id else "")
        )
        self._draft, self._registered_version = staging_id, None
        if self.exists():
            self._register()

    def start_over(self) -> None:
        """Reset the table by publishing an empty version. The previous version's files remain on disk."""
        if self.exists():
            self._publish(self._new_version(), self.read().schema)

    def stored_property(self, key: str) -> str | None:
        """Return a table property from the catalog, or None if it is not set."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.catalog_name}").collect()
        return next((row.value for row in properties if row.key == key), None)

    def _version_names(self) -> list[str]:
        return [name for name in self._home.names() if name.startswith("v")]

    def _is_visible(self, version: str) -> bool:
        staging_id = next(
            (part for part in version.split("-") if part.startswith(_STAGING_NAME)),
            None,
        )
        return staging_id == self._draft or (
            self._draft is None and self.warehouse.acceptance(staging_id).exists()
        )

    def _current(self, subpath: str) -> Location:
        return self._home / f"{self.version()}/{subpath}"

    def _new_version(self) -> ManagedFolder:
        numbers = [int(name[1:].partition("-")[0]) for name in self._version_names()]
        return ManagedFolder(
            self._home,
            "-".join(
                filter(None, [f"v{max(numbers, default=0) + 1:010d}", self._draft])
            ),
        )

    def _publish(self, version_dir: ManagedFolder, schema: StructType) -> None:
        (version_dir / "data").make_folder()
        (version_dir / _SCHEMA_FILE).write_text(schema.toNullable().toDDL())
        self._register()

    def _register(self) -> None:
        """Point the catalog entry at the current version."""
        with self._catalog_lock:
            version = self.version()
            if version is None:
                raise LookupError(
                    f"table {self.name} has not been created below {self.warehouse.root}"
                )
            if version == self._registered_version:
                return
            location_sql = _sql_literal(f"{self._home}/{version}/data")
            if not self.spark.catalog.tableExists(self.catalog_name):
                self._declare(
                    (self._home / f"{version}/{_SCHEMA_FILE}").read_text(), location_sql
                )
            elif self.stored_property(_HOME_PROPERTY) == str(self._home):
                self.spark.sql(
                    f"ALTER TABLE {self.catalog_name} SET LOCATION {location_sql}"
                )
            else:
                raise ValueError(
                    f"{self.catalog_name} names another table; choose a different schema prefix"
                )
            self._registered_version = version

    def _declare(self, columns_ddl: str, location_sql: str) -> None:
        schema_name = self.name.partition(".")[0]
        props = {_HOME_PROPERTY: str(self._home), "quality": self.quality}
        props_sql = ", ".join(
            f"{_sql_literal(key)} = {_sql_literal(value)}"
            for key, value in props.items()
            if value
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.warehouse.schema_prefix}{schema_name} "
            f"LOCATION {_sql_literal(f'{self.warehouse.root}/{schema_name}')}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({columns_ddl}) USING parquet {self._storage_clause} "
            f"LOCATION {location_sql} COMMENT {_sql_literal(self.comment)} TBLPROPERTIES ({props_sql})"
        )

    def _progress(self) -> Location:
        return self._current("progress")

    def _stream_writer(
        self, stream: DataFrame, every: timedelta | None
    ) -> DataStreamWriter:
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": to_interval_string(every)}
        )
        writer = stream.writeStream.queryName(self.catalog_name).trigger(**trigger)
        return writer.option("checkpointLocation", str(self._progress()))

    def follow(
        self,
        stream: DataFrame,
        batch_writer: BatchWriter,
        every: timedelta | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_writer(batch_df, label)`` per micro-batch, resuming from the checkpoint.

        A batch retried after a failure keeps its label. ``every`` is the processing-time trigger interval;
        if it is None, the query processes all available input and stops.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_writer(batch_df, f"stream-{batch_id:010d}")

        with _start_lock, session_settings(self.spark, self.warehouse.stream_settings):
            return (
                self._stream_writer(stream, every)
                .outputMode(mode)
                .foreachBatch(write_batch)
                .start()
            )


class AppendOnlyTable(Table):
    """An append-only table that can be used as a streaming source."""

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Each consumer receives the rows appended since its last run."""
        self._register()
        return self.spark.readStream.table(self.catalog_name)


class StreamTable(AppendOnlyTable):
    """A table that one streaming query appends to through Spark's exactly-once file sink."""

    def append_stream(
        self,
        stream: DataFrame,
        every: timedelta | None = None,
        precomputed: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start appending ``stream``, resuming from the checkpoint. See ``follow`` for ``every``.

        An initial ``availableNow`` run can skip computing ``stream`` if a ``precomputed`` stream has the same rows.
        Both must be stateless and deliver them in one micro-batch. Later runs resume from the checkpoint of ``stream``.
        """
        self.create(stream.schema)
        if precomputed is None or every is not None or self.has_progress():
            return self._start_sink(self._stream_writer(stream, every))
        writer = self._stream_writer(precomputed, None).queryName(
            f"{self.catalog_name} (first run)"
        )
        writer = writer.option("checkpointLocation", str(self._current("first_run")))
        # A batch's offsets are logged before its rows are written, and the sink is idempotent per batch,
        # so the next run can recover from a failure at any point.
        return self.follow(stream, lambda *_: await_queries(self._start_sink(writer)))

    def _start_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        with _start_lock, session_settings(self.spark, self.warehouse.stream_settings):
            return writer.format("parquet").toTable(self.catalog_name)


class LogTable(StreamTable):
    """A streaming table partitioned by ``broker_date``. Partitions may be deleted once they have been consumed."""

    _storage_clause = "OPTIONS (ignoreMissingFiles 'true') PARTITIONED BY (broker_date)"

    def folders(self) -> dict[date, Location]:
        """Return the existing partition directories, keyed by date."""
        partition_dirs = self._current("data").matching("broker_date=????-??-??")
        return {
            date.fromisoformat(str(path).rpartition("=")[2]): path
            for path in partition_dirs
        }

    def _stream_writer(
        self, stream: DataFrame, every: timedelta | None
    ) -> DataStreamWriter:
        return super()._stream_writer(stream, every).partitionBy("broker_date")

    def _declare(self, columns_ddl: str, location_sql: str) -> None:
        # Spark loses the schema of a table created over partitioned streaming output, so use a placeholder path first.
        super()._declare(columns_ddl, _sql_literal(f"{self._home}/_nothing"))
        self.spark.sql(f"ALTER TABLE {self.catalog_name} SET LOCATION {location_sql}")


class BatchAppendTable(AppendOnlyTable):
    """A table of labelled batches that both streaming and batch jobs can append to."""

    _storage_clause = "OPTIONS (recursiveFileLookup 'true')"

    def append(self, df: DataFrame, label: str) -> int:
        """Atomically append ``df`` unless a batch with this label exists. Return the number of rows appended.

        ``df`` is evaluated either way, because a stateful stream commits its state during evaluation.
        """
        self.create(df.schema)
        staging_dir = ManagedFolder(self._current("drafts"), label)
        target_dir = self._current(f"data/{label}")
        observation = Observation()
        partition_cols = self._subfolders()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.withColumns(partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            str(staging_dir)
        )
        if observation.get["rows"] == 0 or target_dir.exists():
            staging_dir.remove()
            return 0
        staging_dir.move_to(target_dir)
        self.spark.catalog.refreshTable(self.catalog_name)
        return observation.get["rows"]

    def append_batches(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Start a query that appends ``transform(batch_df)`` once per micro-batch of ``stream``."""
        empty_df = self.spark.createDataFrame([], stream.schema)
        self.create(transform(empty_df).schema)
        return self.follow(
            stream,
            lambda batch_df, label: self.append(transform(batch_df), label),
            every,
        )

    def read_labelled(self) -> DataFrame:
        """Read the table with a ``batch_label`` column identifying the batch that appended each row."""
        label = F.substring_index(
            F.substring_index("_metadata.file_path", "/data/", -1), "/", 1
        )
        return self.read().withColumn("batch_label", label)

    def _subfolders(self) -> dict[str, Column]:
        return {}


class ReadingTable(BatchAppendTable):
    """A batch-append table in which each batch is partitioned by the UTC date of ``ts``."""

    @staticmethod
    def date_of(ts_col: Column | str) -> Column:
        """Return the UTC date for ``read_dates``, as a string because devices send years outside Python's range."""
        return utc_date(ts_col).cast("string")

    def read_dates(self, dates: Collection[str]) -> DataFrame:
        """Read the partitions for the given ISO ``dates`` without listing or opening files in other partitions."""
        columns_ddl = self._current(_SCHEMA_FILE).read_text()
        partition_dirs = self._current("data").matching(f"*/date={{{','.join(dates)}}}")
        return self.spark.read.schema(columns_ddl).parquet(
            *map(str, partition_dirs), recursiveFileLookup=True
        )

    def _subfolders(self) -> dict[str, Column]:
        return {"date": self.date_of("ts")}


class SchemaEvolvingTable(BatchAppendTable):
    """A batch-append table with additive schema evolution. New columns are null for existing rows."""

    def add_columns(self, column_types: Mapping[str, str]) -> None:
        """Add columns from a mapping of name to DDL type. The change persists across runs."""
        if column_types:
            schema = StructType(
                [
                    StructField(name, DataType.fromDDL(dtype))
                    for name, dtype in column_types.items()
                ]
            )
            migrations_dir = self._current("added")
            (migrations_dir / f"{len(migrations_dir.names()):06d}.ddl").write_text(
                schema.toDDL()
            )

    def read(self) -> DataFrame:
        """Return the current contents of the table, including columns added by any run."""
        with self._catalog_lock:
            for migration_file in sorted(
                self._current("added").matching("*.ddl"), key=str
            ):
                columns_ddl = migration_file.read_text()
                if (
                    StructType.fromDDL(columns_ddl).names[0]
                    not in super().read().columns
                ):
                    self.spark.sql(
                        f"ALTER TABLE {self.catalog_name} ADD COLUMNS ({columns_ddl})"
                    )
            return super().read()


class SnapshotTable(Table):
    """A table that is overwritten in full. Readers see the previous snapshot until the new one is complete."""

    _KEPT_VERSIONS = 3

    def __init__(
        self, warehouse: Warehouse, name: str, comment: str, quality: str | None = None
    ):
        super().__init__(warehouse, name, comment, quality)
        self._written: list[ManagedFolder] = []

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version_dir = self._new_version()
        df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            str(version_dir / "data")
        )
        self._publish(version_dir, df.schema)
        self._written.append(version_dir)
        if len(self._written) > self._KEPT_VERSIONS:
            self._written.pop(0).remove()

    def merge(self, df: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Union ``df`` with the existing rows, apply ``resolve`` and overwrite the table with the result."""
        self.replace(resolve(df.unionByName(self.read()) if self.exists() else df))

    def _progress(self) -> Location:
        return self._home / "progress"


class DatePartitionedTable(Table):
    """A table partitioned by ``date``, so that queries filtering on it benefit from partition pruning."""

    _storage_clause = f"OPTIONS (partitionOverwriteMode 'dynamic', maxRecordsPerFile '{ROWS_PER_FILE}') PARTITIONED BY (date)"

    def append(self, df: DataFrame) -> set[date]:
        """Append ``df`` and return the dates of the partitions written."""
        return self._insert(df, (), overwrite=False)

    def replace_dates(
        self, df: DataFrame, dates: Collection[date] = (), order: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, truncate any others in ``dates``, and leave the rest unchanged.

        Files are sorted by the ``order`` columns.
        """
        dates_to_truncate = set(dates) - self._insert(df, order, overwrite=True)
        for day in sorted(dates_to_truncate & self.dates()):
            nulls_sql = ", ".join(
                "NULL" for name in self.read().columns if name != "date"
            )
            partition = f"{self.catalog_name} PARTITION (date = '{day}')"
            self.spark.sql(f"INSERT OVERWRITE {partition} SELECT {nulls_sql} LIMIT 0")

    def dates(self) -> set[date]:
        """Return the dates that have a partition directory."""
        partition_names = [
            name for name in self._current("data").names() if name.startswith("date=")
        ]
        return {
            date.fromisoformat(name.removeprefix("date=")) for name in partition_names
        }

    def _insert(
        self, df: DataFrame, order: Collection[str], overwrite: bool
    ) -> set[date]:
        self.create(df.schema)
        observation = Observation()
        # Rebalance so that small partitions produce a single file and large ones are split across tasks.
        rebalanced_df = df.select(self.read().columns).hint("rebalance", "date")
        observed_df = rebalanced_df.observe(
            observation, F.collect_set("date").cast("array<string>").alias("dates")
        )
        observed_df.sortWithinPartitions("date", *order).write.insertInto(
            self.catalog_name, overwrite
        )
        return set(map(date.fromisoformat, observation.get["dates"]))

    def _declare(self, columns_ddl: str, location_sql: str) -> None:
        super()._declare(columns_ddl, location_sql)
        self.spark.catalog.recoverPartitions(self.catalog_name)
