"""Export the vehicle and driver dimensions to CSV, and parse and load hand-edited CSV files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewatch.fleet.dimensions import DIMENSIONS, VEHICLES, Dimension
from axlewatch.operators.csv_records import (
    explode_csv_records,
    infer_column_types,
    read_by_header,
)
from axlewatch.operators.dedup import first_per_key
from axlewatch.operators.expectations import enforce_expectations
from axlewatch.plans.list_loads import (
    count_stored_and_rescued_values,
    start_dimension_load,
)
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.landing import LandingArea
from axlewatch.sources.recording import Recording
from axlewatch.sources.replay import DailyReplay
from axlewatch.storage.scratch import create_scratch_folder
from axlewatch.storage.streams import await_queries
from axlewatch.storage.tables import BatchAppendTable, Warehouse


class CsvDimensionLoader:
    """Loads each hand-edited CSV file of a dimension exactly once, tolerating schema drift."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self.dimension = dimension
        self.table = BatchAppendTable(
            warehouse,
            f"silver.{dimension.name}_edited",
            "Records of hand-edited files.",
        )
        self.loaded = BatchAppendTable(
            warehouse, f"ops.{dimension.name}_files", "The files that have been loaded."
        )

    def start_loading(self, uploads: DataFrame) -> StreamingQuery:
        """Load new files from a stream of ``uploads``, keeping only the first upload of each file name."""
        order_by = ("landed_at", "file_id")

        def load_batch(batch: DataFrame, batch_label: str) -> None:
            files = first_per_key(batch, ["file_name"], order_by)
            if self.loaded.exists():
                files = files.join(self.loaded.read(), "file_name", "left_anti")
            # Write records first: if the job fails between the writes, the retry still sees these files as new.
            self.table.append(self._records(files), batch_label)
            self.loaded.append(files.select("file_name", *order_by), batch_label)

        dimension_uploads = uploads.filter(
            F.col("folder") == self.dimension.name
        ).select("file_name", *order_by, "csv_text")
        self.table.create(self._records(dimension_uploads).schema)
        return self.table.follow(dimension_uploads, load_batch)

    def _records(self, files: DataFrame) -> DataFrame:
        records = read_by_header(files, self.dimension.types, "file_name")
        return enforce_expectations(
            records.select("file_name", "line.*", "rescued_values"),
            self.dimension.expectations(),
        )


def export_dimensions_csv(
    spark: SparkSession, data_dir: str, num_exports: int = 2
) -> DataFrame:
    """Export both dimensions to a landing area and return every record found there with its header.

    The export runs ``num_exports`` times to simulate a schedule; each run overwrites the previous one.
    """
    recording = Recording(spark, data_dir)
    landing = LandingArea(spark, str(create_scratch_folder(spark, "landing")))
    for _ in range(num_exports):
        for dimension in DIMENSIONS:
            landing.export(dimension, recording.table(dimension.name))
    files = reduce(DataFrame.unionByName, map(landing.read_texts, DIMENSIONS))
    return (
        explode_csv_records(files, "folder")
        .filter(F.col("record_no") > 0)
        .select("folder", "header", "record")
    )


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of each landing folder from all of its uploads."""
    return infer_column_types(Recording(spark, data_dir).uploads())


def csv_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return vehicle records from hand-edited uploads; ``rescued`` flags those with rescued values."""
    loader = CsvDimensionLoader(Warehouse.fresh(spark), VEHICLES)
    await_queries(
        loader.start_loading(Recording(spark, data_dir).stream("landing_files"))
    )
    return (
        loader.table.read()
        .withColumn("rescued", F.size("rescued_values") > 0)
        .drop("rescued_values")
    )


def refresh_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hand-edited uploads day by day, as a refresh does, and count stored and rescued values.

    As in a landing folder, an upload that reuses a file name is ignored.
    """
    warehouse = FleetWarehouse.fresh(spark)
    first_uploads = first_per_key(
        Recording(spark, data_dir).uploads(),
        ["folder", "file_name"],
        ["landed_at", "file_id"],
    )
    replay = DailyReplay(first_uploads, "landed_at")

    def load_dimensions(run: FleetWarehouse) -> None:
        await_queries(
            *[
                start_dimension_load(
                    run, dim, replay.stream.filter(F.col("folder") == dim.name)
                )
                for dim in DIMENSIONS
            ]
        )

    load_dimensions(warehouse)
    for day in replay.days():
        load_dimensions(warehouse.next_run(day.isoformat()))
    return reduce(
        DataFrame.unionByName,
        [count_stored_and_rescued_values(warehouse, dim) for dim in DIMENSIONS],
    )
