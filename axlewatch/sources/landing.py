"""Landing zone with one directory of CSV files, each with a header row, per dimension."""

from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import UPLOAD_ORDER, Dimension
from axlewatch.functions.clock import floor_div
from axlewatch.operators.sequences import with_global_order, with_running_totals
from axlewatch.operators.totals import count_of
from axlewatch.storage.files import Location, ManagedFolder
from axlewatch.storage.scratch import scratch_scope
from axlewatch.storage.streams import UNLIMITED_FILE_AGE_OPTIONS

# CSV files with quoted line breaks are not splittable, so keep output files small.
RECORDS_PER_FILE = 100_000

_EXPORT_TAG = "axlewatch-export"
# The writer quotes a first field that starts with the comment character. Using the quote character for
# comments avoids extra quoting, since such a field must be quoted anyway.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "comment": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _as_uploads(dimension: Dimension, files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.lit(dimension.name).alias("folder"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        # Strip the byte order mark that spreadsheets add, or it becomes part of the first column name.
        F.regexp_replace("value", "\\A\N{BYTE ORDER MARK}", "").alias("csv_text"),
    )


@dataclass(frozen=True)
class LandingArea:
    """Reads and writes dimension CSV files under ``root``.

    Headers may differ between files, and each file is read in full by a single task. Records are written
    in upload order, which is preserved by the file names and the row positions within each file.
    """

    spark: SparkSession
    root: str
    records_per_file: int = RECORDS_PER_FILE

    def folder(self, dimension: Dimension) -> Location:
        """Return the dimension's directory, creating it if needed."""
        dimension_dir = Location(self.spark, self.root) / dimension.name
        dimension_dir.make_folder()
        return dimension_dir

    def file_names(self, dimension: Dimension) -> list[str]:
        """List the dimension's file names, excluding those Spark treats as hidden."""
        return [
            name
            for name in self.folder(dimension).names()
            if not name.startswith(("_", "."))
        ]

    def read_texts(self, dimension: Dimension) -> DataFrame:
        """Return one row per file, with its ``folder``, ``file_name``, ``landed_at`` and full ``csv_text``."""
        return _as_uploads(
            dimension, self.spark.read.text(str(self.folder(dimension)), wholetext=True)
        )

    def read_stream(self, dimension: Dimension) -> DataFrame:
        """Stream files with previously unseen names, regardless of age, using the ``read_texts`` schema."""
        reader = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        return _as_uploads(
            dimension, reader.text(str(self.folder(dimension)), wholetext=True)
        )

    def upload(self, dimension: Dimension, df: DataFrame) -> None:
        """Append ``df`` as uniquely named files."""
        self._write(dimension, df.orderBy(*UPLOAD_ORDER), f"upload-{uuid4().hex[:16]}")

    def export(self, dimension: Dimension, df: DataFrame) -> None:
        """Overwrite the previous export with ``df``, leaving all other files unchanged.

        File names are deterministic for the same records, so a refresh does not ingest them again.
        Files left over from a larger export are truncated to their header.
        """
        with scratch_scope():
            numbered_df = with_running_totals(
                *with_global_order(df, UPLOAD_ORDER), {"_line": count_of(F.lit(1))}
            )
            chunked_df = numbered_df.withColumn(
                "file", floor_div(F.col("_line") - 1, self.records_per_file)
            )
            sorted_df = chunked_df.repartition("file").sortWithinPartitions(
                "file", "_line"
            )
            written_names = self._write(dimension, sorted_df, _EXPORT_TAG, "file")
        for name in set(self.file_names(dimension)) - written_names:
            if name.startswith(f"{_EXPORT_TAG}-"):
                (self.folder(dimension) / name).write_text(
                    ",".join(dimension.columns) + "\n", replace=True
                )

    def _write(
        self,
        dimension: Dimension,
        sorted_df: DataFrame,
        prefix: str,
        *partition_by: str,
    ) -> set[str]:
        """Publish sequentially numbered files one by one with the same modification time, and return their names."""
        target_dir = self.folder(dimension)
        now = datetime.now(UTC)
        staging_dir = ManagedFolder(target_dir, "_draft")
        writer = (
            sorted_df.select(*dimension.columns, *partition_by)
            .write.mode("append")
            .partitionBy(*partition_by)
        )
        writer.options(**_WRITE_OPTIONS, maxRecordsPerFile=self.records_per_file).csv(
            str(staging_dir)
        )
        parts = sorted(
            staging_dir.matching("*/" * len(partition_by) + "part-*"),
            key=lambda p: (len(str(p)), str(p)),
        )
        names = [f"{prefix}-{index:08d}.csv" for index in range(len(parts))]
        for part, name in zip(parts, names):
            part.set_modified(now)
            part.move_to(target_dir / name, replace=True)
        staging_dir.remove()
        return set(names)
