"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from axlewatch.storage.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="axlewatch-")


def shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Location(spark, _local_folder())


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty scratch directory on shared storage."""
    return ManagedFolder(shared_folder(spark), label)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit, so streaming jobs do not fill shared storage."""
    scoped_dirs: list[ManagedFolder] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    The files are deleted when the enclosing ``scratch_scope`` ends, or at application exit if there is none.
    """
    scratch_dir = create_scratch_folder(rows.sparkSession, "step")
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    rows.write.mode("append").parquet(str(scratch_dir))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(scratch_dir))


def as_stream(materialized_df: DataFrame) -> DataFrame:
    """Read a result of ``materialize`` as a stream that emits all rows in one micro-batch."""
    source_dir = materialized_df.inputFiles()[0].rpartition("/")[0]
    return materialized_df.sparkSession.readStream.schema(
        materialized_df.schema
    ).parquet(unquote(source_dir))


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named ``aggregates`` over all rows in the same Spark job."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return materialize(observed_df), observation.get


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition``, or all rows by default."""
    df, metrics = materialize_with_metrics(
        rows, count=F.count("*") if condition is None else F.count_if(condition)
    )
    return df, metrics["count"]
