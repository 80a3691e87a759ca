"""Retention policy for the raw table."""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.plans import flows
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.recording import Recording
from axlewatch.sources.replay import DailyReplay
from axlewatch.storage.files import Location
from axlewatch.storage.scratch import create_scratch_folder
from axlewatch.storage.streams import await_queries

_RUN_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        **dict.fromkeys(
            ("expired", "raw_rows", "clean_rows", "quarantine_rows"), pa.int64()
        ),
    }
)


def prepare_raw_partition_expiry(
    warehouse: FleetWarehouse,
    today: date,
    days_kept: int,
    bounds: Bounds = DEFAULT_BOUNDS,
) -> list[Location]:
    """Return the raw partition directories older than the last ``days_kept`` broker dates, now safe to delete.

    The clean and quarantine streams are caught up first, so no refresh may run concurrently. Raw table readers
    ignore missing files, so an interrupted deletion is harmless. Once a partition expires, rebuilds are rejected
    because they would lose its readings.
    """
    if days_kept < 1:
        raise ValueError("at least the current day must be kept")
    flows.catch_up_silver(warehouse, bounds)
    expired_partitions = [
        partition
        for day, partition in warehouse.raw.folders().items()
        if day <= today - timedelta(days_kept)
    ]
    if expired_partitions:
        warehouse.raw.pin(flows.INCOMPLETE, "yes")
    return expired_partitions


def expire_raw_messages(
    spark: SparkSession, data_dir: str, days_kept: int = 1
) -> DataFrame:
    """Ingest and clean once per broker date, delete expired raw partitions, and return row counts after each run."""
    root = create_scratch_folder(spark, "warehouse")
    warehouse = FleetWarehouse.within(spark, root)
    replay = DailyReplay(Recording(spark, data_dir).messages(), "broker_ts")
    runs = []
    for day in replay.days():
        run = warehouse.next_run(day.isoformat())
        await_queries(flows.start_ingest(run, replay.stream))
        count_before_expiry = run.raw.read().count()
        for partition in prepare_raw_partition_expiry(run, day, days_kept):
            root.remove_part(partition)
        counts = {
            f"{name}_rows": getattr(run, name).read().count()
            for name in ("raw", "clean", "quarantine")
        }
        runs.append(
            {
                "run_date": day,
                "expired": count_before_expiry - counts["raw_rows"],
                **counts,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(runs, _RUN_SCHEMA))
