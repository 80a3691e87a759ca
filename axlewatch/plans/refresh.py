"""Pipeline entry point: refresh all eight tables, once or continuously, or rebuild them."""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from axlewatch.fleet.dimensions import DIMENSIONS
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.plans import flows
from axlewatch.plans.list_loads import start_dimension_load
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.landing import LandingArea
from axlewatch.storage.streams import QueryGroup, await_queries


class MessageSource(Protocol):
    """A streaming source of messages, such as a ``Topic`` or a ``MessageFolder``."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream with the columns ``payload``, ``broker_ts``, ``msg_partition`` and ``msg_offset``."""


@dataclass(frozen=True)
class RefreshSettings:
    """Sources, target and execution mode of a refresh.

    With ``latest_lines``, alerts and the summary use only the latest record for each vehicle and driver.
    ``interval`` and ``summary_interval`` are trigger intervals for continuous mode. The summary has its own because
    it scans the whole clean table each time. ``stream_settings`` are SQL settings applied only to streaming queries.
    """

    messages: MessageSource
    landing: str
    target: str
    schema_prefix: str = ""
    bounds: Bounds = DEFAULT_BOUNDS
    latest_lines: bool = False
    continuous: bool = False
    interval: timedelta = timedelta(seconds=10)
    summary_interval: timedelta = timedelta(minutes=10)
    stream_settings: Mapping[str, str] | None = None


class Refresh(QueryGroup):
    """The streaming queries of one refresh, in dependency order, and their target warehouse."""

    def __init__(self, warehouse: FleetWarehouse):
        super().__init__()
        self.warehouse = warehouse


def refresh(spark: SparkSession, settings: RefreshSettings) -> Refresh:
    """Update every table from the messages and CSV files that have arrived since the last refresh.

    A triggered refresh blocks until it completes and raises the error of any table that fails. A
    continuous refresh processes the backlog and returns with its queries still running; call ``wait`` or
    ``stop`` on the result. Checkpoints are stored with the tables, so an interrupted refresh is safe to rerun.
    """
    warehouse = FleetWarehouse(
        spark, settings.target, settings.schema_prefix, settings.stream_settings
    )
    landing = LandingArea(spark, settings.landing)
    interval = settings.interval if settings.continuous else None
    messages = settings.messages.read_stream(spark)
    with ExitStack() as cleanup_on_failure:
        run = cleanup_on_failure.enter_context(Refresh(warehouse))
        dimension_queries = [
            run.add(
                start_dimension_load(warehouse, dim, landing.read_stream(dim), interval)
            )
            for dim in DIMENSIONS
        ]
        await_queries(flows.start_ingest(warehouse, messages))
        flows.catch_up_silver(warehouse, settings.bounds)

        # Missed alerts are not backfilled, so dimensions must be loaded before the first reading is evaluated.
        if settings.continuous:
            QueryGroup(*dimension_queries).catch_up()
            run.add(flows.start_ingest(warehouse, messages, interval))
            run.add(
                flows.build_cleaning_flow(
                    warehouse, flows.read_raw_stream(warehouse), settings.bounds
                ).start(interval)
            )
            run.add(
                flows.start_quarantine(
                    warehouse,
                    flows.read_raw_stream(warehouse),
                    settings.bounds,
                    interval,
                )
            )
        else:
            await_queries(*dimension_queries)
        run.add(flows.start_health(warehouse, interval))
        run.add(flows.start_alerts(warehouse, interval, settings.latest_lines))
        flows.recompute_summary(warehouse, settings.latest_lines)
        if settings.continuous:
            run.add(
                flows.start_summary(
                    warehouse, settings.summary_interval, settings.latest_lines
                )
            )
        else:
            run.wait()
        cleanup_on_failure.pop_all()
    return run


def rebuild(
    warehouse: FleetWarehouse, bounds: Bounds, latest_lines: bool = False
) -> None:
    """Rebuild the clean, quarantine and summary tables from the raw table using ``bounds``.

    The raw and dimension tables are unchanged, and no refresh may run concurrently. The health and alert tables
    are also rebuilt if they exist, since they would otherwise treat every reading as new. Readers see
    the old tables until all new ones are complete. Readings merged from an archive or from
    quarantine must be merged again, and monitors must be reset first.
    """
    require_full_history(warehouse)
    staging = warehouse.next_run(warehouse.run_id)
    start_by_table = {
        staging.health: flows.start_health,
        staging.alerts: partial(flows.start_alerts, latest_lines=latest_lines),
    }
    downstream = {
        table: start for table, start in start_by_table.items() if table.exists()
    }
    with staging.redrafting(
        staging.clean, staging.quarantine, staging.summary, *downstream
    ), QueryGroup() as queries:
        flows.catch_up_silver(staging, bounds)
        for start in downstream.values():
            queries.add(start(staging))
        flows.recompute_summary(staging, latest_lines)
        queries.wait()


def require_full_history(warehouse: FleetWarehouse) -> None:
    """Raise ``ValueError`` if raw partitions have expired, since a rebuild would lose their readings."""
    if warehouse.raw.noted(flows.INCOMPLETE):
        raise ValueError(
            f"days of {warehouse.raw.name} have expired, and a rebuild would lose their readings"
        )
