"""Command-line interface: ``python -m axlewatch <command>``, or ``spark-submit`` with ``axlewatch/__main__.py``."""

import argparse
import os
import signal
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DIMENSIONS
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.jobs import all_jobs, with_time_overrides
from axlewatch.plans.backfill import merge_archive, recover_from_raw
from axlewatch.plans.recorder import record
from axlewatch.plans.refresh import (
    RefreshSettings,
    rebuild,
    refresh,
    require_full_history,
)
from axlewatch.plans.retention import prepare_raw_partition_expiry
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.quality.drills import FAULT_SEED, publish, with_faults
from axlewatch.session import build_session
from axlewatch.sources.landing import LandingArea
from axlewatch.sources.messages import MessageFolder, MessageLog, Topic
from axlewatch.sources.recording import Recording
from axlewatch.storage.streams import ProgressTotals, QueryGroup
from axlewatch.streaming.monitors import MONITORS, reset_monitors, watch

Arguments = argparse.Namespace


def _build_message_log(args: Arguments) -> MessageLog:
    if args.messages:
        return MessageFolder(args.messages)
    topic = Topic.from_environment(os.environ)
    if topic is None:
        raise SystemExit(
            "give --messages, or name a topic in the AXLEWATCH_BROKER_ environment variables"
        )
    return replace(
        topic, min_partitions=args.min_partitions, max_per_batch=args.max_per_batch
    )


def _bounds(args: Arguments) -> Bounds:
    return Bounds(tuple(args.speed), tuple(args.engine_temp), args.validate_first)


def _build_warehouse(spark: SparkSession, args: Arguments) -> FleetWarehouse:
    warehouse = FleetWarehouse(spark, args.target, args.schema_prefix)
    if not warehouse.raw.exists():
        raise SystemExit(
            f"{args.target} holds no tables yet; run the refresh command first"
        )
    return warehouse


def _await_termination(queries: QueryGroup, continuous: bool) -> None:
    """Wait for the queries to terminate or, in continuous mode, for SIGINT or SIGTERM."""
    stop_event = Event()
    if continuous:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    queries.wait(stop_event)


def _print_progress(totals: ProgressTotals) -> None:
    for table, (input_rows, late_rows, watermark) in totals.by_table.items():
        watermark_info = (
            f", {late_rows} late, watermark at {watermark.isoformat()}"
            if watermark
            else ""
        )
        print(f"{table}: {input_rows} rows read{watermark_info}")


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Update all eight tables from new messages and CSV files."""
    settings = RefreshSettings(
        _build_message_log(args),
        args.landing,
        args.target,
        args.schema_prefix,
        bounds=_bounds(args),
        latest_lines=args.latest_lines,
        continuous=args.continuous,
        interval=args.interval,
        summary_interval=args.summary_interval,
    )
    with ProgressTotals(spark) as totals:
        run = refresh(spark, settings)
        _await_termination(run, args.continuous)
    _print_progress(totals)
    run.warehouse.rule_totals().filter(F.col("run_id") == run.warehouse.run_id).show(
        truncate=False
    )
    run.warehouse.inventory().show(truncate=False)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Update the live monitors from the tables."""
    trigger_interval = args.interval if args.continuous else None
    landing = LandingArea(spark, args.landing)
    with ProgressTotals(spark) as totals:
        _await_termination(
            watch(
                _build_warehouse(spark, args),
                landing,
                args.only,
                _bounds(args),
                trigger_interval,
            ),
            args.continuous,
        )
    _print_progress(totals)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the derived tables from the raw table and reset the monitors."""
    warehouse = _build_warehouse(spark, args)
    require_full_history(warehouse)
    reset_monitors(warehouse)
    rebuild(warehouse, _bounds(args), args.latest_lines)


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Expire old raw table partitions and print their directories, which can then be deleted."""
    for partition_dir in prepare_raw_partition_expiry(
        _build_warehouse(spark, args),
        datetime.now(UTC).date(),
        args.days_kept,
        _bounds(args),
    ):
        print(partition_dir)


def _recover(spark: SparkSession, args: Arguments) -> None:
    """Add readings that arrived late or had an unparseable timestamp to the clean table."""
    for cause, recovered_count in recover_from_raw(
        _build_warehouse(spark, args), _bounds(args), args.since
    ).items():
        print(f"{cause}: {recovered_count} readings recovered")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Add a recording's archived readings to the clean table."""
    warehouse = _build_warehouse(spark, args)
    bounds = _bounds(args)
    warehouse.clean.pin("bounds", str(bounds))
    print(
        f"{merge_archive(warehouse, Recording(spark, args.recording).clean_archive(bounds))} readings added"
    )


def _record(spark: SparkSession, args: Arguments) -> None:
    """Snapshot the raw table and landing files as a new recording to use as job input."""
    record(
        _build_warehouse(spark, args),
        LandingArea(spark, args.landing),
        args.recording,
        args.since,
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Send a recording's archived readings as messages."""
    publish(
        with_faults(
            Recording(spark, args.recording).archive(), args.fault_ratio, args.seed
        ),
        _build_message_log(args),
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a recording's vehicle and driver dimensions as CSV files."""
    for dimension in DIMENSIONS:
        LandingArea(spark, args.landing).export(
            dimension, Recording(spark, args.recording).table(dimension.name)
        )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a job over a recording."""
    result = with_time_overrides(all_jobs()[args.job], args.at)(spark, args.recording)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the options shared by multiple commands."""
    parent_parsers = defaultdict(lambda: argparse.ArgumentParser(add_help=False))

    def add_option(group: str, name: str, help_text: str, **kwargs: object) -> None:
        parent_parsers[group].add_argument(name, help=help_text, **kwargs)

    add_option(
        "recording",
        "--recording",
        "folder with the raw inputs as Parquet",
        required=True,
    )
    add_option(
        "messages",
        "--messages",
        "message folder; without it, the topic that the environment names",
    )
    add_option(
        "messages",
        "--min-partitions",
        "least number of tasks that read a topic",
        type=int,
    )
    add_option(
        "messages",
        "--max-per-batch",
        "most messages of a topic in one micro-batch",
        type=int,
    )
    add_option(
        "landing",
        "--landing",
        "folder above the vehicles/ and drivers/ CSV folders",
        required=True,
    )
    add_option(
        "target", "--target", "folder for the tables and their progress", required=True
    )
    add_option(
        "target", "--schema-prefix", "text to put before each schema's name", default=""
    )
    for name, default in (
        ("--speed", DEFAULT_BOUNDS.speed),
        ("--engine-temp", DEFAULT_BOUNDS.engine_temp),
    ):
        add_option(
            "bounds",
            name,
            "valid range",
            nargs=2,
            type=float,
            default=default,
            metavar=("LOW", "HIGH"),
        )
    add_option(
        "bounds",
        "--validate-first",
        "validate strictly, and before deduplicating",
        action="store_true",
    )
    add_option(
        "lines",
        "--latest-lines",
        "use only the latest line of each vehicle and driver",
        action="store_true",
    )
    add_option(
        "streams", "--continuous", "keep running until interrupted", action="store_true"
    )
    add_option(
        "streams",
        "--interval",
        "seconds between micro-batches",
        type=_parse_seconds,
        default=RefreshSettings.interval,
    )
    add_option(
        "since",
        "--since",
        "use only the messages that the broker took from this time on",
        type=_parse_datetime,
    )
    return dict(parent_parsers)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="axlewatch", description="Vehicle telemetry on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *group_names: str
    ) -> argparse.ArgumentParser:
        parents = [parent_parsers[group] for group in group_names]
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command(
        "refresh",
        _refresh,
        "messages",
        "landing",
        "target",
        "bounds",
        "lines",
        "streams",
    ).add_argument(
        "--summary-interval",
        type=_parse_seconds,
        default=RefreshSettings.summary_interval,
        help="seconds between summaries",
    )
    add_command("watch", _watch, "landing", "target", "bounds", "streams").add_argument(
        "--only",
        nargs="+",
        choices=MONITORS,
        default=MONITORS,
        help="the monitors to run; by default all",
    )
    add_command("rebuild", _rebuild, "target", "bounds", "lines")
    add_command("expire", _expire, "target", "bounds").add_argument(
        "--days-kept",
        type=int,
        required=True,
        help="number of broker dates to keep, today included",
    )
    add_command("recover", _recover, "target", "bounds", "since")
    add_command("backfill", _backfill, "recording", "target", "bounds")
    add_command("record", _record, "landing", "target", "recording", "since")
    add_command("export", _export, "recording", "landing")

    publish_parser = add_command("publish", _publish, "recording", "messages")
    publish_parser.add_argument(
        "--fault-ratio", type=float, default=0, help="share of readings to corrupt"
    )
    publish_parser.add_argument(
        "--seed",
        type=int,
        default=FAULT_SEED,
        help="decides which readings are corrupted",
    )

    subparsers.add_parser("list", help="Show the jobs.")
    run_parser = add_command("run", _run, "recording")
    run_parser.add_argument(
        "job",
        choices=all_jobs(),
        metavar="JOB",
        help="a name that the list command shows",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--at",
        type=_parse_datetime,
        nargs="+",
        default=[],
        help="the job's report time, end of training, or load cuts",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command using ``spark``, building a session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
    else:
        args.action(spark or build_session(args.local), args)
