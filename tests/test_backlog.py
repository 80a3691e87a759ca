"""Tests for the initial backfill from the raw table: rows scanned and parity with the streaming output."""

import json
from datetime import datetime, timedelta

import pytest

from axlewatch.fleet.dimensions import VEHICLES
from axlewatch.fleet.readings import BROKER_ORDER, clean, parse_messages, rejected
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.plans import flows
from axlewatch.plans.list_loads import append_dimension
from axlewatch.plans.refresh import rebuild
from axlewatch.sources.messages import MESSAGE_SCHEMA
from axlewatch.storage import scratch
from axlewatch.storage.files import Location
from axlewatch.storage.streams import ProgressTotals, await_queries, session_settings
from axlewatch.storage.tables import BatchAppendTable, StreamTable
from tests.costs import scanned
from tests.support import (
    NOON,
    FakeBroker,
    assert_rows,
    at,
    make_df,
    make_reading,
    to_sorted_tuples,
    vehicles_frame,
)


@pytest.fixture
def broker(spark, tmp_path):
    return FakeBroker(spark, tmp_path / "messages")


def _ingest(warehouse, broker):
    await_queries(
        flows.start_ingest(warehouse, broker.folder.read_stream(warehouse.spark))
    )


def _send_at(broker, *messages):
    """Deliver ``messages``, given as (offset, partition, broker timestamp, synthetic reading) tuples."""
    rows = [
        (*position, json.dumps(reading, default=datetime.isoformat).encode())
        for *position, reading in messages
    ]
    broker.folder.deliver(make_df(broker.spark, rows, MESSAGE_SCHEMA))


def _send_edge_case_messages(broker):
    # The corrupt readings and payloads are synthetic test data.
    broker.send(
        make_reading("a", at(0), speed=999.0),
        make_reading("a", at(0)),
        make_reading("a", at(1)),
        make_reading("a", at(1), engine_temp=999.0),
        make_reading("a", at(2), speed=None),
        make_reading(None, at(3)),
        make_reading("a", None),
        make_reading("", at(4)),
        make_reading("b", at(59), speed=999.0),
        make_reading("b", at(59)),
        make_reading("b", at(60)),
        broker_ts=at(60),
    )
    malformed = [
        (offset, 1, NOON, payload) for offset, payload in enumerate([None, b"", b"{"])
    ]
    broker.folder.deliver(make_df(broker.spark, malformed, MESSAGE_SCHEMA))
    broker.folder.deliver(broker.folder.read(broker.spark))


def _assert_silver_matches_raw(warehouse, bounds=DEFAULT_BOUNDS):
    parsed = parse_messages(flows.read_raw_messages(warehouse)).select(
        *flows.CLEAN_COLUMNS, *BROKER_ORDER
    )
    deduplicated = clean(parsed.filter(bounds.admits()), BROKER_ORDER, bounds)
    assert_rows(
        warehouse.clean.read(), to_sorted_tuples(deduplicated.drop(*BROKER_ORDER))
    )
    assert_rows(
        warehouse.quarantine.read(),
        to_sorted_tuples(rejected(parsed, bounds).drop(*BROKER_ORDER)),
    )


@pytest.mark.parametrize(
    "bounds", [DEFAULT_BOUNDS, Bounds(validate_first=True)], ids=["default", "strict"]
)
def test_rebuild_quarantines_all_invalid_duplicates_without_extra_scan(
    spark, warehouse, broker, bounds
):
    _send_edge_case_messages(broker)
    _ingest(warehouse, broker)
    append_dimension(
        warehouse, VEHICLES, vehicles_frame(spark, {"device_id": "a"}), "listed"
    )
    with ProgressTotals(spark) as totals:
        rebuild(warehouse, bounds)
    _assert_silver_matches_raw(warehouse, bounds)
    (stream_stats,) = [
        stats
        for name, stats in totals.by_table.items()
        if "quarantine" in name and "first run" not in name
    ]
    assert stream_stats.input_rows == 0

    broker.send(
        make_reading("b", at(59)),
        make_reading("b", at(61)),
        make_reading(None, at(61)),
        broker_ts=at(61),
    )
    _ingest(warehouse, broker)
    flows.catch_up_silver(warehouse, bounds)
    _assert_silver_matches_raw(warehouse, bounds)


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
def test_failed_quarantine_backfill_is_retried_with_new_messages(
    warehouse, broker, monkeypatch, stored
):
    start_sink = StreamTable._start_sink

    def failing_start_sink(table, writer):
        if stored:
            await_queries(start_sink(table, writer))
        raise OSError("broke off")

    broker.send(make_reading("a", at(0)), make_reading(None, at(1)))
    _ingest(warehouse, broker)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broke off"):
        patch.setattr(StreamTable, "_start_sink", failing_start_sink)
        flows.catch_up_silver(warehouse)
    broker.send(make_reading("a", at(30)), make_reading(None, at(31)))
    _ingest(warehouse, broker)
    flows.catch_up_silver(warehouse)
    _assert_silver_matches_raw(warehouse)


def test_quarantines_new_rejects_after_backfill_without_rejects(warehouse, broker):
    for message in (make_reading("a", at(0)), make_reading(None, at(1))):
        broker.send(message)
        _ingest(warehouse, broker)
        flows.catch_up_silver(warehouse)
        _assert_silver_matches_raw(warehouse)


def test_streams_materialized_result_from_path_with_special_characters(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda _: Location(spark, str(tmp_path / "100% shared")),
    )
    table = StreamTable(warehouse, "bronze.numbers", "Some numbers.")
    await_queries(
        table.append_stream(scratch.as_stream(scratch.materialize(spark.range(3))))
    )
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_backfill_scans_raw_and_deduplicated_rows_once_each(spark, warehouse, broker):
    yesterday = NOON - timedelta(days=1)
    _send_at(
        broker,
        *[
            (9000 + i, 1, yesterday, make_reading(f"old{i}", yesterday))
            for i in range(300)
        ],
    )
    broker.send(
        *[make_reading("a", at(seconds=second)) for second in range(300)],
        broker_ts=at(5),
    )
    _ingest(warehouse, broker)
    broker.send(make_reading("a", at(60)), broker_ts=at(60))
    _ingest(warehouse, broker)
    with session_settings(
        spark, {"spark.sql.parquet.filterPushdown.timestamp": "false"}
    ), scanned(spark) as reads:
        flows.catch_up_silver(warehouse)
    assert 2 * 601 <= reads.rows < 2 * 601 + 10
    _assert_silver_matches_raw(warehouse)


def test_dedup_state_includes_recent_readings_regardless_of_log_position(
    warehouse, broker
):
    recent = [make_reading(device, at(59)) for device in "abcd"]
    positions = [
        (7000, 0, NOON - timedelta(days=2)),
        (3, 1, at(60)),
        (None, 2, at(60)),
        (9000, 0, at(60)),
    ]
    _send_at(
        broker,
        (1, 0, NOON, make_reading("a", at(0))),
        *[(*pos, reading) for pos, reading in zip(positions, recent)],
    )
    for _ in range(2):
        _ingest(warehouse, broker)
        flows.catch_up_silver(warehouse)
        assert warehouse.clean.read().count() == 5
        _assert_silver_matches_raw(warehouse)
        broker.send(*[reading | {"speed": 1.0} for reading in recent], broker_ts=at(61))


def test_first_batch_retry_is_idempotent_when_an_earlier_duplicate_arrives(
    warehouse, broker, monkeypatch
):
    append = BatchAppendTable.append

    def append_and_fail(table, df, label):
        append(table, df, label)
        if label == "stream-0000000000":
            raise OSError("broke off")

    broker.send(make_reading("a", at(0)))
    _ingest(warehouse, broker)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broke off"):
        patch.setattr(BatchAppendTable, "append", append_and_fail)
        flows.catch_up_silver(warehouse)
    broker.send(make_reading("a", at(0)), broker_ts=at(-1))
    _ingest(warehouse, broker)
    flows.catch_up_silver(warehouse)
    assert_rows(warehouse.clean.read().select("ts"), [(at(0),)])
