"""Tests that restart each streaming monitor between batches of synthetic readings."""

from datetime import datetime, timedelta
from uuid import uuid4

import pytest

from axlewatch.storage.streams import QueryGroup, await_queries
from axlewatch.storage.tables import StreamTable
from axlewatch.streaming.alerts import AlertLeadUpMonitor, NotificationMonitor
from axlewatch.streaming.latest_state import LatestState
from axlewatch.streaming.validate_first import ValidateFirstFlow
from axlewatch.streaming.windows import (
    DEPOT_HEALTH,
    OFFLINE_EVENTS,
    TRIPS,
    failure_windows,
    finished_trips,
    offline_events,
    start_depot_health,
)
from tests.support import (
    FakeBroker,
    assert_rows,
    at,
    make_reading,
    readings_frame,
    vehicles_frame,
)


@pytest.fixture
def arrive(spark, warehouse):
    """Return a function that appends readings to the clean table."""
    return lambda *readings: warehouse.clean.append(
        readings_frame(spark, readings), uuid4().hex
    )


@pytest.fixture
def run(warehouse):
    """Return a function that appends a stream to the same sink table on each call and returns the full table."""

    def run_stream(stream):
        table = StreamTable(warehouse, "gold.watched", "The monitor under test.")
        await_queries(table.append_stream(stream))
        return table.read()

    return run_stream


def _overheated_reading(device_id, ts):
    return make_reading(device_id, ts, engine_temp=120.0)


def test_open_trip_continues_after_restart(warehouse, arrive, run):
    arrive(make_reading("a", at(0), speed=10.0), make_reading("a", at(10), speed=20.0))
    assert_rows(run(finished_trips(warehouse.clean.read_stream())), [])
    arrive(
        make_reading("a", at(20), speed=60.0),
        make_reading("a", at(30, micros=1)),
        make_reading("b", at(45)),
    )
    assert_rows(
        run(finished_trips(warehouse.clean.read_stream())),
        [("a", at(0), at(20), 3, 30.0, 90.0)],
    )


def test_offline_event_is_emitted_once_watermark_exceeds_timeout(
    warehouse, arrive, run
):
    arrive(
        make_reading("a", at(-30)),
        make_reading("a", at(0), speed=7.0),
        make_reading("b", at(45, micros=999)),
    )
    assert_rows(run(offline_events(warehouse.clean.read_stream())), [])
    for ts in (at(45, micros=1000), at(70)):
        arrive(make_reading("b", ts))
        assert_rows(
            run(offline_events(warehouse.clean.read_stream())),
            [("a", at(0), at(30), 7.0)],
        )


def test_trip_continues_across_unix_epoch(warehouse, arrive):
    before = datetime(1969, 12, 31, 23, 59)
    after = datetime(1970, 1, 1, 0, 1)
    arrive(
        make_reading("unset", before),
        make_reading("unset", after),
        make_reading("b", at(0)),
    )
    readings = warehouse.clean.read_stream()
    assert_rows(
        TRIPS.run(warehouse, readings).select("start_ts", "end_ts"), [(before, after)]
    )
    assert_rows(OFFLINE_EVENTS.run(warehouse, readings).select("last_ts"), [(after,)])


def test_unmatched_device_advances_watermark_but_is_excluded_from_depot_windows(
    spark, warehouse, arrive
):
    vehicles = vehicles_frame(spark, {"device_id": "a", "depot": None})
    table = DEPOT_HEALTH.table(warehouse)
    arrive(_overheated_reading("a", at(1)))
    await_queries(*start_depot_health(warehouse, lambda: vehicles))
    assert_rows(table.read(), [])
    arrive(
        make_reading("a", at(11)),
        _overheated_reading("unlisted", at(2)),
        _overheated_reading("unlisted", at(35)),
    )
    await_queries(*start_depot_health(warehouse, lambda: vehicles))
    assert_rows(
        table.read(),
        [
            (at(-20), at(10), None, 1, 1, 120.0, 120.0),
            (at(-10), at(20), None, 2, 1, 105.0, 120.0),
        ],
    )


def test_depot_health_picks_up_new_vehicles_without_restart(spark, warehouse, arrive):
    vehicle_rows = [{"device_id": "a"}]
    arrive(make_reading("a", at(0)))
    queries = start_depot_health(
        warehouse, lambda: vehicles_frame(spark, *vehicle_rows), timedelta(seconds=0.2)
    )
    with QueryGroup(*queries) as query_group:
        vehicle_rows.append({"device_id": "new", "depot": "Hill"})
        arrive(make_reading("new", at(1)), make_reading("a", at(25)))
        query_group.catch_up()
    assert_rows(
        DEPOT_HEALTH.table(warehouse).read().select("depot", "readings"),
        [("Quay", 1), ("Hill", 1)],
    )


def test_quality_alarm_requires_failure_rate_above_ten_percent(spark, tmp_path, run):
    broker = FakeBroker(spark, tmp_path)
    for minute in (0, 10):
        broker.send(
            *[make_reading("a", datetime(2079, 1, 1))] * 9,
            make_reading("a", None),
            broker_ts=at(minute)
        )
    assert_rows(run(failure_windows(broker.folder.read_stream(spark))), [])
    broker.send(make_reading("a", at(0), speed=None), broker_ts=at(19))
    broker.send(make_reading("a", at(0)), broker_ts=at(35))
    assert_rows(
        run(failure_windows(broker.folder.read_stream(spark))),
        [(at(0), at(10), 10, 1, 0.1, False), (at(10), at(20), 11, 2, 2 / 11, True)],
    )


def test_notification_cooldown_persists_across_restarts(spark, warehouse, arrive):
    vehicles = vehicles_frame(spark, {"device_id": "a"}, {"device_id": "b"})
    for batch in (
        [_overheated_reading("a", at(9)), _overheated_reading("a", at(0))],
        [make_reading("a", at(9.5))],
        [
            _overheated_reading("a", at(-1)),
            _overheated_reading("a", at(10, micros=-1)),
            _overheated_reading("a", at(10)),
            _overheated_reading("a", at(19)),
            _overheated_reading("b", at(3)),
        ],
    ):
        arrive(*batch)
        monitor = NotificationMonitor(warehouse)
        await_queries(monitor.start(lambda: vehicles))
    assert_rows(
        monitor.table.read().select("device_id", "ts"),
        [("a", at(0)), ("a", at(10)), ("b", at(3))],
    )


def test_alert_lead_up_includes_readings_from_before_restart(spark, warehouse, arrive):
    vehicles = vehicles_frame(spark, {"device_id": "a"})
    for batch in (
        [
            _overheated_reading("a", at(0, micros=-1)),
            make_reading("a", at(0), speed=10.0),
        ],
        [make_reading("a", at(4)), _overheated_reading("a", at(5))],
    ):
        arrive(*batch)
        monitor = AlertLeadUpMonitor(warehouse)
        await_queries(monitor.start(lambda: vehicles))
    assert_rows(
        monitor.table.read(),
        [
            ("a", at(0, micros=-1), 120.0, 0, None, None),
            ("a", at(5), 120.0, 2, 30.0, 90.0),
        ],
    )


def test_old_alert_lookup_prunes_partitions_and_filters_by_device_and_time(
    spark, warehouse, arrive
):
    old_ts = datetime(2005, 1, 1, 0, 1)
    minute = timedelta(minutes=1)
    expected_keys = [
        ("a", old_ts - 3 * minute),
        ("a", old_ts),
        ("b", at(-4)),
        ("b", at(0)),
    ]
    excluded_keys = [
        ("a", old_ts - 20 * minute),
        ("b", old_ts),
        ("a", datetime(2015, 1, 1)),
        ("a", at(0)),
        ("b", at(30)),
    ]
    arrive(*[make_reading(*key) for key in expected_keys + excluded_keys])
    nearby_readings = AlertLeadUpMonitor(warehouse).nearby_readings(
        readings_frame(
            spark, [_overheated_reading("a", old_ts), _overheated_reading("b", at(0))]
        )
    )
    assert_rows(nearby_readings.select("device_id", "ts"), expected_keys)
    scanned_partitions = {
        file.split("/")[-2]
        for file in nearby_readings.inputFiles()
        if "/silver/" in file
    }
    assert scanned_partitions == {
        "date=2004-12-31",
        "date=2005-01-01",
        "date=2025-03-10",
    }
    assert warehouse.clean.read_dates([]).isEmpty()


def test_out_of_order_reading_fills_missing_state_without_overwriting(
    warehouse, arrive
):
    latest_reading = make_reading("a", at(10), speed=1.0, fuel_pct=127.5, latitude=5.0)
    for batch in (
        [latest_reading],
        [make_reading("a", at(0), fuel_pct=40.0), latest_reading],
    ):
        arrive(*batch)
        state = LatestState(warehouse)
        await_queries(state.start(warehouse.clean.read_stream()))
    assert_rows(state.read(), [("a", at(10), 1.0, 90.0, 40.0, at(10), 5.0, 20.0)])


def test_invalid_messages_do_not_affect_deduplication_or_watermark(
    spark, warehouse, tmp_path
):
    broker = FakeBroker(spark, tmp_path)
    for batch in (
        [
            make_reading("a", datetime(2079, 1, 1)),
            make_reading("a", at(0), speed=None),
            make_reading("a", at(5)),
        ],
        [
            make_reading("a", at(0)),
            make_reading("a", at(5)),
            make_reading("a", at(5, micros=1)),
        ],
    ):
        broker.send(*batch)
        flow = ValidateFirstFlow(warehouse)
        flow.start(broker.folder.read_stream(spark)).wait()
    assert_rows(flow.clean.read().select("ts", "msg_offset"), [(at(5), 2), (at(0), 3)])
    assert_rows(
        flow.quarantine.read().select("msg_offset", "reject_reason"),
        [(0, "future_timestamp"), (1, "missing_measurement"), (5, "future_timestamp")],
    )
