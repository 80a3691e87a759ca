"""Merges, upserts and partition rewrites give the same result when rerun or applied out of order."""

from datetime import datetime

from axlewatch.fleet.readings import parse_messages
from axlewatch.plans.backfill import merge_archive, replay_invalid_timestamps
from axlewatch.plans.by_date import (
    IncrementalSummary,
    backfill_health,
    compact_readings,
)
from axlewatch.plans.flows import with_ingested_at
from axlewatch.plans.vehicle_history import CurrentVehicles, VehicleHistory
from axlewatch.sources.recording import SCHEMAS
from tests.support import (
    NOON,
    FakeBroker,
    assert_rows,
    at,
    make_df,
    make_reading,
    readings_frame,
    vehicles_frame,
)

NEXT_DAY = at(24 * 60)
MARCH_DATES = [datetime(2025, 3, day) for day in range(1, 5)]


def test_merge_archive_is_idempotent_and_insert_only(spark, warehouse):
    warehouse.clean.append(
        with_ingested_at(readings_frame(spark, [make_reading("a", at(0), speed=1.0)])),
        "stream",
    )
    archive_df = with_ingested_at(
        readings_frame(
            spark,
            [make_reading("a", at(0), speed=2.0), make_reading("a", at(1), speed=3.0)],
        )
    )
    assert [merge_archive(warehouse, archive_df) for _ in range(2)] == [1, 0]
    assert_rows(warehouse.clean.read().select("speed"), [(1.0,), (3.0,)])


def test_duplicate_message_with_invalid_timestamp_is_recovered_once(
    spark, warehouse, tmp_path
):
    warehouse.clean.append(
        with_ingested_at(readings_frame(spark, [make_reading("b", at(0))])), "stream"
    )
    broker = FakeBroker(spark, tmp_path)
    broker.send(
        make_reading("a", "no fix"),
        make_reading("a", "no fix", speed=1.0),
        make_reading("b", None),
        broker_ts=at(0),
    )
    broker.send(
        make_reading("a", "no fix"),
        make_reading("c", None, speed=-1.0),
        broker_ts=at(1),
    )
    parsed_df = with_ingested_at(parse_messages(broker.folder.read(spark)))
    assert_rows(
        replay_invalid_timestamps(warehouse, parsed_df).select(
            "device_id", "ts", "speed"
        ),
        [("a", at(0), 50.0)],
    )
    assert replay_invalid_timestamps(warehouse, parsed_df).isEmpty()
    assert warehouse.clean.read().count() == 2


def test_incremental_load_recomputes_or_clears_only_affected_partitions(
    spark, warehouse
):
    daily_summary = IncrementalSummary(warehouse)
    vehicles_df = vehicles_frame(spark, {"device_id": "a"})

    def apply_batch(*readings):
        return daily_summary.apply(
            make_df(spark, readings, SCHEMAS["sensor_readings"]), vehicles_df
        )

    for _ in range(2):
        apply_batch(
            make_reading("a", NOON, reading_id=5),
            make_reading("a", NEXT_DAY, reading_id=6),
        )
    assert_rows(daily_summary.summary.read().select("readings"), [(1,), (1,)])
    next_day_files = {
        path
        for path in daily_summary.summary.read().inputFiles()
        if str(NEXT_DAY.date()) in path
    }
    assert apply_batch(make_reading("a", NOON, reading_id=1, speed=-1.0)) == {
        NOON.date()
    }
    assert_rows(daily_summary.summary.read().select("date"), [(NEXT_DAY.date(),)])
    assert next_day_files and next_day_files <= set(
        daily_summary.summary.read().inputFiles()
    )


def test_incremental_load_supports_pre_gregorian_dates(spark, warehouse):
    timestamps = [datetime(1, 1, 1), datetime(1582, 10, 10)]
    batch_df = make_df(
        spark,
        [make_reading("a", ts, reading_id=ts.year) for ts in timestamps],
        SCHEMAS["sensor_readings"],
    )
    daily_summary = IncrementalSummary(warehouse)
    assert daily_summary.apply(batch_df, vehicles_frame(spark, {"device_id": "a"})) == {
        ts.date() for ts in timestamps
    }
    assert_rows(
        daily_summary.summary.read().select("date"), [(ts.date(),) for ts in timestamps]
    )


def test_backfill_and_compaction_overwrite_only_affected_partitions(spark, warehouse):
    for batch in (
        [make_reading("a", NOON), make_reading("a", NEXT_DAY)],
        [make_reading("b", NOON)],
    ):
        tables = [
            rewrite(warehouse, readings_frame(spark, batch))
            for rewrite in (backfill_health, compact_readings)
        ]
    for table in tables:
        assert_rows(
            table.read().select("device_id", "date"),
            [("b", NOON.date()), ("a", NEXT_DAY.date())],
        )
        assert len(table.read().inputFiles()) == 2


def test_upsert_keeps_latest_vehicle_record_regardless_of_load_order(spark, warehouse):
    newer_df = vehicles_frame(
        spark,
        {"device_id": "a", "depot": None, "landed_at": MARCH_DATES[1]},
        {"device_id": None},
    )
    older_df = vehicles_frame(
        spark, {"device_id": "a", "landed_at": MARCH_DATES[0]}, {"device_id": ""}
    )
    current_vehicles = CurrentVehicles(warehouse)
    for batch_df in (newer_df, older_df, older_df):
        current_vehicles.apply(batch_df)
    assert_rows(
        current_vehicles.table.read().select("device_id", "depot"),
        [("a", None), ("", "Quay")],
    )
    assert_rows(
        warehouse.rule_log.read().select("passed", "failed"), [(1, 1), (2, 0), (2, 0)]
    )


def test_late_arriving_record_splits_existing_scd2_version(spark, warehouse):
    def make_updates_df(*rows):
        return vehicles_frame(
            spark,
            *[dict(zip(("device_id", "depot", "landed_at"), row)) for row in rows]
        )

    history = VehicleHistory(warehouse)
    history.apply(
        make_updates_df(
            ("a", "Quay", MARCH_DATES[0]),
            ("a", "Quay", MARCH_DATES[2]),
            ("b", "Hill", MARCH_DATES[0]),
        )
    )
    history.apply(
        make_updates_df(
            ("a", None, MARCH_DATES[1]),
            ("a", "Quay", MARCH_DATES[0]),
            ("a", "Quay", MARCH_DATES[3]),
        )
    )
    assert_rows(
        history.table.read().select(
            "device_id", "version_no", "depot", "valid_from", "valid_to"
        ),
        [
            ("a", 1, "Quay", MARCH_DATES[0], MARCH_DATES[1]),
            ("a", 2, None, MARCH_DATES[1], MARCH_DATES[2]),
            ("a", 3, "Quay", MARCH_DATES[2], None),
            ("b", 1, "Hill", MARCH_DATES[0], None),
        ],
    )
