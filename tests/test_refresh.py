"""End-to-end refresh tests on synthetic readings: triggered and continuous runs, restarts, failures and rebuilds."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from threading import Event, Timer

import pytest
from pyspark.sql.streaming import DataStreamWriter

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES
from axlewatch.fleet.rules import Bounds
from axlewatch.plans import flows
from axlewatch.plans.backfill import merge_archive
from axlewatch.plans.refresh import RefreshSettings, rebuild, refresh
from axlewatch.plans.retention import prepare_raw_partition_expiry
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.landing import LandingArea
from axlewatch.sources.recording import SCHEMAS
from axlewatch.storage.scratch import create_scratch_folder
from axlewatch.storage.streams import Progress, ProgressTotals, session_settings
from axlewatch.storage.tables import BatchAppendTable
from tests.support import (
    NOON,
    STATE_ON_HEAP,
    FakeBroker,
    assert_rows,
    at,
    make_df,
    make_reading,
    readings_frame,
    records,
    to_sorted_tuples,
    vehicles_frame,
)


@pytest.fixture
def broker(spark, tmp_path):
    return FakeBroker(spark, tmp_path / "messages")


@pytest.fixture
def landing(spark, tmp_path):
    landing_area = LandingArea(spark, str(tmp_path / "landing"))
    landing_area.upload(
        VEHICLES,
        vehicles_frame(
            spark, {"device_id": "a", "driver_id": "d"}, {"device_id": None}
        ),
    )
    landing_area.upload(
        DRIVERS,
        make_df(spark, [{"driver_id": "d", "name": "Made Up"}], SCHEMAS["drivers"]),
    )
    return landing_area


@pytest.fixture
def settings(warehouse, broker, landing):
    return RefreshSettings(
        broker.folder, landing.root, warehouse.root, warehouse.schema_prefix
    )


@pytest.fixture
def state_updates(monkeypatch):
    """Return a function that collects state operator metrics from all queries started since its last call."""
    queries, wrap_query = [], DataStreamWriter._sq
    monkeypatch.setattr(
        DataStreamWriter,
        "_sq",
        lambda *args: queries.append(wrap_query(*args)) or queries[-1],
    )

    def drain_metrics():
        batches = [batch for query in queries for batch in query.recentProgress]
        queries.clear()
        return [
            (batch.name, state) for batch in batches for state in batch.stateOperators
        ]

    return drain_metrics


def _get_row_counts(warehouse):
    return {
        table.table_name.partition(".")[2]: table.row_count
        for table in records(warehouse.inventory())
    }


def test_restart_preserves_dedup_state_watermarks_and_open_windows(
    spark, settings, broker, landing
):
    broker.send(
        make_reading("a", at(0), engine_temp=999.0),
        make_reading("a", at(0)),
        make_reading("b", at(25), engine_temp=120.0, latitude=95.0),
        make_reading("a", at(30), engine_temp=120.0),
    )
    first_run = refresh(spark, settings).warehouse
    assert_rows(
        first_run.rule_totals().select("run_id", "rule", "passed", "failed"),
        [
            (first_run.run_id, "valid_record", 2, 1),
            (first_run.run_id, "plausible_location", 2, 1),
            (first_run.run_id, "has_device_id", 1, 1),
            (first_run.run_id, "has_driver_id", 1, 0),
        ],
    )

    landing.upload(VEHICLES, vehicles_frame(spark, {"device_id": "b"}))
    late_reading = make_reading("a", at(20))
    on_time_reading = make_reading("a", at(20, micros=1))
    broker.send(
        late_reading,
        on_time_reading,
        make_reading("a", at(30), speed=1.0),
        make_reading("a", at(31)),
        make_reading("a", at(55)),
    )
    # Simulate a restart: under a new schema prefix, the catalog has no entries from the first run.
    restart_settings = replace(
        settings, schema_prefix=f"{settings.schema_prefix}again_"
    )
    short_history_settings = replace(
        restart_settings,
        stream_settings={"spark.sql.streaming.numRecentProgressUpdates": "1"},
    )
    with ProgressTotals(spark) as totals:
        second_run = refresh(spark, short_history_settings).warehouse
    assert totals.by_table[second_run.clean.catalog_name] == Progress(
        5, 1, at(45).replace(tzinfo=UTC)
    )
    assert_rows(
        second_run.health.read().select(
            "window_start", "device_id", "avg_engine_temp", "avg_speed", "reading_count"
        ),
        [
            (at(20), "a", 90.0, 50.0, 1),
            (at(20), "b", 120.0, 50.0, 1),
            (at(30), "a", 105.0, 50.0, 2),
        ],
    )
    assert_rows(
        second_run.alerts.read().select("device_id", "ts", "driver_name"),
        [("a", at(30), "Made Up")],
    )
    assert_rows(
        second_run.summary.read(), [(NOON.date(), "Quay", 5, 50.0, 102.0, 60.0)]
    )
    clean_ingest_times, raw_ingest_times = (
        set(to_sorted_tuples(table.read().select("ingested_at")))
        for table in (second_run.clean, second_run.raw)
    )
    assert clean_ingest_times == raw_ingest_times

    inventory_before = to_sorted_tuples(second_run.inventory())
    assert_rows(
        refresh(spark, restart_settings).warehouse.inventory(), inventory_before
    )
    quality_tiers = [table.stored_property("quality") for table in second_run.tables()]
    assert quality_tiers == [
        "bronze",
        "silver",
        "silver",
        None,
        None,
        "gold",
        "gold",
        "gold",
    ]


def test_refresh_retry_is_idempotent_after_post_write_failure(
    spark, settings, broker, monkeypatch
):
    broker.send(
        make_reading("a", at(0), engine_temp=120.0),
        make_reading("a", at(30)),
        make_reading(None, at(1)),
    )
    original_append = BatchAppendTable.append
    for failing_table in ("silver.telemetry", "gold.overheat_alerts"):

        def append_and_fail(table, rows, label, failing_table=failing_table):
            original_append(table, rows, label)
            if table.name == failing_table:
                raise OSError("broke off")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="broke off"
        ):
            patch.setattr(BatchAppendTable, "append", append_and_fail)
            refresh(spark, settings)
        assert not spark.streams.active

    warehouse = refresh(spark, settings).warehouse
    assert _get_row_counts(warehouse) == {
        "telemetry_raw": 3,
        "telemetry": 2,
        "telemetry_quarantine": 1,
        "vehicles": 1,
        "drivers": 1,
        "device_health": 1,
        "overheat_alerts": 1,
        "fleet_daily_summary": 1,
    }
    assert_rows(
        warehouse.rule_log.read()
        .filter("rule = 'valid_record'")
        .groupBy()
        .sum("passed", "failed"),
        [(2, 1)],
    )


def test_continuous_refresh_processes_new_messages_and_files(
    spark, settings, broker, landing
):
    trigger_interval = timedelta(milliseconds=200)
    with refresh(
        spark,
        replace(
            settings,
            continuous=True,
            interval=trigger_interval,
            summary_interval=trigger_interval,
        ),
    ) as run:
        landing.upload(VEHICLES, vehicles_frame(spark, {"device_id": "new"}))
        run.catch_up()
        broker.send(
            make_reading("new", at(0), engine_temp=120.0),
            make_reading("a", at(30)),
            make_reading("a", None),
        )
        run.catch_up()
        assert all(_get_row_counts(run.warehouse).values())
        assert_rows(run.warehouse.summary.read().select("readings"), [(2,)])
        stop_event = Event()
        Timer(0.1, stop_event.set).start()
        run.wait(stop_event)
        assert not spark.streams.active

    broker.send(make_reading("a", at(30)), make_reading("a", at(31)))
    assert_rows(
        refresh(spark, settings).warehouse.clean.read().select("ts"),
        [(at(0),), (at(30),), (at(31),)],
    )


def test_rebuild_applies_new_bounds_to_all_tables_downstream_of_raw(
    spark, settings, broker, monkeypatch
):
    broker.send(
        make_reading("a", at(0), engine_temp=120.0),
        make_reading("a", at(1), engine_temp=150.0),
        make_reading("a", at(40)),
    )
    warehouse = refresh(spark, settings).warehouse
    raw_files = warehouse.raw.read().inputFiles()
    tighter_bounds = Bounds(engine_temp=(60, 130))
    with monkeypatch.context() as patch:
        patch.delattr(flows, "start_ingest")
        rebuild(warehouse, tighter_bounds)
    assert warehouse.raw.read().inputFiles() == raw_files

    broker.send(make_reading("a", at(40)), make_reading("a", at(41)))
    with pytest.raises(ValueError, match="rebuild it"):
        refresh(spark, settings)
    refresh(spark, replace(settings, bounds=tighter_bounds))
    assert_rows(warehouse.clean.read().select("ts"), [(at(0),), (at(40),), (at(41),)])
    assert_rows(
        warehouse.quarantine.read().select("ts", "reject_reason"),
        [(at(1), "temp_out_of_range")],
    )
    assert_rows(warehouse.alerts.read().select("ts"), [(at(0),)])
    assert_rows(warehouse.health.read().select("max_engine_temp"), [(120.0,)])


def test_validate_first_recovers_table_stalled_by_future_timestamp(
    spark, settings, broker
):
    broker.send(
        make_reading("a", datetime(2079, 1, 1)), make_reading("a", at(0), speed=None)
    )
    refresh(spark, settings)
    broker.send(make_reading("a", at(0), engine_temp=120.0))
    warehouse = refresh(spark, settings).warehouse
    assert warehouse.alerts.read().isEmpty()

    strict_bounds = Bounds(validate_first=True)
    rebuild(warehouse, strict_bounds)
    broker.send(make_reading("a", at(1), engine_temp=120.0))
    refresh(spark, replace(settings, bounds=strict_bounds))
    assert_rows(warehouse.alerts.read().select("ts"), [(at(0),), (at(1),)])
    assert_rows(
        warehouse.quarantine.read().select("reject_reason"),
        [("future_timestamp",), ("missing_measurement",)],
    )


def test_reexporting_dimensions_does_not_duplicate_downstream_rows(
    spark, settings, broker, landing
):
    vehicles_df = vehicles_frame(
        spark, {"device_id": "b", "depot": "Hill"}, {"device_id": "b", "depot": "Dale"}
    )
    for minute in (0, 1):
        landing.export(VEHICLES, vehicles_df)
        broker.send(make_reading("b", at(minute), engine_temp=120.0))
        warehouse = refresh(spark, replace(settings, latest_lines=True)).warehouse
    assert warehouse.vehicles.read().filter("device_id = 'b'").count() == 2
    assert_rows(
        warehouse.alerts.read().select("ts", "depot"),
        [(at(0), "Dale"), (at(1), "Dale")],
    )
    assert_rows(warehouse.summary.read().select("depot", "readings"), [("Dale", 2)])


def test_default_refresh_adds_new_column_and_rescues_type_mismatch(
    spark, settings, landing, tmp_path
):
    (tmp_path / "landing" / "vehicles" / "edited.csv").write_text(
        "max_safe_temp,colour,device_id\n110C,red,b\n"
    )
    warehouse = refresh(spark, settings).warehouse
    edited_df = warehouse.vehicles.read().filter("device_id = 'b'")
    assert_rows(
        edited_df.select("_origin.file_name", "colour", "max_safe_temp"),
        [("edited.csv", "red", None)],
    )
    assert_rows(
        warehouse.rescued_values().select("file_name", "column", "value"),
        [("edited.csv", "max_safe_temp", "110C")],
    )


@pytest.mark.parametrize("provider", [{}, STATE_ON_HEAP], ids=["default", "heap"])
def test_session_config_sets_state_store_partitions_and_provider(
    spark, settings, broker, state_updates, provider
):
    broker.send(make_reading("a", at(0)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "17", **provider}):
        refresh(spark, settings)
    states = dict(state_updates())
    assert [state.numShufflePartitions for state in states.values()] == [17, 17]
    assert {"rocksdbPutCount" in state.customMetrics for state in states.values()} == {
        not provider
    }


def test_rebuild_keeps_only_last_ten_minutes_in_state(
    spark, settings, broker, state_updates
):
    broker.send(
        *[make_reading("a", at(minute)) for minute in range(500)] * 2,
        make_reading("a", None),
    )
    warehouse = refresh(spark, settings).warehouse
    rows_before = to_sorted_tuples(warehouse.clean.read())
    state_updates()
    rebuild(warehouse, settings.bounds)
    assert (
        sum(
            state.numRowsUpdated
            for table, state in state_updates()
            if "silver" in table
        )
        == 10
    )
    assert (
        len(rows_before) == 500
        and to_sorted_tuples(warehouse.clean.read()) == rows_before
    )

    broker.send(
        *[
            make_reading("a", at(minute), speed=1.0)
            for minute in (3, 489, 490, 499, 500)
        ]
    )
    refresh(spark, settings)
    assert_rows(warehouse.clean.read().filter("speed = 1").select("ts"), [(at(500),)])


def test_initial_load_after_empty_refresh_excludes_history_from_state(
    spark, settings, broker, state_updates
):
    assert len(_get_row_counts(refresh(spark, settings).warehouse)) == 8
    broker.send(
        *[make_reading("a", at(minute)) for minute in range(500)] * 2,
        make_reading("a", None),
        make_reading(None, at(1)),
    )
    broker.send(make_reading("b", at(495)), broker_ts=None)
    warehouse = refresh(spark, settings).warehouse
    assert (
        sum(
            state.numRowsUpdated
            for table, state in state_updates()
            if "silver" in table
        )
        == 11
    )
    assert (warehouse.clean.read().count(), warehouse.quarantine.read().count()) == (
        501,
        2,
    )
    assert_rows(
        warehouse.rule_totals()
        .filter("rule = 'valid_record'")
        .select("passed", "failed"),
        [(501, 2)],
    )

    broker.send(
        *[
            make_reading("a", at(minute), speed=1.0)
            for minute in (3, 489, 490, 499, 500)
        ]
    )
    refresh(spark, settings)
    assert_rows(warehouse.clean.read().filter("speed = 1").select("ts"), [(at(500),)])


def test_existing_tables_stay_readable_during_and_after_failed_rebuild(
    spark, settings, broker, monkeypatch
):
    broker.send(make_reading("a", at(0), engine_temp=150.0), make_reading("a", at(40)))
    warehouse = refresh(spark, settings).warehouse
    counts_during_rebuild = []
    counts_before = _get_row_counts(warehouse)

    def record_counts_and_fail(*_):
        counts_during_rebuild.append(_get_row_counts(warehouse))
        raise OSError("broke off")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="broke off"):
        patch.setattr(flows, "recompute_summary", record_counts_and_fail)
        rebuild(warehouse, Bounds(engine_temp=(60, 130)))
    assert (
        counts_during_rebuild
        == [counts_before]
        == [_get_row_counts(refresh(spark, settings).warehouse)]
    )
    rebuild(warehouse, Bounds(engine_temp=(60, 130)))
    assert spark.table(warehouse.clean.catalog_name).count() == 1


def test_retry_of_failed_initial_load_includes_new_messages(
    spark, settings, broker, monkeypatch
):
    broker.send(*[make_reading("a", at(minute)) for minute in (0, 25, 30)])
    original_pin = BatchAppendTable.pin
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            BatchAppendTable,
            "pin",
            lambda table, name, value: (
                1 / 0 if "done" in name else original_pin(table, name, value)
            ),
        )
        refresh(spark, settings)
    broker.send(
        *[make_reading("a", at(minute)) for minute in (0, 25, 60)], broker_ts=at(-5)
    )
    clean_df = refresh(spark, settings).warehouse.clean.read()
    assert_rows(clean_df.select("ts"), [(at(minute),) for minute in (0, 25, 30, 60)])


def test_backfilled_reading_is_not_duplicated_when_its_message_arrives(
    spark, settings, broker
):
    broker.send(make_reading("a", at(0)))
    warehouse = refresh(spark, settings).warehouse
    merge_archive(
        warehouse,
        flows.with_ingested_at(
            readings_frame(spark, [make_reading("a", at(5), speed=1.0)])
        ),
    )
    broker.send(make_reading("a", at(5)), make_reading("a", at(6)))
    refresh(spark, settings)
    assert_rows(
        warehouse.clean.read().select("ts", "speed"),
        [(at(0), 50.0), (at(5), 1.0), (at(6), 50.0)],
    )


def test_expired_raw_partitions_are_processed_before_incremental_deletion(
    spark, broker, landing
):
    root = create_scratch_folder(spark, "warehouse")
    warehouse = FleetWarehouse.within(spark, root)
    for day in (-2, -1, 0):
        broker.send(
            make_reading("a", at(day)),
            make_reading("a", None),
            broker_ts=NOON + timedelta(day),
        )
    flows.start_ingest(warehouse, broker.folder.read_stream(spark)).awaitTermination()
    for remaining_count in (4, 2):
        root.remove_part(
            prepare_raw_partition_expiry(warehouse, NOON.date(), days_kept=1)[0]
        )
        assert warehouse.raw.read().count() == remaining_count
    assert prepare_raw_partition_expiry(warehouse, NOON.date(), days_kept=1) == []

    broker.send(make_reading("a", at(-2)), make_reading("a", at(1)))
    counts = _get_row_counts(
        refresh(
            spark,
            RefreshSettings(
                broker.folder, landing.root, str(root), warehouse.schema_prefix
            ),
        ).warehouse
    )
    assert [counts[f"telemetry{suffix}"] for suffix in ("_raw", "", "_quarantine")] == [
        4,
        4,
        3,
    ]
    with pytest.raises(ValueError, match="expired"):
        rebuild(warehouse, Bounds())
    with pytest.raises(ValueError, match="not inside"):
        root.remove_part(landing.folder(VEHICLES))
