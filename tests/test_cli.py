"""End-to-end tests for the CLI commands."""

import re
from pathlib import Path

import pytest

from axlewatch.cli import main
from axlewatch.fleet.dimensions import VEHICLES
from axlewatch.fleet.readings import READING_COLUMNS
from axlewatch.jobs import all_jobs
from axlewatch.plans.flows import start_ingest
from axlewatch.sources.landing import LandingArea
from axlewatch.sources.recording import Recording
from axlewatch.storage.streams import await_queries
from axlewatch.streaming.alerts import AlertLeadUpMonitor
from axlewatch.streaming.latest_state import LatestState
from axlewatch.streaming.windows import TRIPS
from tests.awkward import write_recording
from tests.support import (
    NOON,
    FakeBroker,
    assert_rows,
    at,
    query_duckdb,
    make_reading,
    to_sorted_tuples,
    vehicles_frame,
)

VEHICLE_HEADER = "device_id,make,model,vehicle_class,year,depot,driver_id,max_safe_temp"


@pytest.fixture
def options(warehouse, tmp_path):
    return {
        "messages": ["--messages", str(tmp_path / "messages")],
        "landing": ["--landing", str(tmp_path / "landing")],
        "target": [
            "--target",
            warehouse.root,
            "--schema-prefix",
            warehouse.schema_prefix,
        ],
    }


@pytest.fixture
def refresh(spark, options):
    return lambda: main(
        ["refresh", *options["messages"], *options["landing"], *options["target"]],
        spark,
    )


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(
        all_jobs()
    )


def test_refresh_loads_published_readings_and_exported_dimensions(
    spark, warehouse, sample_dir, options, refresh, capsys
):
    main(
        [
            "publish",
            "--recording",
            sample_dir,
            *options["messages"],
            "--fault-ratio",
            "0.05",
        ],
        spark,
    )
    main(["export", "--recording", sample_dir, *options["landing"]], spark)
    refresh()
    stdout = capsys.readouterr().out
    assert "gold.overheat_alerts" in stdout and "plausible_location" in stdout
    assert (
        warehouse.raw.read().count()
        == query_duckdb(sample_dir, "FROM sensor_readings").num_rows
    )
    assert not warehouse.alerts.read().isEmpty()


def test_watch_uses_refreshed_tables_and_latest_vehicle_record(
    spark, warehouse, options, refresh, tmp_path
):
    def read_table(name):
        return spark.table(warehouse.schema_prefix + name)

    broker = FakeBroker(spark, tmp_path / "messages")
    upload_dir = tmp_path / "landing" / "vehicles"
    upload_dir.mkdir(parents=True)
    for hour, lines in enumerate(
        ["a,,,,,Hill,,130\na,,,,,Quay,,110", "a,,,,,Quay,,125"]
    ):
        (upload_dir / f"{hour}.csv").write_text(f"{VEHICLE_HEADER}\n{lines}\n")
        broker.send(
            make_reading("a", at(60 * hour), engine_temp=120.0), broker_ts=at(60 * hour)
        )
        refresh()
        main(["watch", *options["landing"], *options["target"]], spark)

    assert not spark.streams.active
    assert_rows(
        read_table("silver.vehicle_versions").select("version_no", "max_safe_temp"),
        [(1, 110), (2, 125)],
    )
    assert_rows(read_table("silver.vehicles_current").select("max_safe_temp"), [(125,)])
    for name in ("gold.notifications", "gold.alert_lead_ups"):
        assert_rows(read_table(name).select("ts"), [(NOON,)])
    assert_rows(read_table("gold.latest_state").select("engine.ts"), [(at(60),)])
    expected = {
        "trips": 1,
        "offline_events": 1,
        "depot_health": 3,
        "message_quality": 1,
    }
    assert {name: read_table(f"gold.{name}").count() for name in expected} == expected
    assert read_table("silver.telemetry_strict").count() == 2


def test_monitors_reset_after_rebuild(spark, warehouse, options, refresh, tmp_path):
    readings = [
        make_reading("a", at(0), engine_temp=120.0),
        make_reading("a", at(1), engine_temp=150.0),
        make_reading("b", at(60)),
    ]
    FakeBroker(spark, tmp_path / "messages").send(*readings)
    LandingArea(spark, str(tmp_path / "landing")).upload(
        VEHICLES, vehicles_frame(spark, {"device_id": "a"})
    )
    watch_command = [
        "watch",
        *options["landing"],
        *options["target"],
        "--only",
        "trips",
        "latest_state",
        "alert_lead_ups",
    ]
    refresh()
    main(watch_command, spark)
    main(["rebuild", *options["target"], "--engine-temp", "60", "130"], spark)
    main(watch_command, spark)
    assert_rows(TRIPS.table(warehouse).read().select("end_ts"), [(at(0),)])
    assert_rows(LatestState(warehouse).read().select("last_ts"), [(at(0),), (at(60),)])
    assert_rows(AlertLeadUpMonitor(warehouse).table.read().select("ts"), [(at(0),)])


def test_recover_and_backfill_are_idempotent(
    spark, warehouse, options, refresh, tmp_path, capsys
):
    broker = FakeBroker(spark, tmp_path / "messages")
    for batch in (
        [make_reading("a", at(60))],
        [make_reading("a", at(1)), make_reading("a", "no fix")],
    ):
        broker.send(*batch)
        refresh()
    archive_dir = write_recording(
        tmp_path,
        sensor_readings=[make_reading("a", at(n), reading_id=n) for n in (1, 2)],
    )
    capsys.readouterr()
    main(["recover", *options["target"], "--since", at(1).isoformat()], spark)
    for _ in range(2):
        main(["recover", *options["target"]], spark)
        main(["backfill", "--recording", archive_dir, *options["target"]], spark)
    counts = [int(word) for word in capsys.readouterr().out.split() if word.isdigit()]
    assert counts == [0, 0, 1, 1, 1, 0, 0, 0]
    with pytest.raises(ValueError, match="rebuild it"):
        main(
            [
                "backfill",
                "--recording",
                archive_dir,
                *options["target"],
                "--speed",
                "0",
                "10",
            ],
            spark,
        )
    assert_rows(
        warehouse.clean.read().select("ts"), [(at(minute),) for minute in (0, 1, 2, 60)]
    )


def test_record_round_trips_ingested_data(
    spark, warehouse, awkward_dir, options, tmp_path
):
    original = Recording(spark, awkward_dir)
    copy_dir = str(tmp_path / "copy")
    await_queries(start_ingest(warehouse, original.message_stream()))
    main(["export", "--recording", awkward_dir, *options["landing"]], spark)
    main(
        ["record", *options["landing"], *options["target"], "--recording", copy_dir],
        spark,
    )

    dimension_queries = [
        f"SELECT * EXCLUDE (row_id, landed_at) FROM loaded_{name}"
        for name in ("vehicles", "drivers")
    ]
    for statement in ("FROM telemetry_messages", *dimension_queries):
        assert_rows(
            query_duckdb(copy_dir, statement),
            to_sorted_tuples(query_duckdb(awkward_dir, statement)),
        )
    select_prefix = f"SELECT {', '.join(READING_COLUMNS)} FROM"
    assert_rows(
        query_duckdb(copy_dir, f"{select_prefix} clean_archive"),
        to_sorted_tuples(query_duckdb(awkward_dir, f"{select_prefix} clean_messages")),
    )
    assert_rows(
        query_duckdb(copy_dir, "SELECT DISTINCT folder FROM landing_files"),
        [("vehicles",), ("drivers",)],
    )


def test_run_does_not_overwrite_existing_output(spark, sample_dir, tmp_path):
    command = [
        "run",
        "offset_gaps",
        "--recording",
        sample_dir,
        "--output",
        str(tmp_path / "gaps"),
    ]
    main(command, spark)
    assert "first_missing" in spark.read.parquet(str(tmp_path / "gaps")).columns
    with pytest.raises(Exception, match="already exists"):
        main(command, spark)


def test_run_accepts_at_option_only_for_supported_jobs(spark, sample_dir, tmp_path):
    output = str(tmp_path / "silent")
    main(
        [
            "run",
            "silent_vehicles",
            "--recording",
            sample_dir,
            "--at",
            "1999-01-01",
            "--output",
            output,
        ],
        spark,
    )
    assert (
        spark.read.parquet(output).count()
        == query_duckdb(sample_dir, "FROM current_vehicles").num_rows
    )
    with pytest.raises(ValueError, match="does not take"):
        main(
            ["run", "offset_gaps", "--recording", sample_dir, "--at", "1999-01-01"],
            spark,
        )


def test_refresh_requires_message_source(spark, options, monkeypatch):
    monkeypatch.delenv("AXLEWATCH_BROKER_SERVERS", raising=False)
    with pytest.raises(SystemExit, match="--messages"):
        main(["refresh", *options["landing"], *options["target"]], spark)


def test_rebuild_requires_refreshed_target(spark, options):
    with pytest.raises(SystemExit, match="refresh command first"):
        main(["rebuild", *options["target"]], spark)
