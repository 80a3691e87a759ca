"""Boundary tests for reports, using synthetic rows at and around each threshold. Expected results are hand-computed."""

import json
import math
from datetime import datetime, timedelta

import pytest

from axlewatch.jobs import all_jobs
from tests.awkward import write_recording
from tests.support import NOON, assert_rows, at, make_reading

JOBS = all_jobs()
TODAY = NOON.date()
MIDNIGHT = datetime(2025, 3, 10)
MICROSECOND = timedelta(microseconds=1)
YESTERDAY = TODAY - timedelta(days=1)
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner. Input rows get sequential IDs, and a vehicle's ``max_safe_temp`` defaults to 110."""

    def run_job(name, readings=(), messages=(), vehicles=(), drivers=()):
        def make_dimension_rows(rows, **defaults):
            return [
                {"row_id": i, "landed_at": MIDNIGHT, **defaults, **row}
                for i, row in enumerate(rows)
            ]

        data_dir = write_recording(
            tmp_path,
            sensor_readings=[
                {"reading_id": i, "ingested_at": NOON, **row}
                for i, row in enumerate(readings)
            ],
            telemetry_messages=[
                {"msg_offset": i, **row} for i, row in enumerate(messages)
            ],
            vehicles=make_dimension_rows(vehicles, max_safe_temp=110),
            drivers=make_dimension_rows(drivers),
        )
        return JOBS[name](spark, data_dir)

    return run_job


def _make_message(content=None, broker_ts=NOON, **position):
    payload = (
        json.dumps(content, default=datetime.isoformat).encode()
        if isinstance(content, dict)
        else content
    )
    return {"payload": payload, "broker_ts": broker_ts, "msg_partition": 0, **position}


def _make_series(device_id, measurement, values):
    return [
        make_reading(device_id, at(minute), **{measurement: value})
        for minute, value in enumerate(values)
    ]


def test_depot_kpis_split_at_midnight_and_alert_only_above_limit(run):
    readings = [
        make_reading("a", MIDNIGHT - MICROSECOND, engine_temp=110.0),
        make_reading("a", MIDNIGHT, engine_temp=111.0),
    ]
    before = (1, 1, 0, 50.0, 110.0)
    after = (1, 1, 1, 50.0, 111.0)
    total = (2, 1, 1, 50.0, 110.5)
    assert_rows(
        run(
            "depot_kpi_rollup",
            [*readings, make_reading("unlisted", NOON)],
            vehicles=[{"device_id": "a", "depot": "Quay"}],
        ),
        [
            ("date_depot", YESTERDAY, "Quay", *before),
            ("date_depot", TODAY, "Quay", *after),
            ("date", YESTERDAY, None, *before),
            ("date", TODAY, None, *after),
            ("depot", None, "Quay", *total),
            ("total", None, None, *total),
        ],
    )


def test_overheating_ranking_returns_top_five_and_breaks_ties(run):
    temperatures = {
        "twice": [111.0, 111.0],
        "peak": [150.0, 110.0],
        "a": [120.0],
        "B": [120.0],
        "c": [120.0],
        "d": [120.0],
    }
    readings = [
        row
        for device, values in temperatures.items()
        for row in _make_series(device, "engine_temp", values)
    ]
    ranked = run(
        "top_overheating_vehicles",
        readings,
        vehicles=[{"device_id": device} for device in temperatures],
    )
    expected = [(1, "twice", 2), (2, "peak", 1), (3, "B", 1), (4, "a", 1), (5, "c", 1)]
    assert_rows(ranked.select("place", "device_id", "alerts"), expected)


def test_95th_percentile_uses_nearest_rank(run):
    readings = _make_series("a", "engine_temp", [92.0 + step for step in range(20)])
    vehicles = [
        {"device_id": "a", "model": "hot"},
        {"device_id": "b", "model": "unused"},
    ]
    assert_rows(
        run("model_overheat_rates", readings, vehicles=vehicles),
        [
            (None, "hot", 1, 1, 20, 1, 0.05, 110.0),
            (None, "unused", 1, 0, 0, 0, None, None),
        ],
    )


def test_hard_brake_is_20_kmh_drop_within_3_seconds_and_speeding_is_above_100(run):
    speeds = {
        at(0): 32.3,
        at(0, 3): 12.3,
        at(1): 100.0,
        at(1, 3, 1): 80.0,
        at(2): 100.1,
        at(2, 1): 80.2,
    }
    readings = [make_reading("a", ts, speed=speed) for ts, speed in speeds.items()]
    scorecard = run(
        "driver_scorecard", readings, vehicles=[{"device_id": "a", "driver_id": "d"}]
    )
    assert_rows(scorecard, [("d", None, 1, 6, 1, 1, 0)])


def test_vehicle_is_silent_after_more_than_a_day_without_readings(run):
    day_start = MIDNIGHT - timedelta(days=1)
    readings = [
        make_reading("heard", day_start),
        make_reading("quiet", day_start - MICROSECOND),
        make_reading("future", MIDNIGHT),
    ]
    silent = run(
        "silent_vehicles",
        readings,
        vehicles=[{"device_id": row["device_id"]} for row in readings],
    )
    assert_rows(
        silent,
        [
            ("quiet", None, None, day_start - MICROSECOND, 24.0),
            ("future", None, None, None, None),
        ],
    )


def test_grid_cells_floor_coordinates_and_exclude_out_of_range_latitudes(run):
    cells = run(
        "map_grid_summary",
        _make_series("a", "latitude", [-0.001, 0.0, 0.0099, 0.01, 90.0, 90.001]),
    )
    assert_rows(
        cells.select("cell_lat", "readings"), [(-1, 1), (0, 2), (1, 1), (9000, 1)]
    )


def test_profile_deduplicates_rows_and_excludes_non_finite_values_from_stats(run):
    readings = _make_series("a", "speed", [-1.0, 3.0, None, math.nan, math.inf])
    profile = run(
        "measurement_profile_daily", [*readings, {**readings[0], "reading_id": 0}]
    )
    assert_rows(
        profile.filter("measurement = 'speed'"),
        [(TODAY, "speed", 5, 1, 2, -1.0, 3.0, 1.0, 2.0)],
    )


def test_engine_time_includes_gaps_up_to_ten_minutes(run):
    readings = [
        make_reading("a", at(0), speed=0.0, fuel_pct=100.0),
        make_reading("a", at(10), speed=30.0, fuel_pct=99.0),
        make_reading("a", at(15), fuel_pct=100.1),
        make_reading("a", at(25, micros=1), fuel_pct=50.0),
    ]
    assert_rows(
        run("vehicle_daily_usage", readings), [("a", TODAY, 900.0, 600.0, 10.0, 1.0)]
    )


def test_fuel_jump_requires_at_least_ten_percentage_points(run):
    jumps = run(
        "fuel_level_jumps",
        _make_series("a", "fuel_pct", [22.3, 32.3, 42.29, 100.1, 32.29, 22.3]),
    )
    assert_rows(
        jumps,
        [
            ("a", at(1), at(0), "refuel", 22.3, 32.3, 10.0),
            ("a", at(4), at(2), "loss", 42.29, 32.29, -10.0),
        ],
    )


def test_position_jump_must_exceed_one_km_and_max_speed(run):
    moves = {
        "short": (0.999, 1),
        "sudden": (1.001, 1),
        "possible": (219.99, 3600),
        "too fast": (220.01, 3600),
    }
    readings = [make_reading(device, NOON, latitude=0.0) for device in moves]
    readings += [
        make_reading(device, at(0, seconds), latitude=km / KM_PER_DEGREE)
        for device, (km, seconds) in moves.items()
    ]
    jumps = run("position_jumps", readings).select(
        "device_id", "distance_km", "implied_kmh"
    )
    assert_rows(jumps, [("sudden", 1.001, 3603.6), ("too fast", 220.01, 220.01)])


def test_resampling_interpolates_gaps_up_to_ten_minutes(run):
    readings = [
        make_reading("a", at(0), speed=0.0),
        make_reading("a", at(10), speed=10.0),
        make_reading("a", at(20, micros=1)),
    ]
    expected = [
        ("a", at(minute), float(minute), 90.0, 0 < minute < 10) for minute in range(11)
    ]
    assert_rows(run("resample_to_minutes", readings), expected)


def test_detects_offset_gaps_within_and_across_blocks(run):
    offsets = [5, 6, 8, 16383, 16384, 16385, 40000, 40001]
    messages = [
        _make_message(broker_ts=at(0, offset), msg_offset=offset) for offset in offsets
    ]
    gaps = run(
        "offset_gaps",
        messages=[*messages, _make_message(msg_partition=1, msg_offset=7)],
    )
    expected = [(7, 7, 1), (9, 16382, 16374), (16386, 39999, 23614)]
    assert_rows(
        gaps,
        [
            (0, first, last, missing, at(0, first - 1), at(0, last + 1))
            for first, last, missing in expected
        ],
    )


def test_reading_is_late_when_lag_reaches_watermark_delay(run):
    messages = [
        _make_message(make_reading("a", ts))
        for ts in (at(10), at(5), at(0, micros=1), at(9, micros=1))
    ]
    late_counts = {1: 2, 5: 2, 10: 0, 15: 0, 60: 0, 1440: 0}
    assert_rows(
        run("watermark_tuning", messages=messages),
        [(delay, 4, count, count / 4) for delay, count in late_counts.items()],
    )


def test_likely_device_match_ignores_only_surrounding_spaces_and_ascii_case(run):
    readings = [make_reading(device, NOON) for device in ("A", " a ", "\ta", "é")]
    unknown = run(
        "unknown_devices",
        readings,
        vehicles=[{"device_id": device} for device in ("a", "A", "É")],
    )
    assert_rows(
        unknown.select("device_id", "likely_device_id"),
        [(" a ", "A"), ("\ta", None), ("é", None)],
    )


def test_shared_driver_finding_requires_distinct_devices(run):
    pairs = [
        ("a", "own"),
        ("a", "own"),
        ("b", "shared"),
        ("c", "shared"),
        (None, "own"),
    ]
    findings = run(
        "dimension_integrity",
        vehicles=[
            {"device_id": device, "driver_id": driver} for device, driver in pairs
        ],
        drivers=[{"driver_id": "own"}, {"driver_id": "own", "name": ""}],
    )
    duplicates = [("repeated_device", "a", 2, 1), ("repeated_driver", "own", 2, 2)]
    assert_rows(
        findings,
        [
            *duplicates,
            ("missing_driver", "shared", 2, 2),
            ("shared_driver", "shared", 2, 2),
        ],
    )


def test_duplicates_conflict_by_value_and_lose_valid_reading_only_if_first_is_invalid(
    run,
):
    speeds = {
        "same": [0.0, -0.0],
        "kept": [220.0, 220.1],
        "lost": [220.1, 220.0, 220.0],
    }
    readings = [
        make_reading(device, NOON, speed=speed)
        for device, values in speeds.items()
        for speed in values
    ]
    assert_rows(
        run("duplicate_conflicts", readings),
        [("kept", NOON, 2, 2, 2, False), ("lost", NOON, 3, 2, 4, True)],
    )


def test_reading_is_delayed_when_ingestion_lag_exceeds_ten_minutes(run):
    readings = [
        make_reading("a", at(-10), engine_temp=40.0, longitude=180.0),
        make_reading("a", at(-10), engine_temp=39.9),
        make_reading("a", at(-10, micros=-1), longitude=180.1),
        make_reading("a", None),
    ]
    assert_rows(run("device_quality_scorecard", readings), [("a", 4, 2, 1, 1, 1, 0.5)])


def test_reject_reason_is_first_failed_check(run):
    readings = [
        make_reading(None, None),
        make_reading("a", NOON, speed=-0.1, engine_temp=999.0),
    ]
    readings += _make_series("a", "engine_temp", [200.0, 200.1, None])
    assert_rows(
        run("reject_reasons_daily", messages=map(_make_message, readings)).drop("date"),
        [
            ("null_device_id", 1, 0, 0.2),
            ("speed_out_of_range", 1, 1, 0.2),
            ("temp_out_of_range", 1, 1, 0.2),
        ],
    )


def test_location_warnings_flag_only_invalid_coordinates(run):
    messages = map(
        _make_message, _make_series("a", "latitude", [-90.0, -90.1, None, "NaN"])
    )
    warnings = run("location_warnings", messages=messages).select("ts", "problem")
    assert_rows(
        warnings, [(at(1), "off_the_globe"), (at(2), "missing"), (at(3), "not_finite")]
    )


def test_broker_peak_load_is_bucketed_by_second_and_hour(run):
    message_args = [
        (b"ab", at(0, -0.001)),
        (b"ab", at(0)),
        (None, at(0, 0.999)),
        (b"abc", at(0, 1)),
    ]
    load = run(
        "broker_load_hourly", messages=[_make_message(*args) for args in message_args]
    )
    assert_rows(load, [(at(-60), 0, 1, 2, 1, 2, 2), (NOON, 0, 3, 5, 2, 3, 3)])


def test_clock_lead_of_at_least_ten_minutes_is_disruptive(run):
    readings = [
        make_reading("exact", NOON),
        *[make_reading("fast", ts) for ts in (NOON, at(10, micros=-1), at(10))],
    ]
    assert_rows(
        run("device_clock_leads", messages=map(_make_message, readings)),
        [("fast", 3, 2, 1, 600.0, NOON, NOON)],
    )


def test_null_measurement_yields_null_validity_flags(run):
    flags = run(
        "validity_flags",
        messages=map(
            _make_message, _make_series("a", "speed", [0.0, 220.0, -0.1, None])
        ),
    )
    expected = [(False, True, 2), (True, False, 1), (None, None, 1)]
    assert_rows(flags.select("speed_out_of_range", "is_valid", "messages"), expected)


def test_alerts_fan_out_per_joined_dimension_row_with_exceeded_limit(run):
    inflated = run(
        "alert_inflation",
        messages=map(
            _make_message, _make_series("a", "engine_temp", [110.0, 115.0, 115.1])
        ),
        vehicles=[
            {"device_id": "a", "driver_id": "d"},
            {"device_id": "a", "max_safe_temp": 115},
        ],
        drivers=[{"driver_id": "d"}] * 2,
    )
    assert_rows(inflated, [("a", 2, 5, 3)])
