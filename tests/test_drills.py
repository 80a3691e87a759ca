import json
import math
from collections import Counter

import pytest

from axlewatch.fleet.readings import READING_COLUMNS
from axlewatch.quality.drills import (
    fault_drill,
    fault_rate,
    inject_faults,
    publish_readings,
    with_faults,
)
from axlewatch.sources.recording import Recording
from tests.support import assert_rows, query_duckdb, records, to_sorted_tuples

WIRE_COLUMNS = "device_id, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ts, speed, engine_temp, fuel_pct, latitude, longitude"


def _is_about_one_percent(count, total):
    return abs(count - total / 100) <= 2 + 5 * math.sqrt(total / 100)


def test_published_readings_round_trip(spark, data_dir):
    published = publish_readings(spark, data_dir).toArrow()
    expected = to_sorted_tuples(
        query_duckdb(data_dir, f"SELECT {WIRE_COLUMNS} FROM sensor_readings")
    )
    assert_rows(published.drop_columns("payload"), expected, tolerance=0)
    for payload in published["payload"].to_pylist():
        assert tuple(json.loads(payload, parse_constant=pytest.fail)) == READING_COLUMNS


def test_each_fault_corrupts_target_column_in_one_percent_of_readings(spark, data_dir):
    corrupted = inject_faults(spark, data_dir).toArrow()
    faults_by_id = {row.reading_id: row.fault for row in records(corrupted)}
    expected = []
    for row in records(
        query_duckdb(
            data_dir, f"SELECT DISTINCT reading_id, {WIRE_COLUMNS} FROM sensor_readings"
        )
    ):
        overrides = {
            None: {},
            "null_device": {"device_id": None},
            "negative_speed": {
                "speed": None if row.speed is None else -abs(row.speed) - 1
            },
            "sensor_max": {"engine_temp": 999.0},
            "bad_ts": {"ts": "not-a-timestamp"},
            "null_temp": {"engine_temp": None},
        }
        expected.append(
            (
                *(vars(row) | overrides[faults_by_id[row.reading_id]]).values(),
                faults_by_id[row.reading_id],
            )
        )
    assert_rows(corrupted, expected, tolerance=0)

    counts = Counter(filter(None, faults_by_id.values()))
    assert len(counts) == 5 and all(
        _is_about_one_percent(count, len(faults_by_id)) for count in counts.values()
    )
    assert_rows(
        fault_rate(spark, data_dir),
        [(len(faults_by_id), counts.total(), counts.total() / len(faults_by_id))],
    )


def test_fault_injection_is_deterministic_per_seed_and_reading(spark, awkward_dir):
    archive = Recording(spark, awkward_dir).archive()

    def collect_faults(readings, **options):
        return set(
            to_sorted_tuples(
                with_faults(readings, **options).select("reading_id", "fault").dropna()
            )
        )

    assert (
        set()
        < collect_faults(archive.filter("device_id = 'hot'").repartition(5))
        < collect_faults(archive)
    )
    assert collect_faults(archive, seed=7) != collect_faults(archive)
    assert not collect_faults(archive, ratio=0)
    assert (
        len(collect_faults(archive, ratio=1))
        == archive.select("reading_id").distinct().count()
    )


def test_fault_outcomes_match_validation_rules(spark, data_dir):
    total = query_duckdb(data_dir, "FROM clean_archive").num_rows
    results_by_fault = {row.fault: row for row in records(fault_drill(spark, data_dir))}
    assert (
        len(results_by_fault) == 6
        and sum(row.sent for row in results_by_fault.values()) == total
    )
    for fault, row in results_by_fault.items():
        expected_outcome = {"none": "kept", "null_temp": "lost"}.get(
            fault, "quarantined"
        )
        assert (
            getattr(row, expected_outcome)
            == row.kept + row.quarantined + row.lost
            == row.sent
        )
        assert fault == "none" or _is_about_one_percent(row.sent, total)
