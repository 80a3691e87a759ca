"""Tests that sketches and samples match the exact results within their stated error bounds."""

import math
from collections import Counter

from axlewatch.analytics.depots import (
    QUANTILES,
    approx_active_devices,
    approx_temp_percentiles,
)
from axlewatch.fleet.readings import READING_COLUMNS
from axlewatch.quality.broker import approx_chatty_devices, find_heavy_hitter_devices
from axlewatch.quality.sampling import sample_per_device, sample_readings_per_device
from axlewatch.sources.recording import Recording
from tests.support import assert_rows, query_duckdb, records, to_sorted_tuples


def _by_depot_and_date(result):
    return {(row.depot, row.date): row for row in records(result)}


def _exact_daily_stats(data_dir):
    daily_sql = "SELECT depot, ts::DATE AS date, list(device_id) AS devices, list(engine_temp) AS temps FROM listed_archive"
    return _by_depot_and_date(query_duckdb(data_dir, f"{daily_sql} GROUP BY ALL"))


def test_active_devices(spark, data_dir):
    exact = _exact_daily_stats(data_dir)
    estimated = _by_depot_and_date(approx_active_devices(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        trailing_week = [
            day
            for day in exact.values()
            if day.depot == row.depot and 0 <= (row.date - day.date).days < 7
        ]
        assert row.readings == len(exact[key].devices)
        for estimate, days in (
            (row.day_devices, [exact[key]]),
            (row.week_devices, trailing_week),
        ):
            device_count = len({device for day in days for device in day.devices})
            assert abs(estimate - device_count) <= 0.05 * device_count


def test_temperature_percentiles(spark, data_dir):
    exact = _exact_daily_stats(data_dir)
    estimated = _by_depot_and_date(approx_temp_percentiles(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        temps = exact[key].temps
        assert (
            row.readings == len(temps) and row.p50_temp <= row.p95_temp <= row.p99_temp
        )
        for name, quantile in QUANTILES.items():
            estimate = getattr(row, name)
            assert estimate in temps
            assert (
                sum(temp < estimate for temp in temps)
                <= (quantile + 0.005) * len(temps) + 1
            )
            assert (
                sum(temp <= estimate for temp in temps)
                >= (quantile - 0.005) * len(temps) - 1
            )


def test_heavy_hitter_devices(spark, data_dir):
    counts_sql = """SELECT broker_ts::DATE AS date, device_id, count(*) AS sent, sum(sent) OVER (PARTITION BY date) AS total
        FROM parsed_messages WHERE device_id IS NOT NULL GROUP BY 1, 2"""
    heavy_hitters = {
        (row.date, row.device_id): row
        for row in records(approx_chatty_devices(spark, data_dir))
    }
    for exact in records(query_duckdb(data_dir, counts_sql)):
        row = heavy_hitters.pop((exact.date, exact.device_id), None)
        if row is None:
            assert 100 * exact.sent < exact.total
        else:
            assert (
                200 * exact.sent
                >= exact.total
                == row.day_messages
                >= 200 * abs(row.messages - exact.sent)
            )
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    device_expr = "CASE WHEN id % 100 = 0 THEN 'chatty' WHEN id % 250 = 1 THEN 'lively' ELSE string(id) END AS device_id"
    (row,) = records(
        find_heavy_hitter_devices(
            spark.range(300_000).selectExpr(
                "timestamp_seconds(0) AS broker_ts", device_expr
            )
        )
    )
    assert row.device_id == "chatty" and abs(row.messages - 3000) <= 1500


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, sample_dir):
    ranked_sql = f"""SELECT {", ".join(READING_COLUMNS)}, count(*) OVER (PARTITION BY device_id) AS total,
        row_number() OVER (PARTITION BY device_id ORDER BY ts) AS place FROM clean_archive"""
    population = {
        (row.device_id, row.ts): row
        for row in records(query_duckdb(sample_dir, ranked_sql))
    }
    sample = sample_readings_per_device(spark, sample_dir).toArrow()
    sampled_rows = [
        population[key] for key in {(row.device_id, row.ts) for row in records(sample)}
    ]
    assert_rows(
        sample,
        [
            (*list(vars(row).values())[:-2], row.total / min(row.total, 20))
            for row in sampled_rows
        ],
    )
    assert Counter(row.device_id for row in sampled_rows) == {
        row.device_id: min(row.total, 20) for row in population.values()
    }

    in_first_half = [
        2 * row.place <= row.total for row in sampled_rows if row.total >= 40
    ]
    assert abs(sum(in_first_half) / len(in_first_half) - 0.5) <= 0.02 + 2.5 / math.sqrt(
        len(in_first_half)
    )

    top_device_id = max(sampled_rows, key=lambda row: row.total).device_id
    readings = Recording(spark, sample_dir).clean_archive().select(*READING_COLUMNS)
    single_device_sample = sample_per_device(
        readings.filter(readings.device_id == top_device_id).repartition(5)
    )
    assert_rows(
        single_device_sample,
        [row for row in to_sorted_tuples(sample) if row[0] == top_device_id],
    )
