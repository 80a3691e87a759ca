"""Compare the time-sliced operators with plain Python loops, using slices from a single row up to a whole key."""

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from axlewatch.operators.dedup import first_per_key, last_per_key, mark_first
from axlewatch.operators.joins import as_of_join, enrich, fits_broadcast
from axlewatch.operators.runs import LegMetrics, find_runs
from axlewatch.operators.sequences import Series, with_previous, with_running_totals
from axlewatch.operators.throttle import throttle
from axlewatch.operators.totals import count_of, max_of, sum_of
from axlewatch.operators.trailing import with_trailing, with_upcoming
from axlewatch.storage.streams import session_settings
from tests.support import assert_rows, make_df

SCHEMA = "key string, ts timestamp, value bigint"
WINDOW_DURATION = timedelta(minutes=5)
BUCKET_WIDTHS = [timedelta(microseconds=1), timedelta(minutes=7), timedelta(days=9999)]


def _generate_timeline(key, count):
    """Yield synthetic rows around the Unix epoch, many of them exactly one window duration apart."""
    rng = random.Random(count)
    ts = datetime(1969, 12, 31, 23)
    for _ in range(count):
        ts += rng.choice(
            [
                timedelta(microseconds=1),
                WINDOW_DURATION / 5,
                WINDOW_DURATION / 5,
                WINDOW_DURATION / 5,
                WINDOW_DURATION,
                4 * WINDOW_DURATION,
            ]
        )
        yield key, ts, rng.choice([None, 1, 2, 3, 5, 8])


TIMELINES = {
    key: list(_generate_timeline(key, count))
    for key, count in {"hot": 300, "": 40, "single": 1}.items()
}
ROWS = [row for timeline in TIMELINES.values() for row in timeline]


@pytest.fixture
def rows(spark):
    return make_df(spark, random.Random(0).sample(ROWS, len(ROWS)), SCHEMA)


def _sum_and_max(frame_rows):
    values = [value for *_, value in frame_rows if value is not None]
    return (sum(values), max(values)) if values else (None, None)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_previous_row(rows, width):
    result_df = with_previous(rows, Series.in_time(["key"], "ts", width), ["value"])
    expected = [
        (*row, prev_row and prev_row[2:])
        for timeline in TIMELINES.values()
        for prev_row, row in pairwise([None, *timeline])
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals(rows, width, include_current):
    aggregates = {"sum": sum_of("value"), "max": max_of("value")}
    result_df = with_running_totals(
        rows, Series.in_time(["key"], "ts", width), aggregates, include_current
    )
    expected = [
        (*row, *_sum_and_max(timeline[: index + include_current]))
        for timeline in TIMELINES.values()
        for index, row in enumerate(timeline)
    ]
    assert_rows(result_df, expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_find_runs_with_leg_metrics(rows, width):
    result_df = find_runs(
        rows.withColumn("is_high", F.col("value").eqNullSafe(8)),
        Series.in_time(["key"], "ts", width),
        ["ts", "is_high"],
        lambda row, next_row: row["is_high"] == next_row["is_high"],
        totals={"rows": count_of("ts")},
        keep=F.col("rows") > 1,
        legs=LegMetrics(
            ["value"],
            F.col("value").isNotNull(),
            lambda start, end: F.abs(end["value"] - start["value"]),
        ),
    )
    expected = []
    for _, run_rows in groupby(ROWS, lambda row: (row[0], row[2] == 8)):
        keys, timestamps, values = zip(*run_rows)
        length = sum(
            abs(b - a)
            for a, b in pairwise(value for value in values if value is not None)
        )
        if len(keys) > 1:
            expected.append(
                (keys[0], timestamps[0], timestamps[-1], len(keys), float(length))
            )
    assert_rows(
        result_df.select("key", "first_ts", "last_ts", "rows", "length"), expected
    )


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_non_member_row_ends_run(rows, width):
    series = Series.in_time(["key"], "ts", width)
    always_true = lambda *_: F.lit(True)
    result_df = find_runs(
        rows,
        series,
        ["ts"],
        always_true,
        {"sum": sum_of("value")},
        member=F.col("value") > 1,
    )
    runs = groupby(ROWS, lambda row: (row[0], (row[2] or 0) > 1))
    member_runs = [list(zip(*run)) for (_, is_member), run in runs if is_member]
    assert_rows(
        result_df,
        [
            (keys[0], sum(values), timestamps[0], timestamps[-1])
            for keys, timestamps, values in member_runs
        ],
    )


@pytest.mark.parametrize(
    ("slide", "options", "is_in_frame"),
    [
        (with_trailing, {}, lambda ts, other_ts: ts - WINDOW_DURATION < other_ts <= ts),
        (
            with_trailing,
            {"include_current": False},
            lambda ts, other_ts: ts - WINDOW_DURATION <= other_ts < ts,
        ),
        (with_upcoming, {}, lambda ts, other_ts: ts < other_ts <= ts + WINDOW_DURATION),
    ],
)
def test_sliding_window_aggregates(rows, slide, options, is_in_frame):
    result_df = slide(
        rows,
        ["key"],
        "ts",
        WINDOW_DURATION,
        {"sum": sum_of("value"), "max": max_of("value")},
        **options,
    )
    expected = [
        (
            key,
            ts,
            value,
            *_sum_and_max(
                other for other in TIMELINES[key] if is_in_frame(ts, other[1])
            ),
        )
        for key, ts, value in ROWS
    ]
    assert_rows(result_df, expected)


def test_throttle_matches_sequential_scan(rows):
    expected = []
    for row in ROWS:
        if (
            not expected
            or expected[-1][0] != row[0]
            or row[1] - expected[-1][1] >= WINDOW_DURATION
        ):
            expected.append(row)
    assert_rows(throttle(rows, "key", "ts", WINDOW_DURATION), expected)


def test_throttle_handles_100k_consecutive_cooldowns(spark):
    events_df = spark.range(200_000).select(
        F.lit("hot").alias("key"), "id", F.timestamp_seconds("id").alias("ts")
    )
    throttled_df = throttle(events_df, "key", "ts", timedelta(seconds=2))
    assert_rows(throttled_df.groupBy(F.col("id") % 2).count(), [(0, 100_000)])


def test_as_of_join_matches_full_history_scan(spark):
    changes = [
        (key, ts, line_number, value)
        for line_number, (key, ts, value) in enumerate(ROWS[5::7] + ROWS[5::21])
    ]
    changes.append((None, ROWS[0][1], 999, 1))
    facts = [(key, ts) for key, ts, _ in ROWS] + [
        (None, ROWS[9][1]),
        ("unknown", ROWS[9][1]),
    ]

    def get_value_as_of(key, ts):
        prior_changes = [
            change[1:]
            for change in changes
            if key is not None and change[0] == key and change[1] <= ts
        ]
        return max(prior_changes)[2] if prior_changes else None

    history_df = make_df(
        spark, changes, "key string, since timestamp, line bigint, value bigint"
    )
    result_df = as_of_join(
        make_df(spark, facts, "key string, ts timestamp"),
        history_df,
        "key",
        "ts",
        ["since", "line"],
    )
    assert_rows(result_df, [(*fact, get_value_as_of(*fact)) for fact in facts])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_enrich_falls_back_to_salted_join_above_broadcast_threshold(spark, rows, how):
    dimension_df = make_df(
        spark,
        [("hot", "x"), ("hot", "y"), ("", "z"), (None, "n")],
        "key string, label string",
    )
    labels = {"hot": ["x", "y"], "": ["z"], "single": [None] if how == "left" else []}
    expected = [(*row, label) for row in ROWS for label in labels[row[0]]]
    assert fits_broadcast(dimension_df)
    assert_rows(enrich(rows, dimension_df, ["key"], "ts", how), expected)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert not fits_broadcast(dimension_df)
        assert_rows(enrich(rows, dimension_df, ["key"], "ts", how), expected)


@pytest.mark.parametrize("order", [["ts"], ["ts", "value"]])
def test_first_and_last_per_key_keep_whole_rows(rows, order):
    assert_rows(
        first_per_key(rows.union(rows), ["key"], order),
        [timeline[0] for timeline in TIMELINES.values()],
    )
    assert_rows(
        last_per_key(rows, ["key"], order),
        [timeline[-1] for timeline in TIMELINES.values()],
    )


def test_mark_first_flags_exactly_one_row_per_key(rows):
    result_df = mark_first(rows, ["key"], ["ts"], F.pmod(F.hash("ts"), F.lit(7)))
    assert_rows(result_df, [(*row, row == TIMELINES[row[0]][0]) for row in ROWS])
