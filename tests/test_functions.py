import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from axlewatch.fleet.readings import parse_messages
from axlewatch.fleet.rules import DEFAULT_BOUNDS
from axlewatch.functions.clock import format_timestamp, parse_timestamp, utc_date
from axlewatch.functions.geo import distance_km
from axlewatch.functions.means import rounded_mean
from axlewatch.quality.messages import profile_fields
from tests.support import (
    NOON,
    assert_rows,
    make_df,
    make_reading,
    readings_frame,
    records,
)

NAN, INFINITY = math.nan, math.inf


def test_parse_timestamp_accepts_only_iso_8601(spark):
    base_ts = datetime(2025, 3, 10, 10)
    cases = {
        "2025-03-10T10:00:00.123456+00:00": base_ts.replace(microsecond=123456),
        "2025-03-10T10:00:00.1234569Z": base_ts.replace(microsecond=123456),
        "2025-03-10T10:00:00,5": base_ts.replace(microsecond=500000),
        "2025-03-10T06:00:00-04:00": base_ts,
        "2025-03-10T15:30:00+0530": base_ts,
        "2025-03-10T12:00+02": base_ts,
        "2025-03-10 10:00:00": base_ts,
        "20250310T100000Z": base_ts,
        "2025-03-10": base_ts.replace(hour=0),
        **dict.fromkeys(
            [
                "",
                "now",
                "2025",
                "12:30:00",
                "1741600800",
                "0000-00-00T00:00:00",
                "2025-02-30",
                None,
            ]
        ),
    }
    df = make_df(spark, [(text,) for text in cases], "text string")
    assert_rows(df.withColumn("ts", parse_timestamp(F.col("text"))), cases.items())


def test_timestamp_formatting_and_date_extraction_use_utc(spark):
    df = make_df(
        spark,
        [(NOON,), (datetime(1969, 12, 31, 23, 59, 59, 999999),), (None,)],
        "ts timestamp",
    )
    assert_rows(
        df.select(format_timestamp(F.col("ts")), utc_date("ts")),
        [
            ("2025-03-10T12:00:00.000000+00:00", date(2025, 3, 10)),
            ("1969-12-31T23:59:59.999999+00:00", date(1969, 12, 31)),
            (None, None),
        ],
    )


def test_rounded_mean_is_exact_on_ties(spark):
    rng = random.Random(1)
    groups = [
        [rng.randint(-2000, 2000) / 10 for _ in range(rng.choice([2, 4, 6]))]
        for _ in range(300)
    ]
    groups += [[0.04999999999999999], [0.15], [-0.25], [0.1, 0.2, 0.14999999999999997]]
    groups += [
        [rng.randint(10**9, 10**14) / 10 for _ in range(2)] for _ in range(100)
    ] + [[1e18, 0.45, -1e18]]

    def compute_expected_mean(values):
        mean = sum(Decimal(repr(value)) for value in values) / len(values)
        return float(mean.quantize(Decimal("0.1"), ROUND_HALF_UP))

    df = make_df(
        spark,
        [(key, value) for key, group in enumerate(groups) for value in group],
        "key int, value double",
    )
    assert_rows(
        df.groupBy("key").agg(rounded_mean("value")),
        enumerate(map(compute_expected_mean, groups)),
        tolerance=0,
    )


def test_rounded_mean_ignores_only_null_and_non_finite_values(spark):
    groups = {
        "none": [None, NAN, INFINITY],
        "some": [-INFINITY, 1.0, 2.1],
        "huge": [3e300, 1.0, -1e300, NAN],
    }
    df = make_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    assert_rows(
        df.groupBy("key").agg(rounded_mean("value")),
        [("none", None), ("some", 1.6), ("huge", 2e300 / 3)],
    )


def test_distance_km_handles_antimeridian_and_antipodes(spark):
    position_type = "struct<latitude double, longitude double>"
    pairs = [
        ((0.0, 179.5), (0.0, -179.5)),
        ((30.0, 0.0), (-30.0, 180.0)),
        ((1.0, 1.0), None),
    ]
    distances = make_df(spark, pairs, f"a {position_type}, b {position_type}").select(
        distance_km(F.col("a"), F.col("b"))
    )
    assert_rows(
        distances, [(6371 * math.pi / 180,), (6371 * math.pi,), (None,)], tolerance=1e-7
    )


def test_parse_messages_nulls_only_unparseable_fields(spark):
    # Synthetic payloads, most of them deliberately corrupted.
    cases = {
        b'{"device_id": "a", "speed": "5.5", "engine_temp": 90}': (
            "a",
            None,
            90.0,
            True,
        ),
        b'{"speed": {"speed": 1}, "device_id": 7, "engine_temp": "NaN"}': (
            "7",
            None,
            NAN,
            True,
        ),
        b' {"DEVICE_ID": "a", "speed": "-Infinity", "engine_temp": [90]}\n': (
            None,
            -INFINITY,
            None,
            True,
        ),
        b'{"device_id": "a", "speed": 1, "note": "\xff\xfe"}': ("a", 1.0, None, True),
        b'{"device_id": "+INF", "speed": "+INF", "engine_temp" : "+Infinity"}': (
            "+INF",
            None,
            None,
            True,
        ),
        b"{}": (None, None, None, True),
        **dict.fromkeys(
            [
                None,
                b"",
                b"\xff",
                b'{"speed": 1',
                b'{"speed": 1},{}',
                b'{"speed": 1}]',
                b'{"speed": 1,}',
                b"[]",
            ],
            (None, None, None, False),
        ),
    }
    parsed = parse_messages(
        make_df(spark, [(payload,) for payload in cases], "payload binary")
    )
    assert_rows(
        parsed.select("payload", "device_id", "speed", "engine_temp", "well_formed"),
        [(payload, *values) for payload, values in cases.items()],
    )


def test_profile_includes_fields_after_very_long_string(spark):
    # Synthetic payload with a 1 MB string full of escaped quotes.
    payload = b'{"dump": "' + b'ab\\"' * 250_000 + b'", "speed": "1"}'
    profile = profile_fields(
        make_df(spark, [(NOON, payload)], "broker_ts timestamp, payload binary")
    )
    assert_rows(
        profile.select("field_name", "json_type"),
        [("dump", "string"), ("speed", "string")],
    )


def test_profile_excludes_malformed_payloads_resembling_valid_ones(spark):
    # Synthetic payloads. The first three are deliberately corrupted.
    payloads = [
        b'{"a": 1} x',
        b'{"a": 1}}',
        b'{"a": 1},"b": 2',
        b'{"a": 1}',
        b'{"a": 2}',
        b'{"a": 1, "a": "x"}',
    ]
    profile = profile_fields(
        make_df(
            spark,
            [(NOON, payload) for payload in payloads],
            "broker_ts timestamp, payload binary",
        )
    )
    assert_rows(
        profile.select("field_name", "json_type", "messages"),
        [("a", "number", 2), ("a", "string", 1)],
    )


@pytest.mark.parametrize(
    ("values", "is_valid", "reason"),
    [
        ({"speed": 0.0, "engine_temp": 200.0}, True, None),
        (
            {
                "speed": 220.0,
                "engine_temp": 40.0,
                "fuel_pct": 150.0,
                "latitude": 95.0,
                "device_id": "",
            },
            True,
            None,
        ),
        ({"device_id": None, "ts": None}, False, "null_device_id"),
        ({"ts": None, "speed": -1.0}, False, "bad_timestamp"),
        ({"speed": NAN, "engine_temp": 999.0}, False, "speed_out_of_range"),
        ({"speed": None, "engine_temp": 39.9}, False, "temp_out_of_range"),
        ({"engine_temp": None}, None, None),
    ],
)
def test_reject_reason_is_first_failed_check(spark, values, is_valid, reason):
    validated = readings_frame(spark, [make_reading("a", NOON) | values]).select(
        DEFAULT_BOUNDS.is_valid().alias("is_valid"),
        DEFAULT_BOUNDS.reject_reason().alias("reason"),
    )
    assert vars(records(validated)[0]) == {"is_valid": is_valid, "reason": reason}


def test_rejects_trailing_content_after_json_object(spark):
    # The corrupted payloads are synthetic test data.
    suffixes = [
        "",
        " \n",
        ",null]",
        ",null] garbage",
        ",{}]",
        ',{"device_id":"x"}] garbage',
        "]",
        ",null",
    ]
    rows = [
        (suffix, NOON, f'{{"device_id": "a"}}{suffix}'.encode()) for suffix in suffixes
    ]
    messages = make_df(spark, rows, "tail string, broker_ts timestamp, payload binary")
    assert_rows(
        parse_messages(messages)
        .filter("well_formed OR device_id IS NOT NULL")
        .select("tail"),
        [("",), (" \n",)],
    )
    assert_rows(
        profile_fields(messages).select("field_name", "messages"), [("device_id", 2)]
    )
