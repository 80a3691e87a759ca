"""A small edge-case recording in which nearly every row is a boundary value, a tie, or malformed.

All data, including the names and the corrupted payloads, is synthetic.
"""

import json
import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from axlewatch.sources.recording import SCHEMAS
from tests.support import arrow_table

NAN, INFINITY = float("nan"), float("inf")
TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)

# Each device's starting position: near (0, 0), the date line, or the North Pole.
HOME_LOCATIONS = {
    "hot": (0.004, -0.004),
    "": (0.004, 0.004),
    "a": (0.014, -0.004),
    " A ": (0.0, 0.0),
    "é": (-10.004, 179.996),
    "east": (-10.004, -179.996),
    "north": (89.986, 20.004),
    "unlisted": (89.996, -160.004),
}
TYPICAL_GAPS = [3 * SECOND, 27 * SECOND, 30 * SECOND, 30 * SECOND, MINUTE, MINUTE]
THRESHOLDS = [3 * SECOND, 5 * MINUTE, 10 * MINUTE, 30 * MINUTE]
BOUNDARY_GAPS = [
    threshold + delta for threshold in THRESHOLDS for delta in (-TICK, 0 * TICK, TICK)
]
EDGE_CASE_VALUES = {
    "device_id": [None],
    "ts": [
        None,
        datetime(1970, 1, 1),
        datetime(1969, 12, 30, 23, 59, 59, 999999),
        datetime(2005, 7, 1, 0, 0, 1),
    ],
    "speed": [None, NAN, -0.1, 220.0, 220.1, INFINITY, 160.0],
    "engine_temp": [None, NAN, 39.9, 40.0, 200.0, 200.1, 999.0],
    "fuel_pct": [None, NAN, -INFINITY, -1.0, 0.0, 100.0, 127.5, -900.25],
    "latitude": [None, NAN, 90.0, 95.0, 0.0, 1e30],
    "longitude": [None, INFINITY, -180.0, 180.0, 180.1],
}
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "null",
    "42",
    "+LINK RESET",
    '[{"device_id": "a"}]',
    "{'device_id': 'a'}",
    '{"device_id": "a", "speed": 1',
    '{"device_id": "a"} trailing',
    '{"device_id": "a"}{"device_id": "hot"}',
    '{"device_id": 17, "ts": "2025-03-10T23:00:00Z", "speed": 1, "engine_temp": 90}',
    '{"device_id": "a", "ts": "12:30:00", "speed": 1, "engine_temp": 90}',
    '{"device_id": "a", "ts": "2025-02-30T00:00:00Z", "speed": 2, "engine_temp": 90}',
    '{"device_id": "a", "ts": 2025, "speed": 3, "engine_temp": 90}',
    '{"n\\u00e9w": "5", "néw": 5, "": [], "q\\"": {"speed": "\\\\"}, "flag": false, "SPEED": null}',
]
EDGE_CASE_STRINGS = [
    None,
    "",
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "back\\",
    "Östra 温",
]


def _generate_device_readings(
    rng: random.Random, device_id: str, start: datetime, count: int
) -> Iterator[dict]:
    """Generate readings for one device. Values change infrequently so that long runs occur."""
    ts, (latitude, longitude), speed, temperature, fuel = (
        start,
        HOME_LOCATIONS[device_id],
        0.0,
        104.9,
        50.0,
    )
    for _ in range(count):
        ts += rng.choice(BOUNDARY_GAPS if rng.random() < 0.15 else TYPICAL_GAPS)
        if rng.random() < 0.1:
            ts = (ts + MINUTE).replace(second=0, microsecond=0)
        if rng.random() < 0.3:
            speed = rng.choice([0.0, 0.0, 20.0, 40.1, 20.1, 100.0, 100.1, 0.05])
        if rng.random() < 0.15:
            temperature = rng.choice([90.05, 104.9, 105.0, 105.1, 110.0, 120.3, 130.0])
        fuel = rng.choice([fuel, fuel, fuel, 50.0, 60.0, 40.01, 30.01, 49.99])
        if speed:
            latitude = round(min(latitude + rng.uniform(-0.004, 0.004), 90), 6)
            longitude = round(
                (longitude + rng.uniform(-0.004, 0.004) + 180) % 360 - 180, 6
            )
        reading = dict(
            zip(
                EDGE_CASE_VALUES,
                (device_id, ts, speed, temperature, fuel, latitude, longitude),
            )
        )
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            column = rng.choice(list(EDGE_CASE_VALUES))
            override = (
                {column: rng.choice(EDGE_CASE_VALUES[column])}
                if rng.random() < 0.2
                else {}
            )
            yield {
                **reading,
                **override,
                "sent": ts + rng.choice([0, 0, 0, 0, 1, 10, 11, -5, -6, 300]) * MINUTE,
            }


def _generate_fleet_readings(rng: random.Random, *start_times: datetime) -> list[dict]:
    rows = [
        row
        for start in start_times
        for device_id in HOME_LOCATIONS
        for row in _generate_device_readings(
            rng, device_id, start, 120 if device_id == "hot" else 35
        )
    ]
    return rows + [rows[40]] * (len(rows) // 4)


def _generate_payload(rng: random.Random, reading: dict) -> str | None:
    non_finite = (NAN, INFINITY, -INFINITY)
    fields = {
        name: json.dumps(value) if value in non_finite else value
        for name, value in reading.items()
    }
    del fields["sent"]
    if reading["ts"] is None:
        fields["ts"] = rng.choice([None, "", "no fix"])
    else:
        utc_ts = reading["ts"].replace(tzinfo=UTC)
        local_ts = utc_ts.astimezone(timezone(timedelta(hours=5, minutes=30)))
        fields["ts"] = rng.choice([utc_ts, local_ts, reading["ts"]]).isoformat()
    if rng.random() < 0.03:
        fields[rng.choice(["speed", "fuel_pct", "extra"])] = rng.choice(
            ["5.5", True, [1], {"speed": 1}]
        )
    return (
        rng.choice(MALFORMED_PAYLOADS)
        if rng.random() < 0.04
        else json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    )


def _generate_messages(rng: random.Random) -> Iterator[tuple]:
    offsets = [0, 2**16 - 200, 2**40]
    start_times = (
        datetime(2025, 3, 9, 23, 30),
        datetime(2025, 3, 10, 23, 20),
        datetime(2025, 3, 11, 11, 30),
    )
    for reading in _generate_fleet_readings(rng, *start_times):
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([2, 200_000]) if rng.random() < 0.01 else 1
        payload = _generate_payload(rng, reading)
        yield offsets[partition], partition, reading["sent"].replace(
            microsecond=0
        ), payload and payload.encode()


def _generate_archive(rng: random.Random) -> list[dict]:
    readings = _generate_fleet_readings(
        rng, *[datetime(2025, 3, day, 23, 30) for day in (2, 7, 8, 9)]
    )
    readings = [
        row
        for row in readings
        if row["device_id"] != "east" or row["sent"] < datetime(2025, 3, 8, 12)
    ]
    ids = rng.sample(range(2**33, 2**33 + 10**5), len(readings))
    rows = [
        {**row, "reading_id": reading_id, "ingested_at": row["sent"]}
        for reading_id, row in zip(ids, readings)
    ]
    return rows + rng.sample(rows, 50)


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _generate_dimensions(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    first_ts = datetime(2025, 3, 1)
    last_ts = datetime(2025, 3, 11, 12, 1)
    times = [
        datetime(2025, 3, 3),
        datetime(2025, 3, 8),
        datetime(2025, 3, 8, 0, 5),
        datetime(2025, 3, 11),
        last_ts,
    ]
    driver_ids = [None, "", "d1", "d2", "D1", "nobody"]

    def make_vehicle(device_id: str | None, landed_at: datetime) -> tuple:
        depot = rng.choice(EDGE_CASE_STRINGS[:5])
        max_temp = rng.choice([None, 105, 110])
        return (
            device_id,
            rng.choice(EDGE_CASE_STRINGS),
            "007",
            "van",
            None,
            depot,
            rng.choice(driver_ids),
            max_temp,
            landed_at,
        )

    vehicles = [
        make_vehicle(device_id, first_ts)
        for device_id in ("hot", "", "a", "é", "A", "never", None)
    ]
    vehicles += [
        make_vehicle(rng.choice(["a", "é", "north", None]), rng.choice(times))
        for _ in range(12)
    ]
    vehicles += [(*rng.choice(vehicles[:2])[:-1], rng.choice(times)) for _ in range(6)]
    vehicles += [
        ("hot", "Brovan", "T1", "truck", 2015, "Quay", "d1", 105, last_ts),
        ("", "Brovan", "T1", "truck", 2020, "Quay", "d1", 110, last_ts),
        ("a", "Brovan", None, "truck", 2024, None, "", 105, last_ts),
        ("é", "", "T1", "van", 2018, "", "d2", 105, last_ts),
        ("east", None, None, "van", 2018, "", "nobody", None, last_ts),
        ("north", None, None, None, 2018, "quay", None, 105, last_ts),
    ]
    drivers = [
        (
            rng.choice(driver_ids[:-1]),
            name,
            rng.choice(EDGE_CASE_STRINGS),
            rng.choice([None, date(2021, 2, 26)]),
            landed_at,
        )
        for name in EDGE_CASE_STRINGS
        for landed_at in [rng.choice([first_ts, *times])]
    ]
    return _with_row_ids(vehicles), _with_row_ids(drivers)


def _generate_uploads(rng: random.Random) -> Iterator[tuple]:
    values_by_column = {
        "device_id": ["", "a", " b", '"c,d"'],
        "make": ['"say ""hi"""', '"two\nlines"', '"cr\r\nlf"', '""', "lone\rcr", "温"],
        "year": ["+2020", "-0", "", "2147483647"],
        "max_safe_temp": ["110", "107.5", " 110", "110C", "2147483648", '"105"'],
        "modem": ["9223372036854775807", "-1"],
        "litres": ["1e3", ".5", "5.", "9223372036854775808"],
        "leased": ["TRUE", "false", ""],
        "since": ["2024-02-29", ""],
        "until": ["2024-02-29", "2023-02-29"],
        "Year": [""],
        "": ["x", ""],
    }
    csv_texts = ["", "\n\r\n", "device_id"]
    for _ in range(40):
        columns = [
            "device_id",
            *rng.choices(list(values_by_column), k=rng.randrange(5)),
        ]
        rng.shuffle(columns)
        lines = [",".join(columns)]
        for _ in range(rng.randrange(6)):
            fields = [
                *[rng.choice(values_by_column[column]) for column in columns],
                rng.choice(["", "surplus"]),
            ]
            lines.append(
                ",".join(fields[: len(columns) + rng.choice([0, 0, 0, 1, -1, -9])])
            )
        line_ending = rng.choice(["\n", "\r\n"])
        csv_texts.append(
            rng.choice(["", line_ending])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )
    for file_id, text in enumerate(csv_texts):
        folder = rng.choice(["vehicles", "vehicles", "vehicles", "drivers"])
        yield file_id, folder, f"{rng.randrange(50)}.csv", datetime(
            2025, 3, rng.choice([10, 11])
        ), text


def write_recording(output_dir: Path, **tables: list) -> str:
    """Write a recording with the given rows. Omitted tables are written empty."""
    for name, schema in {
        **SCHEMAS,
        "courier_readings": SCHEMAS["sensor_readings"],
    }.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_recording(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    vehicles, drivers = _generate_dimensions(rng)
    return write_recording(
        output_dir,
        telemetry_messages=list(_generate_messages(rng)),
        sensor_readings=_generate_archive(rng),
        vehicles=vehicles,
        drivers=drivers,
        landing_files=list(_generate_uploads(rng)),
    )
