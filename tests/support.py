"""Helpers for building small inputs and for comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from threading import Event, Thread
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axlewatch.functions.geo import EARTH_RADIUS_KM
from axlewatch.sources.messages import MESSAGE_SCHEMA, MessageFolder
from axlewatch.sources.recording import SCHEMAS
from axlewatch.specs import resolve_sql_dependencies, spec_path

NOON = datetime(2025, 3, 10, 12)
STATE_ON_HEAP = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
}


def at(minutes: float = 0, seconds: float = 0, micros: int = 0) -> datetime:
    """Return ``NOON`` plus the given offset. Naive datetimes are in UTC throughout the tests."""
    return NOON + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def records(result: DataFrame | pa.Table) -> list[SimpleNamespace]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        SimpleNamespace(
            **{name: _normalize_value(value) for name, value in row.items()}
        )
        for row in table.to_pylist()
    ]


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(vars(record).values()) for record in records(result)), key=_sort_key
    )


def assert_rows(
    result: DataFrame | pa.Table,
    expected_rows: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, and NaN equals NaN."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = to_sorted_tuples(result)
    expected = sorted(map(tuple, expected_rows), key=_sort_key)
    diffs = [
        pair
        for pair in zip(actual, expected)
        if not all(values_match(*values) for values in zip(*pair, strict=True))
    ]
    assert (
        not diffs
    ), f"first of {len(diffs)} differences: found {diffs[0][0]}, expected {diffs[0][1]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against a recording. The statement may reference the shared relations."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(resolve_sql_dependencies(statement)))


def assert_meets_spec(
    spark: SparkSession, job, data_dir: str, unstated: Sequence[str] = ()
) -> None:
    """Assert that a job's schema and rows match its SQL spec. ``unstated`` columns only need to be populated."""
    actual = job(spark, data_dir).toArrow()
    expected = query_duckdb(data_dir, spec_path(job).read_text())
    for name in unstated:
        assert all(actual[name].to_pylist()), name
    actual = actual.drop_columns(list(unstated))

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_rows(actual, to_sorted_tuples(expected))


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly dropping all shuffle outputs, backing off so every stage can finish."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        seconds = 0.3
        while not stop_event.wait(seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            seconds *= 1.1

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def great_circle_km(start: SimpleNamespace, end: SimpleNamespace) -> float:
    delta_lat = math.radians(end.latitude - start.latitude)
    delta_lon = math.radians(end.longitude - start.longitude)
    cos_lat_product = math.cos(math.radians(start.latitude)) * math.cos(
        math.radians(end.latitude)
    )
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(haversine, 1)))


READING_SCHEMA = (
    "device_id string, ts timestamp, speed double, engine_temp double, fuel_pct double, "
    "latitude double, longitude double"
)
_READING_DEFAULTS = {
    "speed": 50.0,
    "engine_temp": 90.0,
    "fuel_pct": 60.0,
    "latitude": 10.0,
    "longitude": 20.0,
}


def make_reading(
    device_id: str | None, ts: datetime | str | None, **overrides: object
) -> dict:
    """Build a synthetic reading from valid defaults and any ``overrides``."""
    return {"device_id": device_id, "ts": ts, **_READING_DEFAULTS, **overrides}


def readings_frame(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    return make_df(spark, readings, READING_SCHEMA)


def vehicles_frame(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build synthetic vehicle rows. By default ``max_safe_temp`` is 110 and ``landed_at`` is well before ``NOON``."""
    defaults = {
        "max_safe_temp": 110,
        "depot": "Quay",
        "landed_at": datetime(2025, 1, 1),
    }
    return make_df(
        spark,
        [{"row_id": i, **defaults, **row} for i, row in enumerate(rows)],
        SCHEMAS["vehicles"],
    )


class FakeBroker:
    """Writes synthetic readings to a message folder, in order and with consecutive offsets."""

    def __init__(self, spark: SparkSession, path: Path):
        self.spark = spark
        self.folder = MessageFolder(str(path))
        self._offsets = count()

    def send(self, *readings: dict, broker_ts: datetime = NOON) -> None:
        payloads = [
            json.dumps(reading, default=datetime.isoformat).encode()
            for reading in readings
        ]
        messages = [
            (next(self._offsets), 0, broker_ts, payload) for payload in payloads
        ]
        self.folder.deliver(make_df(self.spark, messages, MESSAGE_SCHEMA))
