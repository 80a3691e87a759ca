import os
import time
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES
from axlewatch.plans.flows import start_ingest
from axlewatch.plans.list_loads import (
    ORIGIN_COLUMN,
    count_stored_and_rescued_values,
    start_dimension_load,
)
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.quality.drills import publish
from axlewatch.sources.landing import LandingArea
from axlewatch.sources.messages import MessageFolder, Topic
from axlewatch.sources.recording import Recording
from axlewatch.storage.streams import await_queries
from tests.support import (
    NOON,
    FakeBroker,
    assert_rows,
    make_df,
    query_duckdb,
    make_reading,
    readings_frame,
    to_sorted_tuples,
    vehicles_frame,
)

# Dummy broker address and credentials, for tests only.
BROKER_ENV = {
    "AXLEWATCH_BROKER_SERVERS": "broker.invalid:9093",
    "AXLEWATCH_BROKER_TOPIC": "readings",
    "AXLEWATCH_BROKER_USERNAME": "reader",
    "AXLEWATCH_BROKER_PASSWORD": r'made-up "\ secret',
}
TOPIC = Topic.from_environment(BROKER_ENV)


def test_password_is_escaped_and_excluded_from_repr():
    jaas_config = TOPIC.read_options()["kafka.sasl.jaas.config"]
    assert jaas_config.endswith(
        r'PlainLoginModule required username="reader" password="made-up \"\\ secret";'
    )
    assert "made-up" not in repr(TOPIC)
    assert Topic.from_environment({}) is None


def test_topic_is_ingested_from_earliest_offset(
    spark, warehouse, tmp_path, monkeypatch
):
    """Stub the Kafka connector with a file stream of the same columns, covering everything except the network."""
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    make_df(
        spark, [(None, b"ok \xff", "readings", 1, 7, NOON)], kafka_schema
    ).write.parquet(str(tmp_path / "log"))
    stream_df = spark.readStream.schema(kafka_schema).parquet(str(tmp_path / "log"))
    read_options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _, **options: read_options.update(options) or stream_df,
    )

    for _ in range(2):
        await_queries(start_ingest(warehouse, TOPIC.read_stream(spark)))
    assert_rows(
        warehouse.raw.read().drop("ingested_at"),
        [("ok \N{REPLACEMENT CHARACTER}", NOON, 1, 7, NOON.date())],
    )
    assert (read_options["format"], read_options["subscribe"]) == ("kafka", "readings")
    assert (read_options["startingOffsets"], read_options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert read_options["kafka.security.protocol"] == "SASL_SSL"


def test_messages_are_published_to_topic_without_key(spark, monkeypatch):
    save_call = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_call.update(options, rows=writer._df),
    )
    publish(readings_frame(spark, [make_reading("a", NOON)]), TOPIC)
    assert (save_call["format"], save_call["topic"], save_call["rows"].columns) == (
        "kafka",
        "readings",
        ["value"],
    )


def test_messages_published_to_folder_have_unique_partition_offsets(spark, tmp_path):
    folder = MessageFolder(str(tmp_path / "messages"))
    for _ in range(2):
        publish(readings_frame(spark, [make_reading("a", NOON)] * 10), folder)
    assert (
        len(
            set(
                to_sorted_tuples(
                    folder.read(spark).select("msg_partition", "msg_offset")
                )
            )
        )
        == 20
    )


def test_recording_supports_parquet_directories(
    spark, warehouse, awkward_dir, tmp_path
):
    messages_df = Recording(spark, awkward_dir).messages()
    messages_df.write.parquet(str(tmp_path / "telemetry_messages.parquet"))
    await_queries(
        start_ingest(warehouse, Recording(spark, str(tmp_path)).message_stream())
    )
    assert warehouse.raw.read().count() == messages_df.count()


@pytest.mark.parametrize(
    "dimension", [VEHICLES, DRIVERS], ids=lambda dimension: dimension.name
)
def test_csv_round_trip_preserves_text(
    spark, warehouse, awkward_dir, tmp_path, dimension
):
    landing = LandingArea(spark, str(tmp_path))
    landing.upload(dimension, Recording(spark, awkward_dir).table(dimension.name))
    for _ in range(2):
        await_queries(
            start_dimension_load(warehouse, dimension, landing.read_stream(dimension))
        )
    loaded_df = warehouse.dimension(dimension).read().drop(ORIGIN_COLUMN)
    assert loaded_df.dtypes == list(dimension.types.items())
    expected = query_duckdb(
        awkward_dir,
        f"SELECT * EXCLUDE (row_id, landed_at) FROM loaded_{dimension.name}",
    )
    assert_rows(loaded_df, to_sorted_tuples(expected))


@pytest.fixture
def load_drivers(spark, warehouse, tmp_path):
    """Write and load driver CSVs under a new schema prefix on each call, so only persisted state carries over."""
    run_counter = count()

    def load(days_old=0, **file_contents):
        landing = LandingArea(spark, str(tmp_path))
        for name, content in file_contents.items():
            file = Path(str(landing.folder(DRIVERS))) / f"{name}.csv"
            file.write_bytes(
                content if isinstance(content, bytes) else content.encode("utf-8-sig")
            )
            os.utime(file, (time.time() - days_old * 86400,) * 2)
        run_warehouse = FleetWarehouse(
            spark, warehouse.root, f"{warehouse.schema_prefix}run{next(run_counter)}_"
        )
        await_queries(
            start_dimension_load(run_warehouse, DRIVERS, landing.read_stream(DRIVERS))
        )
        return warehouse.drivers.read().drop(ORIGIN_COLUMN, "name", "license_category")

    return load


def test_load_evolves_schema_and_rescues_type_mismatches_with_source_file(
    warehouse, load_drivers
):
    load_drivers(a="points,driver_id,hired_date\r\n3,007,2021-02-26\r\n4,,\r\n")
    drivers_df = load_drivers(
        a="driver_id\nchanged\n",
        b="hired_date,shift,driver_id,points\nsoon,night,008,many,extra\n",
    )
    assert drivers_df.dtypes == [
        ("driver_id", "string"),
        ("hired_date", "date"),
        ("points", "int"),
        ("shift", "string"),
    ]
    assert_rows(
        drivers_df, [("007", date(2021, 2, 26), 3, None), ("008", None, None, "night")]
    )
    assert_rows(
        warehouse.rescued_values().select("file_name", "id", "column", "value"),
        [
            ("b.csv", "008", "hired_date", "soon"),
            ("b.csv", "008", "points", "many"),
            ("b.csv", "008", None, "extra"),
        ],
    )
    assert_rows(warehouse.rule_totals().select("passed", "failed"), [(1, 1), (1, 0)])


def test_load_tolerates_malformed_headers(warehouse, load_drivers):
    malformed_header_csv = (
        'driver_id,"a.b, `c` {d}",file_name,line,_origin,NAME,,line\nd,1,2,3,4,5,6,7\n'
    )
    drivers_df = load_drivers(
        a=malformed_header_csv, empty="", binary=b"\xff\xfe\n\x00"
    ).drop("hired_date")
    assert drivers_df.columns == [
        "driver_id",
        "a.b, `c` {d}",
        "file_name",
        "line",
        "\N{REPLACEMENT CHARACTER}" * 2,
    ]
    assert_rows(drivers_df, [("d", 1, 2, 3, None)])
    rescued_df = count_stored_and_rescued_values(warehouse, DRIVERS).filter(
        "rescued_value IS NOT NULL"
    )
    assert_rows(
        rescued_df.select("column_name", "rescued_value"),
        [("_origin", "4"), ("NAME", "5"), (None, "6"), (None, "7")],
    )


def test_backdated_dimension_file_is_loaded_once(load_drivers):
    load_drivers(new="driver_id\nnew\n")
    load_drivers(days_old=30, old="driver_id\nold\n")
    assert_rows(load_drivers().select("driver_id"), [("new",), ("old",)])


def test_backdated_message_file_is_ingested_once(spark, warehouse, tmp_path):
    broker = FakeBroker(spark, tmp_path)
    broker.send(make_reading("new", NOON))
    await_queries(start_ingest(warehouse, broker.folder.read_stream(spark)))
    existing_files = set(tmp_path.rglob("*.parquet"))
    broker.send(make_reading("old", NOON))
    for file in set(tmp_path.rglob("*.parquet")) - existing_files:
        os.utime(file, (time.time() - 30 * 86400,) * 2)
    for _ in range(2):
        await_queries(start_ingest(warehouse, broker.folder.read_stream(spark)))
    assert_rows(warehouse.raw.read().select("offset"), [(0,), (1,)])


def test_export_reuses_file_names_and_preserves_row_order_and_unrelated_files(
    spark, tmp_path
):
    landing = LandingArea(spark, str(tmp_path), records_per_file=2)
    folder = tmp_path / "vehicles"
    folder.mkdir()
    (folder / "by_hand.csv").write_text("device_id\nmine\n")
    vehicles_df = vehicles_frame(
        spark, *[{"device_id": str(index)} for index in range(23)]
    )
    for row_count in (23, 3):
        landing.export(
            VEHICLES, vehicles_df.filter(f"row_id < {row_count}").repartition(3)
        )
        assert len(landing.file_names(VEHICLES)) == 13
        csv_texts = [
            text
            for _, text in to_sorted_tuples(
                landing.read_texts(VEHICLES).select("file_name", "csv_text")
            )
        ]
        device_ids = [
            line.partition(",")[0]
            for text in csv_texts
            for line in text.splitlines()[1:]
        ]
        assert device_ids == [*map(str, range(row_count)), "mine"]
