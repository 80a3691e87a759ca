"""Capture a recording of a live system, so that every report and model can run on its data."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DIMENSIONS
from axlewatch.fleet.readings import BROKER_ORDER, parse_messages
from axlewatch.operators.csv_records import read_by_header
from axlewatch.operators.sequences import with_global_order
from axlewatch.plans.flows import read_raw_messages
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.landing import LandingArea
from axlewatch.sources.recording import Recording


def record(
    warehouse: FleetWarehouse,
    landing: LandingArea,
    output_dir: str,
    since: datetime | None = None,
) -> Recording:
    """Write a new recording of all landed files and the messages with a broker timestamp at or after ``since``.

    Its archive contains the readings parsed from those messages, numbered in arrival order.
    """
    recording = Recording(warehouse.spark, output_dir)
    messages, arrival_order = with_global_order(
        read_raw_messages(warehouse, since), BROKER_ORDER
    )
    recording.write("telemetry_messages", messages)
    recording.write(
        "sensor_readings",
        parse_messages(messages).withColumn("reading_id", arrival_order.position),
    )

    # The ID increases within each file, which is enough to order records with the same landing time.
    monotonic_id = F.monotonically_increasing_id()
    uploads = []
    for dimension in DIMENSIONS:
        files = landing.read_texts(dimension)
        records = read_by_header(files, dimension.types, "landed_at")
        recording.write(
            dimension.name,
            records.select("line.*", "landed_at", monotonic_id.alias("row_id")),
        )
        uploads.append(files)
    recording.write(
        "landing_files",
        reduce(DataFrame.unionByName, uploads).withColumn("file_id", monotonic_id),
    )
    return recording
