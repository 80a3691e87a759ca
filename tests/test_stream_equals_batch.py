"""Streaming results match batch results regardless of how the input is split across runs."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DRIVERS, VEHICLES
from axlewatch.fleet.readings import READING_COLUMNS, rejected
from axlewatch.fleet.summaries import WINDOW_DELAY, device_health
from axlewatch.plans import flows
from axlewatch.plans.layers import build_clean_warehouse
from axlewatch.quality.drills import with_faults
from axlewatch.quality.messages import expectation_metrics
from axlewatch.sources.messages import MessageFolder
from axlewatch.sources.recording import Recording
from axlewatch.sources.replay import split_into_loads
from axlewatch.storage.streams import await_queries
from axlewatch.storage.tables import StreamTable
from tests.support import assert_rows, records, to_sorted_tuples

# Both cutoffs fall in the middle of a health window with readings on either side.
BATCH_CUTOFFS = [
    datetime(2025, 3, 9, 23, 55, tzinfo=UTC),
    datetime(2025, 3, 11, 11, 44, tzinfo=UTC),
]


def test_in_order_stream_matches_batch_across_runs(
    spark, warehouse, awkward_dir, tmp_path
):
    recording = Recording(spark, awkward_dir)
    folder = MessageFolder(str(tmp_path))
    messages_df = recording.parsed_messages().withColumn(
        "due", F.coalesce("ts", "broker_ts")
    )
    for batch_df in split_into_loads(messages_df, "due", BATCH_CUTOFFS):
        folder.deliver(batch_df.select(recording.messages().columns))
        await_queries(flows.start_ingest(warehouse, folder.read_stream(spark)))
        flows.catch_up_silver(warehouse)
        await_queries(flows.start_health(warehouse))

    clean_df = recording.clean_messages().select(*READING_COLUMNS)
    assert_rows(warehouse.clean.read().drop("ingested_at"), to_sorted_tuples(clean_df))
    rejected_df = rejected(recording.parsed_messages()).select(
        *READING_COLUMNS, "reject_reason"
    )
    assert_rows(
        warehouse.quarantine.read().drop("ingested_at"), to_sorted_tuples(rejected_df)
    )
    watermark = max(row.ts for row in records(clean_df)) - WINDOW_DELAY
    assert_rows(
        warehouse.health.read(),
        [
            row
            for row in to_sorted_tuples(device_health(clean_df))
            if row[1] <= watermark
        ],
    )


def test_rule_log_totals_match_batch_expectation_metrics(spark, awkward_dir):
    warehouse = build_clean_warehouse(Recording(spark, awkward_dir), VEHICLES, DRIVERS)
    assert_rows(
        warehouse.rule_totals().drop("run_id"),
        to_sorted_tuples(expectation_metrics(spark, awkward_dir)),
    )


def test_streaming_fault_injection_matches_batch(spark, warehouse, awkward_dir):
    recording = Recording(spark, awkward_dir)
    table = StreamTable(warehouse, "bronze.drill", "Corrupted readings.")
    await_queries(table.append_stream(with_faults(recording.stream("sensor_readings"))))
    assert_rows(table.read(), to_sorted_tuples(with_faults(recording.archive())))
