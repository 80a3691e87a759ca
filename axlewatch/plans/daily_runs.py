"""Replay a recorded message log on a daily schedule and report dropped readings and generated alerts."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import DIMENSIONS
from axlewatch.fleet.readings import parse_messages
from axlewatch.functions.clock import utc_date
from axlewatch.operators.joins import enrich
from axlewatch.operators.watermarked import get_batch_watermark
from axlewatch.plans import flows
from axlewatch.plans.list_loads import append_dimension
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.recording import Recording
from axlewatch.sources.replay import DailyReplay
from axlewatch.storage.streams import QueryGroup, await_queries

_RUN_SCHEMA = pa.schema(
    {"run_date": pa.date32(), "watermark": pa.timestamp("us", "UTC")}
)
_ALERT_COLUMNS = (
    "run_date date, device_id string, ts timestamp, engine_temp double, max_safe_temp int, "
    "depot string, driver_id string, driver_name string"
)


def clean_daily(warehouse: FleetWarehouse, messages: DataFrame) -> DataFrame:
    """Run the cleaning stream once per broker date in ``messages``, using that date as the run ID.

    Return each ``run_date`` with the ``watermark`` inherited from previous runs.
    """
    replay = DailyReplay(messages, "broker_ts")
    stream = flows.with_ingested_at(replay.stream)
    warehouse.clean.create(parse_messages(stream).select(*flows.CLEAN_COLUMNS).schema)
    runs, watermark = [], None
    for day in replay.days():
        runs.append({"run_date": day, "watermark": watermark})
        cleaning_query = flows.build_cleaning_flow(
            warehouse.next_run(day.isoformat()), stream
        ).start()
        await_queries(cleaning_query)
        watermark = get_batch_watermark(cleaning_query.lastProgress)
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(runs, _RUN_SCHEMA))


def _daily_rule_log(warehouse: FleetWarehouse) -> DataFrame:
    run_date = F.col("run_id").cast("date").alias("run_date")
    return warehouse.rule_totals().select(
        run_date, "rule", "action", "passed", "failed"
    )


def rule_log_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream daily and return the logged pass and fail counts per run and rule."""
    recording = Recording(spark, data_dir)
    warehouse = FleetWarehouse.fresh(spark)
    clean_daily(warehouse, recording.messages())
    return _daily_rule_log(warehouse)


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream once per broker date, and report what each run received, dropped and wrote.

    Late messages are counted from the log against each run's actual watermark. Streaming metrics are unsuitable:
    they count duplicates as one row and double-count rows recomputed after an executor is lost.
    """
    recording = Recording(spark, data_dir)
    warehouse = FleetWarehouse.fresh(spark)
    runs = clean_daily(warehouse, recording.messages())
    arrivals = recording.parsed_messages().select(
        utc_date("broker_ts").alias("run_date"), "ts"
    )
    counts = (
        enrich(arrivals, runs, ["run_date"], "ts")
        .groupBy(runs.columns)
        .agg(
            F.count("*").alias("received"),
            F.count_if(F.col("ts") <= F.col("watermark")).alias("late"),
        )
    )
    drop_rule_log = _daily_rule_log(warehouse).filter(F.col("action") == "drop")
    return counts.join(
        drop_rule_log.select("run_date", F.col("passed").alias("written")),
        "run_date",
        "left",
    ).fillna(0)


def alerts_changing_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts from one run per broker date, each using the dimension records landed by that date."""
    recording = Recording(spark, data_dir)
    warehouse = FleetWarehouse.fresh(spark)
    replay = DailyReplay(recording.messages(), "broker_ts")
    flow = flows.build_cleaning_flow(warehouse, flows.with_ingested_at(replay.stream))
    landed_date = utc_date("landed_at")
    not_yet_loaded = F.lit(True)
    for day in replay.days():
        with QueryGroup(flow.start()) as cleaning_queries:
            for dimension in DIMENSIONS:
                records = recording.table(dimension.name).filter(
                    not_yet_loaded & (landed_date <= day)
                )
                append_dimension(warehouse, dimension, records, f"landed-{day}")
            cleaning_queries.wait()
        await_queries(flows.start_alerts(warehouse, run_date=F.lit(day)))
        not_yet_loaded = landed_date > day
    empty_alerts = spark.createDataFrame([], _ALERT_COLUMNS)
    return (
        warehouse.alerts.read().select(empty_alerts.columns)
        if warehouse.alerts.exists()
        else empty_alerts
    )
