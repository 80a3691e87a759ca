"""Apply data quality expectations on write and log their pass/fail counts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from axlewatch.operators.expectations import Expectation, enforce_expectations, verdicts
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.storage.tables import Table


@contextmanager
def checked(
    warehouse: FleetWarehouse,
    table: Table,
    rows: DataFrame,
    rules: Sequence[Expectation],
    label: str,
) -> Iterator[DataFrame]:
    """Yield ``rows`` with ``rules`` enforced for the caller to write to ``table``, then log pass/fail counts.

    The counts are observed during the first write in the ``with`` block, so they need no extra scan. That write
    must not shuffle the rows: if an executor is lost, the stage before a shuffle is rerun and counts them twice.
    """
    observation = Observation()
    yield enforce_expectations(
        rows.observe(observation, verdicts(rules).alias("verdicts")), rules
    )
    results = observation.get["verdicts"]
    if not any(result.passed or result.failed for result in results):
        return
    entries = [
        F.struct(
            F.lit(result.rule).alias("rule"),
            F.lit(result.action).alias("action"),
            F.lit(result.passed).cast("long").alias("passed"),
            F.lit(result.failed).cast("long").alias("failed"),
        )
        for result in results
    ]
    log_rows = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(warehouse.run_id).alias("run_id"),
        F.current_timestamp().alias("logged_at"),
        F.lit(table.name).alias("table_name"),
        F.lit(label).alias("batch_label"),
        F.inline(F.array(*entries)),
    )
    warehouse.rule_log.append(log_rows, f"{table.name}-{table.version()}-{label}")
