"""A streaming flow that validates before deduplicating and quarantines every invalid message.

By default the refresh deduplicates before validating. This flow runs alongside it using the strict
rules of ``Bounds.validate_first``. It retains each row's broker position and each rejected payload, so that
any discrepancy between the two can be traced to its source message.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from axlewatch.fleet.readings import (
    BROKER_ORDER,
    READING_COLUMNS,
    READING_KEY,
    parse_messages,
)
from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.functions.logic import first_failed_check
from axlewatch.plans.first_copies import DeduplicationFlow
from axlewatch.sources.recording import Recording
from axlewatch.storage.streams import QueryGroup
from axlewatch.storage.tables import BatchAppendTable, StreamTable, Warehouse


class ValidateFirstFlow:
    """Routes messages to a clean table or a quarantine table. Only late and duplicate messages are dropped."""

    def __init__(self, warehouse: Warehouse, bounds: Bounds = DEFAULT_BOUNDS):
        self.bounds = bounds
        self.clean = BatchAppendTable(
            warehouse,
            "silver.telemetry_strict",
            "The first valid copy of each reading.",
            "silver",
        )
        self.quarantine = StreamTable(
            warehouse,
            "silver.telemetry_strict_quarantine",
            "Every invalid message, and why.",
            "silver",
        )

    def start(self, messages: DataFrame, every: timedelta | None = None) -> QueryGroup:
        """Start the cleaning and quarantine queries, resuming from their checkpoints."""
        return QueryGroup(
            self._cleaning(messages).start(every),
            self._start_quarantine(messages, every),
        )

    def catch_up(
        self, messages: DataFrame, load_messages: Callable[[], DataFrame]
    ) -> None:
        """Process all ``messages`` from a source that is not being written to; see ``DeduplicationFlow.catch_up``."""
        with QueryGroup(self._start_quarantine(messages)) as quarantine_queries:
            self._cleaning(messages).catch_up(load_messages)
            quarantine_queries.wait()

    def _judged(self, messages: DataFrame) -> DataFrame:
        return parse_messages(messages).withColumn(
            "reject_reason", first_failed_check(self.bounds.strict_checks())
        )

    def _valid(self, messages: DataFrame) -> DataFrame:
        return (
            self._judged(messages)
            .filter("reject_reason IS NULL")
            .select(*READING_COLUMNS, *BROKER_ORDER)
        )

    def _cleaning(self, messages: DataFrame) -> DeduplicationFlow:
        self.clean.create(self._valid(messages).schema)
        return DeduplicationFlow(self.clean, messages, self._valid, self.clean.append)

    def _start_quarantine(
        self, messages: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        invalid_df = self._judged(messages).filter("reject_reason IS NOT NULL")
        quarantine_df = invalid_df.select(
            "payload", *BROKER_ORDER, *READING_KEY, "reject_reason"
        )
        return self.quarantine.append_stream(quarantine_df, every)


def silver_validate_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid occurrence of each reading, with its broker position."""
    recording = Recording(spark, data_dir)
    flow = ValidateFirstFlow(Warehouse.fresh(spark))
    flow.catch_up(recording.message_stream(), recording.messages)
    return flow.clean.read().drop("broker_ts")
