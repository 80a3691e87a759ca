"""Deduplicate readings across runs without loading historical data into the state store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from axlewatch.fleet.readings import BROKER_ORDER, READING_KEY, RESEND_DELAY
from axlewatch.functions.clock import to_micros, utc_date
from axlewatch.functions.logic import is_true
from axlewatch.operators.dedup import first_per_key
from axlewatch.operators.watermarked import deduplicate_stream
from axlewatch.storage.scratch import materialize_with_metrics, scratch_scope
from axlewatch.storage.streams import await_queries
from axlewatch.storage.tables import BatchAppendTable, BatchWriter

_CUT, _DONE = "backlog_cut", "backlog_done"


def _is_at_or_after_or_null(column: str, start: Column) -> Column:
    return (F.col(column) >= start) | F.col(column).isNull()


@dataclass(frozen=True)
class Backlog:
    """Deduplicated stored readings (``firsts``) and their maximum event time in epoch milliseconds (``newest``)."""

    firsts: DataFrame
    newest: int | None


@dataclass(frozen=True)
class DeduplicationFlow:
    """Passes the first occurrence of each reading in a stream of ``messages`` to ``write``, which populates ``table``.

    ``copies_in`` converts streaming or batch messages into candidate readings with their broker positions.
    """

    table: BatchAppendTable
    messages: DataFrame
    copies_in: Callable[[DataFrame], DataFrame]
    write: BatchWriter

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the stream, resuming from the last checkpoint."""
        return self._follow(self.copies_in(self.messages), every)

    def has_backlog(self) -> bool:
        """Return whether the table's initial load is incomplete. Runs before the first message do not count."""
        return not self.table.noted(_DONE) and (
            bool(self.table.noted(_CUT)) or not self.table.has_progress()
        )

    def catch_up(
        self,
        read_messages: Callable[[], DataFrame],
        build_backlog: Callable[[DataFrame], Backlog] | None = None,
    ) -> None:
        """Process all available messages. ``read_messages`` returns them as a batch; none may arrive meanwhile.

        The initial load covers the full history. All but the last few minutes of it fall behind the run's final
        watermark and would enter the state store only to be evicted, so that part is deduplicated in one batch.
        Callers that also need the parsed history can pass ``build_backlog`` to parse and deduplicate it themselves.
        """
        if self.has_backlog():
            with scratch_scope():
                self._work_off((build_backlog or self._sift)(read_messages()))
            if self.table.has_progress():
                self.table.pin(_DONE, "yes")
        else:
            await_queries(self.start())

    def _sift(self, stored_messages: DataFrame) -> Backlog:
        deduplicated, metrics = materialize_with_metrics(
            first_per_key(self.copies_in(stored_messages), READING_KEY, BROKER_ORDER),
            newest=F.max(F.unix_millis("ts")),
        )
        return Backlog(deduplicated, metrics["newest"])

    def _work_off(self, backlog: Backlog) -> None:
        if backlog.newest is None:
            return await_queries(self.start())
        # Retry an interrupted run with the same cutoff, so no reading is written by both the batch and the stream.
        cutoff = self.table.noted(_CUT) or str(
            backlog.newest * 1000 - to_micros(RESEND_DELAY)
        )
        self.table.pin(_CUT, cutoff)
        is_recent = is_true(F.col("ts") > F.timestamp_micros(F.lit(int(cutoff))))
        recent_metrics = Observation()
        deduplicated = backlog.firsts.observe(
            recent_metrics,
            F.min(F.when(is_recent, F.unix_micros("broker_ts"))).alias("broker_micros"),
            F.min(F.when(is_recent, F.col("msg_offset"))).alias("offset"),
        )
        self.write(deduplicated.filter(~is_recent), "stream-backlog")
        await_queries(
            self._follow(
                self.copies_in(self._messages_from(**recent_metrics.get)).filter(
                    is_recent
                )
            )
        )

    def _messages_from(
        self, broker_micros: int | None, offset: int | None
    ) -> DataFrame:
        """Return messages from a broker time and offset onward, using filters that let the scan skip older data."""
        min_broker_ts = F.timestamp_micros(F.lit(broker_micros))
        messages = self.messages.filter(
            _is_at_or_after_or_null("broker_ts", min_broker_ts)
        )
        if "broker_date" in messages.columns:
            messages = messages.filter(
                _is_at_or_after_or_null("broker_date", utc_date(min_broker_ts))
            )
        if self.table.has_progress():
            # A retried batch must see its original rows, even those since superseded by a duplicate with a higher offset.
            return messages
        # Unlike timestamps in Spark's default encoding, offsets have min/max statistics in Parquet.
        return messages.filter(_is_at_or_after_or_null("msg_offset", F.lit(offset)))

    def _follow(
        self, candidates: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        deduplicated = deduplicate_stream(
            candidates, READING_KEY, "ts", BROKER_ORDER, RESEND_DELAY
        )
        return self.table.follow(deduplicated, self.write, every, mode="update")
