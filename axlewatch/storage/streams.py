"""Helpers for configuring, monitoring and awaiting streaming queries."""

from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from threading import Condition, Event
from typing import NamedTuple, Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from axlewatch.operators.watermarked import get_batch_watermark

_POLL_SECONDS = 1
_EVENT_TIMEOUT_SECONDS = 30

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"

# By default, a file stream skips files over a week older than the latest one, so it can miss copied or moved files.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}

_DEFAULTS = {
    # The state keys of a backlog do not fit on the heap, so use RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge session windows before the shuffle to avoid task skew from high-volume devices.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Unlike the default encoding, this one has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# On a mounted disk, Hadoop already checksums every file, and Spark's default checkpoint file manager
# spawns several shell processes per checkpoint file.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def default_stream_settings(spark: SparkSession, uri: str) -> dict[str, str]:
    """Return the SQL settings for streams that write under ``uri``. Session values override the defaults."""
    defaults = _DEFAULTS | (_MOUNTED_DISK_DEFAULTS if uri.startswith("file:") else {})
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of the block. Queries started inside it keep their own copy."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Progress(NamedTuple):
    """Cumulative streaming metrics for one table. ``late_rows`` is counted after duplicates are merged."""

    input_rows: int = 0
    late_rows: int = 0
    watermark: datetime | None = None


class ProgressTotals(StreamingQueryListener):
    """Accumulates micro-batch metrics in ``by_table`` for queries that start and end within a ``with`` block."""

    def __init__(self, spark: SparkSession):
        self.by_table: dict[str, Progress] = {}
        self._streams = spark.streams
        self._running = set()
        self._changed = Condition()

    def __enter__(self) -> Self:
        self._streams.addListener(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        # Events arrive in order but on another thread, so totals are final once all termination events are received.
        with self._changed:
            self._changed.wait_for(lambda: not self._running, _EVENT_TIMEOUT_SECONDS)
        self._streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._changed:
            self._running.add(event.runId)
            self.by_table.setdefault(event.name, Progress())

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        batch = event.progress
        if batch.runId in self._running:
            input_rows, late_rows, _ = self.by_table[batch.name]
            late_rows += sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            )
            self.by_table[batch.name] = Progress(
                input_rows + batch.numInputRows, late_rows, get_batch_watermark(batch)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()


class QueryGroup:
    """Streaming queries that succeed or fail together. Exiting the ``with`` block stops them all."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def add(self, query: StreamingQuery) -> StreamingQuery:
        """Add a started query to the group and return it."""
        self.queries.append(query)
        return query

    def wait(self, stop_event: Event | None = None) -> None:
        """Block until all queries terminate, or stop them all once ``stop_event`` is set.

        If one query fails, the others are stopped and its exception is raised.
        """
        with self:
            active_queries = deque(self.queries)
            while active_queries and not (stop_event and stop_event.is_set()):
                query = active_queries.popleft()
                if not query.awaitTermination(_POLL_SECONDS):
                    active_queries.append(query)

    def catch_up(self) -> None:
        """Block until each query, in insertion order, has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all active queries. An interrupted micro-batch is reprocessed on restart."""
        for query in self.queries:
            if query.isActive:
                query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for concurrently running triggered queries to terminate."""
    QueryGroup(*queries).wait()
