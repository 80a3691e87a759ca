"""Stateful streaming operators whose state is bounded by an event-time watermark."""

from collections.abc import Callable, Sequence
from datetime import MAXYEAR, MINYEAR, UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from axlewatch.functions.clock import to_interval_string, to_micros

# Spark initializes watermarks to 1970, so readings from a device whose clock was never set would be dropped as
# late, even in the first batch. Event times are therefore shifted forward by five 400-year calendar cycles.
_CLOCK_OFFSET_YEARS = 2000
_CLOCK_OFFSET_MICROS = to_micros(
    datetime(1 + _CLOCK_OFFSET_YEARS, 1, 1) - datetime(1, 1, 1)
)


def _with_shifted_watermark(
    stream: DataFrame, time_col: str, delay: timedelta
) -> DataFrame:
    """Add a watermarked ``_clock`` column: ``time_col`` shifted forward by ``_CLOCK_OFFSET_MICROS``."""
    shifted = stream.withColumn(
        "_clock", F.timestamp_micros(F.unix_micros(time_col) + _CLOCK_OFFSET_MICROS)
    )
    return shifted.withWatermark("_clock", to_interval_string(delay))


def get_batch_watermark(progress: StreamingQueryProgress | None) -> datetime | None:
    """Return a micro-batch's watermark with the clock offset removed, or None if it has not advanced yet."""
    if not progress or "watermark" not in progress.eventTime:
        return None
    year, _, rest = progress.eventTime["watermark"].partition("-")
    if (year := int(year) - _CLOCK_OFFSET_YEARS) > MAXYEAR:
        return datetime.max.replace(tzinfo=UTC)
    return datetime.fromisoformat(f"{year:04d}-{rest}") if year >= MINYEAR else None


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    delay: timedelta,
) -> DataFrame:
    """Emit the first row per key by ``order_by`` immediately. Requires ``update`` output mode.

    ``time_col`` must be one of ``keys``. A key's state is kept until the watermark, ``delay`` behind the maximum
    event time of earlier batches, reaches its time; rows at or behind the watermark are dropped as late.

    ``dropDuplicates`` keeps whichever duplicate the shuffle delivers first, which is nondeterministic.
    This aggregates instead, and emits a key only in the micro-batch where it first appears.
    """
    value_cols = [
        name for name in stream.columns if name not in keys and name not in order_by
    ]
    watermarked = _with_shifted_watermark(stream, time_col, delay).withColumn(
        "_batch", F.current_timestamp()
    )
    first_rows = watermarked.groupBy("_clock", *keys).agg(
        F.min(F.struct(*order_by, *value_cols)).alias("first"),
        (F.min("_batch") == F.max("_batch")).alias("is_new"),
    )
    return first_rows.filter("is_new").select(
        *[name if name in keys else f"first.{name}" for name in stream.columns]
    )


def aggregate_closed_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_fn: Callable[[str], Column],
    aggregates: Sequence[Column],
    delay: timedelta,
) -> DataFrame:
    """Return ``window_start``, ``window_end``, ``keys`` and ``aggregates`` per key and event-time window.

    Streaming input emits each window once, when the maximum event time is ``delay`` past its end. Batch input
    returns all windows. ``window_fn`` comes from ``fixed_windows`` or ``sessions``.
    """
    watermarked = _with_shifted_watermark(df, time_col, delay)
    grouped = watermarked.groupBy(window_fn("_clock").alias("_window"), *keys).agg(
        *aggregates
    )
    bounds = [
        F.timestamp_micros(
            F.unix_micros(f"_window.{bound}") - _CLOCK_OFFSET_MICROS
        ).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return grouped.select(*bounds, *grouped.columns[1:])


def fixed_windows(
    duration: timedelta, slide: timedelta | None = None
) -> Callable[[str], Column]:
    """Define epoch-aligned ``[start, end)`` windows of ``duration``, tumbling unless ``slide`` is given."""
    return lambda time_col: F.window(
        time_col, to_interval_string(duration), to_interval_string(slide or duration)
    )


def sessions(gap: timedelta) -> Callable[[str], Column]:
    """Define session windows of rows at most ``gap`` apart. Each ends ``gap`` after its last row."""
    return lambda time_col: F.session_window(time_col, to_interval_string(gap))


def detect_inactivity(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    columns: Sequence[str],
    delay: timedelta,
) -> DataFrame:
    """Emit ``keys``, ``time_col`` and ``columns`` for each row with no later row for its key within ``gap``.

    A row is emitted once the watermark is strictly past its time plus ``gap``, whether or not the key reappears.
    """
    watermarked = _with_shifted_watermark(stream, time_col, delay)
    # A session closes when the watermark reaches its end. Add one microsecond to make that comparison strict.
    shifted_time = F.timestamp_micros(F.unix_micros("_clock") + 1)
    shifted = watermarked.select(
        *stream.columns,
        shifted_time.alias("_tick", metadata=watermarked.schema["_clock"].metadata),
    )
    grouped = shifted.groupBy(sessions(gap)("_tick"), *keys)
    return grouped.agg(F.max(F.struct(time_col, *columns)).alias("last")).select(
        *keys, "last.*"
    )
