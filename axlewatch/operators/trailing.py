"""Sliding time-window aggregates with linear cost.

With a range frame, Spark re-aggregates the whole frame for every row, which is quadratic for a high-frequency
device. Splitting time into blocks of the window length makes every frame a suffix of one block plus a prefix
of the next, both of which are running aggregates. No task holds more than two blocks of a key.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlewatch.functions.clock import floor_div, to_micros
from axlewatch.functions.logic import all_of
from axlewatch.operators.totals import Total


def with_trailing(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    span: timedelta,
    totals: Mapping[str, Total],
    include_current: bool = True,
) -> DataFrame:
    """Add ``totals`` over the rows of the same key in ``(t - span, t]``, where ``t`` is a row's ``column``.

    If ``include_current`` is false, the frame is ``[t - span, t)``. Aggregates over an empty frame are null.
    """
    return _with_sliding_totals(
        rows, keys, F.unix_micros(column), to_micros(span), totals, include_current
    )


def with_upcoming(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    span: timedelta,
    totals: Mapping[str, Total],
) -> DataFrame:
    """Add ``totals`` like ``with_trailing``, but over the forward-looking frame ``(t, t + span]``."""
    return _with_sliding_totals(
        rows,
        keys,
        -F.unix_micros(column),
        to_micros(span),
        totals,
        include_current=False,
    )


def _with_sliding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    width: int,
    totals: Mapping[str, Total],
    include_current: bool,
) -> DataFrame:
    # Replicate each contributing row into the next block, where it represents the value from one span earlier.
    all_null = all_of(total.value.isNull() for total in totals.values())
    replica_flags = F.when(all_null, F.lit([False])).otherwise(F.lit([False, True]))
    is_replica = F.col("_is_echo")
    exploded = rows.withColumn("_is_echo", F.explode(replica_flags)).withColumns(
        {
            "_block": floor_div(position, width) + is_replica.cast("long"),
            "_offset": F.pmod(position, F.lit(width)),
        }
    )
    block_window = Window.partitionBy("_block", *keys)
    suffix_window = block_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1 if include_current else 0
    )
    prefix_window = block_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    suffix_aggs, frame_aggs = {}, {}
    for name, total in totals.items():
        suffix_aggs[f"_tail_{name}"] = total.aggregate(
            F.when(is_replica, total.value)
        ).over(suffix_window)
        frame_aggs[name] = total.combine(
            total.aggregate(total.value).over(prefix_window), F.col(f"_tail_{name}")
        )
    return (
        exploded.withColumns(suffix_aggs)
        .filter(~is_replica)
        .withColumns(frame_aggs)
        .select(*rows.columns, *totals)
    )
