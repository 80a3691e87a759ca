"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned by device would put a high-frequency device's entire history into one task. Instead, each
key's rows are split into contiguous *slices* that are processed independently. Only their boundaries, one or
two rows per slice, go through a second window per key. Results do not depend on how rows are sliced.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from axlewatch.functions.clock import floor_div, period_number
from axlewatch.operators.partitions import repartition_by_input_size
from axlewatch.operators.totals import Total
from axlewatch.storage.scratch import materialize_with_count

SLICE_WIDTH = timedelta(minutes=10)


@dataclass(frozen=True)
class Series:
    """A partitioning and ordering spec: one sequence per value of ``keys``, ordered by ``position``.

    Positions must not be null. ``slice_of`` is a slice number that is non-decreasing in ``position``.
    """

    keys: Sequence[str]
    position: Column
    slice_of: Column

    @classmethod
    def in_time(
        cls, keys: Sequence[str], time_col: str, width: timedelta = SLICE_WIDTH
    ) -> "Series":
        """Create a series ordered by a timestamp column and sliced into periods of ``width``."""
        return cls(keys, F.unix_micros(time_col), period_number(time_col, width))

    def reversed(self) -> "Series":
        """Return the series in reverse order. Positions must be numeric."""
        return Series(self.keys, -self.position, -self.slice_of)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the ``_position`` and ``_slice`` columns."""
        return df.withColumns({"_position": self.position, "_slice": self.slice_of})

    def sliced(self, df: DataFrame) -> DataFrame:
        """Apply ``placed`` and repartition by slice and key. The partition count scales with input size."""
        return repartition_by_input_size(self.placed(df), "_slice", *self.keys)


def with_global_order(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, Series]:
    """Number all rows as one series sorted by ``order_by``, with evenly sized slices regardless of skew.

    The distributed sort samples its range boundaries, so the numbered rows are materialized to give every
    reader the same numbering. The number of slices is roughly the square root of the row count.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered, count = materialize_with_count(
        sorted_df.withColumn("_number", F.monotonically_increasing_id())
    )
    return numbered, Series(
        [], F.col("_number"), floor_div(F.col("_number"), math.isqrt(count) + 1)
    )


def with_previous(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``columns``; null for the first row of a key.

    Positions must be unique within a key.
    """

    def lag_struct(window: WindowSpec, prefix: str = "") -> Column:
        values = [F.lag(prefix + name).over(window).alias(name) for name in columns]
        return F.when(F.lag("_position").over(window).isNotNull(), F.struct(*values))

    # Both branches read the same columns from the same shuffle, so Spark computes ``df`` only once.
    sliced = series.sliced(df)
    slice_window = Window.partitionBy("_slice", *series.keys).orderBy("_position")
    subsequent_rows = sliced.withColumn("previous", lag_struct(slice_window)).filter(
        F.col("previous").isNotNull()
    )
    boundaries = sliced.groupBy("_slice", *series.keys).agg(
        F.min("_position").alias("_position"),
        *[
            F.min_by(name, "_position").alias(name)
            for name in df.columns
            if name not in series.keys
        ],
        *[F.max_by(name, "_position").alias(f"_last_{name}") for name in columns],
    )
    first_rows = boundaries.withColumn(
        "previous",
        lag_struct(Window.partitionBy(*series.keys).orderBy("_slice"), "_last_"),
    )
    return subsequent_rows.select(*df.columns, "previous").union(
        first_rows.select(*df.columns, "previous")
    )


def with_running_totals(
    df: DataFrame,
    series: Series,
    totals: Mapping[str, Total],
    include_current: bool = True,
) -> DataFrame:
    """Add each of ``totals`` as a running aggregate per key, including the current row if ``include_current``.

    ``df`` is read twice: once to aggregate each slice, and once to compute the running values.
    """
    inputs = series.placed(df).withColumns(
        {name: total.value for name, total in totals.items()}
    )
    slice_totals = inputs.groupBy(*series.keys, "_slice").agg(
        *[total.aggregate(name).alias(name) for name, total in totals.items()]
    )
    preceding = (
        Window.partitionBy(*series.keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each slice with a row holding the totals of all earlier slices. Its position is null, so it sorts first.
    seed_rows = slice_totals.withColumns(
        {name: total.aggregate(name).over(preceding) for name, total in totals.items()}
    )
    running_window = (
        Window.partitionBy("_slice", *series.keys)
        .orderBy(F.col("_position").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        inputs.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: total.aggregate(name).over(running_window)
                for name, total in totals.items()
            }
        )
        .filter(F.col("_position").isNotNull())
        .drop("_position", "_slice")
    )
