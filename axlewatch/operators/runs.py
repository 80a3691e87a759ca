"""Skew-resistant detection of runs of consecutive rows (gaps and islands), such as trips or episodes.

Rows are first merged into run *segments* within each slice of their series. Only a slice's first and last
segments can continue into another slice, so only those are merged across a key's slices in a second pass.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from axlewatch.functions.logic import is_true
from axlewatch.operators.partitions import repartition_by_input_size
from axlewatch.operators.sequences import Series
from axlewatch.operators.totals import Total, sum_of

RowPairFunction = Callable[[Column, Column], Column]

# There are fewer segments than rows, so the second merge scales its partition count by this factor.
_SEGMENT_SIZE_FACTOR = 0.25


@dataclass(frozen=True)
class LegMetrics:
    """Metrics over the legs of a run. A leg connects a row that satisfies ``where`` to the next such row.

    ``length(from, to)`` is summed, and ``totals(from, to)`` returns any other aggregates by name. Both take
    two structs of ``columns``, which must not be null in those rows.
    """

    columns: Sequence[str]
    where: Column
    length: RowPairFunction | None = None
    totals: Callable[[Column, Column], Mapping[str, Total]] | None = None

    def figures(self, start: Column, end: Column, exists: Column) -> dict[str, Total]:
        """Return the metrics for the leg from ``start`` to ``end``. It contributes only where ``exists`` is true."""
        totals = self.totals(start, end) if self.totals else {}
        metrics = {
            name: replace(total, value=F.when(exists, total.value))
            for name, total in totals.items()
        }
        if self.length:
            metrics["length"] = sum_of(
                F.coalesce(F.when(exists, self.length(start, end)), F.lit(0.0))
            )
        return metrics


def find_runs(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    continues: RowPairFunction,
    totals: Mapping[str, Total] | None = None,
    *,
    member: Column | None = None,
    keep: Column | None = None,
    legs: LegMetrics | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy ``continues(row, next_row)``.

    ``continues`` takes two structs of ``columns``. The result has the keys, ``first_<column>`` and
    ``last_<column>`` for each of ``columns``, the ``totals``, and the ``length`` and totals of ``legs``.

    A row for which ``member`` is not true belongs to no run and ends the preceding one. ``keep`` filters
    the resulting runs. Positions must be unique within a key.
    """
    keep = F.lit(True) if keep is None else keep
    is_member = F.lit(True) if member is None else is_true(member)
    output_aggs = dict(totals or {})
    for name in columns:
        output_aggs |= _boundary_aggregates("first_", "last_", name, F.col(name))
    internal_aggs = {"_is_member": Total(is_member, F.max)}
    if legs:
        output_aggs |= legs.figures(
            F.struct(*legs.columns), F.struct(*legs.columns), exists=F.lit(False)
        )
        for name in legs.columns:
            internal_aggs |= _boundary_aggregates(
                "_leg_first_",
                "_leg_last_",
                name,
                F.when(legs.where, F.col(name)),
                skip_nulls=True,
            )
    aggregates = output_aggs | internal_aggs

    # Sort before adding the segment columns, so the shuffle and sort move less data.
    sorted_df = series.sliced(df).sortWithinPartitions(
        "_slice", *series.keys, "_position"
    )
    row_segments = sorted_df.select(
        *series.keys,
        "_position",
        "_slice",
        *[total.value.alias(name) for name, total in aggregates.items()],
    )
    merger = _SegmentMerger(columns, continues, aggregates, legs)
    segments = merger.merge(row_segments, ["_slice", *series.keys]).filter(
        F.col("_on_edge") | keep
    )
    segments = segments.withColumn(
        "_group", F.when(~F.col("_on_edge"), F.col("_slice"))
    )
    group_keys = ["_group", *series.keys]
    runs = merger.merge(
        repartition_by_input_size(segments, *group_keys, growth=_SEGMENT_SIZE_FACTOR),
        group_keys,
        only_across_slices=True,
    )
    return runs.filter(F.col("_is_member") & keep).select(*series.keys, *output_aggs)


@dataclass(frozen=True)
class _SegmentMerger:
    """Merges adjacent segments. A segment has the ``_position`` of its first row and one column per aggregate."""

    columns: Sequence[str]
    continues: RowPairFunction
    figures: Mapping[str, Total]
    legs: LegMetrics | None

    def merge(
        self,
        segments: DataFrame,
        group_keys: Sequence[str],
        only_across_slices: bool = False,
    ) -> DataFrame:
        """Merge into maximal segments within each group, flagging the first and last as ``_on_edge``."""
        window = Window.partitionBy(*group_keys).orderBy("_position")
        marked = segments.withColumns(self._marks(window, only_across_slices))
        # Non-member segments are now only needed at slice boundaries, where they may end a run in an adjacent slice.
        filtered = marked.filter(F.col("_is_member") | F.col("_on_edge"))
        grouped = filtered.withColumn(
            "_start",
            F.max("_start").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        if self.legs:
            within_run = F.col("_leg_start") >= F.col("_start")
            leg_metrics = self.legs.figures(
                F.col("_leg_origin"),
                _struct_from_prefix("_leg_first_", self.legs.columns),
                within_run,
            )
            grouped = grouped.withColumns(
                {
                    name: total.combine(F.col(name), total.value)
                    for name, total in leg_metrics.items()
                }
            )
        aggregates = [
            total.aggregate(name).alias(name) for name, total in self.figures.items()
        ]
        merged = grouped.groupBy(*group_keys, "_start").agg(
            F.max("_on_edge").alias("_on_edge"), *aggregates
        )
        return merged.withColumnRenamed("_start", "_position")

    def _marks(self, window: WindowSpec, only_across_slices: bool) -> dict[str, Column]:
        """Build boundary markers. ``_start`` is the segment's position, or null if it continues the previous one."""
        previous = F.struct(
            *[F.lag(f"last_{name}").over(window).alias(name) for name in self.columns]
        )
        continues_run = F.lag("_is_member").over(window) & F.col("_is_member")
        continues_run &= self.continues(
            previous, _struct_from_prefix("first_", self.columns)
        )
        if only_across_slices:
            continues_run &= F.lag("_slice").over(window) != F.col("_slice")
        return {
            "_start": F.when(~is_true(continues_run), F.col("_position")),
            "_on_edge": F.lag("_position").over(window).isNull()
            | F.lead("_position").over(window).isNull(),
            **(_incoming_leg_columns(self.legs, window) if self.legs else {}),
        }


def _boundary_aggregates(
    first_prefix: str,
    last_prefix: str,
    name: str,
    value: Column,
    skip_nulls: bool = False,
) -> dict[str, Total]:
    """Build aggregates for a segment's first and last ``value``. Plain columns, unlike structs, need no sort."""

    def position(column: str) -> Column:
        return (
            F.when(F.col(column).isNotNull(), F.col("_position"))
            if skip_nulls
            else F.col("_position")
        )

    return {
        first_prefix
        + name: Total(value, lambda column: F.min_by(column, position(column))),
        last_prefix
        + name: Total(value, lambda column: F.max_by(column, position(column))),
    }


def _struct_from_prefix(prefix: str, columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(prefix + name).alias(name) for name in columns])


def _incoming_leg_columns(legs: LegMetrics, window: WindowSpec) -> dict[str, Column]:
    """Build the columns for the leg leading into a segment.

    ``_leg_origin`` is the last point before the segment. ``_leg_start`` is the position of the segment
    containing that point, or null if the current segment has no point.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    origin = F.struct(
        *[
            F.last(f"_leg_last_{name}", True).over(preceding).alias(name)
            for name in legs.columns
        ]
    )
    has_point = F.col(f"_leg_last_{legs.columns[0]}").isNotNull()
    return {
        "_leg_origin": origin,
        "_leg_start": F.when(
            has_point, F.max(F.when(has_point, F.col("_position"))).over(preceding)
        ),
    }
