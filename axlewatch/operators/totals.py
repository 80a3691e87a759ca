"""Mergeable aggregates that use the same function for partial and final aggregation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """An aggregate of ``value`` that supports partial aggregation. Nulls are ignored.

    ``combine`` merges two partial results within a row. It is only required for sliding windows and leg metrics.
    """

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column] | None = None


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_of(value: Column | str) -> Total:
    """Return an aggregate for the sum of ``value``."""
    return Total(
        _to_column(value),
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
    )


def count_of(value: Column | str) -> Total:
    """Return an aggregate for the number of rows where ``value`` is not null."""
    return sum_of(_to_column(value).isNotNull().cast("long"))


def min_of(value: Column | str) -> Total:
    """Return an aggregate for the minimum of ``value``."""
    return Total(_to_column(value), F.min, F.least)


def max_of(value: Column | str) -> Total:
    """Return an aggregate for the maximum of ``value``."""
    return Total(_to_column(value), F.max, F.greatest)


def union_of(arrays: Column | str) -> Total:
    """Return an aggregate for the sorted, distinct elements of an array column."""

    def aggregate(column: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column))))

    def combine(left: Column, right: Column) -> Column:
        return F.when(left.isNull(), right).otherwise(
            F.coalesce(F.array_union(left, right), left)
        )

    return Total(_to_column(arrays), aggregate, combine)
