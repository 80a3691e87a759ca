"""Means that are rounded to one decimal place and independent of summation order.

Sensors report one decimal place, so their means often fall exactly on a rounding tie. With doubles, the
rounding direction would depend on task completion order, so values are summed as exact decimals instead.
A double sum is the fallback only when Spark's widest decimal overflows, far beyond where doubles can resolve tenths.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TYPE = "decimal(38,18)"
_DECIMAL_UPPER_BOUND = 1e20


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def partial_mean(column: str) -> Column:
    """Aggregate the finite values of ``column`` into a partial state for ``merge_means`` or ``finalize_mean``."""
    value = F.col(column)
    decimal_sum = F.try_sum(value.try_cast(_DECIMAL_TYPE))
    return F.struct(
        decimal_sum.alias("exact"),
        F.when(
            decimal_sum.isNotNull(), F.count_if(F.abs(value) < _DECIMAL_UPPER_BOUND)
        ).alias("exact_values"),
        F.sum(F.when(is_finite(value), value)).alias("rough"),
        F.count_if(is_finite(value)).alias("values"),
    )


def merge_means(column: str) -> Column:
    """Merge multiple ``partial_mean`` states into one."""
    return F.struct(
        *[
            F.sum(F.col(column)[field]).alias(field)
            for field in ("exact", "exact_values", "rough", "values")
        ]
    )


def finalize_mean(state: Column) -> Column:
    """Return the mean rounded to one decimal place (ties away from zero), or null if there were no finite values."""
    count = F.when(state["values"] > 0, state["values"])
    # Truncating the mean to hundredths preserves the rounding direction and needs only integer division.
    hundredths = F.call_function(
        "div", state["exact"], count * F.lit("0.01").cast("decimal(2,2)")
    )
    tenths = F.call_function("div", F.round(hundredths, -1), F.lit(10))
    approx_mean = state["rough"] / count
    use_exact = (state["exact_values"] == count) & (F.abs(approx_mean) < 2**53)
    return F.coalesce(F.when(use_exact, tenths / 10), F.round(approx_mean, 1))


def rounded_mean(column: str) -> Column:
    """Aggregate the finite values of ``column`` into their exact mean, rounded to one decimal place."""
    return finalize_mean(partial_mean(column))
