"""Skew-tolerant deduplication that selects one row per key by an explicit ordering."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # One aggregate per column lets Spark prune unused columns and use hash aggregation instead of a sort.
        deduplicated = df.groupBy(*keys).agg(
            *[agg_func(name, order_by[0]).alias(name) for name in value_cols]
        )
        return deduplicated.select(df.columns)
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("picked")
    )
    return deduplicated.select(
        *[name if name in keys else f"picked.{name}" for name in df.columns]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Rows that tie must be exact duplicates.

    Null keys compare equal. Partial aggregation removes duplicates before the shuffle, so hot keys are cheap.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. See ``first_per_key`` for ties and null keys."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def mark_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], salt: Column
) -> DataFrame:
    """Keep every row and add ``is_first``, which flags the first row per key, ordered by ``order_by``.

    To handle skew, rows are first ranked per key and ``salt``, which must be non-null. Only the top row
    of each salt bucket goes on to the key's final ranking in a single task.
    """

    def is_first_within(*partition_cols: Column | str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*keys, *partition_cols).orderBy(*order_by)
            )
            == 1
        )

    salted = df.withColumn("_heat", salt).withColumn(
        "_finalist", is_first_within("_heat")
    )
    regrouped = salted.withColumn("_heat", F.when(~F.col("_finalist"), F.col("_heat")))
    return regrouped.withColumn(
        "is_first", F.col("_finalist") & is_first_within("_heat")
    ).drop("_heat", "_finalist")
