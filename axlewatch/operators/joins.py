"""Fact-to-dimension joins that handle large dimensions and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewatch.operators.sequences import Series, with_running_totals
from axlewatch.operators.totals import max_of
from axlewatch.storage.scratch import materialize

NUM_SALTS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on the input files, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Join batch or streaming ``facts`` to ``dimension`` with an inner or left join.

    A dimension within the broadcast threshold is broadcast. Otherwise each key is salted across
    ``num_salts`` partitions by the hash of ``salt_by``, a column that varies within a key, and adaptive
    execution splits any that are still too large. Salting also prevents a downstream window or aggregation
    from inheriting a partitioning that puts all rows of a hot key in one task.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(join_keys), how)
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_facts.join(salted_dimension, [*join_keys, "_salt"], how).drop("_salt")


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each fact to the ``history`` row for its ``key`` that was in effect at its ``time_col``.

    The match is the last row by ``order_by`` whose first ``order_by`` column, a timestamp, is at or before
    ``time_col``. Unmatched facts get nulls in the added columns. Timestamps must not be null.

    Facts and history are unioned into one sliced timeline, which avoids a per-key cross product.
    """
    value_cols = [
        name for name in history.columns if name != key and name not in order_by
    ]
    entry = F.struct(*order_by, *value_cols).alias("_entry")
    changes = history.filter(F.col(key).isNotNull()).select(
        key, F.col(order_by[0]).alias(time_col), entry
    )
    timeline = materialize(facts.unionByName(changes, allowMissingColumns=True))
    is_fact = F.col("_entry").isNull()
    series = Series(
        [key], F.struct(time_col, is_fact), Series.in_time([key], time_col).slice_of
    )
    matched = with_running_totals(
        timeline, series, {"_in_force": max_of("_entry")}
    ).filter(is_fact)
    return matched.select(
        *facts.columns, *[F.col("_in_force")[name].alias(name) for name in value_cols]
    )
