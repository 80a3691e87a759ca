"""Throttling of events to at most one per key per cooldown period."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewatch.functions.clock import floor_div, to_micros
from axlewatch.functions.logic import is_true
from axlewatch.operators.sequences import Series, with_previous, with_running_totals
from axlewatch.operators.totals import min_of
from axlewatch.storage.scratch import materialize, materialize_with_count


def throttle(
    events: DataFrame, key: str, time_col: str, cooldown: timedelta
) -> DataFrame:
    """Keep each key's first event, then each event at least ``cooldown`` after the last one kept.

    Keys and timestamps must not be null, and timestamps must be unique within a key. An event after a gap of
    at least ``cooldown`` is always kept and starts a chain. Every event points to the one that would be kept
    next. Pointer jumping doubles both the pointer distance and the resolved part of each chain per iteration,
    so a year without gaps takes 16 iterations at a 10-minute cooldown, and no task ever holds a whole key.
    """
    series = Series.in_time([key], time_col, cooldown)
    lagged = with_previous(events.withColumn("_at", series.position), series, ["_at"])
    starts_chain = ~is_true(F.col("_at") - F.col("previous._at") < to_micros(cooldown))
    marked = materialize(lagged.withColumn("_opens", starts_chain).drop("previous"))

    chains = marked.filter("_opens").select(key, "_at")
    pointers, pointer_count = materialize_with_count(
        _find_successors(marked.select(key, "_at", "_opens"), key, to_micros(cooldown))
    )
    while pointer_count:
        successors = chains.join(pointers, [key, "_at"]).select(
            key, F.col("_next").alias("_at")
        )
        chains = chains.unionByName(materialize(successors))
        second_hop = pointers.toDF(key, "_next", "_after_next")
        doubled = pointers.join(second_hop, [key, "_next"]).select(
            key, "_at", F.col("_after_next").alias("_next")
        )
        pointers, pointer_count = materialize_with_count(doubled)
    return marked.join(chains, [key, "_at"], "left_semi").select(events.columns)


def _find_successors(
    event_times: DataFrame, key: str, cooldown_micros: int
) -> DataFrame:
    """Map each ``_at`` to ``_next``, the first time in its chain at least ``cooldown_micros`` later, if any."""
    exploded = event_times.withColumn(
        "_is_probe", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    is_probe = F.col("_is_probe")
    negated_time = -(F.col("_at") + F.when(is_probe, cooldown_micros).otherwise(0))
    series = Series(
        [key],
        F.struct(negated_time, is_probe),
        floor_div(negated_time, cooldown_micros),
    )
    event_time = F.when(~is_probe, F.col("_at"))
    matched = with_running_totals(
        exploded,
        series,
        {
            "_next": min_of(event_time),
            "_opener": min_of(F.when(F.col("_opens"), event_time)),
        },
    )
    return matched.filter(
        is_probe & ~F.col("_next").eqNullSafe(F.col("_opener"))
    ).select(key, "_at", "_next")
