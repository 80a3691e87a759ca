"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A source whose share of the budget would repeat it too often is capped at the maximum number of epochs, and
the excess is redistributed among the others. Documents are then repeated once per whole epoch, plus a seeded
sample for the partial epoch. Texts are never shuffled as long as the plan is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.functions.logic import is_true
from axlewatch.llm.corpus import read_table
from axlewatch.llm.draws import draw, draw_bucket_index
from axlewatch.llm.rows import unwrap, wrap
from axlewatch.llm.words import word_count
from axlewatch.operators.joins import enrich
from axlewatch.operators.sequences import Series, with_global_order, with_running_totals
from axlewatch.operators.totals import count_of, sum_of
from axlewatch.storage.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class Mixture:
    """Data mixture settings. ``budget`` is the size of the mix as a multiple of the total corpus size.

    ``weights`` is either a mapping by source, in which case unlisted sources are excluded, or a sequence
    assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: float = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame, mixture: Mixture = Mixture(), size: Column | None = None
) -> DataFrame:
    """Add ``size``, its source's ``source_size`` and ``target``, the size ``taken`` and the number of ``copies``.

    ``size`` defaults to the word count of ``text``; null counts as 0. A source misses its target by at most
    half a document, and if all sources are capped the remaining budget is unused. Null is treated as a regular
    source, and a source of size 0 gets no copies. Rows with the same doc_id, source and size each count, and
    are sampled together. Existing columns with the same names as the added ones are replaced.
    """
    return unwrap(
        _build_mix_plan(docs, mixture, size),
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), size: Column | None = None
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the number of copies that ``plan_mix`` assigns to it."""
    planned = _build_mix_plan(docs, mixture, size)
    return unwrap(
        planned.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _build_mix_plan(
    docs: DataFrame, mixture: Mixture, size: Column | None
) -> DataFrame:
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    # Null-safe join key for the source, which also sorts nulls last.
    join_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    rows = wrap(
        docs, key=join_key, source=F.col("source"), size=size, id=F.col("doc_id")
    )
    rows = rows.withColumn("draw", draw(F.lit(mixture.seed), "id", "size")).drop("id")
    sizes, n_rows = materialize_with_count(rows.drop("row"))
    sources = materialize(
        sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    targets = _allocate_budget(
        materialize(_assign_source_weights(sources, mixture.weights)), mixture
    )
    draws = materialize(
        sizes.filter("size > 0")
        .groupBy("key", "draw", "size")
        .agg(F.sum("size").alias("amount"))
    )
    plan = _with_partial_epoch_cutoffs(draws, n_rows, targets)
    in_partial_epoch = is_true(
        (F.col("draw") <= F.col("last_draw"))
        | (_size_sort_key() <= F.col("last_filler")) & (F.col("size") > 0)
    )
    copies = F.col("whole_epochs") + in_partial_epoch.cast("long")
    return enrich(rows, plan, ["key"], "draw").withColumns(
        {"copies": copies, "taken": copies * F.col("size")}
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.select(
            "key", "source_size", F.coalesce(*weight_cases, F.lit(0.0)).alias("weight")
        )
    numbered = with_running_totals(
        *with_global_order(sources, ["key"]), {"ordinal": count_of("key")}
    )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    weight_index = ((F.col("ordinal") - 1) % len(weights)).cast("int")
    return numbered.select(
        "key", "source_size", F.get(weight_array, weight_index).alias("weight")
    )


def _allocate_budget(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the budget by water-filling: raise the level (size per unit weight) until no new source is capped."""
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * float(mixture.max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        remaining_budget = (
            F.sum(size) * mixture.budget
            - F.sum(F.when(is_capped, size).otherwise(0)) * mixture.max_epochs
        )
        n_capped, next_level = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_level is None:
            break
        level = max(level, next_level)
        prev_n_capped = n_capped
    target = F.least(cap, weight * level)
    whole_epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    columns = {
        "target": target,
        "whole_epochs": whole_epochs,
        "missing": target - whole_epochs * size,
    }
    return sources.withColumns(columns).drop("weight")


def _size_sort_key() -> Column:
    return F.struct("size", "draw")


def _with_partial_epoch_cutoffs(
    draws: DataFrame, n_rows: int, targets: DataFrame
) -> DataFrame:
    """Add the two cutoffs that select each source's partial epoch.

    Documents are selected in draw order while they fit, up to ``last_draw``. The next one may be very long and
    leave a large gap, which is filled with the shortest remaining documents, up to ``last_filler``.
    """
    draw_bucket = draw_bucket_index(F.col("draw"), n_rows)
    totals = {"reached": sum_of("amount")}
    cumulative_by_draw = enrich(
        with_running_totals(draws, Series(["key"], F.col("draw"), draw_bucket), totals),
        targets,
        ["key"],
        "draw",
    )
    within_target = cumulative_by_draw.filter("reached <= missing").groupBy("key")
    draw_cutoffs = within_target.agg(
        F.max("draw").alias("last_draw"), F.max("reached").alias("drawn")
    )
    gaps = materialize(
        targets.join(draw_cutoffs, "key", "left").withColumn(
            "missing", F.expr("missing - ifnull(drawn, 0)")
        )
    )

    candidates = enrich(draws, gaps, ["key"], "draw").filter(
        "ifnull(draw > last_draw, true) AND size < 2 * missing"
    )
    cumulative_by_size = with_running_totals(
        candidates,
        Series(["key"], _size_sort_key(), F.struct("size", draw_bucket)),
        totals,
    )
    within_gap = cumulative_by_size.filter("reached - amount / 2 < missing").groupBy(
        "key"
    )
    filler_cutoffs = within_gap.agg(F.max(_size_sort_key()).alias("last_filler"))
    return materialize(gaps.join(filler_cutoffs, "key", "left"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the total word count, with round-robin source weights 3, 1, 2 and at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    planned = plan_mix(sizes, size=F.col("size"))
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
