"""Group near-duplicate documents: MinHash LSH finds candidates, odd sketches filter, and exact Jaccard verifies.

A bucket of a million near duplicates must not be compared pairwise, but no connection may be missed:

1. Documents with identical shingle sets are collapsed into one node.
2. Each member of an LSH bucket is compared with one pivot. This resolves most buckets into a single group.
3. Members of the other buckets, which often just share a passage, are rebucketed by their rarest shingles.
   This prefix filter (Xiao et al., 2008) keeps all near duplicates and prunes documents with enough unique text.
4. Those buckets are processed with more pivots on each pass. A pivot is compared only with members of other
   groups and then removed, and a bucket is done as soon as it contains a single group.
5. A bucket that stays large holds variants of one text that fall just below the threshold. They are rebucketed
   by their rarest differences from the bucket's centre.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from axlewatch.llm.components import connected_components
from axlewatch.llm.corpus import read_table
from axlewatch.llm.minhash import SimilarityConfig, shingle_sets, sketch_texts
from axlewatch.llm.rows import split_by_bloom_filter, unwrap, wrap
from axlewatch.llm.words import sanitize_text
from axlewatch.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_INITIAL_PIVOTS = 2
_PIVOT_GROWTH = 32
_TOKEN_SET_COLUMNS = ("node", "scope", "size", "tokens")


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Map each row to doc_id, n_shingles, component_id (the group's minimum id) and kept (doc_id is that id).

    Shingles are built from ASCII-lowercased words, and a text shorter than a shingle is one shingle. A text that
    is null or has no words matches nothing. Neither does a row with a null id: it has no component and is kept.
    Duplicate rows produce duplicate results, an id that appears with different texts can merge their groups, and
    other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    sketches = materialize(
        sketch_texts(texts, config).withColumn(
            "digest", F.when(is_matchable, F.col("digest"))
        )
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    nodes = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *sketch_aggs)
    )
    roots = nodes.select("node", "digest").join(
        _find_components(texts, nodes, config), "node", "left"
    )
    grouped = sketches.join(roots, "digest", "left").withColumn(
        "component_id", F.coalesce("root", "node", "doc_id")
    )
    return grouped.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("component_id <=> doc_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, unchanged, from each of the ``near_duplicate_groups``. Repeated rows are also deduplicated."""
    results_by_id = near_duplicate_groups(docs, config).groupBy(
        F.col("doc_id").alias("id")
    )
    id_stats = results_by_id.agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR rows > 1"))
    split = split_by_bloom_filter(
        wrap(docs, id=F.col("doc_id").cast("long")), duplicate_ids.select("id")
    )
    # Partition null-id rows by text hash to keep different texts distinct and to avoid skew.
    dedup_window = Window.partitionBy(
        "id", F.when(F.isnull("id"), F.md5("row.text"))
    ).orderBy("row.text")
    retained = split.may_match.join(duplicate_ids.filter("NOT kept"), "id", "left_anti")
    deduplicated = retained.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter("repeat = 1")
    return unwrap(split.others).union(unwrap(deduplicated))


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate (``pivot``, ``node``) pairs, joining shingle sets only to those that pass the sketch filter."""

    nodes: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig

    def links(self, pairs: DataFrame) -> DataFrame:
        percent = self.similarity.percent
        sketches = self.nodes.select("node", "n_shingles", "sketch")
        sizes = [F.col("n_shingles"), F.col("pivot_n_shingles")]
        estimate = self.similarity.estimate(F.col("sketch"), F.col("pivot_sketch"))
        candidates = materialize(
            pairs.select("pivot", "node")
            .distinct()
            .join(sketches.toDF("pivot", "pivot_n_shingles", "pivot_sketch"), "pivot")
            .join(sketches, "node")
            .filter(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            .filter(estimate >= self.similarity.least_plausible_estimate())
            .select("node", "pivot", sum(sizes).alias("both_sizes"))
        )
        overlap = F.size(F.array_intersect("node_shingles", "pivot_shingles")).cast(
            "long"
        )
        meets_threshold = (100 + percent) * overlap >= percent * F.col("both_sizes")
        return (
            self._with_sets(candidates).filter(meets_threshold).select("node", "pivot")
        )

    def differences(self, pairs: DataFrame) -> DataFrame:
        """Return each pair's symmetric difference of shingles, plus a per-pivot token, as ``_TOKEN_SET_COLUMNS``."""
        sides = ("node_shingles", "pivot_shingles")
        tokens = F.concat(
            F.array_except(*sides),
            F.array_except(*reversed(sides)),
            F.array(F.xxhash64("pivot")),
        )
        pairs_with_sets = self._with_sets(
            materialize(pairs.select("pivot", "node").distinct())
        )
        return pairs_with_sets.select(
            "node", "pivot", F.size("node_shingles"), tokens
        ).toDF(*_TOKEN_SET_COLUMNS)

    def _with_sets(self, pairs: DataFrame) -> DataFrame:
        joined = pairs
        for side in ("node", "pivot"):
            joined = joined.join(
                split_by_bloom_filter(
                    self.sets.toDF(side, f"{side}_shingles"), pairs.select(side)
                ).may_match,
                side,
            )
        return joined


def _find_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``connected_components`` of the near-duplicate graph over ``nodes``.

    Bucket aggregates are materialized before being joined back so adaptive execution can split a skewed bucket.
    """
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    members = materialize(
        banded.join(
            materialize(buckets.filter("members > 1").drop("members")), "bucket"
        )
    )
    ids = members.select(F.col("node").alias("doc_id")).distinct()
    candidates = (
        split_by_bloom_filter(texts, ids).may_match.join(ids, "doc_id").distinct()
    )
    sets = materialize(
        shingle_sets(candidates, config).withColumnRenamed("doc_id", "node")
    )
    verifier = _PairVerifier(nodes, sets, config)

    non_pivots = members.filter("node <> pivot")
    groups = connected_components(materialize(verifier.links(non_pivots)))

    bucket_flags = (
        _with_groups(non_pivots, groups)
        .groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
    )
    unresolved_buckets, n_unresolved = materialize_with_count(
        bucket_flags.filter("mixed")
    )
    if not n_unresolved:
        return groups
    unresolved_nodes = materialize(
        non_pivots.join(unresolved_buckets, "bucket").select("node").distinct()
    )
    unresolved_sets = split_by_bloom_filter(sets, unresolved_nodes).may_match.join(
        unresolved_nodes, "node"
    )
    token_sets = unresolved_sets.select(
        "node", F.lit(0), F.size("shingles"), "shingles"
    ).toDF(*_TOKEN_SET_COLUMNS)
    return _merge_groups_in_buckets(
        _prefix_filter_buckets(token_sets, config.percent), groups, verifier
    )


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _prefix_filter_buckets(token_sets: DataFrame, percent: int) -> DataFrame:
    """Bucket each node by every token that could be the rarest one it shares with a near duplicate in its scope.

    Within a scope, two nodes' tokens differ in exactly as many elements as their ``size`` shingles do. They
    therefore match if their scaled token overlap reaches the sum of their ``excess``. Since they share at most the
    bucket's token and the more frequent ones, a match's excess is bounded by the node's ``reach``. ``slack``, the
    normalized gap between a node's own reach and excess, is highest at the centre of a group.
    """
    size = F.col("size").cast("long")
    n_tokens = F.col("n_tokens").cast("long")
    exploded = token_sets.withColumn("n_tokens", F.size("tokens")).withColumn(
        "token", F.explode("tokens")
    )
    entries = exploded.select(
        "node",
        "scope",
        "size",
        "n_tokens",
        F.xxhash64("scope", "token").alias("bucket"),
    )
    frequencies = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node", "scope").orderBy(
        F.desc("count"), "bucket"
    )
    prefixes = materialize(
        entries.join(frequencies, "bucket")
        .withColumn("shareable", F.row_number().over(frequency_window).cast("long"))
        .filter(percent * (n_tokens - F.col("shareable")) <= (100 - percent) * size)
        .withColumn("excess", (100 + percent) * n_tokens - (100 - percent) * size)
        .withColumn("reach", 2 * (100 + percent) * F.col("shareable") - F.col("excess"))
        .select(
            "bucket",
            "node",
            "excess",
            "reach",
            F.expr("(reach - excess) / size AS slack"),
        )
    )
    bounds = prefixes.groupBy("bucket").agg(
        F.min("excess").alias("least_excess"),
        F.max("reach").alias("most_reach"),
        F.count("*").alias("members"),
    )
    candidates = prefixes.join(
        materialize(bounds.filter("members > 1 AND least_excess <= most_reach")),
        "bucket",
    )
    return candidates.filter("reach >= least_excess AND excess <= most_reach").select(
        prefixes.columns
    )


def _merge_groups_in_buckets(
    members: DataFrame, groups: DataFrame, verifier: _PairVerifier
) -> DataFrame:
    """Extend ``groups`` with all near-duplicate edges within the buckets of ``members``.

    Each pass uses each bucket's centre and about ``n_pivots`` members outside its largest group as pivots.
    """
    n_pivots = _INITIAL_PIVOTS
    while True:
        grouped = materialize(_with_groups(members, groups))
        group_stats = grouped.groupBy("bucket", "root").agg(
            F.count("*").alias("members"),
            F.max(F.struct("slack", "node")).alias("centre"),
        )
        buckets = group_stats.groupBy("bucket").agg(
            F.max("centre")["node"].alias("centre"),
            F.max(F.struct("members", "root"))["root"].alias("largest"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
        )
        unresolved_buckets, metrics = materialize_with_metrics(
            buckets.filter("outsiders > 0"), outsiders=F.max("outsiders")
        )
        if not metrics["outsiders"]:
            return groups

        uniform_hash = F.pmod(F.xxhash64("node", F.lit(n_pivots)), F.lit(2**40)) / 2**40
        is_sampled = (F.col("root") != F.col("largest")) & (
            uniform_hash * F.col("outsiders") < n_pivots
        )
        flagged = materialize(
            grouped.join(unresolved_buckets, "bucket").withColumn(
                "is_pivot", is_sampled | F.expr("node = centre")
            )
        )
        pivots = flagged.filter("is_pivot").select(
            "bucket", F.struct("node", "root", "excess", "reach").alias("other")
        )
        pairs = flagged.join(pivots, "bucket").withColumn("pivot", F.col("other.node"))
        pairs = pairs.filter(
            "root <> other.root AND excess <= other.reach AND other.excess <= reach"
        )
        edges, n_edges = materialize_with_count(verifier.links(pairs))
        if n_edges:
            groups = connected_components(groups.union(edges))
        if metrics["outsiders"] <= n_pivots:
            return groups

        n_pivots *= _PIVOT_GROWTH
        non_pivots = flagged.filter("NOT is_pivot")
        is_oversized = F.col("outsiders") > n_pivots
        members = non_pivots.filter(~is_oversized).select(members.columns)
        if metrics["outsiders"] > n_pivots:
            diff_sets = verifier.differences(
                non_pivots.filter(is_oversized).withColumnRenamed("centre", "pivot")
            )
            members = members.union(
                _prefix_filter_buckets(
                    materialize(diff_sets), verifier.similarity.percent
                )
            )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on 3-word shingles, keeping each group's minimum id."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )
