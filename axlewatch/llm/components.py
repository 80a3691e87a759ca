"""Connected components of a large graph, using minimum-neighbour linking and path halving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlewatch.storage.scratch import materialize, materialize_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edges_df`` must have two columns of integer node IDs.

    Edges point from the larger ID to the smaller, and a node's parent is its smallest target. Each iteration
    redirects the parent edge to the grandparent and moves every other edge to the parents of its endpoints. This
    preserves connectivity and converges to one star per component, in a number of iterations logarithmic in the
    longest path (Liu and Tarjan, 2019). Adjacency lists are never collected.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node <> root")
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        target = F.coalesce("parent_of_root", "root")
        source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        updated_df = (
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "parent_of_root"), "root", "left")
            .select(
                F.greatest(source, target).alias("node"),
                F.least(source, target).alias("root"),
                ((source != F.col("node")) | (target != F.col("root"))).alias("moved"),
            )
        )
        deduplicated_df = (
            updated_df.filter("node <> root")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        materialized_df, n_changed = materialize_with_count(
            deduplicated_df, F.col("moved")
        )
        edges_df = materialized_df.drop("moved")
        if not n_changed:
            return edges_df
