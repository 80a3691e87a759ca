"""Exact density clustering (DBSCAN) of positions, without all-pairs comparisons in dense regions.

This follows the grid method of Gunawan (2013) and of Gan and Tao (2015). Cells are sized so that all points
in a cell are neighbours. Every point in a dense cell is therefore a core point, only the few points in sparse
cells need their neighbours counted, and clusters are connected components of cells rather than points.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlewatch.functions.geo import EARTH_RADIUS_KM, to_cartesian, chord_km
from axlewatch.operators import boxes
from axlewatch.operators.grid_graph import (
    MAX_COORDINATE,
    connected_components,
    node_coordinates,
    node_id,
)
from axlewatch.operators.joins import enrich
from axlewatch.storage.scratch import materialize, materialize_with_count

# The cell diagonal equals the radius, so neighbours are at most this many cells apart on each axis.
_CELL_SEARCH_RADIUS = 2


def density_clusters(
    points: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Add ``kind`` and ``cluster`` to points with a unique ``id`` and valid ``latitude`` and ``longitude``.

    A point is ``core`` if at least ``min_neighbours`` points, itself included, lie within ``radius_km``. Core
    points within the radius of each other share a cluster, identified by its lowest core id. A non-core point
    with a core neighbour is ``border`` and joins the lowest such cluster. The rest are ``noise``.
    """
    eps = chord_km(radius_km)
    cell_size = eps / math.sqrt(3) * (1 - 1e-9)
    if EARTH_RADIUS_KM / cell_size >= MAX_COORDINATE:
        raise ValueError(f"a radius of {radius_km} km is too small for the grid")

    grid_points = materialize(
        points.withColumns(to_cartesian()).withColumn(
            "cell", node_id(*boxes.grid_cell(cell_size))
        )
    )
    cells = grid_points.groupBy("cell").agg(
        (F.count("*") >= min_neighbours).alias("is_full")
    )
    nearby_cells = materialize(_find_nearby_cells(cells))

    # Each point matches fewer than min_neighbours points per nearby sparse cell, so this join is linear.
    sparse_points = enrich(grid_points, cells.filter(~F.col("is_full")), ["cell"], "id")
    neighbour_counts = (
        _find_neighbours(sparse_points, grid_points, nearby_cells, eps)
        .groupBy("id")
        .count()
    )
    non_core_flags = neighbour_counts.filter(F.col("count") < min_neighbours).select(
        "id", F.lit(False).alias("is_core")
    )
    grid_points = materialize(
        grid_points.join(non_core_flags, "id", "left").fillna(True, ["is_core"])
    )
    core = grid_points.filter("is_core")
    non_core = grid_points.filter(~F.col("is_core"))

    clusters = materialize(
        _assign_cell_clusters(core, _find_linked_cells(core, nearby_cells, eps))
    )
    neighbour_clusters = _find_neighbours(non_core, core, nearby_cells, eps).join(
        clusters, "cell"
    )
    border_points = neighbour_clusters.groupBy("id").agg(
        F.min("cluster").alias("cluster")
    )
    labelled = enrich(core, clusters, ["cell"], "id").unionByName(
        non_core.join(border_points, "id", "left")
    )
    kind = (
        F.when(F.col("is_core"), "core")
        .when(F.col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    return labelled.select(*points.columns, kind.alias("kind"), "cluster")


def _find_nearby_cells(cells: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` pairs of occupied cells that may contain neighbours, including self-pairs."""
    block_size = 2 * _CELL_SEARCH_RADIUS
    grid = cells.select("cell", *node_coordinates("cell", *boxes.AXES))
    sources = boxes.explode_nearby_cells(grid, block_size, _CELL_SEARCH_RADIUS).select(
        F.col("cell").alias("source"),
        boxes.point().alias("origin"),
        node_id("cell_x", "cell_y", "cell_z").alias("block"),
    )
    pairs = sources.join(
        grid.withColumn("block", node_id(*boxes.grid_cell(block_size))), "block"
    )
    chebyshev_distance = F.greatest(
        *[F.abs(F.col(axis) - F.col("origin")[axis]) for axis in boxes.AXES]
    )
    return pairs.filter(chebyshev_distance <= _CELL_SEARCH_RADIUS).select(
        "source", F.col("cell").alias("target")
    )


def _find_neighbours(
    query_points: DataFrame, points: DataFrame, nearby_cells: DataFrame, eps: float
) -> DataFrame:
    """Return each query point's ``id`` once per neighbour in ``points`` within ``eps``, with the neighbour's ``cell``."""
    origins = query_points.select(
        "id", boxes.point().alias("origin"), F.col("cell").alias("source")
    )
    probes = origins.join(nearby_cells, "source").select(
        "id", "origin", F.col("target").alias("cell")
    )
    pairs = points.select("cell", *boxes.AXES).join(probes, "cell")
    return pairs.filter(
        boxes.euclidean_distance(F.col("origin"), boxes.point()) <= eps
    ).select("id", "cell")


def _find_linked_cells(
    core: DataFrame, nearby_cells: DataFrame, eps: float
) -> DataFrame:
    """Return the pairs of cells linked by two core points within ``eps`` of each other.

    A pair of boxes is linked if its sample points are within ``eps``, and pruned if its minimum distance exceeds it.
    Otherwise both boxes are split and their sub-boxes compared. Pairs of single-position boxes always resolve.
    """

    def select_join_side(box_bounds: DataFrame, side: str) -> DataFrame:
        shape = F.struct("box", "low", "high", "sample").alias(f"{side}_shape")
        return box_bounds.select(
            F.col("cell").alias(side), F.col("parent").alias(f"{side}_box"), shape
        )

    box_points = core.select(
        "cell", F.col("cell").alias("parent"), F.col("cell").alias("box"), *boxes.AXES
    )
    pairs = nearby_cells.filter(F.col("source") < F.col("target"))
    pairs = pairs.withColumns(
        {"source_box": F.col("source"), "target_box": F.col("target")}
    )
    left = F.col("source_shape")
    right = F.col("target_shape")
    boxes_in_range = (
        boxes.min_box_distance(left["low"], left["high"], right["low"], right["high"])
        <= eps
    )
    samples_in_range = boxes.euclidean_distance(left["sample"], right["sample"]) <= eps
    edges = []
    while True:
        box_bounds = box_points.groupBy("cell", "parent", "box").agg(
            *boxes.bounding_box_aggregates(), F.min(boxes.point()).alias("sample")
        )
        for side in ("source", "target"):
            pairs = pairs.join(
                select_join_side(box_bounds, side), [side, f"{side}_box"]
            )
        is_linked = F.max(samples_in_range).over(Window.partitionBy("source", "target"))
        candidates = pairs.filter(boxes_in_range).withColumn("is_linked", is_linked)
        candidates, num_unresolved = materialize_with_count(
            candidates, ~F.col("is_linked")
        )
        edges.append(candidates.filter("is_linked").select("source", "target"))
        if not num_unresolved:
            return reduce(DataFrame.unionByName, edges).distinct()
        unresolved = candidates.filter(~F.col("is_linked"))
        pairs = unresolved.select(
            "source",
            "target",
            left["box"].alias("source_box"),
            right["box"].alias("target_box"),
        )
        boxes_to_split = (
            unresolved.select(F.inline(F.array(left, right)))
            .drop("sample")
            .dropDuplicates(["box"])
        )
        sub_box_points = box_points.join(boxes_to_split, "box").withColumns(
            {"parent": F.col("box"), "box": boxes.sub_box_id()}
        )
        box_points = materialize(sub_box_points.drop("low", "high"))


def _assign_cell_clusters(core: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``cell`` with a core point a ``cluster``: the lowest core id in its connected component."""
    cells = core.groupBy(F.col("cell").alias("node")).agg(F.min("id").alias("lowest"))
    labelled = cells.join(connected_components(cells, edges), "node")
    cluster_ids = labelled.groupBy("component").agg(F.min("lowest").alias("cluster"))
    return labelled.join(cluster_ids, "component").select(
        F.col("node").alias("cell"), "cluster"
    )
