"""Connected components and shortest paths on graphs whose nodes are grid cells linked to nearby cells.

Label propagation takes one Spark job per hop. Edges in these graphs are local, so the grid is partitioned
into tiles instead: each task solves a whole tile, and only work that crosses a tile boundary carries over
to the next job. Tile size is bounded by geometry, regardless of the number of readings per cell.
"""

import heapq
import operator
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewatch.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_BITS = 21
# Alternating bits keep coordinate 0 away from tile boundaries at every tile size.
MAX_COORDINATE = 0b010101010101010101010
# Tiles are 2 ** bits cells wide. The last size covers the whole grid.
TILE_BITS = (8, 12, 16, _BITS)


def node_id(*coordinates: Column | str) -> Column:
    """Pack up to three coordinates, each within ``MAX_COORDINATE`` of 0, into an order-preserving id."""
    columns = [
        F.col(value) if isinstance(value, str) else value
        for value in reversed(coordinates)
    ]
    shifted = [
        F.shiftleft(value.cast("long") + MAX_COORDINATE, _BITS * i)
        for i, value in enumerate(columns)
    ]
    return reduce(operator.add, shifted)


def node_id_offset(*deltas: int) -> int:
    """Return the ``node_id`` offset for the given per-axis ``deltas``."""
    return sum(delta << _BITS * index for index, delta in enumerate(reversed(deltas)))


def node_coordinates(node_col: str, *names: str) -> list[Column]:
    """Unpack a ``node_id`` into columns with the given ``names``."""
    shifts = [_BITS * index for index in reversed(range(len(names)))]
    fields = [
        F.shiftright(node_col, shift).bitwiseAND(2**_BITS - 1) for shift in shifts
    ]
    return [
        (field - MAX_COORDINATE).cast("int").alias(name)
        for field, name in zip(fields, names)
    ]


def _tile(node_col: str, bits: int) -> Column:
    high_bits = 2**_BITS - 2**bits
    return F.col(node_col).bitwiseAND(
        sum(high_bits << (_BITS * index) for index in range(3))
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, tile_bits: tuple[int, ...] = TILE_BITS
) -> DataFrame:
    """Label each ``node`` in ``nodes`` with its ``component``, the smallest node id connected to it.

    ``edges`` has the node ids ``source`` and ``target``. Each edge is processed at the smallest tile size
    that contains both endpoints, so a large tile only handles the edges between its sub-tiles.
    """

    def label_tile(tile_edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [tile_edges["source"].to_numpy(), tile_edges["target"].to_numpy()]
        )
        ids, indexes = np.unique(endpoints, return_inverse=True)
        sources, targets = np.split(indexes, 2)
        root = np.arange(len(ids))
        while (root[sources] != root[targets]).any():
            left, right = root[sources], root[targets]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"component": ids, "merged": ids[root]})

    common_tile_bits = F.coalesce(
        *[
            F.when(_tile("source", bits) == _tile("target", bits), bits)
            for bits in tile_bits
        ]
    )
    edges, metrics = materialize_with_metrics(
        edges.withColumn("bits", common_tile_bits), bits=F.collect_set("bits")
    )
    labels = nodes.select("node", F.col("node").alias("component"))
    for level, bits in enumerate(sorted(metrics["bits"])):
        level_edges = edges.filter(F.col("bits") == bits).select(
            _tile("source", bits).alias("tile"), "source", "target"
        )
        for endpoint in ("source", "target") if level else ():
            level_edges = level_edges.join(
                labels.withColumnRenamed("node", endpoint), endpoint
            )
            level_edges = level_edges.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        merges = level_edges.groupBy("tile").applyInArrow(
            label_tile, "component long, merged long"
        )
        relabelled = labels.join(merges, "component", "left")
        labels = materialize(
            relabelled.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return labels


def shortest_paths(
    origins: DataFrame, edges: DataFrame, graph_col: str, tile_bits: int = TILE_BITS[0]
) -> DataFrame:
    """Return the minimum ``cost`` from any origin to each reachable ``node``, per value of ``graph_col``.

    ``origins`` has ``graph_col`` and ``node``. ``edges`` has ``graph_col``, ``source``, ``target`` and a
    non-negative ``cost``. The job count grows with the number of tile boundaries a shortest path crosses.
    """

    def run_dijkstra(entry_nodes: pa.Table, tile_edges: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for source, *edge in zip(
            *[
                tile_edges[name].to_pylist()
                for name in ("source", "target", "cost", "leaves")
            ]
        ):
            adjacency[source].append(edge)
        queue = sorted(
            (row["cost"], row["node"], False) for row in entry_nodes.to_pylist()
        )
        visited = {}
        while queue:
            cost, node, is_outside = heapq.heappop(queue)
            if node not in visited:
                visited[node] = (cost, is_outside)
                for target, edge_cost, leaves_tile in adjacency[node]:
                    heapq.heappush(queue, (cost + edge_cost, target, leaves_tile))
        costs, outside_flags = zip(*visited.values())
        graph_ids = pa.repeat(entry_nodes[graph_col][0], len(visited))
        return pa.table(
            {
                graph_col: graph_ids,
                "node": list(visited),
                "cost": costs,
                "pending": outside_flags,
            }
        )

    source_tile = _tile("source", tile_bits)
    edges = materialize(
        edges.withColumns(
            {"tile": source_tile, "leaves": source_tile != _tile("target", tile_bits)}
        )
    )
    best = origins.select(
        graph_col, "node", F.lit(0.0).alias("cost"), F.lit(True).alias("pending")
    )
    best, pending_count = materialize_with_count(best)
    while pending_count:
        frontier = best.filter("pending").withColumn("tile", _tile("node", tile_bits))
        active_edges = edges.join(frontier, [graph_col, "tile"], "left_semi")
        tiles = frontier.groupBy(graph_col, "tile").cogroup(
            active_edges.groupBy(graph_col, "tile")
        )
        candidates = best.unionByName(tiles.applyInArrow(run_dijkstra, best.schema))
        min_costs = candidates.groupBy(graph_col, "node").agg(
            F.min(F.struct("cost", "pending")).alias("cheapest")
        )
        best, pending_count = materialize_with_count(
            min_costs.select(graph_col, "node", "cheapest.*"), F.col("pending")
        )
    return best.drop("pending")
