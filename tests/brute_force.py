"""Brute-force reference implementations of the graph and geometry operators."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from types import SimpleNamespace

from tests.support import great_circle_km


def component_labels(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
        adjacency[target].append(source)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += adjacency[node]
    return labels


def shortest_path_costs(origin: object, edge_weights: dict[tuple, float]) -> dict:
    """Compute the shortest-path cost to each reachable node by relaxing all edges until convergence (Bellman-Ford)."""
    costs, previous_costs = {origin: 0.0}, None
    while costs != previous_costs:
        previous_costs = dict(costs)
        for (source, target), weight in edge_weights.items():
            if source in costs:
                costs[target] = min(
                    costs.get(target, float("inf")), costs[source] + weight
                )
    return costs


def density_labels(
    points: Sequence[SimpleNamespace], radius_km: float, min_neighbours: int
) -> list[tuple]:
    """Run DBSCAN over all pairwise distances and return (id, kind, cluster) for each point."""
    adjacency = {
        a.id: [b.id for b in points if great_circle_km(a, b) <= radius_km]
        for a in points
    }
    core_ids = {
        point_id
        for point_id, neighbours in adjacency.items()
        if len(neighbours) >= min_neighbours
    }
    clusters = component_labels(
        core_ids, [(a, b) for a in core_ids for b in adjacency[a] if b in core_ids]
    )

    def label_point(point_id: int) -> tuple:
        cluster = min(
            (
                clusters[neighbour]
                for neighbour in adjacency[point_id]
                if neighbour in core_ids
            ),
            default=None,
        )
        return (
            point_id,
            (
                "core"
                if point_id in core_ids
                else "noise" if cluster is None else "border"
            ),
            cluster,
        )

    return list(map(label_point, adjacency))
