"""Compare the grid, graph and proximity operators, and the jobs that use them, with brute-force implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise, product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from axlewatch.analytics.maps import depot_travel_times
from axlewatch.analytics.places import stop_places
from axlewatch.operators.density import density_clusters
from axlewatch.operators.grid_graph import (
    connected_components,
    node_coordinates,
    node_id,
    shortest_paths,
)
from axlewatch.operators.nearest import nearest_neighbour_join
from tests.brute_force import shortest_path_costs, density_labels, component_labels
from tests.costs import measured
from tests.support import (
    assert_rows,
    at,
    make_df,
    great_circle_km,
    query_duckdb,
    records,
)

# Synthetic cluster centres: (0, 0), on the antimeridian, near the North Pole, and a typical mid-latitude location.
CENTRES = [(0.0, 0.0), (-33.0, 180.0), (89.9995, 10.0), (48.1, 11.5)]


def _random_point_near(rng, centre, spread_km):
    latitude = min(centre[0] + rng.gauss(0, spread_km / 111), 89.99999)
    longitude = centre[1] + rng.gauss(0, spread_km / 111) / math.cos(
        math.radians(latitude)
    )
    return latitude, (longitude + 180) % 360 - 180


def _random_grid_graph(rng):
    cells = [
        cell
        for cell in product(range(-12, 12), repeat=2)
        if cell == (0, 0) or rng.random() < 0.5
    ]
    return cells, [
        (a, b)
        for a in cells
        for b in cells
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1
    ]


def test_connected_components_merge_across_tiles_of_every_size(spark):
    rng = random.Random(2)
    cells, edges = _random_grid_graph(rng)
    edges = rng.sample(edges, len(edges) // 2)
    nodes_df = make_df(spark, cells, "x int, y int").select(
        node_id("x", "y").alias("node")
    )
    edges_df = make_df(
        spark, [(*a, *b) for a, b in edges], "x int, y int, u int, v int"
    )
    edges_df = edges_df.select(
        node_id("x", "y").alias("source"), node_id("u", "v").alias("target")
    )
    components_df = connected_components(nodes_df, edges_df, tile_bits=(1, 3, 21))
    assert_rows(
        components_df.select(
            *node_coordinates("node", "x", "y"),
            *node_coordinates("component", "u", "v"),
        ),
        [
            (*cell, *min_cell)
            for cell, min_cell in component_labels(cells, edges).items()
        ],
    )


def test_shortest_paths_can_leave_and_reenter_tile(spark):
    rng = random.Random(3)
    graphs = {
        name: {
            edge: rng.choice([0.0, 1.0, 2.5, 40.0])
            for edge in _random_grid_graph(rng)[1]
        }
        for name in "ab"
    } | {"bare": {}}
    rows = [
        (name, *a, *b, cost)
        for name, edge_costs in graphs.items()
        for (a, b), cost in edge_costs.items()
    ]
    edges_df = make_df(
        spark, rows, "graph string, x int, y int, u int, v int, cost double"
    )
    edges_df = edges_df.select(
        "graph",
        node_id("x", "y").alias("source"),
        node_id("u", "v").alias("target"),
        "cost",
    )
    origins_df = make_df(
        spark, [(name,) for name in graphs], "graph string"
    ).withColumn("node", node_id(F.lit(0), F.lit(0)))
    result_df = shortest_paths(origins_df, edges_df, "graph", tile_bits=3)
    assert_rows(
        result_df.select("graph", *node_coordinates("node", "x", "y"), "cost"),
        [
            (name, *cell, cost)
            for name in graphs
            for cell, cost in shortest_path_costs((0, 0), graphs[name]).items()
        ],
    )


def test_density_clusters_with_duplicate_points_and_borderline_distances(spark):
    rng = random.Random(4)
    positions = [
        _random_point_near(rng, centre, spread)
        for centre in CENTRES
        for spread in (0.02, 0.3)
        for _ in range(70)
    ]
    positions += [(0.0, 0.0)] * 100
    # Two pairs of diagonal lines of points: one just over the clustering radius apart, the other just under.
    for base_longitude, gap_km in ((1.0, 0.1002), (2.0, 0.0998)):
        gap_degrees = gap_km / 111.195 / math.sqrt(2)
        positions += [
            (i * 2e-5 + offset, base_longitude + i * 2e-5 - offset)
            for i in range(60)
            for offset in (0, gap_degrees)
        ]
    rng.shuffle(positions)
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    points_df = make_df(spark, rows, "id long, latitude double, longitude double")
    expected = density_labels(records(points_df), 0.1, 5)
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert_rows(
        density_clusters(points_df, 0.1, 5).select("id", "kind", "cluster"), expected
    )


@pytest.mark.parametrize("small_box", [10_000, 12])
def test_nearest_neighbour_join_with_duplicate_points_and_ties(spark, small_box):
    rng = random.Random(5)
    lookback = timedelta(minutes=5)
    positions = [
        _random_point_near(rng, centre, spread)
        for centre in CENTRES
        for spread in (0.05, 9.0)
        for _ in range(90)
    ]
    positions += [(0.0, 0.0)] * 400
    rng.shuffle(positions)
    rows = [
        (i, rng.choice("aaaabcd"), at(rng.randrange(40) / 2), *position)
        for i, position in enumerate(positions)
    ]
    schema = "id long, owner string, ts timestamp, latitude double, longitude double"
    query_points_df = make_df(spark, rows[:300], schema)
    candidates_df = make_df(spark, rows, schema)

    expected, candidates = [], records(candidates_df)
    for query_point in records(query_points_df):
        recent_candidates = [
            c
            for c in candidates
            if c.owner != query_point.owner
            and query_point.ts - lookback <= c.ts <= query_point.ts
        ]
        distance, _, owner, ts = min(
            (great_circle_km(query_point, c), c.id, c.owner, c.ts)
            for c in recent_candidates
        )
        if distance <= 5:
            expected.append((query_point.id, owner, ts, distance))
    assert 200 < len(expected) < 300
    assert_rows(
        nearest_neighbour_join(
            query_points_df, candidates_df, 5.0, lookback, small_box
        ),
        expected,
    )


def test_candidates_far_from_all_query_points_are_shuffled_only_once(spark):
    rng = random.Random(8)
    nearby_positions = [_random_point_near(rng, CENTRES[3], 0.05) for _ in range(600)]
    distant_positions = [
        (rng.uniform(-60, 0), rng.uniform(-180, 180)) for _ in range(20_000)
    ]
    rows = [
        (i, f"owner {i % 50}", at(0), *position)
        for i, position in enumerate(nearby_positions + distant_positions)
    ]
    schema = "id long, owner string, ts timestamp, latitude double, longitude double"
    candidates_df = make_df(spark, rows, schema)
    query_point, *candidates = records(candidates_df)
    distance, owner = min(
        (great_circle_km(query_point, c), c.owner)
        for c in candidates
        if c.owner != query_point.owner
    )
    with measured(spark) as metrics:
        result_df = nearest_neighbour_join(
            make_df(spark, rows[:1], schema), candidates_df, 5.0, timedelta(minutes=5)
        )
        assert_rows(result_df, [(0, owner, at(0), distance)])
    assert metrics.moved_bytes / len(rows) < 80


def test_stop_places(spark, data_dir):
    stops = query_duckdb(
        data_dir,
        """SELECT reading_id AS id, device_id, ts, latitude, longitude FROM clean_archive WHERE is_located
        QUALIFY coalesce(lead(ts) OVER (PARTITION BY device_id ORDER BY ts) > ts + INTERVAL 10 MINUTE, true)""",
    )
    labelled_stops = zip(records(stops), density_labels(records(stops), 0.1, 5))
    expected = [
        (stop.id, stop.device_id, stop.ts, *label[1:]) for stop, label in labelled_stops
    ]
    assert_rows(stop_places(spark, data_dir), expected)


def test_depot_travel_times(spark, data_dir):
    gps_fixes = query_duckdb(
        data_dir,
        """SELECT depot, device_id, ts, [cell_lat, cell_lon] AS cell FROM listed_archive
        WHERE is_located AND depot IS NOT NULL ORDER BY ALL""",
    )
    expected = []
    for depot, group in groupby(
        sorted(records(gps_fixes), key=lambda f: (f.depot, f.device_id, f.ts)),
        lambda f: f.depot,
    ):
        depot_fixes = list(group)
        visits = [
            list(visit)[-1]
            for _, visit in groupby(depot_fixes, lambda fix: (fix.device_id, fix.cell))
        ]
        durations_by_edge = defaultdict(list)
        for source, target in pairwise(visits):
            seconds = (target.ts - source.ts).total_seconds()
            is_adjacent = max(abs(a - b) for a, b in zip(source.cell, target.cell)) == 1
            if source.device_id == target.device_id and seconds <= 600 and is_adjacent:
                durations_by_edge[source.cell, target.cell].append(seconds)
        fixes_per_cell = Counter(fix.cell for fix in depot_fixes)
        origin_cell = min(
            fixes_per_cell, key=lambda cell: (-fixes_per_cell[cell], cell)
        )
        costs = shortest_path_costs(
            origin_cell,
            {edge: fmean(durations) for edge, durations in durations_by_edge.items()},
        )
        expected += [(depot, *cell, cost) for cell, cost in costs.items()]
    assert_rows(depot_travel_times(spark, data_dir), expected)
