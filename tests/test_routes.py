"""Test route detection on synthetic trips with known ground-truth routes."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from axlewatch.analytics.driving import trip_summaries
from axlewatch.analytics.routes import courier_routes, find_routes, recurring_routes
from tests.costs import measured
from tests.support import (
    assert_rows,
    at,
    make_reading,
    readings_frame,
    records,
    to_sorted_tuples,
)

# Waypoints (in grid cells) and trip count for each route. The first three share an origin and destination.
ROUTES = {
    "usual": ([(0, 0), (0, 8), (8, 8)], 30),
    "bypass": ([(0, 0), (8, 0), (8, 8)], 6),
    "detour": ([(0, 0), (0, 4), (-5, 4), (-5, 12), (8, 12), (8, 8)], 1),
    "way back": ([(8, 8), (0, 8), (0, 0)], 5),
    "over the date line": ([(50, 17995), (50, 18005)], 4),
    "one-off": ([(20, 20), (20, 29)], 1),
    "in the yard": ([(0, 0), (0, 1)], 5),
}


def _generate_route_readings(rng, device_id, waypoints, offset, noise_stddev):
    """Yield unevenly spaced readings along a route, a few with missing or outlier positions."""
    rows, columns = np.array(waypoints).T
    cumulative_distances = np.concatenate(
        [[0], np.cumsum(np.abs(np.diff(rows)) + np.abs(np.diff(columns)))]
    )
    distance = 0.0
    while distance < cumulative_distances[-1] + 1:
        latitude, longitude = (
            (
                np.interp(distance, cumulative_distances, axis)
                + rng.gauss(offset, noise_stddev)
            )
            / 100
            for axis in (rows, columns)
        )
        coordinates = {"latitude": latitude, "longitude": (longitude + 180) % 360 - 180}
        if 2 < distance < cumulative_distances[-1] - 2 and rng.random() < 0.06:
            coordinates = rng.choice(
                [
                    {"latitude": None},
                    {"latitude": -40.0, "longitude": rng.uniform(-90, 90)},
                ]
            )
        yield make_reading(device_id, at(distance), **coordinates)
        distance += rng.uniform(0.2, 0.9)


@pytest.mark.parametrize(
    "position",
    [(0.5, 0.01), (0, 0.05)],
    ids=["precise", "noisy on the borders of cells"],
)
def test_trips_are_grouped_by_ground_truth_route(spark, position):
    rng = random.Random(6)
    readings_by_trip = [
        _generate_route_readings(rng, f"{route}/{n}", ROUTES[route][0], *position)
        for route in ROUTES
        for n in range(ROUTES[route][1])
    ]
    readings_by_trip.append([make_reading("unlocated", at(0), latitude=None)])
    results_by_route = defaultdict(set)
    for trip in records(
        find_routes(
            readings_frame(
                spark,
                [row for trip_readings in readings_by_trip for row in trip_readings],
            )
        )
    ):
        results_by_route[trip.device_id.partition("/")[0]].add(
            (trip.route_trips, trip.strays)
        )
    assert results_by_route == {
        "usual": {(30, False)},
        "bypass": {(6, True)},
        "detour": {(None, True)},
        "way back": {(5, False)},
        "over the date line": {(4, False)},
        "one-off": {(None, False)},
        "in the yard": {(None, False)},
        "unlocated": {(None, False)},
    }


def test_batching_high_volume_lane_does_not_change_results(spark):
    rng = random.Random(7)
    readings_by_trip = [
        _generate_route_readings(rng, f"{route}/{n}", ROUTES[route][0], 0, 0.1)
        for route in ROUTES
        for n in range(ROUTES[route][1])
    ]
    readings_df = readings_frame(
        spark, [row for trip_readings in readings_by_trip for row in trip_readings]
    )
    baseline = find_routes(readings_df).toArrow()
    assert max(trip.route_trips or 0 for trip in records(baseline)) > 10
    assert_rows(
        find_routes(readings_df, batch_trips=5), to_sorted_tuples(baseline), tolerance=0
    )


def test_long_paths_are_not_shuffled_cell_by_cell(spark):
    # Each of the 90 trips drives 111 km due north, through more than 444 cells.
    rows = [
        make_reading(
            f"{lane}/{trip}",
            at(5 * step),
            latitude=10 + step / 20,
            longitude=float(lane),
        )
        for lane in range(30)
        for trip in range(3)
        for step in range(21)
    ]
    with measured(spark) as metrics:
        trips = records(find_routes(readings_frame(spark, rows)))
    assert [(trip.route_trips, trip.usual_overlap) for trip in trips] == [(3, 1.0)] * 90
    assert metrics.moved_bytes / (90 * 444) < 80


def test_paths_stay_partitioned_by_lane_for_usual_route_comparison(spark):
    # Each of the 600 trips drives 111 km due north. Identical paths only compress well in the same shuffle partition.
    rows = [
        make_reading(
            f"{lane}/{trip}",
            at(5 * step),
            latitude=10 + step / 10,
            longitude=float(lane),
        )
        for lane in range(60)
        for trip in range(10)
        for step in range(11)
    ]
    with measured(spark) as metrics:
        trips = records(find_routes(readings_frame(spark, rows)))
    assert [(trip.route_trips, trip.usual_overlap, trip.strays) for trip in trips] == [
        (10, 1.0, False)
    ] * 600
    assert metrics.moved_bytes / (600 * 444) < 21


def test_recurring_routes_are_consistent_on_sample_data(spark, sample_dir):
    trips = records(recurring_routes(spark, sample_dir))
    all_trips_df = trip_summaries(spark, sample_dir).select(
        "device_id", "start_ts", "end_ts"
    )
    assert_rows(
        all_trips_df, [(trip.device_id, trip.start_ts, trip.end_ts) for trip in trips]
    )
    trips_per_route = Counter(
        trip.route_id for trip in trips if trip.route_id is not None
    )
    assert trips_per_route and min(trips_per_route.values()) >= 3
    for trip in trips:
        assert trip.route_trips == trips_per_route.get(trip.route_id)
        assert trip.strays == (trip.usual_route_id not in (None, trip.route_id))
        assert trip.strays or trip.usual_overlap is None or trip.usual_overlap >= 0.85


def test_couriers_mostly_follow_recurring_routes_with_occasional_detours(
    spark, sample_dir
):
    trips = records(courier_routes(spark, sample_dir))
    assert np.mean([trip.route_id is not None for trip in trips]) > 0.75
    assert 0.01 < np.mean([trip.detour for trip in trips]) < 0.15
