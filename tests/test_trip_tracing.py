"""Tests for leg selection and shuffle size when building trip paths from synthetic readings."""

import random

from axlewatch.analytics.routes import build_trip_paths
from tests.costs import measured
from tests.support import at, make_reading, readings_frame, records


def test_leg_spans_missing_positions_for_at_most_ten_minutes(spark):
    rows = []
    for device_id, gap_minutes in {"bridged": 10, "too long": 11}.items():
        rows += [
            make_reading(device_id, at(5 + minute), latitude=None)
            for minute in range(1, gap_minutes)
        ]
        rows += [
            make_reading(device_id, at(5)),
            make_reading(device_id, at(5 + gap_minutes), latitude=10.05),
        ]
    rows += [
        make_reading("direct", at(0)),
        make_reading("direct", at(5), latitude=10.05),
    ]
    trips = {
        trip.device_id: trip
        for trip in records(build_trip_paths(readings_frame(spark, rows)))
    }
    assert len(trips["direct"].cells) > 22
    assert trips["bridged"].cells == trips["direct"].cells
    assert (trips["bridged"].origin, trips["bridged"].destination) == (
        (at(5), 10.0, 20.0),
        (at(15), 10.05, 20.0),
    )
    assert (
        trips["too long"].cells,
        trips["too long"].origin,
        trips["too long"].end_ts,
    ) == ((), None, at(16))


def test_readings_are_shuffled_once_without_grid_cells(spark):
    rng = random.Random(9)
    rows = [
        make_reading(
            f"courier {n}",
            at(step / 2),
            latitude=rng.gauss(step / 300, 1e-4),
            longitude=rng.gauss(n, 1e-4),
        )
        for n in range(100)
        for step in range(100)
    ]
    with measured(spark) as metrics:
        assert len(records(build_trip_paths(readings_frame(spark, rows)))) == 100
    assert metrics.moved_bytes / len(rows) < 80
