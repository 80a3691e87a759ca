"""Detection of recurring routes and route deviations.

A trip's *path* is the set of small grid cells it crosses. Its *lane* is its origin-destination pair, where each site
is a cluster of trip endpoints. A path overlaps another wherever its cells match or neighbour the other's, so grid
boundaries never split a site or a road. Within a lane, paths with high overlap form one *route*.

To avoid all-pairs comparison, each trip is compared only with its *leaders*: the most typical trip through each of
its cells. The cost is therefore linear even in a lane that holds a third of all trips. Path size grows with the
distance driven, which is bounded by the top speed, rather than with the number of readings.

Paths are shuffled by lane as arrays and exploded into cells only after the shuffle. To handle skew, large lanes are
salted into *batches* that go to different tasks. Per-cell aggregates and reference paths are shared across batches,
so salting does not affect the results.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from axlewatch.fleet.readings import (
    ARCHIVE_ORDER,
    clean,
    device_timeline,
    engine_kept_running,
)
from axlewatch.fleet.rules import TOP_SPEED_KMH
from axlewatch.functions.geo import to_cartesian, distance_km, implied_kmh, is_located
from axlewatch.operators.boxes import AXES
from axlewatch.operators.density import density_clusters
from axlewatch.operators.grid_graph import node_id, node_id_offset
from axlewatch.operators.joins import enrich
from axlewatch.operators.partitions import repartition_by_input_size
from axlewatch.operators.runs import LegMetrics, find_runs
from axlewatch.operators.totals import Total, count_of, max_of, min_of, union_of
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize

MIN_ROUTE_OVERLAP = 0.85
MIN_RECURRING_TRIPS = 3
SITE_RADIUS_KM = 0.3
CELL_KM = 0.25
# The number of cells that share a grid vertex. Paths with at most this many cells are treated as yard movements.
YARD_CELLS = 8
TRIPS_PER_BATCH = 1000

_GPS_FIX_COLUMNS = ("ts", "latitude", "longitude")
_BATCH_KEY = ("lane", "batch")
# Per stored byte, paths explode into several times as many rows as readings.
_PATH_GROWTH_FACTOR = 4


def _rasterize_leg(start: Column, end: Column) -> dict[str, Total]:
    """Build aggregates for the endpoints of the segment between two GPS fixes and the cells it crosses.

    Interpolation fills gaps left by missing readings. Impossible legs contribute no endpoints or cells.
    """
    is_valid_leg = engine_kept_running(start, end) & (
        implied_kmh(start, end) <= TOP_SPEED_KMH
    )
    num_steps = F.floor(2 * distance_km(start, end) / CELL_KM) + 1

    def to_point(fix: Column) -> Column:
        return F.struct(
            *[value.alias(axis) for axis, value in to_cartesian(fix).items()]
        )

    def rasterize_segment(segment: Column) -> Column:
        def interpolate_cell(step: Column) -> Column:
            first = segment["first"]
            last = segment["last"]
            fraction = step / segment["steps"]
            return node_id(
                *[
                    F.floor(
                        (first[axis] + (last[axis] - first[axis]) * fraction) / CELL_KM
                    )
                    for axis in AXES
                ]
            )

        return F.array_distinct(
            F.transform(F.sequence(F.lit(0), segment["steps"]), interpolate_cell)
        )

    # Wrap the segment in an array so it is evaluated once rather than at every step.
    segments = F.array(
        F.struct(
            to_point(start).alias("first"),
            to_point(end).alias("last"),
            num_steps.alias("steps"),
        )
    )
    return {
        "cells": union_of(
            F.when(is_valid_leg, F.transform(segments, rasterize_segment)[0])
        ),
        "origin": min_of(F.when(is_valid_leg, start)),
        "destination": max_of(F.when(is_valid_leg, end)),
    }


def build_trip_paths(readings: DataFrame) -> DataFrame:
    """Return each trip with its ``cells`` and, if available, ``origin`` and ``destination``. GPS outliers are skipped."""
    legs = LegMetrics(_GPS_FIX_COLUMNS, is_located(), totals=_rasterize_leg)
    trips = find_runs(
        readings, device_timeline(), ["ts"], engine_kept_running, legs=legs
    )
    return trips.withColumnsRenamed({"first_ts": "start_ts", "last_ts": "end_ts"})


def _assign_lanes(
    trips: DataFrame, site_radius_km: float, min_recurring_trips: int
) -> DataFrame:
    """Return the ``trip_id`` and ``lane`` of each trip whose origin and destination are both in a cluster."""
    endpoints = trips.select(
        "trip_id", F.posexplode(F.array("origin", "destination")).alias("side", "fix")
    )
    points = endpoints.select(
        "trip_id",
        "side",
        F.xxhash64("trip_id", "side").alias("id"),
        "fix.latitude",
        "fix.longitude",
    )
    by_trip = density_clusters(points, site_radius_km, min_recurring_trips).groupBy(
        "trip_id"
    )
    lanes = by_trip.agg(
        F.min_by("cluster", "side").alias("start"),
        F.max_by("cluster", "side").alias("end"),
    ).dropna()
    return lanes.select("trip_id", F.xxhash64("start", "end").alias("lane"))


def _assign_batches(lanes: DataFrame, batch_trips: int) -> DataFrame:
    """Add a ``batch`` salt to each trip, or null for lanes with at most ``batch_trips`` trips."""
    batch_counts = lanes.groupBy("lane").agg(
        F.ceil(F.count("*") / batch_trips).alias("batches")
    )
    enriched = enrich(
        lanes,
        materialize(batch_counts.filter("batches > 1")),
        ["lane"],
        "trip_id",
        "left",
    )
    return enriched.select(
        "trip_id", "lane", F.pmod("trip_id", "batches").alias("batch")
    )


def _repartition_by_batch(paths: DataFrame) -> DataFrame:
    return repartition_by_input_size(paths, *_BATCH_KEY, growth=_PATH_GROWTH_FACTOR)


def _aggregate_over_cells(
    paths: DataFrame, cell_agg: Total, path_agg: Column
) -> DataFrame:
    """Compute ``cell_agg`` per lane and cell as ``total``, then return each path with ``path_agg`` over its cells."""
    is_salted = F.col("batch").isNotNull()
    inputs = paths.select(
        "trip_id", *_BATCH_KEY, "cells", cell_agg.value.alias("total")
    )
    agg_expr = cell_agg.aggregate("total")

    def explode_cells(df: DataFrame) -> DataFrame:
        return _repartition_by_batch(df).select(
            "trip_id", *_BATCH_KEY, "total", F.explode("cells").alias("cell")
        )

    # In salted lanes, an extra row per batch and cell holds the lane total. Null trip values to avoid double counting.
    partials = (
        explode_cells(inputs.filter(is_salted))
        .groupBy(*_BATCH_KEY, "cell")
        .agg(agg_expr.alias("total"))
    )
    lane_total = agg_expr.over(Window.partitionBy("lane", "cell"))
    total_rows = partials.select(
        *_BATCH_KEY, F.array("cell").alias("cells"), lane_total.alias("total")
    )
    rows = inputs.withColumn("total", F.when(~is_salted, F.col("total"))).unionByName(
        total_rows, allowMissingColumns=True
    )
    cell_totals = explode_cells(rows).withColumn(
        "total", agg_expr.over(Window.partitionBy(*_BATCH_KEY, "cell"))
    )
    by_trip = cell_totals.filter(F.col("trip_id").isNotNull()).groupBy(
        *_BATCH_KEY, "trip_id"
    )
    return by_trip.agg(F.sort_array(F.collect_list("cell")).alias("cells"), path_agg)


def _overlap_ratio(cells_col: str, reference_col: str) -> Column:
    """Return the fraction of a path's cells that are in or adjacent to the reference path."""
    offsets = F.lit(
        [node_id_offset(*delta) for delta in product((-1, 0, 1), repeat=len(AXES))]
    )
    buffered_cells = F.flatten(
        F.transform(
            reference_col,
            lambda cell: F.transform(offsets, lambda offset: cell + offset),
        )
    )
    return F.size(F.array_intersect(cells_col, buffered_cells)) / F.size(cells_col)


def _with_leaders(paths: DataFrame) -> DataFrame:
    """Add ``leaders``: the other trips in the lane with the highest typicality in any of the path's cells.

    Typicality is the count of the lane's other trips in each cell, summed over the path and normalized for length.
    """
    typicality = (F.sum(F.col("total") - 1) / F.sqrt(F.count("*"))).alias("typicality")
    scored_paths = materialize(
        _aggregate_over_cells(paths, count_of("trip_id"), typicality)
    )
    leaders = F.array_remove(F.collect_set("total.trip_id"), F.col("trip_id")).alias(
        "leaders"
    )
    return _aggregate_over_cells(
        scored_paths, max_of(F.struct("typicality", "trip_id")), leaders
    )


def _leader_overlaps(paths: DataFrame) -> DataFrame:
    """Compute each trip's ``overlap`` with its leaders, returning one row per ``trip_id`` and ``leader_id``."""
    salted_paths = paths.filter(F.col("batch").isNotNull())
    leader_keys = salted_paths.select(
        *_BATCH_KEY, F.explode("leaders").alias("trip_id")
    ).distinct()
    replicated_leaders = leader_keys.join(
        salted_paths.select("trip_id", "cells"), "trip_id"
    )
    rows = _repartition_by_batch(
        paths.unionByName(replicated_leaders, allowMissingColumns=True)
    )
    # Key each path by its own ID (entry 0, the lookup target) and by each leader ID it needs to look up.
    lookup_ids = F.coalesce(F.concat(F.array("trip_id"), "leaders"), F.array("trip_id"))
    exploded = rows.select(
        "trip_id",
        *_BATCH_KEY,
        "cells",
        F.posexplode(lookup_ids).alias("entry", "leader_id"),
    )
    leader_cells = F.first("cells").over(
        Window.partitionBy(*_BATCH_KEY, "leader_id").orderBy("entry")
    )
    pairs = exploded.withColumn("leader_cells", leader_cells).filter("entry > 0")
    return pairs.select(
        "trip_id", "leader_id", _overlap_ratio("cells", "leader_cells").alias("overlap")
    )


def _with_routes(paths: DataFrame, min_overlap: float) -> DataFrame:
    """Return each trip's lane and ``route_id``: the ID of its best-matching anchor, or its own ID if none matches.

    An anchor is a trip that matches no trip of higher typicality. Assigning trips only to anchors prevents a chain
    of small differences from merging two distinct routes.
    """
    matches = materialize(_leader_overlaps(paths)).filter(
        F.col("overlap") >= min_overlap
    )
    non_anchors = matches.select(F.col("trip_id").alias("leader_id")).distinct()
    candidates = matches.join(non_anchors, "leader_id", "left_anti")
    best_anchors = candidates.groupBy("trip_id").agg(
        F.max(F.struct("overlap", "leader_id"))["leader_id"].alias("anchor_id")
    )
    route_id = F.coalesce("anchor_id", "trip_id").alias("route_id")
    return paths.join(best_anchors, "trip_id", "left").select(
        "trip_id", "lane", route_id
    )


def _usual_overlaps(paths: DataFrame, usual_routes: DataFrame) -> DataFrame:
    """Return ``usual_route_id`` and ``usual_overlap`` for each ``trip_id`` whose lane is in ``usual_routes``."""
    # Add one row per batch with the usual route's ID. For salted lanes, the row also includes that route's path.
    salted_paths = paths.filter(F.col("batch").isNotNull()).select(
        F.col("trip_id").alias("usual_route_id"), "cells"
    )
    route_rows = (
        paths.select(*_BATCH_KEY)
        .distinct()
        .join(usual_routes, "lane")
        .join(salted_paths, "usual_route_id", "left")
    )
    rows = _repartition_by_batch(
        paths.select("trip_id", *_BATCH_KEY, "cells").unionByName(
            route_rows, allowMissingColumns=True
        )
    )
    batch_window = Window.partitionBy(*_BATCH_KEY)
    enriched = rows.withColumn(
        "usual_route_id", F.max("usual_route_id").over(batch_window)
    )
    is_usual = F.col("trip_id").isNull() | (F.col("trip_id") == F.col("usual_route_id"))
    pairs = enriched.withColumn(
        "usual_cells",
        F.first(F.when(is_usual, F.col("cells")), ignorenulls=True).over(batch_window),
    )
    valid_pairs = pairs.filter(
        F.col("trip_id").isNotNull() & F.col("usual_route_id").isNotNull()
    )
    return valid_pairs.select(
        "trip_id",
        "usual_route_id",
        _overlap_ratio("cells", "usual_cells").alias("usual_overlap"),
    )


def find_routes(
    readings: DataFrame,
    min_overlap: float = MIN_ROUTE_OVERLAP,
    min_recurring_trips: int = MIN_RECURRING_TRIPS,
    site_radius_km: float = SITE_RADIUS_KM,
    batch_trips: int = TRIPS_PER_BATCH,
) -> DataFrame:
    """Return one row per trip with its route and its lane's usual route.

    ``route_id`` and ``route_trips`` are null for routes with fewer than ``min_recurring_trips`` trips, trips without
    positions, and yard movements. The usual route is a lane's most frequent recurring route, and ``usual_overlap``
    is the fraction of the trip that overlaps it. ``strays`` is true if the lane has a usual route and the trip took
    a different one. ``detour`` is true if that different route is also non-recurring.
    """
    trips = materialize(
        build_trip_paths(readings).withColumn(
            "trip_id", F.xxhash64("device_id", "start_ts")
        )
    )
    non_yard_trips = trips.filter(F.size("cells") > YARD_CELLS)
    lanes = _assign_batches(
        materialize(_assign_lanes(non_yard_trips, site_radius_km, min_recurring_trips)),
        batch_trips,
    )
    paths = materialize(
        _with_leaders(non_yard_trips.select("trip_id", "cells").join(lanes, "trip_id"))
    )
    trip_routes = materialize(_with_routes(paths, min_overlap))
    route_counts = trip_routes.groupBy("lane", "route_id").agg(
        F.count("*").alias("route_trips")
    )
    recurring_routes = materialize(
        route_counts.filter(F.col("route_trips") >= min_recurring_trips)
    )
    top_route_id = F.max(F.struct("route_trips", "route_id"))["route_id"]
    usual_routes = recurring_routes.groupBy("lane").agg(
        top_route_id.alias("usual_route_id")
    )
    recurring_trips = enrich(
        trip_routes.drop("lane"), recurring_routes.drop("lane"), ["route_id"], "trip_id"
    )
    enriched = trips.join(recurring_trips, "trip_id", "left").join(
        _usual_overlaps(paths, usual_routes), "trip_id", "left"
    )
    is_deviation = F.col("usual_route_id").isNotNull() & ~F.col(
        "usual_route_id"
    ).eqNullSafe(F.col("route_id"))
    return enriched.select(
        "device_id",
        "start_ts",
        "end_ts",
        *[
            F.col(end)[axis].alias(f"{end}_{axis[:3]}")
            for end in ("origin", "destination")
            for axis in _GPS_FIX_COLUMNS[1:]
        ],
        "route_id",
        "route_trips",
        "usual_route_id",
        "usual_overlap",
        is_deviation.alias("strays"),
        (is_deviation & F.col("route_id").isNull()).alias("detour"),
    )


def recurring_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group archived trips into recurring routes and flag deviations from the usual route."""
    return find_routes(Recording(spark, data_dir).clean_archive())


def courier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group third-party courier trips by route and flag detours."""
    return find_routes(
        clean(Recording(spark, data_dir).courier_archive(), ARCHIVE_ORDER)
    )
