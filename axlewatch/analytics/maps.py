"""Spatial grid analytics: traffic, overheating zones and travel times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import is_overheating, with_vehicle_attributes
from axlewatch.fleet.readings import device_timeline, engine_kept_running
from axlewatch.functions.clock import elapsed
from axlewatch.functions.geo import cell_index, is_located
from axlewatch.operators.grid_graph import (
    connected_components,
    node_coordinates,
    node_id,
    shortest_paths,
)
from axlewatch.operators.runs import find_runs
from axlewatch.operators.sequences import with_previous
from axlewatch.operators.totals import count_of
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize

CELL_COLUMNS = ("cell_lat", "cell_lon")
HOT_CELL_MIN_ALERTS = 5
# A hot cell must have at least one alert per this many readings.
HOT_CELL_MAX_READINGS_PER_ALERT = 3

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to generate every edge.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_grid_cell(readings: DataFrame) -> DataFrame:
    """Filter ``readings`` to those with a valid position and add their grid cell indices."""
    cell_indices = {
        "cell_lat": cell_index(F.col("latitude")),
        "cell_lon": cell_index(F.col("longitude")),
    }
    return readings.filter(is_located()).withColumns(cell_indices)


def summarize_cells(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate traffic, speed and overheating per cell. Unregistered devices count as traffic but never alert."""
    enriched = with_vehicle_attributes(
        with_grid_cell(readings), vehicles, "max_safe_temp", how="left"
    )
    return enriched.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("readings"),
        F.count_distinct("device_id").alias("devices"),
        F.count_if(is_overheating()).alias("alerts"),
        F.avg("speed").alias("avg_speed"),
        F.max("engine_temp").alias("max_engine_temp"),
    )


def find_hot_zones(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each hot cell with its zone, a connected component of adjacent hot cells."""
    enriched = with_vehicle_attributes(
        with_grid_cell(readings), vehicles, "max_safe_temp"
    )
    cells = enriched.groupBy(*CELL_COLUMNS).agg(
        F.count_if(is_overheating()).alias("alerts"), F.count("*").alias("readings")
    )
    is_hot = (F.col("alerts") >= HOT_CELL_MIN_ALERTS) & (
        HOT_CELL_MAX_READINGS_PER_ALERT * F.col("alerts") >= F.col("readings")
    )
    hot_cells = materialize(
        cells.filter(is_hot).withColumn("node", node_id(*CELL_COLUMNS))
    )

    neighbour_ids = [
        node_id(F.col("cell_lat") + north, F.col("cell_lon") + east)
        for north, east in _FORWARD_NEIGHBOURS
    ]
    candidate_edges = hot_cells.select(
        F.col("node").alias("source"),
        F.explode(F.array(*neighbour_ids)).alias("target"),
    )
    edges = candidate_edges.join(
        hot_cells.select(F.col("node").alias("target")), "target", "left_semi"
    )
    zoned_cells = hot_cells.join(connected_components(hot_cells, edges), "node")
    zones = zoned_cells.groupBy("component").agg(
        F.count("*").alias("zone_cells"), F.sum("alerts").alias("zone_alerts")
    )
    return zoned_cells.join(zones, "component").select(
        *CELL_COLUMNS,
        "alerts",
        *node_coordinates("component", "zone_lat", "zone_lon"),
        "zone_cells",
        "zone_alerts",
    )


def compute_travel_times(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the shortest travel time from each depot's home (busiest) cell to every cell its vehicles reached.

    The weight of an edge between adjacent cells is the mean time the depot's vehicles took from leaving the
    source cell to leaving the target cell.
    """

    def is_same_cell(reading: Column, next_reading: Column) -> Column:
        return chebyshev_distance(reading, next_reading) == 0

    def chebyshev_distance(cell_a: Column, cell_b: Column) -> Column:
        return F.greatest(
            *[F.abs(cell_a[axis] - cell_b[axis]) for axis in CELL_COLUMNS]
        )

    runs = find_runs(
        with_grid_cell(readings),
        device_timeline(),
        ["ts", *CELL_COLUMNS],
        is_same_cell,
        {"readings": count_of("ts")},
    )
    visits = runs.select(
        "device_id",
        "readings",
        *[F.col(f"last_{name}").alias(name) for name in ("ts", *CELL_COLUMNS)],
    )
    visits = materialize(
        with_vehicle_attributes(visits, vehicles, "depot").filter(
            F.col("depot").isNotNull()
        )
    )

    traffic = visits.groupBy("depot", node_id(*CELL_COLUMNS).alias("node")).agg(
        F.sum("readings").alias("readings")
    )
    home_cells = traffic.groupBy("depot").agg(
        F.min_by("node", F.struct(-F.col("readings"), "node")).alias("node")
    )

    previous = F.col("previous")
    current = F.struct("ts", *CELL_COLUMNS)
    lagged = with_previous(visits, device_timeline(), ["ts", *CELL_COLUMNS])
    transitions = lagged.filter(
        engine_kept_running(previous, current)
        & (chebyshev_distance(previous, current) == 1)
    )
    edges = transitions.groupBy(
        "depot",
        node_id(*[previous[axis] for axis in CELL_COLUMNS]).alias("source"),
        node_id(*CELL_COLUMNS).alias("target"),
    ).agg(F.avg(elapsed(previous["ts"], "ts")).alias("cost"))
    paths = shortest_paths(home_cells, edges, "depot")
    return paths.select(
        "depot",
        *node_coordinates("node", *CELL_COLUMNS),
        F.col("cost").alias("travel_seconds"),
    )


def map_grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-cell metrics for the dashboard map."""
    recording = Recording(spark, data_dir)
    return summarize_cells(recording.clean_archive(), recording.vehicles())


def overheat_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report areas where engines often overheat, such as long climbs."""
    recording = Recording(spark, data_dir)
    return find_hot_zones(recording.clean_archive(), recording.vehicles())


def depot_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest travel time from each depot to each cell, based on its vehicles' observed transitions."""
    recording = Recording(spark, data_dir)
    return compute_travel_times(recording.clean_archive(), recording.vehicles())
