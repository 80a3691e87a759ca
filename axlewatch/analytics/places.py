"""Proximity analytics: clustering trip stops and finding the nearest vehicle to an overheating alert."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.fleet.dimensions import is_overheating, with_vehicle_attributes
from axlewatch.fleet.readings import device_timeline, engine_kept_running
from axlewatch.functions.clock import utc_date
from axlewatch.functions.geo import is_located
from axlewatch.operators.dedup import first_per_key
from axlewatch.operators.density import density_clusters
from axlewatch.operators.nearest import nearest_neighbour_join
from axlewatch.operators.runs import find_runs
from axlewatch.sources.recording import Recording
from axlewatch.storage.scratch import materialize

PLACE_RADIUS_KM = 0.1
MIN_STOPS_PER_PLACE = 5
NEARBY_RADIUS_KM = 5.0
NEARBY_LOOKBACK = timedelta(minutes=5)

_GPS_FIX_COLUMNS = ("reading_id", "ts", "latitude", "longitude")


def cluster_stops(
    readings: DataFrame,
    radius_km: float = PLACE_RADIUS_KM,
    min_stops: int = MIN_STOPS_PER_PLACE,
) -> DataFrame:
    """Cluster the last GPS fix of each trip into places by density. Noise points have a null ``place_id``."""
    trips = find_runs(
        readings.filter(is_located()),
        device_timeline(),
        _GPS_FIX_COLUMNS,
        engine_kept_running,
    )
    stops = trips.select(
        "device_id", *[F.col(f"last_{name}").alias(name) for name in _GPS_FIX_COLUMNS]
    )
    return density_clusters(
        stops.withColumnRenamed("reading_id", "id"), radius_km, min_stops
    ).select(
        F.col("id").alias("reading_id"),
        "device_id",
        "ts",
        "kind",
        F.col("cluster").alias("place_id"),
    )


def find_nearest_vehicles(
    readings: DataFrame,
    vehicles: DataFrame,
    radius_km: float = NEARBY_RADIUS_KM,
    lookback: timedelta = NEARBY_LOOKBACK,
) -> DataFrame:
    """Join each device's first geolocated alert of the day to the nearest recent reading from another device."""
    fixes = materialize(
        readings.filter(is_located()).select(
            "device_id", "engine_temp", *_GPS_FIX_COLUMNS
        )
    )
    alerts = with_vehicle_attributes(fixes, vehicles, "max_safe_temp").filter(
        is_overheating()
    )
    dated_alerts = alerts.select(
        "device_id", *_GPS_FIX_COLUMNS, utc_date("ts").alias("date")
    )
    renames = {"reading_id": "id", "device_id": "owner"}
    first_alerts = materialize(
        first_per_key(dated_alerts, ["device_id", "date"], ["ts"]).withColumnsRenamed(
            renames
        )
    )
    nearest = nearest_neighbour_join(
        first_alerts,
        fixes.drop("engine_temp").withColumnsRenamed(renames),
        radius_km,
        lookback,
    )
    return first_alerts.join(nearest, "id", "left").select(
        F.col("owner").alias("device_id"),
        "ts",
        F.col("other_owner").alias("helper_device_id"),
        F.col("other_ts").alias("helper_ts"),
        "distance_km",
    )


def stop_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify yards and customer sites by clustering trip destinations."""
    return cluster_stops(Recording(spark, data_dir).clean_archive())


def nearest_vehicle_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nearest other device that could have assisted at each vehicle's first overheating alert of the day."""
    recording = Recording(spark, data_dir)
    return find_nearest_vehicles(recording.clean_archive(), recording.vehicles())
