"""Geospatial expressions. A *position* is a struct with ``latitude`` and ``longitude`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from axlewatch.functions.clock import HOUR, elapsed

EARTH_RADIUS_KM = 6371.0
CELLS_PER_DEGREE = 100


def is_located() -> Column:
    """Return whether a row's latitude and longitude are in range. Never true for null or NaN."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance between two positions, or null if either is null."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    hav_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def implied_kmh(origin: Column, destination: Column) -> Column:
    """Return the implied speed in km/h from one position to a later one. Both must have a ``ts`` field."""
    return F.try_divide(
        distance_km(origin, destination), elapsed(origin["ts"], destination["ts"], HOUR)
    )


def to_cartesian(position: Column | None = None) -> dict[str, Column]:
    """Convert ``position`` (default: the row's coordinates) to Earth-centred ``x``, ``y`` and ``z`` in km.

    A grid over these coordinates needs no special handling for the poles or the antimeridian.
    """
    get_coordinate = F.col if position is None else position.getField
    latitude = F.radians(get_coordinate("latitude"))
    longitude = F.radians(get_coordinate("longitude"))
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def cell_index(degrees: Column) -> Column:
    """Return the grid row or column index for a valid latitude or longitude. Cells are about 1 km wide."""
    return F.floor(degrees * CELLS_PER_DEGREE).try_cast("int")
