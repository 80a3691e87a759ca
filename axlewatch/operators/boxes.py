"""Bounding boxes over points with ``x``, ``y`` and ``z``, for spatial searches that avoid all-pairs comparisons.

A search compares boxes first and subdivides only the inconclusive ones. Individual points are examined only
where they can affect the result, even when many points are densely packed or share an exact position.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
PARTS_PER_AXIS = 4


def point() -> Column:
    """Return the row's coordinates as a struct."""
    return F.struct(*AXES)


def bounding_box_aggregates(axes: Sequence[str] = AXES) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` structs, which hold the minimum and maximum on each axis."""
    return [
        F.struct(*[F.min(axis).alias(axis) for axis in axes]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in axes]).alias("high"),
    ]


def _norm(components: Sequence[Column]) -> Column:
    return F.sqrt(
        reduce(operator.add, [component * component for component in components])
    )


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _norm([left[axis] - right[axis] for axis in AXES])


def min_box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum distance between two boxes. For single-point boxes this equals ``euclidean_distance``."""
    return _norm(
        [
            F.greatest(low[a] - other_high[a], other_low[a] - high[a], F.lit(0.0))
            for a in AXES
        ]
    )


def sub_box_id(axes: Sequence[str] = AXES) -> Column:
    """Return the id of the sub-box containing a point, within its ``box`` bounded by ``low`` and ``high``.

    The endpoints of an axis fall into different sub-boxes, so a box with nonzero extent is always split.
    """

    def bucket_index(axis: str) -> Column:
        low = F.col("low")[axis]
        high = F.col("high")[axis]
        fraction = F.try_divide(F.col(axis) - low, high - low)
        return F.least(F.floor(fraction * PARTS_PER_AXIS), F.lit(PARTS_PER_AXIS - 1))

    return F.xxhash64("box", *map(bucket_index, axes))


def grid_cell(cell_size: float) -> list[Column]:
    """Return the coordinates of the grid cell containing the row's point, for cubes of side ``cell_size``."""
    return [F.floor(F.col(axis) / cell_size) for axis in AXES]


def explode_nearby_cells(
    points: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Explode each point into one row per grid cell within ``radius`` of it on every axis.

    Adds ``cell_x``, ``cell_y`` and ``cell_z``. A ``cell_size`` of twice the radius yields eight cells per point.
    """
    for axis in AXES:
        min_cell = F.floor((F.col(axis) - radius) / cell_size)
        max_cell = F.floor((F.col(axis) + radius) / cell_size)
        points = points.withColumn(
            f"cell_{axis}", F.explode(F.sequence(min_cell, max_cell))
        )
    return points
