"""Spatiotemporal nearest-neighbour join using branch and bound."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlewatch.functions.clock import floor_div, to_micros
from axlewatch.functions.geo import to_cartesian, distance_km
from axlewatch.functions.logic import all_of
from axlewatch.operators import boxes
from axlewatch.storage.scratch import materialize, materialize_with_count

MAX_LEAF_SIZE = 256

# Covers rounding error between Euclidean and great-circle distances, so the nearest neighbour is never pruned.
_TOLERANCE_KM = 1e-9
_TIEBREAK_AXES = ("at", "id")
# Cartesian coordinates are omitted: they are cheaper to recompute than to shuffle and store.
_SIGHTING_COLUMNS = ("id", "owner", "at", "latitude", "longitude")


def _sighting_struct() -> Column:
    return F.struct(*_SIGHTING_COLUMNS)


def nearest_neighbour_join(
    queries: DataFrame,
    sightings: DataFrame,
    radius_km: float,
    lookback: timedelta,
    leaf_size: int = MAX_LEAF_SIZE,
) -> DataFrame:
    """Find each query point's nearest sighting of a different owner within ``radius_km`` and ``lookback``.

    Both inputs have a unique numeric ``id``, an ``owner``, a ``ts``, and a valid ``latitude`` and
    ``longitude``; both are read more than once. The time range is inclusive, and ties are broken by the
    lowest id. The result has the query's ``id`` with ``other_owner``, ``other_ts`` and ``distance_km``.
    Unmatched queries are omitted.

    Sightings are grouped into bounding boxes by location and time. A few members of each box give a query
    an upper bound, boxes that cannot improve on it are pruned, and the rest are split until they hold at
    most ``leaf_size`` sightings. Only these leaves are searched exhaustively. A sighting is carried to the
    next iteration only while its box is a candidate for some query.
    """
    lookback_micros = to_micros(lookback)
    cell_size_km = 2 * radius_km
    query = F.col("seeker")

    def with_coordinates(df: DataFrame) -> DataFrame:
        return df.withColumns({**to_cartesian(), "at": F.unix_micros("ts")}).drop("ts")

    def score(sighting: Column) -> Column:
        distance = distance_km(query, sighting)
        is_recent = sighting["at"].between(query["at"] - lookback_micros, query["at"])
        is_eligible = (
            is_recent & (sighting["owner"] != query["owner"]) & (distance <= radius_km)
        )
        return F.when(
            is_eligible,
            F.struct(distance.alias("distance_km"), sighting["id"].alias("id")),
        )

    period = floor_div(F.col("at"), lookback_micros)
    indexed = with_coordinates(sightings).select(
        *_SIGHTING_COLUMNS,
        F.xxhash64(*boxes.grid_cell(cell_size_km), period).alias("parent"),
    )
    probes = (
        boxes.explode_nearby_cells(
            with_coordinates(queries), cell_size_km, radius_km + _TOLERANCE_KM
        )
        .withColumn("period", F.explode(F.array(period - 1, period)))
        .select(
            F.struct("id", "owner", "at", "latitude", "longitude", *boxes.AXES).alias(
                "seeker"
            ),
            F.xxhash64("cell_x", "cell_y", "cell_z", "period").alias("parent"),
        )
    )
    # A sort-merge join co-locates each box's members. Otherwise every task would shuffle a partial aggregate per box.
    probed_sightings = indexed.join(
        probes.select("parent").hint("merge"), "parent", "left_semi"
    )
    members = materialize(probed_sightings).withColumn("box", F.col("parent"))
    is_large = F.col("size") > leaf_size
    leaf_pairs = []
    while True:
        box_stats = materialize(_summarize_boxes(members.withColumns(to_cartesian())))
        candidate_boxes = _prune_candidates(
            probes.join(box_stats, "parent"), lookback_micros, score
        )
        in_radius = candidate_boxes.filter(
            F.col("at_best.distance_km") <= radius_km
        ).drop("at_best")
        candidate_boxes, large_count = materialize_with_count(in_radius, is_large)
        leaf_boxes = candidate_boxes.filter(~is_large).select("seeker", "box")
        if not large_count:
            leaf_pairs.append(leaf_boxes.join(members.drop("parent"), "box"))
            break
        remaining = materialize(
            _split_large_boxes(
                members, box_stats.join(candidate_boxes, "box", "left_semi"), is_large
            )
        )
        is_split = F.col("part").isNotNull()
        leaf_pairs.append(
            leaf_boxes.join(remaining.filter(~is_split).drop("part"), "box")
        )
        probes = candidate_boxes.filter(is_large).select(
            "seeker", F.col("box").alias("parent")
        )
        members = remaining.filter(is_split).select(
            *_SIGHTING_COLUMNS, F.col("box").alias("parent"), F.col("part").alias("box")
        )

    pairs = reduce(DataFrame.unionByName, leaf_pairs)
    scored = pairs.select(
        "seeker.id", score(_sighting_struct()).alias("score"), "owner", "at"
    )
    candidates = scored.filter(F.col("score").isNotNull())
    nearest = candidates.groupBy("id").agg(
        F.min(F.struct("score", "owner", "at")).alias("best")
    )
    return nearest.select(
        "id",
        F.col("best.owner").alias("other_owner"),
        F.timestamp_micros("best.at").alias("other_ts"),
        "best.score.distance_km",
    )


def _is_single_point() -> Column:
    return all_of(F.col("low")[axis] == F.col("high")[axis] for axis in boxes.AXES)


def _summarize_boxes(members: DataFrame) -> DataFrame:
    """Aggregate to one row per box. If a box overlaps a query's time range, its earliest or latest member is in range."""
    return members.groupBy("parent", "box").agg(
        F.count("*").alias("size"),
        *boxes.bounding_box_aggregates([*boxes.AXES, *_TIEBREAK_AXES]),
        F.when(F.min("owner") == F.max("owner"), F.min("owner")).alias("sole_owner"),
        F.min_by(_sighting_struct(), F.struct(*_TIEBREAK_AXES)).alias("earliest"),
        F.max_by(_sighting_struct(), F.struct(*_TIEBREAK_AXES)).alias("latest"),
        F.min(_sighting_struct()).alias("lowest"),
    )


def _prune_candidates(
    pairs: DataFrame, lookback_micros: int, score: Callable[[Column], Column]
) -> DataFrame:
    """Keep the (query, box) pairs whose box may contain the query's nearest neighbour."""
    query = F.col("seeker")
    low = F.col("low")
    high = F.col("high")
    box_distance = boxes.min_box_distance(low, high, query, query) - _TOLERANCE_KM
    min_distance = F.when(
        _is_single_point(), distance_km(query, F.col("lowest"))
    ).otherwise(box_distance)
    overlaps = (low["at"] <= query["at"]) & (
        high["at"] >= query["at"] - lookback_micros
    )
    bounds = pairs.filter(
        overlaps & ~F.col("sole_owner").eqNullSafe(query["owner"])
    ).select(
        "seeker",
        "box",
        "size",
        F.struct(min_distance.alias("distance_km"), low["id"].alias("id")).alias(
            "at_best"
        ),
        F.least(
            *[score(F.col(member)) for member in ("earliest", "latest", "lowest")]
        ).alias("assured"),
    )
    with_upper_bound = bounds.withColumn(
        "assured", F.min("assured").over(Window.partitionBy("seeker.id"))
    )
    is_candidate = F.col("assured").isNull() | (F.col("at_best") <= F.col("assured"))
    return with_upper_bound.filter(is_candidate).drop("assured")


def _split_large_boxes(
    members: DataFrame, box_stats: DataFrame, is_large: Column
) -> DataFrame:
    """Return the members of the boxes in ``box_stats``, with a sub-box id in ``part`` if their box is large.

    A box whose members all share one location is split by time and id.
    """
    joined = members.join(
        box_stats.select("box", "size", "low", "high"), "box"
    ).withColumns(to_cartesian())
    sub_box = F.when(_is_single_point(), boxes.sub_box_id(_TIEBREAK_AXES)).otherwise(
        boxes.sub_box_id()
    )
    return joined.select(
        *_SIGHTING_COLUMNS, "box", F.when(is_large, sub_box).alias("part")
    )
