"""Exact grid-based density clustering (the core points of DBSCAN), following Gan and Tao, SIGMOD 2015.

Buckets are small enough that all points in one are neighbours. Every point in a dense bucket is then a core point,
and clusters are connected components of the bucket graph, which avoids pairwise comparisons in dense areas.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import cell_index, haversine_m, distance_to_m
from fleetlake.operators.grid_graph import encode_cell_id, with_connected_component
from fleetlake.operators.nearby import (
    BUCKET_COLUMNS,
    inner_bucket_size,
    explode_nearby_buckets,
    with_bucket,
)
from fleetlake.sources.workspace import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]

_PAIR_SIDES = ("near", "far")
_SUBCELLS_PER_AXIS = 4
# The relative error of a computed distance, and the cell size at which locations differ only by rounding error.
_ROUNDING_TOLERANCE = 1e-8
_RESOLUTION_DEGREES = 1e-15


def _find_core_points(
    locations: DataFrame, size: float, radius_m: float, min_points: int
) -> DataFrame:
    """Return the core points. Neighbours are counted only for sparse buckets, with fewer than ``min_points`` points."""
    sparse_buckets = (
        locations.groupBy(BUCKET_COLUMNS)
        .agg(F.sum("points").alias("points"))
        .filter(F.col("points") < min_points)
    )
    sparse_locations = locations.join(sparse_buckets, BUCKET_COLUMNS, "left_semi")
    non_core_points = (
        explode_nearby_buckets(sparse_locations, size, radius_m)
        .select(*BUCKET_COLUMNS, F.struct(COORDINATE_COLUMNS).alias("centre"))
        .join(locations, BUCKET_COLUMNS)
        .filter(distance_to_m("centre") <= radius_m)
        .groupBy("centre.latitude", "centre.longitude")
        .agg(F.sum("points").alias("points"))
        .filter(F.col("points") < min_points)
    )
    return locations.join(non_core_points, COORDINATE_COLUMNS, "left_anti")


def _outline() -> Column:
    """Return an aggregate for a bucket's bounding box and its extreme point in each diagonal direction."""
    latitude, longitude = map(F.col, COORDINATE_COLUMNS)
    extreme_points = [
        agg_fn(F.struct(diagonal.alias("reach"), *COORDINATE_COLUMNS))
        for diagonal in (latitude + longitude, latitude - longitude)
        for agg_fn in (F.min, F.max)
    ]
    low, high = (
        F.struct([agg_fn(axis).alias(axis) for axis in COORDINATE_COLUMNS])
        for agg_fn in (F.min, F.max)
    )
    return F.struct(
        low.alias("low"), high.alias("high"), F.array(extreme_points).alias("corners")
    )


def _min_box_distance_m(box_a: Column, box_b: Column) -> Column:
    """Return the minimum distance in metres between two bounding boxes."""

    def clamp(value: Column, box: Column, axis: str) -> Column:
        return F.least(F.greatest(value, box["low"][axis]), box["high"][axis])

    nearest_a = [clamp(box_b["low"][axis], box_a, axis) for axis in COORDINATE_COLUMNS]
    nearest_b = [
        clamp(value, box_b, axis) for value, axis in zip(nearest_a, COORDINATE_COLUMNS)
    ]
    return haversine_m(*nearest_a, *nearest_b)


def _square(size: float) -> Column:
    """Return the key of the cell of this ``size`` that contains a core point, scoped to its bucket."""
    return F.struct(
        "cell", *(cell_index(axis, size).alias(axis) for axis in COORDINATE_COLUMNS)
    )


def _evaluate_cell_pairs(pairs: DataFrame, size: float, radius_m: float) -> DataFrame:
    """Keep the ``near``/``far`` cell pairs that may be connected, setting ``proven`` if extreme points confirm it."""

    def is_within_radius(point_a: Column, point_b: Column) -> Column:
        return (
            haversine_m(
                *(
                    point[axis]
                    for point in (point_a, point_b)
                    for axis in COORDINATE_COLUMNS
                )
            )
            <= radius_m
        )

    near = F.col("near_outline")
    far = F.col("far_outline")
    is_confirmed = F.exists(
        near["corners"],
        lambda a: F.exists(far["corners"], lambda b: is_within_radius(a, b)),
    )
    both_single_points = (near["low"] == near["high"]) & (far["low"] == far["high"])
    # Meridians converge across a box. Up to latitude 89, the relative distance error is below the box size in degrees.
    candidates = pairs.filter(
        _min_box_distance_m(near, far) <= radius_m * (1 + size + _ROUNDING_TOLERANCE)
    ).withColumn("proven", is_confirmed)
    return materialize(
        candidates.filter(F.col("proven") | ~both_single_points).select(
            *_PAIR_SIDES, "proven"
        )
    )


def _subdivide_cell_pairs(
    pairs: DataFrame, core_points: DataFrame, size: float
) -> DataFrame:
    """Expand pairs of cells of this ``size`` into pairs of their non-empty subcells, each with its ``_outline``."""
    parent_cells = pairs.select(
        F.explode(F.array(*_PAIR_SIDES)).alias("whole")
    ).distinct()
    locations = core_points.withColumn("whole", _square(size)).join(
        parent_cells, "whole", "left_semi"
    )
    subcells = locations.groupBy("whole", _square(size / _SUBCELLS_PER_AXIS)).agg(
        _outline()
    )
    pairs = pairs.select(
        F.col("near").alias("near_whole"), F.col("far").alias("far_whole")
    )
    for side in _PAIR_SIDES:
        pairs = pairs.join(
            subcells.toDF(f"{side}_whole", side, f"{side}_outline"), f"{side}_whole"
        )
    return pairs


def _links(core_points: DataFrame, size: float, radius_m: float) -> DataFrame:
    """Return the edges between buckets that have core points within ``radius_m`` of each other.

    Nearly all pairs are resolved immediately: distant bounding boxes rule out an edge, and nearby extreme points
    confirm one. The rest are repeatedly subdivided and re-evaluated. Each iteration expands a pair into at most
    256 pairs, regardless of how many points the cells contain.
    """
    buckets = core_points.groupBy(*BUCKET_COLUMNS, _square(size)).agg(_outline())
    near, far = (
        buckets.toDF(*BUCKET_COLUMNS, side, f"{side}_outline") for side in _PAIR_SIDES
    )
    centres = near.withColumns(
        {
            axis: (F.col(index) + 0.5) * size
            for axis, index in zip(COORDINATE_COLUMNS, BUCKET_COLUMNS)
        }
    )
    # Every point is within half the radius of its bucket's centre.
    neighbours = explode_nearby_buckets(centres, size, 1.5 * radius_m).filter(
        encode_cell_id(*BUCKET_COLUMNS) > F.col("near.cell")
    )
    pairs = neighbours.join(far, BUCKET_COLUMNS)
    edges = []
    while True:
        pairs = _evaluate_cell_pairs(pairs, size, radius_m).withColumns(
            {"cell": F.col("near.cell"), "other": F.col("far.cell")}
        )
        edges.append(pairs.filter("proven").select("cell", "other").distinct())
        unresolved_pairs = pairs.filter("NOT proven").join(
            edges[-1], ["cell", "other"], "left_anti"
        )
        if size < _RESOLUTION_DEGREES or unresolved_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        pairs, size = (
            _subdivide_cell_pairs(unresolved_pairs, core_points, size),
            size / _SUBCELLS_PER_AXIS,
        )


def cluster_core_points(df: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Return the core point rows with their ``cluster``. Each row is weighted by the count in its ``points`` column.

    A core point has at least ``min_points`` points, including itself, within ``radius_m``. Core points connected
    within that distance, directly or transitively, share a cluster. ``df`` is read twice.
    """
    size = inner_bucket_size(radius_m)
    locations = with_bucket(
        df.groupBy(COORDINATE_COLUMNS).agg(F.sum("points").alias("points")), size
    )
    core_points = _find_core_points(locations, size, radius_m, min_points)
    core_points = materialize(
        core_points.select(
            *COORDINATE_COLUMNS,
            *BUCKET_COLUMNS,
            encode_cell_id(*BUCKET_COLUMNS).alias("cell"),
        )
    )
    labelled = with_connected_component(
        core_points, _links(core_points, size, radius_m)
    )
    return df.join(
        labelled.select(*COORDINATE_COLUMNS, F.col("component").alias("cluster")),
        COORDINATE_COLUMNS,
    )
