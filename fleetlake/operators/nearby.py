"""Proximity search using an equi-join on grid buckets instead of a cross join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import METRES_PER_DEGREE, cell_index

BUCKET_COLUMNS = ["bucket_lat", "bucket_lon"]

# Margin for floating-point error and the earth's curvature, so points at the edge of a radius are not missed.
_SAFETY_FACTOR = 1.001


def inner_bucket_size(radius_m: float) -> float:
    """Return a bucket size, in degrees, at which any two points in a bucket are within ``radius_m`` of each other."""
    return radius_m / math.sqrt(2) / METRES_PER_DEGREE / _SAFETY_FACTOR


def search_bucket_size(radius_m: float) -> float:
    """Return a bucket size, in degrees, at which a circle of ``radius_m`` overlaps about four buckets."""
    return 2 * radius_m / METRES_PER_DEGREE


def with_bucket(points: DataFrame, size: float) -> DataFrame:
    """Add the ``BUCKET_COLUMNS`` that identify the bucket containing each point."""
    return points.withColumns(
        {
            "bucket_lat": cell_index("latitude", size),
            "bucket_lon": cell_index("longitude", size),
        }
    )


def explode_nearby_buckets(
    points: DataFrame, size: float, radius_m: float
) -> DataFrame:
    """Explode each point into one row per bucket that may contain a point within ``radius_m`` of it."""
    lat_delta = radius_m / METRES_PER_DEGREE * _SAFETY_FACTOR
    lon_delta = lat_delta / F.cos(
        F.radians(F.least(F.abs("latitude") + lat_delta, F.lit(89.0)))
    )
    for name, coord, delta in zip(
        BUCKET_COLUMNS, (F.col("latitude"), F.col("longitude")), (lat_delta, lon_delta)
    ):
        bucket_range = F.sequence(
            cell_index(coord - delta, size), cell_index(coord + delta, size)
        )
        points = points.withColumn(name, F.explode(bucket_range))
    return points
