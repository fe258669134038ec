"""Geospatial expressions for distances and grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)

# Metres per degree of longitude and latitude in a planar projection of the service area.
PLANE_X = 104_550.0
PLANE_Y = 111_195.0


def haversine_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(
            F.sqrt(
                lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
            )
        )
    )


def distance_to_m(other: ColumnOrName) -> Column:
    """Return the great-circle distance in metres from the row's coordinates to those in the struct ``other``."""
    other = as_column(other)
    return haversine_m(other["latitude"], other["longitude"], "latitude", "longitude")


def planar_coordinates() -> list[Column]:
    """Project the row's coordinates to planar ``x`` and ``y`` in metres."""
    return [
        (F.col("longitude") * PLANE_X).alias("x"),
        (F.col("latitude") * PLANE_Y).alias("y"),
    ]


def heading_difference(heading1: ColumnOrName, heading2: ColumnOrName) -> Column:
    """Return the smallest angle between two headings in the range 0 to 360 degrees."""
    abs_diff = F.abs(as_column(heading1) - as_column(heading2))
    return F.least(abs_diff, 360 - abs_diff)


def cell_index(degrees: ColumnOrName, cell_size: float) -> Column:
    """Return the grid cell index of a coordinate, using double-precision arithmetic."""
    return F.floor(as_column(degrees) / cell_size)


def grid_cell(cell_size: float) -> list[Column]:
    """Return the row's ``cell_lat`` and ``cell_lon`` indices on a grid of ``cell_size`` degrees."""
    return [
        cell_index("latitude", cell_size).alias("cell_lat"),
        cell_index("longitude", cell_size).alias("cell_lon"),
    ]


def exact_cell_index(degrees: ColumnOrName, cell_size: float) -> Column:
    """Like ``cell_index``, but exact to six decimal places, so a boundary point is in the cell that starts there."""
    microdegrees = (as_column(degrees).cast("decimal(9,6)") * 1_000_000).cast("long")
    return F.floor(microdegrees / round(cell_size * 1_000_000))


def is_adjacent_cell(other: ColumnOrName) -> Column:
    """Check whether the row's cell and the cell in the struct ``other`` are distinct and share an edge or a corner."""
    other = as_column(other)
    return (
        F.greatest(
            *(F.abs(F.col(axis) - other[axis]) for axis in ("cell_lat", "cell_lon"))
        )
        == 1
    )
