"""Data quality predicates and the expression that routes each row as valid or rejected."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.config import QualityRules, ServiceAreaBounds
from fleetlake.functions import ColumnOrName, as_column, built_once

INCOMPLETE = "incomplete"
OFF_GRID = "off_grid"
NULL_SPEED = "null_speed"
SPEED_OUTLIER = "speed_outlier"
VALID = "valid"
REJECT_ROUTES = (INCOMPLETE, OFF_GRID, NULL_SPEED, SPEED_OUTLIER)
ROUTES = (*REJECT_ROUTES, VALID)


def has_coordinates() -> Column:
    """Check whether both coordinates are non-null. NaN passes here and is rejected by the bounds check."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


@built_once
def is_complete(time: str = "timestamp_posicao") -> Column:
    """Check whether a row has a vehicle id, a parsed ``time`` and both coordinates."""
    return F.col("id_veiculo").isNotNull() & has_coordinates() & F.col(time).isNotNull()


def is_within_bounds(
    box: ServiceAreaBounds,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Check whether a position is within the bounding box, inclusive."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return latitude.between(box.lat_min, box.lat_max) & longitude.between(
        box.lon_min, box.lon_max
    )


@built_once
def outside(box: ServiceAreaBounds) -> Column:
    """Check whether a position is outside the bounding box or has a NaN coordinate.

    NaN is checked explicitly even though Spark sorts it above every number: Parquet statistics exclude NaN, so
    predicate pushdown of a plain comparison could skip the row groups that contain it.
    """
    return ~is_within_bounds(box) | F.isnan("latitude") | F.isnan("longitude")


@built_once
def too_fast(max_speed: float) -> Column:
    """Check whether the speed exceeds the limit or is NaN. See ``outside`` for why NaN is checked explicitly."""
    return (F.col("velocidade") > max_speed) | F.isnan("velocidade")


@built_once
def route(rules: QualityRules, time: str = "timestamp_posicao") -> Column:
    """Return the route for the first rule a row fails, or ``valid``. ``time`` names the parsed timestamp column."""
    return (
        F.when(~is_complete(time), INCOMPLETE)
        .when(outside(rules.box), OFF_GRID)
        .when(F.col("velocidade").isNull(), NULL_SPEED)
        .when(too_fast(rules.max_speed), SPEED_OUTLIER)
        .otherwise(VALID)
    )


@built_once
def route_counts() -> tuple[Column, ...]:
    """Return a ``<route>_rows`` count aggregate for each route."""
    return tuple(
        F.count_if(F.col("route") == name).alias(f"{name}_rows") for name in ROUTES
    )
