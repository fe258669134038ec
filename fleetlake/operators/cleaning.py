"""Clean and validate raw positions: type casting, required fields, service area bounds and the speed limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from fleetlake import schemas
from fleetlake.config import DEFAULT_RULES, QualityRules, ServiceAreaBounds
from fleetlake.functions import built_once
from fleetlake.functions.clock import parse_time, ntz_to_utc
from fleetlake.functions.rules import (
    is_within_bounds,
    is_complete,
    outside,
    route,
    too_fast,
)


@built_once
def _cast_to_declared_type(field: StructField, found: DataType | None) -> Column:
    column = F.col(field.name)
    if found == field.dataType:
        return column
    if found is None:
        return F.lit(None).cast(field.dataType)
    if field.dataType == TimestampType() and found == StringType():
        return parse_time(column)
    if field.dataType == TimestampType() and found in (TimestampNTZType(), DateType()):
        return ntz_to_utc(column.cast("timestamp_ntz"))
    return column.try_cast(field.dataType)


def _build_schema_columns(bronze: DataFrame) -> dict[str, Column]:
    source_types = {field.name: field.dataType for field in bronze.schema}
    columns = {
        field.name: _cast_to_declared_type(field, source_types.get(field.name))
        for field in schemas.POSITION
    }
    if source_types.get("timestamp_posicao") == StringType():
        # Catalyst inlines an expression into every filter on its result, unless it comes from a generator.
        # Using explode parses the timestamp once, and only for rows that pass the filters on other columns.
        columns["timestamp_posicao"] = F.explode(F.array(columns["timestamp_posicao"]))
    return columns


def apply_position_schema(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast all rows to the declared position schema.

    The event time may be a string or a timestamp. Missing columns and values that fail to cast become
    null, and undeclared columns are dropped unless they are listed in ``extra_cols``.
    """
    return bronze.select(
        *(column.alias(name) for name, column in _build_schema_columns(bronze).items()),
        *extra_cols
    )


def clean_positions(bronze: DataFrame) -> DataFrame:
    """Apply the position schema and keep rows that have a vehicle id, a timestamp and both coordinates."""
    return apply_position_schema(bronze).filter(is_complete())


def split_by_bounding_box(
    positions: DataFrame, bounds: ServiceAreaBounds = DEFAULT_RULES.box
) -> tuple[DataFrame, DataFrame]:
    """Split cleaned positions into those inside and those outside the bounding box."""
    return positions.filter(is_within_bounds(bounds)), positions.filter(outside(bounds))


def split_by_speed(
    positions: DataFrame, max_speed: float = DEFAULT_RULES.max_speed
) -> tuple[DataFrame, DataFrame]:
    """Split positions into those within the speed limit and outliers. Rows with a null speed are in neither."""
    return positions.filter(F.col("velocidade") <= max_speed), positions.filter(
        too_fast(max_speed)
    )


def get_on_grid_positions(
    bronze: DataFrame, bounds: ServiceAreaBounds = DEFAULT_RULES.box
) -> DataFrame:
    """Return cleaned positions inside the service area, regardless of speed."""
    in_bounds_df, _ = split_by_bounding_box(clean_positions(bronze), bounds)
    return in_bounds_df


def valid_positions(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return rows that pass every rule, including duplicates. Bounds and speed filters are pushed down to Parquet."""
    valid_df, _ = split_by_speed(
        get_on_grid_positions(bronze, rules.box), rules.max_speed
    )
    return valid_df


def get_rejected_positions(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaned positions that are out of bounds or over the speed limit, each with its ``route``."""
    rejected_df = clean_positions(bronze).filter(
        outside(rules.box) | too_fast(rules.max_speed)
    )
    return rejected_df.withColumn("route", route(rules))


def assign_routes(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES, *extra_cols: str
) -> DataFrame:
    """Apply the position schema and add a ``route`` to every row, passing ``extra_cols`` through."""
    return apply_position_schema(bronze, *extra_cols).withColumn("route", route(rules))


def label_raw_positions(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return all rows with their raw timestamp, the parsed ``position_time`` and their ``route``."""
    columns = _build_schema_columns(bronze)
    columns["position_time"] = columns.pop("timestamp_posicao")
    return bronze.withColumns(columns).withColumn(
        "route", route(rules, "position_time")
    )
