"""Vehicle deviation from each line's planned route."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import format_position_date, position_day
from fleetlake.functions.geo import planar_coordinates
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.schemas import POSITION_KEY
from fleetlake.service.stops import filter_located_stops
from fleetlake.sources.workspace import materialize

_CELL_SIZE_M = 250.0
_LINE_CELL_KEY = ["id_linha", "square_x", "square_y"]


def build_planned_segments(line_stops: DataFrame, bus_stops: DataFrame) -> DataFrame:
    """Build each line's segments between consecutive located stops: origin ``x0``, ``y0`` and vector ``dx``, ``dy``."""
    line_window = Window.partitionBy("id_linha").orderBy("stop_seq")
    stops = line_stops.join(filter_located_stops(bus_stops), "stop_id").select(
        "id_linha", "stop_seq", *planar_coordinates()
    )
    origin_cols = [F.col(axis).alias(f"{axis}0") for axis in "xy"]
    delta_cols = [
        (F.lead(axis).over(line_window) - F.col(axis)).alias(f"d{axis}")
        for axis in "xy"
    ]
    return stops.select("id_linha", *origin_cols, *delta_cols).filter(
        F.col("dx").isNotNull()
    )


def _squared_distance_to_segment() -> Column:
    """Return the squared distance from the point (x, y) to the row's segment, which may have zero length."""
    dx, dy = F.col("dx"), F.col("dy")
    px = F.col("x") - F.col("x0")
    py = F.col("y") - F.col("y0")
    fraction = F.least(
        F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    offset_x = px - fraction * dx
    offset_y = py - fraction * dy
    return offset_x * offset_x + offset_y * offset_y


def _with_grid_cell(positions: DataFrame) -> DataFrame:
    projected = positions.select("*", *planar_coordinates())
    return projected.withColumns(
        {f"square_{axis}": F.floor(F.col(axis) / _CELL_SIZE_M) for axis in "xy"}
    )


def _candidate_segments_by_cell(silver: DataFrame, segments: DataFrame) -> DataFrame:
    """For each grid cell a line reports from, find the segments that could be nearest to a point in the cell.

    Every point in a cell is within half a diagonal of its centre. Measured from the centre, a candidate is therefore
    at most one diagonal farther away than the nearest segment.
    """
    min_distance_m = F.min("centre_m").over(Window.partitionBy(_LINE_CELL_KEY))
    return (
        _with_grid_cell(silver)
        .select(_LINE_CELL_KEY)
        .distinct()
        .withColumns(
            {axis: (F.col(f"square_{axis}") + 0.5) * _CELL_SIZE_M for axis in "xy"}
        )
        .join(segments, "id_linha")
        .withColumn("centre_m", F.sqrt(_squared_distance_to_segment()))
        .withColumn("excess_m", F.col("centre_m") - min_distance_m)
        .filter(F.col("excess_m") <= math.ceil(math.sqrt(2) * _CELL_SIZE_M))
        .select(*_LINE_CELL_KEY, "x0", "y0", "dx", "dy")
    )


def compute_route_deviation(
    silver: DataFrame, segments: DataFrame, off_route_m: float = 150.0
) -> DataFrame:
    """Count positions more than ``off_route_m`` from the route per vehicle, line and day, with the maximum offset.

    Each position is joined only to its cell's few candidate segments, regardless of the line's length, and the
    nearest is selected without another shuffle.
    """
    candidates = materialize(_candidate_segments_by_cell(silver, segments))
    offsets = (
        _with_grid_cell(
            get_latest_positions(silver, "latitude", "longitude", "id_linha")
        )
        .join(broadcast_if_small(candidates), _LINE_CELL_KEY)
        .groupBy(*POSITION_KEY, "id_linha")
        .agg(F.sqrt(F.min(_squared_distance_to_segment())).alias("offset_m"))
    )
    return (
        offsets.groupBy("id_veiculo", "id_linha", position_day())
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("offset_m") > off_route_m).alias("off_route_positions"),
            F.max("offset_m").alias("max_offset_m"),
        )
        .withColumn("data_posicao", format_position_date())
    )
