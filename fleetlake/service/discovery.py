"""Inference of stops and route shapes from GPS positions alone."""

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import PLANE_X, PLANE_Y, planar_coordinates
from fleetlake.functions.speed import is_stopped
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.density import COORDINATE_COLUMNS, cluster_core_points
from fleetlake.operators.sequences import with_previous
from fleetlake.schemas import POSITION_KEY
from fleetlake.service.tracing import (
    CELL_SIZE_M,
    Flow,
    trace_directed_paths,
    cumulative_distances,
)
from fleetlake.sources.workspace import materialize
from fleetlake.tracks.steps import speed_kmh

_SAMPLES_PER_CELL = 2

# A step is assumed to follow the road only if it is within this duration, and its implied speed exceeds
# the higher of its endpoints' reported speeds by no more than this tolerance.
_MAX_STEP_S = 120
_SPEED_TOLERANCE_KMH = 15.0

_SHAPE_COLUMN_TYPES = {
    "id_linha": "string",
    "direction": "int",
    "part_no": "int",
    "point_no": "int",
    "latitude": "double",
    "longitude": "double",
    "distance_m": "double",
    "passes": "double",
}


def discover_stops(
    silver: DataFrame, radius_m: float = 20.0, min_positions: int = 8
) -> DataFrame:
    """Return one row per dense cluster of stationary positions, such as stops, terminals and congestion points."""
    stopped_positions = materialize(
        get_latest_positions(silver, *COORDINATE_COLUMNS, "velocidade")
        .where(is_stopped())
        .groupBy(*COORDINATE_COLUMNS, "id_veiculo")
        .agg(F.count("*").alias("points"))
    )
    point_count = F.col("points")
    return (
        cluster_core_points(stopped_positions, radius_m, min_positions)
        .groupBy("cluster")
        .agg(
            F.min("latitude").alias("anchor_lat"),
            F.min(F.struct(COORDINATE_COLUMNS))["longitude"].alias("anchor_lon"),
            F.sum(point_count).alias("core_positions"),
            F.count_distinct("id_veiculo").alias("vehicles"),
            *(
                (F.sum(F.col(axis) * point_count) / F.sum(point_count)).alias(axis)
                for axis in COORDINATE_COLUMNS
            ),
        )
        .drop("cluster")
    )


def _aggregate_traffic_flows(silver: DataFrame) -> DataFrame:
    """Aggregate distance driven, centroid and heading vector per line, grid cell and 45-degree heading sector."""
    positions = get_latest_positions(
        silver, *COORDINATE_COLUMNS, "velocidade", "id_linha"
    )
    projected = positions.select(
        *POSITION_KEY, "id_linha", "velocidade", *planar_coordinates()
    )
    step_length_m = F.col("metres")
    max_speed = F.greatest("velocidade", "previous.velocidade") + _SPEED_TOLERANCE_KMH
    steps = (
        with_previous(projected, ["id_linha", "velocidade", "x", "y"], _MAX_STEP_S)
        .where(F.col("previous.id_linha") == F.col("id_linha"))
        .withColumns(
            {f"d{axis}": F.col(axis) - F.col("previous")[axis] for axis in "xy"}
        )
        .withColumn("metres", F.hypot("dx", "dy"))
        .where(
            (step_length_m >= CELL_SIZE_M / 2)
            & (speed_kmh(step_length_m, F.col("gap_s")) <= max_speed)
        )
        .withColumn("samples", F.ceil(step_length_m * _SAMPLES_PER_CELL / CELL_SIZE_M))
    )
    fraction_from_end = (F.col("sample") - 0.5) / F.col("samples")
    samples = steps.withColumn(
        "sample", F.explode(F.sequence(F.lit(1), "samples"))
    ).withColumns(
        {axis: F.col(axis) - fraction_from_end * F.col(f"d{axis}") for axis in "xy"}
    )
    weight = step_length_m / F.col("samples")
    cell_cols = [
        F.floor(F.col(axis) / CELL_SIZE_M).alias(f"square_{axis}") for axis in "xy"
    ]
    return samples.groupBy(
        "id_linha",
        *cell_cols,
        F.floor(F.degrees(F.atan2("dy", "dx")) / 45).alias("eighth"),
    ).agg(
        F.sum(weight).alias("metres"),
        *((F.sum(F.col(axis) * weight) / F.sum(weight)).alias(axis) for axis in "xy"),
        *(F.sum(F.col(axis) / F.col("samples")).alias(axis) for axis in ("dx", "dy")),
    )


def _trace_line(traffic: pd.DataFrame) -> pd.DataFrame:
    """Return the shape points of one line. The aggregates are sorted and rounded for deterministic tie-breaking."""
    flow_rows = (
        traffic.sort_values(["square_x", "square_y", "eighth"]).round(3).itertuples()
    )
    flows = [
        Flow(
            complex(r.x, r.y), complex(r.dx, r.dy) / abs(complex(r.dx, r.dy)), r.metres
        )
        for r in flow_rows
    ]
    line_id = traffic["id_linha"].iloc[0]
    part_counts = Counter()
    rows = []
    for direction, path in trace_directed_paths(flows):
        part_counts[direction] += 1
        for point_no, (point, distance) in enumerate(
            zip(path, cumulative_distances(path)), start=1
        ):
            lat_lon = (point.place.imag / PLANE_Y, point.place.real / PLANE_X)
            rows.append(
                (
                    line_id,
                    direction,
                    part_counts[direction],
                    point_no,
                    *lat_lon,
                    distance,
                    point.metres / (2 * CELL_SIZE_M),
                )
            )
    return pd.DataFrame(rows, columns=list(_SHAPE_COLUMN_TYPES))


def infer_route_shapes(silver: DataFrame) -> DataFrame:
    """Infer each line's route shape as ordered points about 60 metres apart.

    Each direction is traced from its own traffic, which keeps one-way streets and loops intact. ``direction`` 0 runs
    from west to east, or anticlockwise on a loop, and 1 is the reverse. Branches and sections after a gap, such as
    where a line leaves the service area, become separate parts. ``distance_m`` is the cumulative distance along the
    part, and ``passes`` estimates how many buses passed the point in that direction.

    Steps are pre-aggregated by grid cell and heading. The task that traces a line receives only these aggregates,
    so its input size is bounded by the service area rather than by traffic volume.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SHAPE_COLUMN_TYPES.items()
    )
    return (
        _aggregate_traffic_flows(silver)
        .groupBy("id_linha")
        .applyInPandas(_trace_line, schema)
    )
