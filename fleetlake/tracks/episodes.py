"""Sessionize vehicle tracks into episodes: line runs, dwells, frozen GPS and off-grid excursions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, ServiceAreaBounds
from fleetlake.functions.clock import seconds_between, utc_date
from fleetlake.functions.geo import distance_to_m
from fleetlake.functions.rules import outside
from fleetlake.functions.speed import is_stopped
from fleetlake.operators.cleaning import clean_positions
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.sequences import (
    first_measure,
    max_measure,
    sessionize,
    total,
    with_unbounded_neighbour,
    with_previous,
)
from fleetlake.sources.workspace import materialize
from fleetlake.tracks.steps import MAX_STEP_S

_EPISODE_COLUMNS = ("id_veiculo", "started_at", "ended_at")


def _with_episode_number(episodes: DataFrame, output_col: str) -> DataFrame:
    """Number each vehicle's episodes from 1, offsetting the daily row number by the count from earlier days."""
    episodes = materialize(episodes.withColumn("day", utc_date("started_at")))
    prior_days_window = (
        Window.partitionBy("id_veiculo")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        episodes.groupBy("id_veiculo", "day")
        .count()
        .select(
            "id_veiculo",
            "day",
            F.coalesce(F.sum("count").over(prior_days_window), F.lit(0)).alias(
                "earlier"
            ),
        )
    )
    daily_row_number = F.row_number().over(
        Window.partitionBy("id_veiculo", "day").orderBy("started_at")
    )
    return episodes.join(offsets, ["id_veiculo", "day"]).withColumn(
        output_col, F.col("earlier") + daily_row_number
    )


def compute_vehicle_runs(silver: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Split tracks into runs at line changes and signal gaps, and compute each run's distance and mean speed."""
    positions = get_latest_positions(
        silver, "latitude", "longitude", "velocidade", "id_linha"
    )
    steps = with_previous(positions, ["latitude", "longitude", "id_linha"], max_gap_s)
    same_line_distance = F.when(
        F.col("previous.id_linha").eqNullSafe(F.col("id_linha")),
        distance_to_m("previous"),
    )
    measures = {
        "positions": total(F.lit(1)),
        "metres": total(F.coalesce(same_line_distance, F.lit(0.0))),
        "speeds": total("velocidade"),
    }
    runs = sessionize(steps, measures, same=["id_linha"], max_gap_s=max_gap_s)
    return _with_episode_number(runs, "run_no").select(
        "id_veiculo",
        "run_no",
        "id_linha",
        "started_at",
        "ended_at",
        "positions",
        (F.col("metres") / 1000).alias("distance_km"),
        (F.col("speeds") / F.col("positions")).alias("mean_speed"),
    )


def dwell_episodes(silver: DataFrame, min_duration_s: int = 120) -> DataFrame:
    """Return the location and duration of each stationary episode lasting at least ``min_duration_s``."""
    positions = get_latest_positions(
        silver, "latitude", "longitude", "velocidade", "id_linha"
    )
    duration = seconds_between("started_at", "ended_at")
    measures = {
        "positions": total(F.lit(1)),
        "latitude": total("latitude"),
        "longitude": total("longitude"),
        "id_linha": first_measure("id_linha"),
    }
    dwells = sessionize(
        positions.withColumn("halted", is_stopped()),
        measures,
        same=["halted"],
        max_gap_s=MAX_STEP_S,
        keep=F.col("halted") & (duration >= min_duration_s),
    )
    centroid = [
        (F.col(axis) / F.col("positions")).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    return dwells.select(
        *_EPISODE_COLUMNS,
        duration.alias("duration_s"),
        "positions",
        *centroid,
        "id_linha"
    )


def detect_frozen_gps(
    silver: DataFrame, min_positions: int = 4, speed_threshold: float = 5.0
) -> DataFrame:
    """Detect episodes where the GPS coordinates stay constant although the reported speed indicates movement."""
    frozen_episodes = sessionize(
        get_latest_positions(silver, "latitude", "longitude", "velocidade"),
        {"positions": total(F.lit(1)), "top_speed": max_measure("velocidade")},
        same=["latitude", "longitude"],
        max_gap_s=MAX_STEP_S,
        keep=(F.col("positions") >= min_positions)
        & (F.col("top_speed") > speed_threshold),
    )
    return frozen_episodes.select(
        *_EPISODE_COLUMNS, "positions", "latitude", "longitude", "top_speed"
    )


def detect_off_grid_excursions(
    bronze: DataFrame, bounds: ServiceAreaBounds = DEFAULT_RULES.box
) -> DataFrame:
    """Detect episodes outside the service area. Real trips have many positions; GPS errors have one, often (0, 0)."""
    positions = get_latest_positions(clean_positions(bronze), "latitude", "longitude")
    has_zero_coordinates = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    episodes = sessionize(
        positions.withColumn("off_grid", outside(bounds)),
        {
            "positions": total(F.lit(1)),
            "zero_positions": total(has_zero_coordinates.cast("int")),
        },
        same=["off_grid"],
    )
    excursions = with_unbounded_neighbour(
        episodes, "next", [], F.col("off_grid"), time="started_at"
    )
    return excursions.select(
        *_EPISODE_COLUMNS,
        "positions",
        "zero_positions",
        F.col("next.started_at").alias("returned_at")
    )
