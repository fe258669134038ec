"""Metrics on steps between consecutive vehicle positions: GPS jumps, signal gaps and distance travelled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES
from fleetlake.functions.clock import (
    format_position_date,
    position_day,
    seconds_between,
)
from fleetlake.functions.geo import distance_to_m
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.sequences import with_unbounded_neighbour, with_previous
from fleetlake.schemas import POSITION_KEY

# Trackers report about twice a minute. For gaps longer than this, the path between two positions is unknown.
MAX_STEP_S = 300


def speed_kmh(metres: Column, seconds: Column) -> Column:
    """Compute speed in km/h from a distance and a duration."""
    return 3.6 * metres / seconds


def speed_to(neighbour: str) -> Column:
    """Compute the implied speed in km/h between the row's position and the one in the ``neighbour`` struct."""
    seconds = seconds_between(f"{neighbour}.timestamp_posicao", "timestamp_posicao")
    return speed_kmh(distance_to_m(neighbour), F.abs(seconds))


def gps_jumps(
    silver: DataFrame, max_speed: float = DEFAULT_RULES.max_speed
) -> DataFrame:
    """Find positions whose implied speed from the vehicle's previous position exceeds ``max_speed``."""
    coordinate_cols = ["latitude", "longitude"]
    previous_at = F.col("previous.timestamp_posicao")
    implied_speed = speed_to("previous")
    return with_unbounded_neighbour(
        get_latest_positions(silver, *coordinate_cols),
        "previous",
        coordinate_cols,
        implied_speed > max_speed,
    ).select(
        *POSITION_KEY,
        previous_at.alias("previous_at"),
        seconds_between(previous_at, "timestamp_posicao").alias("gap_s"),
        distance_to_m("previous").alias("distance_m"),
        implied_speed.alias("implied_kmh"),
    )


def signal_gaps(
    silver: DataFrame, gap_threshold_s: int = MAX_STEP_S, off_duty_after_s: int = 3600
) -> DataFrame:
    """Find signal gaps for on-duty vehicles, with the line and location of the last report before each gap."""
    location_cols = ["id_linha", "latitude", "longitude"]
    return (
        with_previous(
            get_latest_positions(silver, *location_cols),
            location_cols,
            off_duty_after_s,
        )
        .filter(F.col("gap_s") > gap_threshold_s)
        .select(
            "id_veiculo",
            F.col("previous.timestamp_posicao").alias("gap_start"),
            F.col("timestamp_posicao").alias("gap_end"),
            "gap_s",
            *(f"previous.{name}" for name in location_cols),
        )
    )


def with_daily_step(positions: DataFrame) -> DataFrame:
    """Add ``data_posicao``, plus ``step_m`` and ``step_s`` measured from the vehicle's previous position that day."""
    track_window = Window.partitionBy("id_veiculo", "data_posicao").orderBy(
        "timestamp_posicao"
    )
    return (
        positions.select("*", position_day())
        .withColumn(
            "previous",
            F.lag(F.struct("timestamp_posicao", "latitude", "longitude")).over(
                track_window
            ),
        )
        .withColumn("step_m", distance_to_m("previous"))
        .withColumn(
            "step_s", seconds_between("previous.timestamp_posicao", "timestamp_posicao")
        )
        .drop("previous")
    )


def daily_distance(
    silver: DataFrame,
    max_speed: float = DEFAULT_RULES.max_speed,
    deduplicated: bool = False,
) -> DataFrame:
    """Compute kilometres per vehicle and day, both over all steps and over plausible steps only.

    Set ``deduplicated`` to shuffle once instead of twice when rows are already unique, as in a lake's Silver table.
    """
    coordinate_cols = ["latitude", "longitude"]
    positions = (
        silver.select(*POSITION_KEY, *coordinate_cols)
        if deduplicated
        else get_latest_positions(silver, *coordinate_cols)
    )
    metres, seconds = F.col("step_m"), F.col("step_s")
    is_plausible = (seconds <= MAX_STEP_S) & (speed_kmh(metres, seconds) <= max_speed)
    return (
        with_daily_step(positions)
        .groupBy("id_veiculo", "data_posicao")
        .agg(
            F.count("*").alias("positions"),
            (F.sum(F.coalesce(metres, F.lit(0.0))) / 1000).alias("distance_km"),
            (F.sum(F.when(is_plausible, metres).otherwise(0.0)) / 1000).alias(
                "plausible_km"
            ),
        )
        .withColumn("data_posicao", format_position_date())
    )
