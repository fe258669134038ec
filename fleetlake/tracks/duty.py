"""Vehicle activity and time-in-service metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import (
    format_position_date,
    position_day,
    seconds_between,
    utc_hour,
)
from fleetlake.operators.dedup import get_latest_positions


def activity_hours(silver: DataFrame) -> DataFrame:
    """Count active and moving clock hours, and the longest streak of active hours, per vehicle and day.

    The hours of a day are encoded as a bitmask, so a single aggregation provides all three metrics.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour("timestamp_posicao"))
    daily_masks = silver.groupBy("id_veiculo", position_day()).agg(
        F.bit_or(hour_bit).alias("active"),
        F.bit_or(F.when(F.col("velocidade") > 0, hour_bit).otherwise(0)).alias(
            "moving"
        ),
    )
    longest_streak = F.length(F.array_max(F.split(F.bin("active"), "0")))
    return daily_masks.select(
        "id_veiculo",
        format_position_date(),
        F.bit_count("active").cast("long").alias("active_hours"),
        F.bit_count("moving").cast("long").alias("moving_hours"),
        longest_streak.cast("long").alias("longest_streak_hours"),
    )


def compute_lead_times(silver: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Compute the time between the first and last position per vehicle, line and day.

    Set ``deduplicated`` to skip the deduplication shuffle when rows are already unique, as in a lake's Silver table.
    """
    positions = silver if deduplicated else get_latest_positions(silver, "id_linha")
    first_at = F.min("timestamp_posicao")
    last_at = F.max("timestamp_posicao")
    return (
        positions.groupBy("id_veiculo", "id_linha", position_day())
        .agg(
            first_at.alias("first_at"),
            last_at.alias("last_at"),
            seconds_between(first_at, last_at).alias("lead_time_s"),
            F.count("*").alias("positions"),
        )
        .withColumn("data_posicao", format_position_date())
    )
