"""Peak fleet size and bus bunching metrics per line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import (
    DAY_S,
    MINUTE_S,
    format_position_date,
    position_day,
    slot_start,
    time_slot,
    utc_date,
)
from fleetlake.functions.geo import heading_difference, distance_to_m
from fleetlake.operators.dedup import deduplicate_by_key
from fleetlake.operators.nearby import (
    BUCKET_COLUMNS,
    search_bucket_size,
    inner_bucket_size,
    explode_nearby_buckets,
    with_bucket,
)
from fleetlake.sources.workspace import materialize

# Buses whose headings differ by less than this many degrees count as travelling in the same direction.
_SAME_HEADING_DEGREES = 90


def compute_fleet_peak(silver: DataFrame, in_service_s: int = 300) -> DataFrame:
    """Compute the peak number of concurrent vehicles and their total time in service, per line and day.

    A vehicle counts as in service for ``in_service_s`` after each report. Reports within a slot of that length
    overlap, so they are merged into one interval before the shuffle. Interval starts (+1) and ends (-1) are then
    summed per second, which limits the running total's input to one row per second of the day.
    """
    line_day_key = ["id_linha", "data_posicao"]
    epoch_s = F.unix_seconds("timestamp_posicao")
    slots = silver.groupBy(
        "id_linha",
        position_day(),
        "id_veiculo",
        time_slot("timestamp_posicao", in_service_s),
    )
    intervals = slots.agg(
        F.min(epoch_s).alias("start"), (F.max(epoch_s) + in_service_s).alias("end")
    )

    next_start = F.lead("start").over(
        Window.partitionBy(*line_day_key, "id_veiculo").orderBy("start")
    )
    day_end_s = (F.unix_date("data_posicao").cast("long") + 1) * DAY_S
    deltas = (
        intervals.withColumn("end", F.least("end", next_start, day_end_s))
        .select(
            *line_day_key,
            F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
                "second", "change"
            )
        )
        .groupBy(*line_day_key, "second")
        .agg(F.sum("change").alias("change"))
    )
    running_window = (
        Window.partitionBy(line_day_key)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_peak_s = F.min_by("second", F.struct(-F.col("vehicles"), "second"))
    return (
        deltas.withColumn("vehicles", F.sum("change").over(running_window))
        .groupBy(line_day_key)
        .agg(
            F.max("vehicles").alias("peak_vehicles"),
            F.timestamp_seconds(first_peak_s).alias("peak_at"),
            F.sum(F.col("change") * (day_end_s - F.col("second"))).alias("service_s"),
        )
        .withColumn("data_posicao", format_position_date())
    )


def _find_unbunched_buses(buses: DataFrame, radius_m: float) -> DataFrame:
    """Find buses with no other bus within ``radius_m`` on the same line, in the same minute and direction.

    Two buses in the same inner bucket and heading quadrant are always bunched, so only a bus that is alone in
    its group needs a neighbour search. Few such buses can be near any one point, so the number of comparisons
    grows linearly rather than quadratically with the number of buses.
    """
    line_minute_key = ["id_linha", "minute"]
    quadrant = F.floor(F.col("direcao") / _SAME_HEADING_DEGREES) % (
        360 // _SAME_HEADING_DEGREES
    )
    passthrough_aggs = [
        F.min(name).alias(name) for name in buses.columns if name not in line_minute_key
    ]
    singletons = (
        with_bucket(buses, inner_bucket_size(radius_m))
        .groupBy(*line_minute_key, *BUCKET_COLUMNS, quadrant)
        .agg(F.count("*").alias("buses"), *passthrough_aggs)
        .filter(F.col("buses") == 1)
    )
    bucket_size = search_bucket_size(radius_m)
    neighbours = with_bucket(buses, bucket_size).select(
        *line_minute_key, *BUCKET_COLUMNS, F.struct(buses.columns).alias("other")
    )
    is_bunched = (
        (F.col("other.id_veiculo") != F.col("id_veiculo"))
        & (heading_difference("other.direcao", "direcao") < _SAME_HEADING_DEGREES)
        & (distance_to_m("other") <= radius_m)
    )
    return (
        # Every bus matches at least itself, so the inner join drops no buses.
        explode_nearby_buckets(singletons, bucket_size, radius_m)
        .join(neighbours, [*line_minute_key, *BUCKET_COLUMNS])
        .groupBy(*line_minute_key, "id_veiculo")
        .agg(F.max(is_bunched).alias("accompanied"))
        .filter(~F.col("accompanied"))
    )


def compute_bus_bunching(silver: DataFrame, radius_m: float = 300.0) -> DataFrame:
    """Count the vehicle-minutes spent bunched with another bus of the same line, per line and day."""
    order_cols = [
        "timestamp_posicao",
        "data_ingestao",
        "latitude",
        "longitude",
        "velocidade",
        "direcao",
        "id_linha",
    ]
    positions = silver.select(
        "id_veiculo",
        slot_start("timestamp_posicao", MINUTE_S).alias("minute"),
        *order_cols
    )
    buses = materialize(
        deduplicate_by_key(positions, ["id_veiculo", "minute"], order_cols)
        .filter(F.col("id_linha").isNotNull())
        .select("id_linha", "minute", "id_veiculo", "latitude", "longitude", "direcao")
    )
    has_heading = F.col("direcao").between(0, 360)

    # Count every vehicle-minute with a valid heading as bunched, then subtract the unbunched ones.
    vehicle_day_cols = [
        "id_linha",
        utc_date("minute").alias("data_posicao"),
        "id_veiculo",
    ]
    assumed_bunched = F.when(has_heading, 1).otherwise(0)
    initial_counts = buses.select(
        *vehicle_day_cols, F.lit(1).alias("minutes"), assumed_bunched.alias("bunched")
    )
    adjustments = _find_unbunched_buses(buses.filter(has_heading), radius_m).select(
        *vehicle_day_cols, F.lit(-1).alias("bunched")
    )
    return (
        initial_counts.unionByName(adjustments, allowMissingColumns=True)
        .groupBy("id_linha", "data_posicao", "id_veiculo")
        .agg(F.sum("minutes").alias("minutes"), F.sum("bunched").alias("bunched"))
        .groupBy("id_linha", "data_posicao")
        .agg(
            F.sum("minutes").alias("vehicle_minutes"),
            F.sum("bunched").alias("bunched_minutes"),
            F.count_if(F.col("bunched") > 0).alias("bunched_vehicles"),
        )
        .withColumn("data_posicao", format_position_date())
    )
