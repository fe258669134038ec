"""Schedule adherence: compare the timetable with the positions of the assigned vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, ServiceAreaBounds
from fleetlake.functions.clock import seconds_between, utc_date
from fleetlake.operators.joins import KeyBloomFilter
from fleetlake.operators.sequences import nearest_in_time
from fleetlake.service.stops import (
    join_nearby_stops,
    filter_located_stops,
    filter_observable_stops,
)
from fleetlake.sources.workspace import materialize

# A call is on time from one minute early to five minutes late.
ON_TIME_RANGE_S = (-60, 300)


def call_delays(
    timetable: DataFrame,
    bus_stops: DataFrame,
    silver: DataFrame,
    tolerance_s: int = 1800,
) -> DataFrame:
    """Return the calls (scheduled stop visits) that have a planned time, with a ``delay_s`` column.

    Each call is matched to its vehicle's position at the stop that is closest to the planned time, regardless of line.
    ``delay_s`` is null if there is no such position within ``tolerance_s``.
    """
    join_keys = ["id_veiculo", "stop_id"]
    calls = timetable.filter(F.col("planned_at").isNotNull())
    timing_stops = materialize(
        filter_located_stops(bus_stops).join(
            calls.select("stop_id").distinct(), "stop_id"
        )
    )
    stop_positions = join_nearby_stops(silver, timing_stops).withColumnRenamed(
        "timestamp_posicao", "at"
    )
    # Prefilter on the join keys: a bus passes the timing stops of many other lines, especially in a large network.
    stop_positions = KeyBloomFilter(calls, join_keys).passing(stop_positions)
    observed = nearest_in_time(
        calls.withColumnRenamed("planned_at", "at"),
        stop_positions,
        join_keys,
        tolerance_s,
    )
    delay = seconds_between("at", "nearest_at").alias("delay_s")
    delays = observed.select(*join_keys, F.col("at").alias("planned_at"), delay)
    return calls.join(delays, [*join_keys, "planned_at"], "left")


def punctuality(
    delays: DataFrame, on_time_range_s: tuple[int, int] = ON_TIME_RANGE_S
) -> DataFrame:
    """Count early, on-time and late calls per assigned vehicle, line and day from the output of ``call_delays``."""
    delay = F.col("delay_s")
    min_delay_s, max_delay_s = on_time_range_s
    return delays.groupBy(
        "id_veiculo", "id_linha", utc_date("planned_at").alias("service_day")
    ).agg(
        F.count("*").alias("planned_calls"),
        F.count(delay).alias("observed_calls"),
        F.count_if(delay < min_delay_s).alias("early_calls"),
        F.count_if(delay.between(min_delay_s, max_delay_s)).alias("on_time_calls"),
        F.count_if(delay > max_delay_s).alias("late_calls"),
        F.avg(delay).alias("mean_delay_s"),
    )


def classify_trip_outcomes(
    delays: DataFrame, bus_stops: DataFrame, box: ServiceAreaBounds = DEFAULT_RULES.box
) -> DataFrame:
    """Classify each trip in the output of ``call_delays`` based on its observable calls.

    Calls at stops that are unknown, lack coordinates or lie outside ``box`` are counted but otherwise ignored. Run
    times are measured between the first and last observable calls. A trip is ``completed`` if both were observed,
    ``cut_short`` if the first was but not the last, and otherwise ``partly_seen`` if any call was. A trip with no
    observed calls is ``unassigned`` if it has no vehicle, ``unobservable`` if it has no observable calls, and
    ``not_seen`` otherwise.
    """
    stops = filter_observable_stops(bus_stops, box).select(
        "stop_id", F.lit(True).alias("observable")
    )
    observable_call = F.when(
        F.col("observable"), F.struct("call_seq", "planned_at", "delay_s")
    )
    trips = (
        delays.join(stops, "stop_id", "left")
        .groupBy("trip_id")
        .agg(
            F.min(F.struct("call_seq", "id_linha", "id_veiculo", "planned_at")).alias(
                "origin"
            ),
            F.min(observable_call).alias("start"),
            F.max(observable_call).alias("end"),
            F.count("*").alias("planned_calls"),
            F.count_if(F.isnull("observable")).alias("unobservable_calls"),
            F.count(observable_call["delay_s"]).alias("observed_calls"),
        )
    )
    planned_run = seconds_between("start.planned_at", "end.planned_at")
    actual_run = F.when(
        F.col("observed_calls") > 1,
        planned_run + F.col("end.delay_s") - F.col("start.delay_s"),
    )
    outcome = (
        F.when(actual_run.isNotNull(), "completed")
        .when(F.isnotnull("start.delay_s") & F.isnull("end.delay_s"), "cut_short")
        .when(F.col("observed_calls") > 0, "partly_seen")
        .when(F.isnull("origin.id_veiculo"), "unassigned")
        .when(F.isnull("start"), "unobservable")
        .otherwise("not_seen")
    )
    return trips.select(
        "trip_id",
        "origin.id_linha",
        "origin.id_veiculo",
        F.col("origin.planned_at").alias("planned_start"),
        "planned_calls",
        "unobservable_calls",
        "observed_calls",
        outcome.alias("outcome"),
        planned_run.alias("planned_run_s"),
        actual_run.alias("actual_run_s"),
    )
