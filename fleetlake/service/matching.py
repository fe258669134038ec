"""Matching of scheduled trips to the vehicles that ran them, to distinguish substitutions from cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, ServiceAreaBounds
from fleetlake.functions.clock import HOUR_S, seconds_between, time_slot
from fleetlake.operators.sequences import nearest_in_time
from fleetlake.service.stops import join_nearby_stops, filter_observable_stops
from fleetlake.sources.workspace import materialize

_LINE_STOP_KEY = ["id_linha", "stop_id"]
_VISIT_KEY = [*_LINE_STOP_KEY, "id_veiculo"]


def _score_candidate_vehicles(
    candidates: DataFrame, visits: DataFrame, trips: DataFrame, tolerance_s: int
) -> DataFrame:
    """Score candidate (call, vehicle) pairs against observed stop visits and return each trip's qualifying vehicles."""
    served_calls = candidates.join(
        nearest_in_time(candidates, visits, _VISIT_KEY, tolerance_s),
        [*_VISIT_KEY, "at"],
    )
    scores = served_calls.groupBy("trip_id", "id_veiculo").agg(
        F.count("*").alias("served_calls"),
        F.sum(F.abs(seconds_between("at", "nearest_at"))).alias("deviation_s"),
        (F.max_by("nearest_at", "call_seq") > F.min_by("nearest_at", "call_seq")).alias(
            "right_way"
        ),
    )
    return scores.join(trips, "trip_id").filter(
        "right_way AND 3 * served_calls >= 2 * calls"
    )


def _find_candidate_vehicles(
    calls: DataFrame, visits: DataFrame, tolerance_s: int
) -> DataFrame:
    """Pair each call with every vehicle observed at the same stop and on the same line in a nearby time slot."""
    visit_slots = visits.select(
        *_VISIT_KEY, time_slot("at", tolerance_s).alias("slot")
    ).distinct()
    slots = F.sequence(
        time_slot("at", tolerance_s, -tolerance_s),
        time_slot("at", tolerance_s, tolerance_s),
    )
    return (
        calls.withColumn("slot", F.explode(slots))
        .join(visit_slots, [*_LINE_STOP_KEY, "slot"])
        .drop("slot")
        .distinct()
    )


def _exclude_roster_conflicts(
    candidates: DataFrame, rostered_matches: DataFrame
) -> DataFrame:
    """Drop candidates whose trip overlaps one that the vehicle ran as rostered. The range join is bucketed by hour."""
    hour = F.explode(
        F.sequence(time_slot("starts_at", HOUR_S), time_slot("ends_at", HOUR_S))
    ).alias("hour")
    duties = rostered_matches.select(
        "id_veiculo", hour, F.struct("starts_at", "ends_at").alias("duty")
    ).distinct()
    candidate_intervals = candidates.select(
        "trip_id", "id_veiculo", hour, "starts_at", "ends_at"
    ).alias("wanted")
    overlap_condition = F.expr(
        "wanted.id_veiculo = duties.id_veiculo AND wanted.hour = duties.hour"
        " AND duty.starts_at < wanted.ends_at AND wanted.starts_at < duty.ends_at"
    )
    conflicts = candidate_intervals.join(
        duties.alias("duties"), overlap_condition, "left_semi"
    )
    return candidates.join(conflicts, ["trip_id", "id_veiculo"], "left_anti")


def match_trips(
    timetable: DataFrame,
    bus_stops: DataFrame,
    silver: DataFrame,
    bounds: ServiceAreaBounds = DEFAULT_RULES.box,
    tolerance_s: int = 900,
) -> DataFrame:
    """Classify each trip as ``rostered``, ``substituted`` or ``unmatched`` using its timed calls within ``bounds``.

    A vehicle serves a call if it is at the stop, on the call's line, within ``tolerance_s`` of the planned time. It
    qualifies for a trip if it serves at least two thirds of the calls in the scheduled direction. Substitutes are
    considered only if the rostered vehicle does not qualify. They are ranked by most calls served, then by lowest
    deviation, excluding any that were running their own rostered trip at the time.
    """
    stops = filter_observable_stops(bus_stops, bounds)
    calls = timetable.filter(F.col("planned_at").isNotNull()).join(
        stops, "stop_id", "left_semi"
    )
    calls = calls.select(
        "trip_id", "call_seq", *_VISIT_KEY, F.col("planned_at").alias("at")
    )
    trips = calls.groupBy("trip_id").agg(
        F.min_by("id_veiculo", "call_seq").alias("rostered_vehicle"),
        F.count("*").alias("calls"),
        F.min("at").alias("starts_at"),
        F.max("at").alias("ends_at"),
    )
    trips = materialize(trips)
    calls = calls.drop("id_veiculo")
    timing_stops = materialize(
        calls.select(_LINE_STOP_KEY).distinct().join(stops, "stop_id")
    )
    visits = join_nearby_stops(silver, timing_stops, "id_linha").select(
        *_VISIT_KEY, F.col("timestamp_posicao").alias("at")
    )
    visits = materialize(visits.distinct())

    rostered_calls = calls.join(
        trips.select("trip_id", F.col("rostered_vehicle").alias("id_veiculo")),
        "trip_id",
    )
    rostered_matches = materialize(
        _score_candidate_vehicles(rostered_calls, visits, trips, tolerance_s)
    )
    candidates = _find_candidate_vehicles(
        calls.join(rostered_matches, "trip_id", "left_anti"), visits, tolerance_s
    )
    substitutes = _exclude_roster_conflicts(
        materialize(_score_candidate_vehicles(candidates, visits, trips, tolerance_s)),
        rostered_matches,
    )

    sort_key = F.struct(
        -F.col("served_calls"), "deviation_s", "id_veiculo", "served_calls"
    )
    best_matches = (
        rostered_matches.unionByName(substitutes)
        .groupBy("trip_id")
        .agg(F.min(sort_key).alias("best"))
    )
    matched_vehicle = F.col("best.id_veiculo")
    status = F.when(matched_vehicle.isNull(), "unmatched").when(
        matched_vehicle == F.col("rostered_vehicle"), "rostered"
    )
    return trips.join(best_matches, "trip_id", "left").select(
        "trip_id",
        "rostered_vehicle",
        status.otherwise("substituted").alias("status"),
        matched_vehicle.alias("matched_vehicle"),
        "best.served_calls",
        "best.deviation_s",
    )
