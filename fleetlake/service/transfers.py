"""Planned connections between lines at a shared stop, and how often they are missed."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between
from fleetlake.operators.sequences import with_bounded_window_columns
from fleetlake.service.punctuality import call_delays
from fleetlake.sources.workspace import materialize

_DEPARTURE_KEY = ["stop_id", "to_line"]


def _find_next_departures(
    transfers: DataFrame, departures: DataFrame, max_wait_s: int
) -> DataFrame:
    """Find the next ``departure`` within ``max_wait_s``, if any, for each stop, line and time ``at`` in ``transfers``.

    This is a forward as-of lookup. Both inputs are unioned into one timeline with at most one row per key and second,
    so the cost at a busy stop scales with the sum of their sizes rather than the product.
    """
    timeline = (
        transfers.select(*_DEPARTURE_KEY, "at")
        .unionByName(departures, allowMissingColumns=True)
        .groupBy(*_DEPARTURE_KEY, "at")
        .agg(F.min("departure").alias("departure"))
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        lookahead_window = window.orderBy(F.desc("at")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {"departure": F.min("departure").over(lookahead_window)}

    matches = with_bounded_window_columns(
        timeline,
        build_window_columns,
        ahead_s=max_wait_s,
        keys=_DEPARTURE_KEY,
        time="at",
    )
    return matches.filter(
        seconds_between("at", "departure.planned_at") <= max_wait_s
    ).select(*_DEPARTURE_KEY, "at", "departure")


def compute_transfer_reliability(
    timetable: DataFrame,
    bus_stops: DataFrame,
    silver: DataFrame,
    planned_gap_s: tuple[int, int] = (120, 1800),
    min_transfer_s: int = 60,
) -> DataFrame:
    """Count arrivals and planned, observed and missed connections per stop and pair of lines.

    A trip arrives at every call except its first and departs from every call except its last. An arrival's connection
    is the other line's first departure within the ``planned_gap_s`` range after it. The connection is missed if the
    observed departure was before the observed arrival or less than ``min_transfer_s`` after it.
    """
    trips = timetable.groupBy("trip_id").agg(
        F.min("call_seq").alias("first_seq"), F.max("call_seq").alias("last_seq")
    )
    calls = call_delays(timetable, bus_stops, silver).join(trips, "trip_id")
    calls = materialize(
        calls.withColumn("observed_s", F.unix_seconds("planned_at") + F.col("delay_s"))
    )

    min_gap_s, max_gap_s = planned_gap_s
    departures = calls.filter("call_seq < last_seq").select(
        "stop_id",
        F.col("id_linha").alias("to_line"),
        F.col("planned_at").alias("at"),
        F.struct("planned_at", "call_id", "observed_s").alias("departure"),
    )
    arrivals = calls.filter("call_seq > first_seq").select(
        "stop_id",
        F.col("id_linha").alias("from_line"),
        F.timestamp_seconds(F.unix_seconds("planned_at") + min_gap_s).alias("at"),
        "observed_s",
    )
    transfers = arrivals.join(
        departures.select(_DEPARTURE_KEY).distinct(), "stop_id"
    ).filter("from_line != to_line")
    observed_gap = F.col("departure.observed_s") - F.col("observed_s")
    return (
        transfers.join(
            _find_next_departures(transfers, departures, max_gap_s - min_gap_s),
            [*_DEPARTURE_KEY, "at"],
            "left",
        )
        .groupBy("stop_id", "from_line", "to_line")
        .agg(
            F.count("*").alias("arrivals"),
            F.count("departure").alias("planned_connections"),
            F.count(observed_gap).alias("observed_connections"),
            F.count_if(observed_gap < min_transfer_s).alias("missed_connections"),
        )
    )
