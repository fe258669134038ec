"""Tests for service reports, using hand-computed expected values on both sides of each threshold."""

import pytest
from pytest import approx

from fleetlake.schemas import BUS_STOP, LINE_STOP, TIMETABLE
from fleetlake.service import deviation, fleet, matching, punctuality, stops, transfers
from tests.samples import (
    at,
    make_df,
    position,
    make_silver_df,
    offset_to_coordinates,
    collect_sorted_values,
)

BEYOND_THE_BOX, UNLOCATED, UNKNOWN = 7, 8, 9


@pytest.fixture(scope="module")
def bus_stops(spark):
    """Return stops 0 to 3, spaced 1 km apart northwards, plus one out-of-area stop and one without coordinates."""
    rows = [
        {"stop_id": stop, **offset_to_coordinates(0, 1000 * stop)} for stop in range(4)
    ]
    return make_df(
        spark,
        [
            *rows,
            {"stop_id": BEYOND_THE_BOX, **offset_to_coordinates(0, 30_000)},
            {"stop_id": UNLOCATED},
        ],
        BUS_STOP,
    )


@pytest.fixture(scope="module")
def line_stops(spark):
    return make_df(
        spark,
        [{"id_linha": "L1", "stop_seq": stop, "stop_id": stop} for stop in range(4)],
        LINE_STOP,
    )


def make_trip_stop_times(trip_id, vehicle, stop_times, line="L1"):
    """Build a trip's timetable rows from a mapping of stop ID to scheduled time offset in seconds."""
    trip_fields = {"trip_id": trip_id, "id_linha": line, "id_veiculo": vehicle}
    return [
        trip_fields
        | {
            "call_id": 100 * trip_id + seq,
            "call_seq": seq,
            "stop_id": stop,
            "planned_at": at(second),
        }
        for seq, (stop, second) in enumerate(stop_times.items())
    ]


def make_stop_positions(vehicle, stop_times, **overrides):
    """Build positions located exactly at stops from a mapping of stop ID to time offset in seconds."""
    return [
        position(
            vehicle, at(second), **offset_to_coordinates(0, 1000 * stop), **overrides
        )
        for stop, second in stop_times.items()
    ]


def test_stop_time_matches_position_within_150_metres_and_30_minutes(spark, bus_stops):
    reports_by_vehicle = {
        "near": [(5, 149.9)],
        "far": [(5, 150.1)],
        "1800": [(1800, 0)],
        "1801": [(-1801, 0)],
        "tie": [(-9, 0), (9, 0)],
    }
    rows = [
        position(vehicle, at(second), **offset_to_coordinates(0, north_m))
        for vehicle, reports in reports_by_vehicle.items()
        for second, north_m in reports
    ]
    timetable_df = make_df(
        spark,
        [
            stop_time
            for trip_id, vehicle in enumerate(reports_by_vehicle)
            for stop_time in make_trip_stop_times(trip_id, vehicle, {0: 0})
        ],
        TIMETABLE,
    )
    delays = dict(
        collect_sorted_values(
            punctuality.call_delays(
                timetable_df, bus_stops, make_silver_df(spark, rows)
            ),
            "id_veiculo",
            "delay_s",
        )
    )
    assert delays == {"near": 5, "far": None, "1800": 1800, "1801": None, "tie": -9}


def test_observations_are_filtered_to_scheduled_stops_before_time_matching(
    spark, bus_stops, monkeypatch
):
    captured_observations = []
    nearest_in_time = punctuality.nearest_in_time

    def nearest_in_time_spy(scheduled_df, observed_df, *args):
        captured_observations.extend(
            collect_sorted_values(observed_df, "id_veiculo", "stop_id")
        )
        return nearest_in_time(scheduled_df, observed_df, *args)

    monkeypatch.setattr(punctuality, "nearest_in_time", nearest_in_time_spy)
    timetable_df = make_df(
        spark,
        make_trip_stop_times(1, "a", {0: 0}) + make_trip_stop_times(2, "b", {1: 90}),
        TIMETABLE,
    )
    silver_df = make_silver_df(
        spark,
        [
            row
            for vehicle in ("a", "b", "unrostered")
            for row in make_stop_positions(vehicle, {0: 5, 1: 100})
        ],
    )
    delays_df = punctuality.call_delays(timetable_df, bus_stops, silver_df)
    assert collect_sorted_values(delays_df, "id_veiculo", "delay_s") == [
        ("a", 5),
        ("b", 10),
    ]
    assert captured_observations == [("a", 0), ("b", 1)]


def test_on_time_is_from_one_minute_early_to_five_minutes_late(spark, bus_stops):
    timetable_df = make_df(
        spark,
        make_trip_stop_times(
            1, "bus", {0: 0, 1: 1000, 2: 2000, 3: 3000, UNKNOWN: 4000}
        ),
        TIMETABLE,
    )
    silver_df = make_silver_df(
        spark, make_stop_positions("bus", {0: -61, 1: 940, 2: 2300, 3: 3301})
    )
    punctuality_df = punctuality.punctuality(
        punctuality.call_delays(timetable_df, bus_stops, silver_df)
    )
    assert list(punctuality_df.first())[3:] == [5, 4, 1, 2, 1, 120.0]


def test_trip_outcomes_are_classified_by_observable_stops(spark, bus_stops):
    schedule = {0: 0, 1: 300, 2: 600}
    cases = {
        "whole": (schedule, {0: 10, 2: 700}, ("completed", 0, 690)),
        "gave up": (schedule, {0: 0, 1: 300}, ("cut_short", 0, None)),
        "joined late": (schedule, {1: 300, 2: 600}, ("partly_seen", 0, None)),
        "absent": (schedule, {}, ("not_seen", 0, None)),
        None: (schedule, {}, ("unassigned", 0, None)),
        "ends beyond the box": (
            schedule | {BEYOND_THE_BOX: 900},
            schedule,
            ("completed", 1, 600),
        ),
        "hidden terminals": (
            {UNLOCATED: -300} | schedule | {UNKNOWN: 900},
            schedule,
            ("completed", 2, 600),
        ),
        "one stop in sight": ({0: 0, UNKNOWN: 300}, {0: 0}, ("partly_seen", 1, None)),
        "none in sight": ({UNLOCATED: 0, UNKNOWN: 300}, {}, ("unobservable", 2, None)),
    }
    stop_times = [
        stop_time
        for trip_id, (vehicle, case) in enumerate(cases.items())
        for stop_time in make_trip_stop_times(trip_id, vehicle, case[0])
    ]
    silver_df = make_silver_df(
        spark,
        [
            row
            for vehicle, case in cases.items()
            for row in make_stop_positions(vehicle, case[1])
        ],
    )
    trips_df = punctuality.classify_trip_outcomes(
        punctuality.call_delays(
            make_df(spark, stop_times, TIMETABLE), bus_stops, silver_df
        ),
        bus_stops,
    )
    actual_rows = collect_sorted_values(
        trips_df, "trip_id", "outcome", "unobservable_calls", "actual_run_s"
    )
    assert [row[1:] for row in actual_rows] == [case[2] for case in cases.values()]


def test_substitute_must_serve_two_thirds_of_stops_in_order_without_conflicting_trip(
    spark, bus_stops
):
    schedule = {0: 0, 1: 300, 2: 600}
    stop_times = (
        make_trip_stop_times(1, "own", schedule)
        + make_trip_stop_times(2, "absent", schedule)
        + make_trip_stop_times(3, None, schedule, "L2")
        + make_trip_stop_times(4, "once", schedule, "L3")
    )
    stop_times += make_trip_stop_times(
        5, "absent", {0: 600, 1: 900, 2: 1200}, "L4"
    ) + make_trip_stop_times(6, "back to back", schedule, "L4")
    rows = (
        make_stop_positions("own", schedule)
        + make_stop_positions("spare", {0: 900, 1: 1200})
        + make_stop_positions("backwards", {2: 0, 1: 300, 0: 600})
    )
    rows += make_stop_positions(
        "too late", {0: 900, 1: 1201}, id_linha="L2"
    ) + make_stop_positions("once", {0: 0}, id_linha="L3")
    rows += make_stop_positions("back to back", schedule, id_linha="L4")
    matched_df = matching.match_trips(
        make_df(spark, stop_times, TIMETABLE), bus_stops, make_silver_df(spark, rows)
    )
    assert collect_sorted_values(
        matched_df,
        "trip_id",
        "status",
        "matched_vehicle",
        "served_calls",
        "deviation_s",
    ) == [
        (1, "rostered", "own", 3, 0),
        (2, "substituted", "spare", 2, 1800),
        (3, "unmatched", None, None, None),
        (4, "unmatched", None, None, None),
        (5, "substituted", "back to back", 3, 1800),
        (6, "rostered", "back to back", 3, 0),
    ]


def test_connection_is_planned_at_2_to_30_minutes_and_missed_under_1_minute(
    spark, bus_stops
):
    # For each connecting line: the scheduled and actual seconds from the feeder's arrival to the line's departure.
    gaps = {
        "119": (119, 119),
        "120": (120, 60),
        "1800": (1800, 59),
        "1801": (1801, 1801),
        "unseen": (600, 9999),
    }
    stop_times = make_trip_stop_times(0, "feeder", {0: -300, 1: 0})
    rows = make_stop_positions("feeder", {1: 0})
    for trip_id, (line, (planned_s, actual_s)) in enumerate(gaps.items(), start=1):
        stop_times += make_trip_stop_times(
            trip_id, line, {1: planned_s, 2: planned_s + 300}, line
        )
        rows += make_stop_positions(line, {1: actual_s})
    reliability_df = transfers.compute_transfer_reliability(
        make_df(spark, stop_times, TIMETABLE), bus_stops, make_silver_df(spark, rows)
    )
    assert collect_sorted_values(
        reliability_df,
        "to_line",
        "arrivals",
        "planned_connections",
        "observed_connections",
        "missed_connections",
    ) == [
        ("119", 1, 0, 0, 0),
        ("120", 1, 1, 1, 0),
        ("1800", 1, 1, 1, 1),
        ("1801", 1, 0, 0, 0),
        ("unseen", 1, 1, 0, 0),
    ]


def test_headways_and_travel_times_limit_time_since_previous_stop(
    spark, bus_stops, line_stops
):
    times = {"a": (0, 100), "b": (200, 400), "c": (400, 1000), "too slow": (1000, 1601)}
    rows = [
        row
        for vehicle, (start_s, end_s) in times.items()
        for row in make_stop_positions(vehicle, {0: start_s, 1: end_s})
    ]
    stop_positions_df = stops.match_positions_to_stops(
        make_silver_df(spark, rows), line_stops, bus_stops
    )
    assert collect_sorted_values(
        stops.compute_headways(stop_positions_df),
        "passages",
        "mean_headway_s",
        "min_headway_s",
        "max_headway_s",
    ) == [(3, 450, 300, 600)]

    rows += make_stop_positions("half an hour", {0: 0, 1: 1800}) + make_stop_positions(
        "longer", {0: 0, 1: 1801}
    )
    travel_times_df = stops.compute_segment_travel_times(
        stops.match_positions_to_stops(
            make_silver_df(spark, rows), line_stops, bus_stops
        )
    )
    assert collect_sorted_values(
        travel_times_df, "traversals", "median_s", "p90_s"
    ) == [(5, 600, 1800)]


def test_off_route_is_over_150_metres_from_planned_route(spark, bus_stops, line_stops):
    offsets_m = [(149.9, 500), (-150.1, 2500), (300, 3400)]
    rows = [
        position(time=at(second), **offset_to_coordinates(*offset))
        for second, offset in enumerate(offsets_m)
    ] + [position("other", id_linha="L9")]
    deviation_df = deviation.compute_route_deviation(
        make_silver_df(spark, rows),
        deviation.build_planned_segments(line_stops, bus_stops),
    )
    assert collect_sorted_values(
        deviation_df, "positions", "off_route_positions", "max_offset_m"
    ) == [(3, 2, approx(500))]


def test_buses_are_bunched_within_300_metres_and_under_90_degrees(spark):
    followers = {
        "299.9 m": (299.9, 350.0, 0),
        "300.1 m": (300.1, 350.0, 0),
        "89°": (10, 79.0, 59),
        "90°": (10, 80.0, 0),
    }
    followers |= {"next minute": (10, 350.0, 60), "no heading": (10, 361.0, 0)}
    rows = [
        position(f"leader {line}", id_linha=line, direcao=350.0) for line in followers
    ]
    rows += [
        position(
            f"follower {line}",
            at(second),
            **offset_to_coordinates(0, north_m),
            id_linha=line,
            direcao=heading,
        )
        for line, (north_m, heading, second) in followers.items()
    ]
    bunched_df = fleet.compute_bus_bunching(make_silver_df(spark, rows)).filter(
        "bunched_minutes > 0"
    )
    assert collect_sorted_values(
        bunched_df, "id_linha", "vehicle_minutes", "bunched_vehicles"
    ) == [("299.9 m", 2, 2), ("89°", 2, 2)]


def test_vehicle_is_in_service_for_five_minutes_after_report_or_until_midnight(spark):
    seconds_by_line = {
        "299 s": (0, 299),
        "300 s": (0, 300),
        "midnight": (14 * 3600 - 100,),
    }
    rows = [
        position(f"bus-{second}", at(second), id_linha=line)
        for line, seconds in seconds_by_line.items()
        for second in seconds
    ]
    peaks = collect_sorted_values(
        fleet.compute_fleet_peak(make_silver_df(spark, rows * 2)),
        "id_linha",
        "peak_vehicles",
        "peak_at",
        "service_s",
    )
    assert peaks == [
        ("299 s", 2, at(299), 600),
        ("300 s", 1, at(0), 600),
        ("midnight", 1, at(14 * 3600 - 100), 100),
    ]
