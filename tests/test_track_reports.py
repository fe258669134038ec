"""Test track reports against hand-calculated values on both sides of each threshold."""

from pytest import approx

from fleetlake.tracks import duty, episodes, steps
from tests.samples import (
    NAN,
    at,
    make_bronze_df,
    position,
    make_silver_df,
    offset_to_coordinates,
    collect_sorted_values,
)

MIDNIGHT_OFFSET_S = 14 * 3600


def make_track(vehicle_id, time_offsets_s, north_offsets_m=None, **overrides):
    """Build position rows at the given time offsets and distances north of the centre."""
    return [
        position(
            vehicle_id, at(offset_s), **offset_to_coordinates(0, north_m), **overrides
        )
        for offset_s, north_m in zip(time_offsets_s, north_offsets_m or [0] * 99)
    ]


def test_gps_jump_requires_implied_speed_above_limit(spark):
    # 100 km/h is 1,000 metres in 36 seconds.
    rows = make_track("below", [0, 36], [0, 999]) + make_track(
        "above", [MIDNIGHT_OFFSET_S - 18, MIDNIGHT_OFFSET_S + 18], [0, 1001]
    )
    jumps = collect_sorted_values(
        steps.gps_jumps(make_silver_df(spark, rows)),
        "id_veiculo",
        "gap_s",
        "implied_kmh",
    )
    assert jumps == [("above", 36, approx(100.1, abs=0.001))]


def test_signal_gap_is_over_five_minutes_and_at_most_one_hour(spark):
    rows = [
        row
        for gap in (300, 301, 3600, 3601)
        for row in make_track(
            f"bus-{gap}", [MIDNIGHT_OFFSET_S - 1, MIDNIGHT_OFFSET_S - 1 + gap]
        )
    ]
    assert collect_sorted_values(
        steps.signal_gaps(make_silver_df(spark, rows)), "gap_s"
    ) == [301, 3600]


def test_plausible_distance_excludes_signal_gaps_gps_jumps_and_steps_across_midnight(
    spark,
):
    rows = make_track(
        "bus",
        [0, 300, 601, 637, 673, MIDNIGHT_OFFSET_S],
        [0, 1000, 3000, 3999, 5000, 6000],
    )
    daily_distances = collect_sorted_values(
        steps.daily_distance(make_silver_df(spark, rows)),
        "data_posicao",
        "positions",
        "distance_km",
        "plausible_km",
    )
    assert daily_distances == [
        ("2025-03-17", 5, approx(5, abs=1e-4), approx(1.999, abs=1e-4)),
        ("2025-03-18", 1, 0, 0),
    ]


def test_activity_is_grouped_by_clock_hour(spark):
    rows = make_track("bus", [0, 3599, 3600], velocidade=0.0) + make_track(
        "bus", [7200, 4 * 3600], velocidade=0.1
    )
    rows += make_track("bus", [5 * 3600], velocidade=-1.0)
    hours = collect_sorted_values(
        duty.activity_hours(make_silver_df(spark, rows)),
        "active_hours",
        "moving_hours",
        "longest_streak_hours",
    )
    assert hours == [(5, 2, 3)]


def test_lead_time_is_computed_per_day_from_latest_record_versions(spark):
    rows = [
        *make_track("bus", [0, 100, MIDNIGHT_OFFSET_S - 1, MIDNIGHT_OFFSET_S]),
        position("bus", at(0), at(1), id_linha="L2"),
    ]
    lead_times = collect_sorted_values(
        duty.compute_lead_times(make_silver_df(spark, rows)),
        "id_linha",
        "data_posicao",
        "lead_time_s",
        "positions",
    )
    assert lead_times == [
        ("L1", "2025-03-17", MIDNIGHT_OFFSET_S - 101, 2),
        ("L1", "2025-03-18", 0, 1),
        ("L2", "2025-03-17", 0, 1),
    ]


def test_vehicle_run_ends_on_gap_over_ten_minutes_or_line_change(spark):
    rows = make_track(
        "bus",
        [MIDNIGHT_OFFSET_S - 300, MIDNIGHT_OFFSET_S + 300, MIDNIGHT_OFFSET_S + 901],
        [0, 2000, 2500],
    )
    rows += make_track(
        "bus",
        [MIDNIGHT_OFFSET_S + 930, MIDNIGHT_OFFSET_S + 960],
        [2600, 2700],
        id_linha=None,
    )
    runs = collect_sorted_values(
        episodes.compute_vehicle_runs(make_silver_df(spark, rows)),
        "run_no",
        "id_linha",
        "positions",
        "distance_km",
    )
    assert runs == [
        (1, "L1", 2, approx(2, abs=1e-4)),
        (2, "L1", 1, 0),
        (3, None, 2, approx(0.1, abs=1e-4)),
    ]


def test_dwell_requires_two_minutes_at_or_below_three_kmh(spark):
    cases = {
        "120 s": (120, 3.0),
        "119 s": (119, 0.0),
        "300 s": (300, 0.0),
        "301 s": (301, 0.0),
    }
    cases |= {"creeping": (120, 3.01), "sensor code": (120, -1.0)}
    rows = [
        row
        for vehicle_id, (gap, speed) in cases.items()
        for row in make_track(vehicle_id, [0, gap], velocidade=speed)
    ]
    assert collect_sorted_values(
        episodes.dwell_episodes(make_silver_df(spark, rows)), "id_veiculo", "duration_s"
    ) == [("120 s", 120), ("300 s", 300)]


def test_frozen_gps_requires_four_identical_positions_above_five_kmh(spark):
    rows = make_track("frozen", [0, 30, 60, 360], velocidade=5.01) + make_track(
        "slow", [0, 30, 60, 90], velocidade=5.0
    )
    rows += (
        make_track("thrice", [0, 30, 60])
        + make_track("silent", [0, 30, 60, 361])
        + make_track("moved", [0, 30, 60, 90], [0, 0, 0, 1])
    )
    assert collect_sorted_values(
        episodes.detect_frozen_gps(make_silver_df(spark, rows)),
        "id_veiculo",
        "positions",
    ) == [("frozen", 4)]


def test_off_grid_excursion_spans_bounding_box_exit_to_reentry(spark):
    coordinates = [
        (-20.05, -43.95),
        (-20.0501, -43.95),
        (0.0, 0.0),
        (-19.75, -43.85),
        (NAN, -43.95),
    ]
    rows = [
        position(time=at(days=day), latitude=lat, longitude=lon)
        for day, (lat, lon) in enumerate(coordinates)
    ]
    excursions = collect_sorted_values(
        episodes.detect_off_grid_excursions(make_bronze_df(spark, rows)),
        "started_at",
        "positions",
        "zero_positions",
        "returned_at",
    )
    assert excursions == [(at(days=1), 2, 1, at(days=3)), (at(days=4), 1, 0, None)]
