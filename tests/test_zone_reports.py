"""Test zone reports against hand-calculated values on both sides of each threshold."""

from fleetlake.zones import congestion, movement
from tests.samples import at, position, make_silver_df, collect_sorted_values

SOUTH, WEST = -1990, -4395


def zone_centre(north, east=0, size=0.01):
    """Return the centre of the zone offset by `north` and `east` cells from the corner at (-19.9, -43.95)."""
    return {
        "latitude": -19.9 + (north + 0.5) * size,
        "longitude": -43.95 + (east + 0.5) * size,
    }


def reports(speeds, time=at(), **coordinates):
    return [
        position(time=time, velocidade=float(speed), **(coordinates or zone_centre(0)))
        for speed in speeds
    ]


def test_free_flow_speed_is_85th_percentile_across_all_hours(spark):
    # The 85th percentile is the 17th of 20 speeds. The sample data starts on a Monday.
    rows = reports(range(1, 11), at(14 * 3600 - 1, days=4)) + reports(
        range(11, 21), at(14 * 3600, days=4)
    )
    profile_df = congestion.compute_congestion_profile(
        make_silver_df(spark, rows + reports([0], **zone_centre(1)))
    )
    assert collect_sorted_values(
        profile_df, "day_type", "hour_of_day", "free_flow_speed", "speed_ratio"
    ) == [
        ("weekday", 10, 0, None),
        ("weekday", 23, 17, 5.5 / 17),
        ("weekend", 0, 17, 15.5 / 17),
    ]


def test_slowest_zones_returns_top_ten_with_at_least_ten_reports(spark):
    rows = [
        row
        for north in range(11)
        for row in reports([20 - north // 2] * 10, **zone_centre(north))
    ]
    slowest_df = congestion.find_slowest_zones(
        make_silver_df(spark, rows + reports([1] * 9, **zone_centre(11)))
    )
    assert [
        cell - SOUTH
        for _, cell in collect_sorted_values(slowest_df, "slow_rank", "cell_lat")
    ] == [10, 8, 9, 6, 7, 4, 5, 2, 3, 0]


def test_anomaly_requires_speed_below_half_of_baseline_and_five_qualifying_hours(spark):
    def make_hourly_reports(north, *speeds_by_hour):
        return [
            row
            for hour, speeds in enumerate(speeds_by_hour)
            for row in reports(speeds, at(3600 * hour), **zone_centre(north))
        ]

    rows = make_hourly_reports(
        0, *[[30] * 5] * 3, [15] * 5, [14.9] * 5, [1] * 4
    ) + make_hourly_reports(1, *[[30] * 5] * 3, [1] * 5)
    anomalies = collect_sorted_values(
        congestion.detect_speed_anomalies(make_silver_df(spark, rows)),
        "cell_lat",
        "hour_start",
        "median_speed",
        "usual_speed",
    )
    assert anomalies == [(SOUTH, at(4 * 3600), 14.9, 30)]


def test_region_merges_adjacent_cells_with_at_least_five_reports_mostly_below_15_kmh(
    spark,
):
    speeds_by_cell = {(0, 0): [14.9] * 3 + [50] * 2, (1, 1): [1] * 6, (3, 3): [1] * 5}
    speeds_by_cell |= {(2, 2): [1] * 3 + [15] * 3, (0, 1): [1] * 4}
    rows = [
        row
        for cell, speeds in speeds_by_cell.items()
        for row in reports(speeds, **zone_centre(*cell, size=0.0025))
    ]
    regions = collect_sorted_values(
        congestion.find_congestion_regions(make_silver_df(spark, rows)),
        "cell_lat",
        "region_lat",
        "region_cells",
        "region_reports",
    )
    assert [
        (cell_lat - 4 * SOUTH, region_lat - 4 * SOUTH, *counts)
        for cell_lat, region_lat, *counts in regions
    ] == [
        (0, 0, 2, 11),
        (1, 0, 2, 11),
        (3, 3, 1, 5),
    ]


def test_zone_flows_count_moves_to_adjacent_zones_within_five_minutes(spark):
    destinations = {
        "side": (300, 1, 0),
        "again": (30, 1, 0),
        "corner": (30, 1, 1),
        "slow": (301, 1, 0),
        "leap": (30, 2, 0),
    }
    rows = [position(vehicle_id, **zone_centre(0)) for vehicle_id in destinations] + [
        position(vehicle_id, at(offset_s), **zone_centre(*zone))
        for vehicle_id, (offset_s, *zone) in destinations.items()
    ]
    flows = collect_sorted_values(
        movement.compute_zone_flows(make_silver_df(spark, rows)),
        "to_lat",
        "to_lon",
        "moves",
        "outflow_share",
    )
    assert flows == [(SOUTH + 1, WEST, 2, 2 / 3), (SOUTH + 1, WEST + 1, 1, 1 / 3)]


def test_travel_times_use_shortest_path_over_median_move_durations(spark):
    routes = {
        "direct": [(0, 0, 0), (290, 1, 1)],
        "around": [(0, 0, 0), (40, 0, 0), (100, 1, 0), (150, 1, 1), (451, 2, 2)],
        "slower": [(0, 0, 0), (200, 1, 0)],
    }
    rows = [
        position(vehicle_id, at(offset_s), **zone_centre(*zone))
        for vehicle_id, route in routes.items()
        for offset_s, *zone in route
    ]
    travel_times = collect_sorted_values(
        movement.compute_zone_travel_times(make_silver_df(spark, rows)),
        "cell_lat",
        "cell_lon",
        "travel_s",
        "hops",
    )
    assert travel_times == [
        (SOUTH, WEST, 0, 0),
        (SOUTH + 1, WEST, 100, 1),
        (SOUTH + 1, WEST + 1, 150, 2),
    ]
