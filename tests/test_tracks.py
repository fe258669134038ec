"""Tests for simplifying tracks and splitting shared vehicle IDs into separate tracks."""

import math
import random
from collections import Counter
from itertools import permutations
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.dedup import keep_latest, get_latest_positions
from fleetlake.schemas import POSITION_KEY
from fleetlake.sources.inputs import read_silver
from fleetlake.tracks import linking
from fleetlake.tracks.reshape import simplify
from fleetlake.tracks.shared_ids import (
    assign_track_ids,
    find_shared_ids,
    split_shared_ids,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.driving import simulate_bus_positions
from tests.samples import (
    NAN,
    at,
    grouped,
    distance_to_path_m,
    coordinates_to_offset,
    position,
    collect_rows,
    make_silver_df,
    offset_to_coordinates,
    collect_sorted_values,
)


def reference_douglas_peucker(points, first, last, tolerance):
    """Return the indexes of the points retained by the standard Douglas-Peucker algorithm."""
    chord = [points[first], points[last]]
    distances = {
        index: distance_to_path_m(points[index], chord)
        for index in range(first + 1, last)
    }
    if max(distances.values(), default=0) <= tolerance:
        return {first, last}
    split = max(distances, key=distances.get)
    return reference_douglas_peucker(
        points, first, split, tolerance
    ) | reference_douglas_peucker(points, split, last, tolerance)


@pytest.mark.parametrize("rows_per_batch", [7, 10_000])
def test_simplify_preserves_shape_with_point_count_close_to_reference(
    spark, setting, rows_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    overnight_rows = simulate_bus_positions(
        "night bus", [0, 2000, 2000 + 900j, 500 + 1500j], at(13 * 3600), 400, every_s=20
    )
    parked_rows = [position("parked", at(second)) for second in range(30)]
    silver_df = make_silver_df(
        spark,
        [
            *generate_edge_case_tables()["silver_history"],
            *overnight_rows,
            *parked_rows,
            position("once"),
        ],
    )
    simplified_df = simplify(silver_df)
    assert_same_rows(
        simplified_df.drop("kept"),
        get_latest_positions(silver_df, "latitude", "longitude"),
    )

    rows = collect_rows(simplified_df, *POSITION_KEY)
    reference_count = 0
    for track in grouped(
        rows, lambda row: (row["id_veiculo"], row["timestamp_posicao"].date())
    ).values():
        points = [coordinates_to_offset(row) for row in track]
        retained_indexes = [index for index, row in enumerate(track) if row["kept"]]
        assert (retained_indexes[0], retained_indexes[-1]) == (0, len(track) - 1)
        for start, end in zip(retained_indexes, retained_indexes[1:]):
            assert all(
                distance_to_path_m(point, [points[start], points[end]]) <= 25
                for point in points[start:end]
            )
        reference_count += len(reference_douglas_peucker(points, 0, len(track) - 1, 25))
    assert sum(row["kept"] for row in rows) == pytest.approx(reference_count, rel=0.02)


def test_split_shared_ids_assigns_one_track_per_bus(spark):
    # Eight routes intersect at the centre. Each bus runs for three hours across midnight, and pairs of buses
    # report with identical timestamps.
    bus_tracks = []
    for bus_index in range(8):
        endpoint = (3000 + 400 * bus_index) * complex(
            math.cos(bus_index * 0.8), math.sin(bus_index * 0.8)
        )
        line_id = [f"L{bus_index}", "common", None][bus_index % 3]
        bus_tracks.append(
            simulate_bus_positions(
                "factory",
                [endpoint, -endpoint],
                at(45_000 + 7 * (bus_index // 2)),
                360,
                id_linha=line_id,
            )
        )
    bus_tracks[0][100] |= {"direcao": NAN}
    bus_tracks[1][200] |= {"id_linha": None}
    bus_by_coordinates = {
        (row["latitude"], row["longitude"]): bus_index
        for bus_index, rows in enumerate(bus_tracks)
        for row in rows
    }

    unshared_rows = simulate_bus_positions("own id", [0, 3000], at(), 100)
    unshared_rows[50] |= offset_to_coordinates(9000)
    duplicates = bus_tracks[2][:40] + unshared_rows[:5]
    result = collect_rows(
        split_shared_ids(
            make_silver_df(spark, [*sum(bus_tracks, []), *unshared_rows, *duplicates])
        )
    )

    rows_by_id = grouped(result, itemgetter("id_veiculo", "is_shared"))
    assert rows_by_id.keys() == {("factory", True), ("own id", False)}
    assert Counter(row["track_id"] for row in rows_by_id["own id", False]) == {
        "own id": 100
    }
    bus_track_counts = Counter(
        (bus_by_coordinates[row["latitude"], row["longitude"]], row["track_id"])
        for row in rows_by_id["factory", True]
    )
    assert list(bus_track_counts.values()) == [360] * 8
    assert len({track_id for _, track_id in bus_track_counts}) == 8


def test_track_ids_for_buses_on_same_line_are_independent_of_partitioning(
    spark, setting
):
    route = [0, 6000, 6000 + 3000j]
    rows = [
        row
        for bus_index in range(20)
        for row in simulate_bus_positions(
            "factory", route, at(211 * bus_index), 40, id_linha="trunk"
        )
    ]
    results = []
    for num_partitions in (1, 7):
        setting("spark.sql.shuffle.partitions", num_partitions)
        setting("spark.sql.adaptive.coalescePartitions.enabled", False)
        results.append(
            assign_track_ids(
                make_silver_df(spark, rows).repartition(num_partitions)
            ).toArrow()
        )
    assert_same_rows(*results)
    assert sorted(Counter(results[0]["track_id"].to_pylist()).values()) == [40] * 20


def make_reports_with_ids(spark, rows):
    return make_silver_df(spark, rows).withColumn(
        "report", F.xxhash64("timestamp_posicao", "latitude", "longitude")
    )


def test_link_reports_avoids_all_pairs_comparison_when_lines_share_a_road(
    spark, monkeypatch
):
    bus_tracks = [
        simulate_bus_positions(
            "factory", [0, 6000], at(bus_index), 10, id_linha=f"L{bus_index}"
        )
        for bus_index in range(30)
    ]
    candidate_counts = []
    original_cheapest_first = linking._cheapest_first

    def cheapest_first_spy(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_cheapest_first(candidates_df)

    monkeypatch.setattr(linking, "_cheapest_first", cheapest_first_spy)
    assert (
        linking.link_reports(make_reports_with_ids(spark, sum(bus_tracks, []))).count()
        == 30 * 9
    )
    assert sum(candidate_counts) < 2 * 30 * 10


@pytest.mark.parametrize("max_gap_s", [70, 300])
def test_candidate_links_match_brute_force_without_duplicates(spark, max_gap_s):
    rng = random.Random(3)
    rows = [
        position(
            time=at(rng.randrange(400)),
            **offset_to_coordinates(rng.uniform(0, 5000), rng.uniform(0, 5000)),
        )
        | {
            "velocidade": rng.choice([0.0, 30.0, 100.0, 400.0]),
            "direcao": rng.choice([None, 45.0, 180.0, 260.0]),
        }
        for _ in range(500)
    ]
    motion_df = linking._with_motion_state(make_reports_with_ids(spark, rows))
    cell_size_m = math.ceil(max_gap_s * 100 / 3.6)

    def is_feasible_link(a, b):
        gap = b["second"] - a["second"]
        heading_count = a["headed"] + b["headed"]
        residuals = (
            b[axis]
            - a[axis]
            - gap * (a[f"v{axis}"] + b[f"v{axis}"]) / max(heading_count, 1)
            for axis in "xy"
        )
        is_nearby = all(
            abs(a[axis] // cell_size_m - b[axis] // cell_size_m) <= 1 for axis in "xy"
        )
        return (
            is_nearby
            and 15 <= gap <= max_gap_s
            and math.hypot(*residuals)
            <= 60 + gap * (8 + a["speed"] * (heading_count == 0))
        )

    expected = [
        (a["report"], b["report"])
        for a, b in permutations(collect_rows(motion_df), 2)
        if is_feasible_link(a, b)
    ]
    assert collect_sorted_values(
        linking._find_candidate_links(motion_df, motion_df, max_gap_s),
        "earlier",
        "later",
    ) == sorted(expected)


def test_split_shared_ids_preserves_all_positions_of_stationary_and_sparse_tracks(
    spark,
):
    stationary_rows = [
        position(
            "halted",
            at(30 * step),
            at(30 * step + east),
            **offset_to_coordinates(east + 10, 500),
            velocidade=0.0,
        )
        for east in (0, 700)
        for step in range(10)
    ]
    sparse_rows = [
        *simulate_bus_positions("sparse", [0, 3000], at(), 3),
        *simulate_bus_positions("sparse", [5000j, 8000j], at(10), 3),
    ]
    tracks = grouped(
        collect_rows(
            split_shared_ids(make_silver_df(spark, stationary_rows + sparse_rows))
        ),
        itemgetter("id_veiculo", "track_id"),
    )
    summary = [
        (vehicle_id, len(rows), sum(row["maybe_corrected"] for row in rows))
        for (vehicle_id, _), rows in tracks.items()
    ]
    assert sorted(summary) == [
        ("halted", 10, 0),
        ("halted", 10, 10),
        ("sparse", 3, 0),
        ("sparse", 3, 0),
    ]


def test_assign_track_ids_separates_sample_vehicles_with_masked_ids(spark, sample_dir):
    join_keys = ["timestamp_posicao", "latitude", "longitude"]
    silver_df = read_silver(spark, sample_dir)
    assert [tuple(row) for row in find_shared_ids(silver_df).collect()] == [("V00000",)]
    ground_truth_df = keep_latest(
        silver_df.join(find_shared_ids(silver_df), "id_veiculo", "left_anti")
    )
    tracks_df = assign_track_ids(
        ground_truth_df.withColumn("id_veiculo", F.lit("erased"))
    ).select(*join_keys, "track_id")
    rows = collect_rows(tracks_df.join(ground_truth_df, join_keys), "timestamp_posicao")
    steps = [
        step
        for track in grouped(rows, itemgetter("track_id")).values()
        for step in zip(track, track[1:])
    ]
    assert len(steps) > 0.95 * len(rows)
    assert sum(
        first["id_veiculo"] == second["id_veiculo"] for first, second in steps
    ) > 0.98 * len(steps)
