"""Test stop discovery against brute-force clustering, and inferred route shapes against the simulated routes."""

import cmath
import math
import random
from itertools import pairwise
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geo import METRES_PER_DEGREE
from fleetlake.operators.density import cluster_core_points
from fleetlake.service.discovery import discover_stops, infer_route_shapes
from tests.driving import simulate_bus_positions
from tests.samples import (
    at,
    grouped,
    haversine_distance_m,
    distance_to_path_m,
    coordinates_to_offset,
    position,
    collect_rows,
    make_silver_df,
    offset_to_coordinates,
)


def reference_clusters(points, radius_m, min_positions):
    adjacency = [
        {
            index
            for index, other in enumerate(points)
            if haversine_distance_m(point, other) <= radius_m
        }
        for point in points
    ]
    unvisited = {
        index
        for index, neighbours in enumerate(adjacency)
        if len(neighbours) >= min_positions
    }
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            members += adjacency[member] & unvisited
            unvisited -= adjacency[member]
        rows = [points[member] for member in members]
        anchor = min((row["latitude"], row["longitude"]) for row in rows)
        centroid = [
            pytest.approx(fmean(row[axis] for row in rows), abs=1e-9)
            for axis in ("latitude", "longitude")
        ]
        yield [*anchor, len(rows), len({row["id_veiculo"] for row in rows}), *centroid]


def test_discovered_stops_match_brute_force_clustering(spark):
    rng = random.Random(0)
    # Uniform points near the clustering density threshold, a terminal, and a queue longer than a tile.
    offsets = [(rng.uniform(0, 330), rng.uniform(0, 330)) for _ in range(550)]
    offsets += [(rng.gauss(-500, 8), rng.gauss(0, 8)) for _ in range(150)]
    offsets += [(4.9 * step, -1000) for step in range(800)]
    # Groups of coincident points: at and just below the minimum count, then just inside and outside the radius.
    offsets += [(1000, 1000)] * 8 + [(2000, 1000)] * 7
    offsets += [(3000, 0), (3000, 19.99), (3000, 40.0)] * 8
    stationary_rows = [
        position(
            f"bus-{index % 9}",
            at(index),
            velocidade=rng.choice([0.0, 3.0]),
            **offset_to_coordinates(*offset),
        )
        for index, offset in enumerate(offsets)
    ]
    non_stationary_rows = [
        position(
            f"other-{speed}", velocidade=speed, **offset_to_coordinates(2000, 1000)
        )
        for speed in (-1.0, 3.01)
    ]
    superseded_row = (
        stationary_rows[0] | offset_to_coordinates(2000, 1000) | {"data_ingestao": None}
    )

    stops_df = discover_stops(
        make_silver_df(
            spark,
            [
                *stationary_rows,
                *stationary_rows[:300],
                *non_stationary_rows,
                superseded_row,
            ],
        )
    )
    expected = sorted(reference_clusters(stationary_rows, 20, 8))
    assert len(expected) > 10
    assert [
        list(row.values()) for row in collect_rows(stops_df, "anchor_lat", "anchor_lon")
    ] == expected


@pytest.mark.parametrize("bulge_m, clusters", [(0.049, 2), (0.051, 1)])
def test_dense_clusters_merge_only_if_a_point_is_within_radius(
    spark, bulge_m, clusters
):
    # Two parallel diagonal kerbs, 20.05 m apart, give 25 million point pairs. One point is shifted towards the other kerb.
    points_per_kerb = 5_000
    along_m = F.col("id") % points_per_kerb * 30 / points_per_kerb
    across_m = (
        F.when(F.col("id") >= points_per_kerb, 20.05)
        .when(F.col("id") == 2_160, bulge_m)
        .otherwise(0.0)
    )
    north_m = 0.6 * along_m + 0.8 * across_m
    east_m = 0.8 * along_m - 0.6 * across_m
    points_df = spark.range(2 * points_per_kerb).select(
        (-19.9 + north_m / METRES_PER_DEGREE).alias("latitude"),
        (-43.95 + east_m / METRES_PER_DEGREE / math.cos(math.radians(19.9))).alias(
            "longitude"
        ),
        F.lit(1).alias("points"),
    )
    cluster_sizes = (
        cluster_core_points(points_df, 20.0, 8).groupBy("cluster").count().collect()
    )
    assert [size for _, size in cluster_sizes] == [
        2 * points_per_kerb // clusters
    ] * clusters


def test_route_shapes_follow_road_and_ignore_detours_and_gps_outliers(spark):
    routes = {
        "bend": [0, 2500, 2500 + 2000j],
        "hairpin": [-4000, -1500, -1500 + 800j, -3500 + 800j],
    }
    rows = [
        row
        for line, waypoints in routes.items()
        for index in range(8)
        for row in simulate_bus_positions(
            f"{line}-{index}",
            waypoints,
            at(),
            240,
            20.0 + index,
            noise_m=8.0,
            id_linha=line,
        )
    ]
    outlier_rows = [
        row | offset_to_coordinates(6000, 6000) | {"data_ingestao": at(days=1)}
        for row in rows[::97]
    ]
    detour_rows = simulate_bus_positions(
        "detour", [1000, 1000 - 1500j], at(), 8, id_linha="bend"
    )
    no_shape_rows = [
        *simulate_bus_positions("unnamed", [0, 5000j], at(), 50, id_linha=None),
        position(id_linha="one report"),
    ]
    points = collect_rows(
        infer_route_shapes(
            make_silver_df(spark, rows + outlier_rows + detour_rows + no_shape_rows)
        ),
        "point_no",
    )

    shapes = grouped(points, itemgetter("id_linha", "direction", "part_no"))
    assert shapes.keys() == {
        (line, direction, 1) for line in routes for direction in (0, 1)
    }
    for (line, direction, _), shape in shapes.items():
        path = routes[line][::-1] if direction else routes[line]
        offsets = [coordinates_to_offset(point) for point in shape]
        errors_m = [distance_to_path_m(offset, path) for offset in offsets]
        assert max(errors_m) < 50 and fmean(errors_m) < 10
        assert abs(offsets[0] - path[0]) < 150 and abs(offsets[-1] - path[-1]) < 150
        length_m = sum(abs(end - start) for start, end in zip(path, path[1:]))
        assert shape[-1]["distance_m"] == pytest.approx(length_m, rel=0.07)


def test_route_shapes_recover_loops_one_way_pairs_and_branches_per_direction(spark):
    ring = [cmath.rect(1500, cmath.tau * step / 36) for step in range(36)]
    one_way_pair = [0, 4000, 4000 + 400j, 400j]
    trunk = [0, 5000]
    branch = [0, 2000, 3500 + 2500j]
    routes = {
        "ring": [ring],
        "both ways": [ring, ring[::-1]],
        "pair": [one_way_pair],
        "fork": [trunk, branch],
    }
    rows = [
        row
        for line, paths in routes.items()
        for index, path in enumerate(paths * 8)
        for row in simulate_bus_positions(
            f"{line}-{index}",
            path,
            at(),
            240,
            20.0 + index / 2,
            one_way=line != "fork",
            id_linha=line,
        )
    ]
    points = collect_rows(infer_route_shapes(make_silver_df(spark, rows)), "point_no")
    shapes = grouped(points, itemgetter("id_linha", "direction"))

    ring_paths = [[*ring, ring[0]]]
    fork_paths = [trunk, branch[1:]]
    expected_paths = {
        ("ring", 0): ring_paths,
        ("both ways", 0): ring_paths,
        ("both ways", 1): [ring_paths[0][::-1]],
    }
    expected_paths |= {
        ("pair", 0): [one_way_pair[:2]],
        ("pair", 1): [one_way_pair[2:]],
        ("fork", 0): fork_paths,
        ("fork", 1): [path[::-1] for path in fork_paths],
    }
    assert shapes.keys() == expected_paths.keys()
    for key, paths in expected_paths.items():
        parts = [
            [coordinates_to_offset(point) for point in part]
            for part in grouped(shapes[key], itemgetter("part_no")).values()
        ]
        segments = [segment for part in parts for segment in pairwise(part)]
        recovered = [
            any(
                distance_to_path_m(offset, segment) < 30
                and ((segment[1] - segment[0]) / (end - start)).real > 0
                for segment in segments
            )
            for path in paths
            for start, end in pairwise(path)
            for offset in np.linspace(start, end, round(abs(end - start) / 50))
        ]
        assert fmean(recovered) >= 0.9, key
    points_by_part = grouped(points, itemgetter("id_linha", "direction", "part_no"))
    length_by_line = {
        line: sum(
            part[-1]["distance_m"]
            for key, part in points_by_part.items()
            if key[0] == line
        )
        for line in routes
    }
    assert length_by_line == pytest.approx(
        {"ring": 9413, "both ways": 18826, "pair": 8800, "fork": 15831}, rel=0.1
    )
