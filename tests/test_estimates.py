"""Test sketches and samples against exact values computed in Python."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from fleetlake.quality.deliveries import find_heavy_reporters
from fleetlake.quality.sampling import draw_stratified_sample
from fleetlake.service.lines import compute_speed_quantiles
from fleetlake.sources.inputs import read_bronze
from fleetlake.zones.maps import build_daily_fleet_sketches, estimate_distinct_vehicles
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.samples import (
    at,
    make_bronze_df,
    get_grid_cell,
    grouped,
    position,
    collect_rows,
    make_silver_df,
    offset_to_coordinates,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def history():
    """Return the edge-case rows plus a busy zone with thousands of vehicles, partly overlapping across two days."""
    rng = random.Random(0)
    busy_zone_rows = [
        position(
            f"bus-{index}",
            at(days=day),
            velocidade=rng.uniform(-5, 100),
            **offset_to_coordinates(-3000),
        )
        for day in (0, 1)
        for index in range(4000 * day, 4000 * day + 8000)
    ]
    return [
        *generate_edge_case_tables()["silver_history"],
        *busy_zone_rows,
        position("", **offset_to_coordinates(-6000)),
    ]


def test_stored_sketches_estimate_daily_and_overall_distinct_vehicles(
    spark, lake, history
):
    sketches_df = lake.fleet_sketches.publish(
        build_daily_fleet_sketches(make_silver_df(spark, history))
    )
    expected_groups = grouped(
        history,
        lambda row: (*get_grid_cell(row), row["timestamp_posicao"].date().isoformat()),
    )
    expected_groups |= grouped(history, lambda row: (*get_grid_cell(row), None))
    estimates = collect_rows(estimate_distinct_vehicles(sketches_df))
    assert len(estimates) == len(expected_groups)
    for estimate in estimates:
        rows = expected_groups[
            estimate["cell_lat"], estimate["cell_lon"], estimate["data_posicao"]
        ]
        assert estimate["reports"] == len(rows)
        assert estimate["approx_vehicles"] == pytest.approx(
            len({row["id_veiculo"] for row in rows}), rel=0.03
        )
    assert (
        max(map(len, collect_sorted_values(sketches_df, "vehicles"))) < 2**14 + 100
    ), "one byte per register, and a header"


def test_speed_quantile_rank_error_is_within_one_percent(spark, history):
    expected_groups = grouped(
        history, lambda row: (row["id_linha"], row["timestamp_posicao"].hour)
    )
    estimates = collect_rows(
        compute_speed_quantiles(make_silver_df(spark, history).repartition(7))
    )
    assert len(estimates) == len(expected_groups)
    for estimate in estimates:
        speeds = sorted(
            row["velocidade"]
            for row in expected_groups[estimate["id_linha"], estimate["hour_of_day"]]
        )
        assert estimate["reports"] == len(speeds)
        for percentile in (15, 50, 85):
            min_rank = (percentile - 1) * len(speeds) // 100
            max_rank = math.ceil((percentile + 1) * len(speeds) / 100)
            assert (
                estimate[f"speed_p{percentile}"]
                in speeds[max(min_rank - 1, 0) : max_rank]
            )


def test_heavy_reporter_threshold_is_inclusive_and_ignores_null_vehicle_ids(spark):
    rows = [position("")] * 10 + [position("just short")] * 9 + [position(None)] * 50
    rows += [position(f"bus-{index}") for index in range(81)]
    heavy_reporters_df = find_heavy_reporters(make_bronze_df(spark, rows), one_in=10)
    assert collect_sorted_values(
        heavy_reporters_df, "id_veiculo", "approx_reports", "total_reports"
    ) == [("", 10, 100)]


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, tmp_path, setting):
    # The heading column (direcao) stores each row's index within its stratum.
    valid_rows = [
        position(ingested=at(days=day), direcao=float(index))
        for day in range(15)
        for index in range(200)
    ]
    duplicate_rows = [position(latitude=0.0)] * 25
    undated_rows = [position(time="soon", ingested=None), position(None, ingested=None)]
    bronze_df = read_bronze(
        spark,
        write_tables(
            tmp_path, {"bronze_positions": valid_rows + duplicate_rows + undated_rows}
        ),
    )

    sort_columns = ("route", "data_particao", "draw_no")
    sample = collect_rows(draw_stratified_sample(bronze_df), *sort_columns)
    strata = grouped(
        sample, lambda row: (row["route"], row["data_particao"], row["stratum_rows"])
    )
    sizes = Counter(
        (route, size, len(rows)) for (route, _, size), rows in strata.items()
    )
    assert sizes == {
        ("valid", 200, 20): 15,
        ("off_grid", 25, 20): 1,
        ("incomplete", 2, 2): 1,
    }
    assert all(
        [row["draw_no"] for row in rows] == list(range(1, len(rows) + 1))
        for rows in strata.values()
    )
    assert {row["timestamp_posicao"] for row in strata["incomplete", None, 2]} == {
        "soon",
        "2025-03-17 10:00:00",
    }

    sampled_keys = {
        (row["data_particao"], row["direcao"])
        for row in sample
        if row["route"] == "valid"
    }
    assert len(sampled_keys) == 15 * 20
    assert fmean(index for _, index in sampled_keys) == pytest.approx(100, abs=12)

    setting("spark.sql.files.maxPartitionBytes", "4096")
    assert collect_rows(draw_stratified_sample(bronze_df), *sort_columns) == sample
    assert (
        collect_rows(draw_stratified_sample(bronze_df, seed=1), *sort_columns) != sample
    )
