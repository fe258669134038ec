"""Test that the models beat their baselines on held-out rows without target leakage."""

import math
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.models import queries
from fleetlake.models.arrival_delay import predict_delays
from fleetlake.models.line_inference import infer_lines
from fleetlake.models.speed_imputation import impute_speeds
from fleetlake.models.tracker_faults import (
    SYMPTOMS,
    score_trackers,
    count_daily_symptoms,
)
from fleetlake.models.zone_clusters import PERIODS, cluster_zones, build_zone_profiles
from fleetlake.models.zone_forecast import forecast_zone_speeds
from fleetlake.service.queries import call_delays
from fleetlake.session import run_concurrently
from fleetlake.sources.inputs import read_bronze, read_silver
from tests.driving import simulate_bus_positions
from tests.samples import (
    NAN,
    at,
    make_bronze_df,
    get_grid_cell,
    make_df,
    grouped,
    position,
    collect_rows,
    make_silver_df,
    offset_to_coordinates,
    collect_sorted_values,
)

TRAIN_CUTOFF = at(days=2)
SECONDS_PER_HOUR = 3600

# Lines A and B share their first kilometre. Each has its own cruising speed.
ROUTE_WAYPOINTS = {
    "A": [0, 1000, 1000 + 3000j],
    "B": [0, 1000, 1000 - 3000j],
    "C": [-4000, -1000],
}
CRUISE_KMH = {"A": 20.0, "B": 30.0, "C": 45.0}


@pytest.fixture(scope="module")
def city():
    """Simulate three days of positions with two shifts per day. The evening shift runs at half speed."""
    rows = [
        row
        for line, waypoints in ROUTE_WAYPOINTS.items()
        for day in range(3)
        for start, speed_factor in ((0, 1.0), (7 * SECONDS_PER_HOUR, 0.5))
        for row in simulate_bus_positions(
            f"bus-{line}",
            waypoints,
            at(start, day),
            120,
            speed_factor * CRUISE_KMH[line],
            id_linha=line,
        )
    ]
    edge_case_rows = [
        position("", at(days=-9000), None, velocidade=-1.0, id_linha=None, direcao=NAN),
        *[rows[0]] * 5,
    ]
    return rows + edge_case_rows


def update_rows_where(rows, predicate, **overrides):
    return [
        row | overrides if predicate(row["timestamp_posicao"]) else row for row in rows
    ]


def test_zone_forecast(spark, city):
    rows = [*city, position(time=at(days=3), **offset_to_coordinates(9000, 9000))]
    forecast = forecast_zone_speeds(make_silver_df(spark, rows), TRAIN_CUTOFF)
    assert forecast.scores["error"] < 0.4 * forecast.scores["error_of_mean"]

    key_columns = ("cell_lat", "cell_lon", "hour_start")
    held_out_rows = [row for row in rows if row["timestamp_posicao"] >= TRAIN_CUTOFF]
    rows_by_zone_hour = grouped(
        held_out_rows,
        lambda row: (
            *get_grid_cell(row),
            row["timestamp_posicao"].replace(minute=0, second=0),
        ),
    )
    assert collect_sorted_values(
        forecast.predictions, *key_columns, "reports", "actual_speed"
    ) == [
        (
            *key,
            len(rows_by_zone_hour[key]),
            pytest.approx(fmean(row["velocidade"] for row in rows_by_zone_hour[key])),
        )
        for key in sorted(rows_by_zone_hour)
    ]

    altered_labels_df = make_silver_df(
        spark,
        update_rows_where(rows, lambda time: time >= TRAIN_CUTOFF, velocidade=99.0),
    )
    original_speeds, rerun_speeds = (
        [
            row["predicted_speed"]
            for row in collect_rows(result.predictions, *key_columns)
        ]
        for result in (forecast, forecast_zone_speeds(altered_labels_df, TRAIN_CUTOFF))
    )
    assert all(
        map(math.isfinite, original_speeds)
    ) and original_speeds == pytest.approx(rerun_speeds)


def test_speed_imputation(spark, city):
    isolated_row = position("alone", at(1), velocidade=None)
    ineligible_rows = [
        position("fast", velocidade=NAN),
        position("lost", latitude=0.0, velocidade=None),
    ]
    rows = [
        *update_rows_where(city, lambda time: time.minute == 7, velocidade=None),
        isolated_row,
    ]
    held_out = F.unix_seconds("timestamp_posicao") % 7 == 0
    imputed = impute_speeds(make_bronze_df(spark, rows + ineligible_rows), held_out)
    assert imputed.scores["error"] < 0.2 * imputed.scores["error_of_mean"]

    def is_held_out(time):
        return time.timestamp() % 7 == 0

    columns = ("id_veiculo", "timestamp_posicao", "predicted_speed")
    predictions = collect_sorted_values(imputed.predictions, *columns)
    rows_to_impute = [
        row
        for row in rows
        if row["velocidade"] is None or is_held_out(row["timestamp_posicao"])
    ]
    assert [row[:2] for row in predictions] == sorted(
        {(row["id_veiculo"], row["timestamp_posicao"]) for row in rows_to_impute}
    )
    assert all(0 <= speed <= 100 for *_, speed in predictions)

    altered_labels_df = make_bronze_df(
        spark, update_rows_where(rows, is_held_out, velocidade=99.0)
    )
    rerun_predictions = collect_sorted_values(
        impute_speeds(altered_labels_df, held_out).predictions, *columns
    )
    assert [speed for *_, speed in rerun_predictions] == pytest.approx(
        [speed for *_, speed in predictions]
    )


def test_line_inference(spark, city):
    unlabelled_rows = simulate_bus_positions(
        "unnamed", ROUTE_WAYPOINTS["B"], at(), 100, id_linha=None
    )
    short_trip_rows = simulate_bus_positions(
        "brief", ROUTE_WAYPOINTS["B"], at(days=2), 19, id_linha=None
    )
    off_route_rows = simulate_bus_positions(
        "elsewhere", [9000j, 9000j + 500], at(days=2), 20, id_linha=None
    )
    mislabelled_rows = update_rows_where(
        city, lambda time: time >= TRAIN_CUTOFF, id_linha="C"
    )
    inferred = infer_lines(
        make_silver_df(
            spark, mislabelled_rows + unlabelled_rows + short_trip_rows + off_route_rows
        ),
        TRAIN_CUTOFF,
    )
    assert collect_sorted_values(
        inferred.predictions, "id_veiculo", "reports", "reported_line", "predicted_line"
    ) == [
        *((f"bus-{line}", 120, "C", line) for line in "AABBCC"),
        ("elsewhere", 20, None, "A"),
        ("unnamed", 100, None, "B"),
    ]
    assert inferred.scores == {"accuracy": pytest.approx(1 / 3)}


def test_no_line_is_predicted_without_training_rows(spark):
    inferred = infer_lines(
        make_silver_df(
            spark, simulate_bus_positions("bus", ROUTE_WAYPOINTS["A"], TRAIN_CUTOFF, 30)
        ),
        TRAIN_CUTOFF,
    )
    assert collect_sorted_values(
        inferred.predictions, "reported_line", "predicted_line"
    ) == [("L1", None)]


def test_arrival_delay_model_learns_that_spikes_are_transient(spark):
    rng = random.Random(0)
    calls = []
    for trip_id in range(300):
        delay = rng.randrange(200, 400)
        for call_seq in range(8):
            delay += rng.randrange(30)
            observed_delay = rng.choice([delay] * 8 + [delay + 1200, None])
            planned_at = at(call_seq * 300, days=trip_id // 100)
            calls.append(
                dict(
                    call_id=len(calls),
                    trip_id=trip_id,
                    call_seq=call_seq,
                    planned_at=planned_at,
                )
            )
            calls[-1]["delay_s"] = observed_delay
    schema = StructType.fromDDL(
        "call_id long, trip_id long, call_seq long, planned_at timestamp, delay_s long"
    )
    result = predict_delays(make_df(spark, calls, schema), TRAIN_CUTOFF)
    scores = result.scores
    assert scores["error"] < 0.8 * min(
        scores["error_of_previous_delay"], scores["error_of_timetable"]
    )

    held_out_calls = [
        call
        for call in calls
        if call["delay_s"] is not None and call["planned_at"] >= TRAIN_CUTOFF
    ]
    assert collect_sorted_values(
        result.predictions, "call_id", "previous_delay_s", "actual_delay_s"
    ) == [
        (call["call_id"], previous_call["delay_s"], call["delay_s"])
        for previous_call, call in zip(held_out_calls, held_out_calls[1:])
        if previous_call["trip_id"] == call["trip_id"]
    ]

    for trip_calls in grouped(held_out_calls, lambda call: call["trip_id"]).values():
        trip_calls[-1]["delay_s"] = -999
    rerun_result = predict_delays(make_df(spark, calls, schema), TRAIN_CUTOFF)
    columns = ("call_id", "predicted_delay_s")
    assert collect_sorted_values(
        rerun_result.predictions, *columns
    ) == collect_sorted_values(result.predictions, *columns)


def test_models_beat_baselines_on_sample_tables(spark, sample_dir):
    held_out = F.unix_seconds("timestamp_posicao") % 19 == 0
    forecast_scores, imputation_scores, line_scores, delay_scores = run_concurrently(
        spark,
        lambda: forecast_zone_speeds(
            read_silver(spark, sample_dir), queries.CUT_OFF
        ).scores,
        lambda: impute_speeds(read_bronze(spark, sample_dir), held_out).scores,
        lambda: infer_lines(read_silver(spark, sample_dir), queries.CUT_OFF).scores,
        lambda: predict_delays(call_delays(spark, sample_dir), queries.CUT_OFF).scores,
    )
    assert forecast_scores["error"] <= 0.9 * forecast_scores["error_of_mean"]
    assert imputation_scores["error"] <= 0.75 * imputation_scores["error_of_mean"]
    assert line_scores["accuracy"] >= 0.8
    assert delay_scores["error"] < min(
        delay_scores["error_of_timetable"],
        1.05 * delay_scores["error_of_previous_delay"],
    )


def test_zone_clusters_are_recovered_and_numbered_by_ascending_speed(spark):
    rng = random.Random(0)
    speed_profiles = [
        (5, 5, 5, 5),
        (10, 30, 10, 30),
        (30, 10, 30, 30),
        (40, 40, 40, 40),
        (70, 70, 70, 70),
    ]
    rows = [
        position(
            time=at(hour * SECONDS_PER_HOUR),
            velocidade=speed + rng.uniform(-3, 3),
            **offset_to_coordinates(1100 * cluster_id, 1200 * index),
        )
        for cluster_id, speeds in enumerate(speed_profiles)
        for index in range(8)
        for hour, speed in [*zip((-3, 2, 7, 12), speeds)] * 5
    ]
    expected_clusters = {
        get_grid_cell(
            offset_to_coordinates(1100 * cluster_id, 1200 * index)
        ): cluster_id
        for cluster_id in range(5)
        for index in range(8)
    }
    sparse_zone_rows = [position(**offset_to_coordinates(-5000))] * 19
    clusters_df = cluster_zones(
        build_zone_profiles(make_silver_df(spark, rows + sparse_zone_rows))
    )
    assert {
        (row["cell_lat"], row["cell_lon"]): row["cluster_id"]
        for row in collect_rows(clusters_df)
    } == expected_clusters


def test_single_zone_fills_empty_periods_with_zone_mean(spark):
    rows = [position(velocidade=10.0)] * 15 + [
        position(time=at(7 * SECONDS_PER_HOUR), velocidade=-2.0)
    ] * 5
    clusters_df = cluster_zones(build_zone_profiles(make_silver_df(spark, rows)))
    assert collect_sorted_values(clusters_df, *PERIODS, "cluster_id") == [
        (7.0, 10.0, -2.0, 7.0, 0)
    ]


def test_faulty_trackers_rank_first_with_correct_main_symptom(spark):
    def simulate_shifts(vehicle, **options):
        return [
            row
            for day in range(2)
            for row in simulate_bus_positions(
                vehicle, ROUTE_WAYPOINTS["A"], at(days=day), 90, **options
            )
        ]

    def simulate_faulty_shifts(vehicle, **overrides):
        return [
            row | overrides if index % 9 < 3 else row
            for index, row in enumerate(simulate_shifts(vehicle))
        ]

    # Each faulty tracker's vehicle ID is the name of its expected symptom.
    faulty_rows = [
        *simulate_faulty_shifts("off_grid", latitude=NAN),
        *simulate_faulty_shifts("null_speed", velocidade=None),
        *simulate_faulty_shifts("incomplete", timestamp_posicao="soon"),
        *simulate_faulty_shifts("late", data_ingestao=at(days=5)),
        *simulate_shifts("leaps", noise_m=900.0),
        *simulate_shifts("gaps", every_s=400),
        *simulate_shifts("frozen", **offset_to_coordinates()),
    ]
    healthy_rows = [
        row for index in range(25) for row in simulate_shifts(f"bus-{index}")
    ]
    edge_case_rows = [
        position(None),
        position("", None, None),
        position("one bad report", velocidade=400.0),
    ]
    trackers = collect_rows(
        score_trackers(
            count_daily_symptoms(
                make_bronze_df(spark, faulty_rows + healthy_rows + edge_case_rows)
            )
        ),
        "fault_rank",
    )

    assert len(trackers) == 7 + 25 + 2
    assert all(
        row["main_symptom"] == row["id_veiculo"] and row["abnormal_days"] == 2
        for row in trackers[:7]
    )
    assert not any(row["abnormal_days"] for row in trackers[7:])


def test_persistent_fault_outranks_single_day_spike(spark):
    def make_daily_counts(vehicle, day, **symptoms):
        return {
            "id_veiculo": vehicle,
            "day": day,
            "reports": 100,
            **dict.fromkeys(SYMPTOMS, 1),
            **symptoms,
        }

    daily_counts = [
        make_daily_counts(f"bus-{index}", day)
        for index in range(20)
        for day in range(10)
    ]
    daily_counts += [
        make_daily_counts("lasting", day, null_speed=10) for day in range(10)
    ]
    daily_counts += [
        make_daily_counts("once", day, late=100 if day == 3 else 1) for day in range(10)
    ]
    ranked = collect_sorted_values(
        score_trackers(spark.createDataFrame(daily_counts)),
        "fault_rank",
        "id_veiculo",
        "worst_day",
    )
    assert ranked[:2] == [(1, "lasting", 9), (2, "once", 3)]
