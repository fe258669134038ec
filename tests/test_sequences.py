"""Compare sequence operators with pure Python references on tracks that cross midnight and have multi-day gaps."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import sequences
from tests.samples import at, position, make_silver_df, collect_sorted_values

KEY_COLUMNS = ("id_veiculo", "timestamp_posicao")


@pytest.fixture(scope="module")
def tracks():
    rng = random.Random(1)
    gaps = [1, 299, 300, 301, 7200, 7200, 86400, 3 * 86400]
    by_vehicle = {
        "lone": [(at(), "a")],
        "tireless": [(at(300 * step), "a") for step in range(900)],
    }
    for vehicle in ("one", "two"):
        seconds = itertools.accumulate(
            rng.choices(gaps, k=200), initial=14 * 3600 - 300
        )
        by_vehicle[vehicle] = [
            (at(second), rng.choice(["a", "a", "a", None])) for second in seconds
        ]
    by_vehicle["at midnight"] = [
        (at(14 * 3600 + second), "a") for second in (-301, -1, 0, 300, 86399, 86699)
    ]
    return by_vehicle


@pytest.fixture(scope="module")
def positions(spark, tracks):
    rows = [
        position(vehicle, time, id_linha=line)
        for vehicle, track in tracks.items()
        for time, line in track
    ]
    return make_silver_df(spark, rows)


def expected_neighbours(tracks, max_gap_s):
    def keep_if_within_gap(time, neighbour_time):
        return (
            neighbour_time
            if neighbour_time
            and abs((time - neighbour_time).total_seconds()) <= max_gap_s
            else None
        )

    for vehicle, track in sorted(tracks.items()):
        times = [None, *(time for time, _ in track), None]
        for prev_time, time, next_time in zip(times, times[1:], times[2:]):
            yield vehicle, time, keep_if_within_gap(
                time, prev_time
            ), keep_if_within_gap(time, next_time)


def extract_neighbour_timestamps(df, side):
    return df.withColumn(side, F.col(side)["timestamp_posicao"])


@pytest.mark.parametrize("max_gap_s", [300, 2 * 86400])
def test_finds_neighbours_within_max_gap(positions, tracks, max_gap_s):
    expected = list(expected_neighbours(tracks, max_gap_s))
    neighbours_df = sequences.with_previous_and_next(positions, [], max_gap_s)
    assert (
        collect_sorted_values(
            extract_neighbour_timestamps(
                extract_neighbour_timestamps(neighbours_df, "previous"), "next"
            ),
            *KEY_COLUMNS,
            "previous",
            "next"
        )
        == expected
    )
    previous_df = sequences.with_previous(positions, [], max_gap_s)
    assert collect_sorted_values(
        extract_neighbour_timestamps(previous_df, "previous"), *KEY_COLUMNS, "previous"
    ) == [row[:3] for row in expected]


@pytest.mark.parametrize("side, place", [("previous", 2), ("next", 3)])
def test_unbounded_neighbour_considers_filtered_out_rows(
    positions, tracks, side, place
):
    keys_with_line = {
        (vehicle, time)
        for vehicle, track in tracks.items()
        for time, line in track
        if line
    }
    actual_df = sequences.with_unbounded_neighbour(
        positions, side, [], F.col("id_linha") == "a"
    )
    expected = [
        (*row[:2], row[place])
        for row in expected_neighbours(tracks, float("inf"))
        if row[:2] in keys_with_line
    ]
    assert (
        collect_sorted_values(
            extract_neighbour_timestamps(actual_df, side), *KEY_COLUMNS, side
        )
        == expected
    )


@pytest.mark.parametrize("max_gap_s", [300, None])
def test_sessionize_splits_on_value_change_or_gap(positions, tracks, max_gap_s):
    expected = []
    for vehicle, track in sorted(tracks.items()):
        sessions = [[track[0]]]
        for (prev_time, prev_line), (time, line) in itertools.pairwise(track):
            if line != prev_line or (
                max_gap_s and (time - prev_time).total_seconds() > max_gap_s
            ):
                sessions.append([])
            sessions[-1].append((time, line))
        expected += [
            (vehicle, rows[0][0], rows[-1][0], len(rows))
            for rows in sessions
            if len(rows) > 1
        ]

    measures = {"size": sequences.total(F.lit(1))}
    sessions_df = sequences.sessionize(
        positions, measures, ["id_linha"], max_gap_s, keep=F.col("size") > 1
    )
    assert (
        collect_sorted_values(
            sessions_df, "id_veiculo", "started_at", "ended_at", "size"
        )
        == expected
    )


def test_sessionize_drops_filtered_single_row_sessions_before_aggregation(spark):
    lines = ["first", "alone", "a", "a", "alone", "a", "a", "a", "alone", "last"]
    silver_df = make_silver_df(
        spark,
        [position(time=at(second), id_linha=line) for second, line in enumerate(lines)],
    )
    raising_measure = sequences.Measure(
        F.col("id_linha"),
        lambda column: F.max(
            F.when(column == "alone", F.raise_error("grouped")).otherwise(column)
        ),
    )
    measures = {"size": sequences.total(F.lit(1)), "line": raising_measure}
    sessions_df = sequences.sessionize(
        silver_df, measures, ["id_linha"], keep=F.col("size") > 1
    )
    assert collect_sorted_values(sessions_df, "started_at", "size", "line") == [
        (at(2), 2, "a"),
        (at(5), 3, "a"),
    ]


def test_nearest_in_time_breaks_ties_by_earlier_timestamp(spark):
    rng = random.Random(2)
    query_times, observed_times = (
        [at(14 * 3600 + 50 * rng.randrange(-60, 60)) for _ in range(size)]
        for size in (80, 20)
    )
    input_dfs = [
        spark.createDataFrame(pa.table({"key": [1] * len(times), "at": times}))
        for times in (query_times, observed_times)
    ]
    nearest = {
        time: min(
            observed_times, key=lambda candidate: (abs(candidate - time), candidate)
        )
        for time in query_times
    }
    expected = sorted(
        pair
        for pair in nearest.items()
        if abs((pair[0] - pair[1]).total_seconds()) <= 200
    )
    assert (
        collect_sorted_values(
            sequences.nearest_in_time(*input_dfs, ["key"], 200), "at", "nearest_at"
        )
        == expected
    )
