from datetime import date
from itertools import pairwise

import pytest

from fleetlake.config import GRID_SIZE
from fleetlake.plans.medallion import gold_stage
from fleetlake.plans.packing import compact_silver_files
from fleetlake.plans.silver import RouteCounts, merge_into_silver, update_silver
from tests.compare import assert_same_rows
from tests.kills import killed_at_rename
from tests.samples import (
    at,
    make_bronze_df,
    position,
    make_silver_df,
    collect_sorted_values,
)

DAY = "2025-03-17"


def write_silver_file(lake, vehicle, timestamps):
    merge_into_silver(
        lake.silver,
        make_silver_df(
            lake.spark, [position(vehicle, timestamp) for timestamp in timestamps]
        ),
    )


def test_compaction_preserves_rows_and_does_not_trigger_reprocessing(spark, lake):
    def make_batch(vehicle):
        rejected_rows = [
            position(vehicle, latitude=0.0, ingested=None),
            position(vehicle, velocidade=150.0),
        ] * 2
        return make_bronze_df(
            spark, [position(vehicle), position(vehicle, at(days=1)), *rejected_rows]
        )

    for vehicle in "ab":
        update_silver(lake, make_batch(vehicle), load_id=vehicle)
    gold_stage(lake, GRID_SIZE)
    tables = [lake.silver, lake.quarantine, lake.speed_outliers, lake.load_counts]
    snapshots = [table.read().toArrow() for table in tables]

    assert {
        name: [result[:3] for result in results]
        for name, results in compact_silver_files(lake).items()
    } == {
        "silver": [(DAY, 2, 1), ("2025-03-18", 2, 1)],
        "quarantine": [(None, 2, 1)],
        "speed_outliers": [(DAY, 2, 1)],
        "load_counts": [(DAY, 2, 1), (None, 2, 1)],
    }
    for table, snapshot in zip(tables, snapshots):
        assert_same_rows(table.read(), snapshot)
    assert not any(compact_silver_files(lake).values())
    assert gold_stage(lake, GRID_SIZE) == []
    assert update_silver(lake, make_batch("a"), load_id="a") == ([], RouteCounts())


def test_compaction_skips_large_files_and_writes_disjoint_time_ranges(lake):
    write_silver_file(lake, "large", map(at, range(20_000)))
    large_files = lake.silver.file_sizes(DAY)
    for index in range(6):
        write_silver_file(lake, f"bus-{index}", map(at, range(index, 600, 6)))
    max_small_file_bytes = max(
        size
        for name, size in lake.silver.file_sizes(DAY).items()
        if name not in large_files
    )

    assert [
        result[:3]
        for result in compact_silver_files(
            lake, file_bytes=4 * max_small_file_bytes + 1
        )["silver"]
    ] == [(DAY, 7, 3)]
    files = lake.silver.file_sizes(DAY)
    assert large_files.items() < files.items()
    timestamps_per_file = (
        lake.silver.read_files([name]).select("timestamp_posicao").collect()
        for name in files.keys() - large_files
    )
    first, second = sorted(timestamps_per_file)
    assert len(first + second) == 600 and all(
        earlier < later for earlier, later in pairwise(first + second)
    )


def test_compaction_skips_empty_lake_and_partitions_before_since_date(lake):
    assert not any(compact_silver_files(lake).values())
    for vehicle in "ab":
        write_silver_file(lake, vehicle, [at(), at(days=1)])
    assert [
        result.partition
        for result in compact_silver_files(lake, since=date(2025, 3, 18))["silver"]
    ] == ["2025-03-18"]
    assert len(lake.silver.file_sizes(DAY)) == 2


@pytest.mark.parametrize("rename", [0, 2, 3])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(lake, rename):
    for vehicle in "ab":
        write_silver_file(lake, vehicle, [at()])
    with killed_at_rename(rename):
        compact_silver_files(lake)
    compact_silver_files(lake)
    assert collect_sorted_values(lake.silver.read(), "id_veiculo") == ["a", "b"]
    assert len(lake.silver.file_sizes(DAY)) == 1
