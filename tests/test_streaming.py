"""Tests for streaming jobs: crash recovery, out-of-order data and runs against lake tables."""

import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake import sql
from fleetlake.catalog import all_queries
from fleetlake.config import Settings
from fleetlake.functions.clock import ingestion_date
from fleetlake.plans.audit import audit_loads
from fleetlake.plans.gold import rebuild_gold
from fleetlake.plans.medallion import GOLD_TABLES, run_medallion
from fleetlake.schemas import TIMETABLE
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.streaming import alerts, live, runner
from fleetlake.streaming.deployment import start_stream
from tests.awkward_tables import SCHEMAS, generate_edge_case_tables, write_tables
from tests.compare import assert_same_rows
from tests.samples import (
    make_arrow_table,
    at,
    make_bronze_df,
    list_data_files,
    make_df,
    position,
    collect_sorted_values,
)

STREAM_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


def run_all_with_crashes(spark, data_dir):
    """Return each streaming query's result, simulating crashes between the batch write and checkpoint commit."""
    original_start = runner.start
    crashed_checkpoints = set()

    def start_without_last_commit(writer, checkpoint):
        commits_dir = Path(urlparse(checkpoint).path) / "commits"
        if commit_files := sorted(commits_dir.glob("[0-9]")):
            crashed_checkpoints.add(checkpoint)
            for file in commits_dir.glob(f"*{commit_files[-1].name}*"):
                file.unlink()
        return original_start(writer, checkpoint)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "start", start_without_last_commit)
        results = run_concurrently(
            spark,
            *(partial(query, spark, data_dir) for query in STREAM_QUERIES.values()),
        )
    assert len(crashed_checkpoints) == len(
        STREAM_QUERIES
    ), "every job should have been stopped and resumed"
    return dict(zip(STREAM_QUERIES, results))


@pytest.fixture(scope="module")
def from_one_file(spark, data_dir):
    return run_all_with_crashes(spark, data_dir)


@pytest.fixture(scope="module")
def in_random_order(spark, tmp_path_factory):
    """Return streaming results for input rows randomly distributed across several files."""
    input_dir = tmp_path_factory.mktemp("dealt")
    for name, rows in generate_edge_case_tables().items():
        random.Random(1).shuffle(rows)
        (input_dir / f"{name}.parquet").mkdir()
        for part in range(5):
            pq.write_table(
                make_arrow_table(rows[part::5], SCHEMAS[name]),
                input_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return run_all_with_crashes(spark, str(input_dir))


def ingest_and_run_jobs(lake, rows, *jobs, **options):
    """Append rows to Bronze, then run each streaming job to completion in order."""
    ingestion_metadata = {
        "page_id": F.lit(0),
        "record_index": F.lit(0),
        "data_particao": ingestion_date(),
    }
    lake.bronze.append(
        make_bronze_df(lake.spark, rows).coalesce(1).withColumns(ingestion_metadata)
    )
    for job in jobs:
        start_stream(job, lake, Settings(lake.roots), **options).awaitTermination()


def test_late_report_merges_two_sessions(lake):
    ingest_and_run_jobs(
        lake, [position(time=at(second)) for second in (0, 1200, 1801)], "sessions"
    )
    assert collect_sorted_values(live.read_sessions(lake), "reports") == [1, 1, 1]
    ingest_and_run_jobs(lake, [position(time=at(600))], "sessions")
    assert collect_sorted_values(
        live.read_sessions(lake), "started_at", "ended_at"
    ) == [(at(), at(1200)), (at(1801), at(1801))]


def test_late_report_merges_two_sessions_across_midnight(lake):
    midnight_s = 14 * 3600
    ingest_and_run_jobs(
        lake,
        [position(time=at(midnight_s + second)) for second in (-600, 600)],
        "sessions",
    )
    assert live.read_sessions(lake).count() == 2
    ingest_and_run_jobs(
        lake, [position(time=at(midnight_s), ingested=at(days=400))], "sessions"
    )
    assert collect_sorted_values(live.read_sessions(lake), "started_at", "reports") == [
        (at(midnight_s - 600), 3)
    ]


@pytest.mark.parametrize(
    "jobs, table",
    [
        (["sessions"], "daily_spells"),
        (["reject-alerts"], "reject_alerts"),
        (["distinct-reports", "zone-windows"], "zone_speed_windows"),
        (["distinct-reports", "silent-trips"], "silent_trips"),
    ],
)
def test_late_batch_rewrites_only_its_date_partition_and_stores_no_state(
    spark, lake, jobs, table
):
    stop_call = {"call_seq": 1, "id_linha": "L1", "stop_id": 1, "id_veiculo": "late"}
    trips = [
        stop_call | {"call_id": day, "trip_id": day, "planned_at": at(days=day)}
        for day in (0, 900)
    ]
    timetable_df = make_df(spark, trips, TIMETABLE)
    ingest_and_run_jobs(
        lake,
        [position(time=at(days=day), ingested=at(days=day)) for day in (0, 900)],
        *jobs,
        timetable=timetable_df,
    )
    files_before = list_data_files(getattr(lake, table))

    ingest_and_run_jobs(
        lake, [position(time=at(30)), position("late")], *jobs, timetable=timetable_df
    )
    assert (
        list_data_files(getattr(lake, table)) & files_before
        == {name for name in files_before if "2025-03-17" not in name}
        != set()
    )
    assert not list(Path(lake.roots.bronze).glob("checkpoints/*/state/*"))


def test_alternating_streaming_and_batch_runs_creates_no_duplicates(spark, lake):
    rows = [position(), position(latitude=0.0), position(velocidade=101.0)]
    ingest_and_run_jobs(lake, rows)
    run_medallion(spark, Settings(lake.roots))
    ingest_and_run_jobs(lake, rows, "silver")
    ingest_and_run_jobs(lake, rows)
    run_medallion(spark, Settings(lake.roots))
    metric_cols = (
        "bronze_rows",
        "off_grid_rows",
        "stored_quarantine",
        "stored_outliers",
        "stored_silver",
    )
    assert collect_sorted_values(audit_loads(lake), *metric_cols) == [(9, 3, 3, 3, 1)]


def test_incremental_gold_matches_full_rebuild_after_interleaved_batch_run(spark, lake):
    ingest_and_run_jobs(
        lake,
        [position(time=at(3600 * hour), velocidade=90.0 - hour) for hour in range(3)],
        "gold",
    )
    ingest_and_run_jobs(
        lake, [position(ingested=at(1), id_linha="L2", latitude=-19.8)], "gold"
    )
    metric_cols = ("total_registros", "total_linhas", "velocidade_max")
    assert collect_sorted_values(lake.vehicle_daily_stats.read(), *metric_cols) == [
        (3, 2, 89)
    ]
    ingest_and_run_jobs(lake, [position(time=at(3600), ingested=at(1))])
    run_medallion(spark, Settings(lake.roots))
    start_stream("gold", lake, Settings(lake.roots)).awaitTermination()
    ingest_and_run_jobs(lake, [position("bus-2", at(5 * 3600))], "gold")

    rebuilt_lake = Lake.scratch(spark)
    rebuild_gold(rebuilt_lake, lake.silver.read())
    for name in GOLD_TABLES:
        assert_same_rows(getattr(lake, name).read(), getattr(rebuilt_lake, name).read())


def test_later_valid_rows_clear_reject_alert(lake):
    ingest_and_run_jobs(
        lake, [position()] * 17 + [position(velocidade=None)] * 3, "reject-alerts"
    )
    assert collect_sorted_values(
        alerts.read_active_alerts(lake), "reports", "rejected"
    ) == [(20, 3)]
    ingest_and_run_jobs(lake, [position()] * 10, "reject-alerts")
    assert alerts.read_active_alerts(lake).isEmpty()


def test_late_report_clears_silent_trip_and_distinct_reports_are_append_only(
    spark, lake
):
    stop_call = {"call_seq": 1, "id_linha": "L1", "stop_id": 1, "planned_at": at()}
    trips = [
        stop_call | {"call_id": i, "trip_id": i, "id_veiculo": vehicle_id}
        for i, vehicle_id in enumerate(["bus-1", "bus-2", None])
    ]
    jobs = ("distinct-reports", "silent-trips")
    timetable_df = make_df(spark, trips, TIMETABLE)

    ingest_and_run_jobs(
        lake, [position(), position("bus-2", at(601))], *jobs, timetable=timetable_df
    )
    assert collect_sorted_values(lake.silent_trips.read(), "trip_id", "reason") == [
        (1, "silent"),
        (2, "unassigned"),
    ]
    files_before = list_data_files(lake.distinct_reports)

    ingest_and_run_jobs(
        lake,
        [position(ingested=at(days=30)), position("bus-2", at(600))],
        *jobs,
        timetable=timetable_df,
    )
    assert collect_sorted_values(lake.silent_trips.read(), "trip_id") == [2]
    assert (
        list_data_files(lake.distinct_reports) > files_before
        and lake.distinct_reports.read().count() == 3
    )
