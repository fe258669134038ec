from dataclasses import replace

import pytest

from fleetlake.config import QualityRules, Settings
from fleetlake.functions.clock import utc_date
from fleetlake.plans import facts, gold, medallion, silver
from fleetlake.plans.medallion import (
    GOLD_TABLES,
    POSITION_TABLES,
    run_medallion,
    count_table_rows,
)
from fleetlake.schemas import BUS_STOP, TIMETABLE
from fleetlake.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.samples import (
    at,
    body,
    list_data_files,
    make_df,
    page,
    make_api_pages_df,
    position,
    record,
    make_silver_df,
    offset_to_coordinates,
    collect_sorted_values,
)

FACT_TABLES = ("lead_time", "daily_distance", "activity_hours", "punctuality")
ALL_TABLES = (*POSITION_TABLES, *GOLD_TABLES, *FACT_TABLES)


@pytest.fixture
def settings(lake):
    return Settings(lake.roots)


@pytest.fixture(scope="module")
def pages(spark):
    return make_api_pages_df(spark, generate_edge_case_tables()["api_pages"])


@pytest.fixture(scope="module")
def unbroken(spark, pages):
    return run_medallion(spark, Settings(Lake.scratch(spark).roots), pages)


def list_files_by_table(lake, tables=ALL_TABLES):
    return {name: list_data_files(getattr(lake, name)) for name in tables}


def assert_same_tables(lake, expected_lake, tables=ALL_TABLES):
    for name in tables:
        assert_same_rows(
            *(
                getattr(source, name).read().drop("load_id")
                for source in (lake, expected_lake)
            )
        )


def test_gold_counts_match_silver_and_rerun_writes_nothing(spark, pages, unbroken):
    position_counts = dict(
        collect_sorted_values(count_table_rows(unbroken), "table_name", "positions")
    )
    assert all(position_counts.values())
    assert {position_counts[name] for name in GOLD_TABLES} == {
        position_counts["silver"]
    }

    files_before = list_files_by_table(unbroken)
    run_medallion(spark, Settings(unbroken.roots), pages)
    assert list_files_by_table(unbroken) == files_before


def test_incremental_runs_match_single_run(spark, lake, settings, pages, unbroken):
    for predicate in ("page_id < 20", "page_id >= 20"):
        lake.pages.append(
            pages.filter(predicate).withColumn("fetch_date", utc_date("fetched_at"))
        )
        run_medallion(spark, settings)
    assert_same_tables(lake, unbroken)


@pytest.mark.parametrize(
    "step, never_written",
    [("rebuild_silver", "silver"), ("rebuild_gold", "speed_by_zone")],
)
def test_stage_failure_aborts_run_and_next_run_recovers(
    spark, lake, settings, pages, unbroken, monkeypatch, step, never_written
):
    def raise_storage_error(*_args):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(medallion, step, raise_storage_error)
        run_medallion(spark, settings, pages)
    assert not any(list_files_by_table(lake, [never_written, *GOLD_TABLES]).values())

    run_medallion(spark, settings, pages)
    assert_same_tables(lake, unbroken)


def test_silver_history_missing_from_bronze_is_preserved_until_explicit_rebuild(
    spark, lake, settings
):
    silver.overwrite_silver(
        lake.silver, make_silver_df(spark, [position("archived", at(days=-9))])
    )
    pages_df = make_api_pages_df(
        spark,
        [
            page(
                1,
                body(
                    [record(vehicle="slow"), record(vehicle="fast", velocidade=110.0)]
                ),
            )
        ],
    )
    run_medallion(spark, settings, pages_df)
    assert collect_sorted_values(lake.vehicle_daily_stats.read(), "id_veiculo") == [
        "archived",
        "slow",
    ]

    run_medallion(
        spark, replace(settings, rules=QualityRules(max_speed=120.0)), pages_df
    )
    assert collect_sorted_values(lake.vehicle_daily_stats.read(), "id_veiculo") == [
        "archived",
        "fast",
        "slow",
    ]
    assert lake.speed_outliers.read().isEmpty()

    run_medallion(spark, replace(settings, grid_size=1.0), pages_df, rebuild=True)
    assert collect_sorted_values(lake.vehicle_daily_stats.read(), "id_veiculo") == [
        "slow"
    ]
    assert collect_sorted_values(
        lake.speed_by_zone.read(), "zone_lat", "zone_lon", "total_registros"
    ) == [(-20.0, -44.0, 1)]


def test_gold_refresh_retracts_superseded_rows_and_rewrites_only_affected_partitions(
    spark, lake
):
    incorrect_row = position(
        time=at(days=1),
        **offset_to_coordinates(3000),
        velocidade=99.0,
        id_linha="wrong"
    )
    silver.overwrite_silver(
        lake.silver, make_silver_df(spark, [position(), incorrect_row])
    )
    assert gold.rebuild_gold(lake, lake.silver.read()) == gold.GoldReport(2, 2, 2, 2)
    daily_tables = ["speed_by_line_day", "vehicle_daily_stats", "zone_day_totals"]
    files_before = list_files_by_table(lake, daily_tables)

    corrected_df = make_silver_df(
        spark, [position(time=at(days=1), ingested=at(1), velocidade=10.0)]
    )
    for _ in range(2):
        gold.refresh_gold(lake, silver.merge_into_silver(lake.silver, corrected_df))
        zones = collect_sorted_values(
            lake.speed_by_zone.read(),
            "velocidade_media",
            "velocidade_max",
            "total_registros",
        )
        assert zones == [(15.0, 20.0, 2)]
        assert collect_sorted_values(lake.speed_by_line_day.read(), "id_linha") == [
            "L1",
            "L1",
        ]
    for name, files in list_files_by_table(lake, daily_tables).items():
        assert files & files_before[name] == {
            file for file in files_before[name] if "2025-03-17" in file
        }


def test_scheduled_run_refreshes_only_affected_fact_partitions(spark, lake, settings):
    midnight_offset_s = 14 * 3600
    call = {"call_seq": 1, "id_linha": "L1", "id_veiculo": "bus-1", "stop_id": 1}
    calls = [
        call
        | {
            "call_id": day,
            "trip_id": day,
            "planned_at": at(midnight_offset_s - 60, day),
        }
        for day in range(3)
    ]
    schedule = facts.Planning(
        make_df(spark, calls, TIMETABLE),
        make_df(spark, [{"stop_id": 1, **offset_to_coordinates()}], BUS_STOP),
    )
    run_medallion(
        spark,
        settings,
        make_api_pages_df(
            spark, [page(1, body([record(time=at(days=day)) for day in range(3)]))]
        ),
        planning=schedule,
    )
    files_before = list_files_by_table(lake, FACT_TABLES)

    # This report falls just after midnight on the 18th, but determines the delay of the call scheduled on the 17th.
    late_pages_df = make_api_pages_df(
        spark, [page(2, body([record(time=at(midnight_offset_s + 400))]))]
    )
    run_medallion(spark, settings, late_pages_df, planning=schedule)
    files_after = list_files_by_table(lake, FACT_TABLES)
    for name in FACT_TABLES:
        affected_date = "2025-03-17" if name == "punctuality" else "2025-03-18"
        assert files_after[name] & files_before[name] == {
            file for file in files_before[name] if affected_date not in file
        }
    assert collect_sorted_values(lake.punctuality.read(), "mean_delay_s") == [
        None,
        None,
        460.0,
    ]
    assert collect_sorted_values(lake.lead_time.read(), "lead_time_s") == [
        0,
        0,
        10 * 3600 - 400,
    ]
    assert collect_sorted_values(lake.activity_hours.read(), "active_hours") == [
        1,
        1,
        2,
    ]

    run_medallion(spark, settings, late_pages_df, planning=schedule)
    assert list_files_by_table(lake, FACT_TABLES) == files_after


def test_rebuild_removes_stale_rows_with_dynamic_partition_overwrite(
    spark, lake, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    gold.rebuild_gold(
        lake,
        make_silver_df(
            spark, [position(time=at(days=1), **offset_to_coordinates(3000))]
        ),
    )
    gold.rebuild_gold(lake, make_silver_df(spark, [position()]))
    assert [getattr(lake, name).read().count() for name in GOLD_TABLES] == [1, 1, 1]


def test_zones_use_double_precision_and_dates_use_given_time_zone(spark):
    silver_df = make_silver_df(spark, [position(time=at(15 * 3600), latitude=-19.92)])
    assert collect_sorted_values(gold.speed_by_zone(silver_df), "zone_lat") == [-19.93]
    assert collect_sorted_values(
        gold.vehicle_daily_stats(silver_df), "data_posicao"
    ) == ["2025-03-18"]
    assert collect_sorted_values(
        gold.vehicle_daily_stats(silver_df, "America/Sao_Paulo"), "data_posicao"
    ) == ["2025-03-17"]
