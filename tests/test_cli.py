"""End-to-end tests for the CLI commands, using synthetic API responses."""

from functools import partial

import pytest

from fleetlake import cli
from fleetlake.catalog import all_queries
from fleetlake.sources import api
from fleetlake.sources.lake import Lake
from tests.awkward_tables import write_tables
from tests.samples import (
    at,
    body,
    page,
    position,
    record,
    offset_to_coordinates,
    collect_sorted_values,
)


@pytest.fixture
def data(tmp_path):
    records = [record(), record(time=at(90)), record(vehicle="fast", velocidade=110.0)]
    call = {
        "call_id": 1,
        "trip_id": 1,
        "call_seq": 1,
        "id_linha": "L1",
        "id_veiculo": "bus-1",
        "stop_id": 1,
    }
    tables = {
        "api_pages": [page(1, body(records))],
        "bronze_positions": [position(), position("bus-2", ingested=at(days=1))],
        "silver_history": [position()] * 3,
        "timetable": [call | {"planned_at": at(-400)}],
        "bus_stops": [{"stop_id": 1, **offset_to_coordinates()}],
    }
    return write_tables(tmp_path, tables)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, f"{tmp_path}/stg")


@pytest.fixture
def in_staging(spark, tmp_path, monkeypatch, setting):
    """Return a function that runs a CLI command in the ``stg`` environment on the test Spark session."""

    def build_test_session(options=None):
        for name, value in (options or {}).items():
            setting(name, value)
        return spark

    monkeypatch.setattr(cli, "build_session", build_test_session)
    monkeypatch.setenv("ENVIRONMENT", "stg")
    return lambda *args: cli.main([*args, "--base", str(tmp_path)])


def write_staging_config(config_dir, sections):
    roots = "\n".join(
        f'{layer} = "stg/{layer}"' for layer in ("bronze", "silver", "gold")
    )
    (config_dir / "settings.toml").write_text(f"[storage.stg]\n{roots}\n{sections}\n")
    return str(config_dir / "settings.toml")


def test_run_replay_facts_and_query_end_to_end(spark, lake, in_staging, data, tmp_path):
    in_staging("run", "--pages", f"{data}/api_pages.parquet")
    assert collect_sorted_values(
        lake.vehicle_daily_stats.read(), "id_veiculo", "total_registros"
    ) == [("bus-1", 2)]

    in_staging(
        "replay",
        "--config",
        write_staging_config(tmp_path, "[silver]\nmax_speed = 120.0"),
    )
    assert collect_sorted_values(lake.vehicle_daily_stats.read(), "id_veiculo") == [
        "bus-1",
        "fast",
    ]

    in_staging("facts", "--planning", data)
    assert collect_sorted_values(lake.lead_time.read(), "lead_time_s") == [0, 90]
    assert collect_sorted_values(
        lake.punctuality.read(), "late_calls", "mean_delay_s"
    ) == [(1, 400.0)]

    cli.main(
        [
            "query",
            "stage_counts",
            "--data",
            f"{tmp_path}/stg",
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/counts"), "bronze_rows", "silver_rows"
    ) == [(3, 2)]


def test_rollback_clears_derived_and_audit_tables_but_keeps_bronze(
    lake, in_staging, data, capsys
):
    in_staging("run", "--pages", f"{data}/api_pages.parquet", "--planning", data)
    in_staging("audit")
    assert (
        "2025-03-17" in capsys.readouterr().out and lake.punctuality.read().count() == 1
    )
    in_staging("rollback", "2025-03-17")
    assert [
        getattr(lake, name).read().count()
        for name in ("bronze", "silver", "load_counts", "lead_time")
    ] == [3, 0, 0, 0]


def test_backfill_resumes_from_previous_run(lake, in_staging, data):
    for expected_vehicles in (["bus-1"], ["bus-1", "bus-2"]):
        in_staging("backfill", f"{data}/bronze_positions.parquet", "--max-dates", "1")
        assert (
            collect_sorted_values(lake.vehicle_daily_stats.read(), "id_veiculo")
            == expected_vehicles
        )


def test_pack_compacts_files_from_two_loads(lake, in_staging, data, capsys):
    for _ in range(2):
        in_staging("backfill", f"{data}/bronze_positions.parquet", "--max-dates", "1")
    in_staging("pack", "--since", "2025-03-17")
    assert "1 days packed, 1 files fewer" in capsys.readouterr().out
    assert (len(lake.silver.read().inputFiles()), lake.silver.read().count()) == (1, 2)


def test_compact_refuses_to_overwrite_non_empty_silver_table(lake, in_staging, data):
    in_staging("compact", f"{data}/silver_history.parquet")
    assert lake.silver.read().count() == 1
    with pytest.raises(SystemExit, match="already holds"):
        in_staging("compact", f"{data}/silver_history.parquet")


def test_streams_update_last_positions_from_polled_pages(
    lake, in_staging, tmp_path, monkeypatch
):
    with pytest.raises(SystemExit, match="needs an .api. section"):
        in_staging("poll")
    response = (200, body([record(), record(time=at(90))]))
    monkeypatch.setattr(
        api, "poll", partial(api.poll, get=lambda _url, _timeout_s: response)
    )
    config_path = write_staging_config(
        tmp_path,
        '[api]\nurl = "https://data.example.org/search"\nresource_id = "buses"',
    )
    in_staging("poll", "--config", config_path)
    in_staging("stream", "bronze", "--max-files", "1")
    in_staging("stream", "last-positions")
    assert collect_sorted_values(
        lake.last_positions.read(), "timestamp_posicao", "valid_reports"
    ) == [(at(90), 2)]


def test_queries_command_lists_all_queries(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
