import pytest
from pyspark.sql import functions as F

from fleetlake.config import QualityRules, ServiceAreaBounds
from fleetlake.operators import arrivals
from fleetlake.operators.cleaning import valid_positions
from fleetlake.operators.dedup import keep_latest
from fleetlake.plans import backfill, changes, medallion, repair, rollback, silver
from fleetlake.plans.audit import audit_loads
from fleetlake.plans.ingest import ingest_positions
from fleetlake.plans.silver import RouteCounts, SilverReport, read_stored_positions
from fleetlake.sources.inputs import read_bronze
from fleetlake.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.kills import SimulatedCrash, killed_at_rename, losing_shuffle_files
from tests.samples import (
    NAN,
    at,
    make_bronze_df,
    list_data_files,
    position,
    collect_rows,
    make_silver_df,
    collect_sorted_values,
)

SILVER_TABLES = ("silver", "quarantine", "speed_outliers")
RELAXED_RULES = QualityRules(ServiceAreaBounds(lat_min=-20.1), max_speed=120.0)


@pytest.fixture(scope="module")
def bronze(spark):
    return make_bronze_df(spark, generate_edge_case_tables()["bronze_positions"])


def snapshot(lake):
    return [
        read_stored_positions(getattr(lake, name)).toArrow() for name in SILVER_TABLES
    ]


def assert_same_tables(actual_tables, expected_tables):
    for actual, expected in zip(actual_tables, expected_tables, strict=True):
        assert_same_rows(actual, expected)


def test_rules_apply_before_deduplication_and_rejects_keep_duplicates(spark, lake):
    rows = [position(velocidade=10.0), position(velocidade=5.0, ingested=at(1))]
    rows += [position(velocidade=None, ingested=at(2))] + [
        position(velocidade=NAN, ingested=at(3))
    ] * 2
    rows += [position(latitude=0.0)] * 3 + [position(time="soon")]
    for _ in range(2):
        report = silver.rebuild_silver(lake, make_bronze_df(spark, rows))
        assert report == SilverReport(
            incomplete_rows=1,
            off_grid_rows=3,
            null_speed_rows=1,
            speed_outlier_rows=2,
            valid_rows=2,
            silver_rows=1,
        )
        assert collect_rows(read_stored_positions(lake.silver)) == [rows[1]]
        assert (lake.quarantine.read().count(), lake.speed_outliers.read().count()) == (
            3,
            2,
        )


def test_reject_tables_are_created_only_when_rows_are_rejected(spark, lake):
    silver.rebuild_silver(lake, make_bronze_df(spark, [position()]))
    assert (
        not lake.quarantine.folder.exists() and not lake.speed_outliers.folder.exists()
    )

    report = silver.rebuild_silver(
        lake, make_bronze_df(spark, [position(latitude=0.0)])
    )
    assert (report.off_grid_rows, report.silver_rows) == (1, 0)
    assert [table.num_rows for table in snapshot(lake)] == [0, 1, 0]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, arrivals.MAX_BROADCAST_KEY_BYTES],
    ids=["shuffled", "broadcast"],
)
def test_out_of_order_and_repeated_batches_match_full_rebuild(
    lake, bronze, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_KEY_BYTES", broadcast_bytes)
    batches = [
        bronze.filter(f"pmod(hash(data_ingestao, velocidade), 3) = {batch_id}")
        for batch_id in range(3)
    ]
    for batch_id in (2, 0, 1, 0):
        silver.update_silver(lake, batches[batch_id], load_id=f"piece-{batch_id}")
    rebuilt_lake = Lake.scratch(lake.spark)
    silver.rebuild_silver(rebuilt_lake, bronze)
    assert_same_tables(snapshot(lake), snapshot(rebuilt_lake))


def test_unmatched_stored_rows_are_pruned_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_KEY_BYTES", 0)
    stored_df = spark.range(20_000).selectExpr(
        "id", "nullif(string(id % 7), '0') AS name", "'2025-03-17' AS day"
    )
    incoming_df = stored_df.filter("id % 10 = 0").withColumn(
        "id", F.col("id").cast("int")
    )
    batch = arrivals.IncomingBatch(incoming_df, "day", ["name", "id"])
    candidate_ids = collect_sorted_values(batch.contested(stored_df), "id")
    unmatched_ids = collect_sorted_values(batch.uncontested(stored_df), "id")
    assert (
        set(candidate_ids) >= set(range(0, 20_000, 10)) and len(candidate_ids) < 2_020
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))


def test_merge_rewrites_only_affected_partitions(spark, lake):
    silver.overwrite_silver(
        lake.silver,
        make_silver_df(spark, [position(), position(time=at(days=1), ingested=at(5))]),
    )
    files_before = list_data_files(lake.silver)

    stale_row = position(time=at(days=1), velocidade=1.0)
    new_row = position("bus-2", at(days=1))
    assert silver.merge_into_silver(
        lake.silver, make_silver_df(spark, [stale_row, new_row])
    ) == ["2025-03-18"]
    assert list_data_files(lake.silver) & files_before == {
        name for name in files_before if "2025-03-17" in name
    }
    assert collect_sorted_values(lake.silver.read(), "velocidade") == [20.0] * 3


def test_small_batch_rewrites_only_files_with_matching_keys(spark, lake):
    files = []
    for hour in range(3):
        silver.merge_into_silver(
            lake.silver,
            make_silver_df(
                spark, [position(vehicle, at(3600 * hour)) for vehicle in "ab"]
            ),
        )
        files += list_data_files(lake.silver).difference(files)
    assert list_data_files(lake.silver) == set(files) and len(files) == 3

    silver.merge_into_silver(
        lake.silver,
        make_silver_df(spark, [position("a", at(3600), at(1), velocidade=1.0)]),
    )
    assert list_data_files(lake.silver).intersection(files) == {files[0], files[2]}
    assert collect_sorted_values(lake.silver.read(), "velocidade") == [1.0] + [20.0] * 5


@pytest.mark.parametrize("rename", range(4))
def test_merge_is_atomic_and_loses_no_rows_on_crash(spark, lake, rename):
    silver.overwrite_silver(
        lake.silver, make_silver_df(spark, [position("stored"), position("untouched")])
    )
    with killed_at_rename(rename):
        silver.merge_into_silver(
            lake.silver,
            make_silver_df(spark, [position("stored"), position("interrupted")]),
        )

    silver.merge_into_silver(
        lake.silver, make_silver_df(spark, [position("next", at(days=1))])
    )
    assert collect_sorted_values(lake.silver.read(), "id_veiculo") == [
        "interrupted"
    ] * (rename > 0) + ["next", "stored", "untouched"]
    assert silver.merge_into_silver(lake.silver, make_silver_df(spark, [])) == []


def test_overwrite_is_atomic_on_failure_or_crash(spark, lake):
    old_df, new_df = (
        make_silver_df(spark, [position(vehicle), position(vehicle, at(days=1))])
        for vehicle in ("old", "new")
    )
    silver.overwrite_silver(lake.silver, old_df)
    with pytest.raises(Exception, match="disk full"):
        silver.overwrite_silver(
            lake.silver, new_df.filter(F.raise_error(F.lit("disk full")).isNull())
        )
    assert collect_sorted_values(lake.silver.read(), "id_veiculo") == ["old", "old"]

    with killed_at_rename(4):
        silver.overwrite_silver(lake.silver, new_df)
    silver.merge_into_silver(lake.silver, make_silver_df(spark, []))
    assert collect_sorted_values(lake.silver.read(), "id_veiculo") == ["new", "new"]


def test_shuffle_file_loss_does_not_change_rows_or_counts(
    spark, lake, sample_dir, setting
):
    def rebuild_and_update(target_lake):
        bronze_df = read_bronze(spark, sample_dir)
        return silver.rebuild_silver(target_lake, bronze_df), silver.update_silver(
            target_lake, bronze_df, load_id="again"
        )

    baseline_lake = Lake.scratch(spark)
    expected_reports = rebuild_and_update(baseline_lake)
    # Use more tasks than cores so that some tasks in a stage read their input before the file loss and some after.
    setting(
        "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism + 3)
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_files(spark):
        assert rebuild_and_update(lake) == expected_reports
    assert_same_tables(snapshot(lake), snapshot(baseline_lake))


def test_update_counts_every_row_once(spark, lake):
    rows = [
        position(),
        position(),
        position(None),
        position(latitude=0.0),
        position(velocidade=None),
        position(velocidade=NAN),
    ]
    assert silver.update_silver(lake, make_bronze_df(spark, rows), load_id="a") == (
        ["2025-03-17"],
        RouteCounts(1, 1, 1, 1, 2),
    )
    assert silver.update_silver(lake, make_bronze_df(spark, rows), load_id="a") == (
        [],
        RouteCounts(),
    )
    assert list(audit_loads(lake).first())[1:] == [6, 1, 1, 1, 1, 2, 1, 1, 1, 1]
    with pytest.raises(ValueError, match="need a load_id"):
        silver.update_silver(lake, make_bronze_df(spark, rows))


def test_rollback_matches_rebuild_without_that_ingestion_date(spark, lake):
    bad_fields = {"ingested": at(days=1), "velocidade": 90.0}
    retained_rows = [
        position(),
        position("elsewhen", at(days=-1)),
        position(latitude=0.0),
        position("later", ingested=at(days=2)),
    ]
    rolled_back_rows = [
        position(**bad_fields),
        position("later", **bad_fields),
        position("new", at(days=1), **bad_fields),
        position(latitude=0.0, **bad_fields),
    ]
    ingest_positions(
        make_silver_df(spark, retained_rows + rolled_back_rows), lake.bronze
    )
    medallion.run_silver_stage(lake, QualityRules())
    medallion.gold_stage(lake, 0.01)
    unaffected_files = list_data_files(lake.bronze) | {
        name for name in list_data_files(lake.silver) if "2025-03-16" in name
    }

    changes_df = rollback.roll_back_ingestion_date(
        lake, lake.bronze.read(), "2025-03-18"
    )
    assert collect_sorted_values(
        changes_df, "id_veiculo", "change_type", "velocidade"
    ) == [("bus-1", "restored", 20.0), ("new", "deleted", None)]
    assert rollback.roll_back_ingestion_date(
        lake, lake.bronze.read(), "2025-03-18"
    ).isEmpty()
    ingest_positions(make_silver_df(spark, rolled_back_rows), lake.bronze)
    medallion.run_silver_stage(lake, QualityRules())
    assert unaffected_files <= list_data_files(lake.bronze) | list_data_files(
        lake.silver
    )

    baseline_lake = Lake.scratch(spark)
    silver.rebuild_silver(baseline_lake, make_bronze_df(spark, retained_rows))
    medallion.gold_stage(baseline_lake, 0.01)
    assert_same_tables(snapshot(lake), snapshot(baseline_lake))
    assert_same_tables(
        *(
            [getattr(source_lake, name).read() for name in medallion.GOLD_TABLES]
            for source_lake in (lake, baseline_lake)
        )
    )


def test_resumed_backfill_matches_uninterrupted_backfill(lake, bronze, monkeypatch):
    baseline_lake = Lake.scratch(lake.spark)
    dates = backfill.backfill_silver(baseline_lake, bronze, dates_per_step=100)
    assert dates[0] is None and dates[1:] == sorted(dates[1:])

    def merge_and_crash(table, positions):
        silver.merge_into_silver(table, positions)
        raise SimulatedCrash

    assert (
        backfill.backfill_silver(lake, bronze, dates_per_step=1, max_dates=2)
        == dates[:2]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(backfill, "merge_into_silver", merge_and_crash)
        backfill.backfill_silver(lake, bronze, dates_per_step=3)
    assert backfill.read_ledger(lake).count() == 2
    assert (
        sorted(backfill.backfill_silver(lake, bronze, dates_per_step=100)) == dates[2:]
    )

    assert_same_rows(backfill.read_ledger(lake), backfill.read_ledger(baseline_lake))
    assert_same_rows(
        read_stored_positions(lake.silver), keep_latest(valid_positions(bronze))
    )
    files_before = list_data_files(lake.silver) | list_data_files(lake.backfill_ledger)
    assert backfill.backfill_silver(lake, bronze) == []
    assert (
        list_data_files(lake.silver) | list_data_files(lake.backfill_ledger)
        == files_before
    )


def test_replaying_rejects_matches_rebuild_with_relaxed_rules(lake, bronze):
    silver.rebuild_silver(lake, bronze)
    recovered_df = repair.replay_rejects(lake, RELAXED_RULES).winners
    assert set(collect_sorted_values(recovered_df, "came_from")) == {
        "quarantine",
        "speed_outliers",
    }
    rebuilt_lake = Lake.scratch(lake.spark)
    silver.rebuild_silver(rebuilt_lake, bronze, RELAXED_RULES)
    assert_same_tables(snapshot(lake), snapshot(rebuilt_lake))

    assert repair.replay_rejects(lake, RELAXED_RULES).winners.isEmpty()
    assert_same_tables(snapshot(lake), snapshot(rebuilt_lake))
    assert_same_rows(audit_loads(lake), audit_loads(rebuilt_lake))


@pytest.mark.parametrize("rename", [0, 2])
def test_replay_recovers_from_crash_and_counts_dropped_rejects(spark, lake, rename):
    rows = [
        position(f"bus-{speed}", latitude=-20.07, velocidade=speed)
        for speed in (20.0, None, 130.0)
    ]
    silver.rebuild_silver(lake, make_bronze_df(spark, [*rows, position(latitude=0.0)]))
    with killed_at_rename(rename):
        repair.replay_rejects(lake, RELAXED_RULES)
    counts = repair.replay_rejects(lake, RELAXED_RULES).counts
    assert counts == (
        RouteCounts(0, 1, 0, 1, 0) if rename else RouteCounts(0, 1, 1, 1, 1)
    )
    assert list(audit_loads(lake).first())[1:] == [4, 0, 1, 1, 1, 1, 1, 1, 1, 0]


def test_compaction_is_idempotent(spark, lake):
    rows = [
        position(),
        position(),
        position(velocidade=30.0),
        position("bus-2", velocidade=10.01),
    ]
    metric_columns = (
        "rows_before",
        "rows_after",
        "copies_removed",
        "versions_removed",
        "velocidade_media",
    )
    assert collect_sorted_values(
        repair.compact_silver(make_silver_df(spark, rows), lake.silver), *metric_columns
    ) == [(4, 2, 1, 1, 20.01)]
    rerun_metrics_df = repair.compact_silver(
        lake.silver.read(), Lake.scratch(spark).silver
    )
    assert collect_sorted_values(rerun_metrics_df, *metric_columns) == [
        (2, 2, 0, 0, 20.01)
    ]


@pytest.mark.parametrize("vehicles", [["a"], ["a", "c"], ["a", "b", "b"], []])
def test_compaction_audit_raises_on_missing_or_duplicate_keys(spark, vehicles):
    before_df, after_df = (
        make_silver_df(spark, [position(vehicle) for vehicle in ids])
        for ids in (["a", "b"], vehicles)
    )
    with pytest.raises(repair.CompactionError):
        repair.audit_compaction(before_df, after_df)


def test_version_history_supports_point_in_time_queries(spark):
    speeds = {None: 1.0, at(10): 1.0, at(20): 2.0, at(30): 1.0}
    history_df = changes.build_version_history(
        make_silver_df(
            spark, [position(ingested=t, velocidade=v) for t, v in speeds.items()]
        )
    )
    periods = collect_sorted_values(history_df, "version_no", "valid_from", "valid_to")
    assert periods == [(1, None, at(20)), (2, at(20), at(30)), (3, at(30), None)]
    assert [
        collect_sorted_values(changes.as_of(history_df, at(second)), "version_no")
        for second in (19, 20, 30)
    ] == [[1], [2], [3]]
