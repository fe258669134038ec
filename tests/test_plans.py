"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from fleetlake.catalog import all_queries
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.plans import gold
from fleetlake.sources.inputs import read_pages, read_silver
from fleetlake.sources.pages import parse_pages, extract_typed_records
from fleetlake.sources.workspace import new_scratch_path


@pytest.fixture
def plan_of(spark, sample_dir, capsys, setting):
    """Return a function that explains a DataFrame or named query, with auto-broadcast off to simulate large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(query):
        (
            all_queries()[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


def test_quality_filters_are_pushed_down_and_timestamp_is_parsed_once(plan_of):
    plan = plan_of("valid_positions")
    pushed_filters = plan.split("PushedFilters")[1]
    assert (
        "LessThanOrEqual(velocidade,100.0)" in pushed_filters
        and "GreaterThanOrEqual(latitude,-20.05)" in pushed_filters
    )
    assert plan.count("RLIKE") == 1 and "Exchange" not in plan


def test_change_feed_scans_only_incoming_dates(plan_of):
    assert "GreaterThanOrEqual(timestamp_posicao" in plan_of("silver_change_feed")


def test_response_body_is_parsed_once(plan_of, spark, sample_dir):
    for query in (
        extract_typed_records(parse_pages(read_pages(spark, sample_dir))),
        "ingest_bad_pages",
        "api_schema_drift",
    ):
        assert plan_of(query).count("from_json") == 1


@pytest.mark.parametrize("name", ["dedup_latest", "dedup_custom_keys"])
def test_dedup_applies_partial_group_limit_before_single_shuffle(plan_of, name):
    _, before_shuffle = plan_of(name).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_speed_by_zone_prunes_columns_and_aggregates_before_single_shuffle(
    plan_of, spark, sample_dir
):
    _, before_shuffle = plan_of(
        gold.speed_by_zone(read_silver(spark, sample_dir))
    ).split("Exchange")
    assert "HashAggregate" in before_shuffle
    assert (
        "ReadSchema: struct<latitude:double,longitude:double,velocidade:double>"
        in before_shuffle
    )


@pytest.mark.parametrize(
    "name",
    [
        "gps_jumps",
        "signal_gaps",
        "vehicle_daily_distance",
        "dwell_episodes",
        "stop_headways",
        "call_delays",
    ],
)
def test_queries_do_not_partition_by_vehicle_or_line_alone(plan_of, name):
    plan = plan_of(name)
    assert not re.search(r"hashpartitioning\((id_veiculo|id_linha)#\d+, \d+\)", plan)
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|nome_linha", plan
    )


def test_lookup_is_broadcast_only_if_small(plan_of, spark):
    facts_df = spark.range(10)
    lookup_df = spark.range(1000)
    assert "BroadcastHashJoin" in plan_of(
        facts_df.join(broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in plan_of(
        facts_df.join(broadcast_if_small(lookup_df, max_bytes=1000), "id")
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "lake")
