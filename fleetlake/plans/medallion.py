"""The scheduled medallion pipeline: API pages to Bronze, Bronze to Silver, Silver to Gold."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import QualityRules, Settings
from fleetlake.plans.facts import Planning, facts_stage
from fleetlake.plans.gold import rebuild_gold, refresh_gold
from fleetlake.plans.ingest import ingest_pages
from fleetlake.plans.silver import rebuild_silver, update_silver
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.progress import process_changes
from fleetlake.sources.table import Partition

log = logging.getLogger(__name__)

POSITION_TABLES = ("bronze", "quarantine", "speed_outliers", "silver")
GOLD_TABLES = ("speed_by_zone", "speed_by_line_day", "vehicle_daily_stats")


def run_bronze_stage(lake: Lake) -> list[Partition]:
    """Ingest the pages saved to the lake since the last run and return their fetch dates."""

    def ingest_partitions(dates: list[Partition] | None) -> None:
        ingest_pages(lake.pages.read(dates), lake.bronze)

    return process_changes(
        lake.pages.versions(), lake.bronze_progress, None, ingest_partitions
    )


def run_silver_stage(
    lake: Lake, rules: QualityRules, rebuild: bool = False
) -> list[Partition]:
    """Merge new Bronze files into Silver (all files if the rules changed) and return their ingestion dates.

    Silver may hold history that is no longer in Bronze, so existing keys are only deleted when ``rebuild`` is
    set. A rebuild overwrites Silver from Bronze; use it to apply stricter rules retroactively.
    """

    def load_partitions(dates: list[Partition] | None) -> None:
        bronze = lake.bronze.read(dates)
        if dates is None and (rebuild or not lake.silver.folder.exists()):
            rebuild_silver(lake, bronze, rules)
        else:
            update_silver(lake, bronze, rules, all_dates=dates is None)

    lake.silver.recover()
    return process_changes(
        lake.bronze.versions(),
        lake.silver_progress,
        rules,
        load_partitions,
        from_scratch=rebuild,
    )


def gold_stage(lake: Lake, grid_size: float) -> list[Partition]:
    """Aggregate the changed Silver partitions (all of them if the grid size changed) and return their dates."""

    def aggregate_partitions(days: list[Partition] | None) -> None:
        if days is None:
            rebuild_gold(lake, lake.silver.read(), grid_size)
        else:
            refresh_gold(lake, days, grid_size)

    return process_changes(
        lake.silver.versions(), lake.gold_progress, grid_size, aggregate_partitions
    )


def run_publish_stages(
    lake: Lake, grid_size: float, planning: Planning | None = None
) -> list[Partition]:
    """Refresh the Gold and fact tables from Silver and return the days that changed."""
    days, _ = run_concurrently(
        lake.spark,
        partial(gold_stage, lake, grid_size),
        partial(facts_stage, lake, planning),
    )
    return days


def run_medallion(
    spark: SparkSession,
    settings: Settings,
    pages: DataFrame | None = None,
    rebuild: bool = False,
    planning: Planning | None = None,
) -> Lake:
    """Run the pipeline on ``pages`` (by default, those saved in the lake) and return the environment's lake.

    Each stage reads the previous stage's stored output and tracks its own progress. A failure stops the
    downstream stages and the next run catches up. The cost of a run scales with the new data, not the history.
    The punctuality fact is refreshed only if ``planning`` is given.
    """
    lake = Lake(spark, settings.storage)
    if pages is None:
        run_bronze_stage(lake)
    else:
        ingest_pages(pages, lake.bronze)
    ingestion_dates = run_silver_stage(lake, settings.rules, rebuild)
    position_days = run_publish_stages(lake, settings.grid_size, planning)
    log.info(
        "loaded %d ingestion dates and published %d position days",
        len(ingestion_dates),
        len(position_days),
    )
    return lake


def count_table_rows(lake: Lake) -> DataFrame:
    """Count each table's rows and the positions they represent. Each Gold table should reconcile with Silver."""
    counts = []
    for name in (*POSITION_TABLES, *GOLD_TABLES):
        position_count = (
            F.coalesce(F.sum("total_registros"), F.lit(0))
            if name in GOLD_TABLES
            else F.count("*")
        )
        aggregates = [
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            position_count.alias("positions"),
        ]
        counts.append(getattr(lake, name).read().agg(*aggregates))
    return reduce(DataFrame.unionByName, counts)
