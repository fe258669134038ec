"""Entry points for the layer jobs. Each reads from a data directory and writes any output to a new scratch lake."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import (
    DEFAULT_RULES,
    GRID_SIZE,
    QualityRules,
    ServiceAreaBounds,
    load_settings,
)
from fleetlake.functions.clock import ingestion_date
from fleetlake.operators import cleaning
from fleetlake.operators.dedup import keep_latest
from fleetlake.plans import (
    backfill,
    changes,
    facts,
    gold,
    ingest,
    medallion,
    repair,
    rollback,
    silver,
)
from fleetlake.schemas import POSITION_COLUMNS
from fleetlake.sources import pages
from fleetlake.sources.inputs import (
    read_bronze,
    read_bus_stops,
    read_pages,
    read_silver,
    read_timetable,
)
from fleetlake.sources.lake import Lake
from fleetlake.sources.table import Partition, Table
from fleetlake.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# The service area bounding box with a 0.05 degree margin, and a motorway speed limit.
RELAXED_RULES = QualityRules(DEFAULT_RULES.box.widened(0.05), max_speed=120.0)


def _create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    silver.overwrite_silver(lake.silver, read_silver(spark, data_dir))
    return lake


def _merge_bronze(lake: Lake, data_dir: str) -> list[Partition]:
    return silver.merge_into_silver(lake.silver, valid_positions(lake.spark, data_dir))


def _union_with_label(label_column: str, **tables: DataFrame) -> DataFrame:
    labelled = [df.withColumn(label_column, F.lit(name)) for name, df in tables.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def _store_rejects(table: Table, rejects: DataFrame) -> DataFrame:
    table.overwrite(
        silver.with_load_id(rejects, "export").select("*", ingestion_date())
    )
    return silver.read_stored_positions(table)


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of the saved API pages into Bronze, partitioned by ingestion date."""
    bronze = Lake.scratch(spark).bronze
    ingest.ingest_pages(read_pages(spark, data_dir), bronze)
    return bronze.read().select(*POSITION_COLUMNS, "data_particao")


def ingest_paged_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's records, deduplicated across page retries."""
    polled = ingest.read_polls(read_pages(spark, data_dir))
    if failed_count := polled.failed_offsets.count():
        log.warning(
            "%d offsets were asked for but never answered with a good page",
            failed_count,
        )
    return polled.records


def ingest_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that a restarted ingest still needs to fetch."""
    return pages.find_missing_pages(read_pages(spark, data_dir))


def ingest_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that failed or whose response body cannot be parsed."""
    return pages.find_bad_pages(read_pages(spark, data_dir))


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows that have a vehicle id, a well-formed timestamp and both coordinates."""
    return cleaning.clean_positions(read_bronze(spark, data_dir))


def on_grid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean Bronze rows inside the service area, regardless of speed."""
    return cleaning.get_on_grid_positions(read_bronze(spark, data_dir))


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows that pass every quality rule, before deduplication."""
    return cleaning.valid_positions(read_bronze(spark, data_dir))


def null_speed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-grid rows with a null speed, which are written to neither Silver nor a reject table."""
    return on_grid_positions(spark, data_dir).filter(F.col("velocidade").isNull())


def route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every Bronze row with its validation outcome and write the result partitioned by ``route``."""
    labelled = cleaning.label_raw_positions(read_bronze(spark, data_dir))
    return Table.scratch(
        labelled.select(*POSITION_COLUMNS, "position_time", "route"), "routed", "route"
    ).read()


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per vehicle and raw timestamp string, valid or not."""
    return keep_latest(read_bronze(spark, data_dir).select(*POSITION_COLUMNS))


def dedup_custom_keys(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...] = ("id_veiculo", "id_linha"),
) -> DataFrame:
    """Return the latest clean record per ``keys``, by default per vehicle and line."""
    return keep_latest(clean_positions(spark, data_dir), keys)


def quarantine_off_grid(
    spark: SparkSession, data_dir: str, bounds: ServiceAreaBounds = DEFAULT_RULES.box
) -> DataFrame:
    """Quarantine the positions outside the service area for inspection."""
    _, off_grid = cleaning.split_by_bounding_box(
        clean_positions(spark, data_dir), bounds
    )
    return _store_rejects(Lake.scratch(spark).quarantine, off_grid)


def quarantine_speed_outliers(
    spark: SparkSession, data_dir: str, max_speed: float = DEFAULT_RULES.max_speed
) -> DataFrame:
    """Quarantine the on-grid positions with an implausible speed."""
    _, outliers = cleaning.split_by_speed(on_grid_positions(spark, data_dir), max_speed)
    return _store_rejects(Lake.scratch(spark).speed_outliers, outliers)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and its two reject tables from Bronze, and return Silver."""
    lake = Lake.scratch(spark)
    silver.rebuild_silver(lake, read_bronze(spark, data_dir))
    return silver.read_stored_positions(lake.silver)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected Bronze rows into the existing Silver table."""
    lake = _create_lake_with_history(spark, data_dir)
    _merge_bronze(lake, data_dir)
    return silver.read_stored_positions(lake.silver)


def silver_incremental_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of Bronze's ingestion dates, then resume from the ledger. Return the final ledger."""
    lake = Lake.scratch(spark)
    bronze = read_bronze(spark, data_dir)
    dates = backfill.list_ingestion_dates(bronze)
    backfill.backfill_silver(lake, bronze, max_dates=len(dates) // 2, present=dates)
    backfill.backfill_silver(lake, bronze, present=dates)
    return backfill.read_ledger(lake)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite Silver with one row per key and return daily counts of the rows removed."""
    return repair.compact_silver(
        read_silver(spark, data_dir), Lake.scratch(spark).silver
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that merging Bronze would apply to Silver."""
    return changes.build_change_feed(
        read_silver(spark, data_dir), valid_positions(spark, data_dir)
    )


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each valid position, with its validity period."""
    return changes.build_version_history(valid_positions(spark, data_dir))


def quarantine_replay(
    spark: SparkSession, data_dir: str, relaxed_rules: QualityRules = RELAXED_RULES
) -> DataFrame:
    """Build Silver, replay its rejects under ``relaxed_rules``, and return the upserted rows."""
    lake = Lake.scratch(spark)
    silver.rebuild_silver(lake, read_bronze(spark, data_dir))
    return repair.replay_rejects(lake, relaxed_rules).winners


def load_rollback(
    spark: SparkSession, data_dir: str, date: str = "2025-03-20"
) -> DataFrame:
    """Build Silver and Gold, roll back one ingestion date, and return the restored or deleted keys."""
    lake = Lake.scratch(spark)
    bronze = read_bronze(spark, data_dir)
    silver.rebuild_silver(lake, bronze)
    medallion.gold_stage(lake, GRID_SIZE)
    return rollback.roll_back_ingestion_date(lake, bronze, date)


def zoned_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Silver row with its zone and day grouping keys, for drilling down from Gold."""
    return gold.with_gold_keys(read_silver(spark, data_dir))


def gold_speed_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean, maximum and minimum speed per zone."""
    return Lake.scratch(spark).speed_by_zone.publish(
        gold.speed_by_zone(read_silver(spark, data_dir))
    )


def gold_speed_by_line_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean speed, report count and vehicle count per line and day."""
    return Lake.scratch(spark).speed_by_line_day.publish(
        gold.speed_by_line_day(read_silver(spark, data_dir))
    )


def gold_vehicle_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the speed statistics, report count and line count per vehicle and day."""
    return Lake.scratch(spark).vehicle_daily_stats.publish(
        gold.vehicle_daily_stats(read_silver(spark, data_dir))
    )


def vehicle_local_day_stats(
    spark: SparkSession, data_dir: str, time_zone: str = "America/Sao_Paulo"
) -> DataFrame:
    """Return daily vehicle statistics by local date in ``time_zone`` instead of UTC."""
    return gold.vehicle_daily_stats(read_silver(spark, data_dir), time_zone)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three Gold tables and return their union, labelled by ``gold_table``."""
    lake = Lake.scratch(spark)
    gold.rebuild_gold(lake, read_silver(spark, data_dir))
    combined = _union_with_label(
        "gold_table",
        **{name: getattr(lake, name).read() for name in medallion.GOLD_TABLES},
    )
    key_columns = [
        "gold_table",
        "zone_lat",
        "zone_lon",
        "id_linha",
        "nome_linha",
        "id_veiculo",
        "data_posicao",
    ]
    speed_columns = ["velocidade_media", "velocidade_max", "velocidade_min"]
    count_columns = ["total_registros", "total_veiculos", "total_linhas"]
    return combined.select(*key_columns, *speed_columns, *count_columns)


def gold_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily tables from existing Silver, merge Bronze, and refresh the affected days."""
    lake = _create_lake_with_history(spark, data_dir)
    gold.rebuild_daily_tables(lake, lake.silver.read())
    gold.refresh_daily_tables(lake, _merge_bronze(lake, data_dir))
    return lake.speed_by_line_day.read()


def gold_zone_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone table from existing Silver, merge Bronze, and refresh the table from the affected days."""
    lake = _create_lake_with_history(spark, data_dir)
    gold.rebuild_zone_table(lake, lake.silver.read())
    gold.refresh_zone_table(lake, _merge_bronze(lake, data_dir))
    return lake.speed_by_zone.read()


def gold_facts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four fact tables from Silver, merge Bronze, refresh the affected days, and return the tables' union."""
    lake = _create_lake_with_history(spark, data_dir)
    schedule_inputs = facts.Planning(
        read_timetable(spark, data_dir), read_bus_stops(spark, data_dir)
    )
    facts.facts_stage(lake, schedule_inputs)
    _merge_bronze(lake, data_dir)
    facts.facts_stage(lake, schedule_inputs)

    punctuality = lake.punctuality.read().withColumn(
        "data_posicao", F.col("service_day").cast("string")
    )
    combined = _union_with_label(
        "fact_name",
        lead_time_fact=lake.lead_time.read(),
        punctuality_fact=punctuality.drop("service_day"),
        vehicle_daily_distance=lake.daily_distance.read(),
        vehicle_activity_hours=lake.activity_hours.read(),
    )
    leading_columns = [
        "fact_name",
        "id_veiculo",
        "id_linha",
        "data_posicao",
        "positions",
    ]
    return combined.select(
        *leading_columns,
        *(name for name in combined.columns if name not in leading_columns),
    )


def medallion_run(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> DataFrame:
    """Run all three stages on the saved pages twice to demonstrate idempotency, and return row counts per table."""
    settings = load_settings(environment, base=new_scratch_path(spark, "lake"))
    medallion.run_medallion(spark, settings, read_pages(spark, data_dir))
    return medallion.count_table_rows(
        medallion.run_medallion(spark, settings, read_pages(spark, data_dir))
    )
