"""Entry points that run the data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.clock import ingestion_date
from fleetlake.quality import deliveries, expectations, losses, rejects, sampling
from fleetlake.schemas import POSITION_COLUMNS
from fleetlake.sources.inputs import read_bronze, read_pages
from fleetlake.sources.table import Table


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts at each stage from Bronze to Silver, accounting for every dropped row."""
    return losses.stage_counts(read_bronze(spark, data_dir))


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how different speed limits would affect Silver, to tune the outlier rule."""
    return losses.sweep_speed_limits(read_bronze(spark, data_dir))


def vehicle_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by their share of rejected reports, to find trackers that need maintenance."""
    return losses.build_vehicle_scorecard(read_bronze(spark, data_dir))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much invalid and duplicate rows would distort each line's mean speed."""
    return losses.measure_cleaning_impact(read_bronze(spark, data_dir))


def quarantine_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily off-grid rows by likely cause: no GPS fix, swapped or sign-flipped coordinates, or a real trip."""
    return rejects.summarize_quarantine_causes(read_bronze(spark, data_dir))


def speed_outlier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed outliers with the vehicle's track, to distinguish sensor glitches from real speeding."""
    return rejects.classify_speed_outliers(read_bronze(spark, data_dir))


def bronze_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Bronze against every quality rule, per ingestion date."""
    return expectations.count_rule_failures(read_bronze(spark, data_dir))


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, undeclared fields and type changes in the API records, per day."""
    return expectations.detect_schema_drift(read_pages(spark, data_dir))


def bronze_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition Bronze by ingestion date and summarize the position dates in each partition, to plan backfills."""
    positions = read_bronze(spark, data_dir).select(*POSITION_COLUMNS, ingestion_date())
    return deliveries.summarize_partition_days(
        Table.scratch(positions, "bronze", "data_particao").read()
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate positions as copies, corrections or unresolved conflicts."""
    return deliveries.classify_duplicates(read_bronze(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily ingestion lag, to set freshness targets and reprocessing windows."""
    return deliveries.compute_ingestion_lag(read_bronze(spark, data_dir))


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter vehicle IDs, such as factory-default IDs and trackers stuck in a loop."""
    return deliveries.find_heavy_reporters(read_bronze(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 rows per route and ingestion date."""
    return sampling.draw_stratified_sample(read_bronze(spark, data_dir))
