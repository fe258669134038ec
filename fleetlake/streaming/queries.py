"""Run each streaming job against a new scratch lake by replaying an input table in several micro-batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake import schemas
from fleetlake.config import Settings
from fleetlake.plans.audit import audit_loads
from fleetlake.plans.ingest import ingest_positions
from fleetlake.plans.medallion import run_silver_stage
from fleetlake.plans.silver import read_stored_positions
from fleetlake.sources.inputs import (
    bronze_path,
    pages_path,
    read_bronze,
    read_timetable,
    silver_path,
)
from fleetlake.sources.lake import Lake
from fleetlake.streaming import alerts, layers, live
from fleetlake.streaming.deployment import start_stream
from fleetlake.streaming.runner import replay


def _run_job_on_bronze(
    spark: SparkSession, data_dir: str, job: Callable[..., DataStreamWriter]
) -> Lake:
    lake = Lake.scratch(spark)
    schema = read_bronze(spark, data_dir).schema
    replay(
        spark,
        bronze_path(spark, data_dir),
        schema,
        "data_ingestao",
        partial(job, lake=lake),
    )
    return lake


def _run_job_on_silver(
    spark: SparkSession, data_dir: str, job: Callable[..., DataStreamWriter]
) -> Lake:
    lake = Lake.scratch(spark)
    replay(
        spark,
        silver_path(spark, data_dir),
        schemas.POSITION,
        "data_ingestao",
        partial(job, lake=lake),
    )
    return lake


def stream_ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze after ingesting a stream of API pages. Each record appears once, with lineage to its page."""
    lake = Lake.scratch(spark)
    job = partial(layers.pages_to_bronze, lake=lake)
    replay(spark, pages_path(spark, data_dir), schemas.API_PAGE, "fetched_at", job)
    return lake.bronze.read()


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver after upserting a stream of Bronze files, including late corrections."""
    return read_stored_positions(
        _run_job_on_bronze(spark, data_dir, layers.bronze_to_silver).silver
    )


def incremental_load_audit(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Reconcile all Bronze rows after loading some in scheduled batch runs and the rest with a stream."""
    lake = Lake.scratch(spark)
    bronze_df = read_bronze(spark, data_dir)
    settings = Settings(lake.roots)
    load_bucket = F.pmod(F.hash("data_ingestao"), F.lit(num_runs + 1))
    for run_index in range(num_runs):
        ingest_positions(bronze_df.filter(load_bucket == run_index), lake.bronze)
        run_silver_stage(lake, settings.rules)
    ingest_positions(bronze_df.filter(load_bucket == num_runs), lake.bronze)
    start_stream("silver", lake, settings).awaitTermination()
    return audit_loads(lake)


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily vehicle statistics, updated incrementally from a stream of Bronze files."""
    return _run_job_on_bronze(
        spark, data_dir, layers.bronze_to_gold
    ).vehicle_daily_stats.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid reports that feed downstream streaming consumers."""
    return (
        _run_job_on_bronze(spark, data_dir, live.drop_redeliveries)
        .distinct_reports.read()
        .drop("data_posicao")
    )


def stream_zone_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed statistics per zone over 15-minute windows that slide every 5 minutes."""
    return (
        _run_job_on_silver(spark, data_dir, live.zone_speed_windows)
        .zone_speed_windows.read()
        .drop("day")
    )


def stream_vehicle_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest valid position, for use in a live map."""
    return _run_job_on_bronze(
        spark, data_dir, live.last_positions
    ).last_positions.read()


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's duty sessions, merged where late reports close the gap between them."""
    return live.read_sessions(_run_job_on_bronze(spark, data_dir, live.duty_sessions))


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for 15-minute windows in which a line's reject rate exceeded 10%."""
    return alerts.read_active_alerts(
        _run_job_on_bronze(spark, data_dir, alerts.reject_alerts)
    )


def stream_silent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled trips whose vehicle did not report on the line around departure time."""
    job = partial(alerts.silent_trips, timetable=read_timetable(spark, data_dir))
    return _run_job_on_silver(spark, data_dir, job).silent_trips.read().drop("day")
