"""Entry points that run the track queries against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.facts import publish_lead_times
from fleetlake.sources.inputs import read_bronze, read_silver
from fleetlake.sources.lake import Lake
from fleetlake.tracks import duty, episodes, reshape, shared_ids, steps


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible jumps that pass the bounding box and speed rules, caused by GPS errors or shared vehicle IDs."""
    return steps.gps_jumps(read_silver(spark, data_dir))


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when and where on-duty vehicles stopped reporting."""
    return steps.signal_gaps(read_silver(spark, data_dir))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the kilometres between consecutive positions per vehicle and day."""
    return steps.daily_distance(read_silver(spark, data_dir))


def vehicle_activity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active and moving clock hours per vehicle and day."""
    return duty.activity_hours(read_silver(spark, data_dir))


def publish_lead_time_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time in service per vehicle, line and day."""
    return publish_lead_times(Lake.scratch(spark), read_silver(spark, data_dir))


def vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's continuous runs on a single line."""
    return episodes.compute_vehicle_runs(read_silver(spark, data_dir))


def dwell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stationary episodes of two minutes or more, such as layovers, breakdowns and traffic jams."""
    return episodes.dwell_episodes(read_silver(spark, data_dir))


def frozen_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPS receivers that repeat the same coordinates while the bus is moving."""
    return episodes.detect_frozen_gps(read_silver(spark, data_dir))


def off_grid_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group positions outside the service area into excursions to distinguish real trips from GPS errors."""
    return episodes.detect_off_grid_excursions(read_bronze(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to one-minute intervals for fleet snapshots and replays."""
    return reshape.resample(read_silver(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the positions that preserve each daily track's shape within 25 metres, for maps and archives."""
    return reshape.simplify(read_silver(spark, data_dir))


def split_shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign positions to one track per bus, even when several trackers share a vehicle ID."""
    return shared_ids.split_shared_ids(read_silver(spark, data_dir))
