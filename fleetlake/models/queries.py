"""Queries that train and apply each model on the tables in a data directory. Evaluation metrics are logged."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.models import (
    arrival_delay,
    line_inference,
    speed_imputation,
    tracker_faults,
    zone_clusters,
    zone_forecast,
)
from fleetlake.service.queries import call_delays
from fleetlake.sources.inputs import read_bronze, read_silver

# Train/test split: models train on earlier rows and predict the rest.
CUT_OFF = datetime(2025, 3, 13, tzinfo=UTC)


def zone_speed_forecast(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return each zone's forecast and actual hourly mean speed from ``cut_off`` onwards, training on earlier data."""
    return zone_forecast.forecast_zone_speeds(
        read_silver(spark, data_dir), cut_off
    ).predictions


def missing_speed_imputation(
    spark: SparkSession, data_dir: str, hold_out_every_s: int = 19
) -> DataFrame:
    """Impute missing speeds, holding out and predicting one second in every ``hold_out_every_s`` for validation."""
    is_holdout = F.unix_seconds("timestamp_posicao") % hold_out_every_s == 0
    return speed_imputation.impute_speeds(
        read_bronze(spark, data_dir), is_holdout
    ).predictions


def missing_line_inference(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Infer the line for vehicle-hours without one, and for those from ``cut_off`` onwards for validation."""
    return line_inference.infer_lines(read_silver(spark, data_dir), cut_off).predictions


def arrival_delay_prediction(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return the one-stop-ahead prediction and the actual delay at each timing stop from ``cut_off`` onwards."""
    return arrival_delay.predict_delays(
        call_delays(spark, data_dir), cut_off
    ).predictions


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into five clusters by their morning, midday, evening and night speeds."""
    return zone_clusters.cluster_zones(
        zone_clusters.build_zone_profiles(read_silver(spark, data_dir))
    )


def faulty_tracker_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trackers by an anomaly score over rejects, gaps, position jumps and lag, and report the main symptom."""
    return tracker_faults.score_trackers(
        tracker_faults.count_daily_symptoms(read_bronze(spark, data_dir))
    )
