"""Data delivery reports: ingestion lag, duplicates, partition distribution and high-volume vehicle ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import (
    format_position_date,
    ingestion_date,
    position_day,
    seconds_between,
)
from fleetlake.operators.cleaning import (
    clean_positions,
    label_raw_positions,
    apply_position_schema,
)
from fleetlake.operators.joins import null_safe_join
from fleetlake.operators.ranking import compute_exact_quantiles
from fleetlake.schemas import POSITION_KEY, POSITION_VALUES


def summarize_partition_days(bronze: DataFrame) -> DataFrame:
    """Summarize Bronze volume per partition and position day. Requires the ``data_particao`` column."""
    return (
        label_raw_positions(bronze)
        .withColumn("timestamp_posicao", F.col("position_time"))
        .groupBy("data_particao", position_day())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id_veiculo").alias("vehicles"),
            F.min("data_ingestao").alias("first_ingested"),
            F.max("data_ingestao").alias("last_ingested"),
        )
        .withColumn("data_posicao", format_position_date())
    )


def compute_ingestion_lag(bronze: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Compute exact quantiles of the lag in seconds from event time to ingestion time, per ingestion date."""
    lag = F.col("lag_s")
    lags = (
        apply_position_schema(bronze)
        .select(
            ingestion_date(),
            seconds_between("timestamp_posicao", "data_ingestao").alias("lag_s"),
        )
        .filter(lag.isNotNull())
    )
    probabilities = {
        "lag_p50_s": 0.5,
        "lag_p95_s": 0.95,
        "lag_p99_s": 0.99,
        "lag_max_s": 1.0,
    }
    # Start from the same per-value counts as the quantiles, so that Spark scans Bronze only once.
    outlier_counts = (
        lags.groupBy("data_particao", "lag_s")
        .count()
        .groupBy("data_particao")
        .agg(
            F.sum(F.when(lag > late_after_s, F.col("count")).otherwise(0)).alias(
                "late_reports"
            ),
            F.sum(F.when(lag < 0, F.col("count")).otherwise(0)).alias("future_reports"),
        )
    )
    quantiles = compute_exact_quantiles(lags, ["data_particao"], "lag_s", probabilities)
    return null_safe_join(
        quantiles.withColumnRenamed("group_rows", "reports"),
        outlier_counts,
        ["data_particao"],
    )


def classify_duplicates(bronze: DataFrame) -> DataFrame:
    """Classify each duplicated key as ``copy`` (identical values), ``corrected`` or ``ambiguous``.

    A key is ambiguous if several of its variants tie on the latest ingestion time. The maximum and minimum
    variants at that time then differ, so two aggregates are enough to detect the tie.
    """
    variants = (
        clean_positions(bronze)
        .groupBy(*POSITION_KEY, *POSITION_VALUES)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("data_ingestao").alias("first_ingested"),
            F.max("data_ingestao").alias("last_ingested"),
        )
    )
    values = F.struct(*POSITION_VALUES).alias("values")
    newest_first = [F.col("last_ingested").isNull(), -F.unix_micros("last_ingested")]
    max_latest_variant = F.max(F.struct("last_ingested", values))["values"]
    min_latest_variant = F.min(F.struct(*newest_first, values))["values"]
    kind = (
        F.when(F.count("*") == 1, "copy")
        .when(max_latest_variant != min_latest_variant, "ambiguous")
        .otherwise("corrected")
    )
    return (
        variants.groupBy(*POSITION_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("variants"),
            kind.alias("kind"),
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
        )
        .filter(F.col("deliveries") > 1)
    )


def find_heavy_reporters(bronze: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the vehicle ids that account for at least ``1 / one_in`` of all reports (heavy hitters).

    Counting per id shuffles one row per id and task, no more than a frequent-items sketch would, so
    ``approx_reports`` is the exact count.
    """
    report_count = F.col("approx_reports")
    vehicle_counts = (
        bronze.dropna(subset="id_veiculo")
        .groupBy("id_veiculo")
        .agg(F.count("*").alias("approx_reports"))
    )
    return vehicle_counts.withColumn(
        "total_reports", vehicle_counts.agg(F.sum(report_count)).scalar()
    ).filter(report_count * one_in >= F.col("total_reports"))
