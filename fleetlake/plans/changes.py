"""Change data feed for Silver merges, and SCD Type 2 version history for positions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import is_on_utc_dates, position_day
from fleetlake.operators.arrivals import IncomingBatch
from fleetlake.operators.dedup import deduplicate_by_key, keep_latest
from fleetlake.schemas import POSITION_COLUMNS, POSITION_KEY, POSITION_VALUES


def get_upsert_rows(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming positions that a merge would upsert, each with the ``stored`` row it replaces, if any.

    Only the days present in ``incoming`` are read from Silver. Both sides are deduplicated on the join key,
    so the join needs no additional shuffle.
    """
    batch = IncomingBatch(incoming, position_day(), POSITION_KEY)
    if "data_posicao" in silver.columns:
        day_filter = F.col("data_posicao").isin(
            [F.lit(day).cast("date") for day in batch.days]
        )
    else:
        day_filter = is_on_utc_dates("timestamp_posicao", batch.days)
    version = F.struct("data_ingestao", *POSITION_VALUES)
    stored = keep_latest(
        batch.contested(silver.filter(day_filter)).select(*POSITION_COLUMNS)
    )
    return (
        keep_latest(incoming)
        .join(
            stored.select(*POSITION_KEY, version.alias("stored")),
            list(POSITION_KEY),
            "left",
        )
        .filter(F.col("stored").isNull() | (version > F.col("stored")))
        .withColumn(
            "change_type",
            F.when(F.col("stored").isNull(), "insert").otherwise("update"),
        )
    )


def build_change_feed(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the inserts and updates from merging valid ``incoming`` rows, excluding unchanged redeliveries."""
    is_update = F.col("change_type") == "update"
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
        for name in POSITION_VALUES
    ]
    return (
        get_upsert_rows(silver, incoming)
        .select(
            *POSITION_KEY,
            "change_type",
            F.when(is_update, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.col("stored.velocidade").alias("old_velocidade"),
            F.col("velocidade").alias("new_velocidade"),
            "data_ingestao",
        )
        .filter(~is_update | (F.col("changed_columns") != ""))
    )


def build_version_history(positions: DataFrame) -> DataFrame:
    """Return every distinct version of each position, valid from its ingestion time until the next version's.

    Rows are deduplicated before the versions are ordered, so a key has at most one row per ingestion batch.
    """
    deduplicated = deduplicate_by_key(
        positions, [*POSITION_KEY, "data_ingestao"], POSITION_VALUES
    )
    window = Window.partitionBy(*POSITION_KEY).orderBy("data_ingestao")
    values = F.struct(*POSITION_VALUES)
    return (
        deduplicated.withColumn("opens", ~values.eqNullSafe(F.lag(values).over(window)))
        .filter("opens")
        .select(
            *POSITION_KEY,
            F.row_number().over(window).alias("version_no"),
            *POSITION_VALUES,
            F.col("data_ingestao").alias("valid_from"),
            F.lead("data_ingestao").over(window).alias("valid_to"),
        )
    )


def as_of(history: DataFrame, timestamp: Column | datetime) -> DataFrame:
    """Return the versions from ``build_version_history`` that were current at the given ingestion time."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    return history.filter(
        has_started & (F.col("valid_to").isNull() | (F.col("valid_to") > timestamp))
    )
