"""Live views of the fleet."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.config import DEFAULT_RULES, GRID_SIZE, QualityRules
from fleetlake.functions.clock import (
    DAY_S,
    position_day,
    seconds_between,
    time_slot,
    utc_date,
)
from fleetlake.functions.geo import grid_cell
from fleetlake.operators.cleaning import valid_positions
from fleetlake.schemas import POSITION_KEY, POSITION_VALUES
from fleetlake.sources.lake import Lake
from fleetlake.sources.merge import append_new_rows
from fleetlake.streaming.state import merge_stream_aggregates, publish_complete_output
from fleetlake.zones import CELL_COLUMNS

# An inactivity gap longer than this many seconds ends a duty session.
SESSION_GAP_S = 600


def drop_redeliveries(
    bronze: DataFrame, lake: Lake, rules: QualityRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Deduplicate valid reports and append them to ``distinct_reports``. A correction counts as a new report.

    Duplicates can arrive at any time, so a state store would have to hold the full history. The output table
    already does, so each batch is deduplicated against its matching date partitions instead.
    """

    def append_new_reports(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_rows(
            lake.distinct_reports,
            valid_positions(batch_df, rules).select("*", position_day()),
            POSITION_KEY,
        )

    return bronze.writeStream.foreachBatch(append_new_reports)


def zone_speed_windows(
    silver: DataFrame,
    lake: Lake,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    grid_size: float = GRID_SIZE,
) -> DataStreamWriter:
    """Maintain speed statistics per zone and sliding window in ``zone_speed_windows``."""
    key_columns = ["window_start", *CELL_COLUMNS]

    def merge_aggregates(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return partials_df.groupBy(*keys, "window_end", "day").agg(
            F.sum("reports").alias("reports"),
            (F.sum(F.col("mean_speed") * F.col("reports")) / F.sum("reports")).alias(
                "mean_speed"
            ),
            F.min("min_speed").alias("min_speed"),
            F.max("max_speed").alias("max_speed"),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        speed_columns = (
            F.col("velocidade").alias(f"{stat}_speed")
            for stat in ("mean", "min", "max")
        )
        reports_df = batch_df.select(
            F.window("timestamp_posicao", length, slide),
            *grid_cell(grid_size),
            *speed_columns,
        )
        window_bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        day = utc_date("window.start")
        return merge_aggregates(
            reports_df.withColumns({**window_bounds, "day": day, "reports": F.lit(1)}),
            key_columns,
        )

    return merge_stream_aggregates(
        silver, lake.zone_speed_windows, key_columns, aggregate_batch, merge_aggregates
    )


def last_positions(
    bronze: DataFrame, lake: Lake, rules: QualityRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Maintain each vehicle's latest valid position in ``last_positions``; late reports never replace newer ones.

    The state and table hold one row per vehicle, and nearly all change in every batch, so the table is overwritten.
    """
    latest_position = F.max(
        F.struct("timestamp_posicao", "data_ingestao", *POSITION_VALUES)
    )
    latest_df = (
        valid_positions(bronze, rules)
        .groupBy("id_veiculo")
        .agg(latest_position.alias("newest"), F.count("*").alias("valid_reports"))
        .select("id_veiculo", "newest.*", "valid_reports")
    )
    return publish_complete_output(latest_df, lake.last_positions)


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("reports").alias("reports"),
        F.max("top_speed").alias("top_speed"),
    ]


def _merge_sessions(
    spells: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Merge sessions with the same ``keys`` that overlap or are at most ``max_gap_s`` seconds apart."""
    window_spec = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "opens",
            F.when(
                seconds_between(previous_max_end, "started_at") <= max_gap_s, 0
            ).otherwise(1),
        )
        .withColumn("number", F.sum("opens").over(window_spec))
        .groupBy(*keys, "number")
        .agg(*_session_aggregates())
        .drop("number")
    )


def duty_sessions(
    bronze: DataFrame,
    lake: Lake,
    rules: QualityRules = DEFAULT_RULES,
    max_gap_s: int = SESSION_GAP_S,
) -> DataStreamWriter:
    """Sessionize reports by vehicle and day into ``daily_spells``; use ``read_sessions`` to read the result.

    A late report can merge two sessions at any time, but affects only its own vehicle and day. Reports are
    pre-aggregated into slots of ``max_gap_s`` seconds, so even a skewed vehicle ID sends few rows to its task.
    """
    key_columns = ["id_veiculo", "day"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        event_time = F.col("timestamp_posicao")
        session_columns = {
            "started_at": event_time,
            "ended_at": event_time,
            "reports": F.lit(1),
            "top_speed": F.col("velocidade"),
        }
        reports_df = valid_positions(batch_df, rules).withColumns(
            {**session_columns, "day": utc_date(event_time)}
        )
        return reports_df.groupBy(*key_columns, time_slot(event_time, max_gap_s)).agg(
            *_session_aggregates()
        )

    return merge_stream_aggregates(
        bronze,
        lake.daily_spells,
        key_columns,
        aggregate_batch,
        partial(_merge_sessions, max_gap_s=max_gap_s),
    )


def read_sessions(lake: Lake, max_gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Return all duty sessions, including open ones, merging daily sessions that continue across midnight."""
    sessions_df = lake.daily_spells.read().drop("day")
    is_near_midnight = time_slot("started_at", DAY_S, -max_gap_s) != time_slot(
        "ended_at", DAY_S, max_gap_s
    )
    merged_df = _merge_sessions(
        sessions_df.filter(is_near_midnight), ["id_veiculo"], max_gap_s
    )
    return sessions_df.filter(~is_near_midnight).unionByName(merged_df)
