"""Streaming alerts for lines with high reject rates and scheduled trips with no position reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.config import DEFAULT_RULES, QualityRules
from fleetlake.functions.clock import (
    MINUTE_S,
    seconds_between,
    slot_start,
    time_slot,
    utc_date,
)
from fleetlake.functions.rules import VALID
from fleetlake.operators.cleaning import assign_routes
from fleetlake.session import cached
from fleetlake.sources.lake import Lake
from fleetlake.sources.table import collect_partition_values
from fleetlake.streaming.state import merge_stream_aggregates

# Window in which a report confirms a departure, in seconds before and after the scheduled time.
_BEFORE_S, _AFTER_S = 300, 600


def reject_alerts(
    bronze: DataFrame,
    lake: Lake,
    rules: QualityRules = DEFAULT_RULES,
    min_reports: int = 20,
    one_in: int = 10,
) -> DataStreamWriter:
    """Maintain reject rates per line and 15-minute window in ``reject_alerts``.

    ``raised`` is true while a window has at least ``min_reports`` reports and a reject rate above ``1 / one_in``.
    """
    key_columns = ["window_start", "id_linha"]

    def merge_aggregates(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        report_count = F.sum("reports")
        reject_count = F.sum("rejected")
        return partials_df.groupBy(*keys, "day").agg(
            report_count.alias("reports"),
            reject_count.alias("rejected"),
            (reject_count / report_count).alias("reject_share"),
            (
                (report_count >= min_reports) & (reject_count * one_in > report_count)
            ).alias("raised"),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        reports_df = (
            assign_routes(batch_df, rules)
            .filter(F.col("data_ingestao").isNotNull())
            .select(
                slot_start("data_ingestao", 15 * MINUTE_S).alias("window_start"),
                "id_linha",
                utc_date("data_ingestao").alias("day"),
                F.lit(1).alias("reports"),
                (F.col("route") != VALID).cast("int").alias("rejected"),
            )
        )
        return merge_aggregates(reports_df, key_columns)

    return merge_stream_aggregates(
        bronze, lake.reject_alerts, key_columns, aggregate_batch, merge_aggregates
    )


def read_active_alerts(lake: Lake) -> DataFrame:
    """Return the reject alerts that have not been cleared by later data."""
    return lake.reject_alerts.read().filter("raised").drop("raised", "day")


def get_trip_departures(timetable: DataFrame) -> DataFrame:
    """Return each trip's first stop that has a scheduled time."""
    first_stop = F.min(
        F.struct("call_seq", "id_linha", "id_veiculo", "planned_at")
    ).alias("call")
    trips_df = (
        timetable.filter(F.col("planned_at").isNotNull())
        .groupBy("trip_id")
        .agg(first_stop)
    )
    return trips_df.select(
        "trip_id", "call.id_linha", "call.id_veiculo", "call.planned_at"
    )


def find_confirmed_departures(
    positions_df: DataFrame,
    trips_df: DataFrame,
    before_s: int = _BEFORE_S,
    after_s: int = _AFTER_S,
) -> DataFrame:
    """Return the departures whose vehicle reported on their line in the confirmation window; some may appear twice.

    Reports are bucketed into time slots as long as the window, so a window covers the end of one slot and the
    start of the next. Only each slot's first and last report need checking, so a trip joins to at most two
    rows regardless of skew in vehicle IDs.
    """
    slot_s = before_s + after_s + 1
    event_time = F.col("timestamp_posicao")
    slots_df = positions_df.groupBy(
        "id_veiculo", "id_linha", time_slot(event_time, slot_s).alias("slot")
    ).agg(F.min(event_time).alias("first_at"), F.max(event_time).alias("last_at"))
    window_slots = F.sequence(
        time_slot("planned_at", slot_s, -before_s),
        time_slot("planned_at", slot_s, after_s),
    )
    first_in_window, last_in_window = (
        seconds_between("planned_at", column).between(-before_s, after_s)
        for column in ("first_at", "last_at")
    )
    return (
        trips_df.withColumn("slot", F.explode(window_slots))
        .join(slots_df, ["id_veiculo", "id_linha", "slot"])
        .filter(first_in_window | last_in_window)
        .select(trips_df.columns)
    )


def silent_trips(
    silver: DataFrame, lake: Lake, timetable: DataFrame
) -> DataStreamWriter:
    """Maintain unconfirmed departures in ``silent_trips``, flagged as ``unassigned`` or ``silent``.

    Flagged and confirmed trips are partitioned by departure date. Each batch moves the trips it confirms to
    ``confirmed_trips``, so a late report clears its trip's flag without rewriting other partitions. On startup,
    flags are rebuilt for the dates whose timetable has changed.
    """
    silent_table = lake.silent_trips
    confirmed_table = lake.confirmed_trips

    def confirm_trips(batch_df: DataFrame, _batch_id: int) -> None:
        epoch_s = F.unix_seconds("timestamp_posicao")
        candidate_days = F.array(
            *(
                utc_date(F.timestamp_seconds(epoch_s + offset_s))
                for offset_s in (-_AFTER_S, _BEFORE_S)
            )
        )
        silent_table.recover()
        unconfirmed_df = silent_table.read(
            collect_partition_values(batch_df, F.explode(candidate_days))
        )
        with cached(
            find_confirmed_departures(batch_df, unconfirmed_df)
            .select("trip_id", "day")
            .distinct()
        ) as confirmed_df:
            if days := collect_partition_values(confirmed_df, "day"):
                with silent_table.swap() as txn:
                    confirmed_table.append(confirmed_df, txn)
                    silent_table.replace_partitions(
                        days,
                        silent_table.read(days).join(
                            confirmed_df, "trip_id", "left_anti"
                        ),
                        txn,
                    )

    silent_table.recover()
    reason = F.when(F.col("id_veiculo").isNull(), "unassigned").otherwise("silent")
    trips_df = get_trip_departures(timetable).withColumns(
        {"reason": reason, "day": utc_date("planned_at")}
    )
    silent_table.replace_changed(
        trips_df.join(confirmed_table.read(), "trip_id", "left_anti")
    )
    return silver.writeStream.foreachBatch(confirm_trips)
