"""Silver to Gold service fact tables: lead time, distance, activity hours and punctuality, each maintained by day."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import is_on_utc_dates, utc_date
from fleetlake.service.punctuality import call_delays, punctuality
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.progress import process_changes
from fleetlake.sources.table import Partition
from fleetlake.tracks.duty import activity_hours, compute_lead_times
from fleetlake.tracks.steps import daily_distance


class Planning(NamedTuple):
    """Reference data that punctuality is measured against."""

    timetable: DataFrame
    bus_stops: DataFrame


def publish_lead_times(lake: Lake, silver: DataFrame) -> DataFrame:
    """Overwrite the ``lead_time`` table and return its stored contents."""
    return lake.lead_time.publish(compute_lead_times(silver))


def publish_punctuality(
    lake: Lake, silver: DataFrame, timetable: DataFrame, bus_stops: DataFrame
) -> DataFrame:
    """Overwrite the ``punctuality`` table and return its stored contents."""
    return lake.punctuality.publish(
        punctuality(call_delays(timetable, bus_stops, silver))
    )


def _refresh_vehicle_facts(lake: Lake, days: Sequence[Partition] | None) -> None:
    silver = lake.silver.read(days)
    facts = [
        (lake.lead_time, compute_lead_times(silver, deduplicated=True)),
        (lake.daily_distance, daily_distance(silver, deduplicated=True)),
        (lake.activity_hours, activity_hours(silver)),
    ]
    run_concurrently(
        lake.spark,
        *(partial(table.replace_partitions, days, df) for table, df in facts),
    )


def _with_adjacent_days(day: str) -> list[str]:
    """Return ``day`` and its adjacent days, since a stop scheduled near midnight can be observed on either."""
    return [
        str(date.fromisoformat(day) + timedelta(days=offset)) for offset in (-1, 0, 1)
    ]


def _fingerprint_punctuality_inputs(
    lake: Lake, planning: Planning
) -> dict[Partition, str]:
    """Fingerprint each scheduled day from its timetable rows, the bus stops, and Silver versions within a day of it."""
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    stop_times = planning.timetable.filter(F.col("planned_at").isNotNull())
    daily_checksums = (
        stop_times.groupBy(utc_date("planned_at").cast("string"))
        .agg(checksum)
        .collect()
    )
    stops_checksum = planning.bus_stops.agg(checksum).first()[0]
    versions = lake.silver.versions()
    return {
        day: f"{day_checksum} {stops_checksum} {[versions.get(d) for d in _with_adjacent_days(day)]}"
        for day, day_checksum in daily_checksums
    }


def _refresh_punctuality(
    lake: Lake, planning: Planning, days: Sequence[Partition] | None
) -> None:
    if days is None:
        publish_punctuality(lake, lake.silver.read(), *planning)
        return
    stop_times = planning.timetable.filter(is_on_utc_dates("planned_at", days))
    silver = lake.silver.read(d for day in days for d in _with_adjacent_days(day))
    lake.punctuality.replace_changed(
        punctuality(call_delays(stop_times, planning.bus_stops, silver)), days
    )


def facts_stage(lake: Lake, planning: Planning | None = None) -> None:
    """Refresh the fact tables for days that changed in Silver, including punctuality if ``planning`` is given."""

    def update_vehicle_facts() -> None:
        process_changes(
            lake.silver.versions(),
            lake.facts_progress,
            None,
            partial(_refresh_vehicle_facts, lake),
        )

    def update_punctuality() -> None:
        if planning:
            refresh = partial(_refresh_punctuality, lake, planning)
            process_changes(
                _fingerprint_punctuality_inputs(lake, planning),
                lake.punctuality_progress,
                None,
                refresh,
            )

    run_concurrently(lake.spark, update_vehicle_facts, update_punctuality)
