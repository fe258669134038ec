"""Incremental Gold refresh from stored hourly aggregates, for streaming jobs.

A micro-batch of a few minutes changes only an hour or two of Silver. Only those hours are re-read; the rest of each
affected day comes from the stored aggregates, which have one row per hour and vehicle or zone.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import functions as F

from fleetlake.functions.clock import (
    HOUR_S,
    epoch_hours_for_date,
    is_in_epoch_hours,
    position_day,
    time_slot,
)
from fleetlake.plans import gold
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.swap import read_table_metadata
from fleetlake.sources.table import Partition


def refresh_gold_by_hour(
    lake: Lake,
    changed_hours: Collection[int],
    since: Mapping[Partition, str],
    grid_size: float,
    days: Sequence[Partition] | None,
) -> None:
    """Refresh Gold for ``days`` (all days if None) by re-aggregating the changed hours of Silver.

    ``since`` maps each Silver partition to its version before the change. A day whose aggregates were not computed
    from that exact version and grid size, for example after a crash or a scheduled run, is re-aggregated in full.
    """
    lake.shift_hours.recover()
    current_versions = lake.silver.versions()
    aggregated_from = read_table_metadata(lake.shift_hours.folder).get("totalled", {})
    refresh_days = list(current_versions) if days is None else days
    stale_days = [
        day
        for day in refresh_days
        if day not in current_versions
        or aggregated_from.get(day) != [since.get(day), grid_size]
    ]
    hours = sorted(
        {
            *changed_hours,
            *(hour for day in stale_days for hour in epoch_hours_for_date(day)),
        }
    )

    silver = lake.silver.read(refresh_days).filter(
        is_in_epoch_hours("timestamp_posicao", hours)
    )
    hour = time_slot("timestamp_posicao", HOUR_S).alias("hour")
    updates = [
        (lake.shift_hours, gold.aggregate_shift_totals(silver, "nome_linha", hour)),
        (
            lake.zone_hours,
            gold.aggregate_zone_totals(silver, grid_size, position_day(), hour),
        ),
    ]
    with lake.shift_hours.swap() as swap:
        writes = []
        for table, totals in updates:
            unchanged_totals = table.read(refresh_days).filter(
                ~F.col("hour").isin(hours)
            )
            writes.append(
                partial(
                    table.replace_partitions,
                    days,
                    totals.unionByName(unchanged_totals),
                    swap,
                )
            )
        run_concurrently(lake.spark, *writes)
        swap.note(
            lake.shift_hours.folder,
            totalled=aggregated_from
            | {day: [current_versions.get(day), grid_size] for day in refresh_days},
        )

    run_concurrently(
        lake.spark,
        partial(gold.publish_daily_tables, lake, lake.shift_hours.read(days), days),
        partial(
            gold.publish_zone_table,
            lake,
            gold.roll_up_by_day(lake.zone_hours.read(days)),
            days,
            grid_size,
        ),
    )
