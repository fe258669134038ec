"""Silver to Gold: speed by zone, speed by line and day, and daily vehicle statistics."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import format_position_date, position_day
from fleetlake.functions.geo import grid_cell
from fleetlake.functions.speed import mean_speed_from_total, speed_total, round_speed
from fleetlake.schemas import POSITION_COLUMNS
from fleetlake.session import cached, run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.table import Partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldReport:
    """Counts of Silver rows read and Gold rows written by a rebuild."""

    silver_rows: int
    speed_by_zone: int
    speed_by_line_day: int
    vehicle_daily_stats: int


def aggregate_zone_totals(
    silver: DataFrame, grid_size: float, *extra_keys: Column
) -> DataFrame:
    """Compute mergeable partial aggregates per zone and ``extra_keys``."""
    return silver.groupBy(*grid_cell(grid_size), *extra_keys).agg(
        speed_total().alias("speed_total"),
        F.count("velocidade").alias("speeds"),
        F.max("velocidade").alias("top_speed"),
        F.min("velocidade").alias("least_speed"),
        F.count("*").alias("reports"),
    )


def roll_up_by_day(totals: DataFrame) -> DataFrame:
    """Roll up intraday results of ``aggregate_zone_totals`` into one row per zone and day."""
    sums = (F.sum(name).alias(name) for name in ("speed_total", "speeds", "reports"))
    extremes = F.max("top_speed").alias("top_speed"), F.min("least_speed").alias(
        "least_speed"
    )
    return totals.groupBy("cell_lat", "cell_lon", "data_posicao").agg(*sums, *extremes)


def _zone_corner(grid_size: float) -> list[Column]:
    return [
        (F.col(f"cell_{axis}") * float(grid_size)).alias(f"zone_{axis}")
        for axis in ("lat", "lon")
    ]


def _aggregate_speed_by_zone(totals: DataFrame, grid_size: float) -> DataFrame:
    zones = totals.groupBy("cell_lat", "cell_lon").agg(
        mean_speed_from_total(F.sum("speed_total"), F.sum("speeds")).alias(
            "velocidade_media"
        ),
        round_speed(F.max("top_speed")).alias("velocidade_max"),
        round_speed(F.min("least_speed")).alias("velocidade_min"),
        F.sum("reports").alias("total_registros"),
    )
    return zones.select(*_zone_corner(grid_size), "*").drop("cell_lat", "cell_lon")


def with_gold_keys(
    silver: DataFrame, grid_size: float = GRID_SIZE, time_zone: str = "UTC"
) -> DataFrame:
    """Add zone and day join keys in Gold's exact format, so published rows can be joined back to their positions."""
    keyed = silver.select(
        *POSITION_COLUMNS, *grid_cell(grid_size), position_day(time_zone)
    )
    return keyed.select(
        *POSITION_COLUMNS, *_zone_corner(grid_size), format_position_date()
    )


def speed_by_zone(silver: DataFrame, grid_size: float = GRID_SIZE) -> DataFrame:
    """Compute the mean, maximum and minimum speed per grid zone, identified by its south-west corner."""
    return _aggregate_speed_by_zone(aggregate_zone_totals(silver, grid_size), grid_size)


def aggregate_shift_totals(
    silver: DataFrame, *extra_keys: Column | str, time_zone: str = "UTC"
) -> DataFrame:
    """Compute totals per vehicle, line and day. With the line name as an extra key, they feed both daily tables."""
    return silver.groupBy(
        "id_veiculo", "id_linha", position_day(time_zone), *extra_keys
    ).agg(
        speed_total().alias("speed_total"),
        F.count("velocidade").alias("speeds"),
        F.max("velocidade").alias("top_speed"),
        F.count("*").alias("reports"),
    )


def _speed_and_count_aggregates() -> list[Column]:
    mean = mean_speed_from_total(F.sum("speed_total"), F.sum("speeds"))
    return [mean.alias("velocidade_media"), F.sum("reports").alias("total_registros")]


def _aggregate_line_daily(
    shifts: DataFrame, count_fn: Callable[[str], Column] = F.count
) -> DataFrame:
    """Aggregate ``shifts`` by line and day. A non-distinct count suffices if each vehicle appears once per group."""
    grouped = shifts.groupBy("id_linha", "nome_linha", "data_posicao")
    vehicle_count = count_fn("id_veiculo").alias("total_veiculos")
    return grouped.agg(*_speed_and_count_aggregates(), vehicle_count).withColumn(
        "data_posicao", format_position_date()
    )


def _aggregate_vehicle_daily(
    shifts: DataFrame, count_fn: Callable[[str], Column] = F.count
) -> DataFrame:
    grouped = shifts.groupBy("id_veiculo", "data_posicao")
    max_speed = round_speed(F.max("top_speed")).alias("velocidade_max")
    aggregates = (
        *_speed_and_count_aggregates(),
        count_fn("id_linha").alias("total_linhas"),
        max_speed,
    )
    return grouped.agg(*aggregates).withColumn("data_posicao", format_position_date())


def speed_by_line_day(silver: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute mean speed, record count and distinct vehicles per line, line name and calendar day in ``time_zone``."""
    return _aggregate_line_daily(
        aggregate_shift_totals(silver, "nome_linha", time_zone=time_zone)
    )


def vehicle_daily_stats(silver: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute mean and max speed, record count and distinct lines per vehicle and calendar day in ``time_zone``."""
    return _aggregate_vehicle_daily(aggregate_shift_totals(silver, time_zone=time_zone))


def _publish_zones(lake: Lake, grid_size: float) -> int:
    return lake.speed_by_zone.overwrite(
        _aggregate_speed_by_zone(lake.zone_day_totals.read(), grid_size)
    )


def rebuild_zone_table(
    lake: Lake, silver: DataFrame, grid_size: float = GRID_SIZE
) -> tuple[int, int]:
    """Overwrite ``speed_by_zone`` and its underlying daily totals; return the counts of rows read and written."""
    metrics = Observation()
    totals = aggregate_zone_totals(silver, grid_size, position_day()).observe(
        metrics, F.sum("reports").alias("rows")
    )
    rows_read = metrics.get["rows"] if lake.zone_day_totals.overwrite(totals) else 0
    return rows_read, _publish_zones(lake, grid_size)


def publish_zone_table(
    lake: Lake, totals: DataFrame, days: Sequence[Partition] | None, grid_size: float
) -> None:
    """Overwrite the daily zone totals for ``days`` (all if None), then rebuild ``speed_by_zone`` from all totals."""
    lake.zone_day_totals.replace_partitions(days, totals)
    _publish_zones(lake, grid_size)


def refresh_zone_table(
    lake: Lake, days: Sequence[Partition], grid_size: float = GRID_SIZE
) -> None:
    """Incrementally refresh the all-time ``speed_by_zone`` after the given ``days`` have changed in Silver.

    A minimum or maximum cannot be retracted when a row is corrected. The changed days are therefore
    re-aggregated, and the other days contribute their stored totals, one row per zone.
    """
    publish_zone_table(
        lake,
        aggregate_zone_totals(lake.silver.read(days), grid_size, position_day()),
        days,
        grid_size,
    )


def publish_daily_tables(
    lake: Lake, shifts: DataFrame, days: Sequence[Partition] | None
) -> list[int]:
    """Overwrite ``days`` (all if None) of both daily tables from the shift totals; return the row counts written."""
    by_line = _aggregate_line_daily(shifts, F.count_distinct)
    by_vehicle = _aggregate_vehicle_daily(shifts, F.count_distinct)
    return run_concurrently(
        lake.spark,
        partial(lake.speed_by_line_day.replace_partitions, days, by_line),
        partial(lake.vehicle_daily_stats.replace_partitions, days, by_vehicle),
    )


def _write_daily_tables(
    lake: Lake, silver: DataFrame, days: Sequence[Partition] | None
) -> list[int]:
    """Write both daily tables from a single scan of ``silver``."""
    with cached(aggregate_shift_totals(silver, "nome_linha")) as shifts:
        return publish_daily_tables(lake, shifts, days)


def rebuild_daily_tables(lake: Lake, silver: DataFrame) -> list[int]:
    """Overwrite ``speed_by_line_day`` and ``vehicle_daily_stats``; return their row counts."""
    return _write_daily_tables(lake, silver, None)


def refresh_daily_tables(lake: Lake, days: Sequence[Partition]) -> None:
    """Recompute the given ``days`` of both daily tables from Silver, leaving other partitions unchanged."""
    _write_daily_tables(lake, lake.silver.read(days), days)


def rebuild_gold(
    lake: Lake, silver: DataFrame, grid_size: float = GRID_SIZE
) -> GoldReport:
    """Overwrite the three Gold tables with aggregates of ``silver``."""
    zone_counts, daily_counts = run_concurrently(
        lake.spark,
        partial(rebuild_zone_table, lake, silver, grid_size),
        partial(rebuild_daily_tables, lake, silver),
    )
    report = GoldReport(*zone_counts, *daily_counts)
    log.info("rebuilt %s: %s", lake.roots.gold, report)
    return report


def refresh_gold(
    lake: Lake, days: Sequence[Partition], grid_size: float = GRID_SIZE
) -> None:
    """Incrementally refresh the three Gold tables, reading only the given ``days`` from Silver."""
    run_concurrently(
        lake.spark,
        partial(refresh_zone_table, lake, days, grid_size),
        partial(refresh_daily_tables, lake, days),
    )
    log.info("refreshed %d days of %s", len(days), lake.roots.gold)
