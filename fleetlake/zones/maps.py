"""Speed and vehicle count aggregates per zone, for maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import format_position_date, position_day
from fleetlake.functions.geo import cell_index, exact_cell_index, grid_cell
from fleetlake.functions.speed import mean_speed_from_total, mean_speed, speed_total
from fleetlake.zones import CELL_COLUMNS


def compute_speed_by_exact_zone(
    silver: DataFrame, grid_size: float = GRID_SIZE
) -> DataFrame:
    """Compute mean speed per zone using exact decimal boundaries, and count rows the published grid assigns elsewhere."""
    axes = dict(zip(CELL_COLUMNS, ("latitude", "longitude")))
    lat_mismatch, lon_mismatch = (
        F.col(cell) != cell_index(axis, grid_size) for cell, axis in axes.items()
    )
    return (
        silver.withColumns(
            {cell: exact_cell_index(axis, grid_size) for cell, axis in axes.items()}
        )
        .groupBy(CELL_COLUMNS)
        .agg(
            mean_speed().alias("velocidade_media"),
            F.count("*").alias("total_registros"),
            F.count_if(lat_mismatch | lon_mismatch).alias("misplaced_rows"),
        )
    )


def build_zone_pyramid(
    silver: DataFrame, base_grid_size: float = GRID_SIZE / 4, levels: int = 5
) -> DataFrame:
    """Aggregate speed, report count and distinct vehicles per zone, doubling the cell size at each level.

    Doubling is exact in floating point, so cells nest. Positions are therefore aggregated once, by finest
    cell and vehicle, and rolled up to the coarser levels.
    """
    base_stats = silver.groupBy(*grid_cell(base_grid_size), "id_veiculo").agg(
        speed_total().alias("speed_total"), F.count("*").alias("reports")
    )
    level_cell_cols = [
        F.call_function("shiftright", F.col(name), F.col("grid_level")).alias(name)
        for name in CELL_COLUMNS
    ]
    return (
        base_stats.withColumn("grid_level", F.explode(F.lit(list(range(levels)))))
        .groupBy("grid_level", *level_cell_cols)
        .agg(
            mean_speed_from_total(F.sum("speed_total"), F.sum("reports")).alias(
                "velocidade_media"
            ),
            F.sum("reports").alias("total_registros"),
            F.count_distinct("id_veiculo").alias("total_veiculos"),
        )
    )


def build_daily_fleet_sketches(
    silver: DataFrame, grid_size: float = GRID_SIZE, precision: int = 14
) -> DataFrame:
    """Count reports and build a HyperLogLog sketch of vehicle IDs per zone and day.

    At the default precision, a sketch takes at most 16 kB and has about 1% error. IDs are hashed first because the
    sketch would ignore an empty ID.
    """
    # Pre-aggregate with a hash aggregation to reduce the input to the slower, sort-based sketch aggregation.
    vehicle_groups = silver.groupBy(
        *grid_cell(grid_size), position_day(), F.xxhash64("id_veiculo").alias("vehicle")
    )
    return (
        vehicle_groups.count()
        .groupBy(*CELL_COLUMNS, "data_posicao")
        .agg(
            F.sum("count").alias("reports"),
            F.hll_sketch_agg("vehicle", precision).alias("vehicles"),
        )
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per zone and day, plus a rollup across all days marked by a null date."""
    period_totals = sketches.groupBy(CELL_COLUMNS).agg(
        F.sum("reports").alias("reports"), F.hll_union_agg("vehicles").alias("vehicles")
    )
    return sketches.unionByName(period_totals, allowMissingColumns=True).select(
        *CELL_COLUMNS,
        format_position_date(),
        "reports",
        F.hll_sketch_estimate("vehicles").alias("approx_vehicles")
    )
