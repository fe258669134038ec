"""Congestion metrics by zone and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import (
    HOUR_S,
    format_position_date,
    is_weekend,
    position_day,
    slot_start,
    utc_hour,
)
from fleetlake.functions.geo import grid_cell
from fleetlake.functions.speed import mean_speed_from_total, speed_total
from fleetlake.operators.grid_graph import (
    encode_cell_id,
    decode_cell_id,
    with_connected_component,
)
from fleetlake.operators.joins import null_safe_join
from fleetlake.operators.ranking import compute_exact_quantiles, quantile_rank
from fleetlake.sources.workspace import materialize
from fleetlake.zones import CELL_COLUMNS

# Edges are undirected, so only four of a cell's eight neighbours are needed.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def compute_congestion_profile(
    silver: DataFrame, free_flow_quantile: float = 0.85, grid_size: float = GRID_SIZE
) -> DataFrame:
    """Compute mean speed per zone, day type (weekday or weekend) and hour, and its ratio to the zone's free-flow speed."""
    event_time = F.col("timestamp_posicao")
    speeds = silver.select(
        *grid_cell(grid_size),
        F.when(is_weekend(event_time), "weekend")
        .otherwise("weekday")
        .alias("day_type"),
        utc_hour(event_time).alias("hour_of_day"),
        "velocidade",
    )
    hourly_stats = speeds.groupBy(*CELL_COLUMNS, "day_type", "hour_of_day").agg(
        F.count("*").alias("reports"), F.avg("velocidade").alias("mean_speed")
    )
    zone_baselines = compute_exact_quantiles(
        speeds, CELL_COLUMNS, "velocidade", {"free_flow_speed": free_flow_quantile}
    ).drop("group_rows")
    free_flow_speed = F.col("free_flow_speed")
    ratio = F.when(free_flow_speed > 0, F.col("mean_speed") / free_flow_speed)
    return null_safe_join(hourly_stats, zone_baselines, CELL_COLUMNS).withColumn(
        "speed_ratio", ratio
    )


def find_slowest_zones(
    silver: DataFrame,
    top_n: int = 10,
    min_reports: int = 10,
    grid_size: float = GRID_SIZE,
) -> DataFrame:
    """Return the ``top_n`` slowest zones per day, with the most frequently reported line in each."""
    line_stats = silver.groupBy(position_day(), *grid_cell(grid_size), "id_linha").agg(
        speed_total().alias("speed_total"), F.count("*").alias("reports")
    )
    line_sort_key = F.when(
        F.col("id_linha").isNotNull(), F.struct(-F.col("reports"), "id_linha")
    )
    zone_stats = line_stats.groupBy("data_posicao", *CELL_COLUMNS).agg(
        mean_speed_from_total(F.sum("speed_total"), F.sum("reports")).alias(
            "velocidade_media"
        ),
        F.sum("reports").alias("total_registros"),
        F.min(line_sort_key)["id_linha"].alias("main_line"),
    )
    rank_window = Window.partitionBy("data_posicao").orderBy(
        "velocidade_media", *CELL_COLUMNS
    )
    return (
        zone_stats.filter(F.col("total_registros") >= min_reports)
        .withColumn("slow_rank", F.row_number().over(rank_window))
        .filter(F.col("slow_rank") <= top_n)
        .select(
            format_position_date(),
            "slow_rank",
            *CELL_COLUMNS,
            "velocidade_media",
            "total_registros",
            "main_line",
        )
    )


def detect_speed_anomalies(
    silver: DataFrame,
    ratio_threshold: float = 0.5,
    min_reports: int = 5,
    min_hours: int = 5,
    grid_size: float = GRID_SIZE,
) -> DataFrame:
    """Detect hours when a zone's median speed is below ``ratio_threshold`` times the median of its hourly medians."""
    hour_start = slot_start("timestamp_posicao", HOUR_S).alias("hour_start")
    speeds = silver.select(*grid_cell(grid_size), hour_start, "velocidade")
    hourly_stats = (
        compute_exact_quantiles(
            speeds, [*CELL_COLUMNS, "hour_start"], "velocidade", {"median_speed": 0.5}
        )
        .withColumnRenamed("group_rows", "reports")
        .filter(F.col("reports") >= min_reports)
    )
    # Each zone now has one row per hour, so window partitions do not grow with fleet size.
    zone_window = Window.partitionBy(CELL_COLUMNS)
    is_median = F.row_number().over(
        zone_window.orderBy("median_speed")
    ) == quantile_rank(F.col("hours"), 0.5)
    return (
        hourly_stats.withColumn("hours", F.count("*").over(zone_window))
        .withColumn("middle", F.when(is_median, F.col("median_speed")))
        .withColumn("usual_speed", F.max("middle").over(zone_window))
        .filter(
            (F.col("hours") >= min_hours)
            & (F.col("median_speed") < ratio_threshold * F.col("usual_speed"))
        )
        .drop("hours", "middle")
    )


def find_congestion_regions(
    silver: DataFrame,
    speed_threshold: float = 15.0,
    min_reports: int = 5,
    grid_size: float = GRID_SIZE / 4,
) -> DataFrame:
    """Find cells where most reports are below ``speed_threshold`` and label each with its connected region."""
    slow_cells = materialize(
        silver.groupBy(*grid_cell(grid_size))
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("velocidade") < speed_threshold).alias("slow"),
        )
        .filter(
            (F.col("reports") >= min_reports) & (2 * F.col("slow") > F.col("reports"))
        )
        .withColumn("cell", encode_cell_id())
    )
    neighbour_ids = [
        encode_cell_id(F.col("cell_lat") + d_lat, F.col("cell_lon") + d_lon)
        for d_lat, d_lon in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    edges = slow_cells.select(
        "cell", F.explode(F.array(neighbour_ids)).alias("other")
    ).join(slow_cells.select(F.col("cell").alias("other")), "other", "left_semi")
    cells = with_connected_component(slow_cells, edges)
    regions = cells.groupBy("component").agg(
        F.count("*").alias("region_cells"), F.sum("reports").alias("region_reports")
    )
    return cells.join(regions, "component").select(
        *CELL_COLUMNS,
        "reports",
        *decode_cell_id("component", "region"),
        "region_cells",
        "region_reports",
    )
