"""Line-level analytics: name history, speed statistics and coverage overlap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import format_position_date, position_day, utc_hour
from fleetlake.functions.geo import grid_cell
from fleetlake.functions.speed import mean_speed_from_total, speed_total
from fleetlake.sources.workspace import materialize

_GRAINS = {
    "line_day_hour": ("id_linha", "data_posicao", "hour_of_day"),
    "line_day": ("id_linha", "data_posicao"),
    "line": ("id_linha",),
    "day": ("data_posicao",),
    "total": (),
}

# The bitmap for a block of 8 by 8 cells fits in one 64-bit bigint.
_BLOCK_BITS = 3


def build_name_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of line names, using the most frequently reported name for each day."""
    line_window = Window.partitionBy("id_linha").orderBy("data_posicao")
    name_changed = ~F.col("nome_linha").eqNullSafe(
        F.lag("nome_linha").over(line_window)
    )
    return (
        silver.dropna(subset=["id_linha", "nome_linha"])
        .groupBy("id_linha", position_day(), "nome_linha")
        .count()
        .groupBy("id_linha", "data_posicao")
        .agg(
            F.min(F.struct(-F.col("count"), "nome_linha"))["nome_linha"].alias(
                "nome_linha"
            )
        )
        .withColumns(
            {
                "renamed": name_changed.cast("int"),
                "is_last": F.lead("data_posicao").over(line_window).isNull(),
            }
        )
        .withColumn("period", F.sum("renamed").over(line_window))
        .groupBy("id_linha", "period")
        .agg(
            F.min("data_posicao").alias("first_day"),
            F.max("data_posicao").alias("last_day"),
            F.min("nome_linha").alias("nome_linha"),
            F.count("*").alias("observed_days"),
            F.max("is_last").alias("is_current"),
        )
        .drop("period")
    )


def compute_speed_trend(silver: DataFrame) -> DataFrame:
    """Compute each line's daily mean speed, its rolling seven-day mean and the daily mean from a week earlier."""
    daily_totals = silver.groupBy("id_linha", position_day()).agg(
        F.count("*").alias("reports"), F.sum("velocidade").alias("speeds")
    )
    line_window = Window.partitionBy("id_linha").orderBy(F.unix_date("data_posicao"))
    rolling_window = line_window.rangeBetween(-6, 0)
    week_ago_window = line_window.rangeBetween(-7, -7)
    mean_speed = F.col("speeds") / F.col("reports")
    return daily_totals.select(
        "id_linha",
        "data_posicao",
        "reports",
        mean_speed.alias("mean_speed"),
        (
            F.sum("speeds").over(rolling_window) / F.sum("reports").over(rolling_window)
        ).alias("mean_speed_7d"),
        F.count("*").over(rolling_window).alias("days_in_window"),
        F.max(mean_speed).over(week_ago_window).alias("week_ago_speed"),
    ).withColumn("data_posicao", format_position_date())


def compute_speed_rollup(silver: DataFrame) -> DataFrame:
    """Roll up mean speed, reports and distinct vehicles by line, day and hour; ``grain`` names the aggregation level.

    Grouping sets replicate their input once per grain, so positions are pre-aggregated to vehicle-hours.
    """
    dimensions = _GRAINS["line_day_hour"]
    vehicle_hours = silver.groupBy(
        "id_linha",
        position_day(),
        utc_hour("timestamp_posicao").alias("hour_of_day"),
        "id_veiculo",
    ).agg(speed_total().alias("speed_total"), F.count("*").alias("reports"))

    grouping_flags = F.array([F.grouping(name) == 1 for name in dimensions])
    grain_cases = [
        F.when(grouping_flags == F.lit([d not in cols for d in dimensions]), name)
        for name, cols in _GRAINS.items()
    ]
    return (
        vehicle_hours.groupingSets(list(_GRAINS.values()), *dimensions)
        .agg(
            F.coalesce(*grain_cases).alias("grain"),
            mean_speed_from_total(F.sum("speed_total"), F.sum("reports")).alias(
                "velocidade_media"
            ),
            F.sum("reports").alias("total_registros"),
            F.count_distinct("id_veiculo").alias("total_veiculos"),
        )
        .select(
            "grain",
            *dimensions,
            "velocidade_media",
            "total_registros",
            "total_veiculos",
        )
        .withColumn("data_posicao", format_position_date())
    )


def compute_speed_quantiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p15, p50 and p85 speed per line and hour of day, with a relative rank error of up to 1/``accuracy``."""
    quantiles = {"speed_p15": 0.15, "speed_p50": 0.5, "speed_p85": 0.85}
    hourly_stats = silver.groupBy(
        "id_linha", utc_hour("timestamp_posicao").alias("hour_of_day")
    ).agg(
        F.count("*").alias("reports"),
        F.percentile_approx("velocidade", list(quantiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    return hourly_stats.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(quantiles)}
    ).drop("quantiles")


def compute_line_overlap(
    silver: DataFrame,
    min_reports: int = 5,
    grid_size: float = GRID_SIZE,
    num_salts: int = 8,
) -> DataFrame:
    """Find pairs of lines that share grid cells and compute the Jaccard index of the cells they serve.

    A line's cells are packed into one bitmap per block of 64, so the self-join matches two lines once per block
    rather than once per cell. The join key is salted with ``num_salts`` values to reduce skew, because most lines
    pass through the city centre.
    """
    block_size = 2**_BLOCK_BITS
    block_cols = [
        F.shiftright(f"cell_{axis}", _BLOCK_BITS).alias(f"block_{axis}")
        for axis in ("lat", "lon")
    ]
    bit_index = F.col("cell_lat").bitwiseAND(block_size - 1) * block_size + F.col(
        "cell_lon"
    ).bitwiseAND(block_size - 1)
    bitmaps = materialize(
        silver.filter(F.col("id_linha").isNotNull())
        .groupBy(F.col("id_linha").alias("line"), *grid_cell(grid_size))
        .count()
        .filter(F.col("count") >= min_reports)
        .groupBy("line", *block_cols)
        .agg(
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), bit_index.cast("int")
                )
            ).alias("bits")
        )
        .withColumn(
            "cells", F.sum(F.bit_count("bits")).over(Window.partitionBy("line"))
        )
    )

    def suffix_bitmap_columns(suffix: str) -> DataFrame:
        return bitmaps.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("line", "bits", "cells")}
        )

    left = suffix_bitmap_columns("a").withColumn(
        "salt", F.pmod(F.hash("line_a"), F.lit(num_salts))
    )
    right = suffix_bitmap_columns("b").withColumn(
        "salt", F.explode(F.lit(list(range(num_salts))))
    )
    block_overlap = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))
    shared_cells = F.col("shared_cells")
    return (
        left.join(right, ["block_lat", "block_lon", "salt"])
        .filter((F.col("line_a") < F.col("line_b")) & (block_overlap > 0))
        .groupBy("line_a", "line_b", "cells_a", "cells_b")
        .agg(F.sum(block_overlap).alias("shared_cells"))
        .withColumn(
            "jaccard",
            shared_cells / (F.col("cells_a") + F.col("cells_b") - shared_cells),
        )
    )
