"""Row counts dropped by the quality rules, overall and per vehicle, and their impact on the metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules, ServiceAreaBounds
from fleetlake.functions.rules import REJECT_ROUTES, ROUTES, VALID, route_counts
from fleetlake.operators.cleaning import (
    get_on_grid_positions,
    assign_routes,
    apply_position_schema,
    valid_positions,
)
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.ranking import with_descending_rank
from fleetlake.schemas import POSITION_KEY
from fleetlake.sources.workspace import materialize

SPEED_LIMITS = (60, 80, 100, 120, 150)


def _aggregate_route_totals(
    bronze: DataFrame, rules: QualityRules, *group_cols: str
) -> DataFrame:
    """Count rows per route, total ``reports`` and ``silver_rows`` (distinct valid keys) in a single scan."""
    valid_time = F.when(F.col("route") == VALID, F.col("timestamp_posicao")).alias(
        "valid_time"
    )
    count_cols = [f"{route}_rows" for route in ROUTES]
    return (
        assign_routes(bronze, rules)
        .groupBy("id_veiculo", valid_time)
        .agg(*route_counts())
        .groupBy(*group_cols)
        .agg(
            F.count("valid_time").alias("silver_rows"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
        )
        .withColumns(
            {
                "reports": sum(map(F.col, count_cols)),
                "duplicate_rows": F.col("valid_rows") - F.col("silver_rows"),
            }
        )
    )


def stage_counts(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return a single row that reconciles the row counts at each stage from Bronze to Silver."""
    clean_rows = F.col("reports") - F.col("incomplete_rows")
    return _aggregate_route_totals(bronze, rules).select(
        F.col("reports").alias("bronze_rows"),
        clean_rows.alias("clean_rows"),
        (clean_rows - F.col("off_grid_rows")).alias("on_grid_rows"),
        "off_grid_rows",
        "null_speed_rows",
        "speed_outlier_rows",
        "valid_rows",
        "duplicate_rows",
        "silver_rows",
    )


def build_vehicle_scorecard(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count each vehicle's rejected rows by route and rank vehicles by reject share. Ties get the same rank."""
    reject_cols = [f"{route}_rows" for route in REJECT_ROUTES]
    reject_share = (sum(map(F.col, reject_cols)) / F.col("reports")).alias(
        "reject_share"
    )
    vehicle_totals = _aggregate_route_totals(bronze, rules, "id_veiculo")
    vehicle_totals = vehicle_totals.select(
        "id_veiculo", "reports", *reject_cols, "duplicate_rows", reject_share
    )
    return with_descending_rank(
        materialize(vehicle_totals), "reject_share", "reject_rank"
    )


def measure_cleaning_impact(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each line's row count and mean speed before and after cleaning and deduplication."""
    speed = F.col("velocidade")
    raw = apply_position_schema(bronze.drop("timestamp_posicao")).select(
        "id_linha", F.nanvl(speed, F.lit(None)).alias("raw")
    )
    trusted = get_latest_positions(
        valid_positions(bronze, rules), "velocidade", "id_linha"
    )
    combined = raw.unionByName(
        trusted.select("id_linha", speed.alias("trusted")), allowMissingColumns=True
    )
    return combined.groupBy("id_linha").agg(
        F.count_if(F.col("trusted").isNull()).alias("raw_rows"),
        F.avg("raw").alias("raw_mean"),
        F.count("trusted").alias("trusted_rows"),
        F.avg("trusted").alias("trusted_mean"),
    )


def sweep_speed_limits(
    bronze: DataFrame,
    limits: Sequence[int] = SPEED_LIMITS,
    bounds: ServiceAreaBounds = DEFAULT_RULES.box,
) -> DataFrame:
    """Compute Silver's row count and mean speed for each candidate speed limit.

    Deduplication can keep a different version of a key under each limit. One aggregation selects them all, so
    Bronze is read and shuffled once regardless of the number of limits.
    """
    speed = F.col("velocidade")
    version = F.struct("data_ingestao", "latitude", "longitude", "velocidade")
    key_aggs = [F.count("*").alias("rows")]
    limit_aggs = []
    for index, limit in enumerate(limits):
        valid_count_col = f"valid_{index}"
        latest_speed_col = f"winner_{index}"
        key_aggs.append(F.count_if(speed <= limit).alias(valid_count_col))
        key_aggs.append(
            F.max(F.when(speed <= limit, version))["velocidade"].alias(latest_speed_col)
        )
        limit_aggs.append(
            F.struct(
                F.lit(limit).alias("max_speed"),
                F.coalesce(F.sum(valid_count_col), F.lit(0)).alias("valid_rows"),
                F.coalesce(
                    F.sum(F.col("rows") - F.col(valid_count_col)), F.lit(0)
                ).alias("outlier_rows"),
                F.count(latest_speed_col).alias("silver_rows"),
                F.avg(latest_speed_col).alias("mean_speed"),
            )
        )
    key_stats = (
        get_on_grid_positions(bronze, bounds)
        .filter(speed.isNotNull())
        .groupBy(*POSITION_KEY)
        .agg(*key_aggs)
    )
    return key_stats.agg(F.array(limit_aggs).alias("limits")).select(F.inline("limits"))
