"""Forecast each zone's hourly mean speed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import HOUR_S, is_weekend, slot_start, utc_hour
from fleetlake.functions.geo import grid_cell
from fleetlake.models.corrections import corrected, fit_mean_correction
from fleetlake.models.evaluation import EvaluationResult, evaluate, mean_absolute_error
from fleetlake.sources.workspace import materialize
from fleetlake.zones import CELL_COLUMNS

# (features, prior_rows) for each correction, from coarse to fine. With prior_rows reports, it is shrunk by half.
_CORRECTIONS = (
    (CELL_COLUMNS, 5),
    (["weekend", "hour_of_day"], 50),
    ([*CELL_COLUMNS, "weekend", "hour_of_day"], 200),
)


def forecast_zone_speeds(
    silver: DataFrame, cut_off: datetime, grid_size: float = GRID_SIZE
) -> EvaluationResult:
    """Train on rows before ``cut_off`` and forecast every zone-hour that has data from then on.

    The forecast is the citywide mean speed plus successive residual corrections for the zone, the hour of a
    weekday or weekend, and their interaction.
    """
    event_time = F.col("timestamp_posicao")
    zone_hours = materialize(
        silver.withColumns(
            {"hour_start": slot_start(event_time, HOUR_S), "past": event_time < cut_off}
        )
        .groupBy(*grid_cell(grid_size), "hour_start", "past")
        .agg(F.count("*").alias("reports"), F.avg("velocidade").alias("actual_speed"))
        .withColumns(
            {"weekend": is_weekend("hour_start"), "hour_of_day": utc_hour("hour_start")}
        )
    )
    reports = F.col("reports")
    actual = F.col("actual_speed")
    city_mean = F.lit(
        zone_hours.filter("past")
        .agg(F.sum(actual * reports) / F.sum(reports))
        .first()[0]
        or 0.0
    )

    zone_hours = zone_hours.withColumn("predicted_speed", city_mean)
    for features, prior_rows in _CORRECTIONS:
        corrections = fit_mean_correction(
            zone_hours.filter("past"),
            features,
            actual - F.col("predicted_speed"),
            reports,
            prior_rows,
        )
        zone_hours = corrected(zone_hours, "predicted_speed", materialize(corrections))

    forecasts = zone_hours.filter(~F.col("past")).select(
        *CELL_COLUMNS, "hour_start", "reports", "actual_speed", "predicted_speed"
    )
    metrics = {
        "error": mean_absolute_error("actual_speed", "predicted_speed", "reports"),
        "error_of_mean": mean_absolute_error("actual_speed", city_mean, "reports"),
    }
    return evaluate("zone speed forecast", forecasts, metrics)
