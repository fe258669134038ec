"""Infer which line a bus is serving from its positions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import HOUR_S, slot_start
from fleetlake.functions.geo import grid_cell
from fleetlake.models.evaluation import EvaluationResult, evaluate
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.workspace import materialize
from fleetlake.zones import CELL_COLUMNS

_VEHICLE_HOUR_KEYS = ["id_veiculo", "hour_start"]

# Smoothing term: the assumed share of a line's reports in a cell where it has no training data.
_UNSEEN_SHARE = 1e-4


def _argmax_line(score_col: str) -> Column:
    """Return an aggregate for the non-null line with the highest ``score_col``, breaking ties by lowest line id."""
    line = F.col("id_linha")
    return F.min(F.when(line.isNotNull(), F.struct(-F.col(score_col), line)))[
        "id_linha"
    ]


def infer_lines(
    silver: DataFrame,
    cut_off: datetime,
    min_reports: int = 20,
    grid_size: float = GRID_SIZE / 4,
) -> EvaluationResult:
    """Predict the line for each vehicle-hour that has no reported line or starts at or after ``cut_off``.

    The model is naive Bayes over grid cells, trained on rows before ``cut_off`` with a non-null line. Each cell
    is weighted by the square root of its report count so that a long layover does not dominate the trip. A
    vehicle-hour with only unseen cells falls back to the most common line.
    """
    event_time = F.col("timestamp_posicao")
    training = silver.filter((event_time < cut_off) & F.col("id_linha").isNotNull())
    line_cell_counts = materialize(
        training.groupBy("id_linha", *grid_cell(grid_size)).count()
    )
    line_totals = line_cell_counts.groupBy("id_linha").agg(
        F.sum("count").alias("line_reports")
    )
    log_likelihoods = line_cell_counts.join(line_totals, "id_linha").select(
        *CELL_COLUMNS,
        "id_linha",
        F.log1p(F.col("count") / F.col("line_reports") / _UNSEEN_SHARE).alias(
            "evidence"
        )
    )

    positions = silver.withColumn("hour_start", slot_start(event_time, HOUR_S))
    target_hours = materialize(
        positions.groupBy(*_VEHICLE_HOUR_KEYS, "id_linha")
        .count()
        .groupBy(_VEHICLE_HOUR_KEYS)
        .agg(
            F.sum("count").alias("reports"),
            _argmax_line("count").alias("reported_line"),
        )
        .filter(F.col("reports") >= min_reports)
        .filter((F.col("hour_start") >= cut_off) | F.col("reported_line").isNull())
    )
    predicted_lines = (
        positions.groupBy(*_VEHICLE_HOUR_KEYS, *grid_cell(grid_size))
        .count()
        .join(target_hours, _VEHICLE_HOUR_KEYS, "left_semi")
        .join(broadcast_if_small(log_likelihoods), CELL_COLUMNS)
        .groupBy(*_VEHICLE_HOUR_KEYS, "id_linha")
        .agg(F.sum(F.sqrt("count") * F.col("evidence")).alias("score"))
        .groupBy(_VEHICLE_HOUR_KEYS)
        .agg(_argmax_line("score").alias("predicted_line"))
    )
    most_common_line = line_totals.agg(_argmax_line("line_reports")).scalar()
    predictions = target_hours.join(
        predicted_lines, _VEHICLE_HOUR_KEYS, "left"
    ).withColumn("predicted_line", F.coalesce("predicted_line", most_common_line))
    accuracy = F.avg((F.col("predicted_line") == F.col("reported_line")).cast("double"))
    return evaluate("line inference", predictions, {"accuracy": accuracy})
