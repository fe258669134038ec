"""Predict a bus's delay at its next timing stop."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import MINUTE_S
from fleetlake.models.corrections import corrected, fit_median_correction
from fleetlake.models.evaluation import EvaluationResult, evaluate, mean_absolute_error
from fleetlake.sources.workspace import materialize


def _band(seconds: Column) -> Column:
    """Bucket a duration into signed log-scale bins that start one minute wide and double away from zero."""
    return (F.signum(seconds) * F.floor(F.log2(1 + F.abs(seconds) / MINUTE_S))).cast(
        "int"
    )


def predict_delays(delays: DataFrame, cut_off: datetime) -> EvaluationResult:
    """Train on the ``call_delays`` planned before ``cut_off`` and predict the rest from each trip's earlier stops.

    Delays mostly propagate from stop to stop. An outlier relative to the preceding delays tends to revert,
    often because the bus was observed travelling in the opposite direction. The model is therefore the previous
    delay plus a residual correction based on its size and its deviation from the median of the last three delays.
    """
    trip_window = Window.partitionBy("trip_id").orderBy("call_seq")
    previous_delay = F.col("previous_delay_s")
    recent_delays = F.array(
        [F.lag("delay_s", offset, 0).over(trip_window) for offset in (1, 2, 3)]
    )
    examples = materialize(
        delays.filter(F.col("delay_s").isNotNull())
        .withColumns(
            {
                "previous_delay_s": F.lag("delay_s").over(trip_window),
                "usual": F.sort_array(recent_delays)[1],
            }
        )
        .filter(previous_delay.isNotNull())
        .select(
            "call_id",
            "trip_id",
            previous_delay,
            F.col("delay_s").alias("actual_delay_s"),
            previous_delay.cast("double").alias("predicted_delay_s"),
            _band(previous_delay).alias("size"),
            _band(previous_delay - F.col("usual")).alias("surprise"),
            (F.col("planned_at") < cut_off).alias("past"),
        )
    )
    residual = F.col("actual_delay_s") - previous_delay
    corrections = fit_median_correction(
        examples.filter("past"),
        ["size", "surprise"],
        residual,
        resolution=1,
        prior_rows=5,
    )
    predictions = corrected(
        examples.filter(~F.col("past")), "predicted_delay_s", corrections
    )
    metrics = {
        "error": mean_absolute_error("actual_delay_s", "predicted_delay_s"),
        "error_of_timetable": mean_absolute_error("actual_delay_s", F.lit(0)),
        "error_of_previous_delay": mean_absolute_error(
            "actual_delay_s", previous_delay
        ),
    }
    return evaluate(
        "arrival delay", predictions.drop("size", "surprise", "past"), metrics
    )
