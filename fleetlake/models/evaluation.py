"""Evaluate model predictions against ground truth and simple baselines."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.sources.workspace import materialize

log = logging.getLogger(__name__)


class EvaluationResult(NamedTuple):
    """Out-of-sample predictions and their evaluation metrics."""

    predictions: DataFrame
    scores: dict[str, float | None]


def mean_absolute_error(
    actual_col: str, predicted_col: ColumnOrName, weight_col: str | None = None
) -> Column:
    """Return an MAE aggregate over rows with a non-null ``actual_col``. The result is null if there are none."""
    error = F.abs(F.col(actual_col) - as_column(predicted_col))
    if weight_col is None:
        return F.avg(error)
    return F.try_divide(
        F.sum(error * F.col(weight_col)),
        F.sum(F.when(error.isNotNull(), F.col(weight_col))),
    )


def evaluate(
    model_name: str, predictions: DataFrame, metrics: Mapping[str, Column]
) -> EvaluationResult:
    """Materialize the predictions, then compute and log the named ``metrics``."""
    predictions = materialize(predictions)
    scores = (
        predictions.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict()
    )
    log.info("%s: %s", model_name, scores)
    return EvaluationResult(predictions, scores)
