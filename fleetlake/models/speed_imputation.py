"""Impute missing speeds, which exclude otherwise valid positions from Silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules
from fleetlake.models.corrections import corrected, fit_median_correction
from fleetlake.models.evaluation import EvaluationResult, evaluate, mean_absolute_error
from fleetlake.operators.cleaning import get_on_grid_positions
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.sequences import with_previous_and_next
from fleetlake.schemas import POSITION_KEY
from fleetlake.tracks.steps import MAX_STEP_S, speed_to

_NEIGHBOUR_SIDES = ("previous", "next")
_FEATURES = ["travelled_low", "travelled_high", "reported_low", "reported_high"]


def _add_imputation_features(positions: DataFrame, max_speed: float) -> DataFrame:
    """Add a baseline estimate (``guess``) and the binned ``_FEATURES``, none of which uses the row's own speed.

    Each neighbour provides two signals: the speed implied by the distance and time between the two positions,
    and its reported speed. An unreachable neighbour is ignored, as it is a bad GPS fix or another bus.
    """
    df = with_previous_and_next(
        positions, ["latitude", "longitude", "known_speed"], MAX_STEP_S
    )
    df = df.withColumns({f"{side}_kmh": speed_to(side) for side in _NEIGHBOUR_SIDES})

    def get_valid_speed(side: str, speed_col: str) -> Column:
        return F.when(
            (F.col(f"{side}_kmh") <= max_speed) & (F.col(speed_col) >= 0),
            F.col(speed_col),
        )

    implied = [get_valid_speed(side, f"{side}_kmh") for side in _NEIGHBOUR_SIDES]
    reported = [
        get_valid_speed(side, f"{side}.known_speed") for side in _NEIGHBOUR_SIDES
    ]
    bounds = [
        bound_fn(*speeds)
        for speeds in (implied, reported)
        for bound_fn in (F.least, F.greatest)
    ]
    baseline = F.coalesce(
        *(
            (F.least(*speeds) + F.greatest(*speeds)) / 2
            for speeds in (implied, reported)
        )
    )
    # Square-root binning gives narrow bins near zero speed, where a few km/h are most informative.
    bins = [
        F.coalesce(F.floor(F.sqrt(speed)), F.lit(-1)).alias(name)
        for name, speed in zip(_FEATURES, bounds)
    ]
    return df.select(
        *POSITION_KEY, "actual_speed", "known_speed", baseline.alias("guess"), *bins
    )


def impute_speeds(
    bronze: DataFrame,
    is_holdout: Column | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> EvaluationResult:
    """Impute the missing speed of each otherwise valid position from its neighbouring positions.

    Speeds in rows matching ``is_holdout`` are masked from training and from their neighbours' features, then
    also predicted to compute the evaluation metrics.
    """
    speed = F.col("velocidade")
    candidates = get_on_grid_positions(bronze, rules.box).filter(
        speed.isNull() | (speed <= rules.max_speed)
    )
    positions = get_latest_positions(
        candidates, "latitude", "longitude", "velocidade"
    ).withColumns(
        {
            "actual_speed": speed,
            "known_speed": speed if is_holdout is None else F.when(~is_holdout, speed),
        }
    )
    features_df = _add_imputation_features(positions, rules.max_speed).persist()
    try:
        known_speed = F.col("known_speed")
        mean_speed = F.lit(features_df.agg(F.avg(known_speed)).first()[0] or 0.0)
        baseline_df = features_df.withColumn("guess", F.coalesce("guess", mean_speed))
        corrections = fit_median_correction(
            baseline_df.filter(known_speed >= 0),
            _FEATURES,
            known_speed - F.col("guess"),
            0.25,
            prior_rows=5,
        )
        clamped_speed = F.least(
            F.greatest("guess", F.lit(0.0)), F.lit(float(rules.max_speed))
        )
        predictions = corrected(
            baseline_df.filter(known_speed.isNull()), "guess", corrections
        ).select(*POSITION_KEY, "actual_speed", clamped_speed.alias("predicted_speed"))
        metrics = {
            "error": mean_absolute_error("actual_speed", "predicted_speed"),
            "error_of_mean": mean_absolute_error("actual_speed", mean_speed),
        }
        return evaluate("speed imputation", predictions, metrics)
    finally:
        features_df.unpersist()
