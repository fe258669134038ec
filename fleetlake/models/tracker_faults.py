"""Score trackers by how far their daily symptom rates deviate from the fleet baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules
from fleetlake.functions.clock import (
    DAY_S,
    HOUR_S,
    ingestion_date,
    position_day,
    seconds_between,
)
from fleetlake.functions.rules import REJECT_ROUTES
from fleetlake.functions.speed import STOPPED_SPEED_THRESHOLD
from fleetlake.operators.cleaning import assign_routes, valid_positions
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.ranking import with_descending_rank
from fleetlake.sources.workspace import materialize
from fleetlake.tracks.steps import MAX_STEP_S, speed_kmh, with_daily_step

SYMPTOMS = (*REJECT_ROUTES, "late", "wrong_clock", "gaps", "leaps", "frozen")

_LATE_THRESHOLD_S = 600
_CLOCK_SKEW_THRESHOLD_S = 30 * DAY_S

# The z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816


def count_daily_symptoms(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count total ``reports`` and the reports with each of the ``SYMPTOMS``, per vehicle and ``day``.

    A report with a missing or implausible timestamp is attributed to its ingestion date.
    """
    lag = seconds_between("timestamp_posicao", "data_ingestao")
    has_clock_skew = ~lag.between(0, _CLOCK_SKEW_THRESHOLD_S)
    day = F.coalesce(
        F.when(has_clock_skew, ingestion_date()), position_day(), ingestion_date()
    )
    report_checks = {name: F.col("route") == name for name in REJECT_ROUTES}
    report_checks |= {
        "late": (lag > _LATE_THRESHOLD_S) & ~has_clock_skew,
        "wrong_clock": has_clock_skew,
    }
    report_counts = (
        assign_routes(bronze, rules)
        .filter(F.col("id_veiculo").isNotNull())
        .groupBy("id_veiculo", day.alias("day"))
        .agg(
            F.count("*").alias("reports"),
            *(F.count_if(check).alias(name) for name, check in report_checks.items()),
        )
    )

    metres, seconds = F.col("step_m"), F.col("step_s")
    step_checks = {
        "gaps": (seconds > MAX_STEP_S) & (seconds <= HOUR_S),
        "leaps": speed_kmh(metres, seconds) > rules.max_speed,
        "frozen": (metres == 0) & (F.col("velocidade") > STOPPED_SPEED_THRESHOLD),
    }
    valid_df = valid_positions(bronze, rules).filter(lag.isNull() | ~has_clock_skew)
    step_counts = (
        with_daily_step(
            get_latest_positions(valid_df, "latitude", "longitude", "velocidade")
        )
        .groupBy("id_veiculo", F.col("data_posicao").alias("day"))
        .agg(*(F.count_if(check).alias(name) for name, check in step_checks.items()))
    )
    return report_counts.join(step_counts, ["id_veiculo", "day"], "left").fillna(
        0, list(step_checks)
    )


def _variance_stabilized_rate(symptom: str) -> Column:
    """Return the arcsine-transformed symptom rate, whose sampling variance is 1/(4 * reports) at any rate."""
    return F.asin(F.sqrt(F.col(symptom) / F.col("reports")))


def score_trackers(
    daily_counts: DataFrame, anomaly_threshold: float = 4.0
) -> DataFrame:
    """Aggregate the output of ``count_daily_symptoms`` to one row per tracker, ranked by ``fault_score``.

    The fleet's median and 90th percentile give each symptom's baseline and spread. This tolerates occasional late
    uploads or trips outside the bounding box, and is robust to a small minority of faulty trackers. Daily rates are
    converted to z-scores that include the sampling variance of low report counts. A day is abnormal if the L2 norm
    of its positive z-scores exceeds ``anomaly_threshold``.

    Faults are persistent, so a tracker's score is the same norm over its mean z-scores, smoothed with one extra
    baseline day. Healthy trackers mostly score below 2. ``main_symptom`` has the highest mean z-score.
    """
    daily_counts = materialize(daily_counts)
    quantiles = daily_counts.agg(
        *(
            F.percentile_approx(_variance_stabilized_rate(name), [0.5, 0.9]).alias(name)
            for name in SYMPTOMS
        )
    ).first()

    def compute_z_score(symptom: str) -> Column:
        median, p90 = quantiles[symptom] or (0.0, 0.0)
        variance = ((p90 - median) / _NORMAL_P90) ** 2 + 0.25 / F.col("reports")
        return (_variance_stabilized_rate(symptom) - median) / F.sqrt(variance)

    z_score_cols = {name: f"{name}_excess" for name in SYMPTOMS}
    l2_norm = F.sqrt(
        sum(
            F.pow(F.greatest(column, F.lit(0.0)), 2) for column in z_score_cols.values()
        )
    )
    symptom_scores = [
        F.struct(F.col(column).alias("excess"), F.lit(name).alias("name"))
        for name, column in z_score_cols.items()
    ]
    trackers = (
        daily_counts.withColumns(
            {column: compute_z_score(name) for name, column in z_score_cols.items()}
        )
        .withColumn("day_score", l2_norm)
        .groupBy("id_veiculo")
        .agg(
            F.count("*").alias("days"),
            F.sum("reports").alias("reports"),
            *(
                (F.sum(name) / F.sum("reports")).alias(f"{name}_share")
                for name in SYMPTOMS
            ),
            *(
                (F.sum(column) / (F.count("*") + 1)).alias(column)
                for column in z_score_cols.values()
            ),
            F.count_if(F.col("day_score") > anomaly_threshold).alias("abnormal_days"),
            F.max(F.struct("day_score", "day"))["day"].alias("worst_day"),
        )
        .withColumn(
            "main_symptom", F.when(l2_norm > 0, F.greatest(*symptom_scores)["name"])
        )
        .withColumn("fault_score", F.round(l2_norm, 3))
        .drop(*z_score_cols.values())
    )
    return with_descending_rank(materialize(trackers), "fault_score", "fault_rank")
