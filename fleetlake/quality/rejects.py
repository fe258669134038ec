"""Root cause analysis of rejected positions, to decide between repairing trackers and relaxing the rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules, ServiceAreaBounds
from fleetlake.functions.clock import ingestion_date, seconds_between
from fleetlake.functions.geo import haversine_m
from fleetlake.functions.rules import is_within_bounds, too_fast
from fleetlake.operators.cleaning import (
    clean_positions,
    get_on_grid_positions,
    split_by_bounding_box,
)
from fleetlake.operators.dedup import deduplicate_by_key
from fleetlake.operators.sequences import with_previous_and_next
from fleetlake.schemas import POSITION_KEY
from fleetlake.tracks.steps import MAX_STEP_S, speed_kmh, speed_to


def _off_grid_cause(bounds: ServiceAreaBounds, margin: float) -> Column:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    no_fix = (
        F.isnan(latitude) | F.isnan(longitude) | ((latitude == 0) & (longitude == 0))
    )
    wrong_sign = (
        is_within_bounds(bounds, -latitude)
        | is_within_bounds(bounds, latitude, -longitude)
        | is_within_bounds(bounds, -latitude, -longitude)
    )
    return (
        F.when(no_fix, "no_fix")
        .when(is_within_bounds(bounds.widened(margin)), "near_box")
        .when(is_within_bounds(bounds, longitude, latitude), "swapped")
        .when(wrong_sign, "wrong_sign")
        .otherwise("far_off")
    )


def summarize_quarantine_causes(
    bronze: DataFrame,
    bounds: ServiceAreaBounds = DEFAULT_RULES.box,
    margin: float = 0.05,
) -> DataFrame:
    """Count off-grid rows and their distinct vehicles per ingestion date and ``cause``.

    ``no_fix`` is NaN or (0, 0). ``near_box`` is within ``margin`` degrees of the bounding box and is probably real.
    ``swapped`` and ``wrong_sign`` fall inside the box once that error is corrected. Anything else is ``far_off``.
    """
    _, off_grid = split_by_bounding_box(clean_positions(bronze), bounds)
    return off_grid.groupBy(
        ingestion_date(), _off_grid_cause(bounds, margin).alias("cause")
    ).agg(
        F.count("*").alias("reports"), F.count_distinct("id_veiculo").alias("vehicles")
    )


def classify_speed_outliers(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES, tolerance: float = 0.25
) -> DataFrame:
    """Classify the latest over-limit version of each position by comparing it with the adjacent GPS fixes.

    ``track_kmh`` is the lower of the speeds implied by the previous and next fixes, so one bad neighbour does not
    inflate it. The ``verdict`` is ``sensor_glitch`` if that is within the limit and clearly below the reported speed.

    It is ``track_agrees`` only if the neighbours are consistent with the position and with each other: the implied
    speeds of both steps and of the direct path between the neighbours are within ``tolerance`` of the reported speed,
    and both neighbours report at least half of it. This excludes jumps between buses that share an ID. Anything else
    is ``unknown``.
    """
    fix_cols = ["latitude", "longitude", "velocidade"]
    flagged_positions = get_on_grid_positions(bronze, rules.box).select(
        *POSITION_KEY,
        *fix_cols,
        "data_ingestao",
        F.coalesce(too_fast(rules.max_speed), F.lit(False)).alias("is_outlier")
    )
    positions = deduplicate_by_key(
        flagged_positions, POSITION_KEY, ["is_outlier", "data_ingestao", *fix_cols]
    )

    reported_kmh = F.col("velocidade")
    track_kmh = F.least(speed_to("previous"), speed_to("next"))
    direct_kmh = speed_kmh(
        haversine_m(
            "previous.latitude", "previous.longitude", "next.latitude", "next.longitude"
        ),
        seconds_between("previous.timestamp_posicao", "next.timestamp_posicao"),
    )
    min_kmh = (1 - tolerance) * reported_kmh
    max_kmh = (1 + tolerance) * reported_kmh
    track_agrees = direct_kmh.between(min_kmh, max_kmh)
    for neighbour in ("previous", "next"):
        track_agrees &= speed_to(neighbour).between(min_kmh, max_kmh) & (
            F.col(neighbour)["velocidade"] >= reported_kmh / 2
        )
    verdict = F.when(track_agrees, "track_agrees").when(
        (track_kmh <= rules.max_speed) & (track_kmh < min_kmh), "sensor_glitch"
    )
    return (
        with_previous_and_next(positions, fix_cols, MAX_STEP_S)
        .filter("is_outlier")
        .select(
            *POSITION_KEY,
            "velocidade",
            track_kmh.alias("track_kmh"),
            verdict.otherwise("unknown").alias("verdict")
        )
    )
