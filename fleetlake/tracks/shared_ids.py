"""Separate the tracks of buses that share a vehicle ID, such as a tracker's factory default."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, GRID_SIZE
from fleetlake.functions.geo import grid_cell, distance_to_m
from fleetlake.operators.dedup import keep_latest, get_latest_positions
from fleetlake.operators.joins import broadcast_if_small, null_safe_join
from fleetlake.schemas import POSITION_KEY
from fleetlake.sources.table import Table
from fleetlake.sources.workspace import materialize
from fleetlake.tracks.linking import find_chain_starts, link_reports
from fleetlake.tracks.steps import MAX_STEP_S, speed_kmh, with_daily_step

_COORDINATE_COLUMNS = ("latitude", "longitude")
_MOTION_COLUMNS = ("velocidade", "direcao", "id_linha")
_VALUE_COLUMNS = (*_COORDINATE_COLUMNS, *_MOTION_COLUMNS)

# Two GPS fixes in the same second that are farther apart than this cannot both be valid for one bus.
_SAME_LOCATION_RADIUS_M = 200.0


def find_shared_ids(silver: DataFrame, min_jump_ratio: float = 0.02) -> DataFrame:
    """Find vehicle IDs for which sustained GPS jumps make up at least ``min_jump_ratio`` of all steps.

    A single bad fix causes two jumps, out and back, so a jump only counts if its centred nine-step window has at least
    five. Conflicting locations in the same second also count as a jump. Steps across long signal gaps are
    inconclusive and are excluded.
    """
    per_second = silver.groupBy(*POSITION_KEY).agg(
        F.min(F.struct(*_COORDINATE_COLUMNS)).alias("one"),
        F.max(F.struct(*_COORDINATE_COLUMNS)).alias("other"),
    )
    per_second = per_second.select(*POSITION_KEY, "one.*", "other")
    steps = with_daily_step(
        per_second.withColumn(
            "in_two_places", distance_to_m("other") > _SAME_LOCATION_RADIUS_M
        ).drop("other")
    )
    exceeds_max_speed = (
        speed_kmh(F.col("step_m"), F.col("step_s")) > DEFAULT_RULES.max_speed
    )
    is_jump = F.when(F.col("in_two_places"), True).when(
        F.col("step_s") <= MAX_STEP_S, exceeds_max_speed
    )
    rolling_window = (
        Window.partitionBy("id_veiculo", "data_posicao")
        .orderBy("timestamp_posicao")
        .rowsBetween(-4, 4)
    )
    steps = steps.withColumn("leap", is_jump.cast("int")).withColumn(
        "sustained", F.sum("leap").over(rolling_window) >= 5
    )
    jump_ratios = steps.groupBy("id_veiculo").agg(
        F.avg(F.col("leap") * F.col("sustained").cast("int")).alias("share")
    )
    return jump_ratios.filter(F.col("share") >= min_jump_ratio).select("id_veiculo")


def _with_correction_flag(fixes: DataFrame) -> DataFrame:
    match_keys = [*POSITION_KEY, "cell_lat", "cell_lon", *_MOTION_COLUMNS]
    fixes = fixes.select("*", *grid_cell(GRID_SIZE))
    latest_ingestion = fixes.groupBy(match_keys).agg(
        F.max("data_ingestao").alias("latest")
    )
    joined = null_safe_join(fixes, latest_ingestion, match_keys)
    return joined.select(
        *POSITION_KEY,
        *_VALUE_COLUMNS,
        (~F.equal_null("data_ingestao", "latest")).alias("maybe_corrected")
    )


def assign_track_ids(reports: DataFrame) -> DataFrame:
    """Assign a per-bus ``track_id`` to reports with shared vehicle IDs. A track ends when its bus stops reporting.

    Two buses can report in the same second, so the deduplication key includes the coordinates to keep every distinct
    fix. A fix is flagged ``maybe_corrected`` if a row ingested later has the same second, zone, speed, heading and
    line but different coordinates. Each track ID is derived from the track's first fix.
    """
    dedup_keys = [*POSITION_KEY, *_COORDINATE_COLUMNS]
    fixes = _with_correction_flag(
        keep_latest(
            reports.select(*POSITION_KEY, *_VALUE_COLUMNS, "data_ingestao"), dedup_keys
        )
    )
    # The generated IDs are nondeterministic, so materialize them to keep them stable.
    fixes = Table.scratch(
        fixes.withColumn("report", F.monotonically_increasing_id()), "fixes"
    ).read()

    track_id = F.concat_ws(
        "#", "id_veiculo", F.unix_seconds("timestamp_posicao"), *_COORDINATE_COLUMNS
    )
    track_id_lookup = fixes.select(
        F.col("report").alias("first"), track_id.alias("track_id")
    )
    return (
        fixes.join(
            find_chain_starts(link_reports(fixes)),
            F.col("report") == F.col("later"),
            "left",
        )
        .withColumn("first", F.coalesce("earlier", "report"))
        .join(track_id_lookup, "first")
        .select(*POSITION_KEY, *_VALUE_COLUMNS, "track_id", "maybe_corrected")
    )


def split_shared_ids(silver: DataFrame) -> DataFrame:
    """Return positions with a per-bus ``track_id``, which equals the vehicle ID unless ``is_shared`` is true."""
    shared_ids = broadcast_if_small(materialize(find_shared_ids(silver)))
    unshared_positions = get_latest_positions(
        silver.join(shared_ids, "id_veiculo", "left_anti"), *_VALUE_COLUMNS
    ).withColumns(
        {
            "track_id": F.col("id_veiculo"),
            "is_shared": F.lit(False),
            "maybe_corrected": F.lit(False),
        }
    )
    shared_positions = assign_track_ids(
        silver.join(shared_ids, "id_veiculo", "left_semi")
    )
    return unshared_positions.unionByName(
        shared_positions.withColumn("is_shared", F.lit(True))
    )
