"""Track resampling and simplification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.clock import MINUTE_S, position_day, seconds_between, time_slot
from fleetlake.functions.geo import PLANE_X, PLANE_Y
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.sequences import with_previous
from fleetlake.tracks.steps import MAX_STEP_S


def resample(silver: DataFrame, max_gap_s: int = MAX_STEP_S) -> DataFrame:
    """Resample each vehicle's position and speed to whole minutes, interpolating over gaps of up to ``max_gap_s``."""
    numeric_cols = ["latitude", "longitude", "velocidade"]
    value_cols = [*numeric_cols, "id_linha"]
    steps = with_previous(
        get_latest_positions(silver, *value_cols), value_cols, max_gap_s
    )

    # Each position generates the whole minutes in the interval (previous timestamp, current timestamp].
    previous_at = F.col("previous.timestamp_posicao")
    first_minute = (
        F.coalesce(
            time_slot(previous_at, MINUTE_S),
            time_slot("timestamp_posicao", MINUTE_S, shift_s=-1),
        )
        + 1
    )
    last_minute = time_slot("timestamp_posicao", MINUTE_S)
    minutes = steps.filter(first_minute <= last_minute).withColumn(
        "minute", F.explode(F.sequence(first_minute, last_minute))
    )

    minute_at = F.timestamp_seconds(F.col("minute") * MINUTE_S)
    is_interpolated = minute_at != F.col("timestamp_posicao")

    def resample_column(name: str) -> Column:
        value = F.col("previous")[name]
        if name in numeric_cols:
            value += (F.col(name) - value) * (
                seconds_between(previous_at, minute_at) / F.col("gap_s")
            )
        return F.when(is_interpolated, value).otherwise(F.col(name)).alias(name)

    return minutes.select(
        "id_veiculo",
        minute_at.alias("minute_at"),
        *map(resample_column, value_cols),
        is_interpolated.alias("interpolated")
    )


def douglas_peucker(
    points: np.ndarray, is_track_end: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points retained by Douglas-Peucker simplification.

    ``points`` holds complete tracks, concatenated and encoded as complex numbers x + iy. Each vectorised pass splits
    the pending segments of all tracks at once, so few passes are needed.
    """
    keep_mask = is_track_end | np.roll(is_track_end, 1)
    anchors = np.flatnonzero(keep_mask)
    pending = np.flatnonzero(~keep_mask)
    next_anchor = np.searchsorted(anchors, pending)
    start = anchors[next_anchor - 1]
    end = anchors[next_anchor]
    while len(pending):
        chord = points[end] - points[start]
        offset = points[pending] - points[start]
        projection = np.divide(
            offset, chord, out=np.zeros_like(offset), where=chord != 0
        ).real.clip(0, 1)
        distance = np.abs(offset - projection * chord)

        is_segment_start = np.diff(start, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, segment_starts)[segment_ids]
        split = np.minimum.reduceat(
            np.where(distance == max_distance, pending, len(points)), segment_starts
        )[segment_ids]
        exceeds_tolerance = max_distance > tolerance
        keep_mask[split[exceeds_tolerance]] = True

        start = np.where(pending > split, split, start)
        end = np.where(pending < split, split, end)
        is_pending = exceeds_tolerance & (pending != split)
        pending = pending[is_pending]
        start = start[is_pending]
        end = end[is_pending]
    return keep_mask


def simplify(silver: DataFrame, tolerance_m: float = 25.0) -> DataFrame:
    """Return all positions, flagging as ``kept`` those needed to approximate each daily track within ``tolerance_m``.

    Each task processes its tracks in order and buffers only the incomplete one between Arrow batches. The buffer is
    bounded because a track has at most one position per second of its day.
    """

    def simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            is_track_end = table["ends_track"].to_numpy()
            complete_length = np.flatnonzero(is_track_end).max(initial=-1) + 1
            tracks = table[:complete_length]
            buffered = table[complete_length:].to_batches()
            points = tracks["longitude"].to_numpy() * PLANE_X + 1j * (
                tracks["latitude"].to_numpy() * PLANE_Y
            )
            keep_mask = douglas_peucker(
                points, is_track_end[:complete_length], tolerance_m
            )
            yield from tracks.append_column("kept", pa.array(keep_mask)).to_batches()

    track_keys = ["id_veiculo", "data_posicao"]
    time_col = "timestamp_posicao"
    positions = (
        get_latest_positions(silver, "latitude", "longitude")
        .select("*", position_day())
        .withColumn(
            "ends_track",
            F.lead(time_col)
            .over(Window.partitionBy(track_keys).orderBy(time_col))
            .isNull(),
        )
        .sortWithinPartitions(*track_keys, time_col)
        .drop("data_posicao")
    )
    return positions.mapInArrow(
        simplify_batches, StructType(list(positions.schema)).add("kept", "boolean")
    ).drop("ends_track")
