"""Operators on a vehicle's time-ordered rows that never process its whole history in one task.

A shared tracker ID can heavily skew the data, so no window here is partitioned by vehicle alone. Rows are
partitioned into time buckets (the ``lane`` column) of one vehicle and UTC day. At one row per vehicle per second,
a bucket has at most 86,400 rows regardless of fleet size. Sequences that cross midnight are handled by replicating
rows near the boundary into the adjacent bucket, or by a second pass over only the first and last row of each bucket.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.functions.clock import DAY_S, seconds_between, time_slot

_VEHICLE_KEY = ("id_veiculo",)
_TIME_COLUMN = "timestamp_posicao"

# Kept in the output so that downstream operators can reuse the existing partitioning and sort order.
TIME_BUCKET_COLUMN = "lane"


def with_bounded_window_columns(
    df: DataFrame,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    back_s: int = 0,
    ahead_s: int = 0,
    keys: Sequence[str] = _VEHICLE_KEY,
    time: str = _TIME_COLUMN,
) -> DataFrame:
    """Add window columns that look back at most ``back_s`` seconds and ahead at most ``ahead_s`` seconds.

    The window passed to ``build_columns`` is guaranteed to contain all rows in that range, and may contain others.
    """
    buckets = F.sequence(
        time_slot(time, DAY_S, -ahead_s), time_slot(time, DAY_S, back_s)
    )
    window = Window.partitionBy(*keys, TIME_BUCKET_COLUMN).orderBy(time)
    return (
        df.withColumn(TIME_BUCKET_COLUMN, F.explode(buckets))
        .withColumns(dict(build_columns(window)))
        .filter(F.col(TIME_BUCKET_COLUMN) == time_slot(time, DAY_S))
    )


def _if_within_gap(neighbour: Column, max_gap_s: int) -> Column:
    return F.when(
        F.abs(seconds_between(neighbour[_TIME_COLUMN], _TIME_COLUMN)) <= max_gap_s,
        neighbour,
    )


def with_previous(
    positions: DataFrame, columns: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Add ``previous``, the timestamp and ``columns`` of the vehicle's previous row, and ``gap_s``, the time since it.

    Both are null if that row is more than ``max_gap_s`` seconds earlier.
    """
    row = F.struct(_TIME_COLUMN, *columns)
    return (
        with_bounded_window_columns(
            positions,
            lambda window: {"previous": F.lag(row).over(window)},
            back_s=max_gap_s,
        )
        .withColumn("previous", _if_within_gap(F.col("previous"), max_gap_s))
        .withColumn("gap_s", seconds_between(f"previous.{_TIME_COLUMN}", _TIME_COLUMN))
    )


def with_previous_and_next(
    positions: DataFrame, columns: Sequence[str], max_gap_s: int
) -> DataFrame:
    """Add ``previous`` and ``next`` structs, as in ``with_previous``."""
    row = F.struct(_TIME_COLUMN, *columns)

    def build_neighbours(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag(row).over(window), "next": F.lead(row).over(window)}

    neighbours_df = with_bounded_window_columns(
        positions, build_neighbours, back_s=max_gap_s, ahead_s=max_gap_s
    )
    return neighbours_df.withColumns(
        {name: _if_within_gap(F.col(name), max_gap_s) for name in ("previous", "next")}
    )


def with_unbounded_neighbour(
    df: DataFrame,
    direction: str,
    columns: Sequence[str],
    keep: Column,
    time: str = _TIME_COLUMN,
) -> DataFrame:
    """Add the vehicle's ``previous`` or ``next`` row as a column of that name, with no limit on the time gap.

    The neighbour is a struct of ``time`` and ``columns``. Interior rows are resolved within their time bucket.
    Boundary rows, two per day, move to one extra bucket per vehicle and are resolved in a second pass. Only rows
    that satisfy ``keep`` are returned, and few others are shuffled a second time.
    """
    offset_fn, reverse_offset_fn = {
        "previous": (F.lag, F.lead),
        "next": (F.lead, F.lag),
    }[direction]
    window = Window.partitionBy(*_VEHICLE_KEY, TIME_BUCKET_COLUMN).orderBy(time)
    neighbour = offset_fn(F.struct(time, *columns)).over(window)
    is_boundary = F.col(direction).isNull() | F.col("_far_end")
    return (
        df.withColumn(TIME_BUCKET_COLUMN, time_slot(time, DAY_S))
        .withColumns(
            {
                direction: neighbour,
                "_far_end": reverse_offset_fn(time).over(window).isNull(),
            }
        )
        .filter(is_boundary | keep)
        .withColumn(TIME_BUCKET_COLUMN, F.when(~is_boundary, F.col(TIME_BUCKET_COLUMN)))
        .withColumn(direction, F.coalesce(direction, neighbour))
        .filter(keep)
        .drop(TIME_BUCKET_COLUMN, "_far_end")
    )


class Measure(NamedTuple):
    """A session metric: a per-row expression and the aggregate function that merges partial results."""

    of_row: Column
    combine: Callable[[Column], Column]


def total(value: ColumnOrName) -> Measure:
    """Return a measure that sums ``value`` over a session."""
    return Measure(as_column(value), F.sum)


def max_measure(value: ColumnOrName) -> Measure:
    """Return a measure that takes the maximum ``value`` in a session."""
    return Measure(as_column(value), F.max)


def first_measure(value: ColumnOrName) -> Measure:
    """Return a measure that takes ``value`` from a session's first row, even if it is null."""
    return Measure(as_column(value), lambda column: F.min_by(column, "started_at"))


def sessionize(
    df: DataFrame,
    measures: Mapping[str, Measure],
    same: Sequence[str] = (),
    max_gap_s: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Group each vehicle's rows into sessions, splitting when ``same`` columns change or a gap exceeds ``max_gap_s``.

    Returns one row per session with the vehicle, ``same``, ``started_at``, ``ended_at`` and the ``measures``.
    The ``keep`` predicate filters sessions and is applied as early as is safe.
    """
    keep = F.lit(True) if keep is None else keep
    is_boundary = F.col("_open_start") | F.col("_open_end")

    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_VEHICLE_KEY, TIME_BUCKET_COLUMN).orderBy(
            "started_at"
        )
        previous_end = F.lag("ended_at").over(window)
        merge_conditions = [F.lag("_open_end").over(window), F.col("_open_start")]
        merge_conditions += [
            F.lag(name).over(window).eqNullSafe(F.col(name)) for name in same
        ]
        if max_gap_s is not None:
            merge_conditions.append(
                seconds_between(previous_end, "started_at") <= max_gap_s
            )
        flagged = partial_sessions.withColumns(
            {
                "_starts": F.when(reduce(and_, merge_conditions), 0).otherwise(1),
                "_first": previous_end.isNull(),
                "_last": F.lead("started_at").over(window).isNull(),
            }
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # An interior session that merges with no neighbour is final. Filter it now to avoid aggregating every row.
        is_final = (
            ~F.col("_first")
            & (F.col("_starts") == 1)
            & (F.lead("_starts", 1, 0).over(window) == 1)
        )
        return (
            flagged.withColumns(
                {"_number": F.sum("_starts").over(running_window), "_final": is_final}
            )
            .filter(~F.col("_final") | keep)
            .groupBy(*_VEHICLE_KEY, TIME_BUCKET_COLUMN, "_number", *same)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.max("_first").alias("_open_start"),
                F.max("_last").alias("_open_end"),
                *(
                    measure.combine(F.col(name)).alias(name)
                    for name, measure in measures.items()
                ),
            )
        )

    row_sessions = df.select(
        *_VEHICLE_KEY,
        (
            TIME_BUCKET_COLUMN
            if TIME_BUCKET_COLUMN in df.columns
            else time_slot(_TIME_COLUMN, DAY_S).alias(TIME_BUCKET_COLUMN)
        ),
        *same,
        F.col(_TIME_COLUMN).alias("started_at"),
        F.col(_TIME_COLUMN).alias("ended_at"),
        F.lit(True).alias("_open_start"),
        F.lit(True).alias("_open_end"),
        *(measure.of_row.alias(name) for name, measure in measures.items()),
    )
    # Interior sessions are final. Those at a bucket boundary move to one extra bucket per vehicle and are merged there.
    bucket_sessions = (
        merge_sessions(row_sessions)
        .filter(is_boundary | keep)
        .withColumn(TIME_BUCKET_COLUMN, F.when(~is_boundary, F.col(TIME_BUCKET_COLUMN)))
    )
    return (
        merge_sessions(bucket_sessions)
        .filter(keep)
        .select(*_VEHICLE_KEY, *same, "started_at", "ended_at", *measures)
    )


def nearest_in_time(
    asked: DataFrame, seen: DataFrame, keys: Sequence[str], max_gap_s: int
) -> DataFrame:
    """As-of join each distinct ``keys`` and ``at`` in ``asked`` to the nearest ``at`` in ``seen``, as ``nearest_at``.

    Ties resolve to the earlier timestamp, and rows with no match within ``max_gap_s`` are dropped. Both sides are
    unioned into one sorted timeline, so a hot key costs the sum of their row counts rather than the product.
    """
    timeline = (
        asked.select(*keys, "at", F.lit(True).alias("asked"))
        .unionByName(seen.select(*keys, "at", F.lit(False).alias("asked")))
        .groupBy(*keys, "at")
        .agg(F.max("asked").alias("asked"), (~F.min("asked")).alias("seen"))
    )
    observed_at = F.when(F.col("seen"), F.col("at"))

    def build_candidates(window: WindowSpec) -> dict[str, Column]:
        running_frame = (Window.unboundedPreceding, Window.currentRow)
        return {
            "before": F.max(observed_at).over(window.rowsBetween(*running_frame)),
            "after": F.min(observed_at).over(
                window.orderBy(F.desc("at")).rowsBetween(*running_frame)
            ),
        }

    after_is_nearer = seconds_between("at", "after") < seconds_between("before", "at")
    nearest = F.when(after_is_nearer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    return (
        with_bounded_window_columns(
            timeline, build_candidates, max_gap_s, max_gap_s, keys, "at"
        )
        .filter("asked")
        .select(*keys, "at", nearest.alias("nearest_at"))
        .filter(F.abs(seconds_between("at", "nearest_at")) <= max_gap_s)
    )
