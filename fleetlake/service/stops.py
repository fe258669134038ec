"""Match positions to stops and derive headways and travel times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, ServiceAreaBounds
from fleetlake.functions.clock import seconds_between, utc_date
from fleetlake.functions.geo import distance_to_m
from fleetlake.functions.rules import is_within_bounds
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.operators.nearby import (
    BUCKET_COLUMNS,
    search_bucket_size,
    explode_nearby_buckets,
    with_bucket,
)
from fleetlake.operators.ranking import compute_exact_quantiles
from fleetlake.operators.sequences import with_previous
from fleetlake.schemas import POSITION_KEY

# A bus within this many metres of a stop is considered to be at the stop.
STOP_RADIUS_M = 150.0

_LINE_STOP_KEY = ["id_linha", "stop_id"]


def filter_located_stops(bus_stops: DataFrame) -> DataFrame:
    """Return the stops with known coordinates."""
    return bus_stops.select("stop_id", "latitude", "longitude").dropna()


def filter_observable_stops(
    bus_stops: DataFrame, box: ServiceAreaBounds = DEFAULT_RULES.box
) -> DataFrame:
    """Return the stops that Silver positions can cover: those inside the service area's bounding box."""
    return filter_located_stops(bus_stops).filter(is_within_bounds(box))


def join_nearby_stops(
    positions: DataFrame, stops: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Join each position to every stop within ``STOP_RADIUS_M``, adding ``stop_id`` and ``stop_distance_m``."""
    bucket_size = search_bucket_size(STOP_RADIUS_M)
    stop_index = explode_nearby_buckets(stops, bucket_size, STOP_RADIUS_M).select(
        *extra_join_keys,
        *BUCKET_COLUMNS,
        "stop_id",
        F.struct("latitude", "longitude").alias("stop")
    )
    return (
        with_bucket(positions, bucket_size)
        .join(broadcast_if_small(stop_index), [*extra_join_keys, *BUCKET_COLUMNS])
        .withColumn("stop_distance_m", distance_to_m("stop"))
        .filter(F.col("stop_distance_m") <= STOP_RADIUS_M)
    )


def match_positions_to_stops(
    silver: DataFrame, line_stops: DataFrame, bus_stops: DataFrame
) -> DataFrame:
    """Match each position to the nearest stop on its line within ``STOP_RADIUS_M``, dropping unmatched positions."""
    stops = (
        line_stops.select(_LINE_STOP_KEY)
        .distinct()
        .join(filter_located_stops(bus_stops), "stop_id")
    )
    return (
        join_nearby_stops(
            get_latest_positions(silver, "latitude", "longitude", "id_linha"),
            stops,
            "id_linha",
        )
        .groupBy(*POSITION_KEY, "id_linha")
        .agg(F.min(F.struct("stop_distance_m", "stop_id"))["stop_id"].alias("stop_id"))
    )


def _find_stop_transitions(stop_positions: DataFrame, max_gap_s: int) -> DataFrame:
    """Return rows where the vehicle was last seen ``gap_s`` earlier at another stop on the line (``from_stop_id``)."""
    return (
        with_previous(stop_positions, _LINE_STOP_KEY, max_gap_s)
        .withColumn("from_stop_id", F.col("previous.stop_id"))
        .filter(
            (F.col("previous.id_linha") == F.col("id_linha"))
            & (F.col("from_stop_id") != F.col("stop_id"))
        )
    )


def compute_headways(stop_positions: DataFrame, max_gap_s: int = 600) -> DataFrame:
    """Compute headways in seconds per line, stop and day, using the previous stop to distinguish directions."""
    group_keys = ["id_linha", "from_stop_id", "stop_id", "service_day"]
    event_time = F.col("timestamp_posicao")
    # Pre-aggregate by second so each window partition has at most one row per second of the day.
    counts_per_second = (
        _find_stop_transitions(stop_positions, max_gap_s)
        .withColumn("service_day", utc_date(event_time))
        .groupBy(*group_keys, event_time)
        .agg(F.count("*").alias("buses"))
    )
    previous_time = F.lag(event_time).over(
        Window.partitionBy(group_keys).orderBy(event_time)
    )
    passages = F.sum("buses")
    zero_if_simultaneous = F.when(F.max("buses") > 1, 0)
    return (
        counts_per_second.withColumn(
            "headway", seconds_between(previous_time, event_time)
        )
        .groupBy(group_keys)
        .agg(
            passages.alias("passages"),
            F.try_divide(
                seconds_between(F.min(event_time), F.max(event_time)), passages - 1
            ).alias("mean_headway_s"),
            F.least(F.min("headway"), zero_if_simultaneous).alias("min_headway_s"),
            F.greatest(F.max("headway"), zero_if_simultaneous).alias("max_headway_s"),
        )
        .filter(F.col("passages") > 1)
    )


def compute_segment_travel_times(
    stop_positions: DataFrame, max_gap_s: int = 600, max_travel_s: int = 1800
) -> DataFrame:
    """Compute the median and 90th percentile time in seconds between arrivals at consecutive stops."""
    is_same_stop = F.struct("previous.id_linha", "previous.stop_id").eqNullSafe(
        F.struct(_LINE_STOP_KEY)
    )
    arrivals = (
        with_previous(stop_positions, _LINE_STOP_KEY, max_gap_s)
        .filter(~is_same_stop)
        .select(*POSITION_KEY, *_LINE_STOP_KEY)
    )
    traversals = _find_stop_transitions(arrivals, max_travel_s).withColumnRenamed(
        "stop_id", "to_stop_id"
    )
    segment_keys = ["id_linha", "from_stop_id", "to_stop_id"]
    quantiles = compute_exact_quantiles(
        traversals,
        segment_keys,
        "gap_s",
        {"median_s": 0.5, "p90_s": 0.9},
        few_values=True,
    )
    return quantiles.withColumnRenamed("group_rows", "traversals")
