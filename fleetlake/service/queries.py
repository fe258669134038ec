"""Entry points that run the service reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.facts import publish_punctuality
from fleetlake.service import (
    deviation,
    discovery,
    fleet,
    lines,
    matching,
    punctuality,
    stops,
    transfers,
)
from fleetlake.sources.inputs import (
    read_bus_stops,
    read_line_stops,
    read_silver,
    read_timetable,
)
from fleetlake.sources.lake import Lake


def _read_positions_at_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return stops.match_positions_to_stops(
        read_silver(spark, data_dir),
        read_line_stops(spark, data_dir),
        read_bus_stops(spark, data_dir),
    )


def _read_schedule_and_positions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_timetable(spark, data_dir),
        read_bus_stops(spark, data_dir),
        read_silver(spark, data_dir),
    )


def call_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed delay of each timetable call that has a planned time."""
    return punctuality.call_delays(*_read_schedule_and_positions(spark, data_dir))


def punctuality_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish early, on-time and late call counts per vehicle, line and day."""
    timetable = read_timetable(spark, data_dir)
    bus_stops = read_bus_stops(spark, data_dir)
    return publish_punctuality(
        Lake.scratch(spark), read_silver(spark, data_dir), timetable, bus_stops
    )


def trip_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify planned trips (completed, cut short, not seen, etc.) and compute run times for completed trips."""
    return punctuality.classify_trip_outcomes(
        call_delays(spark, data_dir), read_bus_stops(spark, data_dir)
    )


def trip_vehicle_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each planned trip to the vehicle that ran it: the assigned vehicle, a substitute, or no match."""
    return matching.match_trips(*_read_schedule_and_positions(spark, data_dir))


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often planned connections between two lines at a stop are missed because buses run late or early."""
    return transfers.compute_transfer_reliability(
        *_read_schedule_and_positions(spark, data_dir)
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed headways per stop, line, direction and day."""
    return stops.compute_headways(_read_positions_at_stops(spark, data_dir))


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th percentile stop-to-stop travel times for each line."""
    return stops.compute_segment_travel_times(_read_positions_at_stops(spark, data_dir))


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how far vehicles deviate from their line's planned route."""
    segments = deviation.build_planned_segments(
        read_line_stops(spark, data_dir), read_bus_stops(spark, data_dir)
    )
    return deviation.compute_route_deviation(read_silver(spark, data_dir), segments)


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often buses on the same line bunch together."""
    return fleet.compute_bus_bunching(read_silver(spark, data_dir))


def fleet_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent vehicles and total vehicle time per line and day."""
    return fleet.compute_fleet_peak(read_silver(spark, data_dir))


def line_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each line's name history, for reconciling Gold rows split by a rename."""
    return lines.build_name_history(read_silver(spark, data_dir))


def line_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's daily speed with its speed over the past week."""
    return lines.compute_speed_trend(read_silver(spark, data_dir))


def speed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed, report counts and vehicle counts by line, day and hour, with subtotals for dashboards."""
    return lines.compute_speed_rollup(read_silver(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per line and hour of day, to show variation that the mean hides."""
    return lines.compute_speed_quantiles(read_silver(spark, data_dir))


def line_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of lines that serve the same zones, as candidates for merging or a shared bus lane."""
    return lines.compute_line_overlap(read_silver(spark, data_dir))


def stop_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops, terminals and recurring congestion as dense clusters of stationary positions."""
    return discovery.discover_stops(read_silver(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each line's actual route shape in each direction from vehicle positions."""
    return discovery.infer_route_shapes(read_silver(spark, data_dir))
