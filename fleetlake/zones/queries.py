"""Zone report queries over the Silver history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.inputs import read_silver
from fleetlake.sources.lake import Lake
from fleetlake.zones import congestion, maps, movement


def speed_by_exact_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed by zone using decimal boundaries, and count the positions the floating-point grid misassigns."""
    return maps.compute_speed_by_exact_zone(read_silver(spark, data_dir))


def zone_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed by zone at five grid resolutions for a zoomable map."""
    return maps.build_zone_pyramid(read_silver(spark, data_dir))


def approx_fleet_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a vehicle sketch per zone and day, then estimate daily and overall distinct counts from the sketches."""
    sketches = maps.build_daily_fleet_sketches(read_silver(spark, data_dir))
    return maps.estimate_distinct_vehicles(
        Lake.scratch(spark).fleet_sketches.publish(sketches)
    )


def zone_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's speed by hour of day with its free-flow speed."""
    return congestion.compute_congestion_profile(read_silver(spark, data_dir))


def slowest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest zones per day and the most frequent line in each."""
    return congestion.find_slowest_zones(read_silver(spark, data_dir))


def zone_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a zone was much slower than usual, which may indicate incidents."""
    return congestion.detect_speed_anomalies(read_silver(spark, data_dir))


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent slow cells into connected regions."""
    return congestion.find_congestion_regions(read_silver(spark, data_dir))


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus flows between adjacent zones to show corridors and their directions."""
    return movement.compute_zone_flows(read_silver(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest observed travel times from the busiest zone, for an accessibility map."""
    return movement.compute_zone_travel_times(read_silver(spark, data_dir))
