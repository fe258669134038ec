"""Cluster zones by their time-of-day speed profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import utc_hour
from fleetlake.functions.geo import grid_cell
from fleetlake.sources.workspace import materialize
from fleetlake.zones import CELL_COLUMNS

# The UTC hours of each period of the day.
PERIODS = {
    "morning_speed": list(range(6, 10)),
    "midday_speed": list(range(10, 16)),
    "evening_speed": list(range(16, 20)),
    "night_speed": [*range(20, 24), *range(6)],
}

# K-means samples its initial centroids per partition, so reproducible results require fixed partitioning.
_PROFILE_PARTITIONS = 4


def build_zone_profiles(
    silver: DataFrame, min_reports: int = 20, grid_size: float = GRID_SIZE
) -> DataFrame:
    """Compute each zone's mean speed per period, falling back to the zone's overall mean for empty periods."""
    speed = F.col("velocidade")
    period_means = [
        F.coalesce(F.avg(F.when(F.col("hour").isin(hours), speed)), F.avg(speed)).alias(
            name
        )
        for name, hours in PERIODS.items()
    ]
    zones = silver.withColumn("hour", utc_hour("timestamp_posicao")).groupBy(
        *grid_cell(grid_size)
    )
    return (
        zones.agg(*period_means, F.count("*").alias("reports"))
        .filter(F.col("reports") >= min_reports)
        .drop("reports")
    )


def cluster_zones(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` using k-means on the unscaled output of ``build_zone_profiles``. Cluster 0 is the slowest."""
    profiles = materialize(
        profiles.repartition(_PROFILE_PARTITIONS, *CELL_COLUMNS).sortWithinPartitions(
            CELL_COLUMNS
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*PERIODS)))
    # The block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, initSteps=5, maxIter=100, solver="row"
    ).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_speed = sorted(
        range(len(centroids)), key=lambda index: centroids[index].sum()
    )
    cluster_id = F.array_position(F.lit(clusters_by_speed), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, cluster_id.cast("int").alias("cluster_id")
    )
