"""Bus flows and travel times between zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import GRID_SIZE
from fleetlake.functions.clock import seconds_between
from fleetlake.functions.geo import is_adjacent_cell, grid_cell
from fleetlake.operators.dedup import get_latest_positions
from fleetlake.operators.grid_graph import (
    encode_cell_id,
    decode_cell_id,
    compute_shortest_paths,
)
from fleetlake.operators.ranking import compute_exact_quantiles
from fleetlake.operators.sequences import (
    sessionize,
    total,
    with_unbounded_neighbour,
    with_previous,
)
from fleetlake.schemas import POSITION_KEY
from fleetlake.sources.workspace import materialize
from fleetlake.tracks.steps import MAX_STEP_S
from fleetlake.zones import CELL_COLUMNS


def _get_positions_with_zone(silver: DataFrame, grid_size: float) -> DataFrame:
    return get_latest_positions(silver, "latitude", "longitude").select(
        *POSITION_KEY, *grid_cell(grid_size)
    )


def compute_zone_flows(silver: DataFrame, grid_size: float = GRID_SIZE) -> DataFrame:
    """Count moves and distinct vehicles per pair of adjacent zones, with each pair's share of the origin's outflow."""
    flows = (
        with_previous(
            _get_positions_with_zone(silver, grid_size), CELL_COLUMNS, MAX_STEP_S
        )
        .filter(is_adjacent_cell("previous"))
        .groupBy(
            F.col("previous.cell_lat").alias("from_lat"),
            F.col("previous.cell_lon").alias("from_lon"),
            F.col("cell_lat").alias("to_lat"),
            F.col("cell_lon").alias("to_lon"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("id_veiculo").alias("vehicles"),
        )
    )
    total_outflow = F.sum("moves").over(Window.partitionBy("from_lat", "from_lon"))
    return flows.withColumn("outflow_share", F.col("moves") / total_outflow)


def compute_zone_travel_times(
    silver: DataFrame, grid_size: float = GRID_SIZE
) -> DataFrame:
    """Compute the shortest bus travel time from the busiest zone to each reachable zone.

    The edge weight between two adjacent zones is the median time from entering the first to entering the
    second.
    """
    zone_visits = materialize(
        sessionize(
            _get_positions_with_zone(silver, grid_size),
            {"positions": total(F.lit(1))},
            CELL_COLUMNS,
            MAX_STEP_S,
        )
    )
    is_transition = is_adjacent_cell("next") & (
        seconds_between("ended_at", "next.started_at") <= MAX_STEP_S
    )
    transitions = with_unbounded_neighbour(
        zone_visits, "next", CELL_COLUMNS, is_transition, time="started_at"
    ).select(
        encode_cell_id().alias("cell"),
        encode_cell_id("next.cell_lat", "next.cell_lon").alias("other"),
        seconds_between("started_at", "next.started_at").alias("seconds"),
    )
    edges = compute_exact_quantiles(
        transitions, ["cell", "other"], "seconds", {"cost": 0.5}
    )
    zone_counts = zone_visits.groupBy(encode_cell_id().alias("cell")).agg(
        F.sum("positions").alias("positions")
    )
    busiest_zone = zone_counts.orderBy(F.desc("positions"), "cell").limit(1)
    return compute_shortest_paths(busiest_zone, edges).select(
        *decode_cell_id("cell"),
        F.col("cost").alias("travel_s"),
        F.col("hops").cast("int")
    )
