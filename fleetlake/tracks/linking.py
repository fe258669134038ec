"""Link the interleaved reports of buses that share a vehicle ID into per-bus chains.

Candidate links come from an equi-join on vehicle ID, time slot and grid cell. All later steps are keyed by report,
so no task has to hold a whole hour or line for one ID, and the result is independent of partitioning.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES
from fleetlake.functions.geo import planar_coordinates
from fleetlake.sources.table import Table
from fleetlake.tracks.steps import MAX_STEP_S

# Expected range of the reporting interval while a tracker has a signal.
_MIN_INTERVAL_S = 15
_MAX_INTERVAL_S = 70

# Dead-reckoning error tolerance: fixed GPS noise plus drift per second.
_NOISE_M = 60.0
_DRIFT_M_PER_S = 8.0

# Cost multiplier that penalises links between reports on different lines.
_CROSS_LINE_COST_FACTOR = 10.0
_MIN_CROSS_LINE_COST = _NOISE_M / 2 * _MIN_INTERVAL_S * _CROSS_LINE_COST_FACTOR


def _materialize_to_scratch(rows: DataFrame) -> DataFrame:
    return Table.scratch(rows, "links").read()


def _with_motion_state(reports: DataFrame) -> DataFrame:
    """Compute each report's epoch second, planar position and velocity. Velocity is zero without a valid heading."""
    speed = F.greatest("velocidade", F.lit(0.0)) / 3.6
    heading = F.when(F.col("direcao").between(0, 360), F.radians("direcao"))
    return reports.select(
        "id_veiculo",
        "report",
        F.unix_seconds("timestamp_posicao").alias("second"),
        *planar_coordinates(),
        speed.alias("speed"),
        F.coalesce(speed * F.sin(heading), F.lit(0.0)).alias("vx"),
        F.coalesce(speed * F.cos(heading), F.lit(0.0)).alias("vy"),
        heading.isNotNull().cast("int").alias("headed"),
        "id_linha",
    )


def _explode_trajectory_cells(
    rows: DataFrame, side: str, seconds: int, margin_m: Column, cell_size_m: int
) -> DataFrame:
    """Explode each report into the grid cells within ``margin_m`` of its path projected over ``seconds``.

    The range is capped at one cell in each direction from the report's own cell.
    """
    report = F.col(side)
    for axis in "xy":
        displacement = report[f"v{axis}"] * seconds
        below_m, above_m = (
            F.least(F.greatest(metres, F.lit(0)) + margin_m, F.lit(cell_size_m))
            for metres in (-displacement, displacement)
        )
        cells = F.sequence(
            F.floor((report[axis] - below_m) / cell_size_m),
            F.floor((report[axis] + above_m) / cell_size_m),
        )
        rows = rows.select("*", F.posexplode(cells).alias(f"{side}_place_{axis}", axis))
    return rows


def _find_candidate_links(
    ends: DataFrame, starts: DataFrame, max_gap_s: int
) -> DataFrame:
    """Find plausible links from an ``earlier`` report in ``ends`` to a ``later`` one in ``starts``, with their ``cost``.

    Cost increases with the dead-reckoning error and the time gap. A link is only plausible if the earlier report's
    forward path comes close to the later report's backward path, so both are exploded into the cells along them.
    """
    max_distance_m = math.ceil(max_gap_s * DEFAULT_RULES.max_speed / 3.6)
    ends = ends.select("id_veiculo", F.struct("*").alias("a"))
    starts = starts.select("id_veiculo", F.struct("*").alias("b"))
    a, b = F.col("a"), F.col("b")
    margin = F.lit((_NOISE_M + max_gap_s * _DRIFT_M_PER_S) // 2 + 1)
    no_heading_margin = F.when(a["headed"] == 0, a["speed"] * max_gap_s).otherwise(0)
    candidate_slots = F.sequence(
        F.floor((a["second"] + _MIN_INTERVAL_S) / max_gap_s),
        F.floor(a["second"] / max_gap_s) + 1,
    )
    start_slot = F.floor(b["second"] / max_gap_s)
    ends = _explode_trajectory_cells(
        ends, "a", max_gap_s, margin + no_heading_margin, 2 * max_distance_m
    ).withColumn("slot", F.explode(candidate_slots))
    starts = _explode_trajectory_cells(
        starts, "b", -max_gap_s, margin, 2 * max_distance_m
    ).withColumn("slot", start_slot)
    pairs = ends.join(starts, ["id_veiculo", "slot", "x", "y"])
    for axis in "xy":
        is_first_common_cell = F.least(f"a_place_{axis}", f"b_place_{axis}") == 0
        pairs = pairs.filter(
            is_first_common_cell
            & (
                F.abs(
                    F.floor(a[axis] / max_distance_m)
                    - F.floor(b[axis] / max_distance_m)
                )
                <= 1
            )
        )

    gap_s = b["second"] - a["second"]
    heading_count = a["headed"] + b["headed"]
    residuals = (
        b[axis]
        - a[axis]
        - gap_s * (a[f"v{axis}"] + b[f"v{axis}"]) / F.greatest(heading_count, F.lit(1))
        for axis in "xy"
    )
    error_m = F.sqrt(sum(residual * residual for residual in residuals))
    is_plausible = error_m <= _NOISE_M + gap_s * (
        _DRIFT_M_PER_S + F.when(heading_count == 0, a["speed"]).otherwise(0)
    )
    cost = (
        (error_m + _NOISE_M / 2)
        * gap_s
        * F.when(a["id_linha"] != b["id_linha"], _CROSS_LINE_COST_FACTOR).otherwise(1)
    )
    # Break ties deterministically by hash. Hash order is unrelated to time, so each pass resolves many ties.
    tiebreaker = F.xxhash64(
        *(side[axis] for side in (a, b) for axis in ("second", "x", "y"))
    )
    return pairs.filter(
        gap_s.between(_MIN_INTERVAL_S, max_gap_s) & is_plausible
    ).select(
        a["report"].alias("earlier"),
        b["report"].alias("later"),
        cost.alias("cost"),
        tiebreaker.alias("tie"),
    )


def _cheapest_first(candidates: DataFrame) -> DataFrame:
    """Select links by greedy lowest-cost matching, with at most one incoming and one outgoing link per report.

    A link with the lowest cost at both endpoints is always selected, so each pass accepts all such links and drops
    the candidates that conflict with them.
    """
    selected_links = []
    while not selected_links or not candidates.isEmpty():
        flagged = candidates.withColumn("taken", F.lit(True))
        for endpoint in ("earlier", "later"):
            is_min_cost = (
                F.row_number().over(Window.partitionBy(endpoint).orderBy("cost", "tie"))
                == 1
            )
            flagged = flagged.withColumn("taken", F.col("taken") & is_min_cost)
        for endpoint in ("later", "earlier"):
            flagged = flagged.withColumn(
                "used", F.max("taken").over(Window.partitionBy(endpoint))
            ).filter("taken OR NOT used")
        flagged = _materialize_to_scratch(flagged.drop("used"))
        selected_links.append(flagged.filter("taken").select("earlier", "later"))
        candidates = flagged.filter("NOT taken")
    return reduce(DataFrame.unionByName, selected_links)


def _find_chain_endpoints(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Return the reports that still start or end a chain after applying ``links``."""
    link_flags = links.selectExpr(
        "stack(2, earlier, true, later, false) AS (report, continued)"
    )
    link_flags = link_flags.groupBy("report").agg(
        F.max("continued").alias("continued"), (~F.min("continued")).alias("preceded")
    )
    endpoint_flags = {
        "is_end": F.col("is_end") & ~F.coalesce("continued", F.lit(False)),
        "is_start": F.col("is_start") & ~F.coalesce("preceded", F.lit(False)),
    }
    return _materialize_to_scratch(
        reports.join(link_flags, "report", "left")
        .withColumns(endpoint_flags)
        .filter("is_end OR is_start")[reports.columns]
    )


def link_reports(reports: DataFrame) -> DataFrame:
    """Return (``earlier``, ``later``) pairs of ``report`` IDs that are consecutive in the same track.

    Reports at regular intervals are linked first. The remaining endpoints are then linked across signal gaps.

    Most reports are matched by links that cost less than any cross-line link. Greedy matching selects these first
    anyway, so higher-cost candidates, which grow quadratically with traffic, are only generated for the rest.
    """

    def match_endpoints(
        rows: DataFrame, max_gap_s: int, predicate: Column = F.lit(True)
    ) -> DataFrame:
        return _cheapest_first(
            _find_candidate_links(
                rows.filter("is_end"), rows.filter("is_start"), max_gap_s
            ).filter(predicate)
        )

    endpoints = _with_motion_state(reports).withColumns(
        {"is_end": F.lit(True), "is_start": F.lit(True)}
    )
    low_cost_links = match_endpoints(
        endpoints, _MAX_INTERVAL_S, F.col("cost") < _MIN_CROSS_LINE_COST
    )
    endpoints = _find_chain_endpoints(endpoints, low_cost_links)
    high_cost_links = match_endpoints(endpoints, _MAX_INTERVAL_S)
    return low_cost_links.unionByName(high_cost_links).unionByName(
        match_endpoints(_find_chain_endpoints(endpoints, high_cost_links), MAX_STEP_S)
    )


def find_chain_starts(links: DataFrame) -> DataFrame:
    """Map each ``later`` report to the first report of its chain, returned as ``earlier``.

    Uses pointer jumping, which quadruples the lookback distance on each pass.
    """

    def jump_pointers(chains: DataFrame) -> DataFrame:
        ancestors = chains.select(
            F.col("later").alias("earlier"), F.col("earlier").alias("further")
        )
        return chains.join(ancestors, "earlier", "left").select(
            "later",
            F.coalesce("further", "earlier").alias("earlier"),
            F.col("further").isNotNull().alias("moved"),
        )

    chains = _materialize_to_scratch(links.withColumn("moved", F.lit(True)))
    while not chains.filter("moved").isEmpty():
        chains = _materialize_to_scratch(jump_pointers(jump_pointers(chains)))
    return chains.drop("moved")
