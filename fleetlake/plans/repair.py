"""Silver repair jobs: remove duplicates left by appends, and replay rejects under relaxed rules."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import QualityRules
from fleetlake.functions.clock import format_position_date, position_day
from fleetlake.functions.rules import OFF_GRID, VALID, route
from fleetlake.functions.speed import mean_speed
from fleetlake.plans.changes import get_upsert_rows
from fleetlake.plans.silver import (
    LOAD_KEY,
    RouteCounts,
    merge_into_silver,
    overwrite_silver,
    get_reject_tables,
    route_count_aggregates,
)
from fleetlake.schemas import POSITION_COLUMNS, POSITION_KEY
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.table import Table
from fleetlake.sources.workspace import materialize

log = logging.getLogger(__name__)


class CompactionError(RuntimeError):
    """Raised when the compacted table has duplicate or missing keys."""


def _key_checksum() -> Column:
    """Build a count and order-independent checksum aggregate, for comparing sets of distinct keys."""
    return F.struct(
        F.count("*").alias("keys"),
        F.bit_xor(F.xxhash64(*POSITION_KEY)).alias("checksum"),
    )


def audit_compaction(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows a compaction removed per day. Raise unless ``after`` has each key of ``before`` exactly once."""
    stats_before = (
        before.groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("rows"))
        .groupBy(*POSITION_KEY)
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("versions"))
        .groupBy(position_day())
        .agg(
            F.sum("rows").alias("rows_before"),
            F.sum("versions").alias("versions"),
            _key_checksum().alias("keys_before"),
        )
    )
    stats_after = (
        after.groupBy(*POSITION_KEY)
        .agg(F.count("*").alias("rows"), F.max("velocidade").alias("velocidade"))
        .groupBy(position_day())
        .agg(
            F.sum("rows").alias("rows_after"),
            mean_speed().alias("velocidade_media"),
            _key_checksum().alias("keys_after"),
        )
    )
    daily_stats = materialize(stats_before.join(stats_after, "data_posicao", "full"))

    keys_match = F.col("keys_before").eqNullSafe(F.col("keys_after"))
    mismatch = daily_stats.filter(
        ~keys_match | (F.col("rows_after") != F.col("keys_after.keys"))
    ).first()
    if mismatch:
        raise CompactionError(f"keys are repeated or lost: {mismatch}")
    return daily_stats.select(
        format_position_date(),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("versions")).alias("copies_removed"),
        (F.col("versions") - F.col("rows_after")).alias("versions_removed"),
        "velocidade_media",
    )


def compact_silver(positions: DataFrame, target: Table) -> DataFrame:
    """Deduplicate ``positions`` into a separate ``target`` table, verify it, and report the rows removed per day."""
    overwrite_silver(target, positions)
    return audit_compaction(positions, target.read())


class ReplayResult(NamedTuple):
    """The rejects upserted into Silver, and the route counts of all stored rejects under the new rules."""

    winners: DataFrame
    counts: RouteCounts


def replay_rejects(lake: Lake, rules: QualityRules) -> ReplayResult:
    """Move the stored rejects that pass the relaxed ``rules`` into Silver.

    Afterwards Silver, both reject tables and the load counts match a rebuild under ``rules``, without reading
    Bronze. A quarantined row that is now on the grid but has a null speed is dropped from the quarantine
    and counted in ``null_speed_rows``. All four tables are updated in one transaction.
    """
    lake.silver.recover()
    reject_tables = get_reject_tables(lake)
    off_grid, outliers = (
        table.read().withColumn("old_route", F.lit(name))
        for name, table in reject_tables.items()
    )
    rejects = off_grid.unionByName(outliers).withColumn("route", route(rules))
    source_table = F.when(F.col("old_route") == OFF_GRID, "quarantine").otherwise(
        "speed_outliers"
    )
    newly_valid = rejects.filter(F.col("route") == VALID).select(
        *POSITION_COLUMNS, source_table.alias("came_from")
    )
    # Materialize so the result stays readable after its source files are replaced.
    upserts = materialize(
        get_upsert_rows(lake.silver.read(), newly_valid).drop("stored")
    )
    count_deltas = rejects.filter("route != old_route").selectExpr(
        *LOAD_KEY, "stack(2, route, 1, old_route, -1) AS (route, rows)"
    )

    with lake.silver.swap() as swap:
        days, totals, *_ = run_concurrently(
            lake.spark,
            partial(merge_into_silver, lake.silver, upserts, swap),
            rejects.withColumn("rows", F.lit(1)).agg(*route_count_aggregates()).first,
            partial(
                lake.load_counts.append,
                count_deltas.groupBy(*LOAD_KEY).agg(*route_count_aggregates()),
                swap,
            ),
            *(
                partial(table.overwrite, rejects.filter(F.col("route") == name), swap)
                for name, table in reject_tables.items()
            ),
        )
    counts = RouteCounts(**totals.asDict())
    log.info(
        "replayed rejects into %d days of %s: %s", len(days), lake.silver.path, counts
    )
    return ReplayResult(upserts, counts)
