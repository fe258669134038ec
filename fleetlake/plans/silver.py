"""Bronze to Silver: keep the latest valid version of each position, quarantine rejects and record row counts.

Quality rules are applied before deduplication. A newer invalid version therefore never replaces an older valid one,
and the reject tables are not deduplicated.

Rejects and counts cannot be merged by key, so they are tracked per *load*: the rows of one Bronze file and ingestion
date. ``load_counts`` has one row per load, committed in the same transaction as its rejects, and loads listed there
are skipped. Loading is therefore idempotent: scheduled runs and streams can be rerun or take over from each other.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules
from fleetlake.functions.clock import ingestion_date, position_day
from fleetlake.functions.rules import OFF_GRID, ROUTES, SPEED_OUTLIER
from fleetlake.operators.cleaning import assign_routes, valid_positions
from fleetlake.operators.dedup import keep_latest
from fleetlake.operators.joins import null_safe_join
from fleetlake.schemas import POSITION_COLUMNS, POSITION_KEY
from fleetlake.session import cached, run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.merge import merge
from fleetlake.sources.swap import TableTransaction, read_table_metadata
from fleetlake.sources.table import (
    Partition,
    Table,
    in_partitions,
    collect_partition_values,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

LOAD_KEY = ("load_id", "data_particao")
ROUTE_COUNT_COLUMNS = tuple(f"{name}_rows" for name in ROUTES)


@dataclass(frozen=True)
class RouteCounts:
    """Bronze row counts per route (validation outcome)."""

    incomplete_rows: int = 0
    off_grid_rows: int = 0
    null_speed_rows: int = 0
    speed_outlier_rows: int = 0
    valid_rows: int = 0


@dataclass(frozen=True)
class SilverReport(RouteCounts):
    """Route counts for a rebuild, plus the resulting Silver row count."""

    silver_rows: int = 0


class SilverUpdate(NamedTuple):
    """The position days affected by an update, and the route counts of the newly loaded rows."""

    days: list[Partition]
    counts: RouteCounts


def read_stored_positions(table: Table) -> DataFrame:
    """Read the nine position columns from Bronze, Silver or a reject table."""
    return table.read().select(*POSITION_COLUMNS)


def with_load_id(
    bronze: DataFrame, load_id: str | None = None, otherwise: str | None = None
) -> DataFrame:
    """Add a ``load_id`` column. Precedence: the argument, an existing column, the source file, then ``otherwise``."""
    if load_id:
        return bronze.withColumn("load_id", F.lit(load_id))
    if "load_id" in bronze.columns:
        return bronze
    try:
        file_metadata = bronze.metadataColumn("_metadata")
    except AnalysisException as error:
        if otherwise or bronze.isEmpty():
            return bronze.withColumn("load_id", F.lit(otherwise).cast("string"))
        raise ValueError(
            "rows that are not read straight from files need a load_id"
        ) from error
    relative_path = F.substring_index(file_metadata["file_path"], "/", -2)
    return bronze.withColumn(
        "load_id", F.concat_ws(":", relative_path, file_metadata["file_size"])
    )


def get_reject_tables(lake: Lake) -> dict[str, Table]:
    """Return the reject tables, keyed by route."""
    return {OFF_GRID: lake.quarantine, SPEED_OUTLIER: lake.speed_outliers}


def list_rolled_back_dates(lake: Lake) -> list[Partition]:
    """Return the rolled-back ingestion dates, which all later loads skip."""
    return read_table_metadata(lake.load_counts.folder).get("withdrawn", [])


def exclude_rolled_back_dates(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Filter out the rows of ``bronze`` whose ingestion date was rolled back."""
    dates = list_rolled_back_dates(lake)
    return bronze.filter(~in_partitions(ingestion_date(), dates)) if dates else bronze


def route_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum ``rows`` for each ``route``."""
    route_totals = (
        F.sum(F.when(F.col("route") == name, F.col("rows"))) for name in ROUTES
    )
    return [
        F.coalesce(total, F.lit(0)).alias(name)
        for total, name in zip(route_totals, ROUTE_COUNT_COLUMNS)
    ]


def overwrite_silver(
    silver: Table, positions: DataFrame, swap: TableTransaction | None = None
) -> int:
    """Overwrite Silver with the latest version of each of the given valid positions and return the row count."""
    return silver.overwrite(
        keep_latest(positions.select(*POSITION_COLUMNS)).select("*", position_day()),
        swap,
    )


def merge_into_silver(
    silver: Table, positions: DataFrame, swap: TableTransaction | None = None
) -> list[Partition]:
    """Upsert valid positions, rewriting only the files that contain their keys, and return their position days."""
    return merge(
        silver,
        positions.select(*POSITION_COLUMNS, position_day()),
        POSITION_KEY,
        keep_latest,
        swap,
    )


def _write_load(
    lake: Lake,
    bronze: DataFrame,
    rules: QualityRules,
    write_silver: Callable[[Table, DataFrame, TableTransaction], T],
    write_table: Callable[[Table, DataFrame, TableTransaction], int],
) -> tuple[T, dict[str, int]]:
    """Write valid rows, rejects and counts in one transaction, using one scan for valid rows and one for the rest."""
    reject_tables = get_reject_tables(lake)
    reject_struct = F.when(
        F.col("route").isin(*reject_tables), F.struct(*POSITION_COLUMNS)
    ).alias("reject")
    # Identical rejects are shuffled as one row per input task, regardless of how many there are.
    grouped = assign_routes(bronze, rules, "load_id").groupBy(
        "load_id", ingestion_date(), "route", reject_struct, F.spark_partition_id()
    )
    with cached(
        grouped.agg(F.count("*").alias("rows"))
    ) as group_counts, lake.silver.swap() as swap:
        rejects = group_counts.select(
            "route", "reject.*", *LOAD_KEY, F.explode(F.sequence(F.lit(1), "rows"))
        )
        result, counts, *_ = run_concurrently(
            lake.spark,
            partial(write_silver, lake.silver, valid_positions(bronze, rules), swap),
            group_counts.agg(*route_count_aggregates()).first,
            partial(
                write_table,
                lake.load_counts,
                group_counts.groupBy(*LOAD_KEY).agg(*route_count_aggregates()),
                swap,
            ),
            *(
                partial(
                    write_table, table, rejects.filter(F.col("route") == route), swap
                )
                for route, table in reject_tables.items()
            ),
        )
    return result, counts.asDict()


def rebuild_silver(
    lake: Lake, bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> SilverReport:
    """Rebuild Silver, both reject tables and the load counts from ``bronze``."""
    lake.silver.recover()
    bronze = with_load_id(bronze, otherwise="rebuild")
    silver_rows, counts = _write_load(
        lake,
        exclude_rolled_back_dates(lake, bronze),
        rules,
        overwrite_silver,
        Table.overwrite,
    )
    report = SilverReport(silver_rows=silver_rows, **counts)
    log.info(
        "rebuilt %s from %d rows: %s", lake.silver.path, sum(counts.values()), report
    )
    return report


def update_silver(
    lake: Lake,
    bronze: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    load_id: str | None = None,
    all_dates: bool = False,
) -> SilverUpdate:
    """Merge the new loads in ``bronze`` into Silver, and append their rejects and counts.

    ``bronze`` must contain complete files, complete ingestion dates, or a batch that is always passed with the same
    ``load_id``. With ``all_dates``, every load is reprocessed and the existing rejects and counts are overwritten.
    """
    lake.load_counts.recover()
    bronze = exclude_rolled_back_dates(lake, with_load_id(bronze, load_id))
    if not all_dates and lake.load_counts.partitions():
        processed_loads = lake.load_counts.read(
            collect_partition_values(bronze, ingestion_date())
        ).select(*LOAD_KEY)
        bronze = null_safe_join(
            bronze.withColumn("data_particao", ingestion_date()),
            processed_loads,
            LOAD_KEY,
            "left_anti",
        )
    days, counts = _write_load(
        lake,
        bronze,
        rules,
        merge_into_silver,
        Table.overwrite if all_dates else Table.append,
    )
    update = SilverUpdate(days, RouteCounts(**counts))
    log.info(
        "merged %d rows into %d days of %s: %s",
        sum(counts.values()),
        len(days),
        lake.silver.path,
        update.counts,
    )
    return update
