"""Backfill Silver from a long Bronze history in batches, with a ledger for resuming interrupted runs."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules
from fleetlake.functions.clock import ingestion_date, is_on_utc_dates, position_day
from fleetlake.functions.rules import VALID
from fleetlake.operators.cleaning import assign_routes
from fleetlake.plans.silver import merge_into_silver, list_rolled_back_dates
from fleetlake.schemas import POSITION_KEY
from fleetlake.session import cached
from fleetlake.sources.lake import Lake
from fleetlake.sources.table import (
    Partition,
    create_single_partition_df,
    collect_partition_values,
)

log = logging.getLogger(__name__)

# Sentinels for the load order, which otherwise uses the epoch day: existing Silver rows first, then null dates.
_STORED_ORDINAL = -(2**31)
_NULL_DATE_ORDINAL = _STORED_ORDINAL + 1


def read_ledger(lake: Lake) -> DataFrame:
    """Return one row per finished ingestion date, with its load counts and the resulting Silver row count."""
    return lake.backfill_ledger.read().filter("finished").drop("finished")


def list_ingestion_dates(bronze: DataFrame) -> list[Partition]:
    """List the ingestion dates in ``bronze`` in load order. Reads no data columns if the archive is partitioned."""
    return collect_partition_values(
        bronze,
        "data_particao" if "data_particao" in bronze.columns else ingestion_date(),
    )


def _filter_by_ingestion_dates(
    bronze: DataFrame, dates: Sequence[Partition]
) -> DataFrame:
    """Filter to ``dates`` using partition pruning, or row group skipping if the archive is unpartitioned."""
    if "data_particao" not in bronze.columns:
        return bronze.filter(is_on_utc_dates("data_ingestao", dates))
    in_dates = F.col("data_particao").isin(
        [F.lit(date).cast("date") for date in dates if date]
    )
    return bronze.filter(
        in_dates | F.col("data_particao").isNull() if None in dates else in_dates
    )


def _build_ledger_entries(
    lake: Lake, routed: DataFrame, silver_rows: int
) -> list[dict]:
    """Build ledger entries for the small batch of dates in ``routed``, as if they were merged sequentially."""
    load_order = F.coalesce(
        F.unix_date(ingestion_date()), F.lit(_NULL_DATE_ORDINAL)
    ).alias("turn")
    is_valid = F.col("route") == VALID
    date_stats = (
        routed.groupBy(load_order, ingestion_date())
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(is_valid).alias("rows_valid"),
            F.collect_set(F.when(is_valid, position_day()))
            .cast("array<string>")
            .alias("days"),
        )
        .collect()
    )

    stored = lake.silver.read({day for stats in date_stats for day in stats.days})
    key_occurrences = (
        routed.filter(is_valid)
        .select(*POSITION_KEY, load_order)
        .unionByName(stored.select(*POSITION_KEY, F.lit(_STORED_ORDINAL).alias("turn")))
        .groupBy(*POSITION_KEY)
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
        .select(F.posexplode("turns").alias("earlier_turns", "turn"))
    )
    is_new = F.col("earlier_turns") == 0
    key_counts = (
        key_occurrences.groupBy("turn")
        .agg(F.count_if(is_new), F.count_if(~is_new))
        .collect()
    )
    counts_by_ordinal = {
        ordinal: (inserted, replaced) for ordinal, inserted, replaced in key_counts
    }

    entries = []
    for stats in sorted(date_stats, key=lambda row: row.turn):
        inserted, replaced = counts_by_ordinal.get(stats.turn, (0, 0))
        silver_rows += inserted
        entries.append(
            {
                "data_particao": stats.data_particao,
                "rows_read": stats.rows_read,
                "rows_valid": stats.rows_valid,
                "keys_inserted": inserted,
                "keys_replaced": replaced,
                "silver_rows": silver_rows,
            }
        )
    return entries


def _append_to_ledger(lake: Lake, entries: list[dict], finished: bool) -> None:
    ledger = lake.backfill_ledger
    ledger.append(
        create_single_partition_df(
            lake.spark,
            [entry | {"finished": finished} for entry in entries],
            ledger.schema,
        )
    )


def backfill_silver(
    lake: Lake,
    bronze: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    dates_per_step: int = 10,
    max_dates: int | None = None,
    present: Sequence[Partition] | None = None,
) -> list[Partition]:
    """Load the ingestion dates not marked as finished in the ledger, oldest first, and return them.

    Each date is loaded once, so ``bronze`` should contain only complete days. ``max_dates`` limits the number
    of new dates per run. Dates are merged in batches because late-arriving rows make adjacent dates touch the
    same Silver partitions. Rejects are counted but not stored, since they remain in the archive. Pass the result
    of ``list_ingestion_dates`` as ``present`` if it is already available. Each batch reads and parses its rows once.

    A batch's counts are written to the ledger before its merge and marked as finished afterwards. A batch
    interrupted in between is merged again but not recounted, because Silver may already contain its keys.
    """

    def load_batch(
        dates: list[Partition], get_entries: Callable[[DataFrame], list[dict]]
    ) -> list[dict]:
        with cached(
            assign_routes(_filter_by_ingestion_dates(bronze, dates), rules)
        ) as routed:
            entries = get_entries(routed)
            merge_into_silver(lake.silver, routed.filter(F.col("route") == VALID))
        _append_to_ledger(lake, entries, finished=True)
        log.info("loaded ingestion dates %s into %s", dates, lake.silver.path)
        return entries

    def record_pending_entries(routed: DataFrame) -> list[dict]:
        entries = _build_ledger_entries(lake, routed, silver_rows)
        _append_to_ledger(lake, entries, finished=False)
        return entries

    for table in (lake.silver, lake.backfill_ledger):
        table.recover()
    ledger = lake.backfill_ledger.read().withColumn(
        "data_particao", F.col("data_particao").cast("string")
    )
    recorded = [row.asDict() for row in ledger.collect()]
    finished = {entry["data_particao"] for entry in recorded if entry["finished"]}
    interrupted = {
        entry["data_particao"]: entry
        for entry in recorded
        if entry["data_particao"] not in finished
    }
    if interrupted:
        load_batch(list(interrupted), lambda _routed: list(interrupted.values()))

    skipped = finished.union(interrupted, list_rolled_back_dates(lake))
    pending = [
        date for date in present or list_ingestion_dates(bronze) if date not in skipped
    ][:max_dates]
    silver_rows = (
        max(entry["silver_rows"] for entry in recorded)
        if recorded
        else lake.silver.read().count()
    )
    for start in range(0, len(pending), dates_per_step):
        silver_rows = load_batch(
            pending[start : start + dates_per_step], record_pending_entries
        )[-1]["silver_rows"]
    return [*interrupted, *pending]
