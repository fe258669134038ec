"""Streaming updates to the Bronze, Silver and Gold layers.

Each micro-batch runs the same code as a batch load. The tables are the only state, so late data is
never dropped and nothing accumulates in a state store.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.config import DEFAULT_RULES, GRID_SIZE, QualityRules
from fleetlake.functions.clock import HOUR_S, time_slot
from fleetlake.operators.cleaning import valid_positions
from fleetlake.plans.hourly import refresh_gold_by_hour
from fleetlake.plans.ingest import ingest_pages
from fleetlake.plans.silver import update_silver, with_load_id
from fleetlake.sources.lake import Lake
from fleetlake.sources.pages import repartition_pages_if_needed
from fleetlake.sources.progress import process_changes


def pages_to_bronze(pages: DataFrame, lake: Lake) -> DataStreamWriter:
    """Ingest each page's records into Bronze exactly once. Bad pages are logged and do not stop the stream."""

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_pages(repartition_pages_if_needed(batch_df), lake.bronze)

    return pages.writeStream.foreachBatch(ingest_batch)


def bronze_to_silver(
    bronze: DataFrame, lake: Lake, rules: QualityRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Upsert each batch's valid rows into Silver and store its rejects and counts, skipping files already loaded."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_silver(lake, batch_df, rules)

    return with_load_id(bronze).writeStream.foreachBatch(load_batch)


def bronze_to_gold(
    bronze: DataFrame,
    lake: Lake,
    rules: QualityRules = DEFAULT_RULES,
    grid_size: float = GRID_SIZE,
) -> DataStreamWriter:
    """Upsert like ``bronze_to_silver``, then recompute Gold for the affected hours to exclude superseded rows."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.silver.recover()
        previous_versions = lake.silver.versions()
        update_silver(lake, batch_df, rules)
        hours = (
            valid_positions(batch_df, rules)
            .select(time_slot("timestamp_posicao", HOUR_S))
            .distinct()
            .collect()
        )
        refresh_gold = partial(
            refresh_gold_by_hour,
            lake,
            [hour for (hour,) in hours],
            previous_versions,
            grid_size,
        )
        process_changes(
            lake.silver.versions(), lake.gold_progress, grid_size, refresh_gold
        )

    return with_load_id(bronze).writeStream.foreachBatch(load_batch)
