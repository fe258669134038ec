"""Roll back a bad ingestion date from Silver and Gold, restoring the record versions it replaced."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, GRID_SIZE, QualityRules
from fleetlake.functions.clock import ingestion_date, is_on_utc_dates, position_day
from fleetlake.operators.cleaning import valid_positions
from fleetlake.operators.dedup import keep_latest
from fleetlake.plans.medallion import gold_stage
from fleetlake.plans.silver import get_reject_tables, list_rolled_back_dates
from fleetlake.schemas import POSITION_KEY, POSITION_VALUES
from fleetlake.sources.lake import Lake
from fleetlake.sources.table import in_partitions, collect_partition_values
from fleetlake.sources.workspace import materialize

log = logging.getLogger(__name__)


def roll_back_ingestion_date(
    lake: Lake,
    bronze: DataFrame,
    date: str,
    rules: QualityRules = DEFAULT_RULES,
    grid_size: float = GRID_SIZE,
) -> DataFrame:
    """Roll back the rows ingested on ``date`` (yyyy-MM-dd) from Silver, the reject tables and Gold.

    Returns the keys whose current version was rolled back: ``restored`` with the version now in Silver, or ``deleted``.
    Bronze is not modified, and unaffected position days are not rewritten. The date is recorded in the same transaction,
    so later loads skip it. If interrupted before Gold is refreshed, a retry or the next run completes the rollback.
    """
    lake.silver.recover()
    key_columns = list(POSITION_KEY)
    rolled_back_dates = sorted({*list_rolled_back_dates(lake), date})
    affected_rows = lake.silver.read().filter(is_on_utc_dates("data_ingestao", [date]))
    affected_rows = materialize(
        affected_rows.select(
            *key_columns,
            "data_posicao",
            F.col("data_ingestao").alias("withdrawn_ingestao")
        )
    )
    days = collect_partition_values(affected_rows, "data_posicao")

    remaining_bronze = bronze.filter(
        ~in_partitions(ingestion_date(), rolled_back_dates)
    )
    candidates = valid_positions(remaining_bronze, rules).filter(
        is_on_utc_dates("timestamp_posicao", days)
    )
    restored_rows = keep_latest(
        candidates.join(affected_rows, key_columns, "left_semi")
    ).select("*", position_day())
    unaffected_rows = lake.silver.read(days).filter(
        ~in_partitions(ingestion_date(), [date])
    )
    with lake.silver.swap() as swap:
        lake.silver.replace_partitions(
            days, unaffected_rows.unionByName(restored_rows), swap
        )
        for table in (*get_reject_tables(lake).values(), lake.load_counts):
            table.replace_partitions([date], table.read([]), swap)
        swap.note(lake.load_counts.folder, withdrawn=rolled_back_dates)
    gold_stage(lake, grid_size)
    log.info(
        "withdrew ingestion date %s from %d days of %s",
        date,
        len(days),
        lake.silver.path,
    )

    current_rows = affected_rows.drop("data_posicao").join(
        lake.silver.read(days), key_columns, "left"
    )
    change_type = F.when(F.col("data_posicao").isNull(), "deleted").otherwise(
        "restored"
    )
    return current_rows.select(
        *key_columns,
        change_type.alias("change_type"),
        *POSITION_VALUES,
        "data_ingestao",
        "withdrawn_ingestao"
    )
