"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.schemas import POSITION_KEY, POSITION_VALUES


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls sort lowest and NaN highest.

    Spark also applies the one-row-per-key limit before the shuffle, so a heavily duplicated key shuffles
    only one row per input task.
    """
    window = Window.partitionBy(*keys).orderBy(
        [F.desc_nulls_last(name) for name in order_by]
    )
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def keep_latest(rows: DataFrame, keys: Sequence[str] = POSITION_KEY) -> DataFrame:
    """Keep the most recently ingested row for each key.

    Ties are broken by the highest values of the remaining columns, in schema order. The result is therefore
    independent of row order, and incremental deduplication gives the same result as a single full pass.
    """
    tie_breakers = [
        name for name in rows.columns if name not in (*keys, "data_ingestao")
    ]
    return deduplicate_by_key(rows, keys, ["data_ingestao", *tie_breakers])


def get_latest_positions(positions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate positions with ``keep_latest`` and return only the key and ``columns``.

    Tie-breakers after the last requested column cannot change the result, so they are neither read nor
    shuffled. For most jobs this prunes the line name, which is the widest column.
    """
    tie_breakers = POSITION_VALUES[
        : max(map(POSITION_VALUES.index, columns), default=-1) + 1
    ]
    pruned_df = positions.select(*POSITION_KEY, *tie_breakers, "data_ingestao")
    return keep_latest(pruned_df).select(*POSITION_KEY, *columns)
