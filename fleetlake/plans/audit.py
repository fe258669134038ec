"""Reconcile recorded load counts with the row counts of Silver and the reject tables."""

from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import ingestion_date
from fleetlake.plans.silver import ROUTE_COUNT_COLUMNS
from fleetlake.sources.lake import Lake


def audit_loads(lake: Lake) -> DataFrame:
    """Return, per ingestion date, the loaded row counts by route alongside the stored row count of each table.

    Stored reject counts should match the recorded ones. ``duplicate_rows`` counts valid rows superseded by a
    duplicate or a later version of the same key.
    """
    tables = {
        "stored_quarantine": lake.quarantine,
        "stored_outliers": lake.speed_outliers,
        "stored_silver": lake.silver,
    }
    stored = [
        table.read().groupBy(ingestion_date()).agg(F.count("*").alias(name))
        for name, table in tables.items()
    ]
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        stored,
        lake.load_counts.read(),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*ROUTE_COUNT_COLUMNS, *tables)
    )
    return (
        counts.groupBy("data_particao")
        .agg(*totals)
        .select(
            "data_particao",
            reduce(add, map(F.col, ROUTE_COUNT_COLUMNS)).alias("bronze_rows"),
            *ROUTE_COUNT_COLUMNS,
            *tables,
            (F.col("valid_rows") - F.col("stored_silver")).alias("duplicate_rows"),
        )
    )
