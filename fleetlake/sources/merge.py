"""Idempotent upserts and appends for date-partitioned tables, safe to retry after an interruption."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.arrivals import IncomingBatch
from fleetlake.session import cached
from fleetlake.sources.swap import TableTransaction
from fleetlake.sources.table import Partition, Table

ConflictResolver = Callable[[DataFrame, Sequence[str]], DataFrame]


def _find_candidate_files(
    table: Table, batch: IncomingBatch, keys: Sequence[str]
) -> list[str]:
    """Find the files that may contain an incoming key by scanning the key columns of the affected partitions."""
    if not batch.shared_days:
        return []
    file_path = F.substring_index("_metadata.file_path", "/", -2).alias("_file")
    existing = table.read(batch.shared_days).select(*keys, file_path)
    return [
        name
        for (name,) in batch.contested(existing).select("_file").distinct().collect()
    ]


def merge(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    resolve: ConflictResolver,
    transaction: TableTransaction | None = None,
) -> list[Partition]:
    """Upsert rows into a table and return the affected date partitions.

    ``resolve`` receives the union of existing and incoming rows for the incoming keys and returns the rows to store.

    Only files that contain an incoming key are rewritten, once each, so a late row rewrites one file rather than its
    whole partition, and new keys need no rewrite. The files are replaced in a single transaction.
    """
    table.recover()
    with cached(incoming.select(table.schema.names)) as incoming:
        batch = IncomingBatch(incoming, table.partition_by, keys, table.partitions())
        if files := _find_candidate_files(table, batch, keys):
            existing = table.read_files(files)
            resolved = resolve(incoming.unionByName(batch.contested(existing)), keys)
            table.replace_files(
                files, resolved, batch.uncontested(existing), transaction
            )
        elif batch.days:
            table.append(resolve(incoming, keys), transaction)
    return batch.days


def append_new_rows(table: Table, incoming: DataFrame, keys: Sequence[str]) -> int:
    """Append distinct rows not already in the table. All columns are compared; ``keys`` only narrow the search."""
    table.recover()
    incoming = incoming.select(table.schema.names)
    batch = IncomingBatch(incoming, table.partition_by, keys, table.partitions())
    existing = batch.contested(table.read(batch.days))
    combined = incoming.withColumn("seen", F.lit(False)).unionByName(
        existing.withColumn("seen", F.lit(True))
    )
    return table.append(
        combined.groupBy(table.schema.names)
        .agg(F.max("seen").alias("seen"))
        .filter(~F.col("seen"))
    )
