"""Streaming sinks for continuously updated aggregates.

Late data is always accepted, so a state store could never evict a window or session. The target tables hold the
equivalent state by day. Each micro-batch is aggregated independently and merged into the affected rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.sources.merge import ConflictResolver, merge
from fleetlake.sources.swap import read_table_metadata
from fleetlake.sources.table import Table


def publish_complete_output(aggregates: DataFrame, table: Table) -> DataStreamWriter:
    """Overwrite ``table`` with the complete result after each micro-batch. The number of groups must stay bounded."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        table.overwrite(batch_df)

    return aggregates.writeStream.outputMode("complete").foreachBatch(overwrite_table)


def merge_stream_aggregates(
    stream: DataFrame,
    table: Table,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    resolver: ConflictResolver,
) -> DataStreamWriter:
    """Apply ``aggregate`` to each micro-batch and upsert into ``table`` on ``keys``, using ``resolver`` for matches.

    The batch ID is committed in the same swap as the data, so retries are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        last_batch_id = read_table_metadata(table.folder).get("last_batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.path} is ahead of the checkpoint; to start over, start with an empty table too"
            )
        if batch_id == last_batch_id:
            return
        with table.swap() as swap:
            merge(table, aggregate(batch_df), keys, resolver, swap)
            swap.note(table.folder, last_batch=batch_id)

    return stream.writeStream.foreachBatch(upsert_batch)
