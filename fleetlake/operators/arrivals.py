"""Prune a large existing table to the rows that an incoming batch can affect."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.operators.joins import KeyBloomFilter, null_safe_join

MAX_BROADCAST_KEY_BYTES = 16 * 2**20


class IncomingBatch:
    """The ``days`` covered by an incoming batch and the estimated size of its ``keys``, computed in one pass.

    A stored day is usually far larger than the batch. The keys, or a ``KeyBloomFilter`` for large key sets, are
    broadcast to select the affected rows, so the rest are never shuffled. If ``stored_days`` is given, keys from
    other days are excluded because they cannot match.
    """

    def __init__(
        self,
        rows: DataFrame,
        day: ColumnOrName,
        keys: Sequence[str],
        stored_days: Collection[str] | None = None,
    ) -> None:
        string_keys = [
            name for name in keys if rows.schema[name].dataType == StringType()
        ]
        key_bytes = F.octet_length(F.concat_ws("", *string_keys)) + 16 * len(keys)
        daily_sizes = rows.groupBy(as_column(day).alias("day")).agg(
            F.sum(key_bytes).alias("bytes")
        )
        bytes_by_day = dict(
            daily_sizes.select(F.col("day").cast("string"), "bytes").collect()
        )

        self.days: list[str] = sorted(bytes_by_day)
        self._keys = keys
        self.shared_days = [
            date for date in self.days if stored_days is None or date in stored_days
        ]
        self._few = (
            sum(bytes_by_day[date] for date in self.shared_days)
            <= MAX_BROADCAST_KEY_BYTES
        )
        self._arriving = rows.filter(
            as_column(day).cast("string").isin(self.shared_days)
        ).select(*keys)

    def contested(self, existing_df: DataFrame) -> DataFrame:
        """Return existing rows that match an incoming key, plus Bloom filter false positives for large batches."""
        if self._few:
            return null_safe_join(
                existing_df, F.broadcast(self._arriving), self._keys, "left_semi"
            )
        return KeyBloomFilter(self._arriving, self._keys).passing(existing_df)

    def uncontested(self, existing_df: DataFrame) -> DataFrame:
        """Return the existing rows that ``contested`` excludes."""
        if self._few:
            return null_safe_join(
                existing_df, F.broadcast(self._arriving), self._keys, "left_anti"
            )
        return KeyBloomFilter(self._arriving, self._keys).failing(existing_df)
