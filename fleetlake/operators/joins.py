"""Join helpers: size-based broadcasting, null-safe joins and Bloom filter pruning."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20

# The Bloom filter has at most 2**20 64-bit words, and each key sets a few bits in a single word.
_FILTER_ADDRESS_BITS = 20
_FILTER_BITS_PER_KEY = 4


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table measures at most ``max_bytes``; larger tables use a shuffle join.

    Spark greatly overestimates the size of a join or an aggregate, and by the time adaptive query execution
    corrects the estimate, the large side has already been shuffled unnecessarily.
    """
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(lookup) if size_bytes <= max_bytes else lookup


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that null matches null as it does in ``groupBy``.

    Spark infers no ``IS NOT NULL`` filters from such a join. Plan branches that start from the same aggregate
    therefore stay identical, and its shuffle is reused instead of the table being scanned again.
    """
    right_aliases = {name: f"_right_{name}" for name in keys}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` of ``rows``, used to pre-filter another table without shuffling it.

    The filter is a table of bounded size, so it can be broadcast regardless of the key count. It has no false
    negatives, and null matches null. The false positive rate is about 1 in 200 at four million keys and rises
    beyond that. Keys are cast to the column types of the table being filtered.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        key_hash = F.xxhash64(*keys)
        bit_offsets = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_FILTER_BITS_PER_KEY)
        )
        one = F.lit(1).cast("long")
        self._word = F.shiftrightunsigned(key_hash, 64 - _FILTER_ADDRESS_BITS)
        self._bits = reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", one, offset) for offset in bit_offsets),
        )
        self._keys = rows.select(*keys)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        keys = self._keys.select(
            [
                F.col(name).try_cast(rows.schema[name].dataType)
                for name in self._keys.columns
            ]
        )
        words = keys.groupBy(self._word.alias("_word")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        all_bits_set = F.col("_bits").bitwiseAND(self._bits) == self._bits
        return rows.join(
            F.broadcast(words), (self._word == F.col("_word")) & all_bits_set, how
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Rows with equal keys are kept or dropped together."""
        return self._joined(rows, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._joined(rows, "left_anti")
