"""Corpus-wide key lookups for blocks of documents, shuffling only a few bytes per key.

One row per word position would make the shuffle many times larger than the text. Instead, the corpus is partitioned
into *blocks* and the key space into *shards*, both of bounded size. A block sends each shard one *message*: a row
with its distinct keys for that shard, packed and sorted. The shard responds with one value per key, in the same
order. The block then recomputes its keys and matches them to the responses by position. Each key is shuffled once
per block, regardless of its frequency.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import binary_array, get_bytes_and_offsets, is_run_start

MESSAGE_SCHEMA = "block int, shard int, data binary"
BLOCK_BYTES = 4 * 2**20

# Each counter is packed into 32 bits: its index within the shard and a count that saturates at 255.
_SHARD_BITS = 24
_MAX_COUNT = 255


def partition_into_blocks(
    df: DataFrame, key: Column, total_bytes: int, block_bytes: int
) -> DataFrame:
    """Partition rows into blocks by a hash ``key``. Steps of the same query that read the blocks reuse one shuffle."""
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    return df.withColumn(
        "block", F.pmod(key, F.lit(num_blocks)).cast("int")
    ).repartition("block")


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(records.view(np.uint8), offsets * records.itemsize).cast(
        pa.binary()
    )


def build_messages(
    block: pa.Table, shard_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a block's records into one message per shard. Records must be sorted by ``shard_ids``."""
    shard_starts = np.flatnonzero(is_run_start(shard_ids))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shard_starts)),
            "shard": shard_ids[shard_starts].astype(np.int32),
            "data": _pack_records(records, np.append(shard_starts, len(records))),
        }
    )


def unpack_records(messages: pa.Table, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Return the records of all messages as one flat array."""
    return get_bytes_and_offsets(messages["data"])[0].view(dtype)


def reply(messages: pa.Table, responses: np.ndarray) -> pa.Table:
    """Build response messages, given one response for each record returned by ``unpack_records``."""
    data, offsets = get_bytes_and_offsets(messages["data"])
    record_size = len(data) // len(responses)
    return messages.select(["block", "shard"]).append_column(
        "data", _pack_records(responses, offsets // record_size)
    )


def unpack_responses(responses: pa.Table, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Return a block's responses in the same order as the records it sent."""
    return unpack_records(responses.sort_by("shard"), dtype)


def build_counter_messages(block: pa.Table, counter_ids: np.ndarray) -> pa.Table:
    """Count ``counter_ids`` within the block and pack the sparse partial counts into messages for merging."""
    counter_ids, counts = np.unique(counter_ids, return_counts=True)
    return build_messages(
        block,
        counter_ids >> _SHARD_BITS,
        (counter_ids << 8 | np.minimum(counts, _MAX_COUNT)).astype(np.uint32),
    )


def merge_counts(messages: DataFrame) -> DataFrame:
    """Sum the partial counts across blocks and respond to each block with the totals of the counters it sent."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        records = unpack_records(shard, np.uint32)
        totals = np.zeros(2**_SHARD_BITS, np.uint32)
        np.add.at(totals, records >> 8, records & _MAX_COUNT)
        return reply(
            shard, np.minimum(totals[records >> 8], _MAX_COUNT).astype(np.uint8)
        )

    return messages.groupBy("shard").applyInArrow(merge_shard, MESSAGE_SCHEMA)


def lookup_merged_counts(counter_ids: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return corpus-wide counts, capped at 255, for the same ``counter_ids`` passed to ``build_counter_messages``."""
    return unpack_responses(responses, np.uint8)[
        np.unique(counter_ids, return_inverse=True)[1]
    ].reshape(counter_ids.shape)
