"""Removes passages that already appear in an earlier document, using a count-min sketch as a prefilter.

Most word windows (n-grams) occur once, and grouping them all would shuffle several times the corpus size. Instead:

1. Each block of documents counts its windows in a count-min sketch, and the sketches are merged per shard.
   The sketch width scales with the corpus, and the sketch is never collected on a single machine.
2. Only candidate windows, those with an estimated count of at least two, are grouped to find their first document.
   The sketch never underestimates, so there are no false negatives; false positives are eliminated in this step.
3. Each block removes the words covered by windows that appear in an earlier document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import parcels
from fleetlake.llm.arrays import ranges_to_mask, scale_hashes, expand_runs, is_run_start
from fleetlake.llm.frames import stored, total_text_bytes
from fleetlake.llm.words import TokenizedTexts, hash_ngrams

# Windows are identified by a 128-bit hash. For 10**13 windows, the probability of any collision is below 10**-12.
_OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
_MAX_DOC_ID = np.iinfo(np.int64).max
_BLOCKS_PER_SHARD = 3


class _Windows:
    """The sliding windows of a block, with the start index, hash, document and sketch cells of each."""

    def __init__(
        self, block: pa.Table, window_words: int, depth: int, width: int
    ) -> None:
        self.words = TokenizedTexts(block["text"])
        self._text, positions = expand_runs(
            np.maximum(self.words.counts - window_words + 1, 0)
        )
        self._doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self._starts = self.words.bounds[self._text] + positions
        self._high, self._low = (
            hash_ngrams(self.words.hashes(seed), window_words)[self._starts]
            for seed in (0, 1)
        )
        self.cells = np.stack(
            [
                row * width + (self._high + row * self._low) % width
                for row in range(depth)
            ]
        ).view("i8")

    def suspects(self, sketch_responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word indices and occurrence records of windows with an estimated count of at least two."""
        candidates = np.flatnonzero(
            parcels.lookup_merged_counts(self.cells, sketch_responses).min(axis=0) >= 2
        )
        occurrences = np.empty(len(candidates), _OCCURRENCE_DTYPE)
        occurrences["high"], occurrences["low"] = (
            self._high[candidates],
            self._low[candidates],
        )
        occurrences["doc_id"] = self._doc_ids[self._text[candidates]]
        return self._starts[candidates], occurrences


def _find_first_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each window, sorted by hash, and each input's index into that result."""
    order = np.lexsort((occurrences["low"], occurrences["high"]))
    sorted_occurrences = occurrences[order]
    is_first = is_run_start(sorted_occurrences["high"], sorted_occurrences["low"])
    earliest = sorted_occurrences[is_first]
    earliest["doc_id"] = np.minimum.reduceat(
        sorted_occurrences["doc_id"], np.flatnonzero(is_first)
    )
    window_idx = np.empty(len(order), np.int64)
    window_idx[order] = np.cumsum(is_first) - 1
    return earliest, window_idx


def _flag_repeated_windows(shard: pa.Table) -> pa.Table:
    occurrences = parcels.unpack_records(shard, _OCCURRENCE_DTYPE)
    earliest, window_idx = _find_first_occurrences(occurrences)
    return parcels.reply(shard, earliest["doc_id"][window_idx] < occurrences["doc_id"])


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    sketch_depth: int = 2,
    counters_per_byte: float = 1.25,
    block_bytes: int = parcels.BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, before any removal. Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` and ``text``
    (the remaining words joined by single spaces). Other columns are ignored.

    A null text has no words, and a text shorter than one window keeps all its words. Rows that share a ``doc_id``
    are not deduplicated against each other. A null ``doc_id`` sorts last.

    Each sketch row has ``counters_per_byte`` counters per byte of text, about eight per window by default.
    The sketch dimensions and ``block_bytes`` affect only performance, never the result.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    n_bytes = total_text_bytes(docs)
    window_params = (window_words, sketch_depth, int(n_bytes * counters_per_byte) + 1)
    n_shards = n_bytes // (block_bytes * _BLOCKS_PER_SHARD) + 1

    def emit_sketch_counts(block: pa.Table) -> pa.Table:
        return parcels.build_counter_messages(
            block, _Windows(block, *window_params).cells
        )

    def emit_candidates(block: pa.Table, sketch_responses: pa.Table) -> pa.Table:
        _, occurrences = _Windows(block, *window_params).suspects(sketch_responses)
        earliest, _ = _find_first_occurrences(occurrences)
        return parcels.build_messages(
            block, scale_hashes(earliest["high"], n_shards), earliest
        )

    def deduplicate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _Windows(block, *window_params)
        starts, occurrences = windows.suspects(responses.filter(~pc.field("exact")))
        earliest, window_idx = _find_first_occurrences(occurrences)
        seen_elsewhere = parcels.unpack_responses(
            responses.filter(pc.field("exact")), bool
        )
        duplicate_starts = starts[
            seen_elsewhere[window_idx]
            | (earliest["doc_id"][window_idx] < occurrences["doc_id"])
        ]
        is_removed = ranges_to_mask(
            duplicate_starts, duplicate_starts + window_words, len(windows.words)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": windows.words.counts,
                "n_removed": windows.words.count_by_text(is_removed),
                "text": windows.words.joined(~is_removed),
            }
        )

    blocks = parcels.partition_into_blocks(
        docs, F.xxhash64("doc_id", "text"), n_bytes, block_bytes
    ).groupBy("block")
    estimates = stored(
        parcels.merge_counts(
            blocks.applyInArrow(emit_sketch_counts, parcels.MESSAGE_SCHEMA)
        )
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        emit_candidates, parcels.MESSAGE_SCHEMA
    )
    dup_flags = candidates.groupBy("shard").applyInArrow(
        _flag_repeated_windows, parcels.MESSAGE_SCHEMA
    )
    responses = estimates.withColumn("exact", F.lit(False)).unionByName(
        dup_flags.withColumn("exact", F.lit(True))
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        deduplicate_block, schema
    )
