"""Detects benchmark passages in documents, to keep evaluation data out of the training set.

The benchmark's word n-grams (windows) are compiled into Wu-Manber tables and shipped to the executors, so the
documents are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    ranges_to_mask,
    list_array,
    expand_runs,
    struct_array,
)
from fleetlake.llm.frames import batch_udf, stored, total_text_bytes, with_struct_fields
from fleetlake.llm.words import NON_ALPHANUMERIC_ASCII, TokenizedTexts
from fleetlake.llm.wu_manber import WuManber

_MATCHES_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NON_ALPHANUMERIC_ASCII, lower=True)


def _distinct_values_per_text(
    text_idx: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each text, and return them as a flat array with per-text offsets."""
    pairs = np.sort(np.unique(text_idx << 32 | values))
    return pairs & 0xFFFFFFFF, sizes_to_offsets(
        np.bincount(pairs >> 32, minlength=n_texts)
    )


class _WindowSet:
    """Distinct windows of one length, with an inverted index from each window to its benchmark items."""

    def __init__(self, windows: np.ndarray, items: np.ndarray) -> None:
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self.search = WuManber(patterns)
        self._items, self._item_bounds = _distinct_values_per_text(
            pattern_ids.ravel(), items, len(patterns)
        )

    def items_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the items containing each pattern, as parallel arrays of (index into ``pattern_ids``, item)."""
        indices, offsets = expand_runs(
            self._item_bounds[pattern_ids + 1] - self._item_bounds[pattern_ids]
        )
        return indices, self._items[self._item_bounds[pattern_ids[indices]] + offsets]


class _BenchmarkIndex:
    """Search index over one chunk of benchmark items.

    Each window length has its own tables, so short items do not reduce the shift distance for longer windows.
    """

    def __init__(self, items: Sequence[Row], window_words: int) -> None:
        self._item_ids = pa.array([item.item_id for item in items], pa.string())
        words = _tokenize_words(pa.array([item.text for item in items], pa.string()))
        self._vocabulary = pc.unique(words.spelled())
        word_ids = self._ids(words)
        lengths = np.minimum(words.counts, window_words)
        self._window_sets = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx, offsets = expand_runs(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            starts = words.bounds[item_idx] + offsets
            self._window_sets.append(
                _WindowSet(word_ids[starts[:, None] + np.arange(length)], item_idx)
            )

    def _ids(self, words: TokenizedTexts) -> np.ndarray:
        """Map words to vocabulary IDs. All out-of-vocabulary words share one ID."""
        indices = pc.index_in(words.spelled(), value_set=self._vocabulary)
        return indices.fill_null(len(self._vocabulary)).to_numpy().astype(np.uint32)

    def search(
        self, texts: pa.Array, prev_hits: pa.ListArray, prev_item_ids: pa.ListArray
    ) -> pa.StructArray:
        """Search ``texts`` for this chunk's windows and merge the matches with those from previous chunks."""
        words = _tokenize_words(texts)
        word_ids = self._ids(words)
        is_hit = np.zeros(len(words), bool)
        is_hit[
            words.bounds[pc.list_parent_indices(prev_hits).to_numpy()]
            + prev_hits.flatten().to_numpy()
        ] = True
        item_ids = pa.concat_arrays(
            [self._item_ids, prev_item_ids.flatten().cast(pa.string())]
        )
        matched_texts = [pc.list_parent_indices(prev_item_ids).to_numpy()]
        matched_items = [np.arange(len(self._item_ids), len(item_ids))]

        for window_set in self._window_sets:
            starts, pattern_ids = window_set.search.find(word_ids)
            text_idx = words.text_of(starts)
            ends = starts + window_set.search.length
            within_text = ends <= words.bounds[text_idx + 1]
            is_hit |= ranges_to_mask(starts[within_text], ends[within_text], len(words))
            match_keys = np.unique(
                text_idx[within_text] << 32 | pattern_ids[within_text]
            )
            match_idx, items = window_set.items_of(match_keys & 0xFFFFFFFF)
            matched_texts.append(match_keys[match_idx] >> 32)
            matched_items.append(items)

        hits = np.flatnonzero(is_hit)
        positions = (hits - words.bounds[words.text_of(hits)]).astype(np.int32)
        items, offsets = _distinct_values_per_text(
            np.concatenate(matched_texts), np.concatenate(matched_items), len(texts)
        )
        return struct_array(
            n_words=words.counts,
            hit_words=list_array(positions, np.searchsorted(hits, words.bounds)),
            item_ids=list_array(item_ids.take(items), offsets),
        )


def _iter_benchmark_chunks(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[list[Row]]:
    """Measure the benchmark, then collect it in chunks of about ``part_bytes``. Always yields at least one chunk."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")
    )
    items = items.filter(F.col("text") != "")
    n_chunks = total_text_bytes(items) // part_bytes + 1
    for chunk_idx in range(n_chunks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_idx
        ).distinct().collect()


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    part_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Search every ``text`` for the windows of ``benchmark`` (``item_id``, ``text``) and add match columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. The added columns are:

    - ``n_words``: the document's word count;
    - ``hit_words`` and ``n_hit``: the zero-based positions of the words covered by any match, and their count;
    - ``item_ids``: the IDs of items with a matching window, as sorted, distinct strings;
    - ``contaminated``: whether at least one word, and at least ``min_hit_percent`` of all words, matched.

    Null texts in either input have no words. Rows are processed independently, and duplicate items count once. An
    item with a null ID still matches but is omitted from ``item_ids``. A benchmark larger than ``part_bytes`` is
    processed in chunks, which does not affect the result.
    """
    result = docs.withColumns(
        {
            "hit_words": F.array().cast("array<int>"),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_idx, items in enumerate(_iter_benchmark_chunks(benchmark, part_bytes)):
        search_udf = batch_udf(
            docs.sparkSession,
            _BenchmarkIndex(items, window_words).search,
            _MATCHES_SCHEMA,
        )
        result = with_struct_fields(
            stored(result) if chunk_idx else result,
            search_udf("text", "hit_words", "item_ids"),
        )
    n_hit = F.size("hit_words").cast("long")
    return result.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Drop the rows that ``find_benchmark_passages`` flags as contaminated, leaving the input columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_benchmark_passages(wrapped, benchmark, **kwargs)
        .filter("NOT contaminated")
        .select("row.*")
    )
