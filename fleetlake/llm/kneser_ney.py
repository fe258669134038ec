"""Trigram language models with sharded counts, and perplexity scoring by joining text against those counts.

Every trigram in the training text is counted, with no pruning or sampling. Only tables of bounded size, such
as the discounts, are collected to the driver.

The vocabulary and unigram counts are sharded by word hash. Each block of documents looks up its distinct words
there and attaches each word's count to the trigram that ends in it. Most trigrams end in one of the most frequent
words, so a small table of their counts is sent to every task instead.

A trigram ``u v w`` is predicted from the counts for the contexts ``u v`` and ``v``, so ``v`` is the shard key and one
join supplies everything a trigram needs. A frequent ``v`` is salted by ``u`` across several shards, with its bigrams
replicated to each. A shard that is still skewed by one passage or a group of duplicates is split across several tasks.

N-grams are shuffled in compressed messages, one per block and shard, at a few bytes per n-gram. Tasks stream through
their messages and hold at most one shard's distinct counts in memory.

A model underestimates the perplexity of its own training text. To avoid this leakage, each language gets two models,
each trained on one fold of the text. A document and its exact duplicates hash to the same fold and are scored by the
other fold's model.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import smoothing
from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    release_free_memory,
    scale_hashes,
    is_run_start,
)
from fleetlake.llm.frames import (
    Materializer,
    explode_range,
    interim_tables,
    limit_arrow_batch_size,
    total_text_bytes,
)
from fleetlake.llm.parcels import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    unpack_responses,
    unpack_records,
    partition_into_blocks,
    reply,
    build_messages,
)
from fleetlake.llm.smoothing import (
    NgramTrie,
    UnigramModel,
    drop_first_word,
    stack_ngram_fields,
    sum_ngram_counts,
)
from fleetlake.llm.vocabulary import (
    FIRST_WORD_ID,
    Vocabulary,
    language_index,
    apply_word_shapes,
    word_keys,
)
from fleetlake.llm.words import TokenizedTexts
from fleetlake.operators.joins import broadcast_if_small

Batches = Iterable[pa.RecordBatch]

_MESSAGE_SCHEMA = "shard long, data binary"
_COUNTS_SCHEMA = "shard long, copies long, data binary"
# Number of out-of-vocabulary words assumed to share each word shape's probability.
_WORDS_PER_SHAPE = 10**5
# Log probabilities are summed as fixed-point integers so that results do not depend on partitioning.
_UNITS_PER_NAT = 2**10
_MERGE_THRESHOLD = 2**21
# Number of unigram counts, across all models, sent to every task. Does not affect results.
_COMMON_COUNTS = 2**16
# Tag for score requests. Count messages are tagged with their n-gram order and sort before requests.
_REQUEST_TAG = 0
# Vocabulary lookup result: a word's id and its unigram count in each fold's model. All fields are 0 for an unknown word,
# and the counts are 0 if they are already sent to every task.
_ENTRY_DTYPE = np.dtype([("id", "<i8"), ("count0", "<i8"), ("count1", "<i8")])
# A large corpus is scored in up to this many passes, each of which frees its shuffle files before the next begins.
_NUM_PASSES = 3
_MIN_SHARDS_PER_PASS = 4


def _byte_width(column: np.ndarray) -> int:
    return (
        8
        if column.min(initial=0) < 0
        else (int(column.max(initial=0)).bit_length() + 7) // 8
    )


def _int_dtype(width: int) -> str:
    return "<i4" if width < 4 else "<i8"


def _byte_planes(column: np.ndarray, width: int) -> np.ndarray:
    return column.view(np.uint8).reshape(-1, column.itemsize).T[:width]


def _pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns by byte plane, entropy-coding each used plane separately."""
    widths = list(map(_byte_width, columns))
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(
            np.array([len(columns), *map(len, columns), *widths], "<i8").tobytes()
        )
    ]
    for column, width in zip(columns, widths):
        for plane in _byte_planes(
            np.ascontiguousarray(column, _int_dtype(width)), width
        ):
            chunks += compressor.compress(plane.copy()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, compressor.flush()])


def _unpack_columns(data: bytes) -> list[np.ndarray]:
    """Decompress packed columns, using 32-bit integers for columns with small values."""
    raw = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(data), np.uint8
    )
    offset = 8 + 16 * int(raw[:8].view("<i8")[0])
    columns = []
    for length, width in raw[8:offset].view("<i8").reshape(2, -1).T.tolist():
        column = np.zeros(length, _int_dtype(width))
        for plane in _byte_planes(column, width):
            plane[:] = raw[offset : offset + length]
            offset += length
        columns.append(column)
    return columns


def _steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=0)


def _delta_encode_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Delta-encode sorted n-grams up to and including the first changed field, leaving later fields as they are."""
    deltas, unchanged = ngrams.copy(), True
    for field, delta in zip(ngrams, deltas):
        delta[1:] -= field[:-1] * unchanged
        unchanged = unchanged & (field[1:] == field[:-1])
    return deltas


def _delta_decode_ngrams(deltas: Sequence[np.ndarray]) -> np.ndarray:
    """Invert ``_delta_encode_ngrams`` into one array, resetting a field's running sum when an earlier field changes."""
    ngrams = stack_ngram_fields(*deltas)
    changed = np.zeros(len(deltas[0]), bool)
    changed[:1] = True
    for field_index, delta in enumerate(deltas):
        run_starts = np.flatnonzero(changed)
        run_totals = np.add.reduceat(delta, run_starts, dtype=np.int64)
        if run_totals.max(initial=0) >= 2**31:
            ngrams = ngrams.astype(np.int64, copy=False)
        field = ngrams[field_index]
        field[run_starts[1:]] -= run_totals[:-1]
        np.cumsum(field, dtype=field.dtype, out=field)
        changed |= delta > 0
    return ngrams


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(ngrams.shape[1], np.uint64)
    for field in ngrams:
        hashes *= GOLDEN_GAMMA
        hashes += field.astype(np.uint64)
    return mix64(hashes)


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return zip(keys[order[run_starts]].tolist(), np.split(order, run_starts[1:]))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _group_rows_by_shard(
    batches: Batches, *extra_keys: str
) -> Iterator[tuple[int, Iterator[dict]]]:
    """Yield rows grouped by shard, releasing memory between shards because their counts dominate worker memory."""
    for (shard, *_), rows in groupby(
        _rows(batches), lambda row: [row[name] for name in ("shard", *extra_keys)]
    ):
        release_free_memory()
        yield shard, rows
    release_free_memory()


def _to_record_batches(rows: Iterable[dict]) -> Batches:
    rows = list(rows)
    return [pa.RecordBatch.from_pylist(rows)] if rows else []


def _pack_counts(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    return _pack_columns(*_delta_encode_ngrams(ngrams), counts)


def _unpack_counts(parcel: dict) -> tuple[np.ndarray, np.ndarray]:
    *deltas, counts = _unpack_columns(parcel["data"])
    return _delta_decode_ngrams(deltas), counts


def _build_count_messages(
    ngrams: np.ndarray, counts: np.ndarray, shards: np.ndarray
) -> Batches:
    return _to_record_batches(
        {
            "shard": shard,
            "data": _pack_counts(ngrams.take(indices, axis=1), counts[indices]),
        }
        for shard, indices in _group_indices_by_key(shards)
    )


def _merge_ngram_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum one or more sorted ``(ngrams, counts)`` chunks, merging them incrementally."""
    buffer, num_pending = [], 0

    def merge_buffer() -> tuple[np.ndarray, np.ndarray]:
        if len(buffer) == 1:
            return buffer.pop()
        ngrams, counts = map(np.hstack, zip(*buffer))
        buffer.clear()
        return sum_ngram_counts(ngrams, counts)

    for chunk in partial_counts:
        buffer.append(chunk)
        num_pending += len(chunk[1])
        if num_pending > _MERGE_THRESHOLD:
            buffer, num_pending = [merge_buffer()], 0
    return merge_buffer()


def _repartition_and_sort(messages: DataFrame, *keys: str) -> DataFrame:
    return messages.repartition(*keys).sortWithinPartitions(*keys)


def _encode_blocks(
    docs: DataFrame, size: int, entries: DataFrame, shard_bytes: int
) -> DataFrame:
    """Encode ``docs`` as one row per block, looking up words in ``entries``. ``size`` is the total text size in bytes."""
    num_shards = (size + 4 * _ENTRY_DTYPE.itemsize * entries.count()) // shard_bytes + 1

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(
            pd.unique(
                word_keys(TokenizedTexts(block["text"]), block["model"].to_numpy() // 2)
            )
        )
        return build_messages(block, scale_hashes(keys, num_shards), keys)

    def lookup_entries(requests: pa.Table, shard_entries: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        indices = pd.Index(shard_entries["key"].to_numpy()).get_indexer(
            unpack_records(requests, np.int64)
        )
        records = np.zeros(len(shard_entries) + 1, _ENTRY_DTYPE)
        for name in _ENTRY_DTYPE.names:
            records[name][:-1] = shard_entries[name].to_numpy()
        return reply(requests, records.take(indices))

    def encode(block: pa.Table, replies: pa.Table) -> pa.Table:
        words = TokenizedTexts(block["text"])
        models = block["model"].to_numpy()
        keys = word_keys(words, models // 2)
        records = unpack_responses(replies, _ENTRY_DTYPE)
        indices = pd.factorize(keys, sort=True)[0]
        ids = apply_word_shapes(words, keys, records["id"][indices])
        counts = np.where(
            np.repeat(models % 2, words.counts),
            records["count1"][indices],
            records["count0"][indices],
        )
        data = _pack_columns(
            block["doc_id"].to_numpy(), models, words.counts, ids, counts
        )
        return pa.table({"block": block["block"][:1], "data": [data]})

    blocks = partition_into_blocks(
        docs, F.xxhash64("text", "doc_id"), size, min(BLOCK_BYTES, shard_bytes)
    ).groupBy("block")
    entries = entries.withColumn(
        "shard",
        F.shiftright(F.shiftrightunsigned("key", 32) * num_shards, 32).cast("int"),
    )
    requests = blocks.applyInArrow(build_requests, MESSAGE_SCHEMA)
    replies = (
        requests.groupBy("shard")
        .cogroup(entries.groupBy("shard"))
        .applyInArrow(lookup_entries, MESSAGE_SCHEMA)
    )
    return blocks.cogroup(replies.groupBy("block")).applyInArrow(
        encode, "block int, data binary"
    )


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's document ids and, per word, the trigram ending in it, its unigram count and its document index."""
    doc_ids, models, lengths, ids, counts = _unpack_columns(block["data"])
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    has_prev = ~is_run_start(doc_indices)
    prev_ids = np.roll(ids, 1) * has_prev
    return (
        doc_ids,
        stack_ngram_fields(
            np.repeat(models, lengths), prev_ids, np.roll(prev_ids, 1) * has_prev, ids
        ),
        counts,
        doc_indices,
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Maps trigrams and bigrams to the shards that count them."""

    shards: int

    def span(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each middle word's first shard and shard count. Rarer words span fewer shards, following Zipf's law."""
        rank = np.maximum(ngrams[1].astype(np.int64) - FIRST_WORD_ID + 1, 1)
        return (
            scale_hashes(_hash_ngrams(ngrams[:2]), self.shards),
            (self.shards - 1) // rank + 1,
        )

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        shards = scale_hashes(_hash_ngrams(ngrams[:2]), self.shards)
        hot_indices = np.flatnonzero(ngrams[1] < FIRST_WORD_ID + self.shards)
        hot_keys = ngrams[:3].take(hot_indices, axis=1)
        first_shard, num_shards = self.span(hot_keys)
        shards[hot_indices] = (
            first_shard + scale_hashes(_hash_ngrams(hot_keys), num_shards)
        ) % self.shards
        return shards


def _count_trigrams(blocks: DataFrame, layout: _ShardLayout) -> DataFrame:
    def count(batches: Batches) -> Batches:
        for block in _rows(batches):
            trigrams, counts = sum_ngram_counts(_decode_block(block)[1])
            yield from _build_count_messages(
                trigrams, counts, layout.shard_of(trigrams)
            )

    def merge(batches: Batches) -> Batches:
        for shard, messages in _group_rows_by_shard(batches):
            data = _pack_counts(*_merge_ngram_counts(map(_unpack_counts, messages)))
            yield from _to_record_batches([{"shard": shard, "copies": 1, "data": data}])

    return _repartition_and_sort(
        blocks.mapInArrow(count, _MESSAGE_SCHEMA), "shard"
    ).mapInArrow(merge, _COUNTS_SCHEMA)


def _count_continuations(parcel: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the (n-1)-gram suffixes in a message and the number of distinct words preceding each."""
    return sum_ngram_counts(drop_first_word(_unpack_counts(parcel)[0]))


def _count_bigrams(trigrams: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Compute bigram continuation counts as messages, each to be replicated to ``copies`` consecutive shards."""

    def count(batches: Batches) -> Batches:
        for bigrams, counts in map(_count_continuations, _rows(batches)):
            yield from _build_count_messages(bigrams, counts, layout.shard_of(bigrams))

    def merge(batches: Batches) -> Batches:
        for _, messages in _group_rows_by_shard(batches):
            bigrams, counts = _merge_ngram_counts(map(_unpack_counts, messages))
            first_shard, num_replicas = layout.span(bigrams)
            yield from _to_record_batches(
                {
                    "shard": first_shard[indices[0]],
                    "copies": num_replicas[indices[0]],
                    "data": _pack_counts(bigrams[:, indices], counts[indices]),
                }
                for _, indices in _group_indices_by_key(
                    num_replicas * layout.shards + first_shard
                )
            )

    return _repartition_and_sort(
        trigrams.mapInArrow(count, _MESSAGE_SCHEMA), "shard"
    ).mapInArrow(merge, _COUNTS_SCHEMA)


def _count_unigrams(bigrams: DataFrame) -> DataFrame:
    """Count the distinct preceding words (``n``) for each ``model`` and word ``id``."""

    def count(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            unigrams, counts = _merge_ngram_counts(
                map(_count_continuations, batch.to_pylist())
            )
            yield pa.record_batch(
                [*unigrams.astype(np.int64), counts], names=["model", "id", "n"]
            )

    return (
        bigrams.mapInArrow(count, "model long, id long, n long")
        .groupBy("model", "id")
        .agg(F.sum("n").alias("n"))
    )


def _entries(vocabulary: Vocabulary, unigrams: DataFrame) -> DataFrame:
    """Return each word's ``key`` and ``_ENTRY_DTYPE`` fields. Words missing from ``unigrams`` get counts of 0."""
    counts = (
        F.sum(F.when(F.col("model") % 2 == fold, F.col("n"))).alias(f"count{fold}")
        for fold in (0, 1)
    )
    by_word = unigrams.groupBy(F.shiftright("model", 1).alias("language"), "id").agg(
        *counts
    )
    return (
        vocabulary.words.join(by_word, ["language", "id"], "left")
        .select("key", *_ENTRY_DTYPE.names)
        .fillna(0)
    )


def _build_unigram_model(unigrams: DataFrame, vocab_sizes: np.ndarray) -> UnigramModel:
    counts_of_counts = np.zeros((len(vocab_sizes), 5), np.int64)
    totals = np.zeros(len(vocab_sizes), np.int64)
    by_count = unigrams.groupBy("model", F.least("n", F.lit(5))).agg(
        F.count("*"), F.sum("n")
    )
    for model, count, n_words, total in by_count.collect():
        counts_of_counts[model, count - 1] = n_words
        totals[model] += total
    return UnigramModel(counts_of_counts, totals, vocab_sizes)


def _common_counts(unigrams: DataFrame, num_models: int, ids: int) -> np.ndarray:
    """Collect each model's unigram counts for word ids below ``ids``: the word shapes and the most frequent words."""
    common = unigrams.where(F.col("id") < ids).toArrow()
    counts = np.zeros((num_models, ids), np.int64)
    counts[common["model"].to_numpy(), common["id"].to_numpy()] = common["n"].to_numpy()
    return counts


def _discounts(counts: DataFrame, num_models: int) -> np.ndarray:
    def compute_counts_of_counts(batches: Batches) -> Batches:
        for message in _rows(batches):
            model_deltas, *_, ngram_counts = _unpack_columns(message["data"])
            histogram = smoothing.counts_of_counts(
                _delta_decode_ngrams([model_deltas]), ngram_counts, num_models
            )
            yield pa.record_batch(
                {"cell": np.arange(histogram.size), "n": histogram.ravel()}
            )

    totals = np.zeros(4 * num_models, np.int64)
    for cell, total in (
        counts.mapInArrow(compute_counts_of_counts, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .collect()
    ):
        totals[cell] = total
    return smoothing.discounts(totals.reshape(num_models, 4))


def _build_score_requests(layout: _ShardLayout, batches: Batches) -> Batches:
    """Build one request per block and shard with the trigrams to score, their unigram counts and their document ids."""
    for block in _rows(batches):
        doc_ids, trigrams, counts, doc_indices = _decode_block(block)
        requests = []
        for shard, indices in _group_indices_by_key(layout.shard_of(trigrams)):
            shard_trigrams = trigrams.take(indices, axis=1)
            shard_docs = doc_indices[indices]
            order = np.argsort(smoothing.sort_keys(shard_trigrams))
            is_doc_start = is_run_start(shard_docs)
            deltas = _delta_encode_ngrams(shard_trigrams.take(order, axis=1))
            data = _pack_columns(
                *deltas,
                counts[indices][order],
                np.cumsum(is_doc_start)[order] - 1,
                _steps(doc_ids[shard_docs[is_doc_start]]),
            )
            requests.append({"shard": shard, "data": data, "sender": block["block"]})
        yield from _to_record_batches(requests)


def _score_request(
    unigrams: UnigramModel,
    common_counts: np.ndarray,
    tries_by_order: dict[int, NgramTrie],
    request: dict,
) -> dict:
    """Score a request, returning each document's language, word count in this shard and negative log probability."""
    *deltas, counts, doc_indices, doc_id_deltas = _unpack_columns(request["data"])
    trigrams = _delta_decode_ngrams(deltas)
    models, ids = trigrams[0], trigrams[-1]
    is_common = ids < common_counts.shape[1]
    counts = np.where(is_common, common_counts[models, ids * is_common], counts)
    ngrams = {3: trigrams, 2: drop_first_word(trigrams)}
    probabilities = unigrams.probabilities(models, counts)
    for order in sorted(tries_by_order):
        probabilities = tries_by_order[order].interpolate(ngrams[order], probabilities)
    probabilities[ids < FIRST_WORD_ID] /= _WORDS_PER_SHAPE
    quantized_nll = np.rint(-np.log(probabilities) * _UNITS_PER_NAT)

    languages = np.zeros(len(doc_id_deltas), np.int64)
    languages[doc_indices] = models // 2
    data = _pack_columns(
        doc_id_deltas,
        languages,
        np.bincount(doc_indices),
        np.bincount(doc_indices, quantized_nll),
    )
    return {"sender": request["sender"], "data": data}


def _score_shard_requests(
    unigrams: UnigramModel,
    common_counts: np.ndarray,
    discounts: dict[int, np.ndarray],
    batches: Batches,
) -> Batches:
    """Join requests with counts. Each shard's counts must arrive first; its requests are then scored one at a time."""
    for _, shard_rows in _group_rows_by_shard(batches, "server"):
        tries_by_order = {}
        for order, messages in groupby(shard_rows, itemgetter("order")):
            if order == _REQUEST_TAG:
                for request in messages:
                    yield from _to_record_batches(
                        [
                            _score_request(
                                unigrams, common_counts, tries_by_order, request
                            )
                        ]
                    )
            else:
                tries_by_order[order] = NgramTrie(
                    *_merge_ngram_counts(map(_unpack_counts, messages)),
                    discounts[order],
                )
        tries_by_order.clear()


def _aggregate_responses(replies: Batches) -> Batches:
    """Pre-aggregate each batch of shard responses into one row per document instead of one per document and shard."""
    for batch in replies:
        unpacked = (
            (np.cumsum(deltas), *rest)
            for deltas, *rest in map(_unpack_columns, batch["data"].to_pylist())
        )
        names = ["doc_id", "language", "n_words", "cost"]
        partial_scores = pa.table(
            [np.concatenate(column, dtype=np.int64) for column in zip(*unpacked)], names
        )
        totals = partial_scores.group_by(names[:2], use_threads=False).aggregate(
            [(name, "sum") for name in names[2:]]
        )
        yield from totals.rename_columns(names).to_batches()


class TrigramModels:
    """Interpolated modified Kneser-Ney models for the languages of ``trusted`` (``doc_id``, ``text``, ``lang``).

    A null ``lang`` is treated as a separate language, and rows with a null id or text are ignored. Every word that occurs
    at least twice in a language is modelled. Each shard holds the counts for ``shard_bytes`` of text; this setting does
    not affect results. The counts are stored in tables written by ``materialize``.
    """

    def __init__(
        self,
        trusted: DataFrame,
        materialize: Materializer,
        shard_bytes: int = 12 * 2**20,
    ):
        limit_arrow_batch_size(trusted.sparkSession)
        total_bytes = total_text_bytes(trusted)
        self._store = materialize
        self._shard_bytes = shard_bytes
        self._layout = layout = _ShardLayout(total_bytes // shard_bytes + 1)
        self.vocabulary = vocabulary = Vocabulary.of(
            trusted, layout.shards, materialize
        )
        initial_entries = vocabulary.words.select(
            "key", "id", F.lit(0).alias("count0"), F.lit(0).alias("count1")
        )
        with interim_tables(trusted.sparkSession) as materialize_temp:
            blocks = materialize_temp(
                _encode_blocks(
                    self._with_model(trusted, other_half=False),
                    total_bytes,
                    initial_entries,
                    shard_bytes,
                )
            )
            trigrams = materialize(_count_trigrams(blocks, layout))
        bigrams = materialize(_count_bigrams(trigrams, layout))
        unigrams = materialize(_count_unigrams(bigrams))
        num_models = 2 * len(vocabulary.languages)
        self._counts = trigrams.withColumn("order", F.lit(3)).unionByName(
            bigrams.withColumn("order", F.lit(2))
        )
        self._discounts = {
            3: _discounts(trigrams, num_models),
            2: _discounts(bigrams, num_models),
        }
        num_common_ids = max(FIRST_WORD_ID, _COMMON_COUNTS // max(num_models, 1))
        self._entries = materialize(
            _entries(vocabulary, unigrams.where(F.col("id") >= num_common_ids))
        )
        self._unigrams = _build_unigram_model(unigrams, np.repeat(vocabulary.sizes, 2))
        self._common_counts = _common_counts(unigrams, num_models, num_common_ids)

    def _with_model(self, docs: DataFrame, other_half: bool) -> DataFrame:
        fold = F.pmod(F.xxhash64("text"), F.lit(2))
        model = 2 * language_index(self.vocabulary.languages) + (
            1 - fold if other_half else fold
        )
        return (
            docs.select(F.col("doc_id").cast("long"), "text", model)
            .toDF("doc_id", "text", "model")
            .dropna()
        )

    def _servers(self, blocks: DataFrame) -> DataFrame:
        """Compute how many tasks each shard needs so that none gets more than twice the average trigram load."""
        layout = self._layout

        def compute_shard_loads(batches: Batches) -> Batches:
            for block in _rows(batches):
                counts = np.bincount(layout.shard_of(_decode_block(block)[1]))
                yield pa.record_batch(
                    {"shard": np.flatnonzero(counts), "load": counts[counts > 0]}
                )

        by_shard = (
            blocks.mapInArrow(compute_shard_loads, "shard long, load long")
            .groupBy("shard")
            .agg(F.sum("load").alias("load"))
        )
        by_shard = self._store(by_shard)
        num_tasks = max(
            layout.shards,
            int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2,
        )
        load_per_task = (by_shard.agg(F.sum("load")).first()[0] or 1) / num_tasks
        return broadcast_if_small(
            by_shard.select(
                "shard", F.ceil(F.col("load") / (2 * load_per_task)).alias("servers")
            )
        )

    def perplexities(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``n_words`` and per-word ``perplexity`` for each document that can be scored.

        A document needs an id, at least one word and a modelled language. Rows sharing id and language are scored as one.
        """
        total_bytes = total_text_bytes(docs)
        num_passes = min(
            _NUM_PASSES,
            max(1, total_bytes // (_MIN_SHARDS_PER_PASS * self._shard_bytes)),
        )
        scores = []
        for pass_index in range(num_passes):
            pass_docs = docs.where(
                F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(num_passes))
                == pass_index
            )
            pass_docs = self._with_model(pass_docs, other_half=True)
            with interim_tables(docs.sparkSession) as materialize_temp:
                blocks = materialize_temp(
                    _encode_blocks(
                        pass_docs,
                        total_bytes // num_passes,
                        self._entries,
                        self._shard_bytes,
                    )
                )
                scores.append(self._store(self._scores(blocks)))
        return reduce(DataFrame.unionByName, scores)

    def _scores(self, blocks: DataFrame) -> DataFrame:
        layout = self._layout
        tasks_per_shard = self._servers(blocks)
        counts = self._counts.withColumn("copy", explode_range("copies"))
        counts = counts.withColumn(
            "shard", (F.col("shard") + F.col("copy")) % layout.shards
        ).drop("copies", "copy")
        counts = counts.join(tasks_per_shard, "shard").withColumn(
            "server", explode_range("servers")
        )
        requests = blocks.mapInArrow(
            partial(_build_score_requests, layout), f"{_MESSAGE_SCHEMA}, sender long"
        ).join(tasks_per_shard, "shard")
        requests = requests.withColumns(
            {"server": F.pmod("sender", "servers"), "order": F.lit(_REQUEST_TAG)}
        )

        messages = counts.unionByName(requests, allowMissingColumns=True).repartition(
            "shard", "server"
        )
        messages = messages.sortWithinPartitions("shard", "server", F.desc("order"))
        score_requests = partial(
            _score_shard_requests, self._unigrams, self._common_counts, self._discounts
        )
        responses = _repartition_and_sort(
            messages.mapInArrow(score_requests, "sender long, data binary"), "sender"
        )
        partial_scores = responses.mapInArrow(
            _aggregate_responses, "doc_id long, language long, n_words long, cost long"
        )
        totals = partial_scores.groupBy("doc_id", "language").agg(
            *(F.sum(name).alias(name) for name in ("n_words", "cost"))
        )
        return totals.select(
            "doc_id",
            F.get(
                F.lit(self.vocabulary.languages).cast("array<string>"),
                F.col("language").cast("int"),
            ).alias("lang"),
            "n_words",
            F.exp(F.col("cost") / F.col("n_words") / _UNITS_PER_NAT).alias(
                "perplexity"
            ),
        )
