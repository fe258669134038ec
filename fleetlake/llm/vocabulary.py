"""Language model vocabularies: a table that assigns an id to every repeated word in each language.

Words are keyed by 64-bit hashes. The table stays distributed and grows with the corpus. Ids only keep n-grams compact.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.arrays import mix64
from fleetlake.llm.frames import Materializer, null_to_empty
from fleetlake.llm.words import TokenizedTexts

# An out-of-vocabulary (OOV) word is represented by its shape: a bitmask of the character classes it contains.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next((1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 0)
    for byte in range(256)
)

# Id 0 marks the start of a text, followed by shape ids and then word ids by descending frequency. The last shape is
# for any word identical to the previous two; without it, spam that repeats a common word would get a high probability.
_REPETITION_SHAPE_ID = 1 + 2 ** len(_CHAR_CLASSES)
FIRST_WORD_ID = _REPETITION_SHAPE_ID + 1
_MAX_LANGUAGES = 2**14


def word_keys(words: TokenizedTexts, language_ids: np.ndarray) -> np.ndarray:
    """Return a language-specific hash key for each word, given the language index of each text."""
    return words.hashes() ^ np.repeat(mix64(language_ids), words.counts)


def apply_word_shapes(
    words: TokenizedTexts, keys: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return ``ids`` with shape ids substituted for OOV words (passed as 0) and words identical to the previous two."""
    char_classes = np.frombuffer(words.data.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    ids = np.where(ids > 0, ids, 1 + np.bitwise_or.reduceat(char_classes, words.starts))
    repeat_idx = 2 + np.flatnonzero((keys[2:] == keys[1:-1]) & (keys[2:] == keys[:-2]))
    ids[repeat_idx[words.text_of(repeat_idx) == words.text_of(repeat_idx - 2)]] = (
        _REPETITION_SHAPE_ID
    )
    return ids


def language_index(languages: list[str]) -> Column:
    """Return the zero-based index of a row's ``lang`` in ``languages``, or null if it is not listed."""
    position = F.array_position(
        F.lit(languages).cast("array<string>"), null_to_empty("lang")
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    for batch in batches:
        words = TokenizedTexts(batch["text"])
        language_ids = batch["language"].to_numpy()
        key_idx, keys = pd.factorize(word_keys(words, language_ids))
        key_languages = np.zeros(len(keys), np.int32)
        key_languages[key_idx] = np.repeat(language_ids, words.counts)
        yield pa.record_batch(
            {
                "language": key_languages,
                "key": keys.view(np.int64),
                "n": np.bincount(key_idx),
            }
        )


def _assign_word_ids(counts: DataFrame, n_shards: int) -> DataFrame:
    """Assign contiguous word ids per language, roughly by descending frequency, ranking within task-sized groups."""
    group_cols = ["language", "tier", "shard"]
    words = counts.withColumns(
        {"tier": -F.floor(4 * F.log2("n")), "shard": F.pmod("key", F.lit(n_shards))}
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("language").orderBy("tier", "shard")
    ) - F.col("count")
    offsets = (
        words.groupBy(*group_cols)
        .count()
        .select(*group_cols, group_offset.alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(F.desc("n"), "key")
        )
        - 1
    )
    return words.join(offsets, group_cols).select(
        "key", "language", (FIRST_WORD_ID + rank).alias("id")
    )


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of whitespace-delimited words. Case and punctuation are kept, as they distinguish junk from prose.

    ``words`` has the columns ``key``, ``language`` (an index) and ``id``. ``sizes`` holds the id count per language.
    """

    languages: list[str]
    sizes: np.ndarray
    words: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, n_shards: int, materialize: Materializer
    ) -> "Vocabulary":
        """Build from all (``lang``, word) pairs seen at least twice. Singletons are left to estimate the OOV rate."""
        distinct_langs = (
            docs.select(null_to_empty("lang").alias("lang"))
            .distinct()
            .where(F.is_valid_utf8("lang"))
        )
        languages = sorted(row.lang for row in distinct_langs.take(_MAX_LANGUAGES + 1))
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(
                f"there are more than {_MAX_LANGUAGES} languages; does lang hold something else?"
            )
        texts = (
            docs.select("text", language_index(languages))
            .toDF("text", "language")
            .dropna()
        )
        counts = texts.mapInArrow(_count_words, "language int, key long, n long")
        repeated_words = materialize(
            counts.groupBy("language", "key").agg(F.sum("n").alias("n")).where("n > 1")
        )
        sizes = np.full(len(languages), FIRST_WORD_ID, np.int64)
        for language_id, count in repeated_words.groupBy("language").count().collect():
            sizes[language_id] += count
        return cls(
            languages, sizes, materialize(_assign_word_ids(repeated_words, n_shards))
        )
