"""Scores texts for toxicity with a model trained by positive-unlabelled (PU) learning.

Moderators confirm abuse but rarely confirm its absence, so no negative examples are used (see ``pu_learning``).
Features are binary indicators for words and their stems (prefixes shared by inflected forms). They are not normalized
by text length, because a few slurs make even a long text toxic.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrays import (
    sizes_to_offsets,
    list_array,
    mix64,
    is_run_start,
    whole,
)
from fleetlake.llm.descent import sigmoid
from fleetlake.llm.frames import batch_udf, interim_tables
from fleetlake.llm.pu_learning import Examples, fit_non_negative_pu
from fleetlake.llm.words import NON_ALPHANUMERIC_ASCII, TokenizedTexts

_STEM_BYTES = (4, 5, 6)
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Minimum z-score: a feature must be this many standard errors more common in toxic than in unlabelled texts.
_MIN_ENRICHMENT = 2.5


def _hash_words_and_stems(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a (text indices, hashes) pair for whole words and for each stem length."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    words = TokenizedTexts(normalized, NON_ALPHANUMERIC_ASCII)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    hash_groups = [(text_idx, words.hashes())]
    for stem_length in _STEM_BYTES:
        eligible_idx = np.flatnonzero(words.ends - words.starts >= stem_length)
        hash_groups.append(
            (
                text_idx[eligible_idx],
                mix64(words.eight_bytes(words.starts[eligible_idx], stem_length)),
            )
        )
    return [(text_idx, hashes.view(np.int64)) for text_idx, hashes in hash_groups]


def _build_sparse_examples(
    rows: np.ndarray, columns: np.ndarray, n_examples: int
) -> Examples:
    pairs = np.sort(rows << 32 | columns)
    pairs = pairs[is_run_start(pairs)]
    return Examples(pairs >> 32, pairs & 0xFFFFFFFF, n_examples)


def _to_list_array(examples: Examples, values: np.ndarray) -> pa.ListArray:
    return list_array(
        values, sizes_to_offsets(np.bincount(examples.rows, minlength=examples.count))
    )


def _extract_distinct_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct feature hashes of each text."""
    rows, hashes = map(np.concatenate, zip(*_hash_words_and_stems(texts)))
    columns, distinct_hashes = pd.factorize(hashes)
    examples = _build_sparse_examples(rows, columns, len(texts))
    return _to_list_array(examples, distinct_hashes[examples.columns])


def _vectorize_texts(texts: pa.Array, features: pd.Index) -> Examples:
    """Encode each text as a sparse binary vector over ``features``."""
    rows, columns = [], []
    for text_idx, hashes in _hash_words_and_stems(texts):
        feature_idx = features.get_indexer(hashes)
        rows.append(text_idx[feature_idx >= 0])
        columns.append(feature_idx[feature_idx >= 0])
    return _build_sparse_examples(
        np.concatenate(rows), np.concatenate(columns), len(texts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier holding the selected feature hashes and their weights. The last weight is the bias."""

    features: pd.Index
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(_vectorize_texts(texts, self.features).margins(self.weights))
        )


def _sample_distinct_texts(
    docs: DataFrame, sample_size: int, is_toxic: bool
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` distinct texts by taking those with the smallest hashes."""
    texts = docs.select(
        F.col("text").alias("text"), F.xxhash64(F.lit(is_toxic), "text").alias("draw")
    ).dropna()
    max_hash = (
        texts.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = texts.where(F.col("draw") <= F.lit(max_hash)).dropDuplicates(["draw"])
    return sample.withColumn("toxic", F.lit(is_toxic))


def _select_enriched_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, max_features: int
) -> pd.Index:
    """Select the features most overrepresented in toxic texts relative to unlabelled ones, ranked by z-score."""
    features_udf = batch_udf(
        sample.sparkSession, _extract_distinct_features, "array<long>"
    )
    text_features = sample.select("toxic", features_udf("text").alias("features"))
    occurrences = text_features.select("toxic", F.explode("features").alias("feature"))
    counts = occurrences.groupBy("feature").agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    toxic_fraction = n_toxic / (n_toxic + n_unlabelled)
    variance = F.col("texts") * toxic_fraction * (1 - toxic_fraction)
    enrichment = (F.col("toxic") - F.col("texts") * toxic_fraction) / F.sqrt(
        variance + 1
    )
    top_features = (
        counts.where(enrichment >= _MIN_ENRICHMENT)
        .orderBy(enrichment.desc(), "feature")
        .limit(max_features)
    )
    return pd.Index([row.feature for row in top_features.collect()], dtype=np.int64)


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 4_096,
) -> ToxicityModel:
    """Train on the ``text`` of ``toxic`` and ``unlabelled`` rows, where ``prior`` is the toxic fraction of the latter.

    The model is fitted on a sample of at most ``max_toxic`` and ``max_unlabelled`` untruncated texts. Spark selects
    at most ``max_features`` features, and only their occurrences in the sample are collected to the driver. Texts are
    deduplicated and nulls are dropped. If either sample is empty, or the prior is 0 or 1, the model predicts the prior.
    """
    spark = toxic.sparkSession
    with interim_tables(spark) as materialize:
        sample = materialize(
            _sample_distinct_texts(toxic, max_toxic, True).unionByName(
                _sample_distinct_texts(unlabelled, max_unlabelled, False)
            )
        )
        sample_sizes = dict(sample.groupBy("toxic").count().collect())
        if len(sample_sizes) < 2 or not 0 < prior < 1:
            clipped_prior = np.clip([prior], 1e-9, 1 - 1e-9)
            return ToxicityModel(
                pd.Index([], dtype=np.int64),
                np.log(clipped_prior / (1 - clipped_prior)),
            )
        features = _select_enriched_features(
            sample, sample_sizes[True], sample_sizes[False], max_features
        )

        def get_feature_indices(texts: pa.Array) -> pa.ListArray:
            examples = _vectorize_texts(texts, features)
            return _to_list_array(examples, examples.columns.astype(np.int32))

        feature_indices = batch_udf(spark, get_feature_indices, "array<int>")(
            "text"
        ).alias("numbers")
        sample_table = (
            sample.select("toxic", "draw", feature_indices).toArrow().sort_by("draw")
        )

    def build_examples(is_toxic: bool) -> Examples:
        indices = whole(sample_table.filter(pc.field("toxic") == is_toxic)["numbers"])
        return Examples(
            pc.list_parent_indices(indices).to_numpy(),
            indices.flatten().to_numpy(),
            len(indices),
        )

    weights = fit_non_negative_pu(
        build_examples(True), build_examples(False), len(features), prior
    )
    nonzero_idx = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_idx], np.append(weights[nonzero_idx], weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1] that depends only on the full ``text``. Null and empty texts score lowest."""
    return docs.withColumn(
        "score", batch_udf(docs.sparkSession, model.scores, "double")("text")
    )
