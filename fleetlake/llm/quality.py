"""Filters out documents with high perplexity under language models trained on trusted text."""

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import interim_tables, null_to_empty, stored, temp_column_name
from fleetlake.llm.kneser_ney import TrigramModels
from fleetlake.operators.joins import broadcast_if_small

# Quantiles are computed exactly from a histogram of all trusted texts, with a bin width of 0.5% in perplexity.
_BINS_PER_NAT = 200
# Allow each document the surprisal of about one unknown word, which would otherwise get very short ones rejected.
_TOLERANCE_NATS = 20
# A trusted text is an outlier if it exceeds the 90th percentile by this multiple of (p90 - median).
_OUTLIER_SPREAD_MULTIPLIER = 3


@dataclass(frozen=True)
class QualitySettings:
    """A language's threshold is the ``trusted_quantile`` of the held-out perplexities of its distinct trusted texts.

    Extreme outliers are excluded, so mislabelled low-quality texts do not set the threshold while they make up under
    10% of the trusted texts. Other documents do not affect it, so any fraction of them can be rejected. A language with
    fewer than ``min_trusted`` distinct trusted texts is not filtered. ``shard_bytes`` is passed to ``TrigramModels``.
    """

    trusted_quantile: float = 0.999
    min_trusted: int = 10
    shard_bytes: int = 12 * 2**20


def _perplexity_bin() -> Column:
    return F.ceil(
        (F.log("perplexity") - _TOLERANCE_NATS / F.col("n_words")) * _BINS_PER_NAT
    )


def _histogram_quantile(bin_counts: pd.Series, quantile: float) -> int:
    return int((bin_counts.cumsum() >= quantile * bin_counts.sum()).idxmax())


def _threshold_bin(
    scores: DataFrame, training_docs: DataFrame, settings: QualitySettings
) -> Column:
    """Return the highest accepted perplexity bin for each row's language, or null if the language is not filtered.

    Only the histogram is collected: on the order of a thousand bins per language in the vocabulary, at any corpus size.
    """
    digest = F.xxhash64("text").alias("digest")
    digests = (
        training_docs.where(_has_words())
        .select("doc_id", null_to_empty("lang").alias("lang"), digest)
        .distinct()
    )
    text_bins = (
        digests.join(scores, ["doc_id", "lang"])
        .groupBy("lang", "digest")
        .agg(F.min(_perplexity_bin()).alias("bin"))
    )
    threshold_entries = []
    for lang, histogram in (
        text_bins.groupBy("lang", "bin").count().toArrow().to_pandas().groupby("lang")
    ):
        counts = histogram.set_index("bin").sort_index()["count"]
        if counts.sum() >= settings.min_trusted:
            median = _histogram_quantile(counts, 0.5)
            p90 = _histogram_quantile(counts, 0.9)
            inlier_counts = counts.loc[
                : p90 + _OUTLIER_SPREAD_MULTIPLIER * (p90 - median + 1)
            ]
            threshold_entries += F.lit(lang), F.lit(
                _histogram_quantile(inlier_counts, settings.trusted_quantile)
            )
    return F.try_element_at(
        F.create_map(*threshold_entries).cast("map<string, long>"), F.col("lang")
    )


def _compute_quality_results(
    docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute and materialize quality results for the documents that can be scored."""
    docs = docs.select("doc_id", "text", "lang").toDF("doc_id", "text", "lang")
    with interim_tables(docs.sparkSession) as materialize:
        distinct_trusted_ids = broadcast_if_small(
            materialize(trusted_ids.select("doc_id").distinct())
        )
        training_docs = docs.join(distinct_trusted_ids, "doc_id", "semi")
        models = TrigramModels(training_docs, materialize, settings.shard_bytes)
        scores = materialize(models.perplexities(docs))
        with_thresholds = scores.withColumn(
            "top_bin", _threshold_bin(scores, training_docs, settings)
        )
        threshold = F.exp(
            F.col("top_bin") / _BINS_PER_NAT + _TOLERANCE_NATS / F.col("n_words")
        ).alias("threshold")
        keep = F.coalesce(_perplexity_bin() <= F.col("top_bin"), F.lit(True)).alias(
            "keep"
        )
        return stored(
            with_thresholds.select(
                "doc_id", "lang", "n_words", "perplexity", threshold, keep
            )
        )


def _has_words() -> Column:
    return null_to_empty("text").rlike(r"\S")


def assess_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` for each row of ``docs``.

    The threshold is set per language and raised for short texts, whose perplexity varies more.

    The models are trained on all documents whose ``doc_id`` is in ``trusted_ids``. No text is scored by a model trained
    on it. A null ``lang`` is treated as its own language and returned as an empty string. Other columns are ignored.

    Null or blank texts have no perplexity and are rejected. Rows that cannot be assessed are kept: those without a
    ``doc_id`` and those in a language with no threshold. Rows with the same id and language are scored as one text.
    Documents with equal perplexities get the same result.
    """
    doc_keys = docs.select(
        F.col("doc_id").alias("doc_id"),
        null_to_empty("lang").alias("lang"),
        _has_words().alias("has_words"),
    )
    return doc_keys.join(
        _compute_quality_results(docs, trusted_ids, settings),
        ["doc_id", "lang"],
        "left",
    ).select(
        "doc_id",
        "lang",
        F.when(F.col("has_words"), F.col("perplexity")).alias("perplexity"),
        "threshold",
        (F.col("has_words") & F.coalesce("keep", F.lit(True))).alias("keep"),
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    doc_id_col = temp_column_name()
    lang_col = temp_column_name()
    rejected_keys = (
        _compute_quality_results(docs, trusted_ids, settings)
        .where("NOT keep")
        .select("doc_id", "lang")
        .toDF(doc_id_col, lang_col)
    )
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        null_to_empty("lang") == F.col(lang_col)
    )
    return docs.where(_has_words()).join(
        broadcast_if_small(rejected_keys), join_condition, "anti"
    )
