import math
import random
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import kneser_ney, smoothing
from fleetlake.llm.frames import stored
from fleetlake.llm.kneser_ney import TrigramModels
from fleetlake.llm.quality import drop_low_quality, assess_quality
from fleetlake.llm.vocabulary import FIRST_WORD_ID
from tests.llm.brute_force import ngrams
from tests.llm.corpus import (
    VOCABULARY,
    assert_same_tuples,
    generate_unique_words,
    make_edge_case_documents,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sequences, vocabulary_size):
        self.uniform = 1 / vocabulary_size
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            trigram
            for word_ids in sequences
            for trigram in ngrams([0, 0, *word_ids], 3)
        )
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimated_discounts = [
                (
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    if n[c] and n[1]
                    else 0
                )
                for c in (1, 2, 3)
            ]
            self.discounts[order] = [
                0,
                *(
                    estimated_discounts
                    if all(0 < d < c for c, d in enumerate(estimated_discounts, 1))
                    else [0.5, 1, 1.5]
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else self.uniform
        )
        next_word_counts = self.after[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count = next_word_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in next_word_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, word_ids):
        log_probs = [
            math.log(
                self.probability(trigram) / (10**5 if trigram[2] < FIRST_WORD_ID else 1)
            )
            for trigram in ngrams([0, 0, *word_ids], 3)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def reference_word_ids(text, vocabulary):
    """Map each word to its ID in ``vocabulary``, falling back to a word-shape ID.

    A word that repeats both of the previous two words gets a reserved ID instead.
    """
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".",
        ",;:",
        string.punctuation,
    )
    words, word_ids = text.split(), []
    for index, word in enumerate(words):
        shape_id = 1 + sum(
            {
                next(
                    (
                        2**bit
                        for bit, char_class in enumerate(char_classes)
                        if c in char_class
                    ),
                    0,
                )
                for c in word
            }
        )
        is_repetition = index >= 2 and words[index - 2] == words[index - 1] == word
        word_ids.append(
            FIRST_WORD_ID - 1 if is_repetition else vocabulary.get(word, shape_id)
        )
    return word_ids


def generate_junk_text(seed):
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 60).split())


def generate_uniform_text(seed):
    """Generate text in a language with uniform word frequencies, where even good text has higher perplexity."""
    return " ".join(
        f"{word}{index % 3}"
        for index, word in enumerate(random.Random(seed).choices(VOCABULARY, k=100))
    )


@pytest.mark.parametrize(
    "shard_bytes", [10**7, 3_000], ids=["one shard", "many shards"]
)
def test_perplexities_match_reference_model_regardless_of_sharding(spark, shard_bytes):
    rows = [(n, f"{generate_text(n, 120)} Rare{n}.", "en") for n in range(60)] + [
        (n, generate_uniform_text(n), None) for n in range(60, 80)
    ]
    rows += [(n, generate_text(n, 30), "en") for n in range(100, 110)] + [
        (110, generate_junk_text(0), "en"),
        (111, "ba " * 20_000, "en"),
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    models = TrigramModels(
        docs_df.filter("doc_id < 100"), stored, shard_bytes=shard_bytes
    )

    fold_by_id = dict(
        collect_tuples(docs_df, "doc_id", F.pmod(F.xxhash64("text"), F.lit(2)))
    )
    lang_by_id = {n: lang for n, _, lang in rows}
    vocabularies = defaultdict(dict)
    counts = Counter(
        (lang, word) for n, text, lang in rows if n < 100 for word in text.split()
    )
    for lang, word in (pair for pair, count in counts.items() if count > 1):
        vocabularies[lang][word] = FIRST_WORD_ID + len(vocabularies[lang])
    word_ids = {
        n: reference_word_ids(text, vocabularies[lang]) for n, text, lang in rows
    }
    reference_models = {
        (lang, fold): ReferenceKneserNeyModel(
            [
                word_ids[n]
                for n in range(80)
                if (lang_by_id[n], fold_by_id[n]) == (lang, fold)
            ],
            size,
        )
        for lang, size in (
            (lang, FIRST_WORD_ID + len(words)) for lang, words in vocabularies.items()
        )
        for fold in (0, 1)
    }
    expected = {
        n: reference_models[lang_by_id[n], 1 - fold_by_id[n]].perplexity(word_ids[n])
        for n in word_ids
    }
    assert dict(
        collect_tuples(models.perplexities(docs_df), "doc_id", "perplexity")
    ) == pytest.approx(expected, rel=1e-3)


def test_vocabulary_includes_all_repeated_words_despite_language_skew(spark):
    rows = [
        (n, f"{generate_unique_words(f'w{n // 8}x', 1000)} end{n}", "en")
        for n in range(8 * 70)
    ]
    rows += [
        (1000 + n, f"{generate_unique_words(f'z{n // 2}x', 20)} end{n}", "zu")
        for n in range(20)
    ]
    models = TrigramModels(table(spark, rows, DOCUMENT_SCHEMA), stored)
    assert models.vocabulary.sizes.tolist() == [
        FIRST_WORD_ID + 70_000,
        FIRST_WORD_ID + 200,
    ]

    eval_rows = [
        (n, generate_unique_words(f"w{n}x", 1000), "en") for n in range(71)
    ] + [(100, generate_unique_words("z0x", 20), "zu")]
    scores = dict(
        collect_tuples(
            models.perplexities(table(spark, eval_rows, DOCUMENT_SCHEMA)),
            "doc_id",
            "perplexity",
        )
    )
    assert 100 in scores and scores[70] > 10 * max(scores[n] for n in range(70))


def test_blocks_omit_common_word_counts_without_affecting_scores(spark, monkeypatch):
    docs_df = table(
        spark, [(n, generate_text(n, 120), "en") for n in range(60)], DOCUMENT_SCHEMA
    )
    nonzero_counts = []
    original_scores = TrigramModels._scores

    def spy_on_scores(models, blocks_df):
        nonzero_counts.append(
            sum(
                np.count_nonzero(kneser_ney._decode_block(block)[2])
                for block in blocks_df.collect()
            )
        )
        return original_scores(models, blocks_df)

    monkeypatch.setattr(TrigramModels, "_scores", spy_on_scores)
    expected = collect_tuples(TrigramModels(docs_df, stored).perplexities(docs_df))
    assert nonzero_counts == [0]

    monkeypatch.setattr(kneser_ney, "_COMMON_COUNTS", 2 * (FIRST_WORD_ID + 10))
    assert_same_tuples(
        collect_tuples(TrigramModels(docs_df, stored).perplexities(docs_df)), expected
    )
    assert nonzero_counts[1] > 0


def test_ngrams_too_wide_for_one_integer_are_counted_exactly():
    trigrams = np.random.default_rng(0).choice([0, 1, 2**16, 2**31, 2**33], (4, 2000))
    distinct, counts = smoothing.sum_ngram_counts(
        smoothing.stack_ngram_fields(*trigrams)
    )
    assert list(zip(zip(*distinct), counts)) == sorted(Counter(zip(*trigrams)).items())


@pytest.mark.parametrize(
    "ids",
    [[0, 1, 2**24 - 1], [0, 2**30, 2**31 - 1], [2**30, 2**31, 3 * 2**30], [0, 2**40]],
)
def test_packed_counts_round_trip_at_any_bit_width(ids):
    trigrams, counts = smoothing.sum_ngram_counts(
        smoothing.stack_ngram_fields(*np.random.default_rng(0).choice(ids, (4, 2000)))
    )
    unpacked = kneser_ney._unpack_counts(
        {"data": kneser_ney._pack_counts(trigrams, counts)}
    )
    assert np.array_equal(unpacked[0], trigrams) and np.array_equal(unpacked[1], counts)


def test_loading_shard_into_trie_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    word_ids = rng.zipf(1.2, (3, 300_000)) % 500_000
    trigrams, counts = smoothing.sum_ngram_counts(
        smoothing.stack_ngram_fields(rng.integers(0, 2, 300_000), *word_ids)
    )
    packed_shard = {"data": kneser_ney._pack_counts(trigrams, counts)}
    tracemalloc.start()
    try:
        smoothing.NgramTrie(
            *kneser_ney._unpack_counts(packed_shard), np.full((2, 3), 0.5)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 70 * len(counts)


def test_conditional_probabilities_sum_to_one():
    pairs = np.random.default_rng(0).zipf(1.5, (4000, 2)).clip(max=99)
    bigrams, counts = smoothing.sum_ngram_counts(
        smoothing.stack_ngram_fields(np.zeros(4000, int), *pairs.T)
    )
    trie = smoothing.NgramTrie(
        bigrams,
        counts,
        smoothing.discounts(smoothing.counts_of_counts(bigrams, counts, 1)),
    )
    for context in (0, 1, 7, 99):
        context_bigrams = smoothing.stack_ngram_fields(
            np.zeros(100, int), np.full(100, context), np.arange(100)
        )
        assert trie.interpolate(
            context_bigrams, np.full(100, 0.01)
        ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(n, generate_text(n, 100), "en") for n in range(300)] + [
        (n, generate_uniform_text(n), "xx") for n in range(300, 500)
    ]
    rows += [
        (n, generate_junk_text(n), lang)
        for n, lang in enumerate(["en", "xx"] * 20, 500)
    ]
    rows += [
        (600, generate_uniform_text(0), "en"),
        (601, generate_junk_text(1), "unknown"),
        (602, generate_junk_text(2), None),
        (None, generate_junk_text(3), "en"),
    ]
    rows += [
        (550, "ba " * 100, "en"),
        (700, "Unheard.", "en"),
        *((*row, "en") for row in make_edge_case_documents()),
    ]
    trusted_df = table(
        spark, [(n,) for n in [*range(0, 500, 2), 0, None, 99_999]], "doc_id long"
    )
    return (
        with_conflicting_columns(
            table(spark, rows, DOCUMENT_SCHEMA),
            "perplexity",
            "keep",
            "model",
            "trusted",
        ),
        trusted_df,
    )


@pytest.fixture(scope="module")
def verdicts(corpus):
    return assess_quality(*corpus).collect()


def test_per_language_thresholds_reject_junk_and_keep_good_text(verdicts):
    accepted_ids = {row.doc_id for row in verdicts if row.keep}
    assert len(accepted_ids.intersection(range(1, 500, 2))) >= 0.97 * 250
    assert not accepted_ids.intersection(range(500, 601)) and 700 in accepted_ids
    thresholds = {row.lang: row.threshold for row in verdicts if row.doc_id in (0, 300)}
    assert thresholds["xx"] > 2 * thresholds["en"]


def test_rejects_blank_text_and_keeps_other_unscored_rows(corpus, verdicts):
    assert len(verdicts) == corpus[0].count()
    unscored = [(row.doc_id, row.keep) for row in verdicts if row.perplexity is None]
    assert_same_tuples(
        unscored,
        [
            *((n, True) for n in (601, 602, None, None)),
            *((n, False) for n in (1000, 1001, 1002, None)),
        ],
    )


def test_drop_low_quality_keeps_only_accepted_rows_and_preserves_columns(
    corpus, verdicts
):
    filtered_df = drop_low_quality(*corpus)
    assert filtered_df.columns == corpus[0].columns
    assert_same_tuples(
        collect_tuples(filtered_df, "doc_id", "keep"),
        [(row.doc_id, "theirs") for row in verdicts if row.keep],
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words", "en")]])
def test_rejects_nothing_without_trusted_documents(spark, rows):
    quality_df = assess_quality(
        table(spark, rows, DOCUMENT_SCHEMA), table(spark, [], "doc_id long")
    )
    assert collect_tuples(quality_df) == [(1, "en", None, None, True)] * len(rows)


def collect_rejected_ids(spark, texts, trusted_ids):
    docs_df = table(
        spark,
        [(doc_id, text, "en") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    quality_df = assess_quality(
        docs_df, table(spark, [(doc_id,) for doc_id in trusted_ids], "doc_id long")
    )
    return {
        doc_id
        for doc_id, keep in collect_tuples(quality_df, "doc_id", "keep")
        if not keep
    }


@pytest.mark.parametrize(
    "junk_seeds, trusted_junk",
    [([0] * 100, 0), (range(100), 0), ([0] * 100, 100), (range(100), 3)],
    ids=[
        "copies",
        "different texts",
        "copies trusted by mistake",
        "a few texts trusted by mistake",
    ],
)
def test_rejects_junk_that_makes_up_one_third_of_corpus(
    spark, junk_seeds, trusted_junk
):
    texts = [generate_text(n, 100) for n in range(200)] + [
        generate_junk_text(seed) for seed in junk_seeds
    ]
    rejected_ids = collect_rejected_ids(
        spark, texts, [*range(0, 200, 2), *range(200, 200 + trusted_junk)]
    )
    assert rejected_ids >= set(range(200, 300))
    assert len(rejected_ids.intersection(range(200))) <= 0.03 * 200
