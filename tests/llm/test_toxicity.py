"""Toxicity classifier tests. All "toxic" words are synthetic."""

import random

import numpy as np
import pytest

from fleetlake.llm.pu_learning import Examples, fit_non_negative_pu
from fleetlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    table,
    collect_tuples,
    with_conflicting_columns,
)

INSULTS = [
    "zorg",
    "quuxer",
    "Vexhead",
    "wügly",
    *(f"grumpf{suffix}" for suffix in "abcdefghijklmnop"),
]


def generate_toxic_text(seed, length=80):
    rng = random.Random(seed)
    words = generate_text(seed, length).split()
    for insult in rng.choices(INSULTS, [8] * 4 + [1] * 16, k=3):
        words.insert(rng.randrange(length), f"{insult}!")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    positives = [(seed, generate_toxic_text(seed)) for seed in range(150)] + [
        (None, None),
        (0, generate_toxic_text(0)),
    ]
    unlabelled = [
        (seed, generate_text(seed, 80) if seed % 5 else generate_toxic_text(seed))
        for seed in range(1000, 2000)
    ]
    return train_toxicity_model(
        with_conflicting_columns(table(spark, positives), "toxic", "draw"),
        table(spark, unlabelled),
        prior=0.2,
    )


def collect_toxicity_scores(spark, model, texts):
    return np.array(
        [
            score
            for _, score in sorted(
                collect_tuples(
                    score_toxicity(table(spark, enumerate(texts)), model),
                    "doc_id",
                    "score",
                )
            )
        ]
    )


def test_classifies_held_out_texts_without_negative_labels(spark, model):
    assert (
        collect_toxicity_scores(
            spark, model, [generate_toxic_text(seed) for seed in range(5000, 5200)]
        )
        >= 0.7
    ).mean() > 0.95
    assert (
        collect_toxicity_scores(
            spark, model, [generate_text(seed, 80) for seed in range(5000, 5200)]
        )
        >= 0.7
    ).mean() < 0.01


def test_detects_insults_at_end_of_long_text_in_uppercase_and_in_unseen_forms(
    spark, model
):
    texts = [
        f"{generate_text(1, 50_000)} zorg, quuxer",
        "“ZORG” WÜGLY",
        "grumpfxyz zorg",
    ]
    assert (collect_toxicity_scores(spark, model, texts) >= 0.7).all()


def test_edge_case_rows_get_low_scores(spark, model):
    scored_rows = collect_tuples(
        score_toxicity(
            with_conflicting_columns(table(spark, make_edge_case_documents()), "score"),
            model,
        ),
        "score",
    )
    assert len(scored_rows) == len(make_edge_case_documents()) and all(
        0 <= score < 0.7 for (score,) in scored_rows
    )
    assert collect_tuples(score_toxicity(table(spark, []), model)) == []


@pytest.mark.parametrize("confirmed, prior", [([], 0.1), ([(1, "zorg")], 0.0)])
def test_scores_equal_prior_when_no_positives_or_prior_is_zero(spark, confirmed, prior):
    model = train_toxicity_model(
        table(spark, confirmed), table(spark, [(2, "calm")]), prior
    )
    assert collect_toxicity_scores(spark, model, EDGE_CASE_TEXTS) == pytest.approx(
        prior, abs=1e-6
    )


def test_negative_class_risk_is_clamped_at_zero_when_positives_can_be_overfit():
    positives = Examples(np.arange(50), np.arange(50), 50)
    unlabelled = Examples(np.arange(200), np.arange(50, 250), 200)
    weights = fit_non_negative_pu(positives, unlabelled, 250, prior=0.3)
    assert (
        unlabelled.mean_score(weights)[0] - 0.3 * positives.mean_score(weights)[0]
        > -0.05
    )
