"""Test positive-unlabelled toxicity classification on held-out texts with synthetic insults."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import documents, prose
from tests.support import make_dataframe, collect_tuples
from tillbook.llm.toxicity import (
    fit_toxicity,
    risk_gradient,
    score_toxicity,
    estimate_toxic_prior,
)

AUDIT_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def generate_comment(rng, is_toxic, suffixes=("", "s", "ish")):
    words = prose(rng, rng.randrange(20, 200), 500).split()
    for _ in range(is_toxic * (2 + len(words) // 50)):
        insult = rng.choice(["Grumblo", "snarfle", "blorgat"]) + rng.choice(suffixes)
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    """Return a corpus that is 20% toxic, and positive labels for 25% of the toxic texts."""
    rng = random.Random(1)
    rows = [(doc_id, generate_comment(rng, doc_id % 5 == 0)) for doc_id in range(2000)]
    rows += [rows[0], (None, "no id"), (2000, None), (2001, "")]
    return documents(spark, rows), make_dataframe(
        spark, AUDIT_SCHEMA, [(doc_id, 1) for doc_id in range(0, 2000, 20)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, prior=0.2, max_unlabelled=1500)


def test_classifies_unseen_texts_and_word_forms(spark, model):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_comment(rng, doc_id % 2, ("", "s", "ers")))
        for doc_id in range(400)
    ]
    scores = collect_tuples(score_toxicity(documents(spark, rows), model))
    assert np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in scores]) >= 0.97


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = prose(random.Random(3), 100_000, 500)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, long_text),
        (3, long_text + " snarfle" * 4000),
    ]
    scores = collect_tuples(score_toxicity(documents(spark, rows), model))
    scores_by_id = dict(scores)
    assert len(scores) == 5
    assert (
        0 <= scores_by_id[1] == scores_by_id[2] < 0.5
        and scores_by_id[None] < 0.5 < scores_by_id[3] <= 1
    )


def test_model_is_independent_of_row_order(training, model):
    refitted_model = fit_toxicity(
        training[0].repartition(5), training[1], 0.2, max_unlabelled=1500
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model, refitted_model)
    )


def test_score_defaults_to_prior_without_positive_labels(spark, training):
    model = fit_toxicity(
        training[0], make_dataframe(spark, AUDIT_SCHEMA, []), prior=0.2
    )
    assert collect_tuples(score_toxicity(documents(spark, [(1, "a")]), model)) == [
        (1, pytest.approx(0.2))
    ]


def test_prior_estimate_deduplicates_texts(spark):
    corpus_df = documents(spark, enumerate(["a", "a", "a", "b", "c", None, "unread"]))
    assert (
        estimate_toxic_prior(
            corpus_df,
            make_dataframe(spark, AUDIT_SCHEMA, enumerate([1, 1, 1, 0, 0, 0, None])),
        )
        == 0.25
    )


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    positive_mask = np.array([True, False])
    normal_gradient = risk_gradient(np.array([0.0, 0.0]), positive_mask, prior=0.3)
    overfit_gradient = risk_gradient(np.array([3.0, -3.0]), positive_mask, prior=0.3)
    assert normal_gradient == pytest.approx([-0.15, 0.25])
    assert list(np.sign(overfit_gradient)) == [1, -1]
