"""Test the toxicity model on held-out texts. All words, including the insults, are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    table,
)
from tillroll.llm.factorization import FactorizationMachine
from tillroll.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity


def make_labels(spark, is_toxic):
    return table(
        spark, [(n, None, int(label)) for n, label in enumerate(is_toxic)], "labels"
    )


def test_factorization_machine_includes_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([-1.0]), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    active_features = [0, 2, 3]
    interactions = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(active_features, 2)
    )
    log_odds = (
        -1 + model.weights[active_features].sum() + interactions / len(active_features)
    )
    actual = model.probabilities(np.array([[1.0, 0, 1, 1, 0]]))
    assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_when_no_single_word_is_predictive(spark):
    # Each insult is toxic for only one group (XOR), so a linear model cannot separate the classes.
    cases = {
        "grok zorbs": True,
        "blat quibs": True,
        "grok quibs": False,
        "blat zorbs": False,
    }
    rng = random.Random(14)
    examples = list(cases.items()) * 150
    texts = [phrase.replace(" ", f" {prose(rng, 12)} ") for phrase, _ in examples]
    is_toxic = [label for _, label in examples]
    docs = documents(spark, texts)
    model = fit_toxicity(docs, make_labels(spark, is_toxic[:400]))
    scores = np.array(collect_by_doc_id(score_toxicity(docs, model), "toxicity"))
    assert np.mean((scores >= 0.7)[400:] == is_toxic[400:]) > 0.97


def test_model_trained_on_capped_sample_detects_insult_at_end_of_long_text(spark):
    rng = random.Random(15)
    is_toxic = [n % 8 == 0 for n in range(800)]
    texts = [
        prose(rng, 40) + f" {rng.choice(['Grok!', 'blat'])}" * label
        for label in is_toxic
    ]
    labels = make_labels(spark, is_toxic).union(
        table(spark, [(None, 1, 1), (1, 1, None)], "labels")
    )
    docs = documents(spark, texts)
    options = ToxicitySettings(max_examples=400)
    model, repartitioned_model = (
        fit_toxicity(df, labels, options) for df in (docs, docs.repartition(4))
    )
    assert np.array_equal(model.machine.factors, repartitioned_model.machine.factors)
    long_text = prose(rng, 50_000)
    scored_df = score_toxicity(
        documents(spark, [f"{long_text} GROK", long_text, *EDGE_CASE_TEXTS]), model
    )
    toxic_score, *non_toxic_scores = collect_by_doc_id(scored_df, "toxicity")
    assert (
        0
        <= min(non_toxic_scores)
        <= max(non_toxic_scores)
        < 0.3
        < 0.7
        < toxic_score
        <= 1
    )


@pytest.mark.parametrize("stem", ["zug", "therthex"])
def test_detects_unseen_insult_variants_by_stem(spark, stem):
    rng = random.Random(16)
    is_toxic = [n % 6 == 0 for n in range(600)]
    texts = [
        f"{prose(rng, 30)} {stem if label else stem[:-1]}{n}"
        for n, label in enumerate(is_toxic)
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(docs, make_labels(spark, is_toxic[:400]))
    assert [
        score >= 0.7
        for score in collect_by_doc_id(score_toxicity(docs, model), "toxicity")
    ] == is_toxic


def test_model_without_training_examples_returns_neutral_score(spark):
    docs = documents(spark, ["anything"])
    assert collect_by_doc_id(
        score_toxicity(docs, fit_toxicity(docs, make_labels(spark, []))), "toxicity"
    ) == [0.5]
