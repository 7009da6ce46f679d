"""Tests for PPM code lengths against a reference coder, and language ID on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.building import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_doc,
    documents,
    prose,
    table,
)
from tests.llm.plain import build_ppm_coder
from tillroll.llm import ppm
from tillroll.llm.language import fit_language_model, identify_languages

_rng = random.Random(17)
TRAINING_TEXTS = {
    lang: [prose(_rng, n % 30, lang) for n in range(60)] + ["x"] for lang in SYLLABLES
}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        make_doc(None, text, lang)
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    return table(spark, [*rows, make_doc(1, "no label", None), make_doc(2, None, "it")])


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_ppm_coder(training, order, monkeypatch):
    monkeypatch.setattr(ppm, "_STRETCH_BYTES", 97)
    texts = [prose(_rng, 30, lang) for lang in SYLLABLES] + EDGE_CASE_TEXTS
    model = fit_language_model(training, order)
    assert model.languages == sorted(TRAINING_TEXTS)
    coders = [build_ppm_coder(TRAINING_TEXTS[lang], order) for lang in model.languages]
    expected = [[coder(text or "") for coder in coders] for text in texts]
    assert np.allclose(model.trees.code_lengths(pa.array(texts)), expected, rtol=1e-12)


@pytest.mark.parametrize("max_grams", [500_000, 300])
def test_classifies_unseen_texts_with_full_and_pruned_models(
    spark, training, max_grams
):
    languages = list(SYLLABLES) * 20
    texts = [prose(_rng, 6, lang) for lang in languages]
    texts.append(prose(_rng, 2000, "en") + prose(_rng, 200_000, "fr"))
    result_df = identify_languages(
        documents(spark, texts), fit_language_model(training, 4, max_grams)
    )
    assert collect_by_doc_id(result_df, "lang_pred") == [*languages, "fr"]
    assert min(collect_by_doc_id(result_df, "score")) > 0.9


def test_texts_without_letters_or_in_unknown_script_score_near_zero(spark, training):
    docs = documents(spark, [None, "", "12 + 3 😀", "Совсем другой язык"])
    result_df = identify_languages(docs, fit_language_model(training))
    *no_letter_rows, unknown_script_row = collect_by_doc_id(
        result_df, "lang_pred", "score"
    )
    assert no_letter_rows == [("und", 0)] * 3
    assert unknown_script_row[0] in TRAINING_TEXTS and unknown_script_row[1] < 0.01


def test_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    tied_docs = table(
        spark, [make_doc(1, "same same", "nl"), make_doc(2, "same same", "af")]
    )
    assert collect_by_doc_id(
        identify_languages(tied_docs, fit_language_model(tied_docs)), "lang_pred"
    ) == ["af", "af"]
    untrained_model = fit_language_model(tied_docs.limit(0))
    assert collect_by_doc_id(
        identify_languages(tied_docs, untrained_model), "lang_pred"
    ) == ["und", "und"]
