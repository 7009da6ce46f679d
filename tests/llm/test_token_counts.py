"""Test token counts against the unigram model from the ``tokenizers`` library."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.building import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
)
from tillroll.llm.byte_bpe import get_tokenizer_path
from tillroll.llm.token_counts import UnigramCounter, count_tokens


def make_unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Tokenizer:
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    return Tokenizer(Unigram([*special_tokens, *scores.items()], 0, byte_fallback))


# Use a small range of integer scores so that many segmentations tie.
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abéz商", max_size=25), min_size=1),
    st.booleans(),
)
@settings(deadline=None, database=None, max_examples=300)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, texts, byte_fallback
):
    tokenizer = make_unigram_tokenizer(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
    assert counts.tolist() == [len(tokenizer.encode(text)) for text in texts]


def test_tie_break_prefers_longer_last_token_over_fewer_tokens():
    scores = {"a": -1, "b": -1, "cd": -2, "abc": -3, "d": -1}
    assert UnigramCounter(scores, byte_fallback=False).count(pa.array(["abcd"])) == [3]


def test_counts_full_documents_with_real_vocabulary(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    non_special_ids = range(model.piece_to_id("<0xFF>") + 1, model.get_piece_size())
    tokenizer = make_unigram_tokenizer(
        {model.id_to_piece(n): model.get_score(n) for n in non_special_ids}, True
    )
    rng = random.Random(16)
    texts = [
        f"{prose(rng, 20_000, language)},\n  The end." for language in SYLLABLES
    ] + EDGE_CASE_TEXTS
    expected = [len(tokenizer.encode(model.normalize(text or ""))) for text in texts]
    assert (
        collect_by_doc_id(count_tokens(documents(spark, texts), path), "n_tokens")
        == expected
    )
    assert expected[3:5] == [0, 0]
