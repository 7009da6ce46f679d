"""Tests for greedy string tiling against brute force, and for detecting benchmark leakage."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    table,
)
from tests.llm.plain import find_greedy_tiles
from tillroll.llm.arrays import splitmix64, window_hashes
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.tiling import find_tiles

SMALL_VOCAB_SEQUENCES = st.lists(st.integers(0, 2), max_size=40)


@given(
    SMALL_VOCAB_SEQUENCES, SMALL_VOCAB_SEQUENCES, st.integers(0, 40), st.integers(1, 4)
)
@settings(deadline=None, database=None)
def test_tiles_match_brute_force(pattern, filler, rotation, min_match):
    text = pattern[rotation:] + filler + pattern[:rotation]
    hashed = (splitmix64(np.array(words, int)) for words in (pattern, text))
    assert find_tiles(*hashed, min_match) == find_greedy_tiles(pattern, text, min_match)


def test_tiles_long_single_word_runs_without_pairwise_window_comparison():
    pattern = splitmix64(np.array([0] * 3000 + [1] + [0] * 2000 + [1] + [0] * 3))
    text = splitmix64(np.zeros(300_000, int))
    assert find_tiles(pattern, text, 4) == [(0, 0, 3000), (3001, 3000, 2000)]


def test_hash_collisions_do_not_produce_false_tiles():
    # A Thue-Morse sequence and its complement collide under every polynomial hash modulo 2^64.
    bits = np.array([i.bit_count() % 2 for i in range(2048)])
    pattern = splitmix64(bits)
    text = splitmix64(1 - bits)
    assert window_hashes(pattern, 2048) == window_hashes(text, 2048)
    assert find_tiles(pattern, text, 4) == [(0, 1024, 1024), (1024, 0, 1024)]


def test_detects_reordered_and_reformatted_items_with_at_least_half_coverage(spark):
    rng = random.Random(1)
    item = prose(rng, 24, "fr").split()
    leaks = [
        item,
        [*item[16:], "and", *item[8:16], "so", *item[:8]],
        [f"«{word.upper()}»," for word in item],
        item[:12],
        item[:11],
        item[:8] * 3,
        item[::-1],
    ]
    texts = [f"{prose(rng, 50)} {' '.join(leak)}\n{prose(rng, 50)}" for leak in leaks]
    benchmark = table(
        spark, [(7, " ".join(item))] * 2 + [(8, None), (9, "x")], "benchmark"
    )
    result_df = find_contamination(documents(spark, texts + EDGE_CASE_TEXTS), benchmark)
    assert collect_by_doc_id(result_df, "coverage") == [1, 1, 1, 0.5] + [0] * (
        3 + len(EDGE_CASE_TEXTS)
    )
    assert collect_by_doc_id(result_df, "matches")[1] == [
        (7, 1.0, [(0, 68, 8), (8, 59, 8), (16, 50, 8)])
    ]


def test_matches_text_without_spaces_by_character(spark):
    benchmark = table(spark, [(None, "春眠不觉晓，处处闻啼鸟")], "benchmark")
    result_df = find_contamination(
        documents(spark, ["诗曰处处闻啼鸟。春眠不觉晓也", "春天"]), benchmark
    )
    assert collect_by_doc_id(result_df, "contaminated") == [True, False]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_seed_join_finds_all_matches_at_any_block_size(spark, block_bytes):
    rng = random.Random(2)
    items = [rng.choices("abc", k=rng.randint(2, 14)) for _ in range(10)]
    texts = [rng.choices("abc", k=rng.randint(0, 30)) for _ in range(30)]
    benchmark = table(spark, enumerate(map(" ".join, items)), "benchmark")
    docs = documents(spark, map(" ".join, texts))
    actual = collect_by_doc_id(
        find_contamination(docs, benchmark, 3, 0.7, block_bytes), "matches"
    )

    def find_expected_matches(text):
        for item_id, item in enumerate(items):
            tiles = find_greedy_tiles(item, text, 3)
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.7:
                yield item_id, coverage, sorted(tiles)

    assert any(actual)
    assert actual == [list(find_expected_matches(text)) for text in texts]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, ["a b c d e"]), table(spark, [], "benchmark")
    )
    assert collect_by_doc_id(result_df, "contaminated", "matches") == [(False, [])]
