"""Test suffix sorting and substring deduplication against brute-force references."""

import random

import numpy as np
import pytest

from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_doc,
    documents,
    replace_random_words,
    prose,
    table,
)
from tests.llm.plain import find_repeated_word_spans, remove_repeated_spans
from tillroll.llm import repeats
from tillroll.llm.deep_shallow import sort_suffixes
from tillroll.llm.repeats import remove_repeats


@pytest.mark.parametrize("depth", [1, 7, 8, 30, 100])
@pytest.mark.parametrize("copies", [1, 9, 80])
def test_sorts_suffixes_and_marks_ties(depth, copies):
    rng = np.random.default_rng(depth)
    data = np.tile(rng.choice([0, 1, 128, 255], 130), copies).astype(np.uint8)
    data[rng.integers(len(data), size=copies)] = rng.integers(256, size=copies)
    starts = rng.permutation(len(data) - depth + 1)
    buckets = starts % 3 // 2
    order, is_new_key = sort_suffixes(data, starts, buckets, depth)
    keys = [(buckets[i], data[starts[i] :][:depth].tobytes()) for i in order]
    assert sorted(order) == list(range(len(starts)))
    assert keys == sorted(keys)
    assert is_new_key.tolist() == [a != b for a, b in zip(keys, [None, *keys])]


def assert_matches_reference(spark, texts, min_bytes, **options):
    result = remove_repeats(documents(spark, texts), min_bytes, **options)
    assert collect_by_doc_id(result, "spans", "kept_bytes") == remove_repeated_spans(
        texts, min_bytes
    )


def test_handles_duplicates_near_duplicates_and_threshold_length_passages(spark):
    rng = random.Random(4)
    long_text = prose(rng, 15_000, "de")
    passage = prose(rng, 200)
    texts = [
        long_text,
        replace_random_words(rng, long_text, 150),
        *[prose(rng, 90)] * 3,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>[{passage[500:899]}]",
    ]
    # A passage split across adjacent documents must not count as a duplicate of the full text.
    full_text = prose(rng, 80)[:450]
    texts += [
        full_text,
        prose(rng, 60) + full_text[:225],
        full_text[225:] + prose(rng, 60),
    ]
    assert_matches_reference(spark, texts, 400)


def test_skewed_anchors_are_split_until_within_run_limit(spark, monkeypatch):
    max_group_sizes = []
    original_map_groups = repeats.map_groups

    def spy_map_groups(runs, *args):
        max_group_sizes.append(
            max((n for _, n in runs.groupBy("anchor").count().collect()), default=0)
        )
        return original_map_groups(runs, *args)

    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    rng = random.Random(5)
    passage = prose(rng, 30)
    line = prose(rng, 20)[:70]
    texts = [
        f"{prose(rng, 15)} {passage} {prose(rng, 15)}{line}{prose(rng, 9)}"
        for _ in range(60)
    ]
    assert_matches_reference(spark, texts, 80, max_runs_per_anchor=4)
    assert len(max_group_sizes) == 3
    assert max(max_group_sizes) <= 4


@pytest.mark.parametrize("max_runs", [2, 256])
def test_reports_repeated_word_spans_without_affecting_removal(spark, max_runs):
    rng = random.Random(6)
    long_text = prose(rng, 35_000)
    line = prose(rng, 55)
    words = prose(rng, 60).split()
    texts = [
        long_text,
        replace_random_words(rng, long_text, 700),
        line.upper(),
        line.replace(" ", " \n"),
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{prose(rng, 30)} {line} {prose(rng, 30)}" for _ in range(20)]
    texts += [" ".join(part) for part in (words, words[:30], words[30:])]
    result = remove_repeats(
        documents(spark, texts), max_runs_per_anchor=max_runs, report_words=51
    )
    assert collect_by_doc_id(result, "passages") == find_repeated_word_spans(texts, 51)
    assert collect_by_doc_id(result, "spans", "kept_bytes") == remove_repeated_spans(
        texts, 400
    )


def test_splitting_a_multibyte_character_leaves_valid_utf8(spark):
    # In UTF-8, é and è share their first byte, and ü and ż share their last byte.
    result = remove_repeats(
        documents(spark, ["商ü shared é😀", "aż shared èb", None]), 8
    )
    assert collect_by_doc_id(result, "kept_text") == ["商😀", "ab", None]
    assert collect_by_doc_id(result, "kept_bytes")[1:] == [b"a\xc5\xa8b", b""]


def test_handles_duplicate_and_null_doc_ids(spark):
    rows = [
        make_doc(1, "twice over"),
        make_doc(1, "twice over"),
        make_doc(1, "only here"),
        make_doc(None, "nameless"),
    ]
    actual = remove_repeats(table(spark, rows), 5).select("kept_text").collect()
    assert sorted(text for (text,) in actual) == ["", "", "nameless", "only here"]
