"""Test text statistics against a Python reference, and boilerplate removal at its thresholds."""

import random

from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_doc,
    documents,
    prose,
    table,
)
from tests.llm.plain import text_statistics
from tillroll.llm.quality import apply_quality_rules, with_text_statistics

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_text_statistics_match_reference(spark):
    rng = random.Random(11)
    fragments = ["a ", "a ", "b ", "a\n", "é#\n", "\n", " \r\n", "<|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    # Boundary case: 10 repeated words out of 50 is exactly the 20% threshold.
    texts += [f"1 2 3 4 5 {prose(rng, n_filler)} 1 2 3 4 5" for n_filler in (40, 39)]
    actual = collect_by_doc_id(
        with_text_statistics(documents(spark, texts)), *STATISTIC_COLUMNS
    )
    assert actual == list(map(text_statistics, texts))
    assert [row[-1] for row in actual[-2:]] == [False, True]


def test_line_frequency_counts_distinct_documents_per_host(spark):
    rng = random.Random(12)
    bodies = [prose(rng, 30) for _ in range(60)]
    footers = [
        f"\n  Page {n * 7}\tOF 12 " if n % 2 else "\npage 1 of 9" for n in range(11)
    ]
    footers += ["\nonly ten\n\nonly ten"] * 10 + [""] * 35
    rows = [
        make_doc(n, bodies[n] + footer, source="large")
        for n, footer in enumerate(footers)
    ]
    rows += [make_doc(56, bodies[56] + "\npage 1 of 9", source="other")]
    rows += [make_doc(n, f"small site\n{bodies[n]}", source=None) for n in (57, 58, 59)]
    result = apply_quality_rules(table(spark, [*rows, rows[11]])).distinct()
    expected_texts = [
        bodies[n] if n < 11 or n > 56 else row[1] for n, row in enumerate(rows)
    ]
    expected_removed = [([1], 4)] * 11 + [([], 0)] * 46 + [([0], 2)] * 3
    assert collect_by_doc_id(result, "clean_text", "kept") == [
        (text, True) for text in expected_texts
    ]
    assert (
        collect_by_doc_id(result, "removed_lines", "n_removed_words")
        == expected_removed
    )


def test_rejects_documents_with_too_little_text_after_boilerplate_removal(spark):
    rng = random.Random(13)
    long_header = prose(rng, 48)
    short_header = prose(rng, 3)
    texts = [f"{long_header}\n{prose(rng, n_words)}" for n_words in (12, 11, 0)]
    texts += [f"{short_header}\n{prose(rng, n_words)}" for n_words in (10, 9, 2)] + [
        None
    ]
    result = apply_quality_rules(documents(spark, texts))
    assert collect_by_doc_id(result, "kept") == [
        True,
        False,
        False,
        True,
        False,
        False,
        False,
    ]
    assert collect_by_doc_id(result, "base_failed", "depleted")[-3:] == [
        (False, True),
        (True, True),
        (True, False),
    ]
    assert collect_by_doc_id(result, "clean_text")[-1] is None
