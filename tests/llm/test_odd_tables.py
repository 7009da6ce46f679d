"""Test every operator with empty tables, nulls, duplicate rows and conflicting column names."""

from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, normalize_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    table,
    with_conflicting_columns,
)
from tillroll.llm.byte_bpe import get_tokenizer_path
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.extraction import extract_articles
from tillroll.llm.jaccard import group_near_duplicates
from tillroll.llm.language import fit_language_model, identify_languages
from tillroll.llm.packing import explode_pieces, pack_documents
from tillroll.llm.quality import apply_quality_rules
from tillroll.llm.queries import COUNTING_TOKENIZER_FILE, PACKING_TOKENIZER_FILE
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.sharding import shuffle_into_shards
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.toxicity import fit_toxicity, score_toxicity

OPERATORS = {
    "decontamination": lambda docs: find_contamination(
        docs, table(docs.sparkSession, [(1, REPEATED_TEXT)], "benchmark")
    ),
    "packing": lambda docs: explode_pieces(
        pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER_FILE))
    ).filter("start = 0"),
    "repeats": remove_repeats,
    "extraction": lambda docs: extract_articles(docs.withColumn("html", docs.text)),
    "sharding": lambda docs: shuffle_into_shards(docs, 1).drop("slot"),
    "jaccard": group_near_duplicates,
    "quality": apply_quality_rules,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    ),
    "token_counts": lambda docs: count_tokens(
        docs, get_tokenizer_path(COUNTING_TOKENIZER_FILE)
    ),
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_ignores_extra_columns(spark, name):
    docs = table(spark, EDGE_CASE_ROWS)
    baseline_df = OPERATORS[name](docs)
    expected = normalize_rows(baseline_df)
    id_counts = Counter(row[baseline_df.columns.index("doc_id")] for row in expected)
    assert id_counts == Counter(row[0] for row in EDGE_CASE_ROWS)
    assert_rows_equal(
        OPERATORS[name](with_conflicting_columns(docs)).select(baseline_df.columns),
        expected,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []
