"""Test corpus queries on the sample tables against Python references and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest

from tests.llm import plain
from tests.llm.building import collect_by_doc_id, documents
from tillroll.llm import queries
from tillroll.llm.corpus import read_corpus


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return collect_by_doc_id(read_corpus(spark, sample_dir), "text")


def test_contamination_flags_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    def normalize(text):
        return re.sub(r"\W+", "", text.lower())

    items = [
        normalize(row.text)
        for row in read_corpus(spark, sample_dir, "benchmark").collect()
    ]
    expected = [any(item in text for item in items) for text in map(normalize, texts)]
    assert any(expected)
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )


def test_packing_leaves_little_padding(spark, sample_dir, texts):
    pieces = queries.packed_pieces(spark, sample_dir).toArrow().to_pandas()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    pieces_by_doc = pieces.groupby("doc_id")
    assert sequence_lengths.max() <= 2048 < sequence_lengths.mean() / 0.975
    assert len(pieces_by_doc) == len(texts)
    assert (pieces_by_doc.length.sum() == pieces_by_doc.doc_tokens.max()).all()


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for data, (spans, kept_bytes) in zip(
            map(str.encode, texts), plain.remove_repeated_spans(texts, 400)
        )
    ]
    result = queries.repeated_passages(spark, sample_dir)
    assert (
        collect_by_doc_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_repeats_over_fifty_words_are_reported_even_below_removal_threshold(
    spark, tmp_path
):
    over_limit, at_limit = (
        " ".join(f"{stem}{i}" for i in range(n)) for stem, n in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        f"four {at_limit} five",
        f"six {at_limit}",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_passages(spark, str(tmp_path))
    expected = [(0, 1, 51)] * 2 + [(0, 0, 0)] * 3
    assert (
        collect_by_doc_id(result, "n_removed", "n_passages", "n_passage_words")
        == expected
    )


def test_extracted_text_matches_article_element(spark, sample_dir):
    def extract_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = read_corpus(spark, sample_dir, "pages").collect()
    expected = [
        (doc_id, url, extract_text(page), len(extract_text(page)))
        for doc_id, url, page in sorted(pages)
    ]
    assert sorted(queries.page_articles(spark, sample_dir).collect()) == expected


def test_shards_contain_all_documents(spark, sample_dir, texts):
    result = queries.shuffled_shards(spark, sample_dir)
    expected = [(len(data) + 16, zlib.crc32(data)) for data in map(str.encode, texts)]
    assert collect_by_doc_id(result, "size", "text_crc32") == expected
    assert Counter(collect_by_doc_id(result, "shard")) == dict.fromkeys(
        range(40), len(texts) // 40
    )


def test_near_duplicates_match_all_pairs_comparison(spark, sample_dir, texts):
    shingle_sets = [plain.get_shingles(text, 4) for text in texts]
    components = plain.find_connected_components(
        len(shingle_sets),
        list(plain.find_similar_pairs(shingle_sets, Fraction(17, 20))),
    )
    result = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_by_doc_id(result, "n_shingles", "component_id") == list(
        zip(map(len, shingle_sets), components)
    )


def test_quality_rules_match_reference_statistics_and_keep_most_valid_documents(
    spark, sample_dir, texts
):
    result = queries.quality_verdicts(spark, sample_dir)
    assert collect_by_doc_id(result, *result.columns[1:7]) == list(
        map(plain.text_statistics, texts)
    )
    outcome_counts = Counter(collect_by_doc_id(result, "base_failed", "kept"))
    assert outcome_counts[True, True] == 0
    assert outcome_counts[False, True] > 50 * outcome_counts[False, False]


def test_toxicity_model_generalizes_to_held_out_documents(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labeled_df = scores_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_by_doc_id(labeled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]


def test_token_counts_are_within_bounds_for_all_documents(spark, sample_dir, texts):
    counts = collect_by_doc_id(
        queries.unigram_token_counts(spark, sample_dir), "n_tokens"
    )
    for text, count in zip(texts, counts, strict=True):
        assert len(text.split()) <= count <= len(text.encode()) + 1


def test_language_identification_is_accurate_on_held_out_documents(spark, sample_dir):
    result = queries.predicted_languages(spark, sample_dir)
    rows = result.join(read_corpus(spark, sample_dir).drop("text"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_readme_example_runs(spark, sample_dir, texts, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    namespace = {"spark": spark, "corpus_dir": sample_dir, "output": str(tmp_path)}
    exec(re.search(r"(?s)```python\n(.*?)```", readme)[1], namespace)
    assert 0.7 * len(texts) < namespace["shards"].count() < 0.9 * len(texts)
