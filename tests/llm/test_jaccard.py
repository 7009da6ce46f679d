"""Tests for the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_doc,
    documents,
    replace_random_words,
    prose,
    table,
)
from tests.llm.plain import find_connected_components, get_shingles, find_similar_pairs
from tillroll.llm import jaccard
from tillroll.llm.components import label_components
from tillroll.llm.corpus import store
from tillroll.llm.count_tree import CountTree
from tillroll.llm.jaccard import SimilaritySettings
from tillroll.llm.shingles import hash_shingles, encode_shingles
from tillroll.llm.signatures import SKETCH_SLOTS, compute_prefix_signatures
from tillroll.workspace import create_local_dataframe


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate edited and truncated copies of varied-length texts, above and below a threshold."""
    rng, texts = random.Random(seed), []
    for length in (3, 9, 20, 45, 90, 180):
        original = prose(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 1 + length // 40))
            for _ in range(14)
        ]
        texts += [
            original.rsplit(" ", rng.randint(0, length // 3))[0] for _ in range(10)
        ]
    return texts


@pytest.mark.parametrize("threshold", [*map(Fraction, ("0.2", "0.8", "0.85", "1"))])
def test_similar_sets_share_a_signature_for_any_frequency_order(threshold):
    texts = make_near_duplicate_texts(7)
    frequency_ranks = np.random.default_rng(0).integers(4, size=SKETCH_SLOTS)
    signatures, offsets = compute_prefix_signatures(
        hash_shingles(pa.array(texts), 4), threshold, frequency_ranks
    )
    signature_sets = [
        set(doc_signatures) for doc_signatures in np.split(signatures, offsets[1:-1])
    ]
    pairs = find_similar_pairs([get_shingles(text, 4) for text in texts], threshold)
    assert pairs
    assert all(signature_sets[a] & signature_sets[b] for a, b in pairs)


def test_count_tree_join_returns_all_pairs_or_spanning_forest():
    texts = make_near_duplicate_texts(8)
    threshold = Fraction(17, 20)
    pairs = find_similar_pairs([get_shingles(text, 4) for text in texts], threshold)
    doc_ids = np.arange(len(texts))
    tree = CountTree(encode_shingles(pa.array(texts), 4), doc_ids, threshold)
    assert sorted(edge[:2] for edge in tree.join(doc_ids, None)) == sorted(pairs)
    spanning_edges = [edge[:2] for edge in tree.join(doc_ids, doc_ids.copy())]
    labels = find_connected_components(len(texts), list(pairs))
    assert find_connected_components(len(texts), spanning_edges) == labels
    assert len(spanning_edges) == len(texts) - len(set(labels))


@pytest.mark.parametrize("block_shingles", [250_000, 3000])
def test_near_duplicate_groups_match_brute_force(spark, block_shingles):
    texts = [
        *make_near_duplicate_texts(9),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\tB",
        "É",
        "é",
    ]
    shingle_sets = [get_shingles(text, 4) for text in texts]
    labels = find_connected_components(
        len(texts), list(find_similar_pairs(shingle_sets, Fraction(17, 20)))
    )
    settings = SimilaritySettings(4, 0.85, block_shingles)
    result_df = jaccard.group_near_duplicates(documents(spark, texts), settings)
    expected = [
        (len(shingles), label, labels.count(label))
        for shingles, label in zip(shingle_sets, labels)
    ]
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "component_size")
        == expected
    )


def test_finds_all_pairs_of_distinct_sets_at_or_above_threshold(spark):
    words = prose(random.Random(10), 24).split()
    texts = [
        *(" ".join(words[:length]) for length in (24, 20, 19)),
        *make_near_duplicate_texts(10),
        None,
    ]
    shingle_sets = [get_shingles(text, 5) for text in texts]
    distinct_sets = [
        shingles if shingle_sets.index(shingles) == i else frozenset()
        for i, shingles in enumerate(shingle_sets)
    ]
    pairs = find_similar_pairs(distinct_sets, Fraction(4, 5))
    assert pairs[0, 1] == 0.8 and (0, 2) not in pairs
    edges_df, members_df = jaccard.find_similar_pairs(
        documents(spark, texts), SimilaritySettings(5, 0.8, 5000)
    )
    assert_rows_equal(
        edges_df, [(*pair, similarity) for pair, similarity in pairs.items()]
    )
    assert_rows_equal(
        members_df,
        [
            (i, shingle_sets.index(shingles))
            for i, shingles in enumerate(shingle_sets)
            if shingles
        ],
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_map_groups = jaccard.map_groups

    def spy_map_groups(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_map_groups(cells_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    rng = random.Random(11)
    template = prose(rng, 100)
    docs = documents(
        spark, [f"{template} page{n} {prose(rng, 10)}" for n in range(120)]
    )
    result_df = jaccard.group_near_duplicates(
        docs, SimilaritySettings(4, 0.85, block_shingles=5000)
    )
    assert collect_by_doc_id(result_df, "component_id") == list(range(120))
    within_block_rows, cross_block_rows = row_counts
    assert within_block_rows >= 120 and cross_block_rows == 0


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        make_doc(2, "a b"),
        make_doc(2, "c d"),
        make_doc(None, "e f"),
        make_doc(5, None),
        make_doc(6, ""),
    ]
    duplicates = [make_doc(2, "a b"), make_doc(3, "A B"), make_doc(None, "a b")]
    assert_rows_equal(
        jaccard.drop_near_duplicates(table(spark, duplicates + expected)), expected
    )


def test_contracts_graph_too_large_for_single_task(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(70, 71)]
    )
    result_df = label_components(
        create_local_dataframe(spark, edges, "a long, b long"), store, links_per_task=20
    )
    expected_labels = find_connected_components(160, edges)
    labels = dict(result_df.collect())
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(
        expected_labels[node] == expected_labels[label]
        for node, label in labels.items()
    )
    assert len(set(labels.values())) == 3
