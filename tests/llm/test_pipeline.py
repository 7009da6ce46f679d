"""Test the pipeline with one injected case per stage, and each stage with edge-case tables."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.building import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_doc,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)
from tillroll.llm.byte_bpe import ID_TYPE, get_tokenizer_path
from tillroll.llm.queries import PACKING_TOKENIZER_FILE

_rng = random.Random(19)
ITEM, QUOTATION = prose(_rng, 16), prose(_rng, 40)
PASSAGE = " ".join(word[:4] for word in prose(_rng, 51).split())
CLEAN_DOCS = [
    make_doc(n, prose(_rng, 200, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 8)
]
CLEAN_DOCS += [make_doc(n, f"{prose(_rng, 100)} {QUOTATION}") for n in (24, 25)]
BASE_TEXTS = [prose(_rng, 100) + punctuation for punctuation in ".!"]
INJECTED_DOCS = [
    make_doc(30, "1234 5678"),
    make_doc(31, None),
    make_doc(32, "Совсем другой язык, которого никто не учил", None),
    make_doc(40, CLEAN_DOCS[0][1]),
    make_doc(41, replace_random_words(_rng, CLEAN_DOCS[3][1], 2)),
    CLEAN_DOCS[6],
    make_doc(50, BASE_TEXTS[0] + PASSAGE),
    make_doc(51, BASE_TEXTS[1] + PASSAGE),
    make_doc(52, PASSAGE),
    make_doc(60, f"{prose(_rng, 100)} {ITEM}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    table(spark, CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, [(0, ITEM)], "benchmark").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_packed_tokens_decode_to_clean_texts(spark, corpus_dir):
    ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER_FILE))
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert texts == {row[0]: row[1] for row in CLEAN_DOCS} | {
        50: BASE_TEXTS[0],
        51: BASE_TEXTS[1],
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_tables(spark, corpus_dir, name, stage):
    docs = table(spark, EDGE_CASE_ROWS)
    result = stage(spark, with_conflicting_columns(docs), corpus_dir)
    assert result.collect()
    assert name == "packing" or result.dtypes == docs.dtypes
    assert stage(spark, table(spark, []), corpus_dir).collect() == []
