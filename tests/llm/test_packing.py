"""Test sequence packing: token IDs, the differencing method and document round trips."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.building import EDGE_CASE_TEXTS, documents, prose
from tillroll.llm.byte_bpe import ID_TYPE, Encoder, get_tokenizer_path
from tillroll.llm.differencing import balance_windows, pack_windows
from tillroll.llm.packing import PackingSettings, explode_pieces, pack_documents

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
EDGE_CASE_TEXT_STRATEGY = st.text("asté×ß商1'., \n\t  \x1c", max_size=30)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text() | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_differencing_matches_known_partitions():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_on_overflow():
    assert pack_windows([8, 7, 6, 5, 4], capacity=16, slack=0) == (
        [[0, 2], [1, 3, 4]],
        [],
    )
    assert pack_windows([8, 7, 6, 5, 4], capacity=15, slack=1) == (
        [[0, 2], [1], [3, 4]],
        [],
    )
    assert pack_windows([8, 7, 6, 5, 4], capacity=15, slack=0) == ([], [0, 1, 2, 3, 4])


@given(st.lists(st.integers(1, 50), max_size=80), st.integers(0, 49))
@settings(deadline=None, database=None)
def test_pieces_are_assigned_once_and_padding_exceeds_slack_by_under_one_window(
    lengths, slack
):
    windows, unassigned = pack_windows(lengths, 50, slack)
    loads = [sum(lengths[piece] for piece in window) for window in windows]
    assert sorted(sum(windows, unassigned)) == list(range(len(lengths)))
    assert max(loads, default=0) <= 50
    assert sum(loads) > (len(loads) - 1) * (50 - slack)


def test_packing_round_trips_documents_regardless_of_partitioning(spark):
    rng = random.Random(3)
    texts = [
        prose(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    options = PackingSettings(capacity=128, pool_bytes=150_000)
    packed_df = pack_documents(docs, TOKENIZER_PATH, options)
    sequences = sorted(packed_df.collect())
    assert sequences == sorted(
        pack_documents(docs.repartition(5), TOKENIZER_PATH, options).collect()
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.98 * 128 * len(sequences)
    for row in sequences:
        end_offsets = list(accumulate(piece.length for piece in row.pieces))
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert len(row.ids) // 4 == row.n_tokens == end_offsets[-1] <= 128

    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    ids_by_doc = defaultdict(list)
    expected = [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts
    ]
    for piece in sorted(explode_pieces(packed_df).collect()):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    assert ids_by_doc == dict(enumerate(expected))


@pytest.mark.parametrize(("max_padding", "sequences"), [(0.6, {100}), (0.02, {55, 56})])
def test_documents_just_over_half_capacity_are_split_only_to_limit_padding(
    spark, max_padding, sequences
):
    options = PackingSettings(capacity=64, max_padding=max_padding)
    packed_df = pack_documents(
        documents(spark, [" the" * 34] * 100), TOKENIZER_PATH, options
    )
    assert packed_df.count() in sequences
