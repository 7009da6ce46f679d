"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Documents are hash-partitioned into pools of a few megabytes, which also mixes sources and
duplicates. Each pool is tokenised and packed in a single task, so text is shuffled once and tokens
are never shuffled.
"""

from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import ID_TYPE, Encoder, encoder_for
from tillroll.llm.corpus import get_num_partitions
from tillroll.llm.differencing import pack_windows
from tillroll.llm.scatter import assign_partitions
from tillroll.llm.tasks import ColumnArrays, map_groups

# Per-document overhead added to the text size, so that pools of tiny documents still pack quickly.
_DOCUMENT_BYTES = 512
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint"
)
_SEQUENCE_SCHEMA = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token id, padding budget and pool size."""

    capacity: int = 2048
    end_id: int = 1
    # Documents that fit in a sequence are split only if its padding would exceed this fraction.
    max_padding: float = 0.02
    pool_bytes: int = 4 << 20


class _Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, unpadded ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers. Each piece records its ``doc_id``, its
    ``start`` and ``length`` within that document's ``doc_tokens`` tokens, and its ``offset`` in the
    sequence. Every input token belongs to exactly one piece. Sequence ids are unique but not
    consecutive.

    A null or empty text produces only the end-of-document token. Duplicate rows are all packed, a
    null ``doc_id`` stays null, and other columns are ignored. The result is independent of input
    partitioning unless the duplicates of a single row exceed the pool size.
    """
    if settings.capacity < 1 or not 0 <= settings.max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1"
        )
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    pools = assign_partitions(
        docs.select("doc_id", "text"), settings.pool_bytes, _DOCUMENT_BYTES
    )
    return map_groups(
        pools.selectExpr("part AS pool", "record.*"),
        ["pool"],
        lambda pool_docs: _pack_pool(
            pool_docs, encoder_for(broadcast_tokenizer.value), settings
        ),
        _SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``ids`` and their CRC-32."""
    id_bytes = ID_TYPE.itemsize
    ids_expr = f"substring(ids, {id_bytes} * piece.offset + 1, {id_bytes} * piece.length) AS ids"
    pieces = F.expr(f"inline(transform(pieces, piece -> struct(piece, {ids_expr})))")
    return sequences.select("sequence_id", pieces).select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        F.crc32("ids").alias("ids_crc32"),
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids",
    )


def _pack_pool(
    pool_docs: pa.Table, encoder: Encoder, settings: PackingSettings
) -> ColumnArrays:
    pool_docs = pool_docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids, offsets = encoder.encode(pool_docs["text"].combine_chunks())
    doc_lengths = (np.diff(offsets) + 1).tolist()
    ids, doc_offsets = np.insert(ids, offsets[1:], settings.end_id), [
        0,
        *accumulate(doc_lengths),
    ]
    doc_ids = pool_docs["doc_id"].to_pylist()
    first_sequence_id = pool_docs["pool"][0].as_py() << 32

    sequences = []
    for sequence_id, pieces in enumerate(
        _plan_sequences(doc_lengths, settings), first_sequence_id
    ):
        *piece_offsets, n_tokens = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        packed_ids = b"".join(
            ids[doc_offsets[doc] + start :][:length] for length, doc, start in pieces
        )
        piece_records = [
            (doc_ids[doc], start, length, doc_lengths[doc], offset)
            for (length, doc, start), offset in zip(pieces, piece_offsets)
        ]
        sequences.append((sequence_id, n_tokens, packed_ids, piece_records))
    return list(zip(*sequences))


def _plan_sequences(
    doc_lengths: list[int], settings: PackingSettings
) -> list[list[_Piece]]:
    """Split long documents into full sequences, then bin-pack the remainders and short documents.

    Only pieces that differencing leaves unpacked are split further.
    """
    capacity = settings.capacity
    slack = int(settings.max_padding * settings.capacity)
    sequences = [
        [_Piece(capacity, doc, start)]
        for doc, length in enumerate(doc_lengths)
        for start in range(0, length - capacity + 1, capacity)
    ]
    tails = ((doc, *divmod(length, capacity)) for doc, length in enumerate(doc_lengths))
    pieces = [
        _Piece(remainder, doc, n_full * capacity)
        for doc, n_full, remainder in tails
        if remainder
    ]
    while pieces:
        windows, unassigned = pack_windows(
            [piece.length for piece in pieces], capacity, slack
        )
        sequences += ([pieces[i] for i in window] for window in windows)
        pieces = _split_longest_pieces([pieces[i] for i in unassigned])
    return sequences


def _split_longest_pieces(pieces: list[_Piece]) -> list[_Piece]:
    """Split the longest eighth of the pieces in two. Uneven splits are the easiest to balance."""
    pieces = sorted(pieces, reverse=True)
    n_splits = get_num_partitions(len(pieces), 8)
    parts = []
    for rank, (length, doc, start) in enumerate(pieces[:n_splits], 1):
        split_at = max(1, length * rank // (n_splits + 1))
        parts += [
            _Piece(split_at, doc, start),
            _Piece(length - split_at, doc, start + split_at),
        ]
    return [part for part in parts if part.length] + pieces[n_splits:]
