"""Detect documents that contain benchmark items, even if their passages are reordered.

A *seed* is an n-gram of ``min_match`` words. The corpus is matched to the benchmark with a map-side
join on seeds, which avoids shuffling it. Shared seeds give an upper bound on a document's coverage
of an item, and greedy string tiling verifies the pairs whose bound meets the threshold.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.llm.arrays import (
    changes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from tillroll.llm.corpus import join_results, get_num_partitions, row_key, store, total
from tillroll.llm.tasks import with_computed_columns
from tillroll.llm.tiling import find_tiles
from tillroll.llm.words import tokenize_alphanumeric
from tillroll.operators.ranking import with_running_totals

BLOCK_BYTES = 16 << 20

_MATCHES = """matches array<struct<
    item_id bigint, coverage double, tiles array<struct<item_start int, doc_start int, length int>>
>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compare each document's ``text`` with every benchmark item (``item_id``, ``text``).

    Text is tokenised into lowercase alphanumeric words. An item matches a document if tiles of at
    least ``min_match`` words, in any order, cover at least ``min_coverage`` of the item's words.
    All rows are returned with the following columns added or replaced:

    - ``matches``: the ID, ``coverage`` and ``tiles`` of each matching item, measured in words.
    - ``coverage``: the maximum coverage across matches, or 0 if there are none.
    - ``contaminated``: whether any item matches.

    Null texts, empty texts and items shorter than ``min_match`` words never match. Duplicate
    documents get identical results, and benchmark items are deduplicated.

    The benchmark is broadcast in blocks of at most ``block_bytes``, not counting the last item of
    each block. Each block requires one scan of the documents.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )

    def match_block(df: DataFrame, block: DataFrame) -> DataFrame:
        index = _SeedIndex(block.toArrow(), min_match, min_coverage)
        broadcast_index = df.sparkSession.sparkContext.broadcast(index)
        return with_computed_columns(
            df, "text", lambda texts: [broadcast_index.value.matches(texts)], _MATCHES
        )

    blocks = _blocks(benchmark, block_bytes)
    if len(blocks) == 1:
        docs_with_matches = match_block(docs, blocks[0])
    else:
        texts = docs.select(row_key().alias("key"), "text")
        block_matches = (
            match_block(texts, block).select("key", F.explode("matches"))
            for block in blocks
        )
        matches_by_key = reduce(DataFrame.union, map(store, block_matches)).groupBy(
            "key"
        )
        docs_with_matches = join_results(
            docs,
            matches_by_key.agg(*named_columns(matches="collect_set(col)")),
            row_key(),
        )
    return (
        docs_with_matches.withColumn(
            "matches", F.expr("sort_array(coalesce(matches, array()))")
        )
        .withColumn("coverage", F.expr("coalesce(array_max(matches.coverage), 0D)"))
        .withColumn("contaminated", F.size("matches") > 0)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select("item_id", "text").where("text <> ''").distinct()
    num_blocks = get_num_partitions(total(items, "octet_length(text)"), block_bytes)
    if num_blocks == 1:
        return [items]
    items = with_running_totals(
        items, ["item_id", "text"], {"bytes": "octet_length(text)"}
    )
    block_expr = f"coalesce(bytes_before, 0) DIV {block_bytes:d}"
    items = store(items.select("item_id", "text", *named_columns(block=block_expr)))
    return [items.where(f"block = {block_id}") for block_id in range(num_blocks)]


class _SeedIndex:
    """Tokenised benchmark items with an inverted index from each seed to its start positions."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._sizes = words.counts
        positions = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - min_match + 1, 0)
        )
        seeds = window_hashes(self._words, min_match)[positions]
        unique_seeds, self._uses = np.unique(seeds, return_counts=True)
        self._seeds = pd.Index(unique_seeds)
        self._first_uses = lengths_to_offsets(self._uses)
        self._places = positions[np.argsort(seeds)]

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return (item ID, coverage, tiles) for the items that meet ``min_coverage``."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        seed_counts = np.maximum(words.counts - self._min_match + 1, 0)
        seeds = window_hashes(hashes, self._min_match)[
            concat_ranges(words.offsets[:-1], seed_counts)
        ]
        seeds = self._seeds.get_indexer(seeds)
        doc_indices = parent_indices(seed_counts)[seeds >= 0]
        seeds = seeds[seeds >= 0]

        matches_by_doc = [[] for _ in range(len(texts))]
        for start, end in pairwise(
            [*np.flatnonzero(changes(doc_indices)), len(doc_indices)]
        ):
            doc_index = doc_indices[start]
            doc_hashes = hashes[words.offsets[doc_index] : words.offsets[doc_index + 1]]
            matches_by_doc[doc_index] = list(
                self._tiled(doc_hashes, self._candidates(np.unique(seeds[start:end])))
            )
        return matches_by_doc

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        positions = np.sort(
            self._places[concat_ranges(self._first_uses[seeds], self._uses[seeds])]
        )
        newly_covered = np.minimum(
            np.diff(positions, prepend=-self._min_match), self._min_match
        )
        item_indices = np.searchsorted(self._offsets, positions, side="right") - 1
        group_starts = np.flatnonzero(changes(item_indices))
        coverage_bounds = (
            np.add.reduceat(newly_covered, group_starts)
            / self._sizes[item_indices[group_starts]]
        )
        return item_indices[group_starts[coverage_bounds >= self._min_coverage]]

    def _tiled(
        self, doc_hashes: np.ndarray, item_indices: np.ndarray
    ) -> Iterator[tuple]:
        for item_index in item_indices:
            item_hashes = self._words[
                self._offsets[item_index] : self._offsets[item_index + 1]
            ]
            tiles = find_tiles(item_hashes, doc_hashes, self._min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_hashes)
            if coverage >= self._min_coverage:
                yield self._item_ids[item_index], coverage, sorted(tiles)
