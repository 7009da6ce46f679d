"""Test that the two-pass shuffle matches Fisher-Yates and is uniform, reproducible and lossless."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, normalize_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_doc,
    documents,
    table,
)
from tillroll.llm.scatter import assign_partitions
from tillroll.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)


def test_permutation_matches_sequential_fisher_yates(spark):
    cases_df = spark.range(60).selectExpr(
        "id AS seed", "int(if(id < 50, id + 1, id * 40)) AS size"
    )
    swaps_expr = F.expr(
        "transform(sequence(0, size - 1), i -> pmod(xxhash64(seed, i), i + 1))"
    )
    for swaps, positions in cases_df.select(
        swaps_expr, fisher_yates_permutation(cases_df.size, cases_df.seed)
    ).collect():
        shuffled = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            shuffled[i], shuffled[j] = shuffled[j], shuffled[i]
        assert [shuffled[position] for position in positions] == sorted(shuffled)


def test_permutations_are_uniformly_distributed(spark):
    permutations_df = spark.range(12_000).select(
        fisher_yates_permutation(F.lit(4), F.col("id"))
    )
    counts = Counter(tuple(permutation) for (permutation,) in permutations_df.collect())
    assert len(counts) == 24
    # 49.7 is the 99.9th percentile of the chi-squared distribution with 23 degrees of freedom.
    assert sum((count - 500) ** 2 / 500 for count in counts.values()) < 49.7


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, ["a copy"] * 500 + [*map(str, range(995)), *EDGE_CASE_TEXTS]
    )


@pytest.mark.usefixtures("many_partitions")
def test_shards_are_balanced_contiguous_and_written_in_order(docs, tmp_path):
    sharded_df = shuffle_into_shards(docs, 7, bucket_bytes=20_000)
    written_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert_rows_equal(written_df.select(docs.columns), normalize_rows(docs))
    positions = collect_by_doc_id(written_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(sizes.values()) == [214] * 2 + [215] * 5
    assert sorted(positions) == [
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    ]
    assert max(Counter(shard for shard, _ in positions[:500]).values()) < 100
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_order_depends_on_seed_not_partitioning(docs):
    def get_positions(df, seed):
        return collect_by_doc_id(
            shuffle_into_shards(df, 3, seed, bucket_bytes=90_000), "shard", "slot"
        )

    assert (
        get_positions(docs.repartition(5), 1)
        == get_positions(docs, 1)
        != get_positions(docs, 2)
    )


def test_rows_are_spread_evenly_when_fewer_than_shards(spark):
    positions = collect_by_doc_id(
        shuffle_into_shards(documents(spark, "abc"), 40), "shard", "slot"
    )
    assert sorted(positions) == [(0, 0), (13, 0), (26, 0)]


def test_heavily_duplicated_row_does_not_skew_buckets(spark, docs):
    skewed_df = docs.union(table(spark, [make_doc(None, "again")] * 750))
    sizes = Counter(
        partition
        for partition, _ in assign_partitions(
            skewed_df, part_bytes=30_000, row_bytes=256
        ).collect()
    )
    assert max(sizes.values()) < 1.5 * sizes.total() / len(sizes)
    slots_df = shuffle_into_shards(skewed_df, 1, bucket_bytes=30_000).select("slot")
    assert sorted(slot for (slot,) in slots_df.collect()) == list(range(sizes.total()))
