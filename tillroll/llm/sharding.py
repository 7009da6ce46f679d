"""Seeded two-pass shuffle of a corpus into shards, using only DataFrame operations.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle within each bucket. Concatenating the buckets gives a uniformly
random permutation of the corpus, which is split into shards with equal row counts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import identifier, named_columns
from tillroll.llm.scatter import assign_partitions
from tillroll.operators.ranking import with_running_totals

BUCKET_BYTES = 8 << 20
# Memory overhead per record, excluding its text.
_RECORD_BYTES = 256


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row, and text is shuffled over the network only once. The
    order is determined by the rows, the seed and the bucket size. It depends on the input
    partitioning only if the duplicates of a single row exceed the bucket size.

    Nulls are treated as ordinary values, each duplicate row gets its own slot, and input columns
    named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    docs = docs.drop("shard", "slot")
    bucketed = assign_partitions(docs, bucket_bytes, _RECORD_BYTES, seed).toDF(
        "bucket", "record"
    )
    offsets = with_running_totals(
        bucketed.groupBy("bucket").count(), ["bucket"], {"rows": "count"}
    )

    # collect_list order is nondeterministic, so sort the records by digest before permuting them.
    buckets = (
        bucketed.repartition("bucket")
        .groupBy("bucket")
        .agg(*named_columns(records="collect_list(record)"))
        .join(offsets, "bucket")
    )
    sorted_indices = "sort_array(transform(records, (r, i) -> struct(md5(to_json(r)) AS digest, i))).i"
    permutation = fisher_yates_permutation(
        F.size("records"), F.xxhash64(F.lit(seed), "bucket")
    )
    positioned_records = F.zip_with(
        F.expr(sorted_indices),
        permutation,
        lambda index, position: F.struct(
            F.get("records", index).alias("record"),
            (F.coalesce("rows_before", F.lit(0)) + position).alias("position"),
        ),
    )
    shard_start = f"(shard * rows_overall + {shards - 1:d}) DIV {shards:d}"
    return (
        buckets.select("rows_overall", F.inline(positioned_records))
        .withColumn("shard", F.expr(f"int(position * {shards:d} DIV rows_overall)"))
        .select(
            *(f"record.{identifier(name)}" for name in docs.columns),
            "shard",
            *named_columns(slot=f"position - {shard_start}"),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the shards to a new path as Parquet and read them back.

    The output is partitioned by ``shard``, and each file is sorted by ``slot``.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates_permutation(size: Column, seed: Column) -> Column:
    """Return an array with the positions of ``size`` records after a Fisher-Yates shuffle.

    Step ``i`` swaps position ``i`` with a random target from 0 to ``i``. SQL arrays are immutable,
    so the swaps are traced instead: record ``i`` moves to the target of step ``i``, and whenever a
    later step ``k`` targets its current position, it moves to position ``k``. Sorting the swaps
    and applying pointer doubling gives the same permutation in O(n log n).
    """

    def compute_positions(swaps: Column) -> Column:
        iterations = F.sequence(F.lit(0), F.log2(size).cast("int"))
        final_moves = F.aggregate(
            iterations, _find_next_swaps(swaps, size), _double_pointers
        )
        return _let(final_moves, lambda moves: _resolve_final_positions(swaps, moves))

    steps = F.sequence(F.lit(0), size - 1)
    random_swaps = F.transform(
        steps, lambda step: _make_swap(F.pmod(F.xxhash64(seed, step), step + 1), step)
    )
    return _let(F.sort_array(random_swaps), compute_positions)


def _make_swap(target: Column, step: Column) -> Column:
    return F.struct(target.cast("int").alias("place"), step.alias("step"))


def _find_next_swaps(swaps: Column, size: Column) -> Column:
    """Map each position to the first later step that targets it, or to itself if there is none."""

    def get_first_per_target(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda swap, i: ~F.get(candidates, i - 1).place.eqNullSafe(swap.place),
        )

    sentinels = F.transform(
        F.sequence(F.lit(0), size - 1), lambda target: _make_swap(target, size)
    )
    later_swaps = F.filter(swaps, lambda swap: swap.step > swap.place)
    first_swaps = _let(
        F.sort_array(F.concat(later_swaps, sentinels)), get_first_per_target
    )
    return F.transform(
        first_swaps,
        lambda swap: F.when(swap.step < size, swap.step).otherwise(swap.place),
    )


def _double_pointers(moves: Column, _: Column) -> Column:
    return F.transform(moves, lambda position: F.get(moves, position))


def _resolve_final_positions(swaps: Column, final_moves: Column) -> Column:
    """Return each record's final position: its swap target, unless a later swap displaces it."""

    def resolve_position(swap: Column, i: Column) -> Column:
        next_swap = F.get(swaps, i + 1)
        displaced_to = F.when(
            next_swap.place == swap.place, F.get(final_moves, next_swap.step)
        )
        return F.struct(swap.step, displaced_to.otherwise(swap.place).alias("place"))

    return F.sort_array(F.transform(swaps, resolve_position)).place


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
