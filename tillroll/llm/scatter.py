"""Seeded hash partitioning of documents, with partitions sized to fit in a task's memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.llm.corpus import get_num_partitions, store
from tillroll.workspace import prepare_join_side


def assign_partitions(
    docs: DataFrame, part_bytes: int, row_bytes: int, seed: int = 0
) -> DataFrame:
    """Return each row as a ``record`` struct with its partition id in ``part``.

    Partitions hold about ``part_bytes``, with each row estimated at its text size plus
    ``row_bytes``. Rows are hashed on both ``doc_id`` and ``text``, so duplicate texts are
    distributed evenly too. Hot keys, whose duplicate rows would fill a partition on their own,
    are salted with each row's position in the input.
    """
    rows = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.struct("*").alias("record"),
        *named_columns(weight=f"coalesce(octet_length(text), 0) + {row_bytes:d}L"),
    )
    key_stats = rows.groupBy("draw").agg(
        *named_columns(
            size="sum(weight)", hot=f"count(*) > 1 AND sum(weight) > {part_bytes:d}"
        )
    )
    total_bytes, has_skew = key_stats.agg(
        *named_columns(size="coalesce(sum(size), 0)", any_hot="any(hot)")
    ).first()
    if has_skew:
        flagged_rows = rows.join(
            prepare_join_side(key_stats.filter("hot")), "draw", "left"
        )
        salted_hash = F.expr(
            "if(hot, xxhash64(draw, monotonically_increasing_id()), draw)"
        )
        # Row positions can change between reads, so materialize the salted hashes once.
        rows = store(flagged_rows.withColumn("draw", salted_hash))
    return rows.select(
        F.pmod("draw", get_num_partitions(total_bytes, part_bytes)).alias("part"),
        "record",
    )
