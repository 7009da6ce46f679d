"""Corpus table schemas and helpers for materialising intermediate results."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.sources.files import Location
from tillroll.sources.tables import get_table_path
from tillroll.workspace import new_run_folder, get_shared_folder

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from a corpus directory."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        get_table_path(data_dir, name)
    )


def held_out() -> Column:
    """Return a predicate for the holdout set, the third of the corpus excluded from training."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def row_key(*content_cols: Column | str) -> Column:
    """Build a non-null join key that distinguishes documents with equal IDs but different content."""
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64("text", *content_cols))))


def join_results(docs: DataFrame, results: DataFrame, join_key: Column) -> DataFrame:
    """Left-join ``results`` on its ``key`` column, replacing columns with the same names."""
    temp_key_col = f"key_{uuid.uuid4().hex}"
    results = results.withColumnRenamed("key", temp_key_col)
    result_cols = [name for name in results.columns if name != temp_key_col]
    return (
        docs.withColumn(temp_key_col, join_key)
        .drop(*result_cols)
        .join(results, temp_key_col, "left")
        .drop(temp_key_col)
    )


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared folder, and read it back.

    Unlike a checkpoint, the table supports column pruning. The upstream shuffle files are not
    needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`store` whose tables are deleted when the context exits."""
    folder = new_run_folder(spark)
    try:
        yield partial(store, folder=folder)
    finally:
        Location(spark, folder).remove()


def total(rows: DataFrame, value: str) -> Any:
    """Sum a SQL expression over all rows, returning 0 for an empty DataFrame."""
    return rows.agg(*named_columns(total=f"coalesce(sum({value}), 0)")).first().total


def get_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
