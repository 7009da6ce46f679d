"""Jobs that ingest exports, convert file formats, publish messages and merge stock changes."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.functions.times import time_bucket
from tillroll.operators.changes import apply_changes, refused_changes
from tillroll.operators.cleaning import filter_publishable_lines
from tillroll.operators.ranking import with_running_totals
from tillroll.plans.context import JobResult, report_job_result
from tillroll.sources.exports import parse_export_lines
from tillroll.sources.formats import (
    FORMATS,
    validate_format,
    overwrite,
    overwrite_tables,
)
from tillroll.sources.messages import encode_messages
from tillroll.sources.serving import get_serving_table
from tillroll.sources.tables import read_with_schema
from tillroll.streaming.backfill import append_in_order, write_delivery_partitions
from tillroll.workspace import (
    checkpoint_with_metrics,
    run_concurrently,
    prepare_join_side,
    new_run_folder,
)

LOADED_TABLE = "loaded_lines"
REJECTED_TABLE = "rejected_lines"
MESSAGES_TABLE = "order_messages"
STOCK_TABLE = "stock_levels"
REJECTED_CHANGES_TABLE = "refused_changes"

PUBLISH_BATCH_SIZE = 250_000
# The shortest watermark delay of any streaming table.
_TIME_BUCKET_SECONDS = 10 * 60


def ingest_exports(export_lines_df: DataFrame, output: str) -> JobResult:
    """Write export lines that match the schema to a typed table and quarantine the rest."""
    parsed_df, counts = checkpoint_with_metrics(
        parse_export_lines(export_lines_df),
        loaded="count_if(status = 'loaded')",
        rejected="count_if(status = 'rejected')",
    )
    tables = {
        LOADED_TABLE: parsed_df.filter("status = 'loaded'").drop(
            "status", "rejected_text"
        ),
        REJECTED_TABLE: parsed_df.filter("status = 'rejected'").selectExpr(
            "file_name", "line_no", "rejected_text AS text"
        ),
    }
    return report_job_result("ingest", overwrite_tables(tables, output), **counts)


def convert_lines(
    lines_df: DataFrame,
    output: str,
    formats: Sequence[str] = FORMATS,
    compress_text: bool = True,
) -> JobResult:
    """Write the invoice lines in each format, to a subfolder named after the format.

    Uncompressed CSV and JSON are many times larger than Parquet, so they are gzipped unless
    ``compress_text`` is False.
    """
    for file_format in formats:
        validate_format(file_format)
    writes = [
        partial(overwrite, lines_df, f"{output}/{name}", name, compress_text)
        for name in formats
    ]
    return report_job_result(
        "convert", dict(zip(formats, run_concurrently(lines_df.sparkSession, writes)))
    )


def order_messages(lines_df: DataFrame) -> DataFrame:
    """Convert historical purchases to ``topic_messages`` rows, sorted by invoice time."""
    # Break ties by source partition ID to avoid skew when many rows share a sort key.
    purchases_df = filter_publishable_lines(lines_df).withColumn(
        "origin", F.spark_partition_id()
    )
    sorted_df = purchases_df.orderBy(
        "invoice_date", "invoice_no", "stock_code", "origin"
    )
    metadata_columns = named_columns(
        topic_offset="monotonically_increasing_id()",
        topic_partition="bigint(spark_partition_id())",
    )
    return encode_messages(sorted_df).select(*metadata_columns, "*")


def assign_delivery_batches(messages_df: DataFrame, batch_size: int) -> DataFrame:
    """Add a time-ordered batch ID, ``delivery``, to materialized messages.

    Batches target ``batch_size`` messages and never split a time bucket. An odd-numbered batch
    is a single bucket of at least ``batch_size`` messages. Even-numbered batches have fewer than
    twice that many.
    """
    bucketed_df = messages_df.withColumn(
        "slice", F.expr(time_bucket("received_at", _TIME_BUCKET_SECONDS))
    )
    bucket_counts_df = with_running_totals(
        bucketed_df.groupBy("slice").count(), ["slice"], {"rows": "count"}
    )
    batch_id_expr = f"2 * (coalesce(rows_before, 0) DIV {batch_size:d}) + int(count >= {batch_size:d})"
    batch_ids_df = prepare_join_side(
        bucket_counts_df.select("slice", *named_columns(delivery=batch_id_expr))
    )
    return bucketed_df.join(batch_ids_df, "slice").drop("slice")


def publish_lines(
    lines_df: DataFrame, output: str, delivery_size: int = PUBLISH_BATCH_SIZE
) -> JobResult:
    """Write order messages to a folder for a file stream to read in chronological order.

    Each file holds a batch of at most ``delivery_size`` messages. Files are written in parallel
    but appear in the folder sequentially.
    """
    spark = lines_df.sparkSession
    path = f"{output}/{MESSAGES_TABLE}"
    messages_df = order_messages(lines_df)
    overwrite(messages_df.limit(0), path)
    append_in_order(messages_df, "topic_offset", path, delivery_size)
    published_df = read_with_schema(spark, path, "topic_messages")
    return report_job_result(
        "publish", {MESSAGES_TABLE: published_df}, sent=published_df.count()
    )


def send_lines(
    lines_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    delivery_size: int = PUBLISH_BATCH_SIZE,
) -> JobResult:
    """Pass order messages to ``write_batch`` one batch at a time.

    Parallel tasks write in no guaranteed order. Each batch is therefore either small and written
    in order by one task, or spans so little time that reordering cannot make a message late.
    """
    spark = lines_df.sparkSession
    staging_dir = new_run_folder(lines_df.sparkSession)
    messages_df, counts = checkpoint_with_metrics(
        order_messages(lines_df), sent="count(*)"
    )
    for batch_id, path in write_delivery_partitions(
        assign_delivery_batches(messages_df, delivery_size), staging_dir
    ).items():
        batch_df = spark.read.schema(messages_df.schema).parquet(path)
        write_batch(
            (batch_df if batch_id % 2 else batch_df.coalesce(1)).sortWithinPartitions(
                "topic_offset"
            )
        )
    return report_job_result("publish", {}, **counts)


def merge_stock_changes(
    changes_df: DataFrame, output: str, opening_levels_df: DataFrame | None = None
) -> JobResult:
    """Merge change records into the stock levels and quarantine invalid changes.

    Changes are applied to ``opening_levels_df`` if given, otherwise to the stored table. The
    merged result replaces the stored table.
    """
    spark, key = changes_df.sparkSession, "stock_code"
    stock_table = get_serving_table(spark, output, STOCK_TABLE, [key])
    if opening_levels_df is not None:
        stock_table.replace(opening_levels_df)
    merged_df = apply_changes(
        stock_table.read(), changes_df, key, fields=["current_stock", "shelf"]
    )
    _, rejected_df = run_concurrently(
        spark,
        [
            lambda: stock_table.replace(merged_df),
            lambda: overwrite(
                refused_changes(changes_df, key), f"{output}/{REJECTED_CHANGES_TABLE}"
            ),
        ],
    )
    tables = {STOCK_TABLE: stock_table.read(), REJECTED_CHANGES_TABLE: rejected_df}
    return report_job_result("stock changes", tables, refused=rejected_df.count())
