"""Input helpers shared by the query modules."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.expressions import named_columns, text
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.context import BatchRun
from tillroll.sources.formats import InvoiceLineSource
from tillroll.sources.tables import read_table, get_table_path
from tillroll.streaming.job import StreamingJob
from tillroll.workspace import new_run_folder


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines from ``data_dir``."""
    return read_table(spark, data_dir, "invoice_lines")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines from ``data_dir``."""
    return clean_lines(read_raw_lines(spark, data_dir))


def create_batch_run(spark: SparkSession, data_dir: str) -> BatchRun:
    """Create a batch run that reads invoice lines and holidays and writes to a new folder."""
    source = InvoiceLineSource(get_table_path(data_dir, "invoice_lines"))
    holidays_path = get_table_path(data_dir, "holiday_calendar")
    return BatchRun(spark, source, new_run_folder(spark), holidays=holidays_path)


def create_backfill_job(spark: SparkSession) -> StreamingJob:
    """Create a streaming job that processes all available input into a new folder, then stops."""
    return StreamingJob(spark, new_run_folder(spark), trigger=None)


def union_with_label(
    label_column: str, dataframes: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_column`` with each DataFrame's key.

    Missing columns are filled with nulls.
    """
    labelled = (
        df.select(*named_columns(**{label_column: text(name)}), "*")
        for name, df in dataframes.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
