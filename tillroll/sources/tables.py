"""Readers for input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import Location
from tillroll.sources.schemas import TABLE_TYPES, to_ddl


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the named table's schema."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_schema(spark, get_table_path(data_dir, name), name)


def read_stream_with_schema(
    spark: SparkSession, path: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read Parquet from ``path`` as a stream using the named table's schema.

    ``max_files`` limits the files per micro-batch. If unset, the first batch reads all existing
    files, so no existing event can fall behind the watermark.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so pass a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` as a stream."""
    return read_stream_with_schema(spark, get_table_path(data_dir, name), name)
