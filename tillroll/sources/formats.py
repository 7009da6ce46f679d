"""Read and write invoice lines and results as CSV, JSON or Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns, struct, text
from tillroll.sources.schemas import (
    LINE_TYPES,
    SOURCE_COLUMN_NAMES,
    to_ddl,
    with_source_column_names,
)
from tillroll.workspace import checkpoint, run_concurrently

# Options for a lossless round trip: use RFC 4180 quoting, preserve leading and trailing
# whitespace, and allow line breaks inside quoted fields.
LOSSLESS_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "lineSep": "\n",
    },
    "json": {},
    "parquet": {},
}
FORMATS = tuple(LOSSLESS_OPTIONS)
# Parquet has built-in compression. Text formats use gzip for portability. Gzip files are not
# splittable, so cap the number of records per file.
_TEXT_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}


def validate_format(file_format: str) -> None:
    """Raise ``ValueError`` if the file format is unsupported."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {', '.join(FORMATS)}"
        )


def overwrite(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    compress_text: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    validate_format(file_format)
    options = LOSSLESS_OPTIONS[file_format]
    compression_options = (
        _TEXT_COMPRESSION_OPTIONS if compress_text and file_format != "parquet" else {}
    )
    rows.write.save(
        path, format=file_format, mode="overwrite", **options, **compression_options
    )
    return rows.sparkSession.read.load(
        path, format=file_format, schema=rows.schema, **options
    )


def overwrite_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite the named Parquet tables in ``folder`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(overwrite, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Checkpoint the rows, write them in order as CSV with a header, and return the checkpoint.

    ``path`` must not exist yet. Array columns are serialized as JSON because CSV has no array type.
    """
    checkpointed = checkpoint(rows)
    json_columns = {
        name: F.to_json(name)
        for name, dtype in checkpointed.dtypes
        if dtype.startswith("array")
    }
    checkpointed.withColumns(json_columns).write.save(
        path, format="csv", **LOSSLESS_OPTIONS["csv"]
    )
    return checkpointed


@dataclass(frozen=True)
class InvoiceLineSource:
    """Path, file format and read options for an invoice line dataset.

    CSV columns are matched by position. Parquet columns may use the library's or the source
    system's names. JSON uses the library's names unless ``till_names`` is set. ``multi_line``
    allows line breaks inside quoted CSV fields, but makes the files unsplittable.

    A CSV record with too few or too many fields fails the read to prevent silent data loss.
    With ``lenient``, missing fields are null and extra fields are ignored.
    """

    path: str
    file_format: str = "parquet"
    encoding: str = "UTF-8"
    multi_line: bool = False
    till_names: bool = False
    lenient: bool = False

    def __post_init__(self) -> None:
        validate_format(self.file_format)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read and cast the eight schema columns, leaving a timestamp ``invoice_date`` as is."""
        lines = self.read_as_stored(spark)
        actual_types = dict(lines.dtypes)
        missing_columns = [name for name in LINE_TYPES if name not in actual_types]
        if missing_columns:
            raise ValueError(
                f"The invoice lines lack the columns {', '.join(missing_columns)}"
            )
        column_exprs = {
            name: (
                name if actual_types[name] == dtype else f"try_cast({name} AS {dtype})"
            )
            for name, dtype in LINE_TYPES.items()
        }
        if actual_types["invoice_date"] == "timestamp":
            column_exprs["invoice_date"] = "invoice_date"
        return lines.select(*named_columns(**column_exprs))

    def read_as_stored(self, spark: SparkSession) -> DataFrame:
        """Read invoice lines for validation, without enforcing a schema on Parquet input."""
        if self.file_format == "csv":
            return self._read_csv(spark)
        if self.file_format == "json":
            column_types = (
                with_source_column_names(LINE_TYPES) if self.till_names else LINE_TYPES
            )
            return spark.read.json(self.path, schema=to_ddl(column_types)).toDF(
                *LINE_TYPES
            )
        rename_map = {SOURCE_COLUMN_NAMES[name]: name for name in LINE_TYPES}
        return spark.read.parquet(self.path).withColumnsRenamed(rename_map)

    def _read_csv(self, spark: SparkSession) -> DataFrame:
        # Read as strings so only structural errors mark a record corrupt. Failed casts yield null.
        records = spark.read.option("columnPruning", False).csv(
            self.path,
            schema=to_ddl(dict.fromkeys([*LINE_TYPES, "_malformed"], "string")),
            columnNameOfCorruptRecord="_malformed",
            header=True,
            escape='"',
            encoding=self.encoding,
            multiLine=self.multi_line,
        )
        line_expr = struct(
            **{
                name: f"try_cast({name} AS {dtype})"
                for name, dtype in LINE_TYPES.items()
            }
        )
        if not self.lenient:
            error_prefix = text(
                "Malformed CSV record; if fields hold line breaks, set multi_line: "
            )
            line_expr = f"if(_malformed IS NULL, {line_expr}, raise_error(concat({error_prefix}, _malformed)))"
        # The generator blocks predicate pushdown, so filters cannot drop malformed records
        # before they are checked.
        return records.selectExpr(f"inline(array({line_expr}))")
