"""Read and parse branch CSV exports, which are Latin-1 encoded and may contain malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.functions.times import parse_invoice_time
from tillroll.sources.schemas import LINE_TYPES, to_ddl
from tillroll.workspace import checkpoint, spread

EXPORT_ENCODING = "ISO-8859-1"

# Spark's CSV parser accepts unclosed quotes and padded numbers, so lines are also validated against
# these patterns. A field is quoted (with inner quotes doubled), unquoted or empty.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_RECORD_PATTERN = (
    rf"r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(LINE_TYPES) - 1}}}\z'"
)
_INTEGER_PATTERN = r"r'\A[+-]?\d+\z'"
_DECIMAL_PATTERN = r"r'\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z'"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each physical line at ``path`` as ``file_name``, ``line_no`` and ``raw_line``.

    Large files are split across tasks, so a line's number is its position within its split plus
    the number of lines in the file's preceding splits.
    """
    lines = checkpoint(
        spark.read.text(path).select(
            *named_columns(
                file_name="_metadata.file_path",
                split="_metadata.file_block_start",
                row_id="monotonically_increasing_id()",
                raw_line="binary(value)",
            )
        )
    )
    cumulative_line_count = (
        "sum(line_count) OVER (PARTITION BY file_name ORDER BY split)"
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(*named_columns(line_count="count(*)", last_id="max(row_id)"))
        .select(
            "file_name",
            "split",
            *named_columns(shift=f"{cumulative_line_count} - last_id"),
        )
    )
    lines_with_offsets = spread(lines).join(split_offsets, ["file_name", "split"])
    return lines_with_offsets.select(
        "file_name", *named_columns(line_no="row_id + shift"), "raw_line"
    )


def parse_export_lines(
    export_lines: DataFrame, encoding: str = EXPORT_ENCODING
) -> DataFrame:
    """Parse non-empty data lines into typed columns and mark each ``loaded`` or ``rejected``.

    Headers are skipped. A line is loaded if its quotes are balanced, it has eight fields, and
    quantity and price are numeric or empty. An unparseable date alone does not cause rejection.
    Rejected lines have null data columns and retain their original text in ``rejected_text``.
    """
    string_schema = to_ddl(dict.fromkeys(LINE_TYPES, "string"))
    is_valid = f"""line RLIKE {_RECORD_PATTERN}
        AND (field.quantity IS NULL
             OR field.quantity RLIKE {_INTEGER_PATTERN} AND try_cast(field.quantity AS INT) IS NOT NULL)
        AND (field.unit_price IS NULL OR field.unit_price RLIKE {_DECIMAL_PATTERN})"""
    column_exprs = {
        name: f"try_cast(field.{name} AS {dtype})" for name, dtype in LINE_TYPES.items()
    }
    column_exprs["invoice_date"] = parse_invoice_time("field.invoice_date")
    # Spreadsheets export integer IDs as floats, e.g. 17850.0.
    column_exprs["customer_id"] = r"regexp_replace(field.customer_id, r'\.0\z', '')"
    return (
        export_lines.filter("line_no <> 1 AND length(raw_line) > 0")
        .withColumn("line", F.decode("raw_line", encoding))
        .withColumn("field", F.from_csv("line", string_schema, {"escape": '"'}))
        .withColumn("fits", F.expr(is_valid))
        .select(
            "file_name",
            "line_no",
            *named_columns(
                status="if(fits, 'loaded', 'rejected')",
                **{
                    name: f"if(fits, {expr}, NULL)"
                    for name, expr in column_exprs.items()
                },
                rejected_text="if(fits, NULL, line)",
            ),
        )
    )
