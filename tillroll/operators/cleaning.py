"""Clean raw invoice lines into the sales data used by all downstream analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import finite, named_columns, where_not_null
from tillroll.functions.times import parse_invoice_time, utc_date, utc_hour

# Quantities and unit prices above this limit are treated as data entry errors.
OUTLIER_LIMIT = 10000

# Spark orders NaN above every number, so a NaN price is positive but never within the limit.
_IS_POSITIVE = "(quantity > 0 AND unit_price > 0)"
_IS_WITHIN_LIMIT = f"(quantity <= {OUTLIER_LIMIT} AND unit_price <= {OUTLIER_LIMIT})"
IS_SALE = f"customer_id IS NOT NULL AND {_IS_POSITIVE} AND {_IS_WITHIN_LIMIT}"

TRIMMED_STOCK_CODE = "trim(stock_code)"


def parse_invoice_date(lines: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` unless it is already a timestamp. Unparseable values become null."""
    if dict(lines.dtypes)["invoice_date"] == "timestamp":
        return lines
    return lines.withColumn("invoice_date", F.expr(parse_invoice_time("invoice_date")))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Keep valid sales to known customers, normalise text columns and add ``total_amount``.

    Duplicate lines and lines without a parseable date are kept. Cleaning is idempotent.
    """
    return parse_invoice_date(lines.filter(IS_SALE)).withColumns(
        {
            "stock_code": F.expr(TRIMMED_STOCK_CODE),
            "description": F.expr("upper(trim(description))"),
            "total_amount": F.expr("quantity * unit_price"),
        }
    )


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a valid ``invoice_date``, for time-based analyses."""
    return where_not_null(parse_invoice_date(lines), "invoice_date")


def with_calendar_columns(cleaned: DataFrame) -> DataFrame:
    """Add the date parts of ``invoice_date``. Weeks are ISO weeks; ``day_of_week`` 1 is Sunday."""
    day = utc_date("invoice_date")
    return cleaned.select(
        "*",
        *named_columns(
            year=f"year({day})",
            month=f"month({day})",
            day=f"day({day})",
            day_of_week=f"dayofweek({day})",
            hour=utc_hour("invoice_date"),
            quarter=f"quarter({day})",
            week_of_year=f"weekofyear({day})",
        ),
    )


def filter_returns(lines: DataFrame) -> DataFrame:
    """Select the raw lines for product returns (negative quantity), unmodified."""
    return lines.filter("quantity < 0")


def filter_publishable_lines(lines: DataFrame) -> DataFrame:
    """Return dated purchases by known customers, without text normalisation or outlier removal."""
    is_purchase = (
        f"customer_id IS NOT NULL AND quantity > 0 AND {finite('unit_price')} > 0"
    )
    return filter_dated_lines(lines.filter(is_purchase))


def removal_count_columns() -> list[Column]:
    """Return aggregates over raw lines that count each removed line under its first failed check."""
    has_customer = "customer_id IS NOT NULL"
    removed_count = f"count_if(({IS_SALE}) IS NOT TRUE)"
    return named_columns(
        initial_count="count(*)",
        null_customer_count="count_if(customer_id IS NULL)",
        invalid_count=f"count_if({has_customer} AND {_IS_POSITIVE} IS NOT TRUE)",
        outlier_count=f"count_if({has_customer} AND {_IS_POSITIVE} AND NOT {_IS_WITHIN_LIMIT})",
        final_count=f"count_if({IS_SALE})",
        removed_count=removed_count,
        removal_rate=f"try_divide(100 * {removed_count}, count(*))",
    )


def summarise_removed_lines(lines: DataFrame) -> DataFrame:
    """Return a single-row summary of the raw lines that :func:`clean_lines` removes, by reason."""
    return lines.agg(*removal_count_columns())
