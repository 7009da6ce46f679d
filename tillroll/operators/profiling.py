"""Data profiling for invoice lines: row counts, cardinality and revenue statistics."""

from pyspark.sql import DataFrame

from tillroll.functions.expressions import finite, named_columns, struct, text
from tillroll.functions.times import utc_date
from tillroll.operators.cleaning import IS_SALE, TRIMMED_STOCK_CODE, parse_invoice_date

# 2^14 HLL buckets give about 1% error on distinct counts; quantile rank error is at most 0.1%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000

_LINE_VALUE = finite("quantity * unit_price")
_PROFILE_AGGREGATES = {
    "total_records": "count(*)",
    "total_customers": "count(DISTINCT customer_id)",
    "total_products": "count(DISTINCT stock_code)",
    "total_countries": "count(DISTINCT country)",
    "total_invoices": "count(DISTINCT invoice_no)",
    "first_time": "min(invoice_date)",
    "last_time": "max(invoice_date)",
    "total_revenue": f"sum({_LINE_VALUE})",
    "avg_line_value": f"avg({_LINE_VALUE})",
}


def profile_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row of exact summary statistics for raw or cleaned invoice lines."""
    return parse_invoice_date(lines_df).agg(*named_columns(**_PROFILE_AGGREGATES))


def profile_before_and_after_cleaning(raw_df: DataFrame) -> DataFrame:
    """Profile raw lines in a single scan, returning one row per ``stage`` (``raw``, ``clean``)."""
    clean_aggs = _PROFILE_AGGREGATES | {
        "total_products": f"count(DISTINCT {TRIMMED_STOCK_CODE})"
    }
    aggs_by_stage = {
        "raw": _PROFILE_AGGREGATES,
        "clean": {
            name: f"{agg_expr} FILTER (WHERE _is_sale)"
            for name, agg_expr in clean_aggs.items()
        },
    }
    profile_structs = [
        struct(stage=text(stage), **aggs) for stage, aggs in aggs_by_stage.items()
    ]
    return (
        parse_invoice_date(raw_df)
        .select("*", *named_columns(_is_sale=IS_SALE))
        .agg(*named_columns(profiles=f"array({', '.join(profile_structs)})"))
        .selectExpr("inline(profiles)")
    )


def profile_months_approx(cleaned_df: DataFrame) -> DataFrame:
    """Compute approximate monthly statistics, shuffling sketches rather than raw values.

    Lines without a date are grouped under a null month.
    """

    def approx_distinct(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({column}, {_SKETCH_BITS}))"

    quartiles = (
        f"approx_percentile(total_amount, array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY})"
    )
    return cleaned_df.groupBy(
        *named_columns(month_start=f"trunc({utc_date('invoice_date')}, 'month')")
    ).agg(
        *named_columns(
            line_count="count(*)",
            customers=approx_distinct("customer_id"),
            products=approx_distinct("stock_code"),
            invoices=approx_distinct("invoice_no"),
            amount_q1=f"{quartiles}[0]",
            amount_median=f"{quartiles}[1]",
            amount_q3=f"{quartiles}[2]",
        )
    )
