"""Customer scoring and segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import Column, DataFrame

from tillroll.functions.expressions import (
    desc_nulls_last,
    double,
    case_when,
    named_columns,
    unpivot,
    text,
)
from tillroll.functions.times import EPOCH, utc_date
from tillroll.operators.ranking import SortedRows, top_n
from tillroll.workspace import checkpoint_with_metrics, run_concurrently

RFM_MEASURES = ("recency", "frequency", "monetary")
SCORE_LEVELS = 5

# Conditions are evaluated in order; each customer is assigned the first matching segment.
SEGMENTS = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal Customers": "r_score >= 3 AND f_score >= 3",
    "Potential Loyalists": "r_score >= 4 AND f_score <= 2",
    "Big Spenders": "r_score >= 3 AND m_score >= 4",
    "At Risk": "r_score <= 2 AND f_score >= 3",
    "Lost Customers": "r_score <= 2 AND f_score <= 2",
}
OTHER_SEGMENT = "Others"

# Round monetary values to four decimals so floating-point summation order cannot affect ties.
_SORT_EXPRESSIONS = {
    "recency": "double(recency)",
    "frequency": "double(frequency)",
    "monetary": "round(monetary, 4)",
}
_LAST_PURCHASE_DAY = f"max(unix_date({utc_date('invoice_date')}))"


def compute_rfm(cleaned_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute each customer's days since last purchase, invoice count and total spend.

    Recency is relative to ``as_of``, which defaults to the day after the latest sale. Customers
    with no dated line, no invoice number or a purchase after ``as_of`` are excluded. The aggregates
    are checkpointed, so the result is cheap to reuse.
    """
    customers_df, metrics = checkpoint_with_metrics(
        cleaned_df.groupBy("customer_id").agg(
            *named_columns(
                last_day=_LAST_PURCHASE_DAY,
                frequency="count(DISTINCT invoice_no)",
                monetary="sum(total_amount)",
            )
        ),
        latest="max(last_day)",
    )
    as_of_day = (as_of - EPOCH.date()).days if as_of else (metrics["latest"] or 0) + 1
    return customers_df.select(
        "customer_id",
        *named_columns(recency=f"{as_of_day} - last_day"),
        "frequency",
        "monetary",
    ).filter("recency >= 0 AND frequency > 0 AND monetary > 0")


def score_customers(rfm_df: DataFrame) -> DataFrame:
    """Add quintile scores (1 to 5), their concatenation ``rfm_score``, and the ``segment``."""
    return rfm_df.select("*", *score_columns(rfm_df))


def score_columns(rfm_df: DataFrame) -> list[Column]:
    """Build the :func:`score_customers` columns, reusable on any DataFrame of the same customers.

    The quintiles match ``ntile(5)`` exactly, with ties broken by customer id. Only the twelve
    quintile boundary rows are collected; each customer is then compared against them.
    """
    unpivoted_df = rfm_df.select(
        "customer_id", unpivot("measure", "value", _SORT_EXPRESSIONS)
    )
    ranking = SortedRows(unpivoted_df, ["measure", "value", "customer_id"])
    customer_count = ranking.count // len(RFM_MEASURES)
    bucket_size, remainder = divmod(customer_count, SCORE_LEVELS)
    offsets = [
        n * bucket_size + min(n, remainder)
        for n in range(1, min(SCORE_LEVELS, customer_count))
    ]
    boundaries = ranking.at(
        n * customer_count + offset
        for n in range(len(RFM_MEASURES))
        for offset in offsets
    )

    def quintile_expr(measure: str) -> str:
        boundary_checks = (
            f"int(({_SORT_EXPRESSIONS[measure]}, customer_id)"
            f" >= ({double(boundary.value)}, {text(boundary.customer_id)}))"
            for boundary in boundaries
            if boundary.measure == measure
        )
        return f"({' + '.join(['1', *boundary_checks])})"

    return named_columns(
        r_score=f"{SCORE_LEVELS + 1} - {quintile_expr('recency')}",
        f_score=quintile_expr("frequency"),
        m_score=quintile_expr("monetary"),
        rfm_score="concat(r_score, f_score, m_score)",
        segment=case_when(SEGMENTS, OTHER_SEGMENT),
    )


def summarise_segments(
    customers_df: DataFrame, group_col: str = "segment", **extra_aggs: str
) -> DataFrame:
    """Return any ``extra_aggs``, then the size, share and mean RFM values, per segment or label."""
    rfm_aggs = {f"avg_{measure}": f"avg({measure})" for measure in RFM_MEASURES}
    rfm_aggs["total_monetary"] = "sum(monetary)"
    summary_df = customers_df.groupBy(group_col).agg(
        *named_columns(**extra_aggs, customer_count="count(*)", **rfm_aggs)
    )
    share_cols = named_columns(
        total_customers="sum(customer_count) OVER ()",
        customer_share="customer_count / sum(customer_count) OVER ()",
    )
    return summary_df.select(
        group_col, *extra_aggs, "customer_count", *share_cols, *rfm_aggs
    )


def compute_segment_migration(
    cleaned_df: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Count customers by their segment ``lookback_days`` ago (or ``New``) and current segment."""
    # Checkpoint the invoice totals shared by both snapshots so line items are scanned only once.
    invoices_df, metrics = checkpoint_with_metrics(
        cleaned_df.groupBy("customer_id", "invoice_no", "invoice_date").agg(
            *named_columns(total_amount="sum(total_amount)")
        ),
        latest=_LAST_PURCHASE_DAY,
    )
    cutoff = (metrics["latest"] or 0) - lookback_days
    prior_invoices_df = invoices_df.filter(
        f"unix_date({utc_date('invoice_date')}) <= {cutoff}"
    )
    current_df, previous_df = run_concurrently(
        cleaned_df.sparkSession,
        [
            lambda: score_customers(compute_rfm(invoices_df)),
            lambda: score_customers(compute_rfm(prior_invoices_df)),
        ],
    )
    return (
        current_df.join(
            previous_df.selectExpr("customer_id", "segment AS earlier"),
            "customer_id",
            "left",
        )
        .groupBy(
            *named_columns(
                from_segment="coalesce(earlier, 'New')", to_segment="segment"
            )
        )
        .agg(*named_columns(customer_count="count(*)", total_monetary="sum(monetary)"))
    )


def find_customer(segments_df: DataFrame, customer_id: str) -> DataFrame:
    """Return the row for ``customer_id``, or an empty DataFrame if the id is unknown."""
    return segments_df.filter(f"customer_id = {text(customer_id)}")


def top_customers_by_spend(
    segments_df: DataFrame, segment: str, limit: int = 100
) -> DataFrame:
    """Return a segment's top customers by spend, with the full segment size as ``match_count``."""
    matches_df = segments_df.filter(f"segment = {text(segment)}")
    sort_keys = [desc_nulls_last(_SORT_EXPRESSIONS["monetary"]), "customer_id"]
    top_df = top_n(
        matches_df.select("customer_id", *RFM_MEASURES, "rfm_score"), sort_keys, limit
    )
    return top_df.withColumn("match_count", matches_df.groupBy().count().scalar())
