"""Streaming metric definitions. Use ``dataclasses.replace`` to change window duration or lateness."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import FLOAT_TOLERANCE, named_columns
from tillroll.functions.times import utc_date, utc_hour
from tillroll.operators.cleaning import IS_SALE, TRIMMED_STOCK_CODE
from tillroll.sources.schemas import MESSAGE_TYPES
from tillroll.streaming.windows import EVENT_COUNT, DistinctCount, WindowedAggregate

_REVENUE_MEASURES = {
    "total_revenue": "sum(total_amount)",
    "transaction_count": EVENT_COUNT,
}

REVENUE_TOTALS = WindowedAggregate(
    "revenue_totals",
    minutes=5,
    every=1,
    lateness=10,
    by=("country",),
    measures=_REVENUE_MEASURES,
)

# The dashboard timeline uses an approximate distinct customer count to keep one state row per window.
REALTIME_REVENUE = replace(
    REVENUE_TOTALS,
    name="realtime_revenue",
    measures=_REVENUE_MEASURES
    | {"unique_customers": "hll_sketch_estimate(hll_sketch_agg(customer_id))"},
)

REALTIME_PRODUCTS = WindowedAggregate(
    "realtime_products",
    minutes=10,
    every=2,
    lateness=10,
    by=("stock_code", "description"),
    measures={"total_quantity": "sum(quantity)"} | _REVENUE_MEASURES,
)

REVENUE = replace(
    REVENUE_TOTALS,
    name="revenue",
    measures={
        **_REVENUE_MEASURES,
        "unique_customers": DistinctCount("customer_id"),
        "avg_order_value": "avg(total_amount)",
        "total_quantity": "sum(quantity)",
        "revenue_per_customer": "try_divide(total_revenue, unique_customers)",
    },
)

PRODUCTS = replace(
    REALTIME_PRODUCTS,
    name="products",
    lateness=15,
    measures={
        **REALTIME_PRODUCTS.measures,
        "avg_price": "avg(unit_price)",
        "unique_customers": DistinctCount("customer_id"),
        "revenue_per_transaction": "try_divide(total_revenue, transaction_count)",
    },
)

CUSTOMERS = WindowedAggregate(
    "customers",
    minutes=15,
    every=5,
    lateness=20,
    by=("customer_id", "country"),
    measures={
        "customer_spend": "sum(total_amount)",
        "transaction_count": EVENT_COUNT,
        "total_items": "sum(quantity)",
        "unique_products": DistinctCount("stock_code"),
        "avg_transaction_value": "avg(total_amount)",
    },
)

CUSTOMER_ACTIVITY = WindowedAggregate(
    "customer_activity",
    minutes=5,
    every=5,
    lateness=10,
    by=("customer_id",),
    measures={"customer_spend": "sum(total_amount)", "transaction_count": EVENT_COUNT},
)

HOURLY = WindowedAggregate(
    "hourly",
    minutes=60,
    every=60,
    lateness=60,
    by=(),
    measures={
        "hour_of_day": utc_hour("window.start"),
        "hourly_revenue": "sum(total_amount)",
        "hourly_transactions": EVENT_COUNT,
        "hourly_customers": DistinctCount("customer_id"),
    },
)

COUNTRIES = WindowedAggregate(
    "countries",
    minutes=10,
    every=10,
    lateness=15,
    by=("country",),
    measures={
        "country_revenue": "sum(total_amount)",
        "country_transactions": EVENT_COUNT,
        "country_customers": DistinctCount("customer_id"),
        "unique_products": DistinctCount("stock_code"),
        "avg_order_value": "avg(total_amount)",
        "revenue_per_customer": "try_divide(country_revenue, country_customers)",
    },
)

_MINUTES_PER_DAY = 24 * 60
_DAILY_DEMAND = WindowedAggregate(
    "daily_demand",
    minutes=_MINUTES_PER_DAY,
    every=_MINUTES_PER_DAY,
    lateness=_MINUTES_PER_DAY,
    by=("stock_code",),
    measures={"live_quantity": "sum(quantity)"},
)


def deduplicated_revenue(events: DataFrame, lateness: int = 15) -> DataFrame:
    """Deduplicate events and aggregate revenue by country in ten-minute tumbling windows.

    A redelivered event keeps its original event time. Once its deduplication state expires after
    ``lateness`` minutes, any further duplicates are behind the watermark and are dropped as late.
    """
    # State keys are compared bytewise, so normalize NaN and signed zero.
    normalized_columns = {
        name: f"nanvl({name} + 0D, double('NaN'))" if dtype == "double" else name
        for name, dtype in MESSAGE_TYPES.items()
    }
    aggregate = replace(
        REVENUE_TOTALS, minutes=10, every=10, lateness=lateness, skip_repeats=True
    )
    return aggregate.over(
        events.filter("event_time IS NOT NULL").select(
            *named_columns(**normalized_columns)
        )
    )


def compare_demand_to_forecast(events: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner join each product's running daily sales quantity with its forecast for that day."""
    sales = events.filter(IS_SALE).withColumn("stock_code", F.expr(TRIMMED_STOCK_CODE))
    return (
        _DAILY_DEMAND.over(sales)
        .select(
            "stock_code",
            *named_columns(forecast_date=utc_date("window_start")),
            "live_quantity",
        )
        .join(forecasts, ["stock_code", "forecast_date"])
        .selectExpr(
            "stock_code",
            "forecast_date AS sale_date",
            "live_quantity",
            "forecast_quantity",
            "upper_bound",
            f"live_quantity - upper_bound > {FLOAT_TOLERANCE} AS above_forecast",
        )
    )
