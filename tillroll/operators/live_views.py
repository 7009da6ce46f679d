"""Live dashboard queries over events, windowed aggregates and alerts.

Time-dependent views take ``now`` as an argument so that results are reproducible. Totals are
computed from events, because overlapping windows would count each event more than once.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import (
    desc_nulls_last,
    finite,
    case_when,
    growth_percent,
    named_columns,
    struct,
    text,
)
from tillroll.functions.labels import format_currency, format_number, format_percentage
from tillroll.functions.times import EPOCH, timestamp_literal
from tillroll.operators.ranking import top_n

TEN_MINUTES = timedelta(minutes=10)
QUARTER_HOUR = timedelta(minutes=15)
ONE_HOUR = timedelta(hours=1)

SEVERITIES = {
    "error": "alert_type = 'HIGH_DEMAND'",
    "warning": "alert_type = 'STOCK_OUT_RISK'",
}
CRITICAL_DEMAND_INCREASE = 5

_REVENUE = f"sum({finite('total_amount')})"
_ROUNDED_REVENUE = "round(total_revenue, 4)"
_KPI_AGGREGATES = {
    "total_revenue": f"coalesce({_REVENUE}, 0)",
    "transaction_count": "count(*)",
    "unique_customers": "count(DISTINCT customer_id)",
    "avg_order_value": "coalesce(try_divide(total_revenue, transaction_count), 0)",
}


def latest_arrival(events: DataFrame) -> datetime:
    """Return the latest ``received_at`` for use as ``now``, or the epoch if there is none."""
    micros = events.agg(F.expr("unix_micros(max(received_at))")).first()[0]
    return EPOCH + timedelta(microseconds=micros or 0)


def filter_since(df: DataFrame, time_col: str, start: datetime) -> DataFrame:
    """Keep rows with ``time_col`` at or after ``start``. The filter supports predicate pushdown."""
    return df.filter(f"{time_col} >= {timestamp_literal(start)}")


def compute_kpis(
    events: DataFrame, now: datetime, lookback: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return one row of KPIs for the lookback period, with zeros if there are no events."""
    return filter_since(events, "event_time", now - lookback).agg(
        *named_columns(**_KPI_AGGREGATES)
    )


def build_kpi_cards(
    events: DataFrame, now: datetime, lookback: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Return one row per KPI with its value, period-over-period growth and their display text."""
    period_kpis = (
        filter_since(events, "event_time", now - 2 * lookback)
        .groupBy(
            *named_columns(
                is_recent=f"event_time >= {timestamp_literal(now - lookback)}"
            )
        )
        .agg(*named_columns(**_KPI_AGGREGATES))
    )
    card_structs = (
        struct(
            kpi=text(name),
            current_value=f"coalesce(max({name}) FILTER (WHERE is_recent), 0D)",
            previous_value=f"coalesce(max({name}) FILTER (WHERE NOT is_recent), 0D)",
        )
        for name in _KPI_AGGREGATES
    )
    is_currency = "kpi IN ('total_revenue', 'avg_order_value')"
    display_expr = f"if({is_currency}, {format_currency('current_value')}, {format_number('current_value')})"
    return (
        period_kpis.agg(*named_columns(cards=f"array({', '.join(card_structs)})"))
        .selectExpr("inline(cards)")
        .select(
            "*",
            *named_columns(
                growth_pct=growth_percent("current_value", "previous_value"),
                value_text=display_expr,
                growth_text=f"concat(if(growth_pct > 0, '+', ''), {format_percentage('growth_pct')})",
            ),
        )
    )


def best_selling_products(
    events: DataFrame, now: datetime, lookback: timedelta = TEN_MINUTES, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue in the lookback period."""
    product_totals = (
        filter_since(events, "event_time", now - lookback)
        .groupBy("stock_code", "description")
        .agg(
            *named_columns(
                total_quantity="sum(quantity)",
                total_revenue=_REVENUE,
                transaction_count="count(*)",
            )
        )
    )
    return top_n(
        product_totals,
        [desc_nulls_last(_ROUNDED_REVENUE), "stock_code", "description"],
        limit,
    )


def country_ranking(
    events: DataFrame, now: datetime, lookback: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Rank countries with recent events by revenue. Only one row per country is sorted."""
    rank_expr = f"row_number() OVER (ORDER BY {_ROUNDED_REVENUE} DESC, country)"
    return (
        filter_since(events, "event_time", now - lookback)
        .groupBy("country")
        .agg(
            *named_columns(
                total_revenue=_REVENUE,
                transaction_count="count(*)",
                unique_customers="count(DISTINCT customer_id)",
            )
        )
        .select(
            "*", *named_columns(position=rank_expr, in_top_ten=f"{rank_expr} <= 10")
        )
    )


def revenue_timeline(
    windows: DataFrame,
    now: datetime,
    lookback: timedelta = QUARTER_HOUR,
    limit: int = 1000,
) -> DataFrame:
    """Return up to ``limit`` revenue windows that start in the lookback period, newest first."""
    recent_windows = filter_since(windows, "window_start", now - lookback)
    return top_n(recent_windows, [desc_nulls_last("window_start"), "country"], limit)


def top_product_windows(
    windows: DataFrame,
    now: datetime,
    lookback: timedelta = TEN_MINUTES,
    limit: int = 10,
) -> DataFrame:
    """Return the highest-revenue product windows that start in the lookback period."""
    order_by = [
        desc_nulls_last(_ROUNDED_REVENUE),
        "window_start",
        "stock_code",
        "description",
    ]
    return top_n(filter_since(windows, "window_start", now - lookback), order_by, limit)


def build_alert_cards(
    alerts: DataFrame, now: datetime, lookback: timedelta = ONE_HOUR, limit: int = 100
) -> DataFrame:
    """Return the latest alerts with severity and age. Age is negative while the window is open."""
    entity_cols = ("stock_code", "description", "customer_id", "country")
    cards = filter_since(alerts, "alert_time", now - lookback).select(
        "alert_type",
        "alert_time",
        *entity_cols,
        *named_columns(
            severity=case_when(SEVERITIES, otherwise="info"),
            age_hours=f"(unix_micros({timestamp_literal(now)}) - unix_micros(alert_time)) / 3600e6",
            increase_pct="if(observed > 0, 100 * demand_increase, NULL)",
        ),
    )
    return top_n(
        cards, [desc_nulls_last("alert_time"), "alert_type", *entity_cols], limit
    )


def summarise_alerts(alerts: DataFrame) -> DataFrame:
    """Return alert counts, critical counts and affected products and customers per alert type."""
    is_critical = f"round(demand_increase, 9) > {CRITICAL_DEMAND_INCREASE}"
    summary_df = (
        alerts.groupBy("alert_type", "stock_code", "customer_id")
        .agg(*named_columns(alerts="count(*)", critical=f"count_if({is_critical})"))
        .groupBy("alert_type")
        .agg(
            *named_columns(
                alert_count="sum(alerts)",
                critical_count="sum(critical)",
                affected_products="sort_array(collect_list(stock_code))",
                affected_customers="count(customer_id)",
            )
        )
    )
    total_cols = named_columns(total_alerts="sum(alert_count) OVER ()")
    return summary_df.select(
        "alert_type", "alert_count", *total_cols, *summary_df.columns[2:]
    )
