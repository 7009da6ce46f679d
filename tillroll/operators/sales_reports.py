"""Revenue reports by time period, built from cleaned historical data and live events."""

from pyspark.sql import DataFrame

from tillroll.functions.expressions import growth_percent, named_columns
from tillroll.functions.times import utc_date, utc_hour
from tillroll.operators.cleaning import IS_SALE, filter_dated_lines
from tillroll.workspace import checkpoint_with_metrics

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def revenue_by_hour_and_weekday(cleaned_df: DataFrame) -> DataFrame:
    """Pivot revenue into one row per hour of the day and one column per weekday."""
    grouped = filter_dated_lines(cleaned_df).groupBy(
        *named_columns(
            hour_of_day=utc_hour("invoice_date"),
            weekday=f"weekday({utc_date('invoice_date')})",
        )
    )
    pivot_exprs = {
        name: f"sum(if(weekday = {i}, revenue, NULL))"
        for i, name in enumerate(WEEKDAYS)
    }
    revenue_df = grouped.agg(*named_columns(revenue="sum(total_amount)"))
    return revenue_df.groupBy("hour_of_day").agg(*named_columns(**pivot_exprs))


def revenue_growth(cleaned_df: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth per country. Growth is 0 after a month with no sales."""
    month_window = "OVER (PARTITION BY country ORDER BY month_start)"
    is_consecutive = f"lag(month_start) {month_window} = add_months(month_start, -1)"
    return (
        filter_dated_lines(cleaned_df)
        .groupBy(
            "country",
            *named_columns(month_start=f"trunc({utc_date('invoice_date')}, 'month')"),
        )
        .agg(*named_columns(revenue="sum(total_amount)"))
        .select(
            "*",
            *named_columns(
                previous_revenue=f"if({is_consecutive}, lag(revenue) {month_window}, 0D)"
            ),
        )
        .select(
            "*",
            *named_columns(growth_pct=growth_percent("revenue", "previous_revenue")),
        )
    )


def combined_daily_sales(cleaned_df: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate daily sales per country from batch data and live events after its last timestamp."""
    batch_sales, metrics = checkpoint_with_metrics(
        _daily_sales_by_country(
            filter_dated_lines(cleaned_df), "invoice_date", count_as="batch_lines"
        ),
        cutoff="max(latest)",
    )
    live_sales = events.filter(f"{IS_SALE} AND event_time IS NOT NULL")
    if metrics["cutoff"] is not None:
        live_sales = live_sales.filter(
            f"event_time > timestamp_micros({metrics['cutoff']})"
        )
    return (
        batch_sales.unionByName(
            _daily_sales_by_country(live_sales, "event_time", count_as="live_events"),
            allowMissingColumns=True,
        )
        .groupBy("sale_date", "country")
        .agg(
            *named_columns(
                quantity="sum(quantity)",
                revenue="sum(revenue)",
                batch_lines="coalesce(sum(batch_lines), 0)",
                live_events="coalesce(sum(live_events), 0)",
            )
        )
    )


def _daily_sales_by_country(
    sales: DataFrame, time_col: str, count_as: str
) -> DataFrame:
    return sales.groupBy(*named_columns(sale_date=utc_date(time_col)), "country").agg(
        *named_columns(
            revenue="sum(quantity * unit_price)",
            quantity="sum(quantity)",
            latest=f"max(unix_micros({time_col}))",
            **{count_as: "count(*)"},
        )
    )
