"""Live dashboard queries. ``now`` defaults to the latest event arrival time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import live_views
from tillroll.operators.live_views import (
    ONE_HOUR,
    QUARTER_HOUR,
    TEN_MINUTES,
    latest_arrival,
    filter_since,
)
from tillroll.sources.tables import read_table
from tillroll.streaming import alerts, metrics
from tillroll.streaming.lateness import audit_lateness


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_events")


def _load_alert_rules(spark: SparkSession, data_dir: str) -> list[alerts.AlertRule]:
    return alerts.build_alert_rules(stock=read_table(spark, data_dir, "stock_levels"))


def live_kpis(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Compute recent revenue, event count, distinct customer count and average order value."""
    events = _read_events(spark, data_dir)
    return live_views.compute_kpis(events, now or latest_arrival(events), look_back)


def live_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Return recent KPIs formatted for display, with period-over-period growth."""
    events = _read_events(spark, data_dir)
    return live_views.build_kpi_cards(events, now or latest_arrival(events), look_back)


def live_top_products(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = TEN_MINUTES,
) -> DataFrame:
    """Return the top 10 products by recent revenue."""
    events = _read_events(spark, data_dir)
    return live_views.best_selling_products(
        events, now or latest_arrival(events), look_back
    )


def live_country_revenue(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Rank all countries by recent revenue."""
    events = _read_events(spark, data_dir)
    return live_views.country_ranking(events, now or latest_arrival(events), look_back)


def recent_revenue_windows(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Return the latest windows of the revenue timeline."""
    events = _read_events(spark, data_dir)
    now = now or latest_arrival(events)
    windows = metrics.REVENUE.over(filter_since(events, "event_time", now - look_back))
    timeline = windows.drop("avg_order_value", "total_quantity", "revenue_per_customer")
    return live_views.revenue_timeline(timeline, now, look_back)


def recent_top_product_windows(
    spark: SparkSession, data_dir: str, now: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the highest-revenue product windows that started in the last 10 minutes."""
    events = _read_events(spark, data_dir)
    now = now or latest_arrival(events)
    windows = metrics.REALTIME_PRODUCTS.over(
        filter_since(events, "event_time", now - TEN_MINUTES)
    )
    return live_views.top_product_windows(windows, now, TEN_MINUTES, limit)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by type across all events, with the affected products and customers."""
    alerts_df = alerts.evaluate_alert_rules(
        _read_events(spark, data_dir), _load_alert_rules(spark, data_dir)
    )
    return live_views.summarise_alerts(alerts_df)


def recent_alert_cards(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = ONE_HOUR,
) -> DataFrame:
    """Return the latest alerts with their severity and age."""
    events = _read_events(spark, data_dir)
    rules = _load_alert_rules(spark, data_dir)
    now = now or latest_arrival(events)
    # Events before this cutoff cannot fall in any window that ends within the look-back period.
    cutoff = (
        now
        - look_back
        - timedelta(minutes=max(rule.aggregate.minutes for rule in rules))
    )
    alerts_df = alerts.evaluate_alert_rules(
        filter_since(events, "event_time", cutoff), rules
    )
    return live_views.build_alert_cards(alerts_df, now, look_back)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of late events for each watermark delay in use."""
    return audit_lateness(_read_events(spark, data_dir))
