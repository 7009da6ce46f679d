"""Streaming tables accept events just within their watermark delay and drop those just beyond it."""

from datetime import datetime, timedelta

import pytest

from tests.building import MicroBatchSource, at, event, make_dataframe
from tests.comparing import assert_rows_equal, normalize_rows
from tillroll.functions.times import timestamp_literal
from tillroll.plans import live
from tillroll.settings import AlertThresholds
from tillroll.streaming import alerts, history_alerts, metrics


def metric(aggregate):
    return lambda job, events: live.sink_metric_tables(job, events, [aggregate])[
        aggregate.name
    ]


def checks(rule_factory):
    """Return a sink builder that upserts every rule result, whether or not it raises an alert."""

    def build_sink(job, events):
        stock_df = make_dataframe(
            job.spark, "stock_levels", [{"stock_code": "A", "current_stock": 9}]
        )
        return job.upsert(
            "checks", rule_factory(stock_df).check(events), ["window_start"]
        )

    return build_sink


def dashboard_alerts(job, events):
    always_alert_thresholds = AlertThresholds(high_demand_multiple=0)
    return live.sink_dashboard_tables(job, events, always_alert_thresholds)["alerts"]


# Per table: (sink builder, watermark delay in minutes, column that counts its single-unit events).
TABLES = {
    "dashboard revenue": (metric(metrics.REALTIME_REVENUE), 10, "transaction_count"),
    "dashboard products": (metric(metrics.REALTIME_PRODUCTS), 10, "transaction_count"),
    "dashboard alerts": (dashboard_alerts, 15, "total_quantity"),
    "revenue": (metric(metrics.REVENUE), 10, "transaction_count"),
    "products": (metric(metrics.PRODUCTS), 15, "transaction_count"),
    "customers": (metric(metrics.CUSTOMERS), 20, "transaction_count"),
    "customer activity": (metric(metrics.CUSTOMER_ACTIVITY), 10, "transaction_count"),
    "hours": (metric(metrics.HOURLY), 60, "hourly_transactions"),
    "countries": (metric(metrics.COUNTRIES), 15, "country_transactions"),
    "high demand": (checks(lambda _: alerts.high_demand()), 20, "current_transactions"),
    "sell rate": (checks(lambda _: alerts.high_sell_rate()), 30, "sold_quantity"),
    "stock-out": (checks(alerts.stock_out_risk), 30, "sold_quantity"),
    "prices": (checks(lambda _: alerts.price_anomaly()), 30, "max_price"),
    "suspicious": (
        checks(lambda _: alerts.suspicious_activity()),
        60,
        "hourly_transactions",
    ),
    "demand jumps": (
        checks(lambda _: history_alerts.build_demand_spike_rule()),
        20,
        "current_quantity",
    ),
    "low stock": (checks(history_alerts.low_stock), 30, "sold_quantity"),
}


@pytest.mark.parametrize("name", TABLES)
def test_window_closes_exactly_at_watermark_delay(spark, tmp_path, name):
    build_sink, delay_minutes, count_col = TABLES[name]
    source = MicroBatchSource(spark, tmp_path)
    table = build_sink(source.job, source.stream)
    source.process(event(-1, unit_price=1.0), event(delay_minutes - 1 / 60))
    source.process(event(-1, unit_price=2.0), event(delay_minutes))
    source.process(event(-1, unit_price=3.0))
    df = table.read()
    end_col = "window_end" if "window_end" in df.columns else "alert_time"
    assert_rows_equal(
        df.filter(f"{end_col} = {timestamp_literal(at(0))}").select(count_col), [(2,)]
    )


def test_events_at_or_before_unix_epoch_are_not_dropped_as_late(spark, tmp_path):
    epoch = datetime(1970, 1, 1)
    event_times = [
        epoch,
        epoch - timedelta(seconds=1),
        datetime(1800, 5, 6, 7, 8),
        at(0),
    ]
    events = [event(0, event_time=time) for time in event_times]
    source = MicroBatchSource(spark, tmp_path)
    keys = ["window_start"]
    transforms = {
        "hourly": metrics.HOURLY.over,
        "products": metrics.REALTIME_PRODUCTS.over,
        "deduplicated": metrics.deduplicated_revenue,
        "jumps": history_alerts.build_demand_spike_rule().check,
    }
    tables = {
        name: source.job.upsert(name, transforms[name](source.stream), keys)
        for name in transforms
    }
    source.process(*events)
    for name, transform in transforms.items():
        assert_rows_equal(
            tables[name].read(),
            normalize_rows(transform(make_dataframe(spark, "purchase_events", events))),
        )
    hourly_df = tables["hourly"].read().select("hour_of_day", "hourly_customers")
    assert_rows_equal(hourly_df, [(0, 1), (23, 1), (7, 1), (12, 1)])
    assert tables["deduplicated"].read().count() == 4
