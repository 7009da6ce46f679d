"""Queries that run a streaming job over stored events and return the final output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.functions.times import time_bucket
from tillroll.plans import live
from tillroll.queries.demand import trend_weekday_forecast
from tillroll.queries.inputs import create_backfill_job, union_with_label
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.messages import decode_messages
from tillroll.sources.schemas import MESSAGE_TYPES
from tillroll.sources.tables import read_table, read_table_stream
from tillroll.streaming import alerts, history_alerts, metrics
from tillroll.streaming.backfill import Backfill
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.windows import WindowedAggregate
from tillroll.workspace import checkpoint

_DELIVERY_SECONDS = 6 * 3600


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "purchase_events")


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "topic_messages")


def _run_and_read_table(job: StreamingJob, table: KeyedTable) -> DataFrame:
    job.run()
    return table.read()


def _run_metric_stream(
    spark: SparkSession, data_dir: str, aggregate: WindowedAggregate
) -> DataFrame:
    job = create_backfill_job(spark)
    tables = live.sink_metric_tables(
        job, _read_event_stream(spark, data_dir), [aggregate]
    )
    return _run_and_read_table(job, tables[aggregate.name])


def _alerts(spark: SparkSession, data_dir: str, rule: alerts.AlertRule) -> DataFrame:
    job = create_backfill_job(spark)
    checks = rule.check(_read_event_stream(spark, data_dir))
    return _run_and_read_table(
        job, job.upsert("alerts", checks, rule.aggregate.keys, keep="raised")
    )


def stream_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order topic messages into typed events. Malformed messages yield null fields."""
    job = create_backfill_job(spark)
    events = decode_messages(_read_message_stream(spark, data_dir)).select(
        "topic_partition", "topic_offset", "received_at", *MESSAGE_TYPES
    )
    archive_path = job.append("events", events)
    job.run()
    return spark.read.schema(events.schema).parquet(archive_path)


def realtime_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders into the revenue, product and alert dashboard tables and return their union."""
    job = create_backfill_job(spark)
    tables = live.sink_dashboard_tables(
        job, live.decode_shared_events(job, _read_message_stream(spark, data_dir))
    )
    job.run()
    return union_with_label(
        "sink", {sink: table.read() for sink, table in tables.items()}
    ).select(
        "sink",
        "doc_id",
        "window_start",
        "window_end",
        "country",
        "stock_code",
        "description",
        "total_revenue",
        "transaction_count",
        "unique_customers",
        "total_quantity",
        "avg_quantity",
    )


def stream_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart a backfill halfway through the topic and return the final revenue table."""
    messages = read_table(spark, data_dir, "topic_messages").select(
        "payload", "received_at"
    )
    cutoff_seconds = messages.agg(F.expr("avg(unix_seconds(received_at))")).scalar()
    # Split by event time rather than arrival time so the second half has no late events.
    delivery_id = F.when(F.unix_seconds("event_time") > cutoff_seconds, 1).otherwise(0)
    backfill = Backfill(
        decode_messages(messages).select("payload", delivery_id.alias("delivery"))
    )
    job = create_backfill_job(spark)
    table = live.sink_aggregate_by_id(
        job, metrics.REVENUE_TOTALS, decode_messages(backfill.stream)
    )
    backfill.run(job)
    return table.read()


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all five metric tables from one stream and return their control totals."""
    job = create_backfill_job(spark)
    tables = live.sink_metric_tables(job, _read_event_stream(spark, data_dir))
    job.run()
    return live.reconcile_metric_tables(tables)


def stream_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four event-only alert rules and return their shared alert table."""
    job = create_backfill_job(spark)
    table = live.sink_alert_table(
        job, _read_event_stream(spark, data_dir), alerts.build_alert_rules()
    )
    return _run_and_read_table(job, table).drop("demand_increase", "message")


def stream_revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and exact customer counts by country and 5-minute sliding window."""
    return _run_metric_stream(spark, data_dir, metrics.REVENUE)


def stream_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue, price and customers by product and 10-minute sliding window."""
    return _run_metric_stream(spark, data_dir, metrics.PRODUCTS)


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and distinct products by customer and 15-minute sliding window."""
    return _run_metric_stream(spark, data_dir, metrics.CUSTOMERS)


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and event counts by customer and 5-minute tumbling window."""
    return _run_metric_stream(spark, data_dir, metrics.CUSTOMER_ACTIVITY)


def stream_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate overall revenue, event counts and distinct customers by hour."""
    return _run_metric_stream(spark, data_dir, metrics.HOURLY)


def stream_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, customers and distinct products by country and 10-minute window."""
    return _run_metric_stream(spark, data_dir, metrics.COUNTRIES)


def stream_revenue_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events in six-hour batches and aggregate revenue by country, dropping late data."""
    events = read_table(spark, data_dir, "purchase_events")
    delivery_columns = named_columns(
        delivery=time_bucket("received_at", _DELIVERY_SECONDS)
    )
    backfill = Backfill(
        events.select("country", "total_amount", "event_time", *delivery_columns)
    )
    job = create_backfill_job(spark)
    tables = live.sink_metric_tables(job, backfill.stream, [metrics.REVENUE_TOTALS])
    backfill.run(job)
    return tables[metrics.REVENUE_TOTALS.name].read()


def stream_deduplicated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and aggregate revenue by country and 10-minute window."""
    job = create_backfill_job(spark)
    return _run_and_read_table(
        job, live.sink_deduplicated_revenue(job, _read_event_stream(spark, data_dir))
    )


def stream_high_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose total quantity far exceeds their mean order quantity in a window."""
    return _alerts(spark, data_dir, alerts.high_demand())


def stream_stock_out_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that would sell out within a day at their current sell rate."""
    rule = alerts.stock_out_risk(read_table(spark, data_dir, "stock_levels"))
    return _alerts(spark, data_dir, rule).drop("message")


def stream_high_sell_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products selling more than 100 units per hour."""
    return _alerts(spark, data_dir, alerts.high_sell_rate()).drop("sold_quantity")


def stream_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products sold far above or below their mean price in a window."""
    return _alerts(spark, data_dir, alerts.price_anomaly())


def stream_suspicious_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an unusually high purchase amount, count or total spend in an hour."""
    return _alerts(spark, data_dir, alerts.suspicious_activity())


def stream_demand_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows in which a product's demand spikes above its historical baseline."""
    job = create_backfill_job(spark)
    return _run_and_read_table(
        job,
        history_alerts.build_demand_spike_rule().keep_current(
            job, _read_event_stream(spark, data_dir)
        ),
    )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first window in which each product falls below 30% of its initial stock."""
    job = create_backfill_job(spark)
    rule = history_alerts.low_stock(read_table(spark, data_dir, "stock_levels"))
    return _run_and_read_table(
        job, rule.keep_current(job, _read_event_stream(spark, data_dir))
    )


def stream_demand_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live daily demand with the batch forecast and flag days above the upper bound."""
    job = create_backfill_job(spark)
    forecasts = checkpoint(
        trend_weekday_forecast(spark, data_dir).drop("strategy", "lower_bound")
    )
    return _run_and_read_table(
        job,
        live.sink_forecast_comparison(
            job, _read_event_stream(spark, data_dir), forecasts
        ),
    )
