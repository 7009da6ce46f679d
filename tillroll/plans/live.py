"""Streaming jobs. Each sink function adds queries to a job and returns their output tables."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.expressions import named_columns, text, where_not_null
from tillroll.functions.keys import window_id
from tillroll.functions.times import utc_date
from tillroll.settings import AlertThresholds
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.messages import decode_messages
from tillroll.sources.schemas import MESSAGE_TYPES
from tillroll.streaming import alerts, history_alerts, metrics
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.windows import EVENT_COUNT, WindowedAggregate

METRIC_TABLES = (
    metrics.REVENUE,
    metrics.PRODUCTS,
    metrics.CUSTOMERS,
    metrics.HOURLY,
    metrics.COUNTRIES,
)

EVENT_ARCHIVE = "events"

_DASHBOARD_ALERT_LATENESS = 15


def decode_shared_events(job: StreamingJob, messages_df: DataFrame) -> DataFrame:
    """Decode order messages once for all of the job's sinks, dropping rows with no event time."""
    events_df = decode_messages(messages_df).select("received_at", *MESSAGE_TYPES)
    return job.relay("decoded", where_not_null(events_df, "event_time"))


def sink_aggregate_by_id(
    job: StreamingJob, aggregate: WindowedAggregate, events_df: DataFrame
) -> KeyedTable:
    """Upsert a windowed aggregate into a table keyed by ``doc_id``, the dashboard lookup key."""
    aggregated_df = aggregate.over(events_df).select(
        *named_columns(doc_id=window_id(aggregate.by)), "*"
    )
    return job.upsert(aggregate.name, aggregated_df, ["doc_id"])


def sink_dashboard_tables(
    job: StreamingJob,
    events_df: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
) -> dict[str, KeyedTable]:
    """Upsert revenue, products and demand alerts into the live dashboard's serving tables."""
    rule = alerts.high_demand(thresholds)
    rule = replace(
        rule, aggregate=replace(rule.aggregate, lateness=_DASHBOARD_ALERT_LATENESS)
    )
    checks_df = (
        rule.with_alert_columns(rule.check(events_df))
        .withColumnRenamed("current_quantity", "total_quantity")
        .select(
            *named_columns(
                doc_id=window_id(rule.aggregate.by), window_end="alert_time"
            ),
            "*",
        )
    )
    return {
        "revenue": sink_aggregate_by_id(job, metrics.REALTIME_REVENUE, events_df),
        "products": sink_aggregate_by_id(job, metrics.REALTIME_PRODUCTS, events_df),
        "alerts": job.upsert("inventory_alerts", checks_df, ["doc_id"], keep="raised"),
    }


def sink_event_archive(job: StreamingJob, events_df: DataFrame) -> str:
    """Archive all events, partitioned by ``event_date``, for totals that count each event once."""
    dated_df = events_df.select("*", *named_columns(event_date=utc_date("event_time")))
    return job.append(EVENT_ARCHIVE, dated_df, partition_by=["event_date"])


def sink_metric_tables(
    job: StreamingJob,
    events_df: DataFrame,
    aggregates: Iterable[WindowedAggregate] = METRIC_TABLES,
) -> dict[str, KeyedTable]:
    """Upsert each aggregate into its own table, keyed by window and grouping columns."""
    return {
        agg.name: job.upsert(agg.name, agg.over(events_df), agg.keys)
        for agg in aggregates
    }


def sink_alert_table(
    job: StreamingJob, events_df: DataFrame, rules: Iterable[alerts.AlertRule]
) -> KeyedTable:
    """Upsert all alerts into one table. Each rule runs as a query with its own watermark."""
    table = job.table("alerts", alerts.ALERT_KEYS)
    for rule in rules:
        job.upsert_into(
            table,
            rule.alert_type.lower(),
            rule.check_uniformly(events_df),
            keep="raised",
        )
    return table


def sink_history_alerts(
    job: StreamingJob,
    events_df: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
    stock: DataFrame | None = None,
) -> dict[str, KeyedTable]:
    """Maintain alert tables for demand spikes and, if ``stock`` is given, low stock."""
    rules = [history_alerts.build_demand_spike_rule(thresholds)]
    if stock is not None:
        rules.append(history_alerts.low_stock(stock, thresholds))
    return {rule.name: rule.keep_current(job, events_df) for rule in rules}


def sink_deduplicated_revenue(job: StreamingJob, events_df: DataFrame) -> KeyedTable:
    """Upsert revenue per country and ten-minute window, computed from deduplicated events."""
    revenue_df = metrics.deduplicated_revenue(events_df)
    return job.upsert("deduplicated_revenue", revenue_df, ["window_start", "country"])


def sink_forecast_comparison(
    job: StreamingJob, events_df: DataFrame, forecasts_df: DataFrame
) -> KeyedTable:
    """Upsert each product's running daily demand alongside its stored forecast."""
    comparison_df = metrics.compare_demand_to_forecast(events_df, forecasts_df)
    return job.upsert("demand_vs_forecast", comparison_df, ["stock_code", "sale_date"])


def reconcile_metric_tables(tables: Mapping[str, KeyedTable]) -> DataFrame:
    """Return totals per metric table. They must match after adjusting for window overlap."""

    def compute_totals(aggregate: WindowedAggregate) -> DataFrame:
        column_by_measure = {
            measure: name for name, measure in aggregate.measures.items()
        }
        agg_columns = named_columns(
            table_name=text(aggregate.name),
            row_count="count(*)",
            first_window="min(window_start)",
            last_window="max(window_start)",
            event_total=f"sum({column_by_measure[EVENT_COUNT]})",
            revenue_total=f"sum({column_by_measure['sum(total_amount)']})",
        )
        return tables[aggregate.name].read().agg(*agg_columns)

    return reduce(DataFrame.unionByName, map(compute_totals, METRIC_TABLES))
