"""The command that runs the streaming jobs."""

import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import live
from tillroll.plans.results import ServingTables
from tillroll.sources.messages import ORDER_TOPIC, read_kafka_stream
from tillroll.sources.tables import read_with_schema, read_stream_with_schema
from tillroll.streaming import alerts, metrics
from tillroll.streaming.job import DEFAULT_TRIGGER, StreamingJob

log = logging.getLogger(__name__)

TABLE_SETS = {
    "dashboard": "revenue, products and demand alerts",
    "events": "an archive of all events, for headline figures and rankings",
    "metrics": "detailed revenue, product, customer, hourly and country metrics",
    "activity": "spend per customer",
    "alerts": "all alert rules in one table",
    "history": "demand jumps and low stock",
    "deduplicated": "revenue without resent events",
    "forecast": "daily demand against the published forecast",
}


def add_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    """Register the ``stream`` subcommand."""
    stream = add_parser("stream", help="keep live tables current from a feed")
    source_group = stream.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="brokers of the order topic"
    )
    source_group.add_argument("--messages", help="folder of order messages")
    source_group.add_argument("--events", help="folder of typed purchase events")
    stream.add_argument("--topic", default=ORDER_TOPIC)
    stream.add_argument(
        "--starting-offsets", default="latest", help="of a new Kafka subscription"
    )
    stream.add_argument(
        "--fail-on-data-loss", action="store_true", help="if records have expired"
    )
    stream.add_argument(
        "--intake", type=int, help="most records (Kafka) or files per micro-batch"
    )
    stream.add_argument(
        "--output", required=True, help="folder in which the tables are kept"
    )
    stream.add_argument("--checkpoints", help="by default OUTPUT/checkpoints")
    stream.add_argument(
        "--keep",
        nargs="+",
        choices=TABLE_SETS,
        default=["dashboard"],
        metavar="SET",
        help="; ".join(
            f"{name}: {description}" for name, description in TABLE_SETS.items()
        ),
    )
    stream.add_argument(
        "--stock", help="table of stock levels, for the alerts that need them"
    )
    trigger = stream.add_mutually_exclusive_group()
    trigger.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help="time between micro-batches"
    )
    trigger.add_argument(
        "--once", action="store_true", help="work off what has arrived and end"
    )
    stream.set_defaults(action=_run_stream)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    trigger = None if options.once else options.trigger
    job = StreamingJob(spark, options.output, options.checkpoints, trigger)
    events = _read_events(job, options)
    thresholds = options.settings.alerts
    stock = (
        read_with_schema(spark, options.stock, "stock_levels")
        if options.stock
        else None
    )
    sink_builders = {
        "dashboard": lambda: live.sink_dashboard_tables(job, events, thresholds),
        "events": lambda: live.sink_event_archive(job, events),
        "metrics": lambda: live.sink_metric_tables(job, events),
        "activity": lambda: live.sink_metric_tables(
            job, events, [metrics.CUSTOMER_ACTIVITY]
        ),
        "alerts": lambda: live.sink_alert_table(
            job, events, alerts.build_alert_rules(thresholds, stock)
        ),
        "history": lambda: live.sink_history_alerts(job, events, thresholds, stock),
        "deduplicated": lambda: live.sink_deduplicated_revenue(job, events),
        "forecast": lambda: live.sink_forecast_comparison(
            job, events, ServingTables(spark, options.output).table("demand_forecasts")
        ),
    }
    for name in dict.fromkeys(options.keep):
        sink_builders[name]()
    _run_until_signalled(job)


def _read_events(job: StreamingJob, options: Namespace) -> DataFrame:
    if options.events:
        return read_stream_with_schema(
            job.spark, options.events, "purchase_events", options.intake
        )
    if options.messages:
        messages = read_stream_with_schema(
            job.spark, options.messages, "topic_messages", options.intake
        )
    else:
        kafka_options = (
            options.intake,
            options.starting_offsets,
            options.fail_on_data_loss,
        )
        messages = read_kafka_stream(
            job.spark, options.kafka, options.topic, *kafka_options
        )
    return live.decode_shared_events(job, messages)


def _run_until_signalled(job: StreamingJob) -> None:
    """Run the job, shutting down gracefully on Ctrl-C or a scheduler's SIGTERM."""

    def handle_signal(signum: int, _frame: object) -> None:
        log.info("Stopping all streams on %s", signal.Signals(signum).name)
        job.stop()

    old_handlers = {
        sig: signal.signal(sig, handle_signal)
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.run()
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
