"""Batch commands that read input files, write tables and exit."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from tillroll.plans import intake
from tillroll.plans.batch import JOBS, STANDARD_JOBS, run_jobs, summary
from tillroll.plans.context import BatchRun
from tillroll.plans.replay import replay_exports
from tillroll.plans.validation import validate_lines
from tillroll.sources.exports import read_export_lines
from tillroll.sources.formats import FORMATS, InvoiceLineSource
from tillroll.sources.messages import ORDER_TOPIC, write_to_kafka
from tillroll.sources.tables import read_with_schema


def add_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    """Register the batch subcommands."""
    inputs = ArgumentParser(add_help=False)
    inputs.add_argument(
        "--input", required=True, help="file or folder of invoice lines"
    )
    inputs.add_argument("--format", choices=FORMATS, default="parquet")
    inputs.add_argument("--encoding", default="UTF-8", help="of CSV input")
    inputs.add_argument(
        "--multi-line", action="store_true", help="CSV fields hold line breaks"
    )
    inputs.add_argument(
        "--till-names", action="store_true", help="JSON fields are InvoiceNo, ..."
    )
    inputs.add_argument(
        "--lenient", action="store_true", help="accept malformed CSV records"
    )
    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", required=True, help="folder in which the tables are written"
    )

    batch = add_parser(
        "batch", parents=[inputs, output], help="clean, mine, forecast and segment"
    )
    batch.add_argument("--jobs", nargs="+", choices=JOBS, default=STANDARD_JOBS)
    batch.add_argument(
        "--holidays", help="holiday calendar; by default that of England and Wales"
    )
    batch.add_argument(
        "--as-of", type=date.fromisoformat, help="day up to which recency counts"
    )
    batch.add_argument("--stop-on-error", action="store_true")
    batch.set_defaults(action=_run_batch)

    validate = add_parser(
        "validate", parents=[inputs], help="check raw lines and write a report"
    )
    validate.add_argument("--report", required=True, help="text file to write")
    validate.set_defaults(action=_run_validate)

    ingest = add_parser(
        "ingest", parents=[output], help="load the branches' Latin-1 CSV exports"
    )
    ingest.add_argument(
        "--exports", required=True, help="folder or pattern of the files"
    )
    ingest.set_defaults(action=_run_ingest)

    convert = add_parser(
        "convert", parents=[inputs, output], help="store lines in other formats"
    )
    convert.add_argument("--to", nargs="+", choices=FORMATS, default=FORMATS)
    convert.add_argument(
        "--plain", action="store_true", help="do not gzip CSV and JSON"
    )
    convert.set_defaults(action=_run_convert)

    publish = add_parser(
        "publish", parents=[inputs], help="send historic lines as order messages"
    )
    sink_group = publish.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--output", help="folder in which the messages are written")
    sink_group.add_argument("--kafka", metavar="SERVERS")
    publish.add_argument("--topic", default=ORDER_TOPIC)
    publish.set_defaults(action=_run_publish)

    replay = add_parser(
        "replay", parents=[output], help="stream CSV exports into the live tables"
    )
    replay.add_argument(
        "--exports", required=True, help="folder or pattern of the files"
    )
    replay.add_argument(
        "--checkpoints", help="a new folder; by default OUTPUT/checkpoints"
    )
    replay.add_argument(
        "--deliveries", type=int, default=3, help="about how many micro-batches"
    )
    replay.set_defaults(action=_run_replay)

    stock = add_parser(
        "stock", parents=[output], help="apply keyed changes to the stock levels"
    )
    stock.add_argument("--changes", required=True, help="table of write requests")
    stock.add_argument(
        "--levels", help="opening stock; by default the table already stored"
    )
    stock.set_defaults(action=_run_stock)


def _build_source(options: Namespace) -> InvoiceLineSource:
    read_options = (
        options.encoding,
        options.multi_line,
        options.till_names,
        options.lenient,
    )
    return InvoiceLineSource(options.input, options.format, *read_options)


def _run_batch(spark: SparkSession, options: Namespace) -> int:
    run = BatchRun(
        spark,
        _build_source(options),
        options.output,
        options.settings,
        options.holidays,
        options.as_of,
    )
    results = run_jobs(run, options.jobs, options.stop_on_error)
    print(summary(results))
    return int(any(result.error is not None for result in results))


def _run_validate(spark: SparkSession, options: Namespace) -> None:
    report_df = validate_lines(
        _build_source(options).read_as_stored(spark), options.report
    )
    report_df.show(report_df.count(), truncate=False)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    intake.ingest_exports(read_export_lines(spark, options.exports), options.output)


def _run_convert(spark: SparkSession, options: Namespace) -> None:
    lines = _build_source(options).read(spark)
    intake.convert_lines(
        lines, options.output, options.to, compress_text=not options.plain
    )


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    lines = _build_source(options).read(spark)
    if options.kafka:
        intake.send_lines(
            lines, lambda df: write_to_kafka(df, options.kafka, options.topic)
        )
    else:
        intake.publish_lines(lines, options.output)


def _run_replay(spark: SparkSession, options: Namespace) -> None:
    lines = read_export_lines(spark, options.exports)
    thresholds = options.settings.alerts
    replay_exports(
        lines, options.output, options.checkpoints, options.deliveries, thresholds
    )


def _run_stock(spark: SparkSession, options: Namespace) -> None:
    levels = (
        read_with_schema(spark, options.levels, "stock_levels")
        if options.levels
        else None
    )
    changes = read_with_schema(spark, options.changes, "stock_changes")
    intake.merge_stock_changes(changes, options.output, levels)
