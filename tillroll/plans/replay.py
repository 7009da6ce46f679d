"""Replay store exports as order messages into the live dashboard tables."""

import math
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.expressions import named_columns, text
from tillroll.functions.times import utc_date
from tillroll.plans.context import JobResult, report_job_result
from tillroll.plans.intake import (
    LOADED_TABLE,
    assign_delivery_batches,
    ingest_exports,
    order_messages,
)
from tillroll.plans.live import decode_shared_events, sink_dashboard_tables
from tillroll.settings import AlertThresholds
from tillroll.sources.files import Location
from tillroll.streaming.backfill import Backfill
from tillroll.streaming.job import StreamingJob
from tillroll.workspace import checkpoint_with_metrics

TOTALS_TABLE = "daily_totals"


def replay_exports(
    export_lines_df: DataFrame,
    output: str,
    checkpoint_dir: str | None = None,
    num_batches: int = 3,
    thresholds: AlertThresholds = AlertThresholds(),
) -> JobResult:
    """Ingest the exports and stream their purchases into the dashboard tables in time order.

    Runs roughly ``num_batches`` micro-batches with the same watermarks as the live job. The result
    holds the three tables plus their daily totals, for detecting lost or duplicated sales. A
    non-empty checkpoint directory is rejected, since reusing its state would double-count.
    """
    job = StreamingJob(
        export_lines_df.sparkSession, output, checkpoint_dir, trigger=None
    )
    if Location(job.spark, job.checkpoints).child_names(""):
        raise FileExistsError(
            f"A replay needs new checkpoints, but {job.checkpoints} is in use"
        )
    ingest_result = ingest_exports(export_lines_df, output)
    messages_df, counts = checkpoint_with_metrics(
        order_messages(ingest_result.tables[LOADED_TABLE]), sent="count(*)"
    )
    backfill = Backfill(
        assign_delivery_batches(
            messages_df, max(math.ceil(counts["sent"] / num_batches), 1)
        )
    )
    sinks = sink_dashboard_tables(
        job, decode_shared_events(job, backfill.stream), thresholds
    )
    backfill.run(job)

    tables = {sink: table.read() for sink, table in sinks.items()}
    totals_df = reduce(DataFrame.union, map(_daily_totals, tables, tables.values()))
    lines_read = sum(ingest_result.report.values())
    return report_job_result(
        "replay",
        tables | {TOTALS_TABLE: totals_df},
        lines_read=lines_read,
        lines_left_out=lines_read - counts["sent"],
        messages_sent=counts["sent"],
    )


def _daily_totals(sink: str, rows: DataFrame) -> DataFrame:
    def sum_or_null(column: str, data_type: str) -> str:
        return f"sum({column})" if column in rows.columns else f"{data_type}(NULL)"

    return rows.groupBy(
        *named_columns(sink=text(sink), window_date=utc_date("window_start"))
    ).agg(
        *named_columns(
            row_count="count(*)",
            event_total=sum_or_null("transaction_count", "bigint"),
            revenue_total=sum_or_null("total_revenue", "double"),
            quantity_total=sum_or_null("total_quantity", "bigint"),
        )
    )
