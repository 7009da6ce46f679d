"""Queries that run multiple jobs and summarise their output."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.batch import outcome_table, run_jobs
from tillroll.plans.live import decode_shared_events, sink_dashboard_tables
from tillroll.plans.replay import TOTALS_TABLE, replay_exports
from tillroll.queries.inputs import create_batch_run
from tillroll.sources.serving import summarise_serving_tables
from tillroll.sources.tables import read_table, read_table_stream
from tillroll.streaming.job import StreamingJob
from tillroll.workspace import run_concurrently, new_run_folder


def batch_run_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four batch jobs in order, and return each table's status and row count."""
    return outcome_table(spark, run_jobs(create_batch_run(spark, data_dir)))


def result_tables_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch and streaming jobs, and return each serving table's row count and size."""
    run = create_batch_run(spark, data_dir)
    job = StreamingJob(spark, run.output, trigger=None)
    sink_dashboard_tables(
        job,
        decode_shared_events(job, read_table_stream(spark, data_dir, "topic_messages")),
    )
    run_concurrently(spark, [lambda: run_jobs(run), job.run])
    return summarise_serving_tables(spark, run.output)


def history_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV exports into the streaming tables, and return daily totals per table."""
    exports = read_table(spark, data_dir, "invoice_exports")
    return replay_exports(exports, new_run_folder(spark)).tables[TOTALS_TABLE]
