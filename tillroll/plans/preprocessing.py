"""Preprocessing job: split raw invoice lines into cleaned transactions and returns."""

from pyspark.sql import Observation

from tillroll.operators.cleaning import (
    clean_lines,
    removal_count_columns,
    filter_returns,
    with_calendar_columns,
)
from tillroll.operators.profiling import profile_lines
from tillroll.plans.context import BatchRun, JobResult, report_job_result
from tillroll.sources.formats import overwrite_tables

CLEANED_TABLE = "cleaned_transactions"
RETURNS_TABLE = "returns_transactions"


def preprocess(run: BatchRun) -> JobResult:
    """Write the cleaned and returns tables, count dropped rows by reason and profile the rest."""
    lines_df = run.lines()
    # Count dropped rows while writing the cleaned table to avoid an extra scan.
    observation = Observation()
    sales_df = with_calendar_columns(
        clean_lines(lines_df.observe(observation, *removal_count_columns()))
    )
    tables = overwrite_tables(
        {CLEANED_TABLE: sales_df, RETURNS_TABLE: filter_returns(lines_df)}, run.output
    )
    profile = profile_lines(tables[CLEANED_TABLE]).first().asDict()
    return report_job_result(
        "preprocessing", tables, removals=observation.get, profile=profile
    )
