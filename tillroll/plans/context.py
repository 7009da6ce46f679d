"""Run context and result types shared by the jobs."""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.settings import Settings
from tillroll.sources.formats import InvoiceLineSource, overwrite
from tillroll.sources.holidays import uk_bank_holidays
from tillroll.sources.serving import get_serving_table
from tillroll.sources.tables import read_with_schema
from tillroll.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output tables, read back from storage, and its reported metrics."""

    tables: dict[str, DataFrame]
    report: dict[str, Any]


def report_job_result(
    job_name: str, tables: dict[str, DataFrame], **report: Any
) -> JobResult:
    """Log a job's metrics and return them with its output tables."""
    for name, value in report.items():
        log.info("%s: %s = %s", job_name, name, value)
    return JobResult(tables, report)


@dataclass(frozen=True)
class BatchRun:
    """Input, output folder and settings for the batch jobs.

    ``holidays`` is the path to a holiday calendar; if unset, forecasts use the bank holidays of
    England and Wales. ``as_of`` is the reference date for customer recency and defaults to the day
    after the last sale. ``cleaned`` is the preprocessed ``source``, if preprocessing has run.
    """

    spark: SparkSession
    source: InvoiceLineSource
    output: str
    settings: Settings = Settings()
    holidays: str | None = None
    as_of: date | None = None
    cleaned: InvoiceLineSource | None = None

    def lines(self) -> DataFrame:
        """Read the raw invoice lines."""
        return self.source.read(self.spark)

    def sales(self) -> DataFrame:
        """Return the cleaned invoice lines, reading from the cleaned table if available."""
        return clean_lines((self.cleaned or self.source).read(self.spark))

    def calendar(self) -> DataFrame:
        """Return the holiday calendar used for forecasting."""
        if self.holidays is None:
            return uk_bank_holidays(self.spark)
        return read_with_schema(self.spark, self.holidays, "holiday_calendar")

    def path(self, table: str) -> str:
        """Return the output path for the named table."""
        return f"{self.output}/{table}"

    def publish(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Compute ``df`` once, overwrite the table's files and upsert into its serving table."""
        checkpointed_df = checkpoint(df)
        written_df, load_result = run_concurrently(
            self.spark,
            [
                lambda: overwrite(checkpointed_df, self.path(table), file_format),
                lambda: get_serving_table(self.spark, self.output, table).load(
                    checkpointed_df
                ),
            ],
        )
        log.info("Served %s: %d rows loaded, %d failed", table, *load_result)
        return written_df
