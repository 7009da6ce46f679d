"""Run batch jobs sequentially with a shared input and output folder."""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    association,
    assortment,
    forecasting,
    preprocessing,
    segmentation,
)
from tillroll.plans.context import BatchRun, JobResult
from tillroll.sources.formats import InvoiceLineSource
from tillroll.workspace import run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)


class Job(NamedTuple):
    """A batch job and the names of its output tables."""

    run: Callable[[BatchRun], JobResult]
    tables: tuple[str, ...]


JOBS = {
    "preprocessing": Job(
        preprocessing.preprocess,
        (preprocessing.CLEANED_TABLE, preprocessing.RETURNS_TABLE),
    ),
    "association": Job(association.mine_associations, (association.RULES_TABLE,)),
    "forecasting": Job(
        forecasting.forecast_demand,
        (forecasting.FORECASTS_TABLE, forecasting.SAFETY_STOCK_TABLE),
    ),
    "segmentation": Job(segmentation.segment_customers, (segmentation.SEGMENTS_TABLE,)),
    "catalogue": Job(
        forecasting.forecast_catalogue,
        (forecasting.CATALOGUE_TABLE, forecasting.SKIPPED_PRODUCTS_TABLE),
    ),
    "recommendations": Job(
        association.recommend_products, (association.RECOMMENDATIONS_TABLE,)
    ),
    "assortment": Job(
        assortment.review_assortment,
        (assortment.CLASSES_TABLE, assortment.RETURN_RATES_TABLE),
    ),
}
STANDARD_JOBS = ("preprocessing", "association", "forecasting", "segmentation")


@dataclass(frozen=True)
class JobOutcome:
    """Outcome of a job run. On failure, ``error`` is set and every row count is None."""

    job: str
    seconds: float
    row_counts: dict[str, int | None]
    error: str | None = None

    @property
    def status(self) -> str:
        """``SUCCESS`` or ``FAILED``."""
        return "SUCCESS" if self.error is None else "FAILED"


def run_jobs(
    run: BatchRun,
    job_names: Collection[str] = STANDARD_JOBS,
    stop_on_error: bool = False,
) -> list[JobOutcome]:
    """Run the named jobs in ``JOBS`` order. By default, record any failure and continue.

    Downstream jobs read the cleaned table written by preprocessing. If preprocessing failed or
    was skipped, they read the raw input, never a stale cleaned table from an earlier run.
    """
    if unknown := set(job_names) - set(JOBS):
        raise ValueError(
            f"Unknown jobs {sorted(unknown)}; choose from {', '.join(JOBS)}"
        )
    outcomes = []
    for name in (name for name in JOBS if name in job_names):
        outcomes.append(_try_run_job(name, run))
        if stop_on_error and outcomes[-1].error is not None:
            break
        if name == "preprocessing" and outcomes[-1].error is None:
            run = replace(
                run, cleaned=InvoiceLineSource(run.path(preprocessing.CLEANED_TABLE))
            )
    log.info("Batch run finished\n%s", summary(outcomes))
    return outcomes


def _try_run_job(name: str, run: BatchRun) -> JobOutcome:
    job, start_time = JOBS[name], time.monotonic()
    try:
        tables = job.run(run).tables
        counts = run_concurrently(
            run.spark, [tables[table].count for table in job.tables]
        )
    except Exception as error:
        log.exception("Job %s failed", name)
        reason = f"{type(error).__name__}: {error}".splitlines()[0]
        return JobOutcome(
            name, time.monotonic() - start_time, dict.fromkeys(job.tables), reason
        )
    return JobOutcome(
        name, time.monotonic() - start_time, dict(zip(job.tables, counts))
    )


def summary(outcomes: Sequence[JobOutcome]) -> str:
    """Format a human-readable summary with one line per job and a totals line."""
    lines = []
    for outcome in outcomes:
        counts_text = ", ".join(
            f"{table} {count}" for table, count in outcome.row_counts.items()
        )
        detail = outcome.error or f"rows: {counts_text}"
        lines.append(
            f"{outcome.job:<14} {outcome.status:<8} {outcome.seconds:8.1f} s  {detail}"
        )
    num_failed = sum(outcome.error is not None for outcome in outcomes)
    seconds = sum(outcome.seconds for outcome in outcomes)
    lines.append(
        f"{len(outcomes) - num_failed} succeeded, {num_failed} failed, {seconds:.1f} s"
    )
    return "\n".join(lines)


def outcome_table(spark: SparkSession, outcomes: Sequence[JobOutcome]) -> DataFrame:
    """Return one row per expected output table of each job, including failed jobs."""
    rows = [
        (
            list(JOBS).index(outcome.job) + 1,
            outcome.job,
            table,
            outcome.status,
            n,
            outcome.seconds,
        )
        for outcome in outcomes
        for table, n in outcome.row_counts.items()
    ]
    schema = """job_order int, job string, table_name string, status string,
        row_count bigint, duration_seconds double"""
    return create_local_dataframe(spark, rows, schema)
