"""Assortment job: ABC classification by revenue and detection of high return rates."""

from tillroll.operators.inventory import classify_by_revenue, high_return_rates
from tillroll.plans.context import BatchRun, JobResult, report_job_result
from tillroll.sources.formats import overwrite_tables

CLASSES_TABLE = "abc_classes"
RETURN_RATES_TABLE = "high_return_rates"


def review_assortment(run: BatchRun) -> JobResult:
    """Write each product's ABC class and the products with high return rates."""
    tables = overwrite_tables(
        {
            CLASSES_TABLE: classify_by_revenue(run.sales()),
            RETURN_RATES_TABLE: high_return_rates(run.lines(), run.settings.alerts),
        },
        run.output,
    )
    class_counts = dict(tables[CLASSES_TABLE].groupBy("abc_class").count().collect())
    return report_job_result("assortment", tables, products_per_class=class_counts)
