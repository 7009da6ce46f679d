"""Queries that populate a serving table and then read their results only from that table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.expressions import named_columns
from tillroll.functions.keys import FORECAST_ID
from tillroll.operators.live_views import QUARTER_HOUR, latest_arrival, revenue_timeline
from tillroll.plans.forecasting import FORECASTS_TABLE, SAFETY_STOCK_TABLE
from tillroll.plans.live import sink_metric_tables
from tillroll.plans.results import PAGE_SIZE, ServingTables
from tillroll.plans.segmentation import segment_customers
from tillroll.queries.demand import trend_weekday_forecast
from tillroll.queries.inputs import create_batch_run, create_backfill_job
from tillroll.queries.stock import safety_stock_levels
from tillroll.sources.serving import get_serving_table
from tillroll.sources.tables import read_table, read_table_stream
from tillroll.streaming.metrics import REVENUE
from tillroll.workspace import new_run_folder


def _write_serving_table(name: str, rows: DataFrame) -> ServingTables:
    tables = ServingTables(rows.sparkSession, new_run_folder(rows.sparkSession))
    get_serving_table(tables.spark, tables.output, name).load(rows)
    return tables


def stored_forecasts_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Return paginated forecasts for all active products from the serving table."""
    forecasts = trend_weekday_forecast(spark, data_dir).drop("strategy")
    tables = _write_serving_table(
        FORECASTS_TABLE, forecasts.select(*named_columns(doc_id=FORECAST_ID), "*")
    )
    return tables.pages(FORECASTS_TABLE, page_size, page)


def stored_safety_stock_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Return paginated safety stock and reorder points for all active products."""
    tables = _write_serving_table(
        SAFETY_STOCK_TABLE, safety_stock_levels(spark, data_dir)
    )
    return tables.pages(SAFETY_STOCK_TABLE, page_size, page).drop("cover_days")


def cluster_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per cluster label in the segments serving table."""
    run = create_batch_run(spark, data_dir)
    segment_customers(run)
    return ServingTables(spark, run.output).cluster_labels().drop("total_monetary")


def stored_revenue_windows(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    look_back: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Return the most recent windows from the revenue table written by a streaming job."""
    job = create_backfill_job(spark)
    sink_metric_tables(
        job, read_table_stream(spark, data_dir, "purchase_events"), [REVENUE]
    )
    job.run()
    now = now or latest_arrival(read_table(spark, data_dir, "purchase_events"))
    windows = ServingTables(spark, job.output).table(REVENUE.name)
    timeline = windows.drop("avg_order_value", "total_quantity", "revenue_per_customer")
    return revenue_timeline(timeline, now, look_back)
