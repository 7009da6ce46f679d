"""Demand forecasting and safety stock jobs."""

from pyspark.sql import DataFrame

from tillroll.functions.expressions import named_columns, text
from tillroll.functions.keys import FORECAST_ID
from tillroll.operators.demand import (
    active_histories,
    best_seller_histories,
    daily_sales,
)
from tillroll.operators.forecasting import forecast_by_trend_and_weekday
from tillroll.operators.inventory import plan_safety_stock
from tillroll.operators.seasonal import (
    fit_horizons,
    fits_to_forecasts,
    find_skipped_products,
)
from tillroll.plans.context import BatchRun, JobResult, report_job_result
from tillroll.sources.formats import overwrite_tables
from tillroll.sources.keyed_table import KeyedTable
from tillroll.workspace import checkpoint, checkpoint_with_metrics, run_concurrently

FORECASTS_TABLE = "demand_forecasts"
SAFETY_STOCK_TABLE = "safety_stock"
CATALOGUE_TABLE = "catalogue_forecasts"
SKIPPED_PRODUCTS_TABLE = "products_left_out"


def forecast_demand(run: BatchRun) -> JobResult:
    """Publish seasonal forecasts and safety stock for active best-selling products."""
    settings = run.settings.forecast
    histories_df = best_seller_histories(
        daily_sales(run.sales()), settings.top_products
    )
    fits_df, counts = checkpoint_with_metrics(
        fit_horizons(histories_df, run.calendar(), settings.horizon_days),
        products="count(deviation)",
        failed_fits="count_if(deviation IS NULL)",
    )
    forecasts_df = _with_doc_id(fits_to_forecasts(fits_df))
    safety_stock_df = plan_safety_stock(forecasts_df, settings.service_level)
    written_forecasts_df, written_stock_df = run_concurrently(
        run.spark,
        [
            lambda: run.publish(FORECASTS_TABLE, forecasts_df, "csv"),
            lambda: run.publish(SAFETY_STOCK_TABLE, safety_stock_df, "csv"),
        ],
    )
    tables = {
        FORECASTS_TABLE: written_forecasts_df,
        SAFETY_STOCK_TABLE: written_stock_df,
    }
    return report_job_result("forecasting", tables, **counts)


def forecast_catalogue(run: BatchRun) -> JobResult:
    """Write seasonal forecasts for all active products, and a table of skipped products."""
    histories_df = checkpoint(active_histories(daily_sales(run.sales())))
    fits_df = checkpoint(
        fit_horizons(histories_df, run.calendar(), run.settings.forecast.horizon_days)
    )
    tables = overwrite_tables(
        {
            CATALOGUE_TABLE: fits_to_forecasts(fits_df),
            SKIPPED_PRODUCTS_TABLE: find_skipped_products(histories_df, fits_df),
        },
        run.output,
    )
    skipped_counts = dict(
        tables[SKIPPED_PRODUCTS_TABLE].groupBy("reason").count().collect()
    )
    return report_job_result("catalogue", tables, left_out=skipped_counts)


def refresh_forecasts(
    table: KeyedTable, daily_sales_df: DataFrame, run_name: str
) -> JobResult:
    """Upsert a new trend and weekday forecast, keeping existing rows for dates it doesn't cover."""
    forecasts_df = forecast_by_trend_and_weekday(active_histories(daily_sales_df)).drop(
        "strategy"
    )
    load_result = table.load(
        _with_doc_id(forecasts_df).select(
            "*", *named_columns(source_run=text(run_name))
        )
    )
    return report_job_result(
        f"forecast run {run_name}",
        {FORECASTS_TABLE: table.read()},
        **load_result._asdict(),
    )


def _with_doc_id(forecasts_df: DataFrame) -> DataFrame:
    return forecasts_df.select(*named_columns(doc_id=FORECAST_ID), "*")
