"""Queries for daily demand and demand forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import (
    backtesting,
    demand,
    forecast_views,
    forecasting,
    seasonal,
)
from tillroll.plans.forecasting import (
    CATALOGUE_TABLE,
    FORECASTS_TABLE,
    forecast_catalogue,
    forecast_demand,
    refresh_forecasts,
)
from tillroll.queries.inputs import create_batch_run, sales
from tillroll.sources.formats import export_csv
from tillroll.sources.serving import get_serving_table
from tillroll.sources.tables import read_table
from tillroll.workspace import checkpoint_with_metrics, new_run_folder


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish forecasts and safety stock for the best sellers, and return the forecasts table."""
    run = create_batch_run(spark, data_dir)
    forecast_demand(run)
    return get_serving_table(spark, run.output, FORECASTS_TABLE).read()


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and revenue by product and day."""
    return demand.daily_sales(sales(spark, data_dir))


def _load_sales_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.sales_histories(daily_product_sales(spark, data_dir))


def _read_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def forecast_candidates(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the active products among the top ``limit`` best sellers."""
    candidates = demand.active_best_sellers(daily_product_sales(spark, data_dir), limit)
    return candidates.select(
        "stock_code", "sales_rank", "total_quantity", "last_sale_date", "sale_days"
    )


def demand_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's demand as regular or intermittent, with quartiles and outlier cap."""
    return demand.classify_demand(_load_sales_histories(spark, data_dir)).drop(
        "total_quantity", "sales"
    )


def demand_series_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily demand per product, transformed for model training."""
    return demand.prepare_series(_load_sales_histories(spark, data_dir))


def holiday_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's mean demand on holidays and non-holidays."""
    return demand.holiday_effect(
        daily_product_sales(spark, data_dir), _read_holiday_calendar(spark, data_dir)
    )


def trend_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of demand per active product using the trend and weekday model."""
    active_histories = demand.active_histories(daily_product_sales(spark, data_dir))
    return forecasting.forecast_by_trend_and_weekday(active_histories)


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from raw daily sales, as a baseline for measuring the benefit of preprocessing."""
    return forecasting.forecast_from_raw_sales(_load_sales_histories(spark, data_dir))


def seasonal_forecast_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days of demand per active product using the seasonal model with holidays."""
    return forecast_catalogue(create_batch_run(spark, data_dir)).tables[CATALOGUE_TABLE]


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each regular demand series into trend, weekly, yearly and holiday components."""
    return seasonal.decompose(
        _load_sales_histories(spark, data_dir), _read_holiday_calendar(spark, data_dir)
    )


def history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily actuals, fitted values, forecasts and model components per active product."""
    active_histories = demand.active_histories(daily_product_sales(spark, data_dir))
    return seasonal.history_with_forecast(
        active_histories, _read_holiday_calendar(spark, data_dir)
    )


def _hold_out_last_month(spark: SparkSession, data_dir: str) -> backtesting.Holdout:
    return backtesting.create_holdout(daily_product_sales(spark, data_dir), days=30)


def _build_seasonal_forecaster(
    spark: SparkSession, data_dir: str
) -> backtesting.Forecaster:
    return partial(
        seasonal.seasonal_forecast, calendar=_read_holiday_calendar(spark, data_dir)
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trend and weekday forecast with daily actuals on a 30-day holdout."""
    holdout = _hold_out_last_month(spark, data_dir)
    return backtesting.forecast_against_actuals(
        holdout, forecasting.forecast_by_trend_and_weekday
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics for the trend and weekday model on a 30-day holdout."""
    return backtesting.compute_accuracy(forecast_vs_actual(spark, data_dir))


def seasonal_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy metrics for the seasonal model on a 30-day holdout."""
    holdout = _hold_out_last_month(spark, data_dir)
    model = _build_seasonal_forecaster(spark, data_dir)
    return backtesting.compute_accuracy(
        backtesting.forecast_against_actuals(holdout, model)
    )


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three forecast models per product by their error on a 30-day holdout."""
    models = {
        "baseline": forecasting.forecast_from_raw_sales,
        "trend_weekday": forecasting.forecast_by_trend_and_weekday,
        "seasonal": _build_seasonal_forecaster(spark, data_dir),
    }
    return backtesting.rank_forecasters(_hold_out_last_month(spark, data_dir), models)


def forecast_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert last week's forecasts and then the current ones, and return the serving table."""
    holdout = backtesting.create_holdout(daily_product_sales(spark, data_dir), days=7)
    table = get_serving_table(spark, new_run_folder(spark), FORECASTS_TABLE)
    refresh_forecasts(table, holdout.known, "earlier")
    return refresh_forecasts(table, holdout.daily, "later").tables[FORECASTS_TABLE]


def forecast_horizon_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forecast demand per product over 7-day and 30-day horizons."""
    return forecast_views.horizon_demand(trend_weekday_forecast(spark, data_dir))


def forecast_top_with_pinned(
    spark: SparkSession, data_dir: str, selected: str | None = None
) -> DataFrame:
    """Return the top ten products by forecast demand, always including ``selected``.

    ``selected`` defaults to the maximum stock code.
    """
    totals, metrics = checkpoint_with_metrics(
        forecast_views.demand_totals(trend_weekday_forecast(spark, data_dir)),
        greatest="coalesce(max(stock_code), '')",
    )
    return forecast_views.top_demand_with(totals, selected or metrics["greatest"])


def product_forecast_export(
    spark: SparkSession, data_dir: str, stock_code: str | None = None
) -> DataFrame:
    """Export one product's forecast to CSV and return it.

    ``stock_code`` defaults to the minimum stock code.
    """
    forecasts, metrics = checkpoint_with_metrics(
        trend_weekday_forecast(spark, data_dir),
        smallest="coalesce(min(stock_code), '')",
    )
    product_forecast = forecast_views.product_forecast(
        forecasts, stock_code or metrics["smallest"]
    )
    return export_csv(product_forecast, f"{new_run_folder(spark)}/forecast")
