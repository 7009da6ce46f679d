"""Tests for the seasonal model: recovery of synthetic signals and accuracy on holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import daily, day, make_dataframe
from tests.comparing import assert_rows_equal, normalize_rows
from tillroll.operators import seasonal
from tillroll.operators.demand import sales_histories
from tillroll.operators.seasonal_model import MAX_BENDS, YEAR_DAYS, fit_series
from tillroll.queries import demand as queries
from tillroll.sources.tables import read_table

HISTORY_DAYS = 730
DAYS = np.arange(HISTORY_DAYS + 30)
HOLIDAYS = (DAYS % 61 == 10).astype(int)
WEEKLY_SEASONALITY = np.array([3.0, 1.0, 0.0, 0.0, 1.0, -2.0, -3.0])[DAYS % 7]


def noise(stddev):
    return np.random.default_rng(5).normal(0, stddev, HISTORY_DAYS)


def test_additive_components_are_recovered_and_extrapolated():
    trend = 20 + 0.02 * DAYS - 0.03 * np.maximum(DAYS - 400, 0)
    true_components = (
        trend,
        WEEKLY_SEASONALITY,
        4 * np.sin(2 * np.pi * DAYS / YEAR_DAYS),
        6.0 * HOLIDAYS,
    )
    components = fit_series(
        sum(true_components)[:HISTORY_DAYS] + noise(0.5),
        DAYS,
        HOLIDAYS,
        multiplicative=False,
    )
    for actual, expected in zip(components, true_components):
        assert np.abs(actual - expected).max() < 0.6


def test_multiplicative_effects_scale_with_trend():
    signal = (5 + 0.1 * DAYS) * (1 + WEEKLY_SEASONALITY / 5)
    y = signal[:HISTORY_DAYS] + noise(0.5)
    errors = {
        multiplicative: np.abs(
            fit_series(y, DAYS, HOLIDAYS, multiplicative).fitted - signal
        )[HISTORY_DAYS:].mean()
        for multiplicative in (True, False)
    }
    assert errors[True] < 1 < 5 < errors[False]


@pytest.mark.parametrize("history", [300, 364, 365])
def test_yearly_seasonality_is_recovered_from_partial_or_full_year(history):
    seasonality = 4 * np.sin(4 * np.pi * DAYS / YEAR_DAYS)
    y = 20 + seasonality[:history] + noise(0.5)[:history]
    components = fit_series(y, DAYS, HOLIDAYS, multiplicative=False)
    assert np.abs(components.yearly - seasonality).max() < 1.5


def test_pure_noise_yields_nearly_flat_forecast():
    components = fit_series(10 + noise(3), DAYS, HOLIDAYS, multiplicative=False)
    assert np.abs(components.fitted[HISTORY_DAYS:] - 10).mean() < 0.5


@pytest.fixture(scope="module")
def calendar(spark):
    holidays = [(offset, "Fair") for offset in range(10, 140, 25)] + [(10, "Feast")]
    rows = [
        {"holiday_date": day(offset), "holiday_name": name} for offset, name in holidays
    ]
    return make_dataframe(spark, "holiday_calendar", rows)


def test_holiday_effect_is_forecast_independently_per_product(spark, calendar):
    quantities = [0 if offset % 25 == 10 else 20 + offset % 3 for offset in range(120)]
    single_product_df = sales_histories(daily(spark, A=quantities))
    forecast = normalize_rows(seasonal.seasonal_forecast(single_product_df, calendar))
    quantity_by_date = {row[1]: row[3] for row in forecast}
    assert sorted(quantity_by_date) == [day(offset) for offset in range(120, 150)]
    assert quantity_by_date.pop(day(135)) < 1
    assert all(18 < value < 24 for value in quantity_by_date.values())

    multi_product_df = sales_histories(daily(spark, A=quantities, B=range(300)))
    multi_forecast_df = seasonal.seasonal_forecast(multi_product_df, calendar)
    assert_rows_equal(multi_forecast_df.where("stock_code = 'A'"), forecast)


def test_failed_fit_skips_only_affected_product(spark, calendar):
    # Deliberately corrupted for the test: an infinite quantity makes the fit fail.
    sales_df = daily(spark, sound=[3, 4] * 6, broken=[1, 0, 0, 0] * 12, short=[2] * 9)
    corrupt_quantity_expr = "if(stock_code = 'broken', double('inf'), quantity)"
    histories_df = sales_histories(
        sales_df.withColumn("quantity", F.expr(corrupt_quantity_expr))
    )
    fits_df = seasonal.fit_horizons(histories_df, calendar, horizon_days=2)
    assert (
        normalize_rows(seasonal.fits_to_forecasts(fits_df).select("stock_code"))
        == [("sound",)] * 2
    )
    skipped_df = seasonal.find_skipped_products(histories_df, fits_df)
    assert_rows_equal(
        skipped_df, [("broken", "failed_fit"), ("short", "short_history")]
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def prepared(spark, data_dir):
    pdf = to_pandas(queries.demand_series_prepared(spark, data_dir))
    return pdf.sort_values(["stock_code", "series_date"], ignore_index=True)


@pytest.fixture(scope="module")
def catalogue(spark, data_dir):
    return queries.seasonal_forecast_all_products(spark, data_dir)


def test_every_active_product_has_plausible_forecast(
    spark, data_dir, catalogue, prepared
):
    key_cols = ["stock_code", "forecast_date", "strategy"]
    expected_keys_df = queries.trend_weekday_forecast(spark, data_dir).select(key_cols)
    assert_rows_equal(catalogue.select(key_cols), normalize_rows(expected_keys_df))

    pdf = to_pandas(catalogue)
    assert pdf.eval("0 <= lower_bound <= forecast_quantity <= upper_bound < 1e6").all()
    quantities = pdf.forecast_quantity
    y = quantities.where(pdf.strategy == "intermittent", np.log1p(quantities)).groupby(
        pdf.stock_code
    )
    recent_mean = prepared.groupby("stock_code").tail(90).groupby("stock_code").y.mean()
    is_plausible = (y.mean() / recent_mean[y.mean().index]).between(1 / 3, 3) & (
        y.nunique() > 1
    )
    assert is_plausible.mean() > 0.8


def test_forecast_job_outputs_best_seller_forecasts(spark, data_dir, catalogue):
    candidates_df = queries.forecast_candidates(spark, data_dir)
    expected = normalize_rows(catalogue.join(candidates_df, "stock_code", "left_semi"))
    assert expected
    actual_df = queries.demand_forecast_job(spark, data_dir)
    assert_rows_equal(actual_df, [(f"{row[0]}_{row[1]}", *row) for row in expected])


def test_components_satisfy_model_constraints_and_fit_history(
    spark, data_dir, prepared
):
    pdf = to_pandas(queries.forecast_components(spark, data_dir))
    pdf = pdf.sort_values(["stock_code", "series_date"], ignore_index=True)
    observed_cols = ["stock_code", "series_date", "y"]
    regular_pdf = prepared[prepared.strategy == "regular"].reset_index()
    assert pdf[observed_cols].equals(regular_pdf[observed_cols])
    assert np.allclose(pdf.fitted, pdf.trend + pdf.weekly + pdf.yearly + pdf.holiday)
    holidays = to_pandas(read_table(spark, data_dir, "holiday_calendar")).holiday_date
    assert not pdf.holiday[~pdf.series_date.isin(holidays)].any()
    for _, product in pdf.groupby("stock_code"):
        assert (np.abs(np.diff(product.trend, 2)) > 1e-9).sum() <= MAX_BENDS
        assert np.allclose(product.weekly[7:], product.weekly[:-7])
        assert (
            np.square(product.y - product.fitted).mean()
            <= product.y.var(ddof=0) + 1e-12
        )


def test_combined_series_is_consistent_with_history_forecast_and_components(
    spark, data_dir, catalogue, prepared
):
    series_df = queries.history_and_forecast(spark, data_dir).checkpoint()
    forecast_df = series_df.where("is_forecast AND quantity IS NULL")
    renamed_df = forecast_df.withColumnRenamed("series_date", "forecast_date")
    assert_rows_equal(renamed_df.select(catalogue.columns), normalize_rows(catalogue))

    pdf = to_pandas(series_df).sort_values(
        ["stock_code", "series_date"], ignore_index=True
    )
    history_pdf = pdf[~pdf.is_forecast]
    observed_cols = ["stock_code", "series_date", "quantity", "y"]
    expected_pdf = prepared[prepared.stock_code.isin(pdf.stock_code)]
    assert (
        history_pdf[observed_cols].to_numpy() == expected_pdf[observed_cols].to_numpy()
    ).all()
    effects = pdf.weekly + pdf.yearly + pdf.holiday
    is_regular = pdf.strategy == "regular"
    assert 0 < is_regular.mean() < 1
    assert np.allclose(
        pdf.fitted, pdf.trend + effects.where(is_regular, effects * pdf.trend)
    )
    quantities = pdf.fitted.where(~is_regular, np.expm1(pdf.fitted[is_regular])).clip(
        lower=0
    )
    assert np.allclose(pdf.forecast_quantity, quantities)
    assert pdf.eval("0 <= lower_bound <= forecast_quantity <= upper_bound").all()
    for _, product in pdf.groupby("stock_code"):
        assert (np.abs(np.diff(product.trend, 2)) > 1e-9).sum() <= MAX_BENDS
        assert np.allclose(product.weekly[7:], product.weekly[:-7])
        if product.y.nunique() > 1:
            assert min(np.ptp(product.weekly), np.ptp(product.yearly)) > 0
            assert np.square(product.y - product.fitted).mean() < product.y.var(ddof=0)


def test_prepared_models_outperform_baseline_on_holdout(spark, data_dir):
    comparison_df = queries.forecast_model_comparison(spark, data_dir).checkpoint()
    by_model = to_pandas(comparison_df).groupby("model")
    assert by_model.size().nunique() == 1
    mean_mae = by_model.mae.mean()
    assert (
        max(mean_mae["seasonal"], mean_mae["trend_weekday"]) < mean_mae["baseline"] / 2
    )
    assert mean_mae["seasonal"] < 1.2 * mean_mae["trend_weekday"]
    assert by_model.rmse.mean().idxmin() == "seasonal"
    assert by_model.coverage.mean()["seasonal"] > 0.75

    seasonal_metrics_df = comparison_df.where("model = 'seasonal'").drop(
        "model", "model_rank"
    )
    backtest_df = queries.seasonal_forecast_backtest(spark, data_dir)
    assert_rows_equal(backtest_df.drop("strategy"), normalize_rows(seasonal_metrics_df))
