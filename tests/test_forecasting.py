"""Tests for demand preprocessing, the trend and weekday model, backtesting and stock planning."""

from functools import partial

import numpy as np
import pytest

from tests.building import daily, day
from tests.comparing import assert_rows_equal, normalize_rows, records
from tillroll.operators import backtesting, demand, forecast_views, inventory
from tillroll.operators.forecasting import (
    forecast_by_trend_and_weekday,
    forecast_from_raw_sales,
)
from tillroll.workspace import create_local_dataframe


def make_sales_histories(spark, **series):
    return demand.sales_histories(daily(spark, **series))


def test_demand_is_intermittent_above_sixty_percent_zero_sales_days(spark):
    histories = make_sales_histories(
        spark,
        at_limit=[1] * 9 + [0] * 15 + [1],
        beyond=[1] * 9 + [0] * 16 + [1],
        short=[1] * 9,
    )
    classes_df = demand.classify_demand(histories).select("stock_code", "strategy")
    assert_rows_equal(classes_df, [("at_limit", "regular"), ("beyond", "intermittent")])


def test_regular_demand_is_zero_filled_capped_and_log_scaled(spark):
    quantities = [4, 0, 5, 3, 0, 0, 900, 6, 2, 7, 1, 3, 8]
    q1, q3 = np.quantile(quantities, [0.25, 0.75])
    y = np.log1p(np.minimum(quantities, q3 + 1.5 * (q3 - q1)))
    expected = [
        ("A", day(i), units, "regular", y[i]) for i, units in enumerate(quantities)
    ]
    assert_rows_equal(
        demand.prepare_series(make_sales_histories(spark, A=quantities)), expected
    )


def test_inactive_best_seller_is_dropped_and_not_replaced(spark):
    sales_df = daily(
        spark,
        stopped=[99],
        just_active=[0, 50],
        active=[0] * 31 + [9],
        fourth=[0, 0, 1],
    )
    active_df = demand.active_best_sellers(sales_df, limit=3).select(
        "stock_code", "sales_rank"
    )
    assert_rows_equal(active_df, [("just_active", 2), ("active", 3)])


def test_forecast_extrapolates_noise_free_patterns(spark):
    histories = make_sales_histories(
        spark, flat=[5] * 14, mondays=[8, 0, 0, 0, 0, 0, 0] * 12
    )
    forecast = records(forecast_by_trend_and_weekday(histories, horizon_days=7))
    assert len(forecast) == 14
    for row in forecast:
        expected = (
            5
            if row["stock_code"] == "flat"
            else 8 * (row["forecast_date"].weekday() == 0)
        )
        actual = [row["lower_bound"], row["forecast_quantity"], row["upper_bound"]]
        assert actual == pytest.approx([expected] * 3, abs=1e-6)


def test_baseline_extrapolates_linear_trend_below_zero(spark):
    forecast_df = forecast_from_raw_sales(
        make_sales_histories(spark, A=range(10, 0, -1)), horizon_days=3
    )
    expected = [(day(10), 0.0), (day(11), -1.0), (day(12), -2.0)]
    assert_rows_equal(
        forecast_df.select("forecast_date", "forecast_quantity"), expected
    )


def test_holdout_sales_do_not_leak_into_training(spark):
    holdout = backtesting.create_holdout(daily(spark, A=[5] * 14 + [5, 0, 500]), days=3)
    backtest_df = backtesting.forecast_against_actuals(
        holdout, forecast_by_trend_and_weekday
    )
    assert_rows_equal(
        backtest_df.select(
            "forecast_date", "forecast_quantity", "actual_quantity", "within_interval"
        ),
        [(day(14), 5.0, 5, True), (day(15), 5.0, 0, False), (day(16), 5.0, 500, False)],
    )


def test_selects_best_model_per_product(spark):
    sales_df = daily(spark, rising=range(1, 86), mondays=[8, 0, 0, 0, 0, 0, 0] * 13)
    models = {"raw": forecast_from_raw_sales, "prepared": forecast_by_trend_and_weekday}
    ranked_df = backtesting.rank_forecasters(
        backtesting.create_holdout(sales_df, days=7), models
    )
    best_df = ranked_df.filter("model_rank = 1").select(
        "stock_code", "model", "compared_days", "mae"
    )
    assert_rows_equal(
        best_df, [("rising", "raw", 7, 0.0), ("mondays", "prepared", 7, 0.0)]
    )


def test_slow_moving_erratic_products_are_stocked_for_peak_demand(spark):
    forecasts_df = create_local_dataframe(
        spark,
        [
            ("steady", 10.0, 6.0, 14.0),
            ("erratic", 2.0, 0.0, 20.0),
            ("dead", 0.0, 0.0, 0.0),
        ],
        "stock_code string, forecast_quantity double, lower_bound double, upper_bound double",
    )
    z = 1.6448536269514715
    plan_df = inventory.plan_safety_stock(forecasts_df)
    assert_rows_equal(
        plan_df.select("stock_code", "safety_stock", "reorder_point", "cover_days"),
        [
            ("steady", 2 * z, 10 + 2 * z, 0.0),
            ("erratic", 5 * z, 16 + 5 * z, 4.0),
            ("dead", 0.0, 0.0, None),
        ],
    )
    assert (
        inventory.plan_safety_stock(forecasts_df, 0.5)
        .filter("safety_stock > 0")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="service level"):
        inventory.plan_safety_stock(forecasts_df, 1.0)


def test_selected_product_replaces_last_top_n_entry_and_keeps_its_rank(spark):
    totals_df = create_local_dataframe(
        spark,
        [("A", 9.0, 1.0), ("B", 5.0, 1.0), ("C", 5.0, 1.0), ("D", 1.0, 1.0)],
        "stock_code string, total_forecast double, peak_demand double",
    )
    top_two_with = partial(forecast_views.top_demand_with, totals_df, limit=2)
    for selected, expected_last in {
        "C": ("C", 3),
        "A": ("B", 2),
        "unknown": ("B", 2),
    }.items():
        actual = normalize_rows(
            top_two_with(selected).select("stock_code", "demand_rank")
        )
        assert sorted(actual) == [("A", 1), expected_last]
