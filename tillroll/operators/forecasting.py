"""Forecasting with a linear trend and day-of-week seasonality, using only Spark aggregates.

Forecast DataFrames contain ``stock_code``, ``forecast_date``, ``forecast_quantity`` and an 80%
prediction interval (``lower_bound``, ``upper_bound``). Each product's forecast starts the day after
its own last sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import FLOAT_TOLERANCE, double, named_columns
from tillroll.operators.demand import (
    classify_demand,
    filter_sufficient_history,
    to_model_scale,
)

# The standard normal quantile that leaves 10% in each tail.
INTERVAL_Z = 1.2815515655

_PRODUCT_COLUMNS = ("stock_code", "strategy", "first_sale_date", "last_sale_date")
_INTERVAL_EXPRESSIONS = {
    "forecast_quantity": "fit",
    "lower_bound": f"fit - {double(INTERVAL_Z)} * deviation",
    "upper_bound": f"fit + {double(INTERVAL_Z)} * deviation",
}


def forecast_interval_columns() -> list[Column]:
    """Build the forecast and bounds in original units from model-scale ``fit`` and ``deviation``."""

    def inverse_transform(expr: str) -> str:
        unscaled = f"if(strategy = 'regular', expm1({expr}), {expr})"
        return f"if({unscaled} < {FLOAT_TOLERANCE}, 0D, {unscaled})"

    return named_columns(
        **{
            name: inverse_transform(expr)
            for name, expr in _INTERVAL_EXPRESSIONS.items()
        }
    )


def to_original_scale(predictions_df: DataFrame) -> DataFrame:
    """Convert model-scale predictions to non-negative forecasts in original units."""
    return predictions_df.select(
        "stock_code", "forecast_date", "strategy", *forecast_interval_columns()
    )


def forecast_by_trend_and_weekday(
    histories: DataFrame, horizon_days: int = 30
) -> DataFrame:
    """Forecast preprocessed demand with a linear trend and day-of-week seasonality.

    Seasonality is multiplicative for intermittent demand and additive for regular demand.
    """
    observation = f"struct(unix_date(sale.sale_date) AS day, {to_model_scale('sale.quantity')} AS y)"
    # Pad with a week of nulls so that weekdays on which a product never sold still get a row.
    padding = "transform(sequence(0, 6), day -> struct(day, double(NULL) AS y))"
    observations_df = classify_demand(histories).selectExpr(
        *_PRODUCT_COLUMNS,
        f"inline(concat(transform(sales, sale -> {observation}), {padding}))",
    )
    models_df = _fit_weekday_trends(
        _add_zero_sales_days(_weekday_moments(observations_df))
    )
    return to_original_scale(_predict_horizon(models_df, horizon_days))


def forecast_from_raw_sales(histories: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Compute a baseline forecast by fitting the additive model to sale days only.

    Quantities are not preprocessed, and forecasts may be negative.
    """
    observations_df = (
        filter_sufficient_history(histories)
        .selectExpr("*", "inline(sales)")
        .select(
            "*",
            *named_columns(
                strategy="'raw'", day="unix_date(sale_date)", y="double(quantity)"
            ),
        )
    )
    interval_exprs = {
        name: f"if(abs({expr}) <= {FLOAT_TOLERANCE}, 0D, {expr})"
        for name, expr in _INTERVAL_EXPRESSIONS.items()
    }
    return _predict_horizon(
        _fit_weekday_trends(_weekday_moments(observations_df)), horizon_days
    ).select("stock_code", "forecast_date", *named_columns(**interval_exprs))


def _weekday_moments(observations_df: DataFrame) -> DataFrame:
    """Compute count, means and centred co-moments of ``day`` and ``y`` per product and weekday."""
    return observations_df.groupBy(
        *_PRODUCT_COLUMNS, *named_columns(weekday="pmod(day, 7)")
    ).agg(
        *named_columns(
            n="count(y)",
            weekday_day="regr_avgx(y, day)",
            weekday_y="avg(y)",
            sxx="regr_sxx(y, day)",
            sxy="regr_sxy(y, day)",
            syy="regr_syy(y, day)",
        )
    )


def _add_zero_sales_days(moments_df: DataFrame) -> DataFrame:
    """Adjust the moments to include zero-sales days between the first and last sale.

    Most products have no sales on most days. On those days ``y`` is 0 on either scale, and each
    weekday recurs every seven days, so their contribution can be computed in closed form without
    materialising a row per day.
    """
    first_day = "unix_date(first_sale_date)"
    last_day = "unix_date(last_sale_date)"
    return moments_df.select(
        *_PRODUCT_COLUMNS,
        "weekday",
        *named_columns(
            sold="struct(n, weekday_day AS day, weekday_y AS y, sxy, syy)",
            start=f"{first_day} + pmod(weekday - {first_day}, 7)",
        ),
    ).select(
        *_PRODUCT_COLUMNS,
        "weekday",
        *named_columns(
            n=f"({last_day} - start) DIV 7 + 1",
            weekday_day="start + 7 * (n - 1) / 2",
            weekday_y="coalesce(sold.y * sold.n / n, 0)",
            sxx="7 * 7 * n * (n * n - 1) / 12",
            sxy="coalesce(sold.sxy + sold.n * sold.y * (sold.day - weekday_day), 0)",
            syy="coalesce(sold.syy + sold.y * sold.y * sold.n * (n - sold.n) / n, 0)",
        ),
    )


def _fit_weekday_trends(moments_df: DataFrame) -> DataFrame:
    """Fit each product's least-squares ``trend``, per-weekday lines and residual ``deviation``.

    A trend stays linear under an additive or multiplicative weekday effect, so the fit and its
    residuals can be derived from the seven rows of weekday moments per product. Each line is
    parameterised by its ``level`` on the product's mean day and its ``slope``.
    """

    def sum_over_product(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY stock_code)"

    total_sxy = sum_over_product("sxy + n * shift * (weekday_y - mean_y)")
    is_multiplicative = "strategy = 'intermittent'"
    weekday_fits_df = (
        moments_df.select(
            "*",
            *named_columns(
                mean_day=f"{sum_over_product('n * weekday_day')} / {sum_over_product('n')}",
                mean_y=f"{sum_over_product('n * weekday_y')} / {sum_over_product('n')}",
            ),
        )
        .withColumn("shift", F.expr("weekday_day - mean_day"))
        .withColumn(
            "trend_slope",
            F.expr(f"{total_sxy} / {sum_over_product('sxx + n * shift * shift')}"),
        )
        .select(
            "*",
            *named_columns(
                level=f"if({is_multiplicative}, weekday_y, weekday_y - trend_slope * shift)",
                slope=f"if({is_multiplicative}, trend_slope * weekday_y / mean_y, trend_slope)",
                bias="weekday_y - level - slope * shift",
                squares="syy - 2 * slope * sxy + slope * slope * sxx + n * bias * bias",
            ),
        )
    )
    centred_sse = "greatest(sum(squares) - pow(sum(n * bias), 2) / sum(n), 0)"
    return weekday_fits_df.groupBy("stock_code", "strategy").agg(
        *named_columns(
            last_day="unix_date(max(last_sale_date))",
            mean_day="max(mean_day)",
            trend="struct(max(mean_y) AS level, max(trend_slope) AS slope)",
            lines="map_from_entries(collect_list(struct(weekday, struct(level, slope))))",
            deviation=f"sqrt({centred_sse} / (sum(n) - 1))",
        )
    )


def _predict_horizon(models_df: DataFrame, horizon_days: int) -> DataFrame:
    """Predict each day of the horizon, falling back to the overall trend for unobserved weekdays."""
    forecast_days = f"sequence(last_day + 1, last_day + {horizon_days:d}, 1)"
    return models_df.selectExpr("*", f"explode({forecast_days}) AS day").select(
        "*",
        *named_columns(
            forecast_date="date_from_unix_date(day)",
            line="coalesce(try_element_at(lines, pmod(day, 7)), trend)",
            fit="line.level + line.slope * (day - mean_day)",
        ),
    )
