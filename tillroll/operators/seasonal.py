"""Seasonal forecasts with holiday effects, one model per product.

Each product's time series is stored as an array in a single row. Tasks fit batches of these rows
with ``mapInPandas``, which avoids the per-group overhead of a grouped-map UDF.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.operators import seasonal_model
from tillroll.operators.demand import (
    ZERO_FILLED_QUANTITIES,
    MIN_SALE_DAYS,
    classify_demand,
    to_model_scale,
)
from tillroll.operators.forecasting import forecast_interval_columns, to_original_scale
from tillroll.session import get_parallelism

# Pickle the model module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(seasonal_model)

_COMPONENT_NAMES = seasonal_model.Components._fields
_FIT_TYPES = {
    "stock_code": "string",
    "strategy": "string",
    "first_day": "int",
    "deviation": "double",
    "quantity": "array<bigint>",
    "y": "array<double>",
    **dict.fromkeys(_COMPONENT_NAMES, "array<double>"),
}
_PRODUCTS_PER_RESULT_BATCH = 256


def fit_horizons(
    histories: DataFrame, calendar: DataFrame, horizon_days: int = 30
) -> DataFrame:
    """Return one row per product with its model evaluated over the forecast horizon.

    A failed fit has a null ``deviation`` and does not affect other products.
    """
    if horizon_days < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon_days}")
    return _fit_products(histories, calendar, horizon_days, with_history=False)


def fits_to_forecasts(fits_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`fit_horizons` to daily forecasts on the original scale."""
    daily_df = _explode_fit_days(fits_df).withColumnsRenamed(
        {"series_date": "forecast_date", "fitted": "fit"}
    )
    return to_original_scale(daily_df)


def seasonal_forecast(
    histories: DataFrame, calendar: DataFrame, horizon_days: int = 30
) -> DataFrame:
    """Forecast each product from its trend and its weekly, yearly and holiday effects."""
    return fits_to_forecasts(fit_horizons(histories, calendar, horizon_days))


def find_skipped_products(histories: DataFrame, fits_df: DataFrame) -> DataFrame:
    """Return products without a forecast, with ``reason`` ``short_history`` or ``failed_fit``."""
    short_history_df = histories.where(f"sale_days < {MIN_SALE_DAYS}")
    failed_fits_df = fits_df.where("deviation IS NULL")
    return short_history_df.selectExpr(
        "stock_code", "'short_history' AS reason"
    ).unionByName(failed_fits_df.selectExpr("stock_code", "'failed_fit' AS reason"))


def decompose(histories: DataFrame, calendar: DataFrame) -> DataFrame:
    """Decompose the daily history of each regular-demand product into additive components."""
    fits_df = _fit_products(
        histories, calendar, horizon_days=0, only="strategy = 'regular'"
    )
    return _explode_fit_days(fits_df).select(
        "stock_code", "series_date", "y", *_COMPONENT_NAMES
    )


def history_with_forecast(
    histories: DataFrame, calendar: DataFrame, horizon_days: int = 30
) -> DataFrame:
    """Return each product's daily history and forecast, with model components and intervals.

    For intermittent products, effects are fractions of the trend. ``quantity`` is null on
    forecast days.
    """
    daily_df = _explode_fit_days(_fit_products(histories, calendar, horizon_days))
    return daily_df.withColumn("fit", F.col("fitted")).select(
        "stock_code",
        "series_date",
        "strategy",
        *named_columns(is_forecast="y IS NULL"),
        "quantity",
        "y",
        *_COMPONENT_NAMES,
        *forecast_interval_columns(),
    )


def _explode_fit_days(fits_df: DataFrame) -> DataFrame:
    zip_expr = f"arrays_zip(quantity, y, {', '.join(_COMPONENT_NAMES)})"
    return (
        fits_df.where("deviation IS NOT NULL")
        .selectExpr("*", f"posexplode({zip_expr}) AS (place, day)")
        .select(
            "stock_code",
            "strategy",
            "deviation",
            "day.*",
            *named_columns(series_date="date_from_unix_date(first_day + place)"),
        )
    )


def _encode_holidays(calendar: DataFrame) -> pd.Series:
    """Encode holiday names as integer IDs starting at 1, indexed by days since the epoch.

    When holidays share a date, the first name in sort order is used. This leaves at most one
    entry per day, so the result is small enough to send to every task.
    """
    holidays_df = calendar.groupBy(*named_columns(day="unix_date(holiday_date)")).agg(
        *named_columns(name="min(holiday_name)")
    )
    name_by_day = dict(holidays_df.dropna().collect())
    id_by_name = {
        name: holiday_id
        for holiday_id, name in enumerate(sorted(set(name_by_day.values())), start=1)
    }
    return pd.Series(
        {day: id_by_name[name] for day, name in name_by_day.items()}, dtype=int
    )


def _fit_products(
    histories: DataFrame,
    calendar: DataFrame,
    horizon_days: int,
    with_history: bool = True,
    only: str = "true",
) -> DataFrame:
    """Fit one model per product. Output arrays cover the horizon and, optionally, the history."""
    holiday_ids = _encode_holidays(calendar)

    def fit_product(
        stock_code: str,
        strategy: str,
        first_day: int,
        quantity: np.ndarray,
        y: np.ndarray,
    ) -> tuple:
        days = first_day + np.arange(len(y) + horizon_days)
        holidays = holiday_ids.reindex(days, fill_value=0).to_numpy()
        try:
            with np.errstate(over="raise", invalid="raise", divide="raise"):
                components = seasonal_model.fit_series(
                    y, days, holidays, strategy == "intermittent"
                )
                residual_std = np.std(y - components.fitted[: len(y)], ddof=1)
        except (FloatingPointError, np.linalg.LinAlgError):
            return (stock_code, strategy, first_day, *[None] * (len(_FIT_TYPES) - 3))
        start = 0 if with_history else len(y)
        arrays = (values[start:] for values in (quantity, y, *components))
        return (stock_code, strategy, first_day + start, residual_std, *arrays)

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _PRODUCTS_PER_RESULT_BATCH):
                products = batch.iloc[start : start + _PRODUCTS_PER_RESULT_BATCH]
                fits = [
                    fit_product(*product)
                    for product in products.itertuples(index=False)
                ]
                yield pd.DataFrame(fits, columns=list(_FIT_TYPES))

    # Histories are small but expensive to fit, so size-based partitioning would leave too few
    # tasks. Set the count explicitly; the hash stops Spark from skipping the shuffle as redundant.
    num_partitions = get_parallelism(histories.sparkSession)
    series_columns = named_columns(
        first_day="unix_date(first_sale_date)",
        quantities=ZERO_FILLED_QUANTITIES,
        y=f"transform(quantities, quantity -> {to_model_scale('quantity')})",
    )
    return (
        classify_demand(histories)
        .where(only)
        .repartition(num_partitions, F.xxhash64("stock_code"))
        .select("stock_code", "strategy", *series_columns)
        .mapInPandas(fit_partition, ", ".join(map(" ".join, _FIT_TYPES.items())))
    )
