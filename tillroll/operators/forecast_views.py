"""Demand planning queries over the forecast table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import desc_nulls_last, named_columns, text
from tillroll.operators.ranking import top_n

_DAY_NUMBER = "row_number() OVER (PARTITION BY stock_code ORDER BY forecast_date)"


def product_forecast(forecasts_df: DataFrame, stock_code: str) -> DataFrame:
    """Return a product's forecast rows, numbered and ordered by date; empty if it has none."""
    return forecasts_df.filter(f"stock_code = {text(stock_code)}").select(
        *named_columns(position=_DAY_NUMBER),
        "stock_code",
        "forecast_date",
        "forecast_quantity",
        "lower_bound",
        "upper_bound",
    )


def horizon_demand(
    forecasts_df: DataFrame, horizons: Sequence[int] = (7, 30)
) -> DataFrame:
    """Aggregate each product's demand over its first N forecast days, for each N in ``horizons``."""
    horizons_sql = ", ".join(f"{days:d}" for days in horizons)
    return (
        forecasts_df.withColumn("_day", F.expr(_DAY_NUMBER))
        .withColumn("horizon_days", F.expr(f"explode(array({horizons_sql}))"))
        .filter("_day <= horizon_days")
        .groupBy("stock_code", "horizon_days")
        .agg(
            *named_columns(
                first_date="min(forecast_date)",
                last_date="max(forecast_date)",
                avg_demand="avg(forecast_quantity)",
                total_demand="sum(forecast_quantity)",
                peak_demand="max(forecast_quantity)",
                min_demand="min(forecast_quantity)",
            )
        )
    )


def demand_totals(forecasts_df: DataFrame) -> DataFrame:
    """Return total and peak forecast demand per product."""
    return forecasts_df.groupBy("stock_code").agg(
        *named_columns(
            total_forecast="sum(forecast_quantity)",
            peak_demand="max(forecast_quantity)",
        )
    )


def top_demand_with(totals: DataFrame, selected: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by demand, including the ``selected`` product.

    If ``selected`` ranks below the limit, it replaces the last row but keeps its actual rank, which
    is computed with a count rather than a sort. ``totals`` is read several times, so it should be
    cached or checkpointed.
    """
    products_df = totals.select(
        "*",
        *named_columns(
            is_selected=f"stock_code = {text(selected)}",
            _order="struct(-round(total_forecast, 6) AS demand, stock_code)",
        ),
    )
    selected_df = products_df.filter("is_selected")
    ranked_at_or_above_df = products_df.filter(
        F.col("_order") <= selected_df.agg(F.max("_order")).scalar()
    )
    pinned_df = selected_df.withColumn(
        "demand_rank", ranked_at_or_above_df.groupBy().count().scalar()
    )
    return (
        top_n(products_df, ["_order"], limit, position="demand_rank")
        .filter("NOT is_selected")
        .unionByName(pinned_df)
        .orderBy(desc_nulls_last("is_selected"), "demand_rank")
        .limit(limit)
        .select(
            "stock_code", "demand_rank", "total_forecast", "peak_demand", "is_selected"
        )
    )
