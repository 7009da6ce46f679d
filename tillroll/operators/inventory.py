"""Inventory planning: safety stock, reorder points, ABC classification and return rate alerts."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from tillroll.functions.expressions import double, case_when, named_columns
from tillroll.functions.labels import contains_ignoring_case
from tillroll.operators.cleaning import TRIMMED_STOCK_CODE
from tillroll.operators.ranking import top_n_per_measure, with_running_totals
from tillroll.settings import AlertThresholds

STOCK_MEASURES = ("mean_demand", "safety_stock", "reorder_point")

# Number of standard deviations assumed between a forecast's lowest and highest bounds.
_STDDEVS_PER_RANGE = 4
# Slow-moving or erratic products use this fraction of their maximum upper bound instead of the mean.
_ERRATIC_SHARE_OF_PEAK = 0.8
# A product gets the first class whose threshold exceeds the revenue share of all products above it.
_ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}


def plan_safety_stock(
    forecasts_df: DataFrame, service_level: float = 0.95
) -> DataFrame:
    """Compute each product's safety stock, the whole days it covers, and the reorder point."""
    if not 0.5 <= service_level < 1:
        raise ValueError(f"The service level must lie in [0.5, 1), not {service_level}")
    z = double(NormalDist().inv_cdf(service_level))
    is_erratic = "mean_demand < 1 OR std_demand > mean_demand"
    expected_demand = (
        f"if({is_erratic}, {double(_ERRATIC_SHARE_OF_PEAK)} * max_upper, mean_demand)"
    )
    return forecasts_df.groupBy("stock_code").agg(
        *named_columns(
            mean_demand="avg(forecast_quantity)",
            max_upper="max(upper_bound)",
            min_lower="min(lower_bound)",
            std_demand=f"(max_upper - min_lower) / {_STDDEVS_PER_RANGE}",
            safety_stock=f"{z} * std_demand",
            reorder_point=f"{expected_demand} + safety_stock",
            cover_days="double(floor(try_divide(safety_stock, mean_demand)))",
        )
    )


def products_to_reorder(
    safety_stock_df: DataFrame, stock_levels_df: DataFrame
) -> DataFrame:
    """Return products with a known stock level below their reorder point, and the shortfall."""
    return (
        safety_stock_df.join(stock_levels_df, "stock_code")
        .filter("current_stock < reorder_point")
        .select(
            "stock_code",
            "current_stock",
            "safety_stock",
            "reorder_point",
            *named_columns(
                shortfall="reorder_point - current_stock",
                below_safety_stock="current_stock < safety_stock",
            ),
        )
    )


def search_products(df: DataFrame, search_term: str) -> DataFrame:
    """Return rows whose ``stock_code`` contains ``search_term`` (case-insensitive)."""
    return df.filter(contains_ignoring_case("stock_code", search_term))


def top_stock_needs(safety_stock_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` products for each of mean demand, safety stock and reorder point."""
    measures_df = safety_stock_df.select("stock_code", *STOCK_MEASURES)
    return top_n_per_measure(
        measures_df, STOCK_MEASURES, ["stock_code"], limit, decimals=6
    )


def classify_by_revenue(cleaned_df: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    products_df = (
        cleaned_df.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(
            *named_columns(
                revenue="sum(total_amount)", _descending="-round(revenue, 4)"
            )
        )
    )
    preceding_revenue = "coalesce(revenue_before, 0)"
    class_conditions = {
        name: f"{preceding_revenue} / revenue_overall < {double(share)}"
        for name, share in _ABC_THRESHOLDS.items()
    }
    total_exprs = {"products": "1", "revenue": "revenue"}
    return with_running_totals(
        products_df, ["_descending", "stock_code"], total_exprs
    ).select(
        "stock_code",
        "revenue",
        *named_columns(
            revenue_rank="coalesce(products_before, 0) + 1",
            cumulative_share=f"({preceding_revenue} + revenue) / revenue_overall",
            abc_class=case_when(class_conditions, otherwise="C"),
        ),
    )


def high_return_rates(
    raw_lines_df: DataFrame, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Find products whose return rate exceeds the alert threshold.

    Pass raw line items, since cleaned data excludes returns.
    """
    return (
        raw_lines_df.filter("stock_code IS NOT NULL")
        .groupBy(*named_columns(stock_code=TRIMMED_STOCK_CODE))
        .agg(
            *named_columns(
                sold_quantity="sum(quantity) FILTER (WHERE quantity > 0)",
                returned_quantity="-sum(quantity) FILTER (WHERE quantity < 0)",
                return_rate="returned_quantity / sold_quantity",
            )
        )
        .filter(f"return_rate > {double(thresholds.return_rate)}")
    )
