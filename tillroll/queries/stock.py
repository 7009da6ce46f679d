"""Queries for inventory: safety stock, reorder points, ABC classification and return rates."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import inventory
from tillroll.operators.statistics import box_statistics, histogram
from tillroll.queries.demand import trend_weekday_forecast
from tillroll.queries.inputs import read_raw_lines, sales
from tillroll.sources.formats import export_csv
from tillroll.sources.tables import read_table
from tillroll.workspace import new_run_folder


def safety_stock_levels(
    spark: SparkSession, data_dir: str, service_level: float = 0.95
) -> DataFrame:
    """Compute safety stock, reorder point and days of cover for every active product."""
    return inventory.plan_safety_stock(
        trend_weekday_forecast(spark, data_dir), service_level
    )


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose current stock is below their reorder point."""
    stock_levels = read_table(spark, data_dir, "stock_levels")
    return inventory.products_to_reorder(
        safety_stock_levels(spark, data_dir), stock_levels
    )


def safety_stock_search_top(
    spark: SparkSession, data_dir: str, search: str = "a"
) -> DataFrame:
    """Export products whose stock code contains ``search`` to CSV.

    Return the top matches, ranked separately by safety stock, reorder point and mean demand.
    """
    matches = inventory.search_products(safety_stock_levels(spark, data_dir), search)
    return inventory.top_stock_needs(
        export_csv(matches, f"{new_run_folder(spark)}/safety_stock")
    )


def safety_stock_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock totals, quartiles and outliers across products."""
    box_stats = box_statistics(
        safety_stock_levels(spark, data_dir), "safety_stock", label="stock_code"
    )
    return box_stats.withColumnsRenamed(
        {
            "value_count": "product_count",
            "total_value": "total_stock",
            "mean_value": "avg_stock",
            "max_value": "max_stock",
            "outliers": "outlier_codes",
        }
    )


def safety_stock_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of safety stock across all forecast products."""
    return histogram(
        safety_stock_levels(spark, data_dir), "safety_stock", "product_count"
    )


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign each an ABC class."""
    return inventory.classify_by_revenue(sales(spark, data_dir))


def return_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose returns exceed 20% of units sold."""
    return inventory.high_return_rates(read_raw_lines(spark, data_dir))
