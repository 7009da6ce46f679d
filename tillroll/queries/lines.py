"""Queries for invoice lines: ingestion, data quality, cleaning and revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.expressions import finite, named_columns
from tillroll.operators import cleaning, profiling, quality, sales_reports, statistics
from tillroll.plans import intake, preprocessing, validation
from tillroll.queries.inputs import (
    create_batch_run,
    read_raw_lines,
    sales,
    union_with_label,
)
from tillroll.sources.messages import decode_messages
from tillroll.sources.tables import read_table, get_table_path
from tillroll.workspace import new_run_folder, spread


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned and returns tables, and return the cleaned table."""
    return preprocessing.preprocess(create_batch_run(spark, data_dir)).tables[
        preprocessing.CLEANED_TABLE
    ]


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw lines for missing values, duplicate keys, type mismatches and range violations."""
    raw_lines = spark.read.parquet(get_table_path(data_dir, "invoice_lines"))
    return validation.validate_lines(
        raw_lines, f"{new_run_folder(spark)}/validation_report.txt"
    )


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branches' CSV exports, and return each line with a loaded or rejected status."""
    export_lines = spread(read_table(spark, data_dir, "invoice_exports"))
    tables = intake.ingest_exports(export_lines, new_run_folder(spark)).tables
    loaded = tables[intake.LOADED_TABLE]
    rejected = tables[intake.REJECTED_TABLE]
    lines = union_with_label("status", {"loaded": loaded, "rejected": rejected})
    return lines.select("file_name", "line_no", "status", *loaded.columns[2:])


def event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical lines as order messages, and return them with their decoded fields."""
    published = intake.publish_lines(
        read_raw_lines(spark, data_dir), new_run_folder(spark)
    )
    messages = published.tables[intake.MESSAGES_TABLE].select("message_key", "payload")
    return decode_messages(messages).drop("event_time")


def file_format_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines in every file format, and return control totals per format and country."""
    tables_by_format = intake.convert_lines(
        read_raw_lines(spark, data_dir), new_run_folder(spark)
    ).tables
    totals = named_columns(
        line_count="count(*)",
        product_count="count(DISTINCT nullif(stock_code, ''))",
        quantity_total="sum(quantity)",
        price_total=f"sum({finite('unit_price')})",
        null_descriptions="count_if(nullif(description, '') IS NULL)",
        description_chars="coalesce(sum(length(description)), 0)",
    )
    # CSV cannot distinguish empty strings from nulls, so the totals treat both as null.
    country = named_columns(country="nullif(country, '')")
    return (
        union_with_label("file_format", tables_by_format)
        .groupBy("file_format", *country)
        .agg(*totals)
    )


def stock_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock levels, merge the change records by key and return the merged table."""
    levels = read_table(spark, data_dir, "stock_levels")
    changes = read_table(spark, data_dir, "stock_changes")
    merged = intake.merge_stock_changes(changes, new_run_folder(spark), levels)
    return merged.tables[intake.STOCK_TABLE]


def cleaning_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines removed during cleaning, by reason."""
    return cleaning.summarise_removed_lines(read_raw_lines(spark, data_dir))


def returns_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw invoice lines for returned goods."""
    return cleaning.filter_returns(read_raw_lines(spark, data_dir))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, distinct counts, date range and revenue before and after cleaning."""
    return profiling.profile_before_and_after_cleaning(read_raw_lines(spark, data_dir))


def monthly_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and line value quartiles per month."""
    return profiling.profile_months_approx(sales(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (invoice, product) keys in the raw lines."""
    return quality.list_duplicate_keys(
        read_raw_lines(spark, data_dir), validation.LINE_KEY
    )


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and events whose stock code has no matching product name or stock level."""

    def read_tables(*names: str) -> dict[str, DataFrame]:
        return {name: read_table(spark, data_dir, name) for name in names}

    child_tables = read_tables("invoice_lines", "purchase_events")
    return quality.count_orphans(
        child_tables, read_tables("product_names", "stock_levels"), "stock_code"
    )


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact mean, median, min, max and standard deviation of cleaned numeric columns."""
    columns = ["quantity", "unit_price", "total_amount"]
    return statistics.describe(sales(spark, data_dir), columns).drop("q1", "q3")


def revenue_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by hour of day and weekday."""
    return sales_reports.revenue_by_hour_and_weekday(sales(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month revenue growth per country."""
    return sales_reports.revenue_growth(sales(spark, data_dir))


def batch_and_live_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per country from the batch history and any later streaming events."""
    events = read_table(spark, data_dir, "purchase_events")
    return sales_reports.combined_daily_sales(sales(spark, data_dir), events)
