"""Keyed serving tables, written by jobs and read by dashboards."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.keyed_table import KeyedTable
from tillroll.workspace import run_concurrently, create_local_dataframe

log = logging.getLogger(__name__)

SERVING_KEYS = {
    "association_rules": "rule_id",
    "demand_forecasts": "doc_id",
    "safety_stock": "stock_code",
    "customer_segments": "customer_id",
    "realtime_revenue": "doc_id",
    "realtime_products": "doc_id",
    "inventory_alerts": "doc_id",
}


def get_serving_path(output_dir: str, name: str) -> str:
    """Return the path of a serving table under ``output_dir``."""
    return f"{output_dir}/serving/{name}"


def get_serving_table(
    spark: SparkSession, output_dir: str, name: str, keys: Sequence[str] | None = None
) -> KeyedTable:
    """Return a writable serving table. ``keys`` is optional for tables in ``SERVING_KEYS``."""
    return KeyedTable(
        spark, get_serving_path(output_dir, name), keys or [SERVING_KEYS[name]]
    )


def summarise_serving_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each standard table's row count and size in bytes, or nulls if it is missing."""

    def get_table_stats(name: str) -> tuple[str, int | None, int | None]:
        table = get_serving_table(spark, output_dir, name)
        if not table.exists():
            log.warning("Serving table %s is missing at %s", name, table.path)
            return name, None, None
        return name, table.read().count(), table.size_bytes()

    stats = run_concurrently(
        spark, [partial(get_table_stats, name) for name in SERVING_KEYS]
    )
    return create_local_dataframe(
        spark, stats, "table_name string, row_count bigint, size_bytes bigint"
    )
