"""Build baskets: the distinct products of each invoice."""

from pyspark.sql import DataFrame

from tillroll.functions.expressions import named_columns


def basket_items(cleaned: DataFrame) -> DataFrame:
    """Return the invoice and product of each line where both are non-null, keeping duplicates."""
    items = cleaned.select("invoice_no", "stock_code")
    return items.filter("invoice_no IS NOT NULL AND stock_code IS NOT NULL")


def count_lines_by_product(cleaned: DataFrame) -> DataFrame:
    """Count the ``lines`` of each product, an upper bound on its basket count."""
    return (
        basket_items(cleaned)
        .groupBy("stock_code")
        .agg(*named_columns(lines="count(*)"))
    )


def build_baskets(cleaned: DataFrame, min_size: int = 2) -> DataFrame:
    """Return one row per invoice with at least ``min_size`` products, listed in sorted order."""
    return (
        basket_items(cleaned)
        .groupBy("invoice_no")
        .agg(*named_columns(stock_codes="sort_array(collect_set(stock_code))"))
        .select("*", *named_columns(basket_size="size(stock_codes)"))
        .filter(f"basket_size >= {min_size:d}")
    )


def count_baskets(cleaned: DataFrame, min_size: int = 2) -> int:
    """Return the row count of :func:`build_baskets` without building the product arrays."""
    return _aggregate_baskets(basket_items(cleaned), min_size).count()


def build_filtered_baskets(
    cleaned: DataFrame, products: DataFrame, min_size: int = 2
) -> DataFrame:
    """Return each basket's sorted ``stock_codes``, restricted to those in ``products``.

    Other products count towards ``min_size`` but are omitted, so array length is bounded by the
    row count of ``products``.
    """
    items = basket_items(cleaned).join(
        products.selectExpr("*", "true AS kept"), "stock_code", "left"
    )
    codes = "sort_array(collect_set(stock_code) FILTER (WHERE kept))"
    return _aggregate_baskets(items, min_size, stock_codes=codes).select("stock_codes")


def _aggregate_baskets(lines: DataFrame, min_size: int, **aggregates: str) -> DataFrame:
    # The two common minimum sizes can be checked without the extra shuffle of a distinct count.
    fast_paths = {1: "true", 2: "min(stock_code) <> max(stock_code)"}
    size_predicate = fast_paths.get(
        min_size, f"count(DISTINCT stock_code) >= {min_size:d}"
    )
    invoices = lines.groupBy("invoice_no").agg(
        *named_columns(large_enough=size_predicate, **aggregates)
    )
    return invoices.filter("large_enough")
