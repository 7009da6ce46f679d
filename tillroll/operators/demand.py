"""Daily demand aggregation per product, and preprocessing for forecasting.

Line items are pre-aggregated by product and day before grouping by product, to avoid data skew.
Each product then has at most one row per calendar day, even if it accounts for a third of all lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import desc_nulls_last, double, named_columns
from tillroll.functions.times import utc_date
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.ranking import top_n
from tillroll.operators.statistics import OUTLIER_IQR_MULTIPLIER

MIN_SALE_DAYS = 10
ACTIVE_WITHIN_DAYS = 30
INTERMITTENT_ABOVE_SPARSITY = 0.6

# Daily quantities from a product's first sale to its last, with gaps filled with zeros.
ZERO_FILLED_QUANTITIES = """flatten(transform(sales, (sale, place) -> array_prepend(
    array_repeat(0L, coalesce(datediff(get(sales, place + 1).sale_date, sale.sale_date) - 1, 0)),
    sale.quantity)))"""

_PRODUCT_AGGREGATES = {
    "total_quantity": "sum(quantity)",
    "first_sale_date": "min(sale_date)",
    "last_sale_date": "max(sale_date)",
    "sale_days": "int(count(*))",
}


def to_model_scale(quantity: str) -> str:
    """Build a SQL expression that converts a daily quantity to the model's scale.

    Regular demand is capped and log-transformed so a single bulk order does not distort the trend.
    Intermittent demand is left unchanged because its peaks are the signal.
    """
    return (
        f"if(strategy = 'regular', log1p(least({quantity}, quantity_cap)), {quantity})"
    )


def daily_sales(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate quantity and revenue by product and sale date."""
    return (
        filter_dated_lines(cleaned_df.filter("stock_code IS NOT NULL"))
        .groupBy("stock_code", *named_columns(sale_date=utc_date("invoice_date")))
        .agg(*named_columns(quantity="sum(quantity)", revenue="sum(total_amount)"))
    )


def sales_histories(daily_df: DataFrame) -> DataFrame:
    """Return one row per product, with its daily sales in the date-sorted ``sales`` array."""
    # Each task has few rows per product, so map-side aggregation would not shrink the shuffle.
    by_product = daily_df.repartition("stock_code").groupBy("stock_code")
    return by_product.agg(
        *named_columns(
            **_PRODUCT_AGGREGATES,
            total_days="datediff(last_sale_date, first_sale_date) + 1",
            sales="sort_array(collect_list(struct(sale_date, quantity)))",
        )
    )


def active_histories(daily_df: DataFrame) -> DataFrame:
    """Return sales histories for products sold within 30 days of the latest sale overall."""
    # Reading the same columns as the histories lets this subquery reuse their scan and shuffle.
    latest_date = daily_df.agg(
        F.expr("max(sale_date) FILTER (WHERE quantity > 0)")
    ).scalar()
    return sales_histories(daily_df).filter(
        F.datediff(latest_date, "last_sale_date") <= ACTIVE_WITHIN_DAYS
    )


def active_best_sellers(daily_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return totals and ``sales_rank`` for the active products among the top ``limit`` sellers."""
    products_df = daily_df.groupBy("stock_code").agg(
        *named_columns(**_PRODUCT_AGGREGATES)
    )
    return (
        top_n(
            products_df,
            [desc_nulls_last("total_quantity"), "stock_code"],
            limit,
            position="sales_rank",
        )
        .withColumn(
            "_idle_days",
            F.expr("datediff(max(last_sale_date) OVER (), last_sale_date)"),
        )
        .filter(f"_idle_days <= {ACTIVE_WITHIN_DAYS}")
        .drop("_idle_days")
    )


def best_seller_histories(daily_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return sales histories for the products selected by :func:`active_best_sellers`."""
    # Use an inner join: Spark would push a semi join below the aggregation and rescan the lines.
    best_sellers_df = active_best_sellers(daily_df, limit).select("stock_code")
    return sales_histories(daily_df.join(best_sellers_df, "stock_code"))


def filter_sufficient_history(histories_df: DataFrame) -> DataFrame:
    """Keep the histories with enough sale days to fit a model."""
    return histories_df.filter(f"sale_days >= {MIN_SALE_DAYS}")


def classify_demand(histories_df: DataFrame) -> DataFrame:
    """Keep products with sufficient history and classify their demand as regular or intermittent.

    Adds ``sparsity`` (the fraction of days without sales), ``strategy``, the quartiles ``q1`` and
    ``q3`` of the zero-filled daily quantities, and ``quantity_cap`` (regular demand only).
    """
    is_sparse = f"sparsity > {double(INTERMITTENT_ABOVE_SPARSITY)}"
    return (
        filter_sufficient_history(histories_df)
        .withColumn("_ascending", F.expr("sort_array(sales.quantity)"))
        .select(
            *histories_df.columns,
            *named_columns(
                sparsity="(total_days - sale_days) / total_days",
                strategy=f"if({is_sparse}, 'intermittent', 'regular')",
                q1=_daily_quantile(0.25),
                q3=_daily_quantile(0.75),
                quantity_cap=f"if({is_sparse}, NULL, q3 + {double(OUTLIER_IQR_MULTIPLIER)} * (q3 - q1))",
            ),
        )
    )


def _daily_quantile(probability: float) -> str:
    """Build SQL for a quantile over all days. Zeros sort first, so they need not be materialised."""
    position = f"({double(probability)} * (total_days - 1))"
    lower, upper = (
        f"coalesce(get(_ascending, int({round_fn}({position})) - (total_days - sale_days)), 0)"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + {position} % 1 * ({upper} - {lower})"


def prepare_series(histories_df: DataFrame) -> DataFrame:
    """Explode histories into one row per product and day, with the target variable ``y``."""
    return (
        classify_demand(histories_df)
        .selectExpr("*", f"posexplode({ZERO_FILLED_QUANTITIES}) AS (_day, quantity)")
        .select(
            "stock_code",
            *named_columns(series_date="date_add(first_sale_date, _day)"),
            "quantity",
            "strategy",
            *named_columns(y=to_model_scale("quantity")),
        )
    )


def holiday_effect(daily_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare mean daily units on holidays and other days per product, including zero-sales days."""
    # The set is bounded by the calendar's date range, regardless of the number of holiday names.
    holidays = calendar.agg(F.expr("collect_set(holiday_date)")).scalar()
    within_history = "day -> day >= first_sale_date AND day <= last_sale_date"
    holiday_quantities = (
        "filter(sales, sale -> array_contains(_holidays, sale.sale_date)).quantity"
    )
    return (
        filter_sufficient_history(sales_histories(daily_df))
        .withColumn("_holidays", holidays)
        .withColumn(
            "_units",
            F.expr(f"aggregate({holiday_quantities}, 0L, (total, n) -> total + n)"),
        )
        .select(
            "stock_code",
            *named_columns(
                holiday_days=f"size(filter(_holidays, {within_history}))",
                other_days="total_days - holiday_days",
                holiday_mean="try_divide(_units, holiday_days)",
                other_mean="try_divide(total_quantity - _units, other_days)",
                holiday_ratio="try_divide(holiday_mean, other_mean)",
            ),
        )
    )
