"""Exact distribution statistics of numeric columns. Null and non-finite values are skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import (
    double,
    finite,
    identifier,
    named_columns,
    unpivot,
)
from tillroll.operators.ranking import with_running_totals
from tillroll.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    create_local_dataframe,
)

# Tukey's rule: an outlier lies more than this many interquartile ranges outside the quartiles.
OUTLIER_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return mean, min, max, sample standard deviation and exact quartiles per column (``metric``).

    Spark's ``percentile`` collects all distinct values in one task. To avoid that, this counts
    each value's occurrences and locates the quartiles by a running count over the sorted values.
    """
    value_exprs = {name: finite(f"double({identifier(name)})") for name in columns}
    value_counts_df = (
        df.select(unpivot("metric", "value", value_exprs))
        .filter("value IS NOT NULL")
        .groupBy("metric", "value")
        .agg(*named_columns(copies="count(*)"))
    )
    total_exprs = {"count": "copies", "total": "copies * value"}
    sum_of_squares = "sum(copies * pow(value - total_overall / count_overall, 2))"
    summary_df = (
        with_running_totals(value_counts_df, ["value"], total_exprs, groups=["metric"])
        .groupBy("metric")
        .agg(
            *named_columns(
                mean_value="sum(copies * value) / sum(copies)",
                median_value=_quantile(0.5),
                min_value="min(value)",
                max_value="max(value)",
                std_value=f"sqrt(try_divide({sum_of_squares}, sum(copies) - 1))",
                q1=_quantile(0.25),
                q3=_quantile(0.75),
            )
        )
    )
    metrics_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "metric string"
    )
    return metrics_df.join(summary_df, "metric", "left")


def _quantile(q: float) -> str:
    """Build SQL for the linearly interpolated value at zero-based position ``q * (n - 1)``."""
    position = f"({double(q)} * (count_overall - 1))"
    lower = f"max(value) FILTER (WHERE coalesce(count_before, 0) <= floor({position}))"
    upper = f"max(value) FILTER (WHERE coalesce(count_before, 0) <= ceil({position}))"
    return f"{lower} + max({position} % 1) * ({upper} - {lower})"


def box_statistics(df: DataFrame, column: str, label: str) -> DataFrame:
    """Return one row of box plot statistics for ``column``, with the ``label`` of each outlier."""
    values_df = checkpoint(df.select(*named_columns(label=label, value=finite(column))))
    quartiles_df = describe(values_df, ["value"]).selectExpr(
        "struct(q1, median_value, q3)"
    )
    scaled_iqr = f"{double(OUTLIER_IQR_MULTIPLIER)} * (box.q3 - box.q1)"
    is_outlier = f"value < box.q1 - {scaled_iqr} OR value > box.q3 + {scaled_iqr}"
    return (
        values_df.withColumn("box", quartiles_df.scalar())
        .withColumn("is_outlier", F.expr(is_outlier))
        .agg(
            *named_columns(
                value_count="count(value)",
                total_value="sum(value)",
                mean_value="avg(value)",
                max_value="max(value)",
                q1="max(box.q1)",
                median="max(box.median_value)",
                q3="max(box.q3)",
                lower_whisker="min(value) FILTER (WHERE NOT is_outlier)",
                upper_whisker="max(value) FILTER (WHERE NOT is_outlier)",
                outlier_count="count_if(is_outlier)",
                outliers="sort_array(collect_list(label) FILTER (WHERE is_outlier))",
            )
        )
    )


def histogram(df: DataFrame, column: str, count_name: str, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge; the last includes both edges. Returns a single bin if all
    values are equal, and no bins if there are no values.
    """
    values_df, bounds = checkpoint_with_metrics(
        df.select(*named_columns(value=finite(f"double({column})"))),
        low="min(value)",
        high="max(value)",
    )
    low, high = bounds["low"], bounds["high"]
    if low is None:
        bins, low, high = 0, 0.0, 0.0
    elif low == high:
        bins = 1
    width = double((high - low) / max(bins, 1))
    low, high = double(low), double(high)

    # Round so that floating-point error doesn't push a value on a bin edge into the bin below.
    bin_expr = (
        f"least(floor(round(try_divide(value - {low}, {width}), 13)) + 1, {bins})"
    )
    binned_df = values_df.filter("value IS NOT NULL").select(
        *named_columns(slot=bin_expr, hit="1")
    )
    all_bins_df = df.sparkSession.range(1, bins + 1, 1, 1).select(
        *named_columns(slot="id", hit="0")
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("slot")
        .agg(
            *named_columns(
                bin="int(slot)",
                lower_edge=f"{low} + (slot - 1) * {width}",
                upper_edge=f"if(slot = {bins}, {high}, {low} + slot * {width})",
                **{count_name: "sum(hit)"},
            )
        )
        .drop("slot")
    )
