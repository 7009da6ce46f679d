"""Stateful alerts that compare each product window with all of its preceding windows.

Running totals are kept in Spark's state store, hash-bucketed by stock code, so a micro-batch's
cost scales with the buckets it updates. A product's windows are re-evaluated from the earliest
changed window onward: open windows alert immediately, and late events correct subsequent windows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillroll.functions.expressions import double, named_columns
from tillroll.functions.times import time_bucket
from tillroll.settings import AlertThresholds
from tillroll.sources.keyed_table import KeyedTable
from tillroll.streaming import running_totals
from tillroll.streaming.job import StreamingJob
from tillroll.streaming.windows import apply_watermark

# Pickle the state logic by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(running_totals)

_PRECEDING_ROWS_WINDOW = """OVER (
    PARTITION BY stock_code ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


@dataclass(frozen=True)
class HistoryRule:
    """A rule on tumbling windows of ``minutes``; ``judge`` adds ``raised`` to the running totals.

    Each row holds the window's ``quantity`` and statistics over the product's preceding windows:
    ``earlier_windows`` (count), ``earlier_quantity`` (cumulative quantity) and ``earlier_peak``
    (maximum cumulative quantity).

    In streaming mode, products are hashed into ``buckets``, ideally with at most about 1,000
    products each. The bucket count must not change for the lifetime of the checkpoint.
    """

    name: str
    minutes: int
    lateness: int
    judge: Callable[[DataFrame], DataFrame]
    buckets: int = 4096

    def check(self, events_df: DataFrame) -> DataFrame:
        """Evaluate the rule for every window. Streaming results require update output mode."""
        window_seconds = 60 * self.minutes
        start = f"{time_bucket('event_time', window_seconds)} * {window_seconds}"
        sales_df = events_df.select(
            "stock_code",
            *named_columns(start=start, quantity="bigint(quantity)"),
            "event_time",
        ).dropna()
        totals_df = (
            self._live_totals(sales_df)
            if events_df.isStreaming
            else _compute_batch_running_totals(sales_df)
        )
        window_bounds = named_columns(
            window_start="timestamp_seconds(start)",
            window_end=f"timestamp_seconds(start + {window_seconds})",
        )
        return self.judge(totals_df.select("*", *window_bounds))

    def keep_current(self, job: StreamingJob, events_df: DataFrame) -> KeyedTable:
        """Register the rule with a streaming job and return its alert table."""
        return job.upsert(
            self.name, self.check(events_df), ["stock_code", "window_start"], "raised"
        )

    def _live_totals(self, sales_df: DataFrame) -> DataFrame:
        preagg_df = sales_df.mapInArrow(
            running_totals.sum_neighbours, running_totals.SUMS_SCHEMA
        )
        bucket = named_columns(bucket=f"pmod(xxhash64(stock_code), {self.buckets:d})")
        return (
            apply_watermark(preagg_df.select("*", *bucket), self.lateness)
            .groupBy("bucket")
            .applyInPandasWithState(
                partial(running_totals.advance, 60 * self.minutes),
                running_totals.RESULT_SCHEMA,
                running_totals.STATE_SCHEMA,
                outputMode="update",
                timeoutConf="NoTimeout",
            )
        )


def build_demand_spike_rule(limits: AlertThresholds = AlertThresholds()) -> HistoryRule:
    """Alert when a product's 15-minute quantity exceeds a multiple of its prior windows' mean."""
    multiplier = double(limits.high_demand_multiple)

    def evaluate(totals_df: DataFrame) -> DataFrame:
        return totals_df.selectExpr(
            "window_start",
            "window_end",
            "stock_code",
            "quantity AS current_quantity",
            "try_divide(earlier_quantity, earlier_windows) AS baseline_quantity",
            "earlier_windows",
            "try_divide(double(quantity) * earlier_windows, earlier_quantity) AS demand_ratio",
            f"earlier_quantity > 0 AND demand_ratio > {multiplier} AS raised",
        )

    return HistoryRule("demand_jumps", minutes=15, lateness=20, judge=evaluate)


def low_stock(
    stock: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> HistoryRule:
    """Alert the first time sales take a product below a given fraction of its opening stock."""

    def is_low_stock(sold_col: str) -> str:
        remaining_share = f"try_divide(current_stock - {sold_col}, current_stock)"
        return f"({remaining_share} < {double(limits.low_stock_share)})"

    def evaluate(totals_df: DataFrame) -> DataFrame:
        return totals_df.join(
            stock.where("current_stock > 0"), "stock_code"
        ).selectExpr(
            "stock_code",
            "window_start",
            "window_end",
            "current_stock",
            "earlier_quantity + quantity AS sold_quantity",
            "current_stock - sold_quantity AS remaining_stock",
            f"{is_low_stock('sold_quantity')} AND {is_low_stock('earlier_peak')} IS NOT TRUE AS raised",
        )

    return HistoryRule("low_stock", minutes=30, lateness=30, judge=evaluate)


def _compute_batch_running_totals(sales_df: DataFrame) -> DataFrame:
    history_cols = named_columns(
        earlier_quantity=f"coalesce(sum(quantity) {_PRECEDING_ROWS_WINDOW}, 0)",
        earlier_windows=f"count(*) {_PRECEDING_ROWS_WINDOW}",
    )
    return (
        sales_df.groupBy("stock_code", "start")
        .agg(*named_columns(quantity="sum(quantity)"))
        .select("*", *history_cols)
        .select(
            "*",
            *named_columns(
                earlier_peak=f"max(earlier_quantity + quantity) {_PRECEDING_ROWS_WINDOW}"
            ),
        )
    )
