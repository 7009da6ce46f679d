"""Alert rules that evaluate each window independently.

A rule returns every group with a ``raised`` flag, not just the alerts. Later events can clear an
alert while its window is open, and that retraction must reach the sink table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.expressions import double, named_columns, text
from tillroll.settings import AlertThresholds
from tillroll.streaming.windows import (
    EVENT_COUNT,
    WindowedAggregate,
    preaggregate_events,
)
from tillroll.workspace import checkpoint

ALERT_DIMENSIONS = ("stock_code", "description", "customer_id", "country")
ALERT_KEYS = ("alert_type", "window_start", *ALERT_DIMENSIONS)
ALERT_COLUMNS = (
    "alert_type",
    "window_start",
    "alert_time",
    *ALERT_DIMENSIONS,
    "observed",
    "demand_increase",
    "message",
)

_PRODUCT_KEYS = ("stock_code", "description")

_DEMAND = WindowedAggregate(
    "demand",
    minutes=15,
    every=5,
    lateness=20,
    by=_PRODUCT_KEYS,
    measures={
        "current_quantity": "sum(quantity)",
        "avg_quantity": "avg(quantity)",
        "current_transactions": EVENT_COUNT,
        "demand_increase": "try_divide(current_quantity, avg_quantity) - 1",
    },
)

_SELL_RATE = WindowedAggregate(
    "sell_rate",
    minutes=30,
    every=30,
    lateness=30,
    by=_PRODUCT_KEYS,
    measures={
        "sold_quantity": "sum(quantity)",
        "hourly_sell_rate": "2D * sold_quantity",
    },
)

_PRICES = WindowedAggregate(
    "prices",
    minutes=20,
    every=20,
    lateness=30,
    by=_PRODUCT_KEYS,
    measures={
        "avg_price": "avg(unit_price)",
        "min_price": "min(unit_price)",
        "max_price": "max(unit_price)",
    },
)

_PURCHASES = WindowedAggregate(
    "purchases",
    minutes=60,
    every=60,
    lateness=60,
    by=("customer_id", "country"),
    measures={
        "hourly_spend": "sum(total_amount)",
        "hourly_transactions": EVENT_COUNT,
        "max_transaction": "max(total_amount)",
        "avg_transaction": "avg(total_amount)",
    },
)


@dataclass(frozen=True)
class AlertRule:
    """An alert condition on windowed metrics. ``observed`` names the metric to report."""

    alert_type: str
    aggregate: WindowedAggregate
    condition: str
    observed: str
    message: str
    enrich: Callable[[DataFrame], DataFrame] | None = None

    def check(self, events_df: DataFrame) -> DataFrame:
        """Return the metrics and ``raised`` flag for every window and group.

        ``alert_time`` is the window end rather than processing time, so reruns are deterministic.
        """
        metrics_df = self.aggregate.over(events_df)
        if self.enrich:
            metrics_df = self.enrich(metrics_df)
        alert_cols = named_columns(
            alert_type=text(self.alert_type),
            alert_time="window_end",
            message=text(self.message),
            raised=self.condition,
        )
        return metrics_df.select("*", *alert_cols).drop("window_end")

    def with_alert_columns(self, df: DataFrame) -> DataFrame:
        """Add any shared ``ALERT_COLUMNS`` that are missing from this rule's results."""
        defaults = dict.fromkeys(ALERT_DIMENSIONS, "string(NULL)") | {
            "demand_increase": "double(NULL)"
        }
        missing_cols = {
            name: expr for name, expr in defaults.items() if name not in df.columns
        }
        return df.select(
            "*", *named_columns(observed=f"double({self.observed})", **missing_cols)
        )

    def check_uniformly(self, events_df: DataFrame) -> DataFrame:
        """Evaluate the rule and select only ``ALERT_COLUMNS`` and ``raised``."""
        return self.with_alert_columns(self.check(events_df)).selectExpr(
            *ALERT_COLUMNS, "raised"
        )


def high_demand(limits: AlertThresholds = AlertThresholds()) -> AlertRule:
    """Alert when a product's 15-minute quantity exceeds a multiple of the window's mean order."""
    return AlertRule(
        "HIGH_DEMAND",
        _DEMAND,
        condition=f"current_quantity > {double(limits.high_demand_multiple)} * avg_quantity",
        observed="current_quantity",
        message="Product experiencing unusually high demand",
    )


def high_sell_rate(limits: AlertThresholds = AlertThresholds()) -> AlertRule:
    """Alert when a product's hourly sell rate exceeds the threshold, regardless of stock."""
    return AlertRule(
        "HIGH_SELL_RATE",
        _SELL_RATE,
        condition=f"hourly_sell_rate > {double(limits.hourly_sell_rate)}",
        observed="hourly_sell_rate",
        message="Product selling at high rate - check inventory",
    )


def stock_out_risk(
    stock: DataFrame, limits: AlertThresholds = AlertThresholds()
) -> AlertRule:
    """Alert when a product's ``current_stock`` would soon run out at its current sell rate."""

    def with_stock(rates_df: DataFrame) -> DataFrame:
        hours = named_columns(
            hours_to_stock_out="try_divide(current_stock, hourly_sell_rate)"
        )
        return rates_df.join(stock, "stock_code").select(
            *rates_df.columns, "current_stock", *hours
        )

    return AlertRule(
        "STOCK_OUT_RISK",
        _SELL_RATE,
        condition=f"hours_to_stock_out < {double(limits.stock_out_hours)}",
        observed="hours_to_stock_out",
        message="Stock will not last at the current rate",
        enrich=with_stock,
    )


def price_anomaly(limits: AlertThresholds = AlertThresholds()) -> AlertRule:
    """Alert when a product's price is outside a symmetric band around its 20-minute mean."""
    upper = double(limits.price_spike_multiple)
    lower = double(2 - limits.price_spike_multiple)
    return AlertRule(
        "PRICE_ANOMALY",
        _PRICES,
        condition=f"max_price > {upper} * avg_price OR min_price < {lower} * avg_price",
        observed="avg_price",
        message="Unusual price variation detected",
    )


def suspicious_activity(limits: AlertThresholds = AlertThresholds()) -> AlertRule:
    """Alert when a customer's largest purchase, purchase count or spend in an hour is too high."""
    return AlertRule(
        "SUSPICIOUS_ACTIVITY",
        _PURCHASES,
        condition=f"""max_transaction > {double(limits.purchase_multiple)} * avg_transaction
            OR hourly_transactions > {double(limits.hourly_purchases)}
            OR hourly_spend > {double(limits.hourly_spend)}""",
        observed="hourly_spend",
        message="Unusual customer activity detected",
    )


def build_alert_rules(
    limits: AlertThresholds = AlertThresholds(), stock: DataFrame | None = None
) -> list[AlertRule]:
    """Build the four event-only rules, plus the stock-out rule if ``stock`` is provided."""
    rule_factories = (high_demand, high_sell_rate, price_anomaly, suspicious_activity)
    rules = [factory(limits) for factory in rule_factories]
    return rules if stock is None else [*rules, stock_out_risk(stock, limits)]


def evaluate_alert_rules(events_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Evaluate the rules in batch mode and return the raised alerts with ``ALERT_COLUMNS``.

    Events are scanned once for all product rules and once for all customer rules.
    """
    result_dfs = []
    for group_keys in dict.fromkeys(rule.aggregate.by for rule in rules):
        group_rules = [rule for rule in rules if rule.aggregate.by == group_keys]
        preagg_df, aggregates = preaggregate_events(
            [rule.aggregate for rule in group_rules], events_df
        )
        preagg_df = checkpoint(preagg_df) if len(group_rules) > 1 else preagg_df
        result_dfs += [
            replace(rule, aggregate=aggregate).check_uniformly(preagg_df)
            for rule, aggregate in zip(group_rules, aggregates)
        ]
    return reduce(DataFrame.unionByName, result_dfs).filter("raised").drop("raised")
