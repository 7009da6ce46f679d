"""Backtest forecasts against a holdout of the most recent days."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.expressions import FLOAT_TOLERANCE, named_columns, text
from tillroll.operators.demand import active_histories
from tillroll.workspace import checkpoint, checkpoint_with_metrics

# Takes sales histories and ``horizon_days``, and returns a forecast DataFrame.
Forecaster = Callable[..., DataFrame]

_JOIN_KEYS = ["stock_code", "forecast_date"]
_FORECAST_COLUMNS = ["forecast_quantity", "lower_bound", "upper_bound"]


@dataclass(frozen=True)
class Holdout:
    """Checkpointed daily sales with the last ``days`` days, those after ``cutoff``, held out."""

    daily: DataFrame
    cutoff: str
    days: int

    @property
    def known(self) -> DataFrame:
        """The training data: sales on or before the cutoff."""
        return self.daily.filter(f"sale_date <= {self.cutoff}")

    def with_actuals(self, forecasts: DataFrame) -> DataFrame:
        """Join holdout-period forecasts to actuals and flag actuals within the forecast interval."""
        actuals = self.daily.filter(f"sale_date > {self.cutoff}")
        in_interval = f"actual_quantity BETWEEN lower_bound - {FLOAT_TOLERANCE} AND upper_bound + {FLOAT_TOLERANCE}"
        outcome_columns = named_columns(
            actual_quantity="coalesce(quantity, 0)", within_interval=in_interval
        )
        return (
            forecasts.filter(f"forecast_date > {self.cutoff}")
            .join(
                actuals.withColumnRenamed("sale_date", "forecast_date"),
                _JOIN_KEYS,
                "left",
            )
            .select(*forecasts.columns, *outcome_columns)
        )


def create_holdout(daily_sales: DataFrame, days: int = 30) -> Holdout:
    """Checkpoint daily sales and hold out the ``days`` days ending on the latest sale date."""
    checkpointed, metrics = checkpoint_with_metrics(
        daily_sales.select("stock_code", "sale_date", "quantity"),
        latest="max(unix_date(sale_date))",
    )
    return Holdout(
        checkpointed, f"date_from_unix_date({(metrics['latest'] or 0) - days})", days
    )


def forecast_against_actuals(holdout: Holdout, forecaster: Forecaster) -> DataFrame:
    """Forecast the products that were active at the cutoff and join their actual daily sales."""
    histories = active_histories(holdout.known)
    return holdout.with_actuals(forecaster(histories, horizon_days=holdout.days))


def compute_accuracy(
    backtest: DataFrame, by: Sequence[str] = ("stock_code", "strategy")
) -> DataFrame:
    """Compute totals, error metrics and interval coverage from forecasts joined to actuals."""
    return backtest.groupBy(*by).agg(
        *named_columns(
            compared_days="int(count(*))",
            actual_total="sum(actual_quantity)",
            forecast_total="sum(forecast_quantity)",
            mae="avg(abs(actual_quantity - forecast_quantity))",
            rmse="sqrt(avg(pow(actual_quantity - forecast_quantity, 2)))",
            coverage="count_if(within_interval) / count(*)",
        )
    )


def rank_forecasters(
    holdout: Holdout, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Return each model's accuracy per product; ``model_rank`` 1 has the lowest RMSE.

    Ranking by MAE would favour an all-zero forecast for products with intermittent demand.
    """
    histories = checkpoint(active_histories(holdout.known))
    forecasts = (
        forecaster(histories, horizon_days=holdout.days).select(
            *_JOIN_KEYS, *named_columns(model=text(model)), *_FORECAST_COLUMNS
        )
        for model, forecaster in forecasters.items()
    )
    backtest = holdout.with_actuals(reduce(DataFrame.unionByName, forecasts))
    rank = "row_number() OVER (PARTITION BY stock_code ORDER BY round(rmse, 9), model)"
    return compute_accuracy(backtest, by=["stock_code", "model"]).select(
        "*", *named_columns(model_rank=rank)
    )
