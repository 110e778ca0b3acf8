"""Forecast each customer's posted spend.

The forecast is purchases per day * spend per purchase * horizon in days. Both rates are credibility
estimates: the customer's observed value is shrunk towards a population prior, which is weighted as a
fixed number of pseudo-observations. The prior weights are tuned on a backtest that uses only data from
before the cutoff.

Sums across customers use decimals. Unlike floating-point sums they do not depend on row order, so
fitting is deterministic.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import to_money_or_zero
from tidemark.functions.ranges import extent
from tidemark.functions.times import (
    DAY,
    MICROSECOND,
    timestamp_literal,
    micros_between,
    to_micros,
)
from tidemark.operators.reports import filter_posted
from tidemark.session import cached

# Candidate prior weights for the backtest's grid search.
PRIOR_DAYS_GRID = (15.0, 30.0, 60.0, 120.0)
PRIOR_PURCHASES_GRID = (0.25, 1.0, 4.0, 16.0)

SPEND_MODEL_SCHEMA = (
    "typical_rate double, typical_usd double, prior_days double, prior_purchases double"
)


@dataclass(frozen=True)
class SpendModel:
    """Prior means and weights for purchases per day and spend per purchase."""

    typical_rate: float
    typical_usd: float
    prior_days: float
    prior_purchases: float

    def predict(self, horizon: timedelta) -> Column:
        """Return the expected spend over ``horizon`` as an expression on :func:`customer_history` columns."""
        repeat_purchases = F.col("purchases") - 1
        prior_repeat_purchases = self.typical_rate * self.prior_days
        purchase_rate = (repeat_purchases + prior_repeat_purchases) / (
            F.col("days_known") + self.prior_days
        )
        spend = (
            F.col("past_usd").cast("double") + self.typical_usd * self.prior_purchases
        )
        return (
            purchase_rate
            * (horizon / DAY)
            * spend
            / (F.col("purchases") + self.prior_purchases)
        )


def customer_history(
    txns: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Return features as of ``cutoff`` and the ``actual_usd`` label for customers with an earlier posted purchase."""
    txn_ts = F.col("txn_ts")
    amount = F.col("amount_usd")
    is_before_cutoff = txn_ts < timestamp_literal(cutoff)
    return (
        filter_posted(txns)
        .filter(txn_ts < timestamp_literal(cutoff + horizon))
        .groupBy("customer_id")
        .agg(
            F.count_if(is_before_cutoff).alias("purchases"),
            (
                micros_between(F.min(txn_ts), timestamp_literal(cutoff))
                / (DAY // MICROSECOND)
            ).alias("days_known"),
            to_money_or_zero(F.sum(F.when(is_before_cutoff, amount))).alias("past_usd"),
            to_money_or_zero(F.sum(F.when(~is_before_cutoff, amount))).alias(
                "actual_usd"
            ),
        )
        .filter(F.col("purchases") > 0)
    )


def fit_spend_model(
    txns: DataFrame, cutoff: datetime, horizon: timedelta
) -> SpendModel:
    """Fit a model on the rows before ``cutoff``, holding out their last ``horizon`` for backtesting.

    The holdout period is capped at half of the available history.
    """
    if time_bounds := extent(
        filter_posted(txns).filter(F.col("txn_ts") < timestamp_literal(cutoff)),
        "txn_ts",
    ):
        horizon = min(horizon, (to_micros(cutoff) - time_bounds[0]) // 2 * MICROSECOND)
    with cached(customer_history(txns, cutoff - horizon, horizon)) as backtest:
        typical_rate, typical_usd = _estimate_prior_means(backtest)
        param_grid = product(PRIOR_DAYS_GRID, PRIOR_PURCHASES_GRID)
        candidates = [
            SpendModel(typical_rate, typical_usd, *weights) for weights in param_grid
        ]
        actual = _signed_sqrt(F.col("actual_usd").cast("double"))
        mae_exprs = (
            _exact_mean(F.abs(_signed_sqrt(model.predict(horizon)) - actual))
            for model in candidates
        )
        errors = backtest.agg(*mae_exprs).first()
    return candidates[errors.index(min(errors))]


def _estimate_prior_means(history: DataFrame) -> tuple[float, float]:
    """Estimate the priors on a square-root scale to dampen outliers such as guest accounts and mistyped amounts."""
    mean_sqrt_repeats, mean_days_known, mean_sqrt_usd = history.agg(
        _exact_mean(_signed_sqrt(F.col("purchases") - 1)),
        _exact_mean(F.col("days_known")),
        _exact_mean(
            _signed_sqrt(F.col("past_usd").cast("double") / F.col("purchases"))
        ),
    ).first()
    return mean_sqrt_repeats**2 / max(mean_days_known, 1.0), mean_sqrt_usd * abs(
        mean_sqrt_usd
    )


def _signed_sqrt(value: Column) -> Column:
    return F.signum(value) * F.sqrt(F.abs(value))


def _exact_mean(value: Column) -> Column:
    return F.zeroifnull(F.avg(value.cast("decimal(24,6)"))).cast("double")
