"""Jobs that estimate active customer counts and forecast customer spend."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.frames import create_literal_df
from tidemark.functions.times import DAY
from tidemark.operators.activity import active_customers, summarize_days
from tidemark.operators.forecast import (
    SPEND_MODEL_SCHEMA,
    customer_history,
    fit_spend_model,
)
from tidemark.plans.workspace import Workspace


def approx_active_customers(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    trailing_days: int = 30,
) -> DataFrame:
    """Estimate distinct active customers for each date and its trailing window from stored daily sketches."""
    workspace = Workspace(spark, input_dir, lake_dir)
    summaries = workspace.lake.store(
        "shop.daily_customers", summarize_days(workspace.read("lake_txns"))
    )
    return active_customers(summaries.read(), trailing_days)


def customer_value_forecast(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, days: int = 90
) -> DataFrame:
    """Return each customer's predicted and actual posted spend for the last ``days`` days.

    That period is held out from training. The fitted model is stored as ``shop.spend_model``.
    """
    workspace = Workspace(spark, input_dir, lake_dir)
    txns = workspace.read("shop_txns")
    horizon = days * DAY
    cutoff = workspace.now - horizon
    model = fit_spend_model(txns, cutoff, horizon)
    workspace.lake.store(
        "shop.spend_model",
        create_literal_df(spark, [astuple(model)], SPEND_MODEL_SCHEMA),
    )
    return customer_history(txns, cutoff, horizon).select(
        "customer_id",
        "past_usd",
        "actual_usd",
        model.predict(horizon).alias("predicted_usd"),
    )
