"""Business reports that read directly from the existing lake table."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reports
from tidemark.plans.workspace import Workspace


def row_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the lake's transactions, including duplicates, without reading any columns."""
    return reports.row_count(Workspace(spark, input_dir).read("lake_txns"))


def daily_volume(spark: SparkSession, input_dir: str, days: int = 14) -> DataFrame:
    """Return the transaction count and total amount for each of the latest ``days`` dates with data."""
    return reports.daily_volume(Workspace(spark, input_dir).read("lake_txns"), days)


def top_merchants(spark: SparkSession, input_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` merchants by gross volume."""
    return reports.top_merchants(Workspace(spark, input_dir).read("lake_txns"), count)


def customer_ltv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report lifetime posted spend by customer country and name, in descending order of spend."""
    workspace = Workspace(spark, input_dir)
    return reports.customer_ltv(
        workspace.read("lake_txns"), workspace.read("shop_customers")
    )


def latest_transactions(
    spark: SparkSession, input_dir: str, count: int = 5
) -> DataFrame:
    """Return the lake's latest ``count`` transactions as a data freshness check."""
    return reports.latest_transactions(
        Workspace(spark, input_dir).read("lake_txns"), count
    )
