"""Jobs that analyze historical source data to help tune sync settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import tuning
from tidemark.plans.workspace import Workspace


def interval_choice(
    spark: SparkSession,
    input_dir: str,
    intervals_seconds: Sequence[int] = (60, 300, 3600),
) -> DataFrame:
    """Compare sync intervals on historical source data, to trade off freshness against the number of writes."""
    return tuning.compare_intervals(
        Workspace(spark, input_dir).read("shop_txns"), intervals_seconds
    )


def late_rows_missed(spark: SparkSession, input_dir: str) -> DataFrame:
    """List rows that arrive after their one-minute window, and whether waiting for open writes captures them."""
    return tuning.find_late_rows(Workspace(spark, input_dir).read("shop_txns"))


def lateness_choice(
    spark: SparkSession,
    input_dir: str,
    allowances_seconds: Sequence[int] = (0, 60, 120, 300, 3600, 86400),
) -> DataFrame:
    """Compute the row count and USD amount a one-minute sync would miss at each allowed-lateness threshold."""
    return tuning.compare_allowed_lateness(
        Workspace(spark, input_dir).read("shop_txns"), allowances_seconds
    )


def approx_arrival_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles by month, to help choose the allowed lateness."""
    return tuning.arrival_delays(Workspace(spark, input_dir).read("shop_txns"))


def reload_horizon(
    spark: SparkSession,
    input_dir: str,
    horizons_days: Sequence[int] = (1, 3, 7, 14, 30, 90),
) -> DataFrame:
    """Count the updates and deletes that a rolling reload would cover or miss at each horizon."""
    workspace = Workspace(spark, input_dir)
    return tuning.reload_coverage(
        workspace.read("txn_changes"), workspace.read("lake_txns"), horizons_days
    )
