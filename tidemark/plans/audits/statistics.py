"""Jobs that compute exact lake table statistics, or approximate them when that is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import statistics
from tidemark.plans.workspace import TXN_TABLE, Workspace


def table_statistics(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute and store each column's exact null count, distinct count, min and max."""
    workspace = Workspace(spark, input_dir, lake_dir)
    return workspace.lake.store(
        f"{TXN_TABLE}_stats", statistics.exact_statistics(workspace.read("lake_txns"))
    ).read()


def approx_column_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each column's distinct count in a single scan."""
    return statistics.estimate_distinct_counts(
        Workspace(spark, input_dir).read("lake_txns")
    )


def approx_amount_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the bounds of a 20-bucket equi-height histogram of amounts for each category."""
    bounds = statistics.histogram_bounds(
        Workspace(spark, input_dir).read("lake_txns"), "amount_usd", "category"
    )
    return bounds.withColumnRenamed("bound", "bound_usd")


def approx_common_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hot join keys: customers and merchants that account for at least 1% of the rows."""
    return statistics.common_values(
        Workspace(spark, input_dir).read("lake_txns"), ["customer_id", "merchant"]
    )
