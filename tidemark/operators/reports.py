"""Business reports on transactions.

Amounts are summed without currency conversion, and only the lifetime value reports filter by status.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import find_hot_keys, skew_aware_join
from tidemark.functions.numbers import (
    AUDIT_PRECISION,
    REPORT_PRECISION,
    to_money,
    to_money_or_zero,
)
from tidemark.functions.ranges import filter_by_range
from tidemark.functions.times import utc_date
from tidemark.lake import Snapshot
from tidemark.lake.upkeep import get_disk_usage
from tidemark.schemas import POSTED, TXN_COLUMNS


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def summarize_load(snapshot: Snapshot) -> DataFrame:
    """Return one row with a snapshot's transaction count, earliest and latest UTC dates, and size on disk."""
    summary = snapshot.read().agg(
        F.count("*").alias("total_rows"),
        utc_date(F.min("txn_ts")).alias("earliest"),
        utc_date(F.max("txn_ts")).alias("latest"),
    )
    return summary.withColumn(
        "size_on_disk", get_disk_usage(snapshot).select("size_pretty").scalar()
    )


def volume_by(txns: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Return the transaction count and gross amount per group."""
    return txns.groupBy(*group_columns).agg(
        F.count("*").alias("txns"), F.sum("amount_usd").alias("gross_usd")
    )


def volume_by_day(txns: DataFrame) -> DataFrame:
    """Return the transaction volume for each UTC date that has rows."""
    return volume_by(txns, utc_date("txn_ts").alias("txn_date"))


def daily_volume(
    txns: DataFrame, days: int = 14, precision: int = REPORT_PRECISION
) -> DataFrame:
    """Return the transaction volume for the latest ``days`` UTC dates that have rows, newest first."""
    recent_volume = (
        volume_by_day(txns).orderBy(F.desc_nulls_last("txn_date")).limit(days)
    )
    return recent_volume.withColumn("gross_usd", to_money("gross_usd", precision))


def merchant_sort_order() -> list[Column]:
    """Return the merchant sort order: gross amount descending, then name ascending to break ties."""
    return [F.desc_nulls_last("gross_usd"), F.asc_nulls_last("merchant")]


def top_merchants(
    txns: DataFrame, count: int = 10, precision: int = REPORT_PRECISION
) -> DataFrame:
    """Return the top ``count`` merchants by gross amount. Different spellings of a name count as separate merchants."""
    top_volume = (
        volume_by(txns, "merchant").orderBy(*merchant_sort_order()).limit(count)
    )
    return top_volume.withColumn("gross_usd", to_money("gross_usd", precision))


def latest_transactions(txns: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` transactions, sorting on every column so the result is deterministic.

    A first pass scans only the timestamp column to find the earliest qualifying timestamp. Full rows are
    then read only from files with data at or after that timestamp.
    """
    latest_timestamps = (
        txns.select("txn_ts").orderBy(F.desc_nulls_last("txn_ts")).limit(count)
    )
    non_null_count, min_micros = latest_timestamps.agg(
        F.count("txn_ts"), F.unix_micros(F.min("txn_ts"))
    ).first()
    if non_null_count == count:
        txns = filter_by_range(txns, "txn_ts", min_micros, None)
    sort_columns = ("txn_ts", "txn_id")
    tiebreakers = (
        F.asc_nulls_last(name) for name in TXN_COLUMNS if name not in sort_columns
    )
    return (
        txns.select(*TXN_COLUMNS)
        .orderBy(*map(F.desc_nulls_last, sort_columns), *tiebreakers)
        .limit(count)
    )


def filter_posted(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col("status") == POSTED)


class CustomerDimension(NamedTuple):
    """Customer row counts by ID, country and name (``counted``), and the skewed customer IDs (``hot_ids``)."""

    counted: DataFrame
    hot_ids: list[int]

    @classmethod
    def of(cls, customers: DataFrame) -> Self:
        valid_customers = customers.filter(F.isnotnull("customer_id"))
        customer_counts = valid_customers.groupBy("customer_id", "country", "name").agg(
            F.count("*").alias("copies")
        )
        return cls(customer_counts, find_hot_keys(valid_customers, ["customer_id"]))

    def spend_of(self, txns: DataFrame) -> DataFrame:
        aggregates = F.count("txn_id").alias("ids"), F.sum("amount_usd").alias("usd")
        spend = filter_posted(txns).groupBy("customer_id").agg(*aggregates)
        return (
            skew_aware_join(self.counted, spend, ["customer_id"], "inner", self.hot_ids)
            .groupBy("country", F.col("name").alias("customer_name"))
            .agg(
                F.sum(F.col("ids") * F.col("copies")).alias("num_txns"),
                F.sum(F.col("usd") * F.col("copies")).alias("lifetime_txn_usd"),
            )
        )


def spend_by_customer_name(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Return posted spend by customer country and name, counting each transaction once per matching customer row.

    To avoid join fan-out, both sides are pre-aggregated and their totals multiplied, so even a guest
    account with a third of all transactions enters the join as a single row.
    """
    return CustomerDimension.of(customers).spend_of(txns)


def cast_lifetime_value(
    spend: DataFrame, precision: int = REPORT_PRECISION
) -> DataFrame:
    """Cast lifetime spend to the report's decimal type."""
    return spend.withColumn("lifetime_txn_usd", to_money("lifetime_txn_usd", precision))


def rank_by_lifetime_value(
    spend: DataFrame, precision: int = REPORT_PRECISION
) -> DataFrame:
    """Sort by lifetime value descending. Breaking ties by country and name also spreads equal totals across tasks."""
    order = (
        F.desc_nulls_last("lifetime_txn_usd"),
        F.asc_nulls_last("country"),
        F.asc_nulls_last("customer_name"),
    )
    return cast_lifetime_value(spend, precision).orderBy(*order)


def customer_ltv(
    txns: DataFrame, customers: DataFrame, precision: int = REPORT_PRECISION
) -> DataFrame:
    """Return lifetime posted spend by customer country and name. Customers who share both are combined."""
    return rank_by_lifetime_value(spend_by_customer_name(txns, customers), precision)


def unmatched_spend(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the buyers with missing or duplicate customer rows, and the resulting error in total lifetime value."""
    customer_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("customer_rows")
    )
    return (
        volume_by(filter_posted(txns), "customer_id")
        .join(customer_counts, "customer_id", "left")
        .fillna(0, "customer_rows")
        .filter(F.col("customer_rows") != 1)
        .select(
            "customer_id",
            "customer_rows",
            "txns",
            to_money_or_zero("gross_usd").alias("posted_usd"),
        )
        .withColumn(
            "report_error_usd",
            to_money(F.expr("posted_usd * (customer_rows - 1)"), AUDIT_PRECISION),
        )
    )
