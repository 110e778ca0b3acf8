"""Daily and rolling active customer counts computed from daily pre-aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sketches import (
    merge_bucket_id,
    estimate_distinct_count,
    distinct_sketch,
)
from tidemark.functions.times import utc_date


def summarize_days(txns_df: DataFrame, *bounds: object) -> DataFrame:
    """Compute the row count and an HLL sketch of customers for each UTC date.

    Summaries for the same date are mergeable, so a sync can use this as its command and append the result
    for each range. The range's ``bounds`` are ignored.
    """
    return (
        txns_df.filter(F.isnotnull("txn_ts"))
        .groupBy(utc_date("txn_ts").alias("txn_date"), merge_bucket_id())
        .agg(
            F.count("*").alias("txns"),
            distinct_sketch("customer_id").alias("customers"),
        )
        .groupBy("txn_date")
        .agg(
            F.sum("txns").alias("txns"), F.hll_union_agg("customers").alias("customers")
        )
    )


def active_customers(summaries_df: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct customers for each date with data and for the ``trailing_days`` window ending on it.

    Each summary is exploded to every report date whose window includes it, which avoids rescanning transactions.
    """
    report_dates = F.sequence("txn_date", F.date_add("txn_date", trailing_days - 1))
    is_report_date = F.col("txn_date") == F.col("report_date")
    return (
        summaries_df.withColumn("report_date", F.explode(report_dates))
        .groupBy("report_date")
        .agg(
            F.sum(F.when(is_report_date, F.col("txns"))).alias("txns"),
            estimate_distinct_count(F.when(is_report_date, F.col("customers"))).alias(
                "day_customers"
            ),
            estimate_distinct_count("customers").alias("trailing_customers"),
        )
        .filter(F.isnotnull("txns"))
        .withColumnRenamed("report_date", "txn_date")
    )
