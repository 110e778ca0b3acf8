"""Reports that are updated incrementally from a transaction stream.

For low-cardinality keys such as dates, totals are kept in Spark's state store and each batch overwrites
the whole report. For high-cardinality keys such as merchants, customers or minutes, each batch merges its
totals into a stored summary, updating only the affected groups. Late rows always update their group.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.numbers import to_money_or_zero
from tidemark.functions.times import shift_timestamp, window_start
from tidemark.lake import LakeTable, Step
from tidemark.operators import reports
from tidemark.operators.totals import StoredSummary, Summary
from tidemark.session import materialize
from tidemark.streaming.runner import Schedule, start

# Store totals as wider decimals so that a temporary overflow of the report's type does not fail the stream.
DAILY_VOLUME_SCHEMA = "txn_date date, txns bigint, gross_usd decimal(20,2)"
MERCHANT_RANKING_SCHEMA = (
    "merchant string, place int, txns bigint, gross_usd decimal(20,2)"
)

MERCHANT_TOTALS = Summary(
    ["merchant"],
    lambda txns: reports.volume_by(txns, "merchant"),
    lambda totals: totals,
)


def publish_daily_volume(
    txns: DataFrame, report: LakeTable, schedule: Schedule
) -> StreamingQuery:
    """Overwrite ``report`` after each batch with the transaction volume per UTC date."""
    return start(
        reports.volume_by_day(txns), schedule, report.overwrite, output_mode="complete"
    )


def publish_top_merchants(
    txns: DataFrame,
    totals: StoredSummary,
    ranking: LakeTable,
    schedule: Schedule,
    count: int = 10,
) -> StreamingQuery:
    """Merge each batch into the stored ``MERCHANT_TOTALS`` and overwrite ``ranking`` with the top merchants.

    Totals are kept for all merchants, since refunds can drop one out of the top ``count`` and promote another.
    """

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        totals.update(batch_df, step=step)
        sort_order = reports.merchant_sort_order()
        top_merchants = totals.read().orderBy(*sort_order).limit(count)
        ranking.overwrite(
            top_merchants.withColumn(
                "place", F.row_number().over(Window.orderBy(*sort_order))
            ),
            step,
        )

    return start(txns, schedule, write_batch)


def summarize_stream(
    rows: DataFrame, summary: StoredSummary, schedule: Schedule
) -> StreamingQuery:
    """Merge each batch into a stored summary exactly once."""
    return start(
        rows, schedule, lambda batch_df, step: summary.update(batch_df, step=step)
    )


def lifetime_value(customers: DataFrame) -> Summary:
    """Build the lifetime value summary for a static customer dimension.

    Each batch is pre-aggregated to one row per customer before the dimension join, which a direct
    stream-static join could not do. The dimension is read and materialized once.
    """
    customer_dim = reports.CustomerDimension.of(customers)
    customer_dim = customer_dim._replace(counted=materialize(customer_dim.counted))

    def aggregate(txns: DataFrame) -> DataFrame:
        # The batch counter keeps a group in the summary even when its count and sum are both zero.
        return customer_dim.spend_of(txns).withColumn("batches", F.lit(1).cast("long"))

    def finalize(totals: DataFrame) -> DataFrame:
        return reports.rank_by_lifetime_value(totals.drop("batches"))

    return Summary(["country", "customer_name"], aggregate, finalize)


def closed_windows(interval: timedelta, lateness: timedelta) -> Summary:
    """Build a summary of totals per closed window, counting rows that missed the deadline separately.

    The deadline is the window end plus ``lateness``, and a window closes once any row is committed
    at or after it. Each row's own commit time determines whether it is late. With a streaming watermark,
    that would depend on which batch the row arrived in, and late rows would be dropped without being counted.
    """
    window_start_col = F.col("window_start")
    deadline = shift_timestamp(window_start_col, interval + lateness)

    def aggregate(txns: DataFrame) -> DataFrame:
        is_on_time = F.col("committed_at") <= deadline
        return (
            txns.withColumn("window_start", window_start("txn_ts", interval))
            .groupBy(window_start_col)
            .agg(
                F.count_if(is_on_time).alias("txns"),
                F.sum(F.when(is_on_time, F.col("amount_usd"))).alias("gross_usd"),
                F.count_if(~is_on_time).alias("late_txns"),
                F.max("committed_at").alias("last_commit"),
            )
        )

    def finalize(totals: DataFrame) -> DataFrame:
        closed_df = totals.filter(deadline <= totals.agg(F.max("last_commit")).scalar())
        return closed_df.select(
            window_start_col,
            "txns",
            to_money_or_zero("gross_usd").alias("gross_usd"),
            "late_txns",
        )

    return Summary(["window_start"], aggregate, finalize, maxima=["last_commit"])
