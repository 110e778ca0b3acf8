"""Streaming jobs that incrementally update reports."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.numbers import to_money
from tidemark.functions.times import MINUTE
from tidemark.operators.totals import StoredSummary
from tidemark.plans.streams.feeding import LandingZone, feed
from tidemark.plans.workspace import Workspace
from tidemark.schemas import RECORDED_TRANSACTION_SCHEMA
from tidemark.streaming import reports


def stream_daily_volume(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Update daily volume as transactions arrive, and return the stored report."""
    ws = Workspace(spark, input_dir, lake_dir)
    report_table = ws.lake.open_table(
        "reports.daily_volume", reports.DAILY_VOLUME_SCHEMA
    )
    feed(
        ws,
        "shop_txns",
        landing,
        reports.publish_daily_volume,
        report_table,
        columns=("txn_ts", "amount_usd"),
    )
    return report_table.read().withColumn("gross_usd", to_money("gross_usd"))


def stream_top_merchants(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Publish the top ten merchants after each micro-batch of transactions, and return the latest ranking."""
    ws = Workspace(spark, input_dir, lake_dir)
    totals = StoredSummary.open(
        ws.lake,
        "reports.merchant_totals",
        reports.MERCHANT_TOTALS,
        RECORDED_TRANSACTION_SCHEMA,
    )
    ranking = ws.lake.open_table(
        "reports.top_merchants", reports.MERCHANT_RANKING_SCHEMA
    )
    feed(
        ws,
        "shop_txns",
        landing,
        reports.publish_top_merchants,
        totals,
        ranking,
        columns=("merchant", "amount_usd"),
    )
    return (
        ranking.read().withColumn("gross_usd", to_money("gross_usd")).orderBy("place")
    )


def stream_customer_ltv(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Update customer lifetime value as transactions arrive, and return the stored report."""
    ws = Workspace(spark, input_dir, lake_dir)
    summary = reports.lifetime_value(ws.read("shop_customers"))
    report = StoredSummary.open(
        ws.lake, "reports.running_customer_ltv", summary, RECORDED_TRANSACTION_SCHEMA
    )
    columns = ("txn_id", "customer_id", "amount_usd", "status")
    feed(ws, "shop_txns", landing, reports.summarize_stream, report, columns=columns)
    return report.read()


def stream_closed_windows(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Maintain per-minute totals, separately counting late rows committed over two minutes after their window ends."""
    ws = Workspace(spark, input_dir, lake_dir)
    summary = reports.closed_windows(MINUTE, lateness=2 * MINUTE)
    totals = StoredSummary.open(
        ws.lake, "reports.minute_totals", summary, RECORDED_TRANSACTION_SCHEMA
    )
    feed(
        ws,
        "shop_txns",
        landing,
        reports.summarize_stream,
        totals,
        columns=("txn_ts", "amount_usd"),
    )
    return totals.read()
