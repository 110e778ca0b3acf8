"""Reporting jobs that load operational tables into the lake and query them through a read-only link."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import OutOfSyncError
from tidemark.functions.times import HOUR, MINUTE, floor_time
from tidemark.lake import Lake, Step
from tidemark.operators import reports
from tidemark.operators.reconcile import compare_counts
from tidemark.operators.validation import REJECTED_REQUEST_SCHEMA, append_requests
from tidemark.plans.workspace import (
    CUSTOMER_TABLE,
    STORE_TXN_TABLE,
    TXN_SYNC,
    TXN_TABLE,
    Workspace,
)
from tidemark.schemas import NON_NULL_TRANSACTION_SCHEMA
from tidemark.session import materialize, create_scratch_folder
from tidemark.sources import LakeSource
from tidemark.sync import TimeWindows

log = logging.getLogger(__name__)

MERCHANT_VOLUME_SQL = """
    SELECT merchant, count(*) AS txns, sum(amount_usd) AS gross_usd
    FROM {txns}
    WHERE txn_ts >= :lo AND txn_ts < :hi
    GROUP BY merchant
"""


def source_to_customer_ltv(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the lake, reconcile row counts with the source, and report customer lifetime value through a link.

    The job recreates its sync and tables, so it is safe to rerun on the same ``lake_dir``. The
    report is also saved there as ``reports.customer_ltv``.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    sync_manager = ws.open_syncs()
    sync_manager.drop(TXN_SYNC)
    ws.lake.create_shadow(TXN_TABLE, ws.source_txns(), "txn_ts", replace=True)
    target = sync_manager.declare(ws.txn_sync(), ws.now)
    ws.store_customers()

    counts = compare_counts(
        ws.source_txns(), target.read(), "txn_ts", ws.closed_until
    ).first()
    if not counts.closed_match:
        raise OutOfSyncError(
            f"the backfill does not match its source: {counts.asDict()}"
        )

    with ws.new_link() as link:
        spend_df = reports.spend_by_customer_name(
            link.table(TXN_TABLE), link.table(CUSTOMER_TABLE)
        )
        report_table = ws.lake.store("reports.customer_ltv", spend_df)
    return reports.rank_by_lifetime_value(report_table.read())


def link_and_report(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, days: int = 14
) -> DataFrame:
    """Link the lake read-only and return the union of four reports, labelled by the ``report`` column."""
    ws = Workspace(spark, input_dir, lake_dir)
    ws.copy_of_lake_txns()
    ws.store_customers()
    with ws.new_link() as link:
        for name in link.tables():
            link.refresh(name)
            log.info("linked %s as %s", name, link.view_name(name))
        txns_df = link.table(TXN_TABLE)
        customers_df = link.table(CUSTOMER_TABLE)
        daily_df = reports.daily_volume(link.newest_days(TXN_TABLE, days), days)
        daily_df = daily_df.withColumn("txn_date", F.col("txn_date").cast("string"))
        ltv_df = reports.cast_lifetime_value(
            reports.spend_by_customer_name(txns_df, customers_df)
        )
        report_dfs = {
            "row_count": reports.row_count(txns_df).toDF("txns"),
            "daily_volume": daily_df.toDF("label", "txns", "total_usd"),
            "top_merchants": reports.top_merchants(txns_df).toDF(
                "label", "txns", "total_usd"
            ),
            "customer_ltv": ltv_df.toDF("country", "label", "txns", "total_usd"),
        }
        labelled_dfs = (
            df.withColumn("report", F.lit(name)) for name, df in report_dfs.items()
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
        )
        return materialize(
            combined_df.select("report", "label", "country", "txns", "total_usd")
        )


def linked_sql_time_range(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    sql: str = MERCHANT_VOLUME_SQL,
    range_hours: Sequence[int] = (1, 24, 720),
) -> DataFrame:
    """Run ad hoc SQL through the link for each lookback in ``range_hours``, with date partition pruning.

    In ``sql``, ``{txns}`` is replaced by the linked view's name, and ``:lo`` and ``:hi`` are the range bounds.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    ws.copy_of_lake_txns()
    hi = floor_time(ws.latest("lake_txns", "txn_ts"), MINUTE)
    with ws.new_link() as link:
        query = sql.replace("{txns}", link.view_name(TXN_TABLE))
        result_dfs = [
            link.sql(query, {"lo": hi - hours * HOUR, "hi": hi}).select(
                F.lit(hours).alias("range_hours"), "*"
            )
            for hours in range_hours
        ]
    return reduce(DataFrame.unionByName, result_dfs)


def live_append_freshness(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Insert valid inbox requests into the source, sync, refresh the link, and return the lake's latest rows.

    Rows are inserted into a scratch copy of the source, so the input is not modified.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    scratch_lake = Lake(spark, create_scratch_folder(spark))
    source = scratch_lake.create_table(
        STORE_TXN_TABLE, NON_NULL_TRANSACTION_SCHEMA, "txn_ts", rows=ws.source_txns()
    )
    rejected_table = scratch_lake.create_table(
        "shop.rejected_requests", REJECTED_REQUEST_SCHEMA
    )
    sync_manager = ws.open_syncs()
    # If the earliest row is not yet due to be synced, starting from it would skip inserts with earlier timestamps.
    cursor = TimeWindows(
        "txn_ts", start=min({*source.snapshot().days, ws.now.date()}).isoformat()
    )
    sync_manager.declare(
        ws.txn_sync(
            source=LakeSource(scratch_lake.location, source.name), cursor=cursor
        ),
        ws.now,
    )
    with ws.new_link(refresh_seconds=None) as link:
        append_requests(source, ws.read("txn_inbox"), rejected_table, Step("inbox", 1))
        sync_manager.run(TXN_SYNC, ws.latest("txn_inbox", "received_at") + MINUTE)
        link.refresh(TXN_TABLE)
        return reports.latest_transactions(link.newest_days(TXN_TABLE, count), count)
