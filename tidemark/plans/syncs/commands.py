"""Sync jobs that apply a custom transformation to each newly closed range."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import DAY, HOUR, MINUTE, window_start
from tidemark.operators.reports import volume_by
from tidemark.plans.workspace import Workspace
from tidemark.sync import FunctionCommand, SqlCommand, Sync, TimeWindows

POSTED_WITH_CUSTOMER_SQL = """
    SELECT t.txn_id, t.customer_id, t.txn_ts, t.amount_usd,
           c.name AS customer_name, c.country AS customer_country
    FROM {source} t
    JOIN {customers} c ON c.customer_id = t.customer_id
    WHERE t.status = 'POSTED' AND t.txn_ts >= :lo AND t.txn_ts < :hi
"""


def hourly_category_totals(txns: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Aggregate volume by hour and category. An hourly sync's ranges end on the hour, so each total is final."""
    return volume_by(
        txns, window_start("txn_ts", HOUR).alias("window_start"), "category"
    )


def custom_command_rollup(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    command: Callable[
        [DataFrame, datetime, datetime], DataFrame
    ] = hourly_category_totals,
) -> DataFrame:
    """Build an hourly summary by appending the totals of each newly closed range, and return it."""
    ws = Workspace(spark, input_dir, lake_dir)
    sync = Sync(
        name="hourly_totals",
        source=ws.source("shop_txns"),
        target="shop.hourly_totals",
        cursor=TimeWindows("txn_ts", "1 hour"),
        command=FunctionCommand.of(command),
        time_column="window_start",
    )
    sync_manager = ws.open_syncs()
    summary_table = sync_manager.declare(sync, ws.now - 30 * DAY)
    for as_of in (ws.now - DAY, ws.now):
        sync_manager.run(sync.name, as_of)
    return summary_table.read()


def custom_command_enrich(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    command: str = POSTED_WITH_CUSTOMER_SQL,
) -> DataFrame:
    """Append each closed range's posted transactions, enriched with customer details by a stored SQL command.

    Spark broadcasts the customer table while its files are small. Otherwise it uses a shuffle join and
    splits partitions skewed by hot keys such as the guest account.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    sync = Sync(
        name="posted_with_customer",
        source=ws.source("shop_txns"),
        target="shop.posted_with_customer",
        cursor=TimeWindows("txn_ts", "1 minute"),
        command=SqlCommand(command, tables={"customers": ws.source("shop_customers")}),
        run_column="run_no",
    )
    sync_manager = ws.open_syncs()
    target = sync_manager.declare(sync, ws.now - DAY)
    for as_of in (ws.now - 3 * MINUTE, ws.now):
        sync_manager.run(sync.name, as_of)
    return target.read()
