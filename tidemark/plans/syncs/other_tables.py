"""Sync jobs for source tables other than transactions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import (
    DAY,
    floor_time,
    timestamp_literal,
    get_max_timestamp,
    parse_interval,
    convert_ntz_to_utc,
)
from tidemark.operators.reconcile import reconcile_row_counts
from tidemark.plans.workspace import Workspace
from tidemark.schemas import TXN_COLUMNS
from tidemark.sync import RisingSequence, Sync, TimeWindows

SYNCED_TABLES = {
    "shop_txns": TimeWindows("txn_ts", "1 minute"),
    "events": TimeWindows("ts", "5 minutes"),
    "orders": TimeWindows("o_orderdate", "1 hour"),
    "lineitem": TimeWindows("l_shipdate", "1 hour"),
}


def sequence_append_sync(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append row versions exactly once, using their sequence number as the cursor, and return the target.

    The first two runs sync the rows written as of 14 and 7 days before the latest update.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    sync = Sync(
        name="txn_versions_to_lake",
        source=ws.source("txn_versions"),
        target="shop.txn_versions",
        cursor=RisingSequence("version_seq", written_column="updated_at"),
        columns=("version_seq", *TXN_COLUMNS),
        time_column="txn_ts",
        run_column="run_no",
    )
    latest_ts = ws.latest("txn_versions", "updated_at")
    sync_manager = ws.open_syncs()
    target = sync_manager.declare(sync, latest_ts - 14 * DAY)
    sync_manager.run(sync.name, latest_ts - 7 * DAY)
    sync_manager.run(sync.name)
    return target.read()


def event_log_sync(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sync the event log in five-minute windows, preserving the source columns, and return the target."""
    ws = Workspace(spark, input_dir, lake_dir)
    cursor = SYNCED_TABLES["events"]
    sync = Sync(
        "events_to_lake",
        ws.source("events"),
        "site.events",
        cursor,
        run_column="run_no",
    )
    latest_ts = ws.latest("events", cursor.column)
    sync_manager = ws.open_syncs()
    target = sync_manager.declare(sync, latest_ts - 10 * DAY)
    for as_of in (latest_ts - DAY, latest_ts):
        sync_manager.run(sync.name, as_of)
    return target.read()


def multi_table_sync(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sync four tables concurrently using shared control tables, and reconcile source and target row counts.

    Each sync runs twice: as of one day before its table's latest timestamp, then as of that timestamp.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    sync_manager = ws.open_syncs()
    source_dfs = {}
    max_times = {}
    for name, cursor in SYNCED_TABLES.items():
        source = ws.source(name)
        sync_manager.declare(
            Sync(name, source, f"mirror.{name}", cursor), backfill=False
        )
        source_dfs[name] = source.read(spark)
        max_times[name] = get_max_timestamp(source_dfs[name], cursor.column)
    sync_manager.run_all(
        {name: max_time and max_time - DAY for name, max_time in max_times.items()}
    )
    sync_manager.run_all(max_times)

    def reconcile_table(name: str) -> DataFrame:
        cursor = SYNCED_TABLES[name]
        target = ws.lake.table(f"mirror.{name}")
        closed_until = timestamp_literal(
            max_times[name]
            and floor_time(max_times[name], parse_interval(cursor.interval))
        )
        counts_df = reconcile_row_counts(
            convert_ntz_to_utc(source_dfs[name]),
            target.read(),
            cursor.column,
            closed_until,
        )
        return counts_df.select(F.lit(name).alias("source_table"), "*")

    return reduce(DataFrame.unionByName, map(reconcile_table, SYNCED_TABLES))
