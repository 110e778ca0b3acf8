"""Maintenance jobs for the store's tables: size reporting, compaction and teardown."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import create_literal_df
from tidemark.functions.times import MINUTE
from tidemark.lake import Snapshot
from tidemark.lake.upkeep import compact, get_disk_usage, count_files_per_day
from tidemark.operators.reports import row_count, volume_by_day
from tidemark.plans.workspace import STORE_TXN_TABLE, TXN_SYNC, Workspace
from tidemark.sources import LakeSource
from tidemark.sync.teardown import tear_down


def table_sizes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the lake copy, customers and change feed, and report row, file and byte counts for each table."""
    ws = Workspace(spark, input_dir, lake_dir)
    time_columns = {
        "lake_txns": "txn_ts",
        "shop_customers": None,
        "txn_changes": "changed_at",
    }
    size_dfs = []
    for name, time_column in time_columns.items():
        table = ws.lake.store(f"shop.{name}", ws.read(name), time_column)
        row_count_col = row_count(table.read()).scalar().alias("row_count")
        size_dfs.append(
            get_disk_usage(table.snapshot()).select(
                F.lit(name).alias("table_name"), row_count_col, "*"
            )
        )
    return reduce(DataFrame.unionByName, size_dfs)


def compact_synced_table(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compact the small files from four sync runs a minute apart, then run again to show the sync is unaffected.

    Returns the target's daily volume, with each date's file count before and after compaction.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    sync_manager = ws.open_syncs()
    target = sync_manager.declare(ws.txn_sync(), ws.now - 4 * MINUTE)
    for minutes_ago in (3, 2, 1):
        sync_manager.run(TXN_SYNC, ws.now - minutes_ago * MINUTE)
    snapshot_before = target.snapshot()
    compact(target)
    snapshot_after = target.snapshot()
    sync_manager.run(TXN_SYNC, ws.now)

    def get_file_counts(snapshot: Snapshot, count_column: str) -> DataFrame:
        return count_files_per_day(snapshot).toDF("txn_date", count_column)

    return (
        volume_by_day(target.read())
        .join(get_file_counts(snapshot_before, "files_before"), "txn_date", "left")
        .join(get_file_counts(snapshot_after, "files_after"), "txn_date", "left")
        .fillna(0, ["files_before", "files_after"])
    )


def teardown_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a scratch store, tear it down twice, and report which objects still exist.

    A table in another schema shows that the teardown is limited to the target schema.
    """
    ws = Workspace(spark, input_dir)
    lake, sync_manager = ws.lake, ws.open_syncs()
    source = lake.store(STORE_TXN_TABLE, ws.source_txns(), "txn_ts")
    tables = {
        "source": source,
        "customers": ws.store_customers(),
        "shadow": sync_manager.declare(
            ws.txn_sync(source=LakeSource(lake.location, source.name)), ws.now
        ),
    }
    link = ws.new_link().attach()
    tables["bystander"] = lake.store("archive.txns", ws.read("lake_txns"), "txn_ts")
    counts_before = {name: table.read().count() for name, table in tables.items()}

    for _ in range(2):
        tear_down(lake, "shop", [link])

    exists = {name: table.exists() for name, table in tables.items()}
    counts_after = {
        name: table.read().count() for name, table in tables.items() if exists[name]
    }
    exists |= {"sync": sync_manager.control.exists(TXN_SYNC), "link": link.exists()}
    return create_literal_df(
        spark,
        [
            (name, counts_before.get(name), exists[name], counts_after.get(name))
            for name in exists
        ],
        "object_name string, rows_before bigint, exists_after boolean, rows_after bigint",
    )
