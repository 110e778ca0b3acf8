"""Jobs that demonstrate a link's table discovery, read-only access and snapshot isolation on a scratch lake."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import UnsafeOperationError
from tidemark.functions.times import MINUTE
from tidemark.operators.merge import stage_merge
from tidemark.operators.reports import filter_posted
from tidemark.plans.workspace import TXN_SYNC, TXN_TABLE, Workspace
from tidemark.session import materialize, submit


def catalog_discovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Link a lake by its location alone and list its tables, including two created after linking."""
    ws = Workspace(spark, input_dir)
    ws.store_customers()
    txn_table = ws.copy_of_lake_txns()
    with ws.new_link(refresh_seconds=None) as link:
        initial_tables = link.tables()
        ws.lake.store("ops.run_log", ws.read("sync_runs"), "started_at")
        ws.lake.create_shadow("shop.txns_next", txn_table.read(), "txn_ts")
        link.refresh()

        def describe_table(name: str) -> DataFrame:
            schema_name, table_name = name.split(".")
            df = link.table(name)
            return df.agg(
                F.lit(schema_name).alias("schema_name"),
                F.lit(table_name).alias("table_name"),
                F.lit(",".join(df.columns)).alias("column_names"),
                F.count("*").alias("row_count"),
                F.lit(name in initial_tables).alias("listed_at_link"),
            )

        return materialize(
            reduce(DataFrame.unionByName, map(describe_table, link.tables()))
        )


def read_only_link(spark: SparkSession, input_dir: str) -> DataFrame:
    """Try to read, append, overwrite, update and delete through a link, collecting table metrics after each."""
    ws = Workspace(spark, input_dir)
    table = ws.copy_of_lake_txns()
    txns_df = ws.read("lake_txns")
    metric_dfs = []
    with ws.new_link() as link:
        view = link.view_name(TXN_TABLE)
        operations = {
            "read": lambda: link.table(TXN_TABLE).count(),
            "append": lambda: txns_df.write.insertInto(view),
            "overwrite": lambda: filter_posted(txns_df).write.insertInto(
                view, overwrite=True
            ),
            "update": lambda: link.sql(f"UPDATE {view} SET amount_usd = 0"),
            "delete": lambda: link.sql(f"DELETE FROM {view}"),
        }
        for name, operation in operations.items():
            refused = _is_refused(operation)
            metric_dfs.append(
                _collect_metrics(table.read(), operation=name, refused=refused)
            )
    result_df = reduce(DataFrame.unionByName, metric_dfs).drop("latest_ts")
    return result_df.withColumnsRenamed(
        {"row_count": "rows_after", "gross_usd": "total_usd_after"}
    )


def snapshot_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show that a staged batch is visible to readers only after it is committed and the link is refreshed."""
    ws = Workspace(spark, input_dir)
    sync_manager = ws.open_syncs()
    sync_manager.declare(ws.txn_sync(), ws.now - 5 * MINUTE)
    with ws.new_link(refresh_seconds=None) as link:
        metric_dfs = [_collect_metrics(link.table(TXN_TABLE), stage="linked")]

        second_batch = sync_manager.stage(TXN_SYNC, ws.now)
        link.refresh(TXN_TABLE)
        metric_dfs.append(_collect_metrics(link.table(TXN_TABLE), stage="written"))

        sync_manager.commit(second_batch)
        metric_dfs.append(_collect_metrics(link.table(TXN_TABLE), stage="committed"))

        link.refresh(TXN_TABLE)
        metric_dfs.append(_collect_metrics(link.table(TXN_TABLE), stage="refreshed"))
    return reduce(DataFrame.unionByName, metric_dfs)


def auto_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read through a link that auto-refreshes every 60 seconds while two more batches are committed.

    The link uses a simulated clock, so the job does not need to sleep.
    """
    ws = Workspace(spark, input_dir)
    sync_manager = ws.open_syncs()
    sync_manager.declare(ws.txn_sync(), ws.now - 2 * MINUTE)
    sync_schedule = {10: ws.now - MINUTE, 70: ws.now}
    read_seconds = (30, 65, 100, 130)
    elapsed_seconds, metric_dfs = 0, []
    with ws.new_link(refresh_seconds=60, clock=lambda: elapsed_seconds) as link:
        for elapsed_seconds in sorted((*sync_schedule, *read_seconds)):
            if elapsed_seconds in sync_schedule:
                sync_manager.run(TXN_SYNC, sync_schedule[elapsed_seconds])
            else:
                metric_dfs.append(
                    _collect_metrics(link.table(TXN_TABLE), read_second=elapsed_seconds)
                )
    return reduce(DataFrame.unionByName, metric_dfs).drop("gross_usd")


def reads_during_rewrite(spark: SparkSession, input_dir: str) -> DataFrame:
    """Demonstrate snapshot isolation by reading through a link while a merge rewrites the table.

    Returns one row of metrics per reader. 'before' reads before the merge, and 'during_write' reads
    while the merge is writing. 'across_commit' opens the table before the commit and reads it afterwards.
    These three see the old snapshot; 'after' sees the merged one.
    """
    ws = Workspace(spark, input_dir)
    table = ws.copy_of_lake_txns(key_column="txn_id")
    with ws.new_link(refresh_seconds=0) as link, ThreadPoolExecutor(1) as pool:
        metric_dfs = [_collect_metrics(link.table(TXN_TABLE), reader="before")]

        merge_future = submit(
            spark,
            pool,
            stage_merge,
            table,
            ws.read("txn_versions"),
            ["txn_id"],
            ["version_seq"],
        )
        metric_dfs.append(
            _collect_metrics(link.table(TXN_TABLE), reader="during_write")
        )

        staged_merge = merge_future.result()
        pre_commit_df = link.table(TXN_TABLE)
        table.commit(staged_merge)
        post_commit_df = link.table(TXN_TABLE)
        metric_dfs.append(_collect_metrics(pre_commit_df, reader="across_commit"))
        metric_dfs.append(_collect_metrics(post_commit_df, reader="after"))
    return reduce(DataFrame.unionByName, metric_dfs)


def _collect_metrics(txns_df: DataFrame, **labels: str | int | bool) -> DataFrame:
    """Return one labelled row of metrics, materialized eagerly to capture the state at the time of the call."""
    metrics_df = txns_df.agg(
        *(F.lit(value).alias(name) for name, value in labels.items()),
        F.count("*").alias("row_count"),
        F.sum("amount_usd").alias("gross_usd"),
        F.max("txn_ts").alias("latest_ts"),
    )
    return materialize(metrics_df)


def _is_refused(operation: Callable[[], object]) -> bool:
    try:
        operation()
    except (AnalysisException, UnsafeOperationError):
        return True
    return False
