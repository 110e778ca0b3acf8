"""Jobs that sync transactions by time window, using different policies for closing a window."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import (
    MINUTE,
    floor_time,
    timestamp_literal,
    get_max_timestamp,
    parse_interval,
)
from tidemark.lake import LakeTable
from tidemark.operators.monitoring import sync_status
from tidemark.operators.reconcile import reconcile_row_counts, compare_counts
from tidemark.plans.workspace import TXN_SYNC, Workspace
from tidemark.sources import RecordedSource
from tidemark.sync import TimeWindows

log = logging.getLogger(__name__)


def history_backfill(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Declare the sync, which backfills all closed one-minute windows in a single run, and return the target."""
    ws = Workspace(spark, input_dir, lake_dir)
    return ws.open_syncs().declare(ws.txn_sync(), ws.now).read()


def backfill_then_sync(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill on declaration, then append each closed one-minute window once, waiting for in-flight writes.

    The third run catches up on two missed runs. The sync status and the source and target row counts are logged
    at the end. Returns the target, with the run number that wrote each row.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    target = _run_schedule(ws, minutes_ago=(5, 4, 1, 0), open_writes="wait")
    control = ws.open_syncs().control
    status_df = sync_status(control.registry(), control.progress(), TXN_SYNC)
    counts_df = compare_counts(
        ws.source_txns(), target.read(), "txn_ts", ws.closed_until
    )
    log.info(
        "status %s, counts %s", status_df.first().asDict(), counts_df.first().asDict()
    )
    return target.read()


def inflight_guard_sync(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sync a source that does not support waiting, keeping windows open from the start of its oldest in-flight write.

    Returns the target, with the run number that wrote each row.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    return _run_schedule(ws, minutes_ago=(60, 4, 2, 0), open_writes="hold").read()


def lateness_allowance_sync(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    lateness: str = "2 minutes",
) -> DataFrame:
    """Sync with a fixed delay, so that rows committed within the allowed ``lateness`` are still copied.

    Returns the target, with the run number that wrote each row.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    return _run_schedule(
        ws, minutes_ago=(6, 4, 2, 0), open_writes="ignore", lateness=lateness
    ).read()


def open_window_holdback(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    intervals: Sequence[str] = ("1 minute", "5 minutes", "1 hour"),
) -> DataFrame:
    """Sync once with each interval, and count the rows copied and those held back in the open window."""
    ws = Workspace(spark, input_dir, lake_dir)
    sync_manager, targets = ws.open_syncs(), {}
    for interval in intervals:
        cursor = TimeWindows("txn_ts", interval)
        name = f"txns_every_{cursor.interval_seconds}s"
        sync = ws.txn_sync(name=name, target=f"shop.{name}", cursor=cursor)
        targets[interval] = sync_manager.declare(sync, backfill=False)
    as_of = get_max_timestamp(ws.read("shop_txns"), "committed_at")
    sync_manager.run_all(as_of)

    def reconcile_interval(interval: str) -> DataFrame:
        closed_until = timestamp_literal(
            as_of and floor_time(as_of, parse_interval(interval))
        )
        counts_df = reconcile_row_counts(
            ws.source_txns(), targets[interval].read(), "txn_ts", closed_until
        )
        return counts_df.select(
            F.lit(interval).alias("time_interval"),
            "closed_until",
            "target_rows",
            "held_rows",
        )

    return reduce(DataFrame.unionByName, map(reconcile_interval, intervals))


def _run_schedule(
    ws: Workspace,
    minutes_ago: Sequence[int],
    open_writes: str,
    lateness: str = "0 seconds",
) -> LakeTable:
    """Declare the sync at the first scheduled time and run it at the rest, reading the source as of each time."""
    sync = ws.txn_sync(
        source=RecordedSource(ws.source("shop_txns"), open_writes),
        cursor=TimeWindows("txn_ts", "1 minute", lateness),
        run_column="run_no",
    )
    backfill_time, *run_times = (ws.now - minutes * MINUTE for minutes in minutes_ago)
    sync_manager = ws.open_syncs()
    target = sync_manager.declare(sync, backfill_time)
    for as_of in run_times:
        sync_manager.run(sync.name, as_of)
    return target
