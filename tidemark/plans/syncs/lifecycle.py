"""Jobs that stop, resume, drop and redeclare syncs without data loss or duplicates."""

from collections.abc import Callable
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import NotFoundError, UnsafeOperationError
from tidemark.functions.frames import create_literal_df
from tidemark.functions.times import MINUTE
from tidemark.operators.reports import volume_by
from tidemark.plans.workspace import TXN_SYNC, TXN_TABLE, Workspace
from tidemark.schemas import SUCCEEDED, TXN_COLUMNS
from tidemark.sync import InCatalog, TimeWindows
from tidemark.sync.chunks import run_in_chunks


def sync_restart_exactly_once(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Interrupt a run between its write and its commit, restart from stored state, and return the target.

    The restart completes batch 2 with its original bounds before starting batch 3. ``batch_no`` identifies
    the batch that wrote each row.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    interrupted_manager = ws.open_syncs()
    target = interrupted_manager.declare(
        ws.txn_sync(run_column="batch_no"), ws.now - 6 * MINUTE
    )
    interrupted_manager.stage(TXN_SYNC, ws.now - 3 * MINUTE)

    restarted_manager = ws.open_syncs()
    restarted_manager.run(TXN_SYNC, ws.closed_until)
    restarted_manager.run(TXN_SYNC, ws.closed_until)
    return target.read()


def catalog_table_sync(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Sync into a Spark catalog table, recover from an interrupted run, and return the table as read from the catalog.

    The second run stops after committing its rows but before recording success. The lake holds only the sync's
    definition, watermark and run log. If ``table`` is omitted, the table is created in a scratch database.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    table = table or f"{ws.new_database()}.txns"
    interrupted_manager = ws.open_syncs()
    target = interrupted_manager.declare(
        ws.txn_sync(target=InCatalog(table)), ws.now - 6 * MINUTE
    )
    if (second_batch := interrupted_manager.stage(TXN_SYNC, ws.now - 3 * MINUTE)).write:
        target.commit(second_batch.write, second_batch.state.step)

    ws.open_syncs().run(TXN_SYNC, ws.now)
    return spark.table(table).select(*TXN_COLUMNS)


def resume_from_stored_mark(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Adopt the existing lake table at its stored watermark, run the sync once, and return the appended rows.

    Nothing is appended if the sync has no recorded progress or no valid interval.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    target = ws.copy_of_lake_txns()
    snapshot_before = target.snapshot()
    if (
        progress := ws.txn_sync_progress()
        .filter("interval_seconds > 0")
        .select("interval_seconds")
        .first()
    ):
        cursor = TimeWindows("txn_ts", f"{progress.interval_seconds} seconds")
        ws.open_syncs().adopt(ws.txn_sync(cursor=cursor), ws.stored_mark)
        ws.open_syncs().run(TXN_SYNC, ws.now)
    return target.snapshot().without(snapshot_before).read()


def drop_and_redeclare_sync(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop and redeclare a scratch sync, reporting whether each step was refused.

    The steps are: declare; drop; run the dropped sync; redeclare on the existing target, which would
    duplicate its rows; and redeclare on an emptied target.
    """
    ws = Workspace(spark, input_dir)
    sync_manager = ws.open_syncs()
    sync = ws.txn_sync()

    def declare_five_minutes_ago() -> None:
        sync_manager.declare(sync, ws.now - 5 * MINUTE)

    def reset_and_redeclare() -> None:
        sync_manager.drop(sync.name)
        ws.lake.create_shadow(TXN_TABLE, ws.source_txns(), "txn_ts", replace=True)
        sync_manager.declare(sync, ws.now)

    def run_step(step: Callable[[], object]) -> tuple[bool, bool, int]:
        try:
            step()
            refused = False
        except (NotFoundError, UnsafeOperationError):
            refused = True
        return (
            refused,
            sync_manager.control.exists(sync.name),
            ws.lake.table(TXN_TABLE).read().count(),
        )

    steps = (
        declare_five_minutes_ago,
        lambda: sync_manager.drop(sync.name),
        lambda: sync_manager.run(sync.name, ws.now),
        declare_five_minutes_ago,
        reset_and_redeclare,
    )
    return create_literal_df(
        spark,
        [(step_no, *run_step(step)) for step_no, step in enumerate(steps, start=1)],
        "step_no int, refused boolean, sync_exists boolean, target_rows bigint",
    )


def chunked_backfill(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, parts: int = 6
) -> DataFrame:
    """Backfill in minute-aligned chunks, each limited to ``1 / parts`` of the rows, and return one row per chunk.

    The job stops after two chunks and resumes from the stored watermark. Ranges come from the run log and
    metrics from the target.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    max_chunk_rows = ceil(ws.source_txns(before=ws.closed_until).count() / parts)
    target = ws.open_syncs().declare(ws.txn_sync(run_column="chunk_no"), backfill=False)
    for max_chunks in (2, None):
        list(
            islice(
                run_in_chunks(ws.open_syncs(), TXN_SYNC, max_chunk_rows, ws.now),
                max_chunks,
            )
        )
    runs_df = ws.open_syncs().control.runs().filter(F.col("status") == SUCCEEDED)
    return (
        runs_df.select(F.col("run_no").alias("chunk_no"), "range_lo", "range_hi")
        .join(volume_by(target.read(), "chunk_no"), "chunk_no")
        .withColumnRenamed("txns", "rows_written")
    )
