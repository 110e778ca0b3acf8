"""Jobs that repair the lake table directly from the source, without a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.reconcile import compare_days
from tidemark.operators.reload import (
    append_missing,
    reload_recent_days,
    delete_missing_from_source,
    repair_drift,
)
from tidemark.plans.workspace import Workspace


def rolling_reload(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Reload the last ``days`` UTC dates from the source and return the full lake table."""
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns()
    reload_recent_days(
        target, workspace.source_txns(), days, today=workspace.now.date()
    )
    return target.read()


def drift_repair(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reload and report only the dates on which the lake table differs from the source before the watermark."""
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns()
    old_snapshot = target.snapshot()
    repaired_days = repair_drift(
        target, workspace.source_txns(before=workspace.stored_mark)
    )
    old_rows = old_snapshot.on_days(repaired_days).read()
    new_rows = target.snapshot().on_days(repaired_days).read()
    return compare_days(old_rows, new_rows, "txn_ts", "amount_usd").select(
        "txn_date",
        F.col("source_rows").alias("rows_before"),
        F.col("target_rows").alias("rows_after"),
        F.col("target_usd").alias("gross_usd_after"),
    )


def late_row_catch_up(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill transactions before the watermark that are missing from the lake table, and return them."""
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns()
    old_snapshot = target.snapshot()
    append_missing(
        target, workspace.source_txns(before=workspace.stored_mark), "txn_id"
    )
    return target.snapshot().without(old_snapshot).read()


def deleted_row_sweep(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Delete lake transactions whose ID no longer exists in the source, and return the lake table."""
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns(key_column="txn_id")
    delete_missing_from_source(target, workspace.read("shop_txns"), "txn_id")
    return target.read()
