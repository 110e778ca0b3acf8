"""Streaming jobs that write to lake tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.streams.feeding import LandingZone, feed
from tidemark.plans.workspace import TXN_TABLE, Workspace
from tidemark.schemas import ROW_CHANGE_SCHEMA, TRANSACTION_SCHEMA
from tidemark.streaming import tables


def stream_append_sync(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Append incoming transaction files to a lake table exactly once, and return the table."""
    ws = Workspace(spark, input_dir, lake_dir)
    target = ws.lake.open_table(TXN_TABLE, TRANSACTION_SCHEMA, "txn_ts")
    feed(ws, "shop_txns", landing, tables.append_stream, target)
    return target.read()


def stream_validated_append(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Append valid inbox rows as they arrive, quarantine invalid rows, and return the union of both tables."""
    ws = Workspace(spark, input_dir, lake_dir)
    target = ws.lake.open_table(
        "shop.accepted_txns", tables.ACCEPTED_ROW_SCHEMA, "txn_ts"
    )
    quarantine_table = ws.lake.open_table(
        "shop.quarantine", tables.QUARANTINED_ROW_SCHEMA, "received_at"
    )
    feed(ws, "txn_inbox", landing, tables.validate_stream, target, quarantine_table)
    valid_df = target.read().select(
        "request_id", "txn_id", F.lit(True).alias("accepted"), "amount_usd", "txn_ts"
    )
    invalid_df = quarantine_table.read().select(
        "request_id", "txn_id", F.lit(False).alias("accepted")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def stream_merge_upsert(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Upsert row versions into the lake table as they arrive, and return the table."""
    ws = Workspace(spark, input_dir, lake_dir)
    target = ws.open_lake_txns()
    feed(
        ws,
        "txn_versions",
        landing,
        tables.upsert_stream,
        target,
        ["txn_id"],
        ["version_seq"],
    )
    return target.read()


def stream_change_apply(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the lake table as they are published, and return the table."""
    ws = Workspace(spark, input_dir, lake_dir)
    target = ws.open_lake_txns()
    feed(
        ws,
        "txn_changes",
        landing,
        tables.apply_change_stream,
        target,
        ["txn_id"],
        ["change_seq"],
    )
    return target.read()


def stream_change_archive(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    landing: LandingZone | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once change feed into an archive table, and return the table."""
    ws = Workspace(spark, input_dir, lake_dir)
    archive_table = ws.lake.open_table(
        "shop.txn_changes", ROW_CHANGE_SCHEMA, "changed_at"
    )
    feed(
        ws,
        "txn_changes",
        landing,
        tables.archive_change_stream,
        archive_table,
        ["txn_id"],
        "change_seq",
    )
    return archive_table.read()
