"""Jobs that propagate source updates and deletes to the lake table and its materialized aggregates."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.times import DAY, MINUTE, timestamp_literal
from tidemark.operators.history import HistoryTable
from tidemark.operators.merge import apply_changes, read_with_actions, upsert
from tidemark.operators.totals import CUSTOMER_SPEND, DAILY_VOLUME, StoredSummary
from tidemark.plans.workspace import TXN_TABLE, Workspace
from tidemark.schemas import ROW_CHANGE_SCHEMA, TRANSACTION_SCHEMA
from tidemark.sources import SequencedSource, Source
from tidemark.sync import MergeOn, RisingSequence, Sync


def merge_upsert(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert all row versions in one batch and return the lake table with each row's merge action."""
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns(key_column="txn_id")
    upsert(
        target, workspace.read("txn_versions"), keys=["txn_id"], order=["version_seq"]
    )
    return read_with_actions(target)


def updated_at_merge_sync(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge row versions incrementally by ``updated_at`` over three runs and return the lake table.

    The latest version of each transaction is kept, with ties broken by the highest sequence number.
    Versions with a null ``updated_at`` fall outside every range and are never read.
    """
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns(key_column="txn_id")
    sync = _build_merge_sync(workspace.source("txn_versions"))
    latest = workspace.latest("txn_versions", "updated_at")
    syncs = workspace.open_syncs()
    syncs.declare(sync, backfill=False)
    for until in (latest - 14 * DAY, latest - 7 * DAY, None):
        syncs.run(sync.name, until=until)
    return target.read()


def late_version_merge(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    lateness: str = "2 minutes",
) -> DataFrame:
    """Merge row versions that arrive out of ``updated_at`` order and return the lake table.

    Each of the four runs looks back ``lateness`` from its cursor to pick up late-committed versions.
    """
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns(key_column="txn_id")
    sync = _build_merge_sync(
        SequencedSource(workspace.source("txn_versions"), "version_seq", "updated_at"),
        lateness,
    )
    latest = workspace.latest("txn_versions", "updated_at")
    syncs = workspace.open_syncs()
    syncs.declare(sync, latest - 6 * MINUTE)
    for as_of in (latest - 4 * MINUTE, latest - 2 * MINUTE, None):
        syncs.run(sync.name, as_of)
    return target.read()


def change_feed_apply(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the change feed in three batches and return the lake table.

    Batches are split by ``published_at``, so some contain changes older than those already applied.
    """
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns(key_column="txn_id")
    latest = workspace.latest("txn_changes", "published_at")
    for batch in _split_into_batches(
        workspace.read("txn_changes"),
        "published_at",
        [latest - 14 * DAY, latest - 7 * DAY],
    ):
        apply_changes(target, batch, keys=["txn_id"], order=["change_seq"])
    return target.read()


def transaction_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 transaction history table from two change feed batches."""
    workspace = Workspace(spark, input_dir, lake_dir)
    schema = HistoryTable.schema(
        StructType([ROW_CHANGE_SCHEMA["change_seq"], *TRANSACTION_SCHEMA])
    )
    table = workspace.lake.open_table(
        "shop.txn_history", schema, "valid_from", key_column="txn_id"
    )
    history = HistoryTable(
        table, keys=["txn_id"], sequence="change_seq", time_column="changed_at"
    )
    week_ago = workspace.latest("txn_changes", "published_at") - 7 * DAY
    for batch in _split_into_batches(
        workspace.read("txn_changes"), "published_at", [week_ago]
    ):
        history.apply(batch)
    return table.read()


def incremental_daily_volume(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily volume summary across two upserts that change amounts and dates."""
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns(key_column="txn_id")
    summary = StoredSummary.of(
        workspace.lake, "shop.daily_volume", DAILY_VOLUME, target.read()
    )
    week_ago = workspace.latest("txn_versions", "updated_at") - 7 * DAY
    for batch in _split_into_batches(
        workspace.read("txn_versions"), "updated_at", [week_ago]
    ):
        upsert(
            target,
            batch,
            keys=["txn_id"],
            order=["version_seq"],
            on_change=summary.update,
        )
    return summary.read()


def incremental_customer_ltv(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's stored lifetime spend across two change feed batches."""
    workspace = Workspace(spark, input_dir, lake_dir)
    target = workspace.copy_of_lake_txns(key_column="txn_id")
    summary = StoredSummary.of(
        workspace.lake, "shop.customer_spend", CUSTOMER_SPEND, target.read()
    )
    week_ago = workspace.latest("txn_changes", "published_at") - 7 * DAY
    for batch in _split_into_batches(
        workspace.read("txn_changes"), "published_at", [week_ago]
    ):
        apply_changes(
            target,
            batch,
            keys=["txn_id"],
            order=["change_seq"],
            on_change=summary.update,
        )
    return summary.read()


def _build_merge_sync(source: Source, lateness: str = "0 seconds") -> Sync:
    return Sync(
        name="txn_updates_to_lake",
        source=source,
        target=TXN_TABLE,
        cursor=RisingSequence("updated_at", lateness=lateness),
        merge=MergeOn(keys=("txn_id",), order=("updated_at", "version_seq")),
    )


def _split_into_batches(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split ``df`` at each cutoff. The last batch holds the remaining rows, including null timestamps."""
    for cutoff in cutoffs:
        yield df.filter(F.col(time_column) < timestamp_literal(cutoff))
        df = df.filter(
            (F.col(time_column) >= timestamp_literal(cutoff)) | F.isnull(time_column)
        )
    yield df
