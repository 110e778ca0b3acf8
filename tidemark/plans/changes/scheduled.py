"""Rolling reloads and change feeds that are registered, run and logged as regular syncs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import DAY
from tidemark.operators.reports import volume_by_day
from tidemark.plans.workspace import Workspace
from tidemark.sources import RecordedSource
from tidemark.sync import MergeOn, RecentDays, Sync, TimeWindows


def scheduled_mutable_syncs(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Sync one lake table by rolling reload and another from the change feed, over three daily runs.

    Returns each table's daily volume after each run.
    """
    workspace = Workspace(spark, input_dir, lake_dir)
    reload_sync = Sync(
        name="reload",
        source=RecordedSource(workspace.source("shop_txns"), open_writes="ignore"),
        target=workspace.copy_of_lake_txns("shop.txns_reloaded").name,
        cursor=RecentDays("txn_ts", days),
    )
    cdc_sync = Sync(
        name="changes",
        source=workspace.source("txn_changes"),
        target=workspace.copy_of_lake_txns(
            "shop.txns_changed", key_column="txn_id"
        ).name,
        cursor=TimeWindows("published_at"),
        merge=MergeOn(keys=("txn_id",), order=("change_seq",), op_column="op"),
    )
    targets = {
        sync.name: workspace.open_syncs().declare(sync, backfill=False)
        for sync in (reload_sync, cdc_sync)
    }
    volume_reports = []
    for tick_no, days_ago in enumerate((2, 1, 0), start=1):
        workspace.open_syncs().run_all(workspace.closed_until - days_ago * DAY)
        for name, target in targets.items():
            labels = F.lit(name).alias("sync_name"), F.lit(tick_no).alias("tick_no")
            volume_reports.append(volume_by_day(target.read()).select(*labels, "*"))
    return reduce(DataFrame.unionByName, volume_reports)
