"""Jobs that monitor syncs using the sync registry, progress table and run log."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import monitoring
from tidemark.plans.workspace import TXN_SYNC, Workspace


def sync_status(spark: SparkSession, input_dir: str, name: str = TXN_SYNC) -> DataFrame:
    """Return a sync's source, interval and watermark."""
    workspace = Workspace(spark, input_dir)
    return monitoring.sync_status(
        workspace.read("sync_registry"), workspace.read("sync_progress"), name
    )


def run_history(
    spark: SparkSession, input_dir: str, command_text: str = "txns_to_lake"
) -> DataFrame:
    """Return past runs whose command contains ``command_text``, newest first."""
    return monitoring.find_runs(
        Workspace(spark, input_dir).read("sync_runs"), command_text
    )


def sync_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each registered sync's lag and whether its runs are failing."""
    workspace = Workspace(spark, input_dir)
    return monitoring.sync_health(
        workspace.read("sync_registry"),
        workspace.read("sync_progress"),
        workspace.read("sync_runs"),
    )


def window_coverage_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gaps and overlaps in each sync's logged time ranges. An empty result means the audit passed."""
    return monitoring.find_gaps_and_overlaps(
        Workspace(spark, input_dir).read("sync_runs")
    )
