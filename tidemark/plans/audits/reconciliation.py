"""Source-to-lake reconciliation jobs, ordered from cheapest to most precise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import timestamp_literal
from tidemark.operators import anomalies, drift, reconcile
from tidemark.operators.reports import unmatched_spend
from tidemark.plans.workspace import Workspace


def reconcile_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare source and lake row counts, both overall and before the sync's watermark."""
    workspace = Workspace(spark, input_dir)
    return reconcile.compare_counts(
        workspace.source_txns(),
        workspace.read("lake_txns"),
        "txn_ts",
        workspace.stored_mark,
    )


def window_volume_anomalies(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag hours whose lake row counts suggest missing or duplicate data, using an hour-of-week baseline.

    The source is not read. The fitted baseline is stored as ``shop.hourly_baseline`` for later checks.
    """
    workspace = Workspace(spark, input_dir, lake_dir)
    counts = anomalies.hourly_counts(workspace.read("lake_txns"), "txn_ts")
    baseline = workspace.lake.store(
        "shop.hourly_baseline", anomalies.fit_baseline(counts)
    )
    return anomalies.flag_anomalous_hours(counts, baseline.read())


def reconcile_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile row counts and total amounts between source and lake for each UTC date."""
    workspace = Workspace(spark, input_dir)
    return reconcile.compare_days(
        workspace.source_txns(), workspace.read("lake_txns"), "txn_ts", "amount_usd"
    )


def narrow_drift_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Narrow reconciliation mismatches from ranges of about 45 days down to one-minute windows."""
    workspace = Workspace(spark, input_dir)
    return reconcile.find_mismatched_ranges(
        workspace.source_txns(), workspace.read("lake_txns"), "txn_ts", "amount_usd"
    )


def sampled_drift_estimate(
    spark: SparkSession, input_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate the drift rate from a deterministic sample of transaction IDs."""
    workspace = Workspace(spark, input_dir)
    return drift.estimate_drift(
        workspace.source_txns(), workspace.read("lake_txns"), "txn_id", fraction
    )


def drift_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each drifted transaction as missing, orphaned, duplicated or mismatched in the lake."""
    workspace = Workspace(spark, input_dir)
    return drift.find_drifted_keys(
        workspace.source_txns(), workspace.read("lake_txns"), "txn_id"
    )


def source_lake_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows that differ between source and lake before the watermark.

    An update appears as two rows. Lake rows with a null timestamp are also compared, because no
    window will ever cover them.
    """
    workspace = Workspace(spark, input_dir)
    watermark = workspace.stored_mark
    lake_txns = workspace.read("lake_txns")
    if watermark is not None:
        lake_txns = lake_txns.filter(
            (F.col("txn_ts") < timestamp_literal(watermark)) | F.isnull("txn_ts")
        )
    return drift.differing_rows(
        workspace.source_txns(before=watermark), lake_txns, "txn_ts"
    )


def duplicate_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate and null transaction IDs in the source and the lake.

    Run this before merging on ``txn_id``, since neither table has a primary key.
    """
    workspace = Workspace(spark, input_dir)

    def audit_keys(side: str, txns: DataFrame) -> DataFrame:
        return drift.find_duplicate_keys(txns, "txn_id").select(
            F.lit(side).alias("side"), "*"
        )

    return audit_keys("source", workspace.source_txns()).unionByName(
        audit_keys("lake", workspace.read("lake_txns"))
    )


def customer_join_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report posted spend that the lifetime value join drops or fans out due to missing or duplicate customers."""
    workspace = Workspace(spark, input_dir)
    return unmatched_spend(
        workspace.read("lake_txns"), workspace.read("shop_customers")
    )
