"""Monitoring reports on the sync control tables of one or more lakes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import skew_aware_join
from tidemark.functions.running import with_preceding_max
from tidemark.functions.times import MICROSECOND, SECOND, floor_div, micros_between
from tidemark.schemas import FAILED, SUCCEEDED


def sync_status(registry: DataFrame, progress: DataFrame, sync_name: str) -> DataFrame:
    """Return a time-based sync's source, interval and watermark, or no rows if it is not registered."""
    return (
        registry.join(progress, "sync_name")
        .filter(F.col("sync_name") == sync_name)
        .select(
            "sync_name", "source_relation", "interval_seconds", "last_processed_time"
        )
    )


def find_runs(runs: DataFrame, command_text: str) -> DataFrame:
    """Return the runs whose command contains ``command_text`` as a literal substring, newest first."""
    matching_runs = runs.filter(F.col("command").contains(command_text))
    return matching_runs.orderBy(F.desc_nulls_last("started_at"), F.desc("run_id"))


def sync_health(registry: DataFrame, progress: DataFrame, runs: DataFrame) -> DataFrame:
    """Return run statistics and watermark lag per registered sync. Lag is relative to the log's latest run start."""
    succeeded = F.col("status") == SUCCEEDED
    failed = F.col("status") == FAILED
    named_runs = runs.filter(F.isnotnull("sync_name"))
    run_stats = named_runs.groupBy("sync_name").agg(
        F.count("*").alias("runs"),
        F.count_if(failed).alias("failed_runs"),
        F.sum(F.when(succeeded, F.col("rows_written"))).alias("rows_written"),
        F.max(F.when(succeeded, F.col("ended_at"))).alias("last_success_at"),
    )
    last_success = (
        named_runs.filter(succeeded)
        .groupBy("sync_name")
        .agg(F.max("run_id").alias("success_id"))
    )
    consecutive_failures = (
        skew_aware_join(named_runs.filter(failed), last_success, ["sync_name"], "left")
        .filter("success_id IS NULL OR run_id > success_id")
        .groupBy("sync_name")
        .agg(F.count("*").alias("failures_since_success"))
    )
    latest_start = runs.agg(F.max("started_at")).scalar()
    lag = floor_div(
        micros_between("last_processed_time", latest_start), SECOND // MICROSECOND
    )
    return (
        registry.select("sync_name")
        .join(
            progress.select("sync_name", lag.alias("lag_seconds")), "sync_name", "left"
        )
        .join(run_stats, "sync_name", "left")
        .join(consecutive_failures, "sync_name", "left")
        .fillna(0, ["runs", "failed_runs", "rows_written", "failures_since_success"])
    )


def find_gaps_and_overlaps(runs: DataFrame) -> DataFrame:
    """Return the successful runs that skipped a time range ('gap') or reprocessed one ('overlap').

    Each run's range should start exactly at ``reach``, the maximum end of the same sync's preceding ranges.
    """
    lo = F.col("range_lo")
    hi = F.col("range_hi")
    prev_max_hi = F.col("reach")
    successful_runs = runs.filter(
        (F.col("status") == SUCCEEDED) & F.isnotnull("sync_name") & (lo < hi)
    )
    order = ["range_lo", "range_hi", "run_id"]
    with_prev_max = with_preceding_max(
        successful_runs.select("sync_name", *order),
        "reach",
        "range_hi",
        order,
        ["sync_name"],
    )
    is_gap = lo > prev_max_hi
    return with_prev_max.filter(lo != prev_max_hi).select(
        "run_id",
        "sync_name",
        F.when(is_gap, "gap").otherwise("overlap").alias("issue"),
        F.least(lo, prev_max_hi).alias("span_lo"),
        F.when(is_gap, lo).otherwise(F.least(prev_max_hi, hi)).alias("span_hi"),
    )
