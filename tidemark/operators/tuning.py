"""Metrics for tuning a sync's interval, allowed lateness and reload horizon."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.frames import create_literal_df
from tidemark.functions.numbers import to_money_or_zero
from tidemark.functions.sketches import approx_quantiles_by_group
from tidemark.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    micros_between,
    shift_timestamp,
    utc_date,
    window_start,
)
from tidemark.operators.merge import DELETE, UPDATE

DELAY_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}


def compare_intervals(txns: DataFrame, intervals_seconds: Sequence[int]) -> DataFrame:
    """Compute the non-empty window count, max rows per window, mean wait and late row count per interval.

    The input is scanned once and pre-aggregated into time buckets whose width is the greatest
    common divisor of the intervals.
    """
    bucket_width = gcd(*intervals_seconds) * SECOND
    buckets = txns.groupBy(window_start("txn_ts", bucket_width).alias("slot")).agg(
        F.count("*").alias("rows"),
        # Sum as a double because a bucket with many rows would overflow a long.
        F.sum(
            micros_between(window_start("txn_ts", bucket_width), "txn_ts").cast(
                "double"
            )
        ).alias("micros_into_slot"),
        *(
            F.count_if(
                F.col("began_at") > _window_end("txn_ts", seconds * SECOND)
            ).alias(f"late_{seconds}")
            for seconds in intervals_seconds
        ),
    )
    window_structs = (
        F.struct(
            F.lit(seconds).cast("long").alias("interval_seconds"),
            _window_end("slot", seconds * SECOND).alias("window_end"),
            F.col(f"late_{seconds}").alias("late_rows"),
        )
        for seconds in intervals_seconds
    )
    wait_micros = micros_between("slot", "window_end") * F.col("rows").cast(
        "double"
    ) - F.col("micros_into_slot")
    metrics = (
        buckets.select(
            "slot", "rows", "micros_into_slot", F.inline(F.array(*window_structs))
        )
        .groupBy("interval_seconds", "window_end")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(wait_micros).alias("waited"),
            F.sum("late_rows").alias("late_rows"),
        )
        .groupBy("interval_seconds")
        .agg(
            F.count("*").alias("filled_windows"),
            F.max("rows").alias("max_window_rows"),
            (F.sum("waited") / F.sum("rows") / (SECOND // MICROSECOND)).alias(
                "mean_wait_seconds"
            ),
            F.sum("late_rows").alias("late_rows"),
        )
    )
    intervals = create_literal_df(
        txns.sparkSession,
        [[seconds] for seconds in intervals_seconds],
        "interval_seconds long",
    )
    return intervals.join(metrics, "interval_seconds", "left").fillna(
        0, ["filled_windows", "late_rows"]
    )


def find_late_rows(txns: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Return the rows committed after their window ended, labeled with the cause.

    An 'in_flight' row's write had started by the window end, so a sync that waits for open writes still
    copies it. A 'backdated' row's write started later, so only a catch-up or repair job picks it up.
    """
    window_end = F.col("window_end")
    return (
        txns.withColumn("window_end", _window_end("txn_ts", interval))
        .filter(F.col("committed_at") > window_end)
        .select(
            "txn_id",
            "txn_ts",
            "amount_usd",
            window_end,
            micros_between(window_end, "committed_at").alias("late_micros"),
            F.when(F.col("began_at") <= window_end, "in_flight")
            .otherwise("backdated")
            .alias("cause"),
        )
    )


def compare_allowed_lateness(
    txns: DataFrame, thresholds_seconds: Sequence[int], interval: timedelta = MINUTE
) -> DataFrame:
    """Compute the row count and USD amount a sync would miss at each allowed-lateness threshold.

    Assumes each window closes as soon as its allowed lateness expires. ``missed_despite_waiting``
    counts the missed rows whose write had not started by then.
    """
    late_rows = txns.withColumn("window_end", _window_end("txn_ts", interval)).filter(
        "committed_at > window_end"
    )

    def build_lateness_metrics(seconds: int) -> Column:
        closed_at = shift_timestamp("window_end", seconds * SECOND)
        is_missed = F.col("committed_at") > closed_at
        return F.struct(
            F.lit(seconds).cast("long").alias("lateness_seconds"),
            F.count_if(is_missed).alias("missed_rows"),
            to_money_or_zero(F.sum(F.when(is_missed, F.col("amount_usd")))).alias(
                "missed_usd"
            ),
            F.count_if(is_missed & (F.col("began_at") > closed_at)).alias(
                "missed_despite_waiting"
            ),
        )

    return late_rows.agg(
        F.array(*map(build_lateness_metrics, thresholds_seconds)).alias("outcomes")
    ).select(F.inline("outcomes"))


def arrival_delays(txns: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate quantiles and the exact max of the delay from ``txn_ts`` to commit, by commit month."""
    delays = txns.select(
        F.trunc(utc_date("committed_at"), "month").alias("month_start"),
        micros_between("txn_ts", "committed_at").alias("delay"),
    )
    return approx_quantiles_by_group(
        delays, "month_start", "delay", list(DELAY_QUANTILES.values()), rank_error
    ).select(
        "month_start",
        "row_count",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(DELAY_QUANTILES)
        ),
        F.col("largest").alias("max_micros"),
    )


def reload_coverage(
    change_feed: DataFrame, lake_txns: DataFrame, horizons_days: Sequence[int]
) -> DataFrame:
    """Count the change feed's updates and deletes that a rolling reload would cover at each horizon.

    A change's age is the number of days from its earliest transaction date (in the lake or in the new
    row) to the date of the change. Changes with a null age are reported as ``undated``.
    """
    date_columns = [
        utc_date("txn_ts").alias("new_day"),
        utc_date("changed_at").alias("changed_day"),
    ]
    changes = (
        change_feed.filter(F.col("op").isin(UPDATE, DELETE) & F.isnotnull("txn_id"))
        .groupBy("txn_id", *date_columns)
        .agg(F.count_distinct("change_seq").alias("changes"))
    )
    stored_dates = lake_txns.groupBy("txn_id").agg(
        utc_date(F.min("txn_ts")).alias("stored_day")
    )
    age_days = F.date_diff("changed_day", F.least("new_day", "stored_day"))

    def count_changes_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("changes"))))

    horizon_structs = (
        F.struct(
            F.lit(days).alias("reload_days"),
            count_changes_if(age_days < days).alias("covered"),
            count_changes_if(age_days >= days).alias("missed"),
            count_changes_if(age_days.isNull()).alias("undated"),
        )
        for days in horizons_days
    )
    coverage = changes.join(stored_dates, "txn_id", "left").agg(
        F.array(*horizon_structs).alias("horizons")
    )
    return coverage.select(F.inline("horizons"))


def _window_end(time_column: str, interval: timedelta) -> Column:
    return shift_timestamp(window_start(time_column, interval), interval)
