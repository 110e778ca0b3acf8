"""Detect hours with missing or duplicated data from a table's weekly seasonality, without reading its source.

The table is scanned once to compute hourly counts. All later steps operate on one row per hour of history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import HOUR, MICROSECOND, window_index
from tidemark.session import materialize

HOURS_PER_WEEK = 7 * 24


def hourly_counts(df: DataFrame, time_column: str) -> DataFrame:
    """Count rows per UTC hour from the first to the last hour with data, filling gaps with zero."""
    counts_df = materialize(
        df.filter(F.isnotnull(time_column))
        .groupBy(window_index(time_column, HOUR).alias("hour"))
        .agg(F.count("*").alias("txns"))
    )
    # Generate hours one week at a time so that a very old outlier timestamp cannot create one huge array.
    all_hours_df = (
        counts_df.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .select(
            F.explode(F.sequence("first", "last", F.lit(HOURS_PER_WEEK))).alias("week"),
            "last",
        )
        .select(
            F.explode(
                F.sequence("week", F.least(F.col("week") + HOURS_PER_WEEK - 1, "last"))
            ).alias("hour")
        )
    )
    return all_hours_df.join(counts_df, "hour", "left").select(
        F.timestamp_micros(F.col("hour") * (HOUR // MICROSECOND)).alias("hour_start"),
        F.zeroifnull("txns").alias("txns"),
    )


def fit_baseline(counts_df: DataFrame) -> DataFrame:
    """Compute the median count and median absolute deviation (MAD) for each hour of the week.

    Medians keep the baseline robust to the anomalies being detected.
    """
    hourly_df = counts_df.withColumn("week_hour", _hour_of_week())
    medians_df = hourly_df.groupBy("week_hour").agg(
        F.median("txns").alias("expected_txns")
    )
    return (
        _join_hour_of_week_stats(hourly_df, medians_df)
        .groupBy("week_hour", "expected_txns")
        .agg(F.median(F.abs(F.col("txns") - F.col("expected_txns"))).alias("spread"))
    )


def flag_anomalous_hours(
    df: DataFrame, baseline_df: DataFrame, num_mads: float = 5, min_diff: float = 5
) -> DataFrame:
    """Flag hours as 'low' or 'high' if they deviate from baseline by over ``num_mads`` MADs and ``min_diff`` rows."""
    deviation = F.col("txns") - F.col("expected_txns")
    threshold = F.greatest(F.col("spread") * num_mads, F.lit(min_diff))
    verdict = (
        F.when(deviation < -threshold, "low")
        .when(deviation > threshold, "high")
        .otherwise("usual")
    )
    joined_df = _join_hour_of_week_stats(
        df.withColumn("week_hour", _hour_of_week()), baseline_df
    )
    return joined_df.select(
        "hour_start", "txns", "expected_txns", "spread", verdict.alias("verdict")
    )


def _hour_of_week() -> Column:
    """Return hours since Monday 00:00 UTC, offset by three days because the Unix epoch was a Thursday."""
    return F.pmod(window_index("hour_start", HOUR) + 3 * 24, HOURS_PER_WEEK).cast("int")


def _join_hour_of_week_stats(hourly_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Join the hour-of-week statistics, which have at most 168 rows and are safe to broadcast."""
    return hourly_df.join(F.broadcast(stats_df), "week_hour")
