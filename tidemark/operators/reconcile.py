"""Reconcile row counts and sums between a source and its target.

Both sides are unioned and aggregated together, so each is scanned once and no join is needed.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import to_money_or_zero
from tidemark.functions.times import (
    MICROSECOND,
    MINUTE,
    row_utc_date,
    floor_to_multiple,
    timestamp_literal,
    window_index,
)

IN_SOURCE = "_in_source"

DRILL_DOWN_WIDTHS_MINUTES = (65536, 4096, 256, 16, 1)


def union_sides(
    source: DataFrame, target: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union ``columns`` from both sides, adding a flag that is true for source rows."""
    return source.select(*columns, F.lit(True).alias(IN_SOURCE)).unionByName(
        target.select(*columns, F.lit(False).alias(IN_SOURCE))
    )


def side_counts(
    source_alias: str, target_alias: str, condition: Column | bool = True
) -> list[Column]:
    """Return aggregate expressions that count each side's rows in the output of :func:`union_sides`."""
    in_source = F.col(IN_SOURCE)
    return [
        F.count_if(in_source & condition).alias(source_alias),
        F.count_if(~in_source & condition).alias(target_alias),
    ]


def compare_counts(
    source: DataFrame, target: DataFrame, time_column: str, mark: datetime | None
) -> DataFrame:
    """Return one row with total counts and counts before the watermark ``mark``, where both sides should match."""
    event_time = F.col(time_column)
    is_closed = (
        event_time.isNotNull() if mark is None else event_time < timestamp_literal(mark)
    )
    return (
        union_sides(source, target, time_column)
        .agg(
            *side_counts("source_rows", "target_rows"),
            *side_counts("closed_source_rows", "closed_target_rows", is_closed),
        )
        .withColumn(
            "closed_match", F.col("closed_source_rows") == F.col("closed_target_rows")
        )
    )


def reconcile_row_counts(
    source: DataFrame, target: DataFrame, time_column: str, closed_until: Column
) -> DataFrame:
    """Return a one-row breakdown of the source count into copied, pending and null-timestamp rows."""
    in_source = F.col(IN_SOURCE)
    event_time = F.col(time_column)
    return union_sides(source, target, time_column).agg(
        closed_until.alias("closed_until"),
        *side_counts("source_rows", "target_rows"),
        F.count_if(in_source & (event_time >= closed_until)).alias("held_rows"),
        F.count_if(in_source & event_time.isNull()).alias("untimed_rows"),
    )


def compare_days(
    source: DataFrame, target: DataFrame, time_column: str, amount_column: str
) -> DataFrame:
    """Return counts and sums for each UTC date on either side, with a flag for whether both match."""
    in_source = F.col(IN_SOURCE)
    amount = F.col(amount_column)
    return (
        union_sides(source, target, time_column, amount_column)
        .groupBy(row_utc_date(target.schema, time_column).alias("txn_date"))
        .agg(
            *side_counts("source_rows", "target_rows"),
            to_money_or_zero(F.sum(F.when(in_source, amount))).alias("source_usd"),
            to_money_or_zero(F.sum(F.when(~in_source, amount))).alias("target_usd"),
        )
        .withColumn(
            "balanced", F.expr("source_rows = target_rows AND source_usd = target_usd")
        )
    )


def find_mismatched_ranges(
    source: DataFrame,
    target: DataFrame,
    time_column: str,
    amount_column: str,
    widths_minutes: Sequence[int] = DRILL_DOWN_WIDTHS_MINUTES,
) -> DataFrame:
    """Return the time ranges whose counts or sums differ, drilling down only into mismatched ranges.

    Each table is scanned once for per-minute totals, which are rolled up to every width. A range therefore
    aggregates at most one row per minute, regardless of data skew.
    """
    if any(
        parent_width % child_width
        for parent_width, child_width in pairwise(widths_minutes)
    ):
        raise ValueError("each width must divide the one before it")
    width = F.col("width_minutes")
    start = F.col("first_minute")
    ranges = _compare_ranges(
        _minute_totals(source, target, time_column, amount_column), widths_minutes
    )
    # Repartition by the widest range so that all the windows below share a single shuffle.
    ranges = ranges.withColumn(
        "widest", floor_to_multiple(start, widths_minutes[0])
    ).repartition("widest")
    for parent_width in widths_minutes[:-1]:
        parent_differs = F.bool_or(width == parent_width).over(
            Window.partitionBy("widest", floor_to_multiple(start, parent_width))
        )
        ranges = ranges.withColumn(
            "examined", (width >= parent_width) | parent_differs
        ).filter("examined")
    range_start = F.timestamp_micros(start * (MINUTE // MICROSECOND)).alias(
        "range_start"
    )
    return ranges.select(
        width, range_start, "source_rows", "lake_rows", "usd_difference"
    )


def _minute_totals(
    source: DataFrame, target: DataFrame, time_column: str, amount_column: str
) -> DataFrame:
    amount = F.col(amount_column)
    return (
        union_sides(source, target, time_column, amount_column)
        .filter(F.isnotnull(time_column))
        .groupBy(window_index(time_column, MINUTE).alias("minute"))
        .agg(
            *side_counts("source_rows", "lake_rows"),
            F.sum(F.when(F.col(IN_SOURCE), amount).otherwise(-amount)).alias(
                "usd_difference"
            ),
        )
    )


def _compare_ranges(
    minute_totals: DataFrame, widths_minutes: Sequence[int]
) -> DataFrame:
    return (
        minute_totals.withColumn(
            "width_minutes", F.explode(F.lit(list(widths_minutes)))
        )
        .groupBy(
            "width_minutes",
            floor_to_multiple(F.col("minute"), F.col("width_minutes")).alias(
                "first_minute"
            ),
        )
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("lake_rows").alias("lake_rows"),
            to_money_or_zero(F.sum("usd_difference")).alias("usd_difference"),
        )
        .filter("source_rows != lake_rows OR usd_difference != 0")
    )
