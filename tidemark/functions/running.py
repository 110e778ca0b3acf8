"""Running aggregates that scale to arbitrarily large groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` as the maximum of ``value_col`` over the group's preceding rows (null for the first row)."""
    return _with_running_aggregate(
        df, output_col, value_col, order, group_cols, F.max, F.greatest
    )


def with_following_min(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` as the minimum of ``value_col`` over the group's following rows (null for the last row).

    ``order`` must be an integer column.
    """
    reversed_df = df.withColumn("_backwards", F.bitwise_not(order))
    return _with_running_aggregate(
        reversed_df, output_col, value_col, ["_backwards"], group_cols, F.min, F.least
    ).drop("_backwards")


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` as the sum of ``value_col`` over the group's preceding rows (0 for the first row)."""
    return _with_running_aggregate(
        df,
        output_col,
        value_col,
        order,
        group_cols,
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    group_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate over each group's preceding rows, using evenly sized range partitions.

    A plain window would process a whole group in one task. Instead, each partition is scanned
    independently and combined with the aggregate of the preceding partitions. Range boundaries
    are sampled, so the partitioned data is checkpointed: both consumers, and any retried task,
    must see the same boundaries. ``order`` must be unique within a group, and ``group_cols``
    must not contain nulls.
    """
    repartitioned_df = df.repartitionByRange(*group_cols, *order)
    checkpointed_df = materialize(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_df = (
        checkpointed_df.groupBy(*group_cols, "_slice")
        .agg(aggregate(value_col).alias("_carried"))
        .withColumn(
            "_carried",
            aggregate("_carried").over(
                preceding_window.partitionBy(*group_cols).orderBy("_slice")
            ),
        )
    )
    local_aggregate = aggregate(value_col).over(
        preceding_window.partitionBy(*group_cols, "_slice").orderBy(*order)
    )
    return (
        checkpointed_df.join(prefix_df, [*group_cols, "_slice"])
        .withColumn(output_col, combine(F.col("_carried"), local_aggregate))
        .drop("_slice", "_carried")
    )
