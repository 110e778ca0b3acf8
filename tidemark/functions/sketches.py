"""Approximate distinct counts, quantiles and frequent values using sketches that can be stored and merged.

A sketch takes tens of kilobytes, and a large table is scanned by hundreds of thousands of tasks. Merging all
their sketches in a single final task would take longer than the scan, so they are merged in two stages.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# 2**15 registers: at most 32 kB per sketch, with a standard error of 0.6%.
_REGISTER_BITS = 15
_MERGE_BUCKETS = 512
_MAX_QUANTILE_SKETCH_SIZE = 65535


def merge_bucket_id() -> Column:
    """Return the bucket ID for the first merge stage. It is constant within a task, so it adds no extra sketches."""
    return F.pmod(F.spark_partition_id(), _MERGE_BUCKETS).alias("_branch")


def as_integer_key(value: Column) -> Column:
    """Hash a value of any type to an integer for :func:`distinct_sketch`, preserving nulls."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(integer_col: Column | str) -> Column:
    """Aggregate non-null integers into a HyperLogLog sketch. With string input, empty strings would be skipped."""
    return F.hll_sketch_agg(integer_col, _REGISTER_BITS)


def estimate_distinct_count(sketch_col: Column | str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)))


def approx_quantiles_by_group(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute ``row_count``, approximate ``quantiles`` and ``largest`` per group over non-null numeric values.

    Each quantile is an actual input value, provided the values have at most 15 digits. The KLL sketch is
    sized so that its error stays within half of ``rank_error`` with 99% confidence.
    """
    if (sketch_size := ceil(5 / rank_error)) > _MAX_QUANTILE_SKETCH_SIZE:
        raise ValueError(
            f"no sketch is large enough for a rank error below {5 / _MAX_QUANTILE_SKETCH_SIZE:.2g}"
        )
    partial_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(group_col, merge_bucket_id())
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_double(F.col(value_col).cast("double"), sketch_size).alias(
                "sketch"
            ),
            F.max(value_col).alias("largest"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", sketch_size), F.lit(list(probabilities))
    )
    return partial_df.groupBy(group_col).agg(
        F.sum("row_count").alias("row_count"),
        quantiles.cast(ArrayType(df.schema[value_col].dataType)).alias("quantiles"),
        F.max("largest").alias("largest"),
    )


def find_frequent_values(
    df: DataFrame, value: Column, min_fraction: float
) -> DataFrame:
    """Return each non-null ``value`` whose estimated ``count`` is at least ``min_fraction`` of all non-null values.

    The count error is at most a tenth of that threshold, so the result has at most about 1/``min_fraction`` rows.
    Each merge bucket reports its top-k values and their counts; omitted values are too rare to matter.
    """
    top_k = F.call_function(
        "approx_top_k",
        value,
        F.lit(ceil(10 / min_fraction)),
        F.lit(ceil(40 / min_fraction)),
    )
    # Store each bucket's total as the count of a null item to avoid a separate scan.
    bucket_total = F.struct(F.lit(None).alias("item"), F.count("*").alias("count"))
    counts_df = (
        df.filter(value.isNotNull())
        .groupBy(merge_bucket_id())
        .agg(F.concat(top_k, F.array(bucket_total)).alias("listed"))
        .select(F.inline("listed"))
        .groupBy(F.col("item").alias("value"))
        .agg(F.sum("count").alias("count"))
    )
    total_count = counts_df.filter(F.isnull("value")).select("count").scalar()
    return counts_df.filter(
        F.isnotnull("value") & (F.col("count") >= min_fraction * total_count)
    )
