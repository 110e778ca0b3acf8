"""Row-level drift detection between a source and its lake copy.

A windowed sync never rereads a closed window, so it misses updates, deletes and backdated inserts.
These checks detect them. The two sides are compared as multisets over all of the lake's columns,
using null-safe equality and taking duplicate counts into account.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_digest, row_hash, deterministic_uniform
from tidemark.functions.times import Day, row_utc_date, filter_by_dates
from tidemark.operators.reconcile import IN_SOURCE, side_counts, union_sides


def find_drifted_days(
    source_df: DataFrame, lake_df: DataFrame, time_column: str
) -> set[Day]:
    """Return the UTC dates on which the source and lake rows differ.

    Row hashes are summed into a per-date checksum that is order-independent but sensitive to duplicates,
    so each task shuffles only one row per date. The false-negative probability is about 1 in 2**64 per date.
    """
    fingerprint = row_hash(lake_df.columns).cast("decimal(20,0)")
    mismatched_df = (
        union_sides(source_df, lake_df, *lake_df.columns)
        .groupBy(row_utc_date(lake_df.schema, time_column).alias("day"))
        .agg(
            *side_counts("source_rows", "lake_rows"),
            F.sum(F.when(F.col(IN_SOURCE), fingerprint).otherwise(-fingerprint)).alias(
                "hash_difference"
            ),
        )
        .filter("source_rows != lake_rows OR hash_difference != 0")
    )
    return {day for (day,) in mismatched_df.select("day").collect()}


def differing_rows(
    source_df: DataFrame, lake_df: DataFrame, time_column: str
) -> DataFrame:
    """Return the rows whose occurrence counts differ between the source and the lake, with both counts.

    Most history matches, so full rows are shuffled only for the dates that have drifted.
    """
    drifted_days = find_drifted_days(source_df, lake_df, time_column)
    return (
        filter_by_dates(
            union_sides(source_df, lake_df, *lake_df.columns), time_column, drifted_days
        )
        .groupBy(*lake_df.columns)
        .agg(*side_counts("source_copies", "lake_copies"))
        .filter("source_copies != lake_copies")
    )


def compare_keys(source_df: DataFrame, lake_df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key with its row counts and ``drift`` type, which is null if the sides match.

    The types are 'missing' (source only), 'extra' (lake only), 'copies' (same rows, different duplicate
    counts) and 'changed' (different values). Rows are shuffled as 128-bit digests.
    """
    digest_counts_df = (
        union_sides(source_df, lake_df, *lake_df.columns)
        .filter(F.isnotnull(key))
        .groupBy(key, *row_digest(lake_df.columns))
        .agg(*side_counts("source_copies", "lake_copies"))
    )
    source_rows = F.sum("source_copies")
    lake_rows = F.sum("lake_copies")
    drift_type = (
        F.when(lake_rows == 0, "missing")
        .when(source_rows == 0, "extra")
        .when(F.min(F.least("source_copies", "lake_copies")) == 0, "changed")
        .when(F.bool_or(F.col("source_copies") != F.col("lake_copies")), "copies")
    )
    return digest_counts_df.groupBy(key).agg(
        drift_type.alias("drift"),
        source_rows.alias("source_rows"),
        lake_rows.alias("lake_rows"),
    )


def find_drifted_keys(source_df: DataFrame, lake_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose source and lake rows differ; see :func:`compare_keys`."""
    return compare_keys(source_df, lake_df, key).filter(F.isnotnull("drift"))


def estimate_drift(
    source_df: DataFrame, lake_df: DataFrame, key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate the proportion of drifted keys by sampling a ``fraction`` of all keys.

    Sampling is based on the key's hash, so the same keys are selected on both sides and on every rerun.
    """

    def sample_by_key(df: DataFrame) -> DataFrame:
        cast_key = F.col(key).cast(lake_df.schema[key].dataType)
        return df.filter(
            deterministic_uniform(cast_key, seed, "drift sample") < fraction
        )

    return (
        compare_keys(sample_by_key(source_df), sample_by_key(lake_df), key)
        .agg(F.count("*").alias("sampled_ids"), F.count("drift").alias("drifted_ids"))
        .withColumn("drift_share", F.try_divide("drifted_ids", "sampled_ids"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys with more than one row, plus the null key if present.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 when the values conflict.
    """
    return (
        df.groupBy(key, *row_digest(df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter((F.col("row_count") > 1) | F.isnull(key))
    )
