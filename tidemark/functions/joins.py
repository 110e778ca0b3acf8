"""Joins that handle skewed join keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sketches import find_frequent_values

# A key is hot if it meets both the fraction and row count thresholds, so there are a few hundred at most.
# Adaptive query execution splits any oversized partitions caused by less frequent keys.
HOT_KEY_FRACTION = 0.005
HOT_KEY_ROWS = 10_000


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys, which may include null. Reads only the key columns and shuffles no input rows."""
    frequent_df = find_frequent_values(df, F.xxhash64(*keys), HOT_KEY_FRACTION)
    return [
        row.value
        for row in frequent_df.filter(F.col("count") >= HOT_KEY_ROWS).collect()
    ]


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Collection[int] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, without shuffling a hot key into a single task.

    Rows with hot keys use a broadcast join against the matching lookup rows, one per hot key. All other
    rows use a regular join. ``how`` must be an inner join or any kind of left join. Pass precomputed key
    hashes as ``hot_keys`` to skip a scan; they affect only performance, not the result.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    is_hot = F.xxhash64(*keys).isin(*hot_keys)
    # Cast the lookup keys first, since equal values have equal hashes only if their types match.
    lookup_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    hot_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(lookup_hash.isin(*hot_keys))), keys, how
    )
    return df.filter(~is_hot).join(lookup_df, keys, how).unionByName(hot_df)
