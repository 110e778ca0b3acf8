"""Row hashes and deterministic pseudorandom values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns.

    Spark's hash skips nulls, so ``('a', null)`` would collide with ``(null, 'a')``. Including a
    null indicator for each column distinguishes them.
    """
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return two independent hashes (128 bits in total) to shuffle instead of a wide row."""
    return [row_hash(columns, seed).alias(f"_digest_{seed}") for seed in (1, 2)]


def deterministic_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in [0, 1) that depends only on the arguments.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    Different salts produce independent values.
    """
    bits = F.xxhash64(F.lit(seed).cast("long"), key, F.lit(salt))
    return F.shiftrightunsigned(bits, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)
