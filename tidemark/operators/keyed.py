"""Key-based partition pruning for lake tables. Cost scales with the lookup keys rather than the table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from tidemark.functions.frames import quote_identifier
from tidemark.lake import Snapshot
from tidemark.lake.layout import BATCH_COLUMN, BUCKET_COLUMN, DAY_COLUMN, TableLayout
from tidemark.session import materialize

STORED_AT = "_stored_at"

# Maximum number of 64-bit words in a key filter, so it can be broadcast regardless of the number of keys.
FILTER_WORDS = 1 << 20


class KeyFilter:
    """A bitmap filter on the ``keys`` of ``rows`` that rejects most non-matching rows without shuffling them.

    Collisions cause false positives, so rows that pass still need an exact join. Adjacent integers share a word, which
    keeps the bitmap small for recent IDs. Probed rows must have the same key types as ``rows``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        key_hash = _key_hash(rows, keys)
        word_index = F.pmod(F.shiftright(key_hash, 6), FILTER_WORDS)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
        )
        self._words = rows.groupBy(word_index.alias("_key_word")).agg(
            F.bit_or(bit_mask).alias("_key_bits")
        )
        self._is_set = (word_index == F.col("_key_word")) & (
            bit_mask.bitwiseAND(F.col("_key_bits")) != 0
        )

    def build(self) -> None:
        """Materialize the bitmap to avoid re-aggregating the keys on every use."""
        self._words = materialize(self._words)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return rows.join(F.broadcast(self._words), self._is_set, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which cannot match any key."""
        return rows.join(F.broadcast(self._words), self._is_set, "left_anti")


class KeyRanges:
    """The buckets that the ``keys`` of ``rows`` map to in a layout, with the min and max key per bucket.

    Nothing is pruned unless the layout is bucketed by one of the key columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], layout: TableLayout):
        self._rows, self._keys = rows, list(keys)
        self.filter = KeyFilter(rows, keys)
        self.key_column = layout.key_column if layout.key_column in keys else None
        has_ranges = self.key_column is not None and layout.has_integer_key
        key = quote_identifier(self.key_column) if has_ranges else F.lit(None)
        bounds = (
            rows.groupBy(layout.bucket() if self.key_column else F.lit(None))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        self._buckets = {bucket for bucket, _, _ in bounds}
        predicates = (
            f"({key} >= {min_key} AND {key} <= {max_key})"
            for _, min_key, max_key in bounds
        )
        self._condition = " OR ".join(predicates) if has_ranges and bounds else "TRUE"

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the rows in the key ranges. IDs tend to increase over time, so most files in a bucket are skipped too."""
        if self.key_column:
            snapshot = snapshot.narrowed(
                lambda _, partition: partition.bucket in self._buckets
            )
        return snapshot.read_stored().filter(self._condition)

    def look_up(
        self, snapshot: Snapshot, *aggregates: Column, exact: bool = True
    ) -> DataFrame:
        """Aggregate the stored rows for each lookup key.

        A single old key can widen a range to most of its bucket, so the bitmap filter is applied first. Aggregating
        before the exact join reduces hot keys before the shuffle. Callers that join the result to the keys
        themselves can pass ``exact=False``, in which case the result may include false positives.
        """
        aggregated = (
            self.filter.passing(self.read(snapshot))
            .groupBy(*self._keys)
            .agg(*aggregates)
        )
        return (
            aggregated.join(self._rows.select(*self._keys), self._keys, "left_semi")
            if exact
            else aggregated
        )

    def locate(
        self, snapshot: Snapshot, *aggregates: Column, exact: bool = True
    ) -> DataFrame:
        """Return the batches and partitions containing each matched key, plus any additional ``aggregates``.

        Only the key columns and the aggregated columns are read.
        """
        locations = F.collect_set(
            F.struct(BATCH_COLUMN, DAY_COLUMN, BUCKET_COLUMN)
        ).alias(STORED_AT)
        return self.look_up(snapshot, locations, *aggregates, exact=exact)


def prune_snapshot(snapshot: Snapshot, key_locations: DataFrame) -> Snapshot:
    """Keep only partitions containing a located key. The collect is bounded by the snapshot's partition count."""
    matched_partitions = {
        tuple(location)
        for location in key_locations.select(F.inline(STORED_AT)).distinct().collect()
    }
    return snapshot.narrowed(
        lambda batch, partition: (batch, *partition) in matched_partitions
    )


def has_binary_equality(key_type: DataType) -> bool:
    """Return whether the type is an integer or uncollated string, for which equal values are byte-identical."""
    return isinstance(key_type, IntegralType) or key_type == StringType()


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash only the integer and uncollated string keys, since equal collated strings can differ in their bytes."""
    key_types = {
        key: field.dataType
        for key, field in zip(keys, rows.select(*keys).schema, strict=True)
    }
    if len(keys) == 1 and isinstance(key_types[keys[0]], IntegralType):
        return F.col(keys[0]).cast("long")
    hashable_keys = (key for key in keys if has_binary_equality(key_types[key]))
    return F.xxhash64(F.lit(0), *hashable_keys)
