"""Build SCD Type 2 history from a change feed that may contain late or duplicate events."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.frames import conform_to_schema
from tidemark.functions.joins import find_hot_keys, skew_aware_join
from tidemark.functions.running import with_following_min
from tidemark.lake import LakeTable, Step
from tidemark.lake.layout import TableLayout
from tidemark.operators.keyed import KeyRanges, prune_snapshot
from tidemark.operators.merge import DELETE, filter_row_changes
from tidemark.session import cached

# Table section that logs the key, sequence, timestamp and operation of every change, including deletes.
_TIMELINE = "timeline"


@dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 ``table`` with one row per insert or update in a change feed.

    Rows contain the feed's ``sequence``, ``keys`` and any other selected columns, followed by ``valid_from`` (the
    change's timestamp), and ``valid_to`` and ``ended_by`` (the timestamp and operation of the key's next change).
    Changes are ordered only by sequence, an integer that must be unique except among duplicates of the same change.
    """

    table: LakeTable
    keys: Sequence[str]
    sequence: str
    time_column: str
    op_column: str = "op"

    @staticmethod
    def schema(feed_schema: StructType) -> StructType:
        """Build the history table's schema from the feed columns to retain."""
        base_schema = feed_schema.toNullable().add("valid_from", "timestamp")
        return base_schema.add("valid_to", "timestamp").add("ended_by", "string")

    def apply(self, feed: DataFrame, step: Step | None = None) -> None:
        """Apply a batch and update the affected validity periods, rewriting only partitions that contain its keys."""
        keys = list(self.keys)
        snapshot = self.table.snapshot()
        base_schema = snapshot.layout.schema[:-2]
        changes = filter_row_changes(feed, keys, self.op_column).withColumn(
            "valid_from", F.col(self.time_column)
        )
        changes = conform_to_schema(
            changes,
            StructType([*base_schema, feed.schema[self.op_column]]).toNullable(),
        )
        timeline_columns = [*keys, self.sequence, "valid_from", self.op_column]
        with cached(changes.select(*keys).distinct()) as changed_keys:
            if not (key_ranges := KeyRanges(changed_keys, keys, snapshot.layout)):
                return
            layout = TableLayout(
                changes.select(*timeline_columns).schema,
                None,
                key_ranges.key_column,
                snapshot.layout.keys_per_range,
            )
            timeline = self.table.snapshot(_TIMELINE, if_absent=layout)
            seen_changes = skew_aware_join(
                key_ranges.read(timeline).select(*timeline_columns),
                changed_keys,
                keys,
                "left_semi",
            )
            with cached(
                changes.distinct().join(seen_changes, self.sequence, "left_anti")
            ) as new_changes:
                pruned_snapshot = prune_snapshot(snapshot, key_ranges.locate(snapshot))
                stored = pruned_snapshot.read()
                hot_keys = find_hot_keys(stored, keys)
                unaffected, affected = (
                    skew_aware_join(stored, changed_keys, keys, how, hot_keys)
                    for how in ("anti", "semi")
                )
                new_versions = new_changes.filter(
                    F.col(self.op_column) != DELETE
                ).select(*base_schema.names)
                period_ends = self._ends(
                    seen_changes.unionByName(new_changes.select(*timeline_columns))
                )
                versions = (
                    affected.select(*base_schema.names)
                    .union(new_versions)
                    .join(period_ends, self.sequence)
                )
                staged = self.table.stage(
                    unaffected.unionByName(versions), pruned_snapshot
                )
                self.table.commit(
                    replace(
                        staged,
                        along_with=self.table.stage(new_changes, timeline.nothing()),
                    ),
                    step,
                )

    def _ends(self, changes: DataFrame) -> DataFrame:
        """Derive each change's ``valid_to`` and ``ended_by`` from the next change to the same key."""
        changes = changes.withColumn(
            "_entry", F.struct(self.sequence, "valid_from", self.op_column)
        )
        with_next_change = with_following_min(
            changes, "_next", "_entry", self.sequence, self.keys
        )
        return with_next_change.select(
            self.sequence,
            F.col("_next.valid_from").alias("valid_to"),
            F.col("_next")[self.op_column].alias("ended_by"),
        )
