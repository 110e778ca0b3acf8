"""Reconcile a sync's target with its source and repair drift while the sync keeps running."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import UnsafeOperationError
from tidemark.functions.ranges import position_to_literal
from tidemark.functions.times import (
    Day,
    from_micros,
    filter_by_dates,
    to_micros,
    convert_ntz_to_utc,
)
from tidemark.lake import LakeTable, Snapshot
from tidemark.operators.drift import differing_rows, find_drifted_days
from tidemark.operators.reconcile import compare_counts
from tidemark.sync.control import SyncState
from tidemark.sync.cursors import TimeWindows
from tidemark.sync.runner import Syncs


class SyncAudit:
    """An audit of a time-window sync that copies rows, using its state at the time this object is created.

    Only rows before the watermark are audited. Rows copied beyond it, including by later runs, are neither
    reported nor modified. The same applies to rows before the sync's start or before ``since``. Pass ``since``
    if the source purges old rows; otherwise a repair will purge them from the lake too.
    """

    def __init__(self, syncs: Syncs, name: str, since: datetime | None = None):
        state = syncs.control.load(name)
        sync, spark = state.sync, syncs.lake.spark
        self._table = syncs.target(sync)
        if not isinstance(self._table, LakeTable):
            raise UnsafeOperationError(f"sync {name} does not write to a lake table")
        # Take the snapshot after loading the watermark, so it contains every row synced before the watermark.
        self._snapshot = self._table.snapshot()
        _require_started_copy(state, self._snapshot)
        self._time_column = sync.cursor.column
        self._run_columns = [sync.run_column] if sync.run_column else []
        self.mark = from_micros(state.mark)

        lo = _lower_bound(sync.cursor, since)
        event_time = F.col(self._time_column)
        time_type = self._snapshot.layout.schema[self._time_column].dataType
        self._is_outside = event_time >= position_to_literal(state.mark, time_type)
        if lo is None:
            # This bound excludes no rows, but a partitioned database read requires both bounds.
            lo = sync.cursor.first_mark(spark, sync.source)
        else:
            self._is_outside |= event_time < position_to_literal(lo, time_type)
        self._due = convert_ntz_to_utc(
            sync.source.read_range(spark, self._time_column, lo, state.mark)
        )

    def counts(self) -> DataFrame:
        """Return one row with the source and target row counts before the watermark, and whether they match."""
        counts_df = compare_counts(
            self._due, self._copied(), self._time_column, mark=None
        )
        return counts_df.drop("source_rows", "target_rows")

    def differing_rows(self) -> DataFrame:
        """Return the missed inserts, updates and deletes; see :func:`tidemark.operators.drift.differing_rows`."""
        return differing_rows(self._due, self._copied(), self._time_column)

    def repair(self) -> set[Day]:
        """Reload the dates that have drifted, and return them. Reloaded rows have no run number."""
        target_df = self._copied()
        drifted_days = find_drifted_days(self._due, target_df, self._time_column)
        if drifted_days:
            drifted = self._snapshot.on_days(drifted_days)
            reloaded_df = filter_by_dates(
                self._due, self._time_column, drifted_days
            ).select(*target_df.columns)
            repaired_df = (
                drifted.read()
                .filter(self._is_outside)
                .unionByName(reloaded_df, allowMissingColumns=True)
            )
            self._table.commit(self._table.stage(repaired_df, replacing=drifted))
        return drifted_days

    def _copied(self) -> DataFrame:
        """Return the target rows to audit, including those with a null time, since no run will account for them."""
        return (
            self._snapshot.read()
            .filter(~self._is_outside | F.isnull(self._time_column))
            .drop(*self._run_columns)
        )


def _require_started_copy(state: SyncState, target: Snapshot) -> None:
    sync = state.sync
    is_copy = (
        isinstance(sync.cursor, TimeWindows)
        and sync.command is None
        and sync.merge is None
    )
    if not is_copy or target.layout.time_column != sync.cursor.column:
        raise UnsafeOperationError(
            f"sync {sync.name} is not a plain copy by time, so its target need not equal its source"
        )
    if state.mark is None:
        raise UnsafeOperationError(f"sync {sync.name} has not copied anything yet")


def _lower_bound(cursor: TimeWindows, since: datetime | None) -> int | None:
    """Return the later of the sync's start and ``since``, or None if neither is set."""
    bounds = [since, datetime.fromisoformat(cursor.start) if cursor.start else None]
    return max((to_micros(bound) for bound in bounds if bound), default=None)
