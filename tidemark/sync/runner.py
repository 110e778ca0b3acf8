"""Run syncs with exactly-once semantics.

A run logs its range, stages the rows, commits them to the target under its run number, and then logs
success, which advances the watermark. If it is interrupted at any point, the next run retries the same
range under the same run number. Commits are idempotent: the target accepts each number only once.
"""

import logging
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegralType, TimestampType

from tidemark.errors import UnsafeOperationError
from tidemark.functions.frames import conform_to_schema
from tidemark.functions.ranges import to_position
from tidemark.functions.times import DAY, MICROSECOND, from_micros
from tidemark.lake import Lake, LakeTable, StagedWrite
from tidemark.lake.layout import TableLayout
from tidemark.lake.upkeep import compact_if_due
from tidemark.operators.merge import stage_merge
from tidemark.schemas import FAILED, RUNNING, SUCCEEDED
from tidemark.session import submit
from tidemark.sync.catalog_table import CatalogTable, InCatalog, StagedFolder
from tidemark.sync.control import ControlTables, Run, SyncState
from tidemark.sync.cursors import Range
from tidemark.sync.definition import Sync

log = logging.getLogger(__name__)

Target = LakeTable | CatalogTable


@dataclass(frozen=True)
class StagedRun:
    """A run that has written its rows but not recorded success. ``write`` is the pending commit, if any."""

    state: SyncState
    rows_written: int
    write: StagedWrite | StagedFolder | None = None


class Syncs:
    """Manages the syncs for one lake. All state is stored in the lake, so any process can run a sync by name.

    In all methods, ``as_of`` is the logical time of the run and defaults to the current time.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.control = ControlTables(lake)

    def target(self, sync: Sync) -> Target:
        """Return a handle to a sync's target table, whether or not it exists."""
        if isinstance(sync.target, InCatalog):
            return CatalogTable(self.lake.spark, sync.target.name)
        return self.lake.table(sync.target)

    def declare(
        self, sync: Sync, as_of: datetime | None = None, *, backfill: bool = True
    ) -> Target:
        """Register a sync, create its target if missing, and backfill all history in an initial run.

        Appending to a non-empty target is rejected, since the backfill would duplicate its rows; use
        :meth:`adopt` to resume loading such a table. Returns the target.
        """
        target = self.target(sync)
        if sync.appends and target.exists() and not target.read().isEmpty():
            raise UnsafeOperationError(
                f"{target.name} has rows already; a backfill would double them"
            )
        self.adopt(sync, mark=None)
        if backfill:
            self.run(sync.name, as_of)
        return target

    def adopt(self, sync: Sync, mark: datetime | int | None) -> Target:
        """Register a sync whose target already contains all rows before the watermark ``mark``. Returns the target."""
        if self.control.exists(sync.name):
            raise UnsafeOperationError(f"sync {sync.name} is declared already")
        target = self.target(sync)
        schema_df = sync.target_shape(self.lake.spark)
        if target.exists():
            # Fail now, rather than on every run, if the sync's output is incompatible with the target schema.
            conform_to_schema(schema_df, target.schema())
        elif isinstance(target, CatalogTable):
            target.define(
                TableLayout(
                    schema_df.schema.toNullable(), _time_column(sync, schema_df)
                )
            )
        else:
            self.lake.create_shadow(
                sync.target,
                schema_df,
                _time_column(sync, schema_df),
                key_column=_find_key_column(sync, schema_df),
            )
        if sync.reloads and target.snapshot().layout.time_column != _time_column(
            sync, schema_df
        ):
            raise UnsafeOperationError(
                f"{target.name} is not partitioned by the dates that {sync.name} reloads"
            )
        self.control.register(sync, target.table_id(), to_position(mark))
        return target

    def drop(self, name: str) -> None:
        """Remove a sync's definition and watermark, if it is declared. The target keeps its rows."""
        self.control.unregister(name)

    def run(
        self,
        name: str,
        as_of: datetime | None = None,
        until: datetime | int | None = None,
    ) -> Run:
        """Process all pending rows, or only those before ``until``, and advance the watermark."""
        return self.commit(self.stage(name, as_of, until))

    def run_all(
        self,
        as_of: datetime | Mapping[str, datetime] | None = None,
        max_workers: int = 8,
    ) -> dict[str, Run]:
        """Run all declared syncs, up to ``max_workers`` concurrently. ``as_of`` may map sync names to run times.

        A failed sync does not block the others; all failures are raised together at the end.
        """
        names = self.control.names()
        run_times = as_of if isinstance(as_of, Mapping) else dict.fromkeys(names, as_of)
        with ThreadPoolExecutor(max_workers) as pool:
            futures = {
                name: submit(self.lake.spark, pool, self.run, name, run_times.get(name))
                for name in names
            }
        if errors := {
            name: error
            for name, future in futures.items()
            if (error := future.exception())
        }:
            raise ExceptionGroup(
                f"these syncs failed: {', '.join(errors)}", list(errors.values())
            )
        return {name: future.result() for name, future in futures.items()}

    def stage(
        self,
        name: str,
        as_of: datetime | None = None,
        until: datetime | int | None = None,
    ) -> StagedRun:
        """Recover any interrupted run, then stage the next run's rows. This is the first phase of :meth:`run`."""
        state = self.recover(name, as_of)
        if until is not None and state.sync.reloads:
            raise UnsafeOperationError(
                f"sync {name} reloads whole dates, and cannot stop part of the way"
            )
        with self._logging_failure(state.starting(None, None)):
            lo, hi = self.due_range(state, as_of) or (None, None)
        if until is not None and lo is not None:
            hi = max(lo, min(hi, to_position(until)))
        return self._attempt(state, lo, hi, as_of)

    def commit(self, staged: StagedRun) -> Run:
        """Commit the staged rows, advance the watermark and compact if due. This is the second phase of :meth:`run`."""
        state = self._commit(staged)
        if staged.write and isinstance(target := self.target(state.sync), LakeTable):
            compact_if_due(target)
        return state.run

    def recover(self, name: str, as_of: datetime | None = None) -> SyncState:
        """Retry the sync's last run with its original bounds if it failed or was interrupted."""
        state = self.control.load(name)
        if not state.has_unfinished_run:
            return state
        if state.run.status == RUNNING:
            state = self._end(
                state, FAILED, message="interrupted before it recorded success"
            )
        if state.run.lo is None:
            return state
        return self._commit(self._attempt(state, state.run.lo, state.run.hi, as_of))

    def due_range(self, state: SyncState, as_of: datetime | None = None) -> Range:
        """Return the cursor range that a run at ``as_of`` would process."""
        return state.sync.cursor.next_range(
            self.lake.spark, state.sync.source_at(as_of), state.mark, as_of
        )

    def _attempt(
        self, state: SyncState, lo: int | None, hi: int | None, as_of: datetime | None
    ) -> StagedRun:
        state = self.control.save(state.starting(lo, hi))
        sync, step = state.sync, state.step
        if lo is None or lo - sync.overlap == hi:
            return StagedRun(state, rows_written=0)
        with self._logging_failure(state):
            target = self.target(sync)
            if target.table_id() != state.target_id:
                raise UnsafeOperationError(
                    f"{target.name} was replaced, so the mark is wrong; declare {sync.name} again"
                )
            if (rows_written := target.rows_written_by(step)) is not None:
                return StagedRun(state, rows_written)
            df = sync.rows_for(
                self.lake.spark, sync.source_at(as_of), lo, hi, step.number
            )
            if sync.merge:
                write = stage_merge(
                    target, df, sync.merge.keys, sync.merge.order, sync.merge.op_column
                )
            elif sync.reloads:
                write = target.stage_days(
                    df,
                    (
                        from_micros(ts).date()
                        for ts in range(lo, hi, DAY // MICROSECOND)
                    ),
                )
            else:
                write = target.stage(df)
            return StagedRun(state, write.row_count, write)

    def _commit(self, staged: StagedRun) -> SyncState:
        state = staged.state
        self.control.require_unchanged(state)
        if staged.write:
            with self._logging_failure(state):
                self.target(state.sync).commit(staged.write, state.step)
        return self._end(
            replace(state, mark=state.run.hi),
            SUCCEEDED,
            rows_written=staged.rows_written,
        )

    @contextmanager
    def _logging_failure(self, state: SyncState) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self._end(state, FAILED, message=f"{type(error).__name__}: {error}")
            raise

    def _end(self, state: SyncState, status: str, **run_fields) -> SyncState:
        run = replace(
            state.run,
            status=status,
            ended_at=datetime.now(UTC).isoformat(),
            **run_fields,
        )
        log.info(
            "sync %s: run %d %s, %s", state.sync.name, run.run_no, status, run_fields
        )
        return self.control.save(replace(state, run=run))


def _time_column(sync: Sync, schema_df: DataFrame) -> str | None:
    time_columns = [
        column.name
        for column in schema_df.schema
        if column.dataType in (TimestampType(), DateType())
    ]
    return sync.time_column or (
        sync.cursor.column if sync.cursor.column in time_columns else None
    )


def _find_key_column(sync: Sync, schema_df: DataFrame) -> str | None:
    merge_keys = sync.merge.keys if sync.merge else ()
    return next(
        (
            key
            for key in merge_keys
            if isinstance(schema_df.schema[key].dataType, IntegralType)
        ),
        None,
    )
