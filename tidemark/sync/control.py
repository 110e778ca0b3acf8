"""Control tables shared by all syncs in a lake: definitions, watermarks and the run log.

Each sync stores its full state and recent runs in a single record under ``<lake>/_syncs``, so the watermark is always
consistent with the run that advanced it. Older runs are moved to archive files in batches of 100.
"""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import ConflictError, NotFoundError
from tidemark.functions.frames import create_empty_df
from tidemark.lake import Lake, Step
from tidemark.schemas import RUNNING, SUCCEEDED, SYNC_REGISTRY_SCHEMA, SYNC_RUN_SCHEMA
from tidemark.settings import from_record, to_record
from tidemark.storage import JsonRecord, is_plain_name, normalize_name, unique_name
from tidemark.sync.cursors import TimeWindows
from tidemark.sync.definition import Sync

RUNS_PER_ARCHIVE = 100

_RECORD_COLUMNS = """
    sync_name string, source_relation string, sync_kind string, interval_seconds bigint, mark bigint,
    log array<struct<sync_name string, sync_kind string, command string, run_id bigint, run_no int,
                     lo bigint, hi bigint, status string, rows_written bigint,
                     started_at timestamp, ended_at timestamp, message string>>
"""


@dataclass(frozen=True)
class Run:
    """A single attempt to process the cursor range ``[lo, hi)``.

    The bounds are None if the source was empty or unreachable. A retry gets a new ``run_id``
    but keeps ``run_no`` and any bounds. Timestamps are ISO 8601 strings.
    """

    run_id: int
    run_no: int
    lo: int | None
    hi: int | None
    started_at: str
    status: str = RUNNING
    rows_written: int | None = None
    ended_at: str | None = None
    message: str | None = None


@dataclass(frozen=True)
class SyncState:
    """A sync's state at record version ``number``. Everything before the watermark ``mark`` has been processed.

    ``sync_id`` is unique per declaration, so a sync redeclared under the same name inherits no state.
    ``target_id`` distinguishes the table that the watermark applies to from a recreated one with the same name.
    """

    number: int
    sync_id: str
    sync: Sync
    target_id: str
    mark: int | None = None
    run: Run | None = None

    @property
    def has_unfinished_run(self) -> bool:
        return self.run is not None and self.run.status != SUCCEEDED

    @property
    def next_run_no(self) -> int:
        if self.run is None:
            return 1
        return self.run.run_no if self.has_unfinished_run else self.run.run_no + 1

    def starting(self, lo: int | None, hi: int | None) -> Self:
        """Return a copy of this state with a new attempt in progress."""
        started_at = datetime.now(UTC).isoformat()
        return replace(
            self, run=Run(self.number + 1, self.next_run_no, lo, hi, started_at)
        )

    @property
    def step(self) -> Step:
        """The idempotency key that identifies the latest run to the target."""
        return Step(self.sync_id, self.run.run_no)


class ControlTables:
    """The sync state store, with per-sync access for the runner and DataFrames of all syncs for reporting."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._folder = f"{lake.location}/_syncs"

    def names(self) -> list[str]:
        """Return the names of the declared syncs."""
        return [name for name in self._names_ever() if self.exists(name)]

    def exists(self, name: str) -> bool:
        return "sync" in self._record(name).read()

    def load(self, name: str) -> SyncState:
        record = self._record(name).read()
        if "sync" not in record:
            raise NotFoundError(f"no sync named {name} is declared")
        sync = from_record(record["sync"])
        run = record["run"] and Run(**record["run"])
        return SyncState(
            record["number"],
            record["sync_id"],
            sync,
            record["target_id"],
            record["mark"],
            run,
        )

    def register(self, sync: Sync, target_id: str, mark: int | None) -> SyncState:
        version = self._record(sync.name).read().get("number", 0)
        return self.save(
            SyncState(version, unique_name(sync.name), sync, target_id, mark)
        )

    def save(self, state: SyncState) -> SyncState:
        """Persist an updated state. Raises ``ConflictError`` if the sync was modified since it was loaded."""
        sync = state.sync
        run = state.run and asdict(state.run)
        metadata = {
            "sync_name": sync.name,
            "sync_kind": sync.cursor.kind,
            "command": sync.describe(),
        }
        with self._record(sync.name).changing() as record:
            _check_state_version(record, state)
            record.update(
                metadata,
                number=state.number + 1,
                sync_id=state.sync_id,
                source_relation=sync.source.relation,
                interval_seconds=(
                    sync.cursor.interval_seconds
                    if isinstance(sync.cursor, TimeWindows)
                    else None
                ),
                target_id=state.target_id,
                mark=state.mark,
                run=run,
                sync=to_record(sync),
            )
            if run:
                previous_runs = [
                    entry
                    for entry in record.get("log", ())
                    if entry["run_id"] != run["run_id"]
                ]
                record["log"] = self._archive_oldest(
                    sync.name, [*previous_runs, metadata | run]
                )
        return replace(state, number=state.number + 1)

    def require_unchanged(self, state: SyncState) -> None:
        _check_state_version(self._record(state.sync.name).read(), state)

    def unregister(self, name: str) -> None:
        """Remove a sync's definition and watermark, if it is declared. Its run log is retained."""
        if self.exists(name):
            with self._record(name).changing() as record:
                tombstone = {
                    "number": record["number"] + 1,
                    "log": record.get("log", []),
                }
                record.clear()
                record.update(tombstone)

    def registry(self) -> DataFrame:
        """Return one row per declared sync, with its name, source and kind."""
        return self._declared().select(*SYNC_REGISTRY_SCHEMA.names)

    def progress(self) -> DataFrame:
        """Return one row per declared time-window sync, with its name, interval and watermark."""
        time_syncs_df = self._declared().filter(F.col("sync_kind") == TimeWindows.kind)
        last_processed_time = F.timestamp_micros("mark").alias("last_processed_time")
        return time_syncs_df.select(
            "sync_name", "interval_seconds", last_processed_time
        )

    def runs(self) -> DataFrame:
        """Return one row per run attempt, including those of dropped syncs. ``run_id`` increases within a sync."""
        records_df = self._read(
            [f"{self._folder}/{name}" for name in self._names_ever()]
        )
        is_time_sync = F.col("sync_kind") == TimeWindows.kind
        return (
            records_df.select(F.inline("log"))
            .distinct()
            .withColumns(
                {
                    f"range_{bound}": F.when(is_time_sync, F.timestamp_micros(bound))
                    for bound in ("lo", "hi")
                }
            )
            .select(*SYNC_RUN_SCHEMA.names, "run_no")
        )

    def _archive_oldest(self, name: str, run_log: list[dict]) -> list[dict]:
        """Archive each full batch of 100 runs, and remove it from the record 100 runs later.

        The delay ensures that a reader that listed the folder just before an archive was written still sees those runs.
        """
        if len(run_log) > 2 * RUNS_PER_ARCHIVE:
            run_log = run_log[RUNS_PER_ARCHIVE:]
        if len(run_log) == RUNS_PER_ARCHIVE + 1:
            self._record(name, f"runs_from_{run_log[0]['run_id']:010d}").write(
                {"log": run_log[:-1]}
            )
        return run_log

    def _record(self, name: str, file_stem: str = "state") -> JsonRecord:
        return JsonRecord(
            self._lake.storage,
            f"{self._folder}/{normalize_name(name)}/{file_stem}.json",
        )

    def _names_ever(self) -> list[str]:
        return list(filter(is_plain_name, self._lake.storage.folders(self._folder)))

    def _declared(self) -> DataFrame:
        return self._read([self._record(name).path for name in self.names()])

    def _read(self, paths: list[str]) -> DataFrame:
        """Read each JSON file in full, because a record may have been replaced by a longer one since it was listed."""
        spark = self._lake.spark
        return (
            spark.read.json(paths, _RECORD_COLUMNS, multiLine=True)
            if paths
            else create_empty_df(spark, _RECORD_COLUMNS)
        )


def _check_state_version(record: dict, state: SyncState) -> None:
    if record.get("number", 0) != state.number:
        raise ConflictError(
            f"sync {state.sync.name} was dropped or taken over during this run"
        )
