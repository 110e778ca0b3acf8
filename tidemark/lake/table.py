"""Lake tables with staged writes and atomic commits.

Each write goes to its own directory, which readers ignore until it is committed to the table's small manifest file.
A failed job, a lost executor or a retried run can therefore leave orphan files, but never missing or duplicate
rows. Consecutive appends are recorded as a range of writes within one batch, so they do not grow the manifest.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import ConflictError, NotFoundError, UnsafeOperationError
from tidemark.functions.frames import create_literal_df
from tidemark.functions.times import Day
from tidemark.lake.layout import BATCH_COLUMN, WRITE_COLUMN, TableLayout
from tidemark.lake.snapshot import Batch, CommittedStep, Snapshot
from tidemark.storage import JsonRecord, Storage, unique_name

log = logging.getLogger(__name__)

# The section visible to readers. Operators store their per-table state in additional sections.
DATA_DIR = "data"

# Reading a date lists every write in the batches that contain it, so cap a batch at one day of per-minute writes.
WRITES_PER_BATCH = 1440


class Step(NamedTuple):
    """An idempotent writer's unit of work, such as a sync run or a streaming micro-batch.

    Step numbers increase monotonically. A table commits each step once and ignores replays.
    """

    writer: str
    number: int


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed, and the part of the table it will replace.

    ``along_with`` is a write to another section, published atomically in the same commit.
    """

    batch: Batch
    row_count: int
    replacing: Snapshot
    along_with: "StagedWrite | None" = None


class LakeTable:
    """A table in a lake. Get one from :class:`tidemark.lake.Lake`.

    Key uniqueness is not enforced, so duplicates are kept. Supports one writer process and any number of readers.
    """

    def __init__(self, spark: SparkSession, storage: Storage, name: str, location: str):
        self.spark = spark
        self.storage = storage
        self.name = name
        self.location = location
        self._record = JsonRecord(storage, f"{location}/_published.json")

    def exists(self) -> bool:
        return bool(self._record.read())

    def table_id(self) -> str:
        """Return the ID that distinguishes this table from earlier or later tables with the same name."""
        return self.snapshot().table_id

    def schema(self) -> StructType:
        return self.snapshot().layout.schema

    def sections(self) -> list[str]:
        return list(self._record.read().get("sections", [DATA_DIR]))

    def snapshot(
        self, section: str = DATA_DIR, if_absent: TableLayout | None = None
    ) -> Snapshot:
        """Return a section's current snapshot, or an empty one with layout ``if_absent`` if it was never written."""
        return self._snapshot(self._record.read(), section, if_absent)

    def read(self) -> DataFrame:
        """Read the committed rows. The DataFrame does not reflect later writes."""
        return self.snapshot().read()

    def rows_written_by(self, step: Step) -> int | None:
        """Return the row count of ``step`` if it is its writer's latest committed step, otherwise None."""
        committed = self.snapshot().steps.get(step.writer)
        return (
            committed.row_count
            if committed and committed.number == step.number
            else None
        )

    def define(self, layout: TableLayout, df: DataFrame | None = None) -> None:
        """Create or replace the table. If writing ``df`` fails, the existing table is unchanged."""
        manifest = {
            "table_id": unique_name("table"),
            "version": 1,
            "steps": {},
            "sections": {},
        }
        staged = self.stage(df, self._snapshot(manifest, DATA_DIR, layout))
        self._publish(staged, manifest)
        self._record.write(manifest)

    def drop(self) -> None:
        """Drop the table if it exists. Data files are not deleted."""
        if self.exists():
            self._record.write({})

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append rows, matching columns by name. Columns not in the table schema are ignored."""
        self.commit(self.stage(df), step)

    def append_values(
        self, values: Sequence[Sequence], columns: Sequence[str] | None = None
    ) -> None:
        """Append a few literal rows, with values in schema order or ``columns`` order. Omitted columns are null."""
        schema = self.schema()
        input_schema = StructType([schema[name] for name in columns or schema.names])
        missing_columns = {
            name: F.lit(None) for name in schema.names if name not in input_schema.names
        }
        self.append(
            create_literal_df(self.spark, values, input_schema).withColumns(
                missing_columns
            )
        )

    def overwrite(self, df: DataFrame, step: Step | None = None) -> None:
        """Overwrite all rows. ``df`` may be derived from the table itself."""
        self.commit(self.stage(df, replacing=self.snapshot()), step)

    def replace_days(self, df: DataFrame, days: Iterable[Day]) -> None:
        """Overwrite the given date partitions. Dates with no rows in ``df`` become empty."""
        self.commit(self.stage_days(df, days))

    def stage_days(self, df: DataFrame, days: Iterable[Day]) -> StagedWrite:
        """Stage a :meth:`replace_days` write without committing it."""
        days = frozenset(days)
        staged = self.stage(df, replacing=self.snapshot().on_days(days))
        if any(partition.day not in days for partition in staged.batch.cells):
            raise UnsafeOperationError(
                f"some rows for {self.name} lie outside the dates that they replace"
            )
        return staged

    def stage(
        self, df: DataFrame | None, replacing: Snapshot | None = None
    ) -> StagedWrite:
        """Write ``df`` to the section of ``replacing`` without committing. Nothing is written if ``df`` is None."""
        manifest = self._record.read()
        batch_name = unique_name("b")
        write_number = 0
        replacing = replacing or self._snapshot(manifest, DATA_DIR).nothing()
        is_append = (
            df is not None
            and not replacing.batches
            and manifest.get("table_id") == replacing.table_id
        )
        next_append = is_append and _get_next_append(manifest, replacing.section)
        # If the directory already exists, it was left by an uncommitted write and cannot be reused.
        if next_append and self.storage.make_folder(
            _get_write_path(replacing, *next_append)
        ):
            batch_name, write_number = next_append
        row_count, partitions = (
            (0, ())
            if df is None
            else replacing.layout.write(
                df, _get_write_path(replacing, batch_name, write_number)
            )
        )
        return StagedWrite(
            Batch(
                batch_name, range(write_number, write_number + 1), frozenset(partitions)
            ),
            row_count,
            replacing,
        )

    def commit(self, staged: StagedWrite, step: Step | None = None) -> None:
        """Atomically publish the staged rows and logically delete the rows they replace."""
        with self._record.changing() as manifest:
            if manifest.get("table_id") != staged.replacing.table_id:
                raise ConflictError(
                    f"{self.name} was dropped or replaced while this write was under way"
                )
            if step:
                if (
                    step.writer in manifest["steps"]
                    and step.number <= manifest["steps"][step.writer][0]
                ):
                    return
                manifest["steps"][step.writer] = CommittedStep(
                    step.number, staged.row_count
                )
            manifest["version"] += 1
            self._publish(staged, manifest)
        log.info(
            "%s: committed %d rows, %s", self.name, staged.row_count, step or "once"
        )

    def _publish(self, staged: StagedWrite, manifest: dict) -> None:
        """Apply a staged write to ``manifest`` in place."""
        current = self._snapshot(
            manifest, staged.replacing.section, staged.replacing.layout
        )
        if staged.replacing.without(current).batches:
            raise ConflictError(
                f"{self.name} was rewritten while this write was under way"
            )
        batches, new_batch = (
            list(current.without(staged.replacing).batches),
            staged.batch,
        )
        # The last batch can be extended only if nothing else has been committed since its last write.
        if _get_next_append(manifest, current.section) == [
            new_batch.name,
            new_batch.writes.start,
        ]:
            last_batch = batches.pop()
            new_batch = replace(
                new_batch,
                writes=range(last_batch.writes.start, new_batch.writes.stop),
                cells=last_batch.cells | new_batch.cells,
            )
        can_extend = (
            new_batch.cells
            and not staged.replacing.batches
            and new_batch.writes.stop < WRITES_PER_BATCH
        )
        manifest["sections"][current.section] = {
            "layout": current.layout.to_record(),
            "batches": [
                batch.to_record() for batch in (*batches, new_batch) if batch.cells
            ],
            "next_append": (
                [new_batch.name, new_batch.writes.stop] if can_extend else None
            ),
        }
        if staged.along_with:
            self._publish(staged.along_with, manifest)

    def _snapshot(
        self, manifest: dict, section: str, if_absent: TableLayout | None = None
    ) -> Snapshot:
        section_record = manifest.get("sections", {}).get(section)
        if not manifest or not (section_record or if_absent):
            raise NotFoundError(
                f"table {self.name} does not exist"
                if not manifest
                else f"{self.name} has no {section}"
            )
        return Snapshot(
            self.spark,
            self.location,
            section,
            manifest["table_id"],
            manifest["version"],
            (
                TableLayout.from_record(section_record["layout"])
                if section_record
                else if_absent
            ),
            (
                tuple(map(Batch.from_record, section_record["batches"]))
                if section_record
                else ()
            ),
            {
                writer: CommittedStep(*step)
                for writer, step in manifest["steps"].items()
            },
        )


def _get_next_append(manifest: dict, section: str) -> list | None:
    return manifest["sections"].get(section, {}).get("next_append")


def _get_write_path(snapshot: Snapshot, batch_name: str, write_number: int) -> str:
    return (
        f"{snapshot.folder}/{BATCH_COLUMN}={batch_name}/{WRITE_COLUMN}={write_number}"
    )
