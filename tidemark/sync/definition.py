"""The stored definition of a sync."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemark.functions.times import from_micros, convert_ntz_to_utc
from tidemark.settings import Setting
from tidemark.sources import Source
from tidemark.storage import is_plain_name
from tidemark.sync.catalog_table import InCatalog
from tidemark.sync.commands import FunctionCommand, SqlCommand
from tidemark.sync.cursors import RecentDays, RisingSequence, TimeWindows


@dataclass(frozen=True)
class MergeOn(Setting):
    """Upsert on ``keys`` instead of appending, keeping the row with the highest ``order`` values for each key.

    If ``op_column`` is set, the rows are treated as a CDC feed and its inserts, updates and deletes are applied.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    op_column: str | None = None


@dataclass(frozen=True)
class Sync(Setting):
    """An incremental load from ``source`` into ``target``, one ``cursor`` range at a time.

    Attributes:
        target: a lake table as ``schema.table``, or ``InCatalog(name)`` for a table that other tools can read.
        command: transforms each range's rows before they are written. By default they are copied unchanged.
        columns: the columns of a new target. Defaults to all output columns.
        merge: upsert into the target instead of appending to it.
        time_column: the column used to partition a new target. Defaults to the cursor column, if it is
            a date or timestamp and the target includes it.
        run_column: the name of an added column that holds the number of the run that wrote each row.
    """

    name: str
    source: Source
    target: str | InCatalog
    cursor: TimeWindows | RisingSequence | RecentDays
    command: SqlCommand | FunctionCommand | None = None
    columns: tuple[str, ...] | None = None
    merge: MergeOn | None = None
    time_column: str | None = None
    run_column: str | None = None

    def __post_init__(self):
        if not is_plain_name(self.name):
            raise ValueError(
                f"{self.name!r} must be lower-case words joined by single underscores"
            )
        if self.reloads and self.merge:
            raise ValueError("a sync either reloads dates or merges rows")
        if isinstance(self.target, InCatalog) and not self.appends:
            raise ValueError("a catalog table can only be appended to")
        if (
            isinstance(self.cursor, RisingSequence)
            and self.cursor.overlap > 1
            and self.appends
        ):
            raise ValueError(
                "reading a sequence again would double the rows of a sync that appends"
            )

    @property
    def reloads(self) -> bool:
        return isinstance(self.cursor, RecentDays)

    @property
    def appends(self) -> bool:
        return not self.reloads and self.merge is None

    @property
    def overlap(self) -> int:
        """The number of cursor positions that a run rereads before the start of its range."""
        return (
            self.cursor.overlap
            if self.merge and isinstance(self.cursor, RisingSequence)
            else 0
        )

    def describe(self) -> str:
        """Return the searchable command text shown in the run log."""
        write_mode = "append" if self.appends else "reload" if self.reloads else "merge"
        command_suffix = f" through {self.command}" if self.command else ""
        return f"sync {self.name}: {write_mode} {self.source.relation} into {self.target}{command_suffix}"

    def source_at(self, as_of: datetime | None) -> Source:
        """Return the source as seen by a run at ``as_of``."""
        return self.source.seen_at(as_of) if as_of else self.source

    def rows_for(
        self, spark: SparkSession, source: Source, lo: int, hi: int, run_no: int
    ) -> DataFrame:
        """Return the rows that run ``run_no`` loads into the target for the range ``[lo, hi)``."""
        lo -= self.overlap
        df = convert_ntz_to_utc(source.read_range(spark, self.cursor.column, lo, hi))
        if self.command:
            is_integer_cursor = isinstance(
                df.schema[self.cursor.column].dataType, IntegralType
            )
            df = self.command.apply(
                df, *((lo, hi) if is_integer_cursor else map(from_micros, (lo, hi)))
            )
        return df.withColumn(self.run_column, F.lit(run_no)) if self.run_column else df

    def target_shape(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the schema that a new target needs. Its plan is analysed but never executed."""
        df = self.rows_for(spark, self.source, 0, 0, 0)
        return (
            df.select(*filter(None, (*self.columns, self.run_column)))
            if self.columns
            else df
        )
