"""Cursors that select the range a run reads: closed time windows, new sequence values, or recent dates to reload."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import ClassVar

from pyspark.sql import SparkSession

from tidemark.functions.ranges import extent, filter_by_range
from tidemark.functions.times import (
    DAY,
    MICROSECOND,
    SECOND,
    floor_time,
    parse_interval,
    to_micros,
)
from tidemark.settings import Setting
from tidemark.sources import Source

# The half-open range of cursor positions that a run covers, or None if the source has never had any rows.
Range = tuple[int, int] | None


@dataclass(frozen=True)
class TimeWindows(Setting):
    """Tumbling windows of length ``interval`` on a time column, aligned to 1970-01-01 UTC.

    A window is copied once its end time plus ``lateness`` has passed, and is never reread. A short
    interval keeps the target fresh and a long one writes fewer, larger files. ``start`` is an ISO 8601
    timestamp; by default the sync starts at the source's earliest row.
    """

    kind: ClassVar[str] = "time"

    column: str
    interval: str = "1 minute"
    lateness: str = "0 seconds"
    start: str | None = None

    def __post_init__(self):
        parse_interval(self.lateness)
        if self.start is not None:
            datetime.fromisoformat(self.start)
        if self.interval_seconds == 0:
            raise ValueError("the interval must be longer than zero")

    @property
    def interval_seconds(self) -> int:
        return parse_interval(self.interval) // SECOND

    def next_range(
        self,
        spark: SparkSession,
        source: Source,
        mark: int | None,
        as_of: datetime | None,
    ) -> Range:
        """Return the range of all closed windows past the watermark, even after missed runs. It never moves backward."""
        as_of = as_of or datetime.now(UTC)
        safe_until = min(
            as_of - parse_interval(self.lateness),
            source.settle(spark, as_of),
            key=to_micros,
        )
        closed_until = to_micros(floor_time(safe_until, parse_interval(self.interval)))
        lo = self.first_mark(spark, source) if mark is None else mark
        return None if lo is None else (lo, max(lo, closed_until))

    def first_mark(self, spark: SparkSession, source: Source) -> int | None:
        """Return the initial watermark, or None if ``start`` is unset and the source is empty."""
        if self.start is not None:
            return to_micros(datetime.fromisoformat(self.start))
        bounds = source.extent(spark, self.column)
        return bounds[0] if bounds else None


@dataclass(frozen=True)
class RisingSequence(Setting):
    """A cursor on a monotonically increasing column, such as a sequence number or last-updated timestamp.

    A run reads up to and including the maximum value. If ``written_column`` holds each row's write
    timestamp, a run with an explicit ``as_of`` reads only up to the maximum value written by then.

    An append sync never rereads a value, so new rows must not repeat the current maximum. A merge sync
    rereads that value on every run, since rows written later can share a last-updated timestamp.
    ``lateness`` extends this lookback by a duration, or by a number for an integer column.
    """

    kind: ClassVar[str] = "sequence"

    column: str
    written_column: str | None = None
    lateness: str | int = 0

    def __post_init__(self):
        if self.overlap < 1:
            raise ValueError("lateness cannot be negative")

    @property
    def overlap(self) -> int:
        """How far a merge sync looks back from its watermark, which is one past the maximum value."""
        return 1 + (
            parse_interval(self.lateness) // MICROSECOND
            if isinstance(self.lateness, str)
            else self.lateness
        )

    def next_range(
        self,
        spark: SparkSession,
        source: Source,
        mark: int | None,
        as_of: datetime | None,
    ) -> Range:
        bounds = source.extent(spark, self.column, mark)
        if bounds is None:
            return None if mark is None else (mark, mark)
        lo = bounds[0] if mark is None else mark
        # An uncommitted write may contain a value below the maximum just read.
        committed_until = source.settle(spark, as_of or datetime.now(UTC))
        if as_of and self.written_column:
            pending_df = source.read_range(spark, self.column, lo, bounds[1] + 1)
            committed_df = filter_by_range(
                pending_df, self.written_column, None, to_micros(committed_until) + 1
            )
            bounds = extent(committed_df, self.column)
        return lo, (bounds[1] + 1 if bounds else lo)


@dataclass(frozen=True)
class RecentDays(Setting):
    """A rolling reload: every run overwrites the target's last ``days`` UTC dates, including the run date.

    This picks up recent inserts, updates and deletes without a key, and leaves older dates unchanged. After a
    pause, the range extends back to the last reloaded date, so no date is skipped.
    """

    kind: ClassVar[str] = "reload"

    column: str
    days: int = 7

    def __post_init__(self):
        if self.days < 1:
            raise ValueError("a reload must cover at least one day")

    def next_range(
        self,
        spark: SparkSession,
        source: Source,
        mark: int | None,
        as_of: datetime | None,
    ) -> Range:
        hi = to_micros(floor_time(as_of or datetime.now(UTC), DAY) + DAY)
        micros_per_day = DAY // MICROSECOND
        if mark is None:
            return hi - self.days * micros_per_day, hi
        return (
            (min(hi - self.days * micros_per_day, mark - micros_per_day), hi)
            if hi >= mark
            else (mark, mark)
        )
