"""Point-in-time sources for replaying runs against tables that record when each row was written."""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ranges import extent, filter_by_range
from tidemark.functions.times import from_micros, timestamp_literal, to_micros
from tidemark.sources.base import Source


@dataclass(frozen=True)
class RecordedSource(Source):
    """A source whose rows include the begin and commit timestamps of their write.

    Each run reads the table as of its run time, so a schedule can be tested against historical data.
    ``open_writes`` controls how a run handles in-flight (started but uncommitted) writes:

    * ``'wait'``: wait for them to commit, so their rows are included.
    * ``'hold'``: keep all windows open from the start time of the oldest one.
    * ``'ignore'``: do nothing. Their rows are missed unless the sync allows enough lateness.
    """

    table: Source
    open_writes: Literal["wait", "hold", "ignore"]
    began_column: str = "began_at"
    committed_column: str = "committed_at"
    seen_before_micros: int | None = None

    def __post_init__(self):
        if self.open_writes not in ("wait", "hold", "ignore"):
            raise ValueError(
                f"open_writes must be 'wait', 'hold' or 'ignore', not {self.open_writes!r}"
            )

    @property
    def relation(self) -> str:
        return self.table.relation

    def read(self, spark: SparkSession) -> DataFrame:
        return self._seen(self.table.read(spark))

    def read_range(
        self, spark: SparkSession, column: str, lo: int | None, hi: int | None
    ) -> DataFrame:
        return self._seen(self.table.read_range(spark, column, lo, hi))

    def settle(self, spark: SparkSession, as_of: datetime) -> datetime:
        if self.open_writes != "hold":
            return as_of
        as_of_ts = timestamp_literal(as_of)
        is_in_flight = (F.col(self.began_column) <= as_of_ts) & (
            F.col(self.committed_column) > as_of_ts
        )
        start_bounds = extent(
            self.table.read(spark).filter(is_in_flight), self.began_column
        )
        return from_micros(start_bounds[0]) if start_bounds else as_of

    def seen_at(self, as_of: datetime) -> Self:
        return replace(self, seen_before_micros=to_micros(as_of) + 1)

    def _seen(self, df: DataFrame) -> DataFrame:
        visibility_column = (
            self.began_column if self.open_writes == "wait" else self.committed_column
        )
        return filter_by_range(df, visibility_column, None, self.seen_before_micros)


@dataclass(frozen=True)
class SequencedSource(Source):
    """A source whose rows became visible in ``sequence_column`` order, regardless of clock skew between writers.

    Each run reads up to and including the first row whose ``time_column`` is at or after the run time.
    """

    table: Source
    sequence_column: str
    time_column: str
    seen_at_micros: int | None = None

    @property
    def relation(self) -> str:
        return self.table.relation

    def read(self, spark: SparkSession) -> DataFrame:
        df = self.table.read(spark)
        if self.seen_at_micros is None:
            return df
        future_bounds = extent(
            filter_by_range(df, self.time_column, self.seen_at_micros, None),
            self.sequence_column,
        )
        return filter_by_range(
            df, self.sequence_column, None, future_bounds and future_bounds[0] + 1
        )

    def seen_at(self, as_of: datetime) -> Self:
        return replace(self, seen_at_micros=to_micros(as_of))
