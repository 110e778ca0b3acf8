"""The interface that sync sources implement."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.ranges import extent, filter_by_range
from tidemark.settings import Setting


class Source(Setting, ABC):
    """A serializable reference to a table that is reopened on every run.

    A sync stores a source rather than a DataFrame, because a DataFrame caches its file listing at
    creation and cannot outlive its process. Bounds are positions, as described in
    :mod:`tidemark.functions.ranges`.
    """

    @property
    @abstractmethod
    def relation(self) -> str:
        """The name shown in status reports."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows."""

    def read_range(
        self, spark: SparkSession, column: str, lo: int | None, hi: int | None
    ) -> DataFrame:
        """Read the rows where ``lo <= column < hi``."""
        return filter_by_range(self.read(spark), column, lo, hi)

    def extent(
        self, spark: SparkSession, column: str, lo: int | None = None
    ) -> tuple[int, int] | None:
        """Return the min and max of ``column`` at or above ``lo``, or None if no rows match."""
        return extent(self.read_range(spark, column, lo, None), column)

    def settle(self, spark: SparkSession, as_of: datetime) -> datetime:
        """Return a cutoff, no later than ``as_of``, such that all writes started before it have finished.

        Sources that can wait for in-flight writes block here. Sources that can only detect them return
        the start time of the oldest.
        """
        return as_of

    def seen_at(self, as_of: datetime) -> "Source":
        """Return a point-in-time view for a run at ``as_of``. Live sources always show their current state."""
        return self
