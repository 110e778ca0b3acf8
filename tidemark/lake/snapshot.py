"""Point-in-time table snapshots, which define the partitions visible to readers."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import create_empty_df, quote_identifier
from tidemark.functions.ranges import filter_by_range
from tidemark.functions.sql import to_sql_literal
from tidemark.functions.times import (
    Day,
    build_date_predicate,
    days_to_spans,
    from_micros,
    spans_to_days,
    to_micros,
)
from tidemark.lake.layout import (
    BATCH_COLUMN,
    BUCKET_COLUMN,
    NULL_PARTITION,
    DAY_COLUMN,
    VERIFY_PAGE_CHECKSUM_OPTION,
    WRITE_COLUMN,
    TablePartition,
    TableLayout,
)
from tidemark.session import limit_listing_parallelism


class CommittedStep(NamedTuple):
    """The last step committed by an idempotent writer, and its row count."""

    number: int
    row_count: int


@dataclass(frozen=True)
class Batch:
    """The active partitions (``cells``) of a range of consecutive ``writes`` in one batch directory."""

    name: str
    writes: range
    cells: frozenset[TablePartition]

    def without(self, other: Self) -> Iterator[Self]:
        start = max(self.writes.start, other.writes.start)
        stop = min(self.writes.stop, other.writes.stop)
        if start >= stop:
            yield self
            return
        yield replace(self, writes=range(self.writes.start, start))
        yield replace(self, writes=range(start, stop), cells=self.cells - other.cells)
        yield replace(self, writes=range(stop, self.writes.stop))

    def days_by_buckets(self) -> dict[tuple[int, ...], list[Day]]:
        """Group dates by their set of buckets. This is compact because most dates in a batch share the same set."""
        buckets_by_day = defaultdict(list)
        grouped_days = defaultdict(list)
        for day, bucket in self.cells:
            buckets_by_day[day].append(bucket)
        for day, buckets in buckets_by_day.items():
            grouped_days[tuple(sorted(buckets))].append(day)
        return dict(sorted(grouped_days.items()))

    def to_record(self) -> dict:
        partitions = [
            (buckets, days_to_spans(days))
            for buckets, days in self.days_by_buckets().items()
        ]
        return {
            "name": self.name,
            "writes": (self.writes.start, self.writes.stop),
            "cells": partitions,
        }

    @classmethod
    def from_record(cls, record: dict) -> Self:
        partitions = (
            TablePartition(day, bucket)
            for buckets, spans in record["cells"]
            for day in spans_to_days(spans)
            for bucket in buckets
        )
        return cls(record["name"], range(*record["writes"]), frozenset(partitions))


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all or part of a committed table section, unaffected by later writes.

    ``table_id`` changes when the table is replaced, and ``version`` with every commit. ``steps`` is keyed by writer.
    """

    spark: SparkSession
    location: str
    section: str
    table_id: str
    version: int
    layout: TableLayout
    batches: tuple[Batch, ...]
    steps: Mapping[str, CommittedStep]

    @property
    def folder(self) -> str:
        return f"{self.location}/{self.section}"

    @property
    def days(self) -> frozenset[Day]:
        """The dates that contain data."""
        return frozenset(
            partition.day for batch in self.batches for partition in batch.cells
        )

    def read(self) -> DataFrame:
        """Read the snapshot without its partition columns."""
        return self.read_stored().selectExpr(*self._column_sql())

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows with ``start <= time < end``. Other date partitions are pruned before file listing."""
        if self.layout.time_column is None:
            raise ValueError("the table has no time column")
        bounds = to_micros(start), to_micros(end)
        return filter_by_range(
            self.overlapping(*bounds).read(), self.layout.time_column, *bounds
        )

    def read_stored(self) -> DataFrame:
        """Read the snapshot, including its partition columns."""
        schema = self.layout.stored_schema
        reader = (
            self.spark.read.format("parquet")
            .option(VERIFY_PAGE_CHECKSUM_OPTION, True)
            .schema(schema)
        )
        return self._load(reader, schema.toDDL())

    def read_files(self) -> DataFrame:
        """Return each data file's ``path``, ``length`` and partition columns without reading its contents."""
        partition_ddl = self.layout.stored_schema[len(self.layout.schema) :].toDDL()
        files_df = self._load(
            self.spark.read.format("binaryFile"),
            f"path string, length bigint, {partition_ddl}",
        )
        return files_df.drop("content")

    def view_sql(self) -> str:
        """Build a query that reads the snapshot's files directly, so there is no underlying table to write to."""
        if not self.batches:
            schema_ddl = self.layout.schema.toNullable().toDDL()
            return f"SELECT empty.* FROM (SELECT CAST(NULL AS STRUCT<{schema_ddl}>) AS empty) WHERE FALSE"
        path_glob = quote_identifier(
            f"{_escape_glob(self.folder)}/{_build_glob_alternation(self._patterns())}"
        )
        scan = f"parquet.{path_glob} WITH (basePath = {to_sql_literal(self.folder)}, {to_sql_literal(VERIFY_PAGE_CHECKSUM_OPTION)} = 'true')"
        return f"SELECT {', '.join(self._column_sql())} FROM {scan} WHERE {self._counted_sql()}"

    def narrowed(self, predicate: Callable[[str, TablePartition], bool]) -> Self:
        """Return a snapshot of the partitions for which ``predicate(batch_name, partition)`` is true."""
        batches = (
            replace(b, cells=frozenset(p for p in b.cells if predicate(b.name, p)))
            for b in self.batches
        )
        return replace(self, batches=tuple(batch for batch in batches if batch.cells))

    def nothing(self) -> Self:
        """Return an empty snapshot, used by appends to indicate that no data is replaced."""
        return replace(self, batches=())

    def on_days(self, days: Iterable[Day]) -> Self:
        selected_days = frozenset(days)
        return self.narrowed(lambda _, partition: partition.day in selected_days)

    def overlapping(self, start_micros: int | None, end_micros: int | None) -> Self:
        """Return a snapshot of the dates that overlap a half-open range of epoch microseconds."""
        first_day = (
            date.min if start_micros is None else from_micros(start_micros).date()
        )
        last_day = (
            date.max if end_micros is None else from_micros(end_micros - 1).date()
        )
        return self.on_days(
            day for day in self.days if day and first_day <= day <= last_day
        )

    def without(self, other: Self) -> Self:
        """Return the set difference: ``new.without(old)`` is the added data, ``old.without(new)`` the removed data."""
        remaining = defaultdict(list)
        for batch in self.batches:
            remaining[batch.name].append(batch)
        for other_batch in other.batches:
            fragments = (
                fragment
                for batch in remaining[other_batch.name]
                for fragment in batch.without(other_batch)
            )
            remaining[other_batch.name] = [
                fragment for fragment in fragments if fragment.writes and fragment.cells
            ]
        return replace(
            self,
            batches=tuple(batch for batches in remaining.values() for batch in batches),
        )

    def _load(self, reader: DataFrameReader, schema_ddl: str) -> DataFrame:
        if self.batches:
            paths = [
                f"{_escape_glob(self.folder)}/{pattern}" for pattern in self._patterns()
            ]
            with limit_listing_parallelism(self.spark):
                df = (
                    reader.option("basePath", self.folder)
                    .load(paths)
                    .filter(self._counted_sql())
                )
        else:
            df = create_empty_df(self.spark, schema_ddl)
        return df if self.layout.key_column else df.withColumn(BUCKET_COLUMN, F.lit(0))

    def _patterns(self) -> list[str]:
        """Build the directory globs. :meth:`_counted_sql` filters out inactive writes and partitions that match."""
        partitions_by_batch = defaultdict(set)
        for batch in self.batches:
            partitions_by_batch[batch.name].update(batch.cells)

        def build_pattern(batch_name: str) -> str:
            day_glob = _build_glob_alternation(
                p.day or NULL_PARTITION for p in partitions_by_batch[batch_name]
            )
            bucket_glob = (
                f"/{BUCKET_COLUMN}={_build_glob_alternation(p.bucket for p in partitions_by_batch[batch_name])}"
                if self.layout.key_column
                else ""
            )
            return f"{BATCH_COLUMN}={batch_name}/*/{DAY_COLUMN}={day_glob}{bucket_glob}"

        return list(map(build_pattern, partitions_by_batch))

    def _column_sql(self) -> list[str]:
        return [quote_identifier(name) for name in self.layout.schema.names]

    def _counted_sql(self) -> str:
        def build_predicate(
            batch: Batch, buckets: tuple[int, ...], days: list[Day]
        ) -> str:
            conditions = [
                f"{BATCH_COLUMN} = '{batch.name}'",
                f"{WRITE_COLUMN} >= {batch.writes.start}",
                f"{WRITE_COLUMN} < {batch.writes.stop}",
            ]
            conditions += (
                [f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})"]
                if self.layout.key_column
                else []
            )
            return f"({' AND '.join(conditions)} AND {build_date_predicate(DAY_COLUMN, days)})"

        return " OR ".join(
            build_predicate(batch, *group)
            for batch in self.batches
            for group in batch.days_by_buckets().items()
        )


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _build_glob_alternation(choices: Iterable[object]) -> str:
    return "{" + ",".join(sorted(set(map(str, choices)))) + "}"
