"""Backfill a long history in resumable chunks."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.errors import UnsafeOperationError
from tidemark.functions.ranges import column_to_position
from tidemark.functions.running import with_preceding_sum
from tidemark.functions.times import (
    MICROSECOND,
    floor_to_multiple,
    parse_interval,
    convert_ntz_to_utc,
)
from tidemark.session import cached
from tidemark.sync.control import Run
from tidemark.sync.cursors import TimeWindows
from tidemark.sync.runner import Syncs


def run_in_chunks(
    syncs: Syncs, name: str, chunk_size: int, as_of: datetime | None = None
) -> Iterator[Run]:
    """Process a time-window sync's backlog, oldest first, yielding after each committed chunk.

    A chunk contains as many whole windows as fit in ``chunk_size`` rows, and at least one. Each chunk is a
    regular run that advances the watermark, so the caller can stop after any chunk and later resume with
    the same chunk boundaries. The source's time column is scanned once to compute all boundaries.
    """
    state = syncs.recover(name, as_of)
    cursor = state.sync.cursor
    if not isinstance(cursor, TimeWindows):
        raise UnsafeOperationError(f"sync {name} does not run on time windows")
    lo, hi = syncs.due_range(state, as_of) or (None, None)
    if lo == hi:
        return
    pending_df = state.sync.source_at(as_of).read_range(
        syncs.lake.spark, cursor.column, lo, hi
    )
    with cached(
        _count_rows_per_window(convert_ntz_to_utc(pending_df), cursor)
    ) as counts_df:
        rows_processed = 0
        while boundary := _find_chunk_boundary(counts_df, rows_processed, chunk_size):
            window_start, rows_processed = boundary
            yield syncs.run(name, as_of, until=window_start)
    yield syncs.run(name, as_of, until=hi)


def _count_rows_per_window(df: DataFrame, cursor: TimeWindows) -> DataFrame:
    """Return each non-empty window's ``start``, row count (``rows``) and preceding row count (``rows_before``)."""
    window_start = floor_to_multiple(
        column_to_position(df, cursor.column),
        parse_interval(cursor.interval) // MICROSECOND,
    )
    counts_df = df.groupBy(window_start.alias("start")).agg(F.count("*").alias("rows"))
    return with_preceding_sum(counts_df, "rows_before", "rows", order=["start"])


def _find_chunk_boundary(
    counts_df: DataFrame, rows_processed: int, chunk_size: int
) -> tuple[int, int] | None:
    """Return ``(start, rows_before)`` for the first window that does not fit in the next chunk, or None if all fit."""
    is_not_first = F.col("rows_before") > rows_processed
    exceeds_limit = F.col("rows_before") + F.col("rows") > rows_processed + chunk_size
    return (
        counts_df.filter(is_not_first & exceeds_limit)
        .select("start", "rows_before")
        .orderBy("start")
        .first()
    )
