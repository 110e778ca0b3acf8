"""Small-file compaction and disk usage statistics for tables."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import format_size
from tidemark.lake.layout import BATCH_COLUMN, BUCKET_COLUMN, DAY_COLUMN, WRITE_COLUMN
from tidemark.lake.snapshot import Snapshot
from tidemark.lake.table import LakeTable

SMALL_FILE_BYTES = 16 * 1024**2
COMMITS_PER_COMPACTION = 60


def compact(table: LakeTable, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact small files from multiple writes to the same date and key bucket into a single batch.

    Rows, sync marks and the order of merged changes are preserved. Partitions with only one write are skipped
    without listing their files, and directories of large files are not read.
    """
    for section in table.sections():
        if (
            to_compact := _select_small_files(table.snapshot(section), small_file_bytes)
        ).batches:
            table.commit(table.stage(to_compact.read(), replacing=to_compact))


def _select_small_files(snapshot: Snapshot, small_file_bytes: int) -> Snapshot:
    write_counts = Counter()
    for batch in snapshot.batches:
        write_counts.update(dict.fromkeys(batch.cells, len(batch.writes)))
    small_files_df = (
        snapshot.narrowed(lambda _, cell: write_counts[cell] > 1)
        .read_files()
        .groupBy(
            BATCH_COLUMN,
            F.struct(F.col(DAY_COLUMN).cast("date"), BUCKET_COLUMN).alias("cell"),
        )
        .agg(
            F.avg("length").alias("length"),
            F.count_distinct(WRITE_COLUMN).alias("writes"),
        )
        .filter(F.col("length") < small_file_bytes)
    )
    fragmented_df = (
        small_files_df.groupBy("cell")
        .agg(F.collect_set(BATCH_COLUMN), F.sum("writes").alias("writes"))
        .filter("writes > 1")
    )
    selected = {
        (name, tuple(cell))
        for cell, batch_names, _ in fragmented_df.collect()
        for name in batch_names
    }
    return snapshot.narrowed(lambda *batch_cell: batch_cell in selected)


def compact_if_due(table: LakeTable) -> None:
    """Compact every ``COMMITS_PER_COMPACTION`` commits, which is hourly at one commit per minute.

    Syncs and streams should call this after each commit.
    """
    if table.snapshot().version % COMMITS_PER_COMPACTION == 0:
        compact(table)


def get_disk_usage(snapshot: Snapshot) -> DataFrame:
    """Return one row with the data file count, total bytes and human-readable size, without opening any data file."""
    size_bytes = F.zeroifnull(F.sum("length"))
    return snapshot.read_files().agg(
        F.count("length").alias("file_count"),
        size_bytes.alias("size_bytes"),
        format_size(size_bytes).alias("size_pretty"),
    )


def count_files_per_day(snapshot: Snapshot) -> DataFrame:
    """Return the number of ``files`` a reader must open for each ``day``."""
    return (
        snapshot.read_files()
        .groupBy(F.col(DAY_COLUMN).cast("date").alias("day"))
        .agg(F.count("path").alias("files"))
    )
