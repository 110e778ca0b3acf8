"""Streaming writers for lake tables.

These writers use no watermark, so late rows are never dropped. Each accepts any streaming DataFrame
and returns the started query. Each batch is logged with its ID and size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.times import row_utc_date
from tidemark.lake import LakeTable, Step
from tidemark.operators.merge import apply_changes, filter_row_changes, upsert
from tidemark.operators.validation import validate_rows
from tidemark.schemas import INSERT_REQUEST_SCHEMA, NON_NULL_TRANSACTION_SCHEMA
from tidemark.session import cached
from tidemark.streaming.runner import Schedule, start

ACCEPTED_ROW_SCHEMA = StructType(
    [INSERT_REQUEST_SCHEMA["request_id"], *NON_NULL_TRANSACTION_SCHEMA]
)
QUARANTINED_ROW_SCHEMA = StructType(
    [*INSERT_REQUEST_SCHEMA, StructField("bad_column", StringType())]
)


def append_stream(
    rows: DataFrame, table: LakeTable, schedule: Schedule
) -> StreamingQuery:
    """Append every incoming row exactly once."""
    return start(rows, schedule, table.append, compacting=[table])


def validate_stream(
    inbox: DataFrame, table: LakeTable, quarantine: LakeTable, schedule: Schedule
) -> StreamingQuery:
    """Validate rows individually, writing valid ones to ``table`` and invalid ones, with the reason, to ``quarantine``.

    Each table tracks its committed batches, so a failure between the two writes does not create duplicates.
    """

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        with cached(batch_df):
            table.append(batch_df.filter(F.isnull("bad_column")), step)
            quarantine.append(batch_df.filter(F.isnotnull("bad_column")), step)

    return start(
        validate_rows(inbox), schedule, write_batch, compacting=[table, quarantine]
    )


def upsert_stream(
    versions: DataFrame,
    table: LakeTable,
    keys: Sequence[str],
    order: Sequence[str],
    schedule: Schedule,
) -> StreamingQuery:
    """Upsert incoming row versions, keeping the highest by ``order`` per key even if they arrive out of order."""
    return start(
        versions,
        schedule,
        lambda batch_df, step: upsert(table, batch_df, keys, order, step),
        compacting=[table],
    )


def apply_change_stream(
    feed: DataFrame,
    table: LakeTable,
    keys: Sequence[str],
    order: Sequence[str],
    schedule: Schedule,
) -> StreamingQuery:
    """Apply inserts, updates and deletes from a CDC feed, tolerating out-of-order and duplicate events."""

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        apply_changes(table, batch_df, keys, order, step=step)

    return start(feed, schedule, write_batch, compacting=[table])


def archive_change_stream(
    feed: DataFrame,
    archive: LakeTable,
    keys: Sequence[str],
    change_id: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Archive each change from an at-least-once feed exactly once.

    A change may be redelivered after any delay, so streaming deduplication state would grow without bound.
    Batches are deduplicated with an anti-join against the archive instead. A redelivered change is identical
    to the original and so has the same date, which means only the batch's date partitions need to be scanned.
    """

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        snapshot = archive.snapshot()
        with cached(batch_df.distinct()) as changes:
            if time_column := snapshot.layout.time_column:
                days = (
                    changes.select(row_utc_date(changes.schema, time_column))
                    .distinct()
                    .collect()
                )
                snapshot = snapshot.on_days(day for (day,) in days)
            archive.append(
                changes.join(snapshot.read().select(change_id), change_id, "left_anti"),
                step,
            )

    return start(
        filter_row_changes(feed, keys), schedule, write_batch, compacting=[archive]
    )
