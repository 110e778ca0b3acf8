"""Input sources for the streaming jobs."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.lake import LakeTable
from tidemark.operators.totals import StoredSummary
from tidemark.plans.workspace import Workspace
from tidemark.schemas import INPUT_SCHEMAS
from tidemark.streaming.replay import replay
from tidemark.streaming.runner import Schedule, read_file_stream

# Arrival timestamp column for each input table.
_ARRIVAL_COLUMNS = {
    "shop_txns": "committed_at",
    "txn_inbox": "received_at",
    "txn_versions": "updated_at",
    "txn_changes": "published_at",
}


class LandingZone(NamedTuple):
    """A directory of incoming Parquet files, processed once or at the trigger interval given by ``every``."""

    folder: str
    every: str | None = None


def feed(
    ws: Workspace,
    name: str,
    landing: LandingZone | None,
    stream_fn: Callable[..., StreamingQuery],
    target: LakeTable | StoredSummary,
    *args,
    columns: Sequence[str] | None = None,
) -> None:
    """Run ``stream_fn(df, target, *args, schedule)`` on the landing zone files for input ``name``, read in place.

    Without a landing zone, the input table is replayed instead. In both cases the checkpoint is stored with the target.
    """
    table = target.table if isinstance(target, StoredSummary) else target
    ts_column = _ARRIVAL_COLUMNS[name]
    schema = StructType(
        [
            field
            for field in INPUT_SCHEMAS[name]
            if not columns or field.name in (*columns, ts_column)
        ]
    )

    def start_query(df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return stream_fn(df, target, *args, schedule)

    if landing is None:
        replay(ws.read(name).select(*schema.names), ts_column, table, start_query)
    else:
        stream_df = read_file_stream(ws.spark, landing.folder, schema)
        start_query(stream_df, Schedule.kept_with(table, *landing)).awaitTermination()
