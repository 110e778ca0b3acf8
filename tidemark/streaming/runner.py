"""Helpers for running streaming queries with exactly-once micro-batch writes."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.lake import LakeTable, Step
from tidemark.lake.upkeep import compact_if_due
from tidemark.session import brief_setting

log = logging.getLogger(__name__)

# Spark stores the query ID in the checkpoint and exposes it to each micro-batch through this local property.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# Micro-batch size limit per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024**2


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is set (e.g. ``'1 minute'``), the query runs until stopped. Otherwise it processes all available
    data and terminates. In both cases it resumes from ``checkpoint``, a directory shared by all nodes.

    A streaming aggregation writes every state partition in every batch, and the partition count cannot change
    later. ``state_partitions`` defaults to the core count, as the shuffle partition count is usually much higher.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    @classmethod
    def kept_with(
        cls, target: LakeTable, landing_dir: str, every: str | None = None
    ) -> Self:
        """Create a schedule for ``landing_dir`` whose checkpoint is stored with ``target`` and resets if it is replaced."""
        path_hash = sha256(target.storage.qualified(landing_dir).encode()).hexdigest()[
            :16
        ]
        return cls(f"{stream_folder(target)}/from_{path_hash}", every)


def stream_folder(target: LakeTable) -> str:
    return f"{target.location}/streams/{target.table_id()}"


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over Parquet files moved into ``source_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)


def start(
    df: DataFrame,
    schedule: Schedule,
    write_fn: Callable[[DataFrame, Step], None],
    output_mode: str = "append",
    compacting: Iterable[LakeTable] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its commit step to ``write_fn``, compacting tables when due.

    After a failure, Spark retries the last batch with the same step, which tables skip if already committed. A query
    with a new checkpoint gets a new writer ID, so its batch 0 does not collide with an earlier query's.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        if query_id is None:
            raise RuntimeError(
                "Spark did not name the running query, so its batches cannot be told apart"
            )
        write_fn(batch_df, Step(f"stream {query_id}", batch_id))
        log.info("stream %s: batch %d is committed", query_id, batch_id)
        for table in compacting:
            compact_if_due(table)

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    writer = writer.option("checkpointLocation", schedule.checkpoint)
    if output_mode == "append":
        return writer.start()
    state_partitions = (
        schedule.state_partitions or df.sparkSession.sparkContext.defaultParallelism
    )
    with brief_setting(
        df.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return writer.start()
