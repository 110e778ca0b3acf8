"""Schedule syncs and link refreshes with Structured Streaming triggers when no external scheduler is available."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.lake import Link, Step
from tidemark.session import create_scratch_folder
from tidemark.streaming.runner import Schedule, start
from tidemark.sync import Syncs

log = logging.getLogger(__name__)


def schedule_syncs(syncs: Syncs, every: str = "1 minute") -> StreamingQuery:
    """Run all declared syncs on every trigger, including ones declared later, until the query is stopped.

    A failed run is recorded in the run log and retried on the next trigger.
    """
    return _run_periodically(syncs.lake.spark, every, syncs.run_all)


def schedule_link_refresh(link: Link, every: str = "1 minute") -> StreamingQuery:
    """Refresh a link on every trigger, for readers in other sessions that only query its views."""
    return _run_periodically(link.spark, every, link.refresh)


def _run_periodically(
    spark: SparkSession, every: str, action: Callable[[], object]
) -> StreamingQuery:
    """Call ``action`` on every trigger. Actions track their own progress, so the checkpoint is temporary."""

    def run_action(batch_df: DataFrame, step: Step) -> None:
        try:
            action()
        except Exception:
            log.exception("tick %d failed; the next one will try again", step.number)

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(rate_stream, Schedule(create_scratch_folder(spark), every), run_action)
