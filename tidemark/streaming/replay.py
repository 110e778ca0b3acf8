"""Replay a stored table through a streaming job to test it, including a restart, before a landing directory exists."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.lake import LakeTable
from tidemark.storage import unique_name
from tidemark.streaming.runner import Schedule, read_file_stream, stream_folder


def replay(
    df: DataFrame,
    arrival_column: str,
    target: LakeTable,
    start_job: Callable[[DataFrame, Schedule], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Stream a copy of ``df`` into ``target`` in ``num_batches`` roughly equal batches, ordered by arrival time.

    The job processes all but the last batch, in about one micro-batch each, and stops. The last batch then lands
    and the job restarts from its checkpoint alone. Batches are staged with the target, so calling again resumes
    an interrupted replay and adds no rows to a completed one.
    """
    storage = target.storage
    replay_dir = f"{stream_folder(target)}/replay"
    staging_dir = f"{replay_dir}/waiting"
    landing_dir = f"{replay_dir}/landing"
    if not storage.exists(staging_dir):
        temp_dir = f"{replay_dir}/{unique_name('draft')}"
        _write_batches(df, arrival_column, num_batches, temp_dir)
        storage.make_folder(landing_dir)
        storage.move(temp_dir, staging_dir)
    batch_names = sorted(
        storage.folders(staging_dir), key=lambda name: int(name.partition("=")[2])
    )
    for run_batches in (
        (batch_names[:-1], batch_names[-1:]) if len(batch_names) > 1 else (batch_names,)
    ):
        num_files = sum(
            1
            for name in run_batches
            for _ in storage.file_sizes(f"{staging_dir}/{name}")
        )
        for name in run_batches:
            storage.move(f"{staging_dir}/{name}", f"{landing_dir}/{name}")
        stream = read_file_stream(
            target.spark,
            landing_dir,
            df.schema,
            files_per_batch=ceil(num_files / max(len(run_batches), 1)),
        )
        start_job(stream, Schedule.kept_with(target, landing_dir)).awaitTermination()


def _write_batches(
    df: DataFrame, arrival_column: str, num_batches: int, output_dir: str
) -> None:
    """Write one partition directory per batch. Rows with a null arrival time go in the last batch."""
    arrival_micros = F.unix_micros(arrival_column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = df.select(arrival_micros.alias("arrival")).approxQuantile(
        "arrival", probabilities, relativeError=0.01
    )
    batch_index = F.coalesce(
        *(F.when(arrival_micros <= cutoff, i) for i, cutoff in enumerate(cutoffs)),
        F.lit(len(cutoffs)),
    )
    df.withColumn("delivery_no", batch_index).write.partitionBy("delivery_no").parquet(
        output_dir
    )
