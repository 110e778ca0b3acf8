"""Spark session helpers and shared storage for intermediate results."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Executor, Future
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidemark.storage import Storage

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes output files and splits skewed partitions in callers' joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small merge writes one file per affected date, so it is worth parallelizing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every tick reuses the same few plans, whose generated code exceeds the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column takes longer than query planning for a small tick.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library (as in pip-installed PySpark), Hadoop spawns chmod for each local file and directory.
# On Linux, VFORK launches these processes directly, avoiding an extra helper process for each.
_LOCAL_LINUX_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}

_SETTING_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    local_settings = (
        _LOCAL_LINUX_SETTINGS
        if sys.platform == "linux" and (master or "").startswith("local")
        else {}
    )
    builder = SparkSession.builder.appName("tidemark").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which outlives any executor.

    Where that is not set, it is a new folder in the session's warehouse that lasts as long as the application.
    """
    sc = spark.sparkContext
    with _SETTING_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
            checkpoint_dir = Storage(spark, warehouse_dir).make_temporary_folder(
                warehouse_dir
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subdirectory of the shared folder that is deleted when the application exits."""
    shared_dir = get_shared_folder(spark)
    return Storage(spark, shared_dir).make_temporary_folder(shared_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def submit(spark: SparkSession, pool: Executor, func: Callable, *args) -> Future:
    """Run ``func`` on a pool thread with its own copy of the calling thread's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


@contextmanager
def brief_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting for a short call that captures it and has no equivalent option."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Limit partition discovery within the block to one task per core instead of one per directory."""
    num_cores = spark.sparkContext.defaultParallelism
    return brief_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", num_cores
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from their lineage."""
    # Let adaptive execution coalesce a small result instead of caching it with the full shuffle partition count.
    with brief_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
