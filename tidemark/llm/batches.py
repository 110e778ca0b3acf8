"""Helpers for running NumPy and Arrow code on columns inside Spark tasks, in size-limited batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.frames import quote_identifier
from tidemark.session import create_scratch_folder
from tidemark.storage import Storage, unique_name

# The JVM and all Python workers, including idle ones, retain buffers several times the size of their largest batch.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate arrays are many times larger than the input text, so batches are further sliced to this size.
SLICE_BYTES = 1 << 20

_SHIPPING_LOCK = threading.Lock()
_SHIPPED_APP_IDS: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library once per application, so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark)}/{unique_name(package_dir.name)}.zip"
        Storage(spark, path).create_file(path, buffer.getvalue())
        sc.addPyFile(path)
        _SHIPPED_APP_IDS.add(sc.applicationId)


def column(name: str) -> Column:
    """Return a column by its exact name, quoted so that dots are not parsed as nested field access."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Return the column as text Python can decode, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def apply_text_udf(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. Only that column is serialised out of the JVM."""
    prepare_workers(df.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_text_bytes(texts)]
        )

    # Marked nondeterministic because Spark re-evaluates a deterministic UDF for every filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        text_or_empty(text_column)
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map each Arrow record batch with ``func``, which yields output batches as dictionaries of columns."""
    prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(pa.record_batch, func(batch))

    return df.mapInArrow(process_partition, schema)


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    temp_column = unique_name("fields")
    return (
        df.withColumn(temp_column, struct)
        .withColumns({name: F.col(temp_column)[name] for name in names})
        .drop(temp_column)
    )


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_bytes`` of text. A text over the limit gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices whose total weight is at most ``max_weight``. An item over the limit gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[start] + max_weight, side="right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions
