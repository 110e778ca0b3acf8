"""Tests for shipping the library to workers and limiting batch sizes."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.batches import (
    BATCH_BYTES,
    map_batches,
    prepare_workers,
    slice_by_weight,
)

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@settings(max_examples=200)
@given(st.lists(st.integers(0, 15)))
def test_slices_cover_all_items_and_only_single_item_slices_exceed_limit(weights):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights, np.int64), 10)
    ]
    assert [weight for chunk in chunks for weight in chunk] == weights
    assert all(sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks)


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    texts_df = (
        spark.newSession()
        .range(300, numPartitions=1)
        .selectExpr("repeat('x', 100000) AS text")
    )
    sizes = map_batches(
        texts_df, lambda batch: [{"size": pa.array([batch.nbytes])}], "size long"
    ).collect()
    assert max(sizes).size < 1.1 * BATCH_BYTES


def test_prepare_workers_preserves_custom_batch_size_and_ships_library_once(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "12345")
    for _ in range(2):
        prepare_workers(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "12345"
    assert sum(path.endswith(".zip") for path in spark.sparkContext.listFiles) == 1
