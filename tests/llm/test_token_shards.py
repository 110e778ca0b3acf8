"""Tests that documents round-trip losslessly through binary token shards."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpus import (
    DOC_TEXT_SCHEMA,
    checksum,
    generate_text,
    encode_document,
    tokenizer,
    tokenizer_file,
)
from tidemark.errors import UnsafeOperationError
from tidemark.llm.token_shards import (
    position_ids,
    read_token_shards,
    write_token_shards,
)

ROWS = [
    (1, None),
    (2, ""),
    (None, "same"),
    (None, "same"),
    (3, "a " * 99),
    (4, generate_text(0, 20_000)),
]
ROWS += [(n, generate_text(n, n % 30)) for n in range(10, 200)]


def test_round_trip_preserves_pieces_and_position_ids(spark, tmp_path):
    output_dir = str(tmp_path / "my tokens")
    docs_df = make_df(ROWS, DOC_TEXT_SCHEMA).withColumns(
        {"ids": F.lit("ignored"), "shard": F.lit("ignored")}
    )
    write_token_shards(
        docs_df, output_dir, sequence_length=100, pad_id=7, shard_text_bytes=50_000
    )
    sequences = read_token_shards(spark, output_dir).collect()
    actual_pieces = Counter()
    for row in sequences:
        ids, positions = (
            np.frombuffer(row[name], "<u2").tolist()
            for name in ("input_ids", "position_ids")
        )
        assert (
            ids[row.n_tokens :] == [7] * (100 - row.n_tokens)
            and checksum(ids[: row.n_tokens]) == row.ids_crc32
        )
        assert positions == [
            n
            for start, end in pairwise([*row.cu_seqlens, 100])
            for n in range(end - start)
        ]
        segments = zip(row.doc_ids, row.pieces, pairwise(row.cu_seqlens), strict=True)
        actual_pieces.update(
            (doc_id, piece, tuple(ids[start:end]))
            for doc_id, piece, (start, end) in segments
        )
    encoded_docs = [(doc_id, encode_document(text)) for doc_id, text in ROWS]
    expected_pieces = [
        (doc_id, n // 100, tuple(ids[n : n + 100]))
        for doc_id, ids in encoded_docs
        for n in range(0, len(ids), 100)
    ]
    assert actual_pieces == Counter(expected_pieces)
    assert len({row.shard for row in sequences}) > 2
    assert len(sequences) < 1.02 * sum(len(ids) for _, ids in encoded_docs) / 100


def test_shards_are_readable_with_numpy_alone(spark, tmp_path):
    text = "Two  spaces\nand 😀"
    tokenizer_name = "byte_bpe_50k.json"
    options = {
        "tokenizer_file": tokenizer_file(tokenizer_name),
        "sequence_length": 30,
        "end_id": 70_000,
    }
    write_token_shards(
        make_df([(1, text), (2, text)], DOC_TEXT_SCHEMA), str(tmp_path), **options
    )
    ids, cu_seqlens, resets = (
        np.load(tmp_path / f"shards/00000000.{array_name}.npy", mmap_mode="r")
        for array_name in ("ids", "cu_seqlens", "resets")
    )
    expected = [*tokenizer(tokenizer_name).encode(text).ids, 70_000]
    doc_length = len(expected)
    assert ids.dtype == "<u4" and ids.tolist() == [
        expected * 2 + [0] * (30 - 2 * doc_length)
    ]
    assert cu_seqlens.tolist() == [0, doc_length, 2 * doc_length, 30]
    assert position_ids(resets, 30).tolist() == [
        [*range(doc_length), *range(doc_length), *range(30 - 2 * doc_length)]
    ]


def test_task_retry_produces_identical_shards(spark, tmp_path):
    @F.udf("bigint")
    def fail_on_first_attempt(doc_id):
        if doc_id == 150 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return doc_id

    docs_df = make_df(ROWS[6:], DOC_TEXT_SCHEMA)
    for run_name, input_df in {
        "calm": docs_df,
        "shaken": docs_df.withColumn("doc_id", fail_on_first_attempt("doc_id")),
    }.items():
        write_token_shards(
            input_df,
            str(tmp_path / run_name),
            sequence_length=100,
            shard_text_bytes=10_000,
        )
    baseline_files, retried_files = (
        {f.name: f.read_bytes() for f in tmp_path.glob(f"{run}/shards/*")}
        for run in ("calm", "shaken")
    )
    assert baseline_files == retried_files


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    assert write_token_shards(make_df([], DOC_TEXT_SCHEMA), str(tmp_path)).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(UnsafeOperationError):
        write_token_shards(make_df(ROWS, DOC_TEXT_SCHEMA), str(tmp_path))
