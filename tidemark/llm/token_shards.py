"""Read and write packed token ids as memory-mappable binary shards for training.

A dataset directory contains three ``.npy`` files per shard and an index::

    shards/<shard>.ids.npy          one row per sequence, right-padded
    shards/<shard>.cu_seqlens.npy   cumulative segment lengths over the flattened rows; padding counts as a segment
    shards/<shard>.resets.npy       one bit per token (numpy.packbits), set where position ids reset to 0
    index/                          Parquet, one row per sequence, listing its documents

The index is committed last, so its presence marks the dataset as complete. Task retries are idempotent: a shard's
content depends only on its input chunks, and its files are written to a temporary path and then renamed.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.errors import UnsafeOperationError
from tidemark.llm.batches import column, map_batches, lengths_to_offsets
from tidemark.llm.best_fit import best_fit_decreasing
from tidemark.llm.tokens import tokenize_and_chunk, narrowest_id_type, read_tokenizer
from tidemark.storage import Storage, unique_name

# Per-row overhead added to the text size, so that shards of very short texts stay bounded.
_ROW_BYTES = 64
_TOKENS_PER_BATCH = 1 << 20


def write_token_shards(
    docs: DataFrame,
    base_dir: str,
    key: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 0,
    pad_id: int = 0,
    shard_text_bytes: int = 24 << 20,
) -> DataFrame:
    """Tokenize full texts, pack each shard using best-fit decreasing, write the dataset and return its index.

    The index contains ``shard``, ``row``, ``n_tokens``, ``ids_crc32`` (over little-endian 32-bit ids, excluding
    padding), and the ``doc_ids``, ``pieces`` and ``cu_seqlens`` of the row's segments. Each document ends with
    ``end_id``, and documents longer than a sequence are split losslessly into ordered chunks. Null text is treated
    as empty. All rows are written, including those with null or duplicate keys. Length ties are broken by hash
    during packing, and other columns are ignored. Empty input gives an empty index.

    Token ids are shuffled once. ``base_dir`` must be accessible to executors through ``pyarrow.fs`` and must not
    already contain a dataset.
    """
    spark = docs.sparkSession
    storage = Storage(spark, base_dir)
    base_dir = storage.qualified(base_dir)
    if storage.exists(f"{base_dir}/index"):
        raise UnsafeOperationError(f"{base_dir} holds a dataset already")
    storage.make_folder(f"{base_dir}/shards")
    definition = read_tokenizer(tokenizer_file)
    id_type = narrowest_id_type(definition, end_id, pad_id)
    total_bytes = (
        docs.agg(
            F.sum(F.zeroifnull(F.octet_length(column(text))) + _ROW_BYTES)
        ).first()[0]
        or 1
    )
    chunks_df = tokenize_and_chunk(
        docs, key, text, definition, sequence_length, end_id, id_type
    )

    def write_group(group_key: tuple[pa.Scalar], chunks: pa.Table) -> pa.Table:
        return _write_shard(
            base_dir,
            group_key[0].as_py(),
            chunks,
            sequence_length,
            np.array(pad_id, id_type),
        )

    schema = (
        "shard long, row long, n_tokens long, ids_crc32 long, "
        f"doc_ids array<{chunks_df.dtypes[0][1]}>, pieces array<int>, cu_seqlens array<int>"
    )
    shards = chunks_df.groupBy(F.pmod("spread", -(-total_bytes // shard_text_bytes)))
    shards.applyInArrow(write_group, schema).write.parquet(f"{base_dir}/index")
    return spark.read.parquet(f"{base_dir}/index")


def read_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the index and add each sequence's ``input_ids`` and ``position_ids`` as bytes, including padding.

    Both columns hold little-endian unsigned integers that are ``id_bytes`` bytes wide.
    """
    base_dir = Storage(spark, base_dir).qualified(base_dir)

    def load_sequences(batch: pa.RecordBatch) -> Iterator[dict]:
        for shard, idx in groupby(
            range(len(batch)), batch["shard"].to_pylist().__getitem__
        ):
            ids, resets, group = (
                _load(base_dir, shard, "ids"),
                _load(base_dir, shard, "resets"),
                batch.take(list(idx)),
            )
            seq_len, batch_size = ids.shape[1], -(-_TOKENS_PER_BATCH // ids.shape[1])
            dtype = np.promote_types(ids.dtype, np.min_scalar_type(seq_len - 1))
            for start in range(0, len(group), batch_size):
                sub_batch = group[start : start + batch_size]
                rows = sub_batch["row"].to_numpy()
                yield dict(
                    zip(sub_batch.schema.names, sub_batch.columns, strict=True)
                ) | {
                    "id_bytes": np.full(len(rows), dtype.itemsize, np.int32),
                    "input_ids": [row.tobytes() for row in ids[rows].astype(dtype)],
                    "position_ids": [
                        row.tobytes()
                        for row in position_ids(resets[rows], seq_len).astype(dtype)
                    ],
                }

    index_df = spark.read.parquet(f"{base_dir}/index")
    extra_fields = "id_bytes int, input_ids binary, position_ids binary"
    return map_batches(
        index_df, load_sequences, f"{index_df.schema.toDDL()}, {extra_fields}"
    )


def position_ids(resets: np.ndarray, sequence_length: int) -> np.ndarray:
    """Expand rows of a ``resets`` file into each token's position within its segment."""
    offsets = np.arange(sequence_length, dtype=np.int32)
    return offsets - np.maximum.accumulate(
        np.unpackbits(resets, axis=1, count=sequence_length) * offsets, axis=1
    )


def _write_shard(
    base_dir: str, shard: int, chunks: pa.Table, seq_len: int, pad_value: np.ndarray
) -> pa.Table:
    order = np.argsort(chunks["spread"].to_numpy(), kind="stable")
    lengths = chunks["length"].to_numpy()
    rows, starts = (
        values[np.argsort(order)]
        for values in best_fit_decreasing(lengths[order], seq_len)
    )
    ends = starts + lengths
    ids = np.full((rows.max() + 1, seq_len), pad_value)
    for chunk_bytes, row, start, end in zip(
        chunks["ids"], rows, starts, ends, strict=True
    ):
        ids[row, start:end] = np.frombuffer(chunk_bytes.as_buffer(), ids.dtype)

    packed_order = np.lexsort((starts, rows))
    row_offsets = lengths_to_offsets(np.bincount(rows))
    token_counts = ends[packed_order][row_offsets[1:] - 1]
    resets = np.zeros(ids.shape, bool)
    resets[rows, starts] = True
    resets[token_counts < seq_len, token_counts[token_counts < seq_len]] = True
    _save_array(base_dir, shard, "ids", ids)
    _save_array(
        base_dir, shard, "cu_seqlens", np.append(np.flatnonzero(resets), resets.size)
    )
    _save_array(base_dir, shard, "resets", np.packbits(resets, axis=1))

    def to_list_array(
        values: pa.Array | np.ndarray, offsets: np.ndarray = row_offsets
    ) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    cu_seqlens = np.insert(ends[packed_order], row_offsets[:-1], 0).astype(np.int32)
    return pa.table(
        {
            "shard": np.full(len(ids), shard),
            "row": np.arange(len(ids)),
            "n_tokens": token_counts,
            "ids_crc32": [
                crc32(row[:end].astype("<u4"))
                for row, end in zip(ids, token_counts, strict=True)
            ],
            "doc_ids": to_list_array(
                chunks["doc_id"].take(packed_order).combine_chunks()
            ),
            "pieces": to_list_array(
                chunks["piece"].take(packed_order).combine_chunks()
            ),
            "cu_seqlens": to_list_array(
                cu_seqlens, row_offsets + np.arange(len(row_offsets))
            ),
        }
    )


def _resolve_shard_path(
    base_dir: str, shard: int, array_name: str
) -> tuple[FileSystem, str]:
    """Return a shard file's filesystem and path, handling Hadoop's unescaped local paths and s3a/s3n schemes."""
    fs, path = FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", base_dir.removeprefix("file:"))
    )
    return fs, f"{path}/shards/{shard:08d}.{array_name}.npy"


def _save_array(base_dir: str, shard: int, array_name: str, array: np.ndarray) -> None:
    fs, path = _resolve_shard_path(base_dir, shard, array_name)
    tmp_path = f"{path}.{unique_name('draft')}"
    with fs.open_output_stream(tmp_path) as stream:
        np.lib.format.write_array(stream, array)
    fs.move(tmp_path, path)


def _load(base_dir: str, shard: int, array_name: str) -> np.ndarray:
    fs, path = _resolve_shard_path(base_dir, shard, array_name)
    with fs.open_input_stream(path) as stream:
        return np.lib.format.read_array(stream)
