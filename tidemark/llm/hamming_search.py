"""Exact k-nearest-neighbor search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments, each with its own hash table. Once every table has been probed to radius
``r - 1``, and the first ``s`` to radius ``r``, any unseen code differs in at least ``m * r + s`` bits. The search
therefore increases the radius one table at a time, verifies each candidate's full Hamming distance, and stops a query
once its k-th best distance is below that bound.

The corpus is hash-partitioned into shards and the queries into blocks. Each task indexes one shard and searches it
for one query block. Per-shard results are merged with a top-k that Spark partially evaluates before the shuffle.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    column,
    concatenated_ranges,
    map_batches,
    lengths_to_offsets,
    slice_by_weight,
)
from tidemark.session import materialize

_BLOCK_PAIR_KEYS = ["length", "shard", "block"]
_SEGMENT_BITS = range(4, 21)
_STEP_ITEMS = 1 << 18


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    key: str = "vec_id",
    code: str = "code",
    shard_bytes: int = 16 << 20,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows as ``query_id``, ``rank``, ``neighbor_id`` and ``distance``.

    Both inputs need a ``key`` column and a binary ``code`` column. Ranks start at 1, ties in Hamming distance go to
    the smaller key, and a query that is in the corpus also matches itself. Only codes of equal length are compared.
    Rows with a null key or a null or empty code are dropped from both inputs, rows are deduplicated, and other
    columns are ignored. A query has fewer than ``k`` neighbors only if the corpus has too few comparable rows. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, corpus = (
        materialize(_select_valid_codes(df, key, code)) for df in (queries, corpus)
    )
    corpus_bytes = corpus.agg(F.zeroifnull(F.sum(F.length("code") + 16))).first()[0]
    num_blocks = max(1, -(-queries.count() // block_queries))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(-(-corpus_bytes // shard_bytes), -(-parallelism // num_blocks))
    corpus_shards = _group_and_replicate(
        corpus, "corpus", "shard", num_shards, "block", num_blocks
    )
    block_pairs = corpus_shards.join(
        _group_and_replicate(
            queries, "queries", "block", num_blocks, "shard", num_shards
        ).hint("merge"),
        _BLOCK_PAIR_KEYS,
    )
    schema = f"query_id {queries.dtypes[0][1]}, query_code binary, neighbor_id {corpus.dtypes[0][1]}, distance int"
    neighbors = map_batches(
        block_pairs.select("corpus", "queries"), partial(_search_shards, k), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_code").orderBy("distance", "neighbor_id")
    )
    return neighbors.select(
        "query_id", rank.alias("rank"), "neighbor_id", "distance"
    ).filter(F.col("rank") <= k)


class MultiIndex:
    """Index for finding the ``k`` nearest rows in a byte matrix of codes. Ties go to the lower row index."""

    def __init__(self, codes: np.ndarray, k: int):
        self._rows = _first_k_rows_per_code(codes, k)
        codes = codes[self._rows]
        self._k = min(k, len(codes))
        self._bits = 8 * codes.shape[1]
        self._words = _as_uint64_words(codes)
        # Segments of log2(n) bits give about one code per bucket.
        num_segments = -(
            -self._bits
            // min(max(len(codes).bit_length(), _SEGMENT_BITS[0]), _SEGMENT_BITS[-1])
        )
        self._segments = list(
            pairwise(self._bits * i // num_segments for i in range(num_segments + 1))
        )
        self._tables = []
        for start, end in self._segments:
            values = _segment_values(codes, start, end)
            self._tables.append(
                (
                    lengths_to_offsets(
                        np.bincount(values, minlength=1 << (end - start))
                    ),
                    np.argsort(values),
                )
            )
        self.verified = 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's nearest neighbors, nearest first."""
        num_rows = len(self._rows)
        # Encode each neighbor as distance * num_rows + row so a single comparison orders by distance, then row.
        top_k = np.full((len(queries), self._k), (self._bits + 1) * num_rows)
        query_words = _as_uint64_words(queries)
        active_ids = np.arange(len(queries))
        for covered_distance in count():
            if not len(active_ids):
                return self._rows[top_k % num_rows], top_k // num_rows
            radius, segment = divmod(covered_distance, len(self._segments))
            for query_ids, rows in self._candidates(
                queries[active_ids], segment, radius
            ):
                query_ids = active_ids[query_ids]
                candidates = (
                    np.bitwise_count(query_words[query_ids] ^ self._words[rows]).sum(
                        axis=1, dtype=np.int64
                    )
                    * num_rows
                    + rows
                )
                is_better = candidates < top_k[query_ids, -1]
                _merge_top_k(
                    top_k,
                    query_ids[is_better],
                    candidates[is_better],
                    (self._bits + 2) * num_rows,
                )
                self.verified += len(rows)
            active_ids = active_ids[
                top_k[active_ids, -1] // num_rows > covered_distance
            ]

    def _candidates(
        self, queries: np.ndarray, segment: int, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, row) index pairs that differ in exactly ``radius`` bits of the given segment."""
        (start, end), (bucket_offsets, rows) = (
            self._segments[segment],
            self._tables[segment],
        )
        flip_masks = _bit_flip_masks(end - start, radius)
        values = _segment_values(queries, start, end)
        for query_slice in slice_by_weight(
            np.full(len(queries), len(flip_masks)), _STEP_ITEMS
        ):
            buckets = values[query_slice, None] ^ flip_masks
            bucket_starts = bucket_offsets[buckets]
            bucket_sizes = bucket_offsets[buckets + 1] - bucket_starts
            candidate_counts = bucket_sizes.sum(axis=1)
            for chunk in slice_by_weight(candidate_counts, _STEP_ITEMS):
                query_ids = np.repeat(
                    query_slice.start + np.arange(chunk.start, chunk.stop),
                    candidate_counts[chunk],
                )
                yield query_ids, rows[
                    concatenated_ranges(
                        bucket_starts[chunk].ravel(), bucket_sizes[chunk].ravel()
                    )
                ]


def _select_valid_codes(df: DataFrame, key: str, code: str) -> DataFrame:
    df = df.select(column(key).alias("id"), column(code).alias("code"))
    return df.filter("id IS NOT NULL AND length(code) > 0").distinct()


def _group_and_replicate(
    df: DataFrame,
    output_col: str,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Collect each hash partition into key-sorted arrays, replicated once per partition on the other join side."""
    return (
        df.groupBy(
            F.length("code").alias("length"),
            F.pmod(F.xxhash64("id", "code"), num_partitions).alias(partition_col),
        )
        .agg(F.sort_array(F.collect_list(F.struct("id", "code"))).alias("rows"))
        .select(
            "length",
            partition_col,
            F.struct(
                F.col("rows.id").alias("ids"), F.col("rows.code").alias("codes")
            ).alias(output_col),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))).alias(
                replica_col
            ),
        )
        # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
        .repartition(num_partitions * num_replicas, *_BLOCK_PAIR_KEYS)
    )


def _search_shards(k: int, work: pa.RecordBatch) -> Iterator[dict]:
    for corpus, queries in zip(work["corpus"], work["queries"], strict=True):
        neighbor_indices, distances = MultiIndex(
            _as_matrix(corpus["codes"].values), k
        ).search(_as_matrix(queries["codes"].values))
        query_indices = np.repeat(
            np.arange(len(neighbor_indices)), neighbor_indices.shape[1]
        )
        yield {
            "query_id": queries["ids"].values.take(query_indices),
            "query_code": queries["codes"].values.take(query_indices),
            "neighbor_id": corpus["ids"].values.take(neighbor_indices.ravel()),
            "distance": distances.ravel().astype(np.int32),
        }


def _merge_top_k(
    top_k: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, upper_bound: int
) -> None:
    """Update ``top_k`` in place with each query's smallest distinct values. All must be below ``upper_bound``."""
    updated_ids = np.unique(query_ids)
    existing = updated_ids[:, None] * upper_bound + top_k[updated_ids]
    query_ids, candidates = np.divmod(
        np.unique(
            np.concatenate([query_ids * upper_bound + candidates, existing.ravel()])
        ),
        upper_bound,
    )
    ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
    in_top_k = ranks < top_k.shape[1]
    top_k[query_ids[in_top_k], ranks[in_top_k]] = candidates[in_top_k]


def _first_k_rows_per_code(codes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` rows per distinct code. Later duplicates can never be in a top-k."""
    words = _as_uint64_words(codes)
    order = np.lexsort(words.T)
    keep_mask = np.ones(len(codes), bool)
    keep_mask[order[k:]] = (words[order[k:]] != words[order[:-k]]).any(axis=1)
    return np.flatnonzero(keep_mask)


def _as_matrix(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def _as_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view("<u8")


def _segment_values(codes: np.ndarray, start: int, end: int) -> np.ndarray:
    window = _as_uint64_words(codes[:, start // 8 : -(-end // 8)])[:, 0].astype(
        np.int64
    )
    return (window >> start % 8) & ((1 << (end - start)) - 1)


@cache
def _bit_flip_masks(bits: int, radius: int) -> np.ndarray:
    """Return all integers of width ``bits`` that have exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)
