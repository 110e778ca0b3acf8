"""Near-duplicate detection with 64-bit SimHash, with full recall within the Hamming distance threshold.

Distinct fingerprints are sorted by popcount and compared in tiles using XOR and popcount. The popcount difference
is a lower bound on the Hamming distance, so tile pairs whose popcounts differ by more than the threshold are
pruned.

Pruning alone is still quadratic in the corpus size, so fingerprints are bucketed first. With more segments than
allowed bit differences, two matching fingerprints must agree on some combination of segments. Each fingerprint is
replicated to one bucket per combination, so it shares a bucket with every neighbor. Each comparison emits a
spanning forest instead of all matching pairs.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.functions.joins import skew_aware_join
from tidemark.llm.batches import column, apply_text_udf
from tidemark.llm.blocks import compare_blocks, split_into_blocks
from tidemark.llm.components import UnionFind, with_component_id
from tidemark.session import materialize
from tidemark.storage import unique_name

HASH_SEED = 42
TILE_SIZE = 128

# Broadcast the keys to drop when they fit in this many bytes, to avoid shuffling the texts.
BROADCAST_KEY_BYTES = 32 << 20

_WINDOW_BYTES = 1 << 16
_WHITESPACE = re.compile(rb"\s|\Z")


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the SimHash of a text: the bitwise majority of its shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for window in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, window, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles))


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its connected component's minimum key).

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. Texts are not truncated; null,
    empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved, and other columns
    are ignored. ``component_id`` is null only if the component has no non-null key. Empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )
    fingerprints = apply_text_udf(
        docs, text, partial(_compute_fingerprints, shingle_words), "long"
    )
    hashed_df = materialize(
        docs.select(column(key).alias("doc_id"), fingerprints.alias("node"))
    )
    nodes_df = materialize(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = with_component_id(
        nodes_df, build_fingerprint_edges(nodes_df, max_distance, bucket_size)
    )
    return skew_aware_join(hashed_df, components_df, ["node"], "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest key in each :func:`find_near_duplicates` component, preserving all columns.

    Rows with the same key (including null) are kept or dropped together, then deduplicated by key and text.
    """
    components_df = find_near_duplicates(docs, key, text, **options)
    join_key = unique_name("key")
    keep_col = unique_name("stays")
    duplicates_df = materialize(
        components_df.groupBy(F.col("doc_id").alias(join_key))
        .agg(
            F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
                keep_col
            ),
            F.count("*").alias("rows"),
        )
        .filter(~F.col(keep_col) | (F.col("rows") > 1))
        .drop("rows")
    )
    key_bytes = F.zeroifnull(F.octet_length(F.col(join_key).cast("string"))) + 32
    total_bytes, needs_exact_dedup = duplicates_df.agg(
        F.zeroifnull(F.sum(key_bytes)), F.bool_or(keep_col)
    ).first()
    if total_bytes <= BROADCAST_KEY_BYTES:
        duplicates_df = F.broadcast(duplicates_df)
    join_cond = column(key).eqNullSafe(F.col(join_key))
    unique_df = docs.join(duplicates_df, join_cond, "left_anti")
    if not needs_exact_dedup:
        return unique_df
    return unique_df.union(
        docs.join(
            duplicates_df.filter(keep_col), join_cond, "left_semi"
        ).dropDuplicates([key, text])
    )


def build_fingerprint_edges(
    nodes_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Build ``(node, other)`` edges with the same connected components as all pairs within ``max_distance``."""
    count = nodes_df.count()
    masks = segment_masks(count, max_distance, bucket_size)
    buckets = max(1, -(-count // bucket_size))
    keys = [
        i * buckets + F.pmod(F.xxhash64(F.col("node").bitwiseAND(mask)), buckets)
        for i, mask in enumerate(masks)
    ]
    bucketed_df = nodes_df.select("node", F.explode(F.array(*keys)).alias("group"))

    def find_edges(first: pa.Table, second: pa.Table | None) -> dict:
        src, dst = find_edges_tiled(
            first["node"].to_numpy(), second and second["node"].to_numpy(), max_distance
        )
        return {"node": src, "other": dst}

    return compare_blocks(
        split_into_blocks(bucketed_df, "node", 4 * bucket_size),
        find_edges,
        "node long, other long",
    )


def segment_masks(count: int, max_distance: int, bucket_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    More segments increase replication of each fingerprint but reduce the number of false-positive candidates.
    """

    def estimate_cost(num_segments: int) -> float:
        collisions = count / 2 ** (64 * (num_segments - max_distance) // num_segments)
        return comb(num_segments, max_distance) * (bucket_size + collisions)

    num_segments = min(range(max_distance + 1, 65), key=estimate_cost)
    bits = [
        (1 << end) - (1 << start)
        for start, end in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    masks = list(map(sum, combinations(bits, num_segments - max_distance)))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_edges_tiled(
    first: np.ndarray, second: np.ndarray | None, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of matches between two fingerprint arrays, or within ``first`` if ``second`` is None."""
    left = _sort_by_popcount(first)
    right = left if second is None else _sort_by_popcount(second)
    nodes = left if second is None else np.concatenate([left, right])
    forest = UnionFind(len(nodes))
    for rows, columns in candidate_tile_pairs(left, right, max_distance):
        matches = np.flatnonzero(
            np.bitwise_count(left[rows, None] ^ right[columns]) <= max_distance
        )
        row_idx, col_idx = np.divmod(matches, len(right[columns]))
        forest.link(
            rows.start + row_idx, len(nodes) - len(right) + columns.start + col_idx
        )
    has_parent = forest.roots != np.arange(len(nodes))
    return nodes[has_parent].view(np.int64), nodes[forest.roots[has_parent]].view(
        np.int64
    )


def candidate_tile_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[slice, slice]]:
    """Yield each ``left`` tile with the range of ``right`` tiles whose popcounts are within ``max_distance``."""
    counts, right_counts = (
        np.bitwise_count(side).astype(np.int64) for side in (left, right)
    )
    mins = right_counts[::TILE_SIZE]
    maxes = np.maximum.reduceat(right_counts, np.arange(0, len(right), TILE_SIZE))
    for start in range(0, len(left), TILE_SIZE):
        tile = counts[start : start + TILE_SIZE]
        right_start = TILE_SIZE * int(np.searchsorted(maxes, tile[0] - max_distance))
        right_end = TILE_SIZE * int(
            np.searchsorted(mins, tile[-1] + max_distance, side="right")
        )
        right_start = max(right_start, start) if right is left else right_start
        if right_start < right_end:
            yield slice(start, start + TILE_SIZE), slice(right_start, right_end)


def _sort_by_popcount(fingerprints: np.ndarray) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return unsigned[np.argsort(np.bitwise_count(unsigned), kind="stable")]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    values = [
        fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one window at a time to avoid holding a long text's full word list in memory."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WHITESPACE.search(text, start + _WINDOW_BYTES).end()
        words += text[start:end].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = end
    if words and is_short:
        yield iter([b" ".join(words)])
