"""Near-duplicate vector detection by exact cosine similarity search, using dual-tree traversal of cover trees.

Identical vectors are counted and deduplicated. Each label's vectors are then split into blocks, a cover tree is built
once per block, and each tree is traversed against itself and against the label's other trees. Memory per task is
bounded regardless of label size, but the number of traversals is quadratic in the label's block count, so labels
should be clusters or other partitions of up to a few million vectors.
"""

import io
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import row_hash
from tidemark.functions.joins import skew_aware_join
from tidemark.llm.batches import (
    column,
    concatenated_ranges,
    lengths_to_offsets,
    prepare_workers,
)
from tidemark.llm.blocks import compare_blocks, split_into_blocks
from tidemark.llm.components import UnionFind, with_component_id
from tidemark.llm.cover_tree import (
    CoverTree,
    build_cover_tree,
    find_similar_node_pairs,
    normalize_vectors,
)
from tidemark.llm.vectors import is_valid_vector
from tidemark.session import materialize

# Two hashes of the label and vector (128 bits in total), used as the deduplication and join key for identical vectors.
_DIGEST_COLUMNS = ("digest_1", "digest_2")


def find_similar_vectors(
    df: DataFrame,
    min_cosine: float,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_rows: int = 16_384,
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` (the component's smallest key) and
    ``kept`` (whether the row has that key).

    Two rows are linked if they have the same non-null label, vectors of the same dimension, and a double-precision
    cosine similarity of at least ``min_cosine``. With ``label=None`` all rows are compared. A vector that is null,
    empty or zero, or has a null or non-finite element, is never linked. Duplicate rows link to each other and are all
    returned. A null key is never the ID of a component that has a non-null key. Other columns are ignored, and empty
    input produces empty output.
    """
    hashed_df = _with_vector_digest(df, key, vector, label)
    distinct_df = _deduplicate_vectors(hashed_df)
    summary_df = materialize(
        _traverse_block_pairs(
            distinct_df,
            _summarize_links,
            min_cosine,
            block_rows,
            "node long, other long, linked long",
        )
    )
    components_df = with_component_id(
        distinct_df.select("node", "first_id", *_DIGEST_COLUMNS), summary_df
    )
    link_counts_df = components_df.join(
        summary_df.groupBy("node").agg((F.sum("linked") - 1).alias("n_links")), "node"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_aware_join(
        materialize(hashed_df.select("vec_id", *_DIGEST_COLUMNS)),
        link_counts_df,
        _DIGEST_COLUMNS,
        "left",
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def similar_vector_pairs(
    df: DataFrame,
    min_cosine: float,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_rows: int = 4096,
) -> DataFrame:
    """Return the pairs that :func:`find_similar_vectors` links, as ``left_id`` and a larger ``right_id``.

    Identical vectors are represented by their smallest key. A cluster of near-duplicates still produces a quadratic
    number of pairs.
    """
    distinct_df = _deduplicate_vectors(_with_vector_digest(df, key, vector, label))
    adjacency_df = _traverse_block_pairs(
        distinct_df,
        _list_links,
        min_cosine,
        block_rows,
        "node long, others array<long>",
    )
    keys_df = distinct_df.select("node", "first_id")
    pairs_df = adjacency_df.join(keys_df, "node").select(
        F.col("first_id").alias("own_id"), F.explode("others").alias("node")
    )
    id_columns = ("own_id", "first_id")
    return pairs_df.join(keys_df, "node").select(
        F.least(*id_columns).alias("left_id"), F.greatest(*id_columns).alias("right_id")
    )


class _BlockIndex:
    """A block's cover tree, with each point's graph node ID and count of identical rows.

    Points are serialised as the original vectors, which are usually single precision and so half the size to shuffle.
    """

    def __init__(self, stored: pa.Table):
        with np.load(io.BytesIO(stored["tree"][0].as_py())) as arrays:
            self.tree = CoverTree(
                normalize_vectors(arrays["points"]),
                *(arrays[name] for name in CoverTree._fields[1:]),
            )
            self.nodes = arrays["nodes"]
            self.copies = arrays["copies"]

    @staticmethod
    def build(table: pa.Table) -> pa.Table:
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        tree, order = build_cover_tree(normalize_vectors(vectors))
        nodes, copies = (table[name].to_numpy()[order] for name in ("node", "copies"))
        buffer = io.BytesIO()
        np.savez(
            buffer,
            nodes=nodes,
            copies=copies,
            **tree._replace(points=vectors[order])._asdict(),
        )
        return pa.table({"block": table["block"][:1], "tree": [buffer.getvalue()]})


def _with_vector_digest(
    df: DataFrame, key: str, vector: str, label: str | None
) -> DataFrame:
    label_expr = F.lit(0) if label is None else column(label)
    vectors_df = df.select(
        column(key).alias("vec_id"),
        label_expr.alias("label"),
        column(vector).alias("vector"),
    )
    # Hashing skips null elements, so the vector length must be included in the digest.
    vectors_df = vectors_df.withColumn("length", F.size("vector"))
    return vectors_df.withColumns(
        {
            name: row_hash(["label", "length", "vector"], seed)
            for seed, name in enumerate(_DIGEST_COLUMNS)
        }
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    return materialize(
        df.filter(F.isnotnull("label") & is_valid_vector(F.col("vector")))
        .groupBy(*_DIGEST_COLUMNS, F.struct("label", "length").alias("group"), "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _traverse_block_pairs(
    distinct_df: DataFrame,
    visit: Callable,
    min_cosine: float,
    block_rows: int,
    schema: str,
) -> DataFrame:
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    prepare_workers(distinct_df.sparkSession)
    blocks_df = split_into_blocks(
        distinct_df.select("group", "node", "copies", "vector"), "node", block_rows
    )
    tree_schema = blocks_df.select("block").schema.add("tree", "binary")
    trees_df = blocks_df.groupBy("block").applyInArrow(_BlockIndex.build, tree_schema)
    return compare_blocks(
        trees_df, partial(_visit_block_pair, visit, min_cosine), schema
    )


def _visit_block_pair(
    visit: Callable, min_cosine: float, first: pa.Table, second: pa.Table | None
) -> dict:
    left = _BlockIndex(first)
    return visit(left, _BlockIndex(second) if second else left, min_cosine)


def _summarize_links(left: _BlockIndex, right: _BlockIndex, min_cosine: float) -> dict:
    """Return each linked point's matching row count and one spanning forest edge, without enumerating point pairs."""
    nodes = left.nodes if right is left else np.concatenate([left.nodes, right.nodes])
    right_offset = len(nodes) - len(right.nodes)
    union_find = UnionFind(len(nodes))
    row_offsets = lengths_to_offsets(
        np.concatenate([left.copies[:right_offset], right.copies])
    )
    # Both are difference arrays, so updating a tree node's entire range of points takes only two writes.
    count_deltas, union_deltas = np.zeros((2, len(nodes) + 1), np.int64)
    for a, b in find_similar_node_pairs(left.tree, right.tree, min_cosine):
        starts = np.stack([left.tree.start[a], right_offset + right.tree.start[b]])
        ends = starts + np.stack([left.tree.size[a], right.tree.size[b]])
        increments = (row_offsets[ends] - row_offsets[starts])[::-1]
        increments[1, starts[0] == starts[1]] = 0
        np.add.at(count_deltas, starts.ravel(), increments.ravel())
        np.add.at(count_deltas, ends.ravel(), -increments.ravel())
        np.add.at(union_deltas, starts.ravel(), 1)
        np.add.at(union_deltas, ends.ravel() - 1, -1)
        union_find.link(*starts)
    union_indices = np.flatnonzero(np.cumsum(union_deltas))
    union_find.link(union_indices, union_indices + 1)
    count_deltas = np.cumsum(
        count_deltas
    )  # The prefix sum converts the deltas to per-point counts.
    matched = np.flatnonzero(count_deltas)
    return {
        "node": nodes[matched],
        "other": nodes[union_find.roots[matched]],
        "linked": count_deltas[matched],
    }


def _list_links(left: _BlockIndex, right: _BlockIndex, min_cosine: float) -> dict:
    is_linked = np.zeros((len(left.nodes), len(right.nodes)), bool)
    for a, b in find_similar_node_pairs(left.tree, right.tree, min_cosine):
        left_indices = concatenated_ranges(left.tree.start[a], left.tree.size[a])
        b = np.repeat(b, left.tree.size[a])
        right_indices = concatenated_ranges(right.tree.start[b], right.tree.size[b])
        is_linked[np.repeat(left_indices, right.tree.size[b]), right_indices] = True
    is_linked = np.triu(is_linked, 1) if right is left else is_linked
    matched = np.flatnonzero(is_linked.any(axis=1))
    neighbours = pa.array(
        [right.nodes[is_linked[point]] for point in matched], pa.list_(pa.int64())
    )
    return {"node": left.nodes[matched], "others": neighbours}
