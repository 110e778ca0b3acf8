"""Connected components, using union-find within each task and alternating star contraction across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import HOT_KEY_ROWS, HOT_KEY_FRACTION, skew_aware_join
from tidemark.session import materialize


class UnionFind:
    """Union-find over nodes 0 to ``size - 1``. Reduces any number of edges to at most one per node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``nodes_df`` must have a unique ``node`` and a ``first_id``. Each row of ``edges_df`` connects ``node`` to
    ``other``. Duplicate edges and self-loops are allowed, and ``edges_df`` is evaluated only once.
    """
    stars_df, hot_keys = _contract_to_stars(edges_df)
    rooted_df = nodes_df.join(stars_df, "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    component_ids_df = rooted_df.groupBy("parent").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_aware_join(
        rooted_df, component_ids_df, ["parent"], "left", hot_keys
    ).drop("parent")


def _contract_to_stars(raw_edges_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return each non-root node with its component's smallest node as ``parent``, and the hot keys among the parents.

    Implements the large-star/small-star algorithm of Kiveris et al. (2014). An iteration never increases the edge
    count, and the number of iterations is logarithmic in the length of the longest path.
    """
    directed_df = raw_edges_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    edges_df = materialize(directed_df.filter("node != parent").distinct())
    min_hot_degree = max(HOT_KEY_ROWS, HOT_KEY_FRACTION * edges_df.count())
    while True:
        num_unconverged, hot_keys = _check_convergence_and_skew(
            edges_df, min_hot_degree
        )
        if not num_unconverged:
            return edges_df, hot_keys
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, hot_keys)), hot_keys)
        )


def _check_convergence_and_skew(
    edges_df: DataFrame, min_hot_degree: float
) -> tuple[int, list[int]]:
    """Return the count of unconverged nodes (with a parent and another edge) and the hashes of high-degree nodes."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    hot_key = F.when(F.col("degree") >= min_hot_degree, F.xxhash64("node"))
    return degrees_df.agg(
        F.count_if(F.expr("is_child = 1 AND degree > 1")), F.collect_list(hot_key)
    ).first()


def _large_star(edges_df: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    min_parents_df = edges_df.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("lowest")
    )
    joined_df = skew_aware_join(
        edges_df.withColumnRenamed("parent", "via"),
        min_parents_df,
        ["via"],
        "left",
        hot_keys,
    )
    return joined_df.select("node", F.coalesce("lowest", "via").alias("parent"))


def _small_star(edges_df: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    return (
        skew_aware_join(edges_df, min_parents_df, ["node"], "inner", hot_keys)
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )
