"""Tests that cover tree search finds exactly the same pairs as a brute-force comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpus import reference_component_ids
from tests.results import collect_multiset, collect_rows
from tidemark.llm.cover_tree import (
    CoverTree,
    build_cover_tree,
    find_similar_node_pairs,
    normalize_vectors,
)
from tidemark.llm.embedding_dedup import find_similar_vectors, similar_vector_pairs

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate vectors with varying spread around six cluster centres that do not depend on ``seed``."""
    centres = np.random.default_rng(0).normal(size=(6, dimensions))
    rng = np.random.default_rng(seed + 1)
    spread = rng.choice([1e-9, 0.01, 0.15, 0.3, 3], (count, 1))
    return centres[rng.integers(6, size=count)] + spread * rng.normal(
        size=(count, dimensions)
    )


def coverage(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, int]:
    """Return how many times the traversal covers each point pair, and the number of node pairs it emits."""
    cover_counts = np.zeros((len(left.points), len(right.points)), int)
    num_node_pairs = 0
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, min_cosine):
        num_node_pairs += len(left_nodes)
        for a, b in zip(left_nodes, right_nodes, strict=True):
            cover_counts[
                left.start[a] : left.start[a] + left.size[a],
                right.start[b] : right.start[b] + right.size[b],
            ] += 1
    return cover_counts, num_node_pairs


def test_cover_tree_satisfies_nesting_and_covering_invariants():
    tree, order = build_cover_tree(normalize_vectors(make_clustered_vectors(600, 5)))
    assert sorted(order) == list(range(600))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.descend(np.array([node]))[0]
        members = tree.points[tree.start[node] :][: tree.size[node]]
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert np.linalg.norm(members - members[0], axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        level_radius = 2 ** np.ceil(np.log2(tree.radius[node]))
        assert tree.radius[children].max() <= level_radius / 2 + 1e-7


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.5, 0.93, 0.9999])
def test_traversal_covers_only_similar_pairs_exactly_once(dimensions, min_cosine):
    left, right = (
        build_cover_tree(
            normalize_vectors(make_clustered_vectors(300, dimensions, seed))
        )[0]
        for seed in (0, 1)
    )
    assert np.array_equal(
        coverage(left, right, min_cosine)[0], left.points @ right.points.T >= min_cosine
    )
    self_join_counts = np.triu(coverage(left, left, min_cosine)[0])
    assert np.array_equal(
        self_join_counts, np.triu(left.points @ left.points.T >= min_cosine)
    )


def test_near_duplicate_cluster_is_emitted_as_single_node_pair():
    vectors = (
        np.repeat(np.eye(16)[:3], 500, axis=0)
        + np.random.default_rng(0).normal(size=(1500, 16)) / 100
    )
    tree, _ = build_cover_tree(normalize_vectors(vectors))
    cover_counts, num_node_pairs = coverage(tree, tree, 0.93)
    assert (cover_counts.sum(), num_node_pairs) == (3 * 500**2, 3)


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_pairs_and_components_match_brute_force(spark, block_rows):
    vectors = make_clustered_vectors(400, 12)
    vectors[300:] = vectors[7]
    labels = np.minimum(np.arange(400) % 5, 1)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = reference_component_ids(range(400), np.argwhere(adjacency).tolist())
    df = make_df(
        list(zip(range(400), vectors.tolist(), labels.tolist(), strict=True)),
        VECTOR_SCHEMA,
    )
    result_df = find_similar_vectors(df, 0.93, block_rows=block_rows)
    assert sorted(collect_rows(result_df)) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(400)
    ]
    pairs_df = similar_vector_pairs(df, 0.93, block_rows=block_rows)
    assert (
        sorted(map(list, collect_rows(pairs_df)))
        == np.argwhere(np.triu(adjacency[:301, :301])).tolist()
    )


def test_invalid_or_incomparable_vectors_do_not_match_but_extreme_magnitudes_do(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
    ]
    unmatched_rows += [(14, [1.0], 1), (15, [1.0, 0.0], 2)]
    matched_rows = [
        (20, [1e-300, 0.0], 1),
        (21, [1e300, 1e290], 1),
        *[(22, [1.0, 0.0], 1)] * 2,
        (None, [2.0, -0.0], 1),
    ]
    df = make_df(unmatched_rows + matched_rows, VECTOR_SCHEMA).withColumns(
        {name: F.lit("ignored") for name in ("node", "group", "kept")}
    )
    expected = {(n, 0, n, True): 1 for n in range(16)}
    expected |= {
        (20, 4, 20, True): 1,
        (21, 4, 20, False): 1,
        (22, 4, 20, False): 2,
        (None, 4, 20, False): 1,
    }
    assert collect_multiset(find_similar_vectors(df, 0.93)) == expected
    assert find_similar_vectors(df.limit(0), 0.93).isEmpty()


def test_cosine_threshold_is_inclusive_and_label_is_optional(spark):
    df = make_df(
        [(1, [1.0, 0.0], 1), (2, [0.0, 1.0], 2), (3, [-1e-9, -1.0], None)],
        VECTOR_SCHEMA,
    )
    assert collect_rows(similar_vector_pairs(df, 0.0, label=None)) == [(1, 2)]
