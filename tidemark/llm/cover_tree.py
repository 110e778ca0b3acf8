"""Cover trees over unit vectors, with dual-tree traversal for all-pairs cosine similarity search within one task."""

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidemark.llm.batches import concatenated_ranges, lengths_to_offsets

# Distance bounds must clear the threshold by this margin, which far exceeds rounding error, to prune or accept a
# node pair. Borderline pairs are resolved by the cosine similarity of the individual vectors.
_MARGIN = 1e-6
_FEW_POINTS = 4
_STRIP = 128


class CoverTree(NamedTuple):
    """A tree of nested balls, stored in level order with the root as node 0.

    Node ``n`` covers ``size[n]`` points starting at ``start[n]``. The first point is its centre, and all are within
    ``radius[n]`` of it. Its children are the ``children[n]`` nodes starting at ``first_child[n]``. Their radii are
    at most half their parent's level radius, their centres are separated by more than that, and the first child
    shares its parent's centre. A single-point leaf is its own only child.
    """

    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def descend(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and the index of each child's parent in ``nodes``."""
        counts = self.children[nodes]
        return concatenated_ranges(self.first_child[nodes], counts), np.repeat(
            np.arange(len(nodes)), counts
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision. Rows are scaled first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_cover_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree from one or more unit vectors, and return it with the permutation applied to ``points``."""
    order, nodes = np.arange(len(points)), []
    queue = deque([(0, len(points), 2.0)])
    while queue:
        start, size, level_radius = queue.popleft()
        if size == 1:
            nodes.append((start, 1, 0.0, len(nodes), 1))
            continue
        members = points[order[start : start + size]]
        radius = float(np.linalg.norm(members - members[0], axis=1).max())
        level_radius /= 2
        while level_radius >= radius > _MARGIN:
            level_radius /= 2
        centres = (
            np.arange(size)
            if size <= _FEW_POINTS or min(level_radius, radius) <= _MARGIN
            else _assign_net_centres(members, level_radius)
        )
        order[start : start + size] = order[start : start + size][
            np.argsort(centres, kind="stable")
        ]
        sizes = np.unique(centres, return_counts=True)[1]
        nodes.append((start, size, radius, len(nodes) + 1 + len(queue), len(sizes)))
        queue.extend(
            (start + offset, count, level_radius)
            for offset, count in zip(lengths_to_offsets(sizes), sizes, strict=False)
        )
    return CoverTree(points[order], *map(np.array, zip(*nodes, strict=True))), order


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every left point has cosine similarity of at least ``min_cosine`` to every right point.

    Each matching point pair is covered exactly once. Both trees are traversed together. A node pair is pruned if its
    minimum distance exceeds the threshold, and accepted in full if its maximum distance is within it, so a cluster
    of near-duplicates takes one step. If ``left`` and ``right`` are the same tree, each point also matches itself.
    """
    max_distance = math.sqrt(2 - 2 * min_cosine)

    def visit(
        left_nodes: np.ndarray, right_nodes: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cosines = (
            left.points[left.start[left_nodes]]
            @ right.points[right.start[right_nodes]].T
        )
        prune_distance = left.radius[left_nodes, None] + (
            right.radius[right_nodes] + max_distance + _MARGIN
        )
        rows, columns = np.nonzero(
            is_candidate & (2 - 2 * cosines <= prune_distance * prune_distance)
        )
        a = left_nodes[rows]
        b = right_nodes[columns]
        cosines = cosines[rows, columns]
        is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
        upper_bound = (
            np.sqrt(np.maximum(2 - 2 * cosines, 0))
            + left.radius[a]
            + right.radius[b]
            + _MARGIN
        )
        is_match = np.where(
            is_leaf_pair,
            (cosines >= min_cosine) | ((a == b) & (left is right)),
            upper_bound <= max_distance,
        )
        if is_match.any():
            yield a[is_match], b[is_match]

        is_pending = np.zeros_like(is_candidate)
        is_pending[rows, columns] = ~is_leaf_pair & ~is_match
        pending_rows = np.flatnonzero(is_pending.any(axis=1))
        left_children, left_parents = left.descend(left_nodes[pending_rows])
        for start in range(0, len(left_children), _STRIP):
            chunk = left_children[start : start + _STRIP]
            parents = left_parents[start : start + _STRIP]
            parent_mask = is_pending[pending_rows[parents]]
            pending_columns = np.flatnonzero(parent_mask.any(axis=0))
            right_children, right_parents = right.descend(right_nodes[pending_columns])
            child_mask = parent_mask[:, pending_columns[right_parents]]
            if left is right:
                child_mask &= left.start[chunk, None] <= right.start[right_children]
            has_candidates = child_mask.any(axis=0)
            yield from visit(
                chunk, right_children[has_candidates], child_mask[:, has_candidates]
            )

    root = np.zeros(1, np.int64)
    return visit(root, root, np.ones((1, 1), bool))


def _assign_net_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Build a greedy epsilon-net and return the index of each point's centre.

    A point's centre is itself or an earlier point within ``radius``. Centres are more than ``radius`` apart.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.empty(len(points), np.int64)
    centres = np.empty(0, np.int64)
    for start in range(0, len(points), _STRIP):
        chunk = np.arange(start, min(start + _STRIP, len(points)))
        if len(centres):
            cosines = points[chunk] @ points[centres].T
            assignments[chunk] = centres[cosines.argmax(axis=1)]
            chunk = chunk[cosines.max(axis=1) < min_cosine]
        is_near = (points[chunk] @ points[chunk].T >= min_cosine) | np.eye(
            len(chunk), dtype=bool
        )
        is_unassigned = np.ones(len(chunk), bool)
        for i, point_index in enumerate(chunk):
            if is_unassigned[i]:
                assignments[chunk[is_unassigned & is_near[i]]] = point_index
                is_unassigned &= ~is_near[i]
        centres = np.concatenate([centres, chunk[assignments[chunk] == chunk]])
    return assignments
