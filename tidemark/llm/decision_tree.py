"""A binary decision tree trained with Gini impurity, for datasets that fit on a single machine."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows to ``low`` if their ``feature`` is at most ``threshold``, else to ``high``.

    Each child is another split or a boolean leaf prediction.
    """

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree to boolean ``labels``. A leaf predicts its majority class, or True if it is tied or empty.

    A subtree is pruned unless it reduces the error count by at least ``min_leaf`` per split.
    """
    leaf = bool(2 * labels.sum() >= len(labels))
    best = (
        _best_split(features, labels, min_leaf)
        if max_depth and (labels != leaf).any()
        else None
    )
    if best is None:
        return leaf
    is_low = features[:, best[0]] <= best[1]
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    split = Split(*best, low, high)
    error_reduction = (labels != leaf).sum() - (
        labels != predict(split, features)
    ).sum()
    return split if error_reduction >= min_leaf * _count_splits(split) else leaf


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool) or not len(features):
        return np.full(len(features), tree is True)
    predictions = np.empty(len(features), bool)
    is_low = features[:, tree.feature] <= tree.threshold
    predictions[is_low], predictions[~is_low] = predict(
        tree.low, features[is_low]
    ), predict(tree.high, features[~is_low])
    return predictions


def _count_splits(tree: Tree) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.low) + _count_splits(tree.high)
    )


def _best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    low_count = np.arange(1, len(labels))[:, None]
    low_positives = np.cumsum(labels[order], axis=0)[:-1]
    high_count = len(labels) - low_count
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / low_count) + high_positives * (
        1 - high_positives / high_count
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(low_count, high_count) < min_leaf)
    ] = np.inf
    row, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[row, feature]):
        return None
    return int(feature), float(values[row : row + 2, feature].mean())
