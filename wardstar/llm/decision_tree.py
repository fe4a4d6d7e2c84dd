"""A small decision tree classifier that tasks can apply to a page's blocks without a shuffle."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Routes a row to ``low`` if its feature is at most the threshold, otherwise to ``high``."""

    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"


type Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, least_leaf: int
) -> Tree:
    """Fit a decision tree by minimising Gini impurity.

    Ties between splits go to the earlier feature. A leaf with evenly split labels predicts false.
    """
    majority = bool(2 * labels.sum() > len(labels))
    best_split = None
    min_impurity = _gini_impurity(labels)
    for feature, values in enumerate(features.T if depth else ()):
        distinct = np.unique(values)
        for threshold in (distinct[1:] + distinct[:-1]) / 2:
            is_low = values <= threshold
            impurity = _gini_impurity(labels[is_low]) + _gini_impurity(labels[~is_low])
            min_child_size = min(is_low.sum(), (~is_low).sum())
            if min_child_size >= least_leaf and impurity < min_impurity - 1e-9:
                best_split = (feature, float(threshold), is_low)
                min_impurity = impurity
    if best_split is None:
        return majority
    feature, threshold, is_low = best_split
    low, high = (
        fit_tree(features[mask], labels[mask], depth - 1, least_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, classify(tree.low, features), classify(tree.high, features))


def _gini_impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean()) if len(labels) else 0.0
