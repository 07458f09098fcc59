"""Binary decision tree that is trained on a small dataset and evaluated as a Spark expression."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def _gini(n_true: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of a node, weighted by half its sample count."""
    return n_true * (n - n_true) / n


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, leaf_cost: float
) -> tuple[Tree, float]:
    """Return the pruned tree and its cost: the number of misclassified rows plus ``leaf_cost`` per leaf."""
    n, n_true = len(labels), int(labels.sum())
    leaf = 2 * n_true >= n
    cost = min(n_true, n - n_true) + leaf_cost
    if max_depth == 0 or cost <= 2 * leaf_cost:
        return leaf, cost

    order = np.argsort(features.T, axis=1)
    sorted_values = np.take_along_axis(features.T, order, axis=1)
    n_left = np.arange(1, n)
    n_true_left = np.cumsum(labels[order], axis=1)[:, :-1]
    impurity = _gini(n_true_left, n_left) + _gini(n_true - n_true_left, n - n_left)
    impurity[sorted_values[:, :-1] == sorted_values[:, 1:]] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[feature, split_index] == np.inf:
        return leaf, cost

    threshold = float(sorted_values[feature, split_index : split_index + 2].mean())
    left = features[:, feature] <= threshold
    subtrees, costs = zip(
        *(
            _grow_tree(features[mask], labels[mask], max_depth - 1, leaf_cost)
            for mask in (left, ~left)
        )
    )
    return (
        (Split(int(feature), threshold, *subtrees), sum(costs))
        if sum(costs) < cost
        else (leaf, cost)
    )


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, leaf_cost: float
) -> Tree:
    """Fit a tree using greedy Gini splits and cost-complexity pruning.

    Each leaf carries a penalty equivalent to ``leaf_cost`` misclassified rows. Ties between splits go to the first
    feature and threshold, and a tied leaf predicts ``True``.
    """
    return _grow_tree(features, labels, max_depth, leaf_cost)[0]


def tree_to_column(tree: Tree, get_feature: Callable[[int], Column]) -> Column:
    """Return the tree's prediction as nested ``CASE`` expressions."""
    if isinstance(tree, bool):
        return lit(tree)
    left = get_feature(tree.feature) <= tree.threshold
    return when(left, tree_to_column(tree.at_most, get_feature)).otherwise(
        tree_to_column(tree.above, get_feature)
    )
