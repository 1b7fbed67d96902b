"""Gradient-boosted trees over small integer features, compiled into a single SQL expression.

Trees are fitted with Newton steps on the logistic loss (Friedman; Chen and Guestrin), using counts of distinct feature
rows aggregated in Spark.
"""

from typing import NamedTuple

import numpy as np

from vulnsift.functions.sql import literal


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats."""

    feature: int
    threshold: int
    up_to: "Tree"
    above: "Tree"


Tree = Split | float


def _grow_tree(
    features: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree greedily by loss reduction, with an L2 penalty of 1 on leaf values."""
    total_gradient = gradients.sum()
    total_hessian = hessians.sum()
    if max_depth:
        n_values = features.max() + 1
        left_gradient, left_hessian = (
            np.cumsum(
                [np.bincount(column, weights, n_values) for column in features.T],
                axis=1,
            )
            for weights in (gradients, hessians)
        )
        right_score = (total_gradient - left_gradient) ** 2 / (
            total_hessian - left_hessian + 1
        )
        gains = (
            left_gradient**2 / (left_hessian + 1)
            + right_score
            - total_gradient**2 / (total_hessian + 1)
        )
        if gains.max() > 1e-3:
            feature, threshold = divmod(int(gains.argmax()), int(n_values))
            is_left = features[:, feature] <= threshold
            children = (
                _grow_tree(
                    features[mask],
                    gradients[mask],
                    hessians[mask],
                    max_depth - 1,
                    learning_rate,
                )
                for mask in (is_left, ~is_left)
            )
            return Split(feature, threshold, *children)
    return float(learning_rate * total_gradient / (total_hessian + 1))


def predict(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    """Return a single tree's predictions for the feature rows."""
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_left, predict(tree.up_to, features), predict(tree.above, features)
    )


def fit_trees(
    features: np.ndarray,
    n_positive: np.ndarray,
    n_negative: np.ndarray,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees whose predictions sum to the log-odds of the positive class."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees if len(features) else 0):
        probs = 1 / (1 + np.exp(-margins))
        gradients = n_positive - (n_positive + n_negative) * probs
        trees.append(
            _grow_tree(
                features,
                gradients,
                (n_positive + n_negative) * probs * (1 - probs),
                max_depth,
                learning_rate,
            )
        )
        margins += predict(trees[-1], features)
    return trees


def margin_sql(trees: list[Tree], features: str) -> str:
    """Return SQL that sums the trees' predictions for a feature array."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return literal(tree)
        return f"IF({features}[{tree.feature}] <= {tree.threshold}, {tree_to_sql(tree.up_to)}, {tree_to_sql(tree.above)})"

    terms = ", ".join(["0D", *map(tree_to_sql, trees)])
    return f"aggregate(array({terms}), 0D, (total, term) -> total + term)"
