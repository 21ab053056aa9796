"""Small gradient-boosted trees (Friedman, 2001) that compile to a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Split:
    """Tree node that routes feature values <= ``bound`` to ``low``. Leaves are plain floats."""

    feature: int
    bound: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees sequentially to the logistic loss gradient, with Newton-step leaf values."""
    trees: list[Tree] = []
    margins = np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree predictions for each row, in log odds."""

    def score(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.bound, score(tree.low), score(tree.high)
        )

    return sum(map(score, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Tree], features: Sequence[str]) -> str:
    """Return the SQL equivalent of ``predict_margins``, given a SQL expression per feature."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        return f"if({features[tree.feature]} <= {tree.bound!r}D, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return " + ".join(map(to_sql, trees))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping held-out margins to calibrated log odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * (probs * (1 - probs))) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = None
    best_score = score_leaf(residual_sum, hessian_sum) + _MIN_SPLIT_GAIN
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        left = [
            np.cumsum(np.bincount(bins, weights))[:-1]
            for weights in (residuals, hessians)
        ]
        scores = score_leaf(*left) + score_leaf(
            residual_sum - left[0], hessian_sum - left[1]
        )
        if len(scores) and scores.max() > best_score:
            idx = scores.argmax()
            best_split = (feature, float(values[idx : idx + 2].mean()))
            best_score = scores[idx]
    if best_split is None:
        return round(
            float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)), 6
        )
    left_mask = features[:, best_split[0]] <= best_split[1]
    subtrees = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (left_mask, ~left_mask)
    )
    return Split(*best_split, *subtrees)
