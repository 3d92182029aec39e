"""A small decision tree for binary classification, using Gini impurity as the split criterion."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node: a leaf that predicts ``verdict``, or a threshold split with two subtrees."""

    verdict: bool
    feature: int = 0
    threshold: float = 0.0
    at_most: "DecisionTree | None" = None
    above: "DecisionTree | None" = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int = 10,
        min_leaf: int = 10,
    ) -> "DecisionTree":
        """Fit a tree to a feature matrix and its boolean labels."""
        leaf = cls(bool(2 * labels.sum() > len(labels)))
        if max_depth == 0 or labels.all() or not labels.any():
            return leaf
        splits = [_find_best_split(column, labels, min_leaf) for column in features.T]
        feature = int(np.argmin([impurity for impurity, _ in splits]))
        impurity, threshold = splits[feature]
        if np.isinf(impurity):
            return leaf
        is_left = features[:, feature] <= threshold
        left, right = (
            cls.fit(features[m], labels[m], max_depth - 1, min_leaf)
            for m in (is_left, ~is_left)
        )
        if left == right:
            return left
        return cls(leaf.verdict, feature, threshold, left, right)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label for each row of the feature matrix."""
        predictions = np.full(len(features), self.verdict)
        if self.at_most and len(features):
            is_left = features[:, self.feature] <= self.threshold
            predictions[is_left] = self.at_most.predict(features[is_left])
            predictions[~is_left] = self.above.predict(features[~is_left])
        return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the best split's impurity and threshold. Impurity is infinite if no split is valid."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    n_left = np.arange(1, len(values))
    left_positives = positives[:-1]
    n_right = len(values) - n_left
    right_positives = positives[-1] - left_positives
    impurity = positives[-1] - left_positives**2 / n_left - right_positives**2 / n_right
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)] = (
        np.inf
    )
    best = impurity.argmin()
    return impurity[best], float(values[best] + values[best + 1]) / 2
