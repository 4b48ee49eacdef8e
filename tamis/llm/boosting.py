"""Gradient-boosted trees trained on a bounded sample and evaluated as a Spark SQL expression.

Features are small integers, so split finding is histogram-based. Leaf values are Newton steps on the log loss
(Friedman, 2001; Chen and Guestrin, 2016).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, parse_json, sequence

N_BINS = 48
_SHRINKAGE, _RIDGE = 0.3, 1.0
_TREES_SCHEMA = (
    "array<struct<features: array<int>, thresholds: array<int>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per row, with nodes in level order. Values above a threshold go right."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        """The number of splits from root to leaf."""
        return self.features.shape[1].bit_length()

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of ``values``."""
        row_indices = np.arange(len(values))[:, None]
        tree_indices = np.arange(len(self.leaves))
        nodes = np.zeros((len(values), len(tree_indices)), np.int64)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[row_indices, self.features[tree_indices, nodes]]
                    > self.thresholds[tree_indices, nodes]
                )
            )
        return self.leaves[tree_indices, nodes - self.features.shape[1]].sum(axis=1)

    def margin(self, values: Column) -> Column:
        """Compute ``margins`` for an array column. The trees are one literal, so the plan does not grow with them."""
        tree_params = zip(
            self.features.tolist(), self.thresholds.tolist(), self.leaves.tolist()
        )
        trees_json = json.dumps(
            [
                dict(zip(("features", "thresholds", "leaves"), tree))
                for tree in tree_params
            ]
        )
        trees = parse_json(lit(trees_json)).cast(_TREES_SCHEMA)

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (values[tree["features"][node]] > tree["thresholds"][node]).cast(
                        "int"
                    )
                )

            leaf_node = aggregate(sequence(lit(1), lit(self.depth)), lit(0), descend)
            return acc + tree["leaves"][leaf_node - self.features.shape[1]]

        return aggregate(trees, lit(0.0), add_leaf_value)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    values: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 5
) -> BoostedTrees:
    """Fit boosted trees to ``values[row, feature]``, integers in ``[0, N_BINS)``, and 0/1 labels."""
    unique_rows, sample_weights = np.unique(
        np.column_stack([values, labels]), axis=0, return_counts=True
    )
    values = unique_rows[:, :-1]
    labels = unique_rows[:, -1]
    n_rows, n_features = values.shape
    features, thresholds = np.zeros((2, n_trees, 2**depth - 1), np.int64)
    leaves = np.zeros((n_trees, 2**depth))
    margins = np.zeros(n_rows)
    feature_bins = np.arange(n_features) * N_BINS + values
    for tree in range(n_trees):
        probabilities, nodes = sigmoid(margins), np.zeros(n_rows, np.int64)
        neg_gradients, hessians = sample_weights * (
            labels - probabilities
        ), sample_weights * probabilities * (1 - probabilities)
        for level in range(depth):
            feature, threshold = _find_best_splits(
                feature_bins, nodes, 2**level, neg_gradients, hessians
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_slice], thresholds[tree, level_slice] = (
                feature,
                threshold,
            )
            nodes = 2 * nodes + (
                values[np.arange(n_rows), feature[nodes]] > threshold[nodes]
            )
        neg_gradient_sums, hessian_sums = (
            np.bincount(nodes, stat, 2**depth) for stat in (neg_gradients, hessians)
        )
        leaves[tree] = _SHRINKAGE * neg_gradient_sums / (hessian_sums + _RIDGE)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves)


def _find_best_splits(
    feature_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node. The last threshold sends all rows left."""
    n_features = feature_bins.shape[1]
    bins = (nodes[:, None] * n_features * N_BINS + feature_bins).ravel()
    cum_neg_gradients, cum_hessians = (
        np.bincount(bins, np.repeat(stat, n_features), n_nodes * n_features * N_BINS)
        .reshape(n_nodes, n_features, N_BINS)
        .cumsum(axis=2)
        for stat in (neg_gradients, hessians)
    )
    left_score = cum_neg_gradients**2 / (cum_hessians + _RIDGE)
    right_score = (cum_neg_gradients[..., -1:] - cum_neg_gradients) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + _RIDGE
    )
    return np.divmod(
        (left_score + right_score).reshape(n_nodes, -1).argmax(axis=1), N_BINS
    )


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept.

    A weak prior shrinks them towards the identity transform, which keeps them finite under perfect separation.
    """
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior_weights = np.array([1.0, 0.0])
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + _RIDGE * np.eye(2)
        weights += np.linalg.solve(
            hessian,
            design_matrix.T @ (labels - probabilities)
            - _RIDGE * (weights - prior_weights),
        )
    return float(weights[0]), float(weights[1])


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest decision threshold that reaches ``target_precision``, searching from 0.5 in steps of 0.01."""
    thresholds = np.arange(50, 100) / 100
    predicted_positive = probabilities >= thresholds[:, None]
    return float(
        thresholds[
            predicted_positive @ labels
            >= target_precision * predicted_positive.sum(axis=1)
        ].min(initial=1.0)
    )
