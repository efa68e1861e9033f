"""Gradient-boosted trees for a yes-or-no label, small enough to be evaluated inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_CUTS = 48
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one to a row. Node n, from 1, has the children 2n and 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row of features."""
        count, width = self.leaves.shape
        trees = np.arange(count)
        numbers = np.arange(len(rows))[:, None]
        nodes = np.ones((len(rows), count), int)
        for _ in range(width.bit_length() - 1):
            values = rows[numbers, self.features[trees, nodes]]
            nodes = 2 * nodes + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - width].sum(axis=1)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    rate: float = 0.3,
) -> BoostedTrees:
    """Newton boosting of the logistic loss, with splits chosen from histograms."""
    edges = np.quantile(rows, np.linspace(0, 1, _MAX_CUTS), axis=0, method="lower").T
    edges[:, -1] = np.inf
    bins = np.column_stack(
        [np.searchsorted(own, column) for own, column in zip(edges, rows.T)]
    )
    cells = bins + _MAX_CUTS * np.arange(rows.shape[1])

    width = 1 << depth
    shape = (trees, width)
    model = BoostedTrees(np.zeros(shape, int), np.zeros(shape), np.zeros(shape))
    margins = np.zeros(len(rows))
    for tree in range(trees):
        chances = sigmoid(margins)
        slopes = labels - chances
        curvatures = chances * (1 - chances)
        nodes = np.zeros(len(rows), int)
        for level in 1 << np.arange(depth):
            feature, cut = _find_best_splits(cells, nodes, level, slopes, curvatures)
            model.features[tree, level : 2 * level] = feature
            model.cuts[tree, level : 2 * level] = edges[feature, cut]
            nodes = 2 * nodes + (
                bins[np.arange(len(rows)), feature[nodes]] > cut[nodes]
            )
        steps = np.bincount(nodes, slopes, width) / (
            np.bincount(nodes, curvatures, width) + _L2_PENALTY
        )
        model.leaves[tree] = rate * steps
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling: the slope and intercept that turn held-out margins into honest log-odds."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(30):
        chances = sigmoid(design @ line)
        curvature = design.T * (chances * (1 - chances)) @ design + 1e-6 * np.eye(2)
        line += np.linalg.solve(curvature, design.T @ (targets - chances))
    return float(line[0]), float(line[1])


def _find_best_splits(
    cells: np.ndarray,
    nodes: np.ndarray,
    count: int,
    slopes: np.ndarray,
    curvatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each of the `count` nodes of a level, the feature and bin that lower the loss most."""
    features = cells.shape[1]
    slots = (cells + (nodes * features * _MAX_CUTS)[:, None]).ravel()

    def up_to_each_bin(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            slots, np.repeat(values, features), count * features * _MAX_CUTS
        )
        return sums.reshape(count, features, _MAX_CUTS).cumsum(axis=2)

    slope = up_to_each_bin(slopes)
    curvature = up_to_each_bin(curvatures)
    left = slope**2 / (curvature + _L2_PENALTY)
    right = (slope[..., -1:] - slope) ** 2 / (
        curvature[..., -1:] - curvature + _L2_PENALTY
    )
    return np.divmod((left + right).reshape(count, -1).argmax(axis=1), _MAX_CUTS)
