"""Histogram gradient boosting for two classes, stored as flat arrays.

Features are cut into bins once. A tree of fixed depth is a row of arrays
(feature, bin, value) in heap order, so all trees are walked for a whole batch
of rows with a few array look-ups per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Bin edges per feature, and per tree the splits and leaf values."""
    edges: list[np.ndarray]
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    prior: float

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row."""
        bins, trees = self.binned(x), np.arange(len(self.feature))
        at = np.zeros((len(x), len(trees)), np.int64)
        for _ in range((self.feature.shape[1] + 1).bit_length() - 1):
            went_right = np.take_along_axis(bins, self.feature[trees, at], 1) > self.cut[trees, at]
            at = 2 * at + 1 + went_right
        leaves = self.value[trees, at - self.feature.shape[1]]
        return 1 / (1 + np.exp(-self.prior - leaves.sum(axis=1)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 48,
        rate: float = 0.15, ridge: float = 2.0, least: float = 3.0) -> BoostedTrees:
    """Boost ``trees`` regression trees on the logistic loss.

    ``least`` is the smallest total curvature of a child; a node that no split
    improves sends all rows left."""
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, bins + 1)[1:-1]))
             for i in range(x.shape[1])]
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    model = BoostedTrees(edges, np.zeros((trees, 2 ** depth - 1), np.int64),
                         np.full((trees, 2 ** depth - 1), bins, np.int64),
                         np.zeros((trees, 2 ** depth)), float(np.log(share / (1 - share))))
    binned, features = model.binned(x), x.shape[1]
    cells = binned + np.arange(features) * bins
    score = np.full(len(y), model.prior)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, at = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            flat = ((at - first)[:, None] * features * bins + cells).ravel()
            sums = [np.bincount(flat, np.repeat(v, features), nodes * features * bins)
                    .reshape(nodes, features, bins).cumsum(axis=2) for v in (slope, curve)]
            (left, left_h), (total, total_h) = sums, [s[:, :, -1:] for s in sums]
            gain = (left ** 2 / (left_h + ridge) + (total - left) ** 2 / (total_h - left_h + ridge)
                    - total ** 2 / (total_h + ridge))
            gain[(left_h < least) | (total_h - left_h < least)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            model.feature[tree, first:first + nodes] = best // bins
            model.cut[tree, first:first + nodes] = np.where(useful, best % bins, bins)
            node_feature, node_cut = model.feature[tree, at], model.cut[tree, at]
            at = 2 * at + 1 + (binned[np.arange(len(y)), node_feature] > node_cut)
        leaf = at - (2 ** depth - 1)
        up, down = (np.bincount(leaf, v, 2 ** depth) for v in (slope, curve))
        model.value[tree] = rate * up / (down + ridge)
        score += model.value[tree, leaf]
    return model
