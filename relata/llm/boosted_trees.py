"""Gradient-boosted decision trees for yes-or-no labels, on small samples."""

from __future__ import annotations

import numpy as np


def _grown(binned, gradient, weight, rows, depth, bins):
    """A tree as nested tuples (feature, bin, left, right), or a leaf value."""
    total_g, total_w = gradient[rows].sum(), weight[rows].sum()
    if depth == 0 or len(rows) < 20:
        return total_g / (total_w + 1)
    best, choice = total_g ** 2 / (total_w + 1) + 1e-6, None
    for feature in range(binned.shape[1]):
        codes = binned[rows, feature]
        g = np.cumsum(np.bincount(codes, gradient[rows], bins))[:-1]
        w = np.cumsum(np.bincount(codes, weight[rows], bins))[:-1]
        gain = g ** 2 / (w + 1) + (total_g - g) ** 2 / (total_w - w + 1)
        k = int(gain.argmax())
        if gain[k] > best:
            best, choice = gain[k], (feature, k)
    if choice is None:
        return total_g / (total_w + 1)
    left = binned[rows, choice[0]] <= choice[1]
    return (*choice, _grown(binned, gradient, weight, rows[left], depth - 1, bins),
            _grown(binned, gradient, weight, rows[~left], depth - 1, bins))


class BoostedTrees:
    """``fit`` on numeric features and 0/1 labels; ``score`` gives log-odds."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i]) for i, e in enumerate(self.edges)])

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        steps = np.linspace(0, 1, self.bins)[1:-1]
        self.edges = [np.unique(np.quantile(column, steps)) for column in features.T]
        binned, score, self.grown = self._binned(features), np.zeros(len(labels)), []
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            tree = _grown(binned, labels - chance, chance * (1 - chance), np.arange(len(labels)), self.depth, self.bins)
            self.grown.append(tree)
            score += self.rate * self._leaves(tree, binned)
        return self

    def _leaves(self, tree, binned: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(binned), tree)
        feature, cut, left, right = tree
        return np.where(binned[:, feature] <= cut, self._leaves(left, binned), self._leaves(right, binned))

    def score(self, features: np.ndarray) -> np.ndarray:
        binned = self._binned(features)
        return self.rate * sum(self._leaves(tree, binned) for tree in self.grown)
