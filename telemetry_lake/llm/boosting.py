"""Gradient-boosted trees for two classes on small tables, with numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth: a feature and a bin for each inner node, a value for
    each leaf. `edges` cuts each feature into bins."""
    edges: np.ndarray
    start: float
    depth: int
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)], 1) if len(x) \
            else np.zeros(x.shape, int)

    def leaf(self, bins: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (bins[np.arange(len(bins)), feature[node]] > cut[node])
        return node - (2**self.depth - 1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        bins, score = self.binned(x), np.full(len(x), self.start)
        for feature, cut, value in self.trees:
            score += value[self.leaf(bins, feature, cut)]
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Second-order boosting of the log loss; each split takes the best cut of all features."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    mean = float(np.clip(y.mean(), 0.01, 0.99))
    model = BoostedTrees(edges, float(np.log(mean / (1 - mean))), depth)
    bins, score, n_features = model.binned(x), np.full(len(x), model.start), x.shape[1]
    columns = bins + np.arange(n_features) * BINS
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        feature, cut = np.zeros(2**depth - 1, int), np.full(2**depth - 1, BINS)
        node = np.zeros(len(x), int)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            cell = ((node - first)[:, None] * n_features * BINS + columns).ravel()
            g, h = (np.bincount(cell, np.repeat(v, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(2)
                    for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g)**2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            best = gain.reshape(width, -1).argmax(1)
            feature[first:first + width], cut[first:first + width] = best // BINS, best % BINS
            node = 2 * node + 1 + (bins[np.arange(len(x)), feature[node]] > cut[node])
        leaf = node - (2**depth - 1)
        value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + penalty)
        model.trees.append((feature, cut, value))
        score += value[leaf]
    return model
