"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Complete binary trees of one depth: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features; all rows walk down a tree together."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < feature.size:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - feature.size]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, smooth: float = 5.0) -> Trees:
    """Fit trees to logistic loss; without rows the score is one half everywhere."""
    inner = 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if not len(rows):
        return Trees(features, thresholds, leaves, 0.0)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(rows.shape[1])], axis=1)
    share = np.clip(labels.mean(), 0.001, 0.999)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            place = (node - first) * BINS
            for f in range(rows.shape[1]):
                sums = [np.bincount(place + binned[:, f], w, nodes * BINS).reshape(nodes, BINS) for w in (slope, curve)]
                (g, h), (all_g, all_h) = [np.cumsum(s, 1)[:, :-1] for s in sums], [s.sum(1, keepdims=True) for s in sums]
                gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                at = gain.argmax(1)
                better = gain[np.arange(nodes), at] > best
                best[better] = gain[np.arange(nodes), at][better]
                features[tree, first : first + nodes][better] = f
                thresholds[tree, first : first + nodes][better] = edges[at[better], f]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        sums = [np.bincount(leaf, w, inner + 1) for w in (slope, curve)]
        leaves[tree] = rate * sums[0] / (sums[1] + smooth)
        total += leaves[tree][leaf]
    return Trees(features, thresholds, leaves, start)
