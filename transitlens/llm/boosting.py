"""Histogram gradient-boosted trees for two classes, in numpy.

Every tree is complete, so a model is three arrays: the feature and threshold
of each inner node in level order, and the leaf values.  All rows step down a
tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a row goes right when its value is greater
    leaf: np.ndarray       # trees x leaves
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of features."""
        total = np.full(len(rows), self.base)
        inner, every = self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -35, 35)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
        penalty: float = 2.0, least_rows: int = 10) -> Trees:
    """Fits boosted trees to finite ``rows`` (n x features) and 0/1 ``labels``.

    With no rows, or labels of one class only, the model gives every row the
    smoothed share of class 1.
    """
    n, width = rows.shape
    inner = (1 << depth) - 1
    share = (labels.sum() + 1) / (n + 2)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                  float(np.log(share / (1 - share))))
    if not n or labels.min() == labels.max():
        return model
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.column_stack([np.searchsorted(c, rows[:, j], side="left") for j, c in enumerate(cuts)])
    margin = np.full(n, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            at = node - first
            best = np.full(nodes, 1e-9)
            for j in range(width):
                if not len(cuts[j]):
                    continue
                key = at * bins + binned[:, j]
                g, h, c = (np.cumsum(np.bincount(key, w, nodes * bins).reshape(nodes, bins), axis=1)
                           for w in (gradient, weight, None))
                gain = (g ** 2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty)
                        - g[:, -1:] ** 2 / (h[:, -1:] + penalty))
                gain[(c < least_rows) | (c[:, -1:] - c < least_rows)] = 0
                gain = gain[:, :len(cuts[j])]
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(nodes), cut] > best)
                best[better] = gain[better, cut[better]]
                model.feature[t, first + better] = j
                model.threshold[t, first + better] = cuts[j][cut[better]]
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        margin += model.leaf[t][leaf]
    return model
