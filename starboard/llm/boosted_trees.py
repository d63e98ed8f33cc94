"""Small gradient-boosted trees for yes-or-no questions on small whole numbers."""

from dataclasses import dataclass, field

import numpy as np

# Feature values lie in 0 .. VALUES - 1.
VALUES = 32


@dataclass
class BoostedTrees:
    """Complete binary trees; a row goes right where its value exceeds the limit."""

    depth: int
    splits: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    start: float = 0.0

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for (feature, limit), leaf in zip(self.splits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Each tree takes a Newton step on the logistic loss, its splits found from histograms."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = BoostedTrees(depth, start=float(np.log(share / (1 - share))))
    total = np.full(len(x), model.start)
    columns = np.arange(x.shape[1]) * VALUES
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        feature, limit = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, VALUES)
        node = np.zeros(len(x), np.int64)
        for at in range(2**depth - 1):
            own = node == at
            cells = (x[own] + columns).ravel()
            g, h = (
                np.cumsum(np.bincount(cells, np.repeat(v[own], x.shape[1]), columns[-1] + VALUES).reshape(-1, VALUES), axis=1)
                for v in (slope, curve)
            )
            gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge)
            best = int(np.argmax(gain))
            feature[at], limit[at] = divmod(best, VALUES)
            node[own] = 2 * at + 1 + (x[own, feature[at]] > limit[at])
        leaf = node - (2**depth - 1)
        value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + ridge)
        model.splits.append((feature, limit))
        model.leaves.append(value)
        total += value[leaf]
    return model
