"""Small decision-tree ensembles: fitted on a bounded sample, applied inside tasks.

Features are cut into at most ``BINS`` bins, so that a split is found from two
histograms. A random forest and gradient-boosted trees share the same tree.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class Tree:
    """Nodes in arrays. A node without a feature (-1) is a leaf with a value."""

    feature: list[int] = field(default_factory=list)
    limit: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self) -> int:
        for part, start in ((self.feature, -1), (self.limit, 0.0), (self.left, 0), (self.right, 0), (self.value, 0.0)):
            part.append(start)
        return len(self.feature) - 1

    def predict(self, rows: np.ndarray) -> np.ndarray:
        feature, limit, left, right = map(np.asarray, (self.feature, self.limit, self.left, self.right))
        at = np.zeros(len(rows), dtype=np.int64)
        moving = np.flatnonzero(feature[at] >= 0)
        while len(moving):
            node = at[moving]
            low = rows[moving, feature[node]] <= limit[node]
            at[moving] = np.where(low, left[node], right[node])
            moving = moving[feature[at[moving]] >= 0]
        return np.asarray(self.value)[at]


def grow(
    rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray], depth: int, some: int, rng: np.random.Generator
) -> Tree:
    """A tree whose leaves hold ``sum(slope) / (sum(curve) + 1)`` of their rows.

    ``rows`` has the bin of each feature, ``cuts`` the upper ends of the bins. Each split
    looks at ``some`` features drawn at random.
    """
    tree = Tree()
    waiting = [(tree.add(), np.arange(len(rows)), depth)]
    while waiting:
        node, own, left_depth = waiting.pop()
        total, weight = slope[own].sum(), curve[own].sum()
        tree.value[node] = float(total / (weight + 1))
        best, where = 1e-6, None
        for f in rng.permutation(rows.shape[1])[:some] if left_depth and len(own) > 3 else []:
            bins = rows[own, f]
            s = np.cumsum(np.bincount(bins, slope[own], BINS))[:-1]
            c = np.cumsum(np.bincount(bins, curve[own], BINS))[:-1]
            n = np.cumsum(np.bincount(bins, minlength=BINS))[:-1]
            gain = s**2 / (c + 1) + (total - s) ** 2 / (weight - c + 1) - total**2 / (weight + 1)
            gain[(n == 0) | (n == len(own))] = 0
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, where = gain[k], (int(f), k)
        if where:
            f, k = where
            tree.feature[node], tree.limit[node] = f, float(cuts[f][k])
            tree.left[node], tree.right[node] = tree.add(), tree.add()
            low = rows[own, f] <= k
            waiting += [(tree.left[node], own[low], left_depth - 1), (tree.right[node], own[~low], left_depth - 1)]
    return tree


def binned(rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The bin of each value, and the upper ends of each feature's bins."""
    cuts, out = [], np.zeros(rows.shape, dtype=np.int64)
    for f in range(rows.shape[1]):
        ends = np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1], method="lower"))
        out[:, f] = np.searchsorted(ends, rows[:, f], side="left")
        cuts.append(np.concatenate([ends, np.full(BINS - len(ends), np.inf)]))
    return out, cuts


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 0) -> list[Tree]:
    """Trees on bootstrap samples; the mean of their values is the chance of label 1."""
    rng = np.random.default_rng(seed)
    bins, cuts = binned(rows)
    some = max(1, round(rows.shape[1] ** 0.5))
    found = []
    for _ in range(trees):
        own = rng.integers(0, len(rows), len(rows))
        found.append(grow(bins[own], labels[own] - 0.5, np.ones(len(own)), cuts, depth, some, rng))
    return found


def forest_chance(forest: list[Tree], rows: np.ndarray) -> np.ndarray:
    return 0.5 + np.mean([t.predict(rows) for t in forest], axis=0)


def fit_boosted(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.4, seed: int = 0) -> list[Tree]:
    """Trees that each follow the slope of the log loss of those before."""
    rng = np.random.default_rng(seed)
    bins, cuts = binned(rows)
    total, found = np.zeros(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        tree = grow(bins, labels - chance, chance * (1 - chance), cuts, depth, rows.shape[1], rng)
        tree.value = [rate * v for v in tree.value]
        total += tree.predict(rows)
        found.append(tree)
    return found


def boosted_chance(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.sum([t.predict(rows) for t in trees], axis=0)))
