"""Gradient-boosted trees for two classes, and isotonic calibration, in numpy."""

from __future__ import annotations

import numpy as np

BINS = 64


def _grow(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A complete binary tree as arrays: feature and bin of each split, value of each leaf."""
    rows, features = binned.shape
    node = np.zeros(rows, np.int64)
    split_feature, split_bin = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, BINS)
    for level in range(depth):
        first, nodes = 2**level - 1, 2**level
        gain = np.zeros((nodes, features, BINS))
        for f in range(features):
            cell = node * BINS + binned[:, f]
            g = np.bincount(cell, gradient, nodes * BINS).reshape(nodes, BINS)
            h = np.bincount(cell, weight, nodes * BINS).reshape(nodes, BINS)
            left_g, left_h = g.cumsum(1), h.cumsum(1)
            all_g, all_h = left_g[:, -1:], left_h[:, -1:]
            score = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
            gain[:, f] = np.where((left_h >= least) & (all_h - left_h >= least), score, 0)
        best = gain.reshape(nodes, -1).argmax(1)
        useful = gain.reshape(nodes, -1).max(1) > 1e-9
        split_feature[first : first + nodes] = best // BINS
        split_bin[first : first + nodes] = np.where(useful, best % BINS, BINS)
        node = 2 * node + (binned[np.arange(rows), split_feature[first + node]] > split_bin[first + node])
    value = np.bincount(node, gradient, 2**depth) / (np.bincount(node, weight, 2**depth) + 1)
    return split_feature, split_bin, value


class BoostedTrees:
    """Log odds of label 1 as a sum of shallow trees over binned features."""

    def __init__(self, rounds: int = 120, depth: int = 3, rate: float = 0.15, least: float = 1.0):
        self.rounds, self.depth, self.rate, self.least = rounds, depth, rate, least

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, x[:, f]) for f, edges in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(x.shape[1])]
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        binned, odds, self.trees = self._bins(x), np.full(len(y), self.start), []
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-odds))
            tree = _grow(binned, y - p, p * (1 - p), self.depth, self.least)
            self.trees.append(tree)
            odds += self.rate * self._value(tree, binned)
        return self

    def _value(self, tree, binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node, row = np.zeros(len(binned), np.int64), np.arange(len(binned))
        for _ in range(self.depth):
            node = 2 * node + 1 + (binned[row, feature[node]] > cut[node])
        return value[node - (2**self.depth - 1)]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = self._bins(x)
        return self.start + self.rate * sum(self._value(t, binned) for t in self.trees)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (score, chance of label 1) of the rising curve closest to the labels; chances between them are interpolated."""
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
    for score, label in zip(scores[order], labels[order], strict=True):
        blocks.append([label, 1, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    total = np.array(blocks)
    return total[:, 2] / total[:, 1], (total[:, 0] + 0.01) / (total[:, 1] + 0.02)
