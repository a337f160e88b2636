"""Classification trees grown level by level, many at a time, on arrays.

All random choices are hashes of the seed, the tree and the row or node they
are for.  So a forest does not depend on the order of its rows or on which
task grows which trees, and a tree cut at some depth or node size is the tree
that would have been grown with that limit.

Every node keeps its class counts, which ``Nodes.values`` turns into the
predictions of such cut trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 1024  # split candidates per feature; exact for up to as many distinct values
POISSON_ONE = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def mixed(*parts) -> np.ndarray:
    """A 64-bit hash of the given integers (arrays are combined element by element)."""
    h = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for part in parts:
            h = (h ^ np.asarray(part).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            h = h ^ (h >> np.uint64(31))
    return h


def uniform(*parts) -> np.ndarray:
    """A number in [0, 1) from the hash of the given integers."""
    return (mixed(*parts) >> np.uint64(11)) / float(1 << 53)


@dataclass(frozen=True)
class TreeSettings:
    """How trees are grown; the names and meanings are the usual ones.

    ``random_splits`` draws one threshold per node and feature between the
    node's own least and greatest value, in place of the best threshold."""
    criterion: str = "gini"
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_features: int | str = "sqrt"
    max_depth: int = 60
    bootstrap: bool = True
    random_splits: bool = False
    seed: int = 1

    def feature_count(self, n: int) -> int:
        return max(1, int(n ** 0.5)) if self.max_features == "sqrt" else min(int(self.max_features), n)


@dataclass
class Nodes:
    """The nodes of several trees; the children of a node stand side by side."""
    root: np.ndarray  # first node of each tree
    feature: np.ndarray  # -1 at a leaf
    threshold: np.ndarray  # rows up to it go left
    left: np.ndarray
    depth: np.ndarray
    counts: np.ndarray  # rows (with repeats) per class and node

    def values(self, min_split: int = 2, max_depth: int = 60) -> np.ndarray:
        """Class shares (class first) that a row ending in each node gets when nodes
        with fewer than ``min_split`` rows, or at ``max_depth``, are not split."""
        counts = self.counts.astype(float)
        size = counts.sum(axis=0)
        shares, stopped = counts / size, (size < min_split) | (self.depth >= max_depth)
        inner = np.flatnonzero(self.feature >= 0)
        for depth in range(int(self.depth.max(initial=0))):
            at = inner[self.depth[inner] == depth]
            at = at[stopped[at]]
            for child in (self.left[at], self.left[at] + 1):
                shares[:, child], stopped[child] = shares[:, at], True
        return shares

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every tree (first axis) that each row of ``x`` reaches."""
        leaf = self.feature < 0  # a leaf leads to itself
        feature = np.where(leaf, 0, self.feature).astype(np.int32)
        threshold = np.where(leaf, np.inf, self.threshold)
        left = np.where(leaf, np.arange(len(leaf)), self.left).astype(np.int32)
        parts = [np.empty((len(self.root), 0), np.int32)]
        for first in range(0, len(x), 500):  # few enough rows to stay in the cache
            part = np.ascontiguousarray(x[first:first + 500])
            reached = np.repeat(self.root.astype(np.int32), len(part))
            place, node = np.arange(len(reached), dtype=np.int32), reached
            row = np.tile(np.arange(len(part), dtype=np.int32) * x.shape[1], len(self.root))
            while len(node):
                for _ in range(3):
                    node = left[node] + (part.ravel()[row + feature[node]] > threshold[node])
                done = leaf[node]
                reached[place[done]] = node[done]
                node, place, row = node[~done], place[~done], row[~done]
            parts.append(reached.reshape(len(self.root), -1))
        return np.concatenate(parts, axis=1)

    def importances(self, n_features: int, criterion: str) -> np.ndarray:
        """Share of each tree's impurity decrease that each feature brings."""
        impurity = -_purity(self.counts.astype(float), criterion)
        inner = np.flatnonzero(self.feature >= 0)
        gain = impurity[inner] - impurity[self.left[inner]] - impurity[self.left[inner] + 1]
        tree = np.searchsorted(self.root, _roots(self)[inner])
        total = np.bincount(tree * n_features + self.feature[inner], gain, len(self.root) * n_features)
        total = total.reshape(-1, n_features)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300)


def _roots(nodes: Nodes) -> np.ndarray:
    root = np.arange(len(nodes.feature))
    for depth in range(int(nodes.depth.max(initial=0))):
        at = np.flatnonzero((nodes.depth == depth) & (nodes.feature >= 0))
        root[nodes.left[at]] = root[nodes.left[at] + 1] = root[at]
    return root


def _purity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Rows times negative impurity of nodes with the given class counts."""
    size = counts.sum(axis=0)
    if criterion == "gini":
        return np.einsum("ij,ij->j", counts, counts) / size - size
    if criterion != "entropy":
        raise ValueError(f"unknown criterion {criterion!r}")
    return (counts * np.log2(np.maximum(counts, 1e-300))).sum(axis=0) - size * np.log2(size)


class Bins:
    """Feature values as small integers in the same order."""

    def __init__(self, x: np.ndarray):
        codes = []
        self.low, self.high = np.zeros((2, x.shape[1], MAX_BINS))
        for f, column in enumerate(x.T):
            values = np.unique(column)
            if len(values) > MAX_BINS:
                cuts = np.unique(np.sort(column)[np.arange(1, MAX_BINS) * len(column) // MAX_BINS])
                code = np.searchsorted(cuts, column, "right")
                used, code = np.unique(code, return_inverse=True)
                groups = np.searchsorted(cuts, values, "right")
                self.low[f, :len(used)] = values[np.searchsorted(groups, used, "left")]
                self.high[f, :len(used)] = values[np.searchsorted(groups, used, "right") - 1]
            else:
                code = np.searchsorted(values, column)
                self.low[f, :len(values)] = self.high[f, :len(values)] = values
            codes.append(code)
        self.codes = np.stack(codes, axis=1).astype(np.int32)

    def between(self, feature: np.ndarray, code: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The middle between a bin and the next one that a node holds."""
        return (self.high[feature, code] + self.low[feature, following]) / 2


def draws(keys: np.ndarray, tree: int, settings: TreeSettings) -> np.ndarray:
    """How often each row is in a tree's sample; Poisson(1), as in a large bootstrap."""
    if not settings.bootstrap:
        return np.ones(len(keys), np.int64)
    return np.searchsorted(POISSON_ONE, uniform(settings.seed, tree, keys), "right")


class _Level:
    """The open nodes of one level, with their rows lying together.

    ``load`` holds a row's class and weight, to be carried through a sort."""

    def __init__(self, starts: np.ndarray, rows: np.ndarray, load: np.ndarray, classes: int):
        self.starts, self.rows, self.load, self.classes = starts, rows, load, classes
        self.load_bits = 4 + (classes - 1).bit_length()
        wide = len(starts) * MAX_BINS << self.load_bits >= 1 << 31  # short integers halve the traffic
        self.node = np.repeat(np.arange(len(starts), dtype=np.int64 if wide else np.int32),
                              np.diff(np.append(starts, len(rows))))
        ends = np.append(starts[1:], len(rows)) - 1
        sums = self.running_sums(load, ends)
        self.counts = np.diff(sums, axis=1, prepend=0)

    def running_sums(self, load: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Sums of the weights up to each of the places ``at``, one line per class."""
        weight, y = load & 15, load >> 4 & (1 << self.load_bits - 4) - 1
        if self.classes == 2:
            ones = np.cumsum(weight * y, dtype=np.int32)[at]
            return np.stack([np.cumsum(weight, dtype=np.int32)[at] - ones, ones]).astype(float)
        return np.stack([np.cumsum(weight * (y == k))[at] for k in range(self.classes)]).astype(float)


def _best_thresholds(level: _Level, at: np.ndarray, feature: np.ndarray, bins: Bins,
                     settings: TreeSettings) -> tuple[np.ndarray, ...]:
    """(node, purity, threshold) of the best split by the given feature of each
    node; ``at`` holds the rows of the nodes still looking."""
    node = level.node[at]
    code = bins.codes.ravel()[level.rows[at] * bins.codes.shape[1] + feature[node]]
    order = (node * MAX_BINS + code) << level.load_bits | level.load[at]  # class and weight ride along
    order.sort()
    key = order >> level.load_bits
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]), len(key) - 1)
    sums = level.running_sums(order, ends)
    node, code = key[ends] // MAX_BINS, key[ends] % MAX_BINS
    same = node[1:] == node[:-1]
    firsts = np.append(0, np.flatnonzero(~same) + 1)
    before = np.zeros((level.classes, len(level.starts)))
    before[:, node[firsts[1:]]] = sums[:, firsts[1:] - 1]
    inner = np.flatnonzero(same)
    left = sums[:, inner] - before[:, node[inner]]
    right = level.counts[:, node[inner]] - left
    if settings.min_samples_leaf > 1:
        fits = np.minimum(left.sum(axis=0), right.sum(axis=0)) >= settings.min_samples_leaf
        inner, left, right = inner[fits], left[:, fits], right[:, fits]
    if not len(inner):
        return np.empty(0, np.int64), np.empty(0), np.empty(0)
    purity = _purity(left, settings.criterion) + _purity(right, settings.criterion)
    owner = node[inner]
    firsts = np.append(0, np.flatnonzero(owner[1:] != owner[:-1]) + 1)
    best = np.maximum.reduceat(purity, firsts)
    hits = np.flatnonzero(purity == np.repeat(best, np.diff(np.append(firsts, len(inner)))))
    hits = hits[np.append(True, owner[hits][1:] != owner[hits][:-1])]  # the first of equal ones
    chosen, found = inner[hits], owner[hits]
    return found, best, bins.between(feature[found], code[chosen], code[chosen + 1])


def _drawn_thresholds(level: _Level, at: np.ndarray, feature: np.ndarray, name: np.ndarray, x: np.ndarray,
                      settings: TreeSettings) -> tuple[np.ndarray, ...]:
    """As above, with one threshold drawn between the least and greatest value."""
    node = level.node[at]
    value = x[level.rows[at], feature[node]]
    starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    found = node[starts]
    low, high = np.minimum.reduceat(value, starts), np.maximum.reduceat(value, starts)
    threshold = low + uniform(settings.seed, 3, name[found], feature[found]) * (high - low)
    below = value <= np.repeat(threshold, np.diff(np.append(starts, len(at))))
    ends = np.append(starts[1:], len(at)) - 1
    left = np.diff(level.running_sums(np.where(below, level.load[at], 0), ends), axis=1, prepend=0)
    right = level.counts[:, found] - left
    fits = (low < high) & (np.minimum(left.sum(axis=0), right.sum(axis=0)) >= settings.min_samples_leaf)
    purity = _purity(left[:, fits], settings.criterion) + _purity(right[:, fits], settings.criterion)
    return found[fits], purity, threshold[fits]


def grow_trees(x: np.ndarray, y: np.ndarray, keys: np.ndarray, trees: range, settings: TreeSettings,
               classes: int = 2, bins: Bins | None = None) -> Nodes:
    """The given trees of a forest on rows ``x`` with class numbers ``y``.

    ``y`` counts from 0 to at most 15; ``keys`` are the rows' own ids.  A node looks at ``max_features`` features,
    and at more until one can split it."""
    bins = bins or Bins(x)
    n_features, wanted = x.shape[1], settings.feature_count(x.shape[1])
    weights = [draws(keys, t, settings) for t in trees]
    for weight in weights:
        if not weight.any():
            weight[:] = 1  # a sample of very few rows may draw none
    rows = np.concatenate([np.flatnonzero(w) for w in weights]).astype(np.int32)
    load = (y[rows] << 4 | np.concatenate([w[w > 0] for w in weights])).astype(np.int32)
    starts = np.cumsum([0, *(np.count_nonzero(w) for w in weights[:-1])])
    name = mixed(settings.seed, 1, np.arange(trees.start, trees.stop))
    parts, total, depth = [], 0, 0
    while len(starts):
        level = _Level(starts, rows, load, classes)
        n = len(starts)
        size = level.counts.sum(axis=0)
        feature, threshold, best = np.full(n, -1), np.zeros(n), np.full(n, -np.inf)
        open_node = (size >= max(settings.min_samples_split, 2 * settings.min_samples_leaf)) \
            & (level.counts.max(axis=0) < size) & (depth < settings.max_depth)
        order = np.zeros((n, n_features), np.int32)
        order[open_node] = np.argsort(mixed(settings.seed, 2, name[open_node, None], np.arange(n_features)), axis=1)
        for turn in range(n_features):
            looking = open_node if turn < wanted else open_node & (feature < 0)
            at = np.flatnonzero(looking[level.node])
            if not len(at):
                break
            tried = order[:, turn]
            if settings.random_splits:
                found, purity, cut = _drawn_thresholds(level, at, tried, name, x, settings)
            else:
                found, purity, cut = _best_thresholds(level, at, tried, bins, settings)
            better = purity > best[found] + 1e-9
            found = found[better]
            best[found], feature[found], threshold[found] = purity[better], tried[found], cut[better]
        split = np.flatnonzero(feature >= 0)
        left = np.zeros(n, np.int64)
        left[split] = total + n + 2 * np.arange(len(split))
        parts.append((feature, threshold, left, np.full(n, depth), level.counts))
        total, depth = total + n, depth + 1
        # the rows of split nodes move on, those that go left first
        on = np.flatnonzero(feature[level.node] >= 0)
        node = level.node[on]
        right = x[rows[on], feature[node]] > threshold[node]
        child = 2 * (np.cumsum(feature >= 0) - 1)[node] + right
        moved = np.argsort(child, kind="stable")
        rows, load, child = rows[on][moved], load[on][moved], child[moved]
        starts = np.searchsorted(child, np.arange(2 * len(split)))
        name = mixed(np.repeat(name[split], 2), np.tile([0, 1], len(split)))
    feature, threshold, left, depths, counts = (np.concatenate(p, axis=-1) for p in zip(*parts))
    return Nodes(np.arange(len(trees)), feature, threshold, left, depths, counts)
