"""The per-task step of forests: growing a few trees from histograms.

All randomness is hashed from the seed, the tree number, the row identifier and the path to a node.
A tree therefore never depends on the trees grown beside it or on rows outside its bootstrap sample,
and a retried task grows the same tree again.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Values above the threshold go to the right child. The left one lies ``step`` places further on.
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("threshold", "<f4"), ("step", "<i4"), ("value", "<f4")]
)
LEAF_NODE = np.array((0, np.inf, 0, 0), NODE_DTYPE)
# Values are multiples of this, so their sums are exact in any order.
VALUE_UNIT = 2.0**-20
NO_SPLIT_GAIN = -1.0
CACHED_CELLS = 48_000
# From this many rows on, a node is summed faster on its own, one feature's column at a time.
LARGE_NODE_ROWS = 1_000
# A whole-numbered amount has its weight in this many low bits, and its target above them.
WEIGHT_BITS = 32
# Rows that have reached a leaf stay in it, and are set aside only every few levels.
LEVELS_PER_SWEEP = 4


@dataclass(frozen=True)
class TreeParams:
    """When a node is split, and among how many features. ``None`` means the square root of all.

    A node's value is its summed target over its summed weight. A cut lowers the weighted squared
    error most, which for 0/1 labels is the Gini impurity. Any node with both labels may be split.
    """

    max_depth: int = 30
    max_features: int | None = None
    min_split: int = 2


class BinnedRows:
    """Training rows with each feature cut into at most ``n_bins`` ranges of about equal shares."""

    def __init__(self, x: np.ndarray, n_bins: int) -> None:
        self.n_bins = n_bins
        self.edges = np.full((x.shape[1], n_bins), np.inf, np.float32)
        self.by_feature = np.zeros(x.shape[::-1], np.uint8)
        for feature, column in enumerate(np.ascontiguousarray(x.T)):
            self.edges[feature] = edges = compute_bin_edges(np.sort(column), n_bins)
            for edge in edges[edges < np.inf]:
                self.by_feature[feature] += column > edge
        self.bins = np.ascontiguousarray(self.by_feature.T)

    def grow(
        self,
        rules: TreeParams,
        keys: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Grow one tree per key and row of ``weights``. The nodes lie by level, roots first.

        Targets and weights are whole numbers. While a level is worked on, all its left children
        come before the right ones, so rows stay with their node without being sorted.
        """
        drawn = np.flatnonzero(weights > 0)
        size = np.count_nonzero(weights, axis=1)
        row = drawn - (np.arange(len(keys)) * weights.shape[1]).repeat(size)
        # Target and weight are the two halves of one amount, so one pass adds up both.
        amounts = (targets.astype(np.int64) << WEIGHT_BITS) + weights.astype(np.int64)
        total = amounts.sum(axis=1)
        place = np.arange(len(keys))
        levels = []
        wanted = _can_split(rules, 0, size, total)
        entries = _NodeSamples(size, row, _take_unchecked(amounts, drawn)).within(
            wanted
        )
        while n := len(keys):
            feature, cut, gain = self._best_cuts(rules, keys[wanted], entries)
            is_cut = gain >= 0
            parents = place[wanted][is_cut]
            lefts = 2 * np.bincount(parents, minlength=n).cumsum()[parents] - 2

            level, (target, weight) = np.full(
                n, LEAF_NODE
            ), _unpack_targets_and_weights(total)
            value = target / np.maximum(weight, 1)
            level["value"][place] = np.rint(value / VALUE_UNIT) * VALUE_UNIT
            level["feature"][parents] = feature[is_cut]
            level["threshold"][parents] = self.edges[feature[is_cut], cut[is_cut]]
            level["step"][parents] = n - parents + lefts
            levels.append(level)

            entries = entries.within(is_cut)
            places = (feature[is_cut] * len(self.bins)).repeat(
                entries.size
            ) + entries.row
            last_bins = cut[is_cut].astype(np.uint8).repeat(entries.size)
            goes_right = _take_unchecked(self.by_feature, places) > last_bins
            size, total = entries.sides(goes_right, total[wanted][is_cut])
            keys = splitmix64(keys[wanted][is_cut], np.arange(2)[:, None]).ravel()
            place = np.append(lefts, lefts + 1)
            wanted = _can_split(rules, len(levels), size, total)
            entries = entries.children(goes_right, size, wanted)
        return np.concatenate(levels)

    def _best_cuts(
        self, rules: TreeParams, keys: np.ndarray, entries: _NodeSamples
    ) -> tuple:
        """Per node, the feature, last left bin and gain. It draws on until some feature varies."""
        n_features = self.bins.shape[1]
        n_drawn = max(rules.max_features or math.isqrt(n_features), 1)
        feature, cut, gain = (
            np.full(len(keys), start) for start in (0, 0, NO_SPLIT_GAIN)
        )
        pending = np.arange(len(keys))
        for first in range(0, n_features, n_drawn):
            uncut = gain[pending] == NO_SPLIT_GAIN
            if not uncut.any():
                break
            pending = pending[uncut]
            entries = entries.within(uncut)
            draws = np.broadcast_to(np.arange(n_features), (len(pending), n_features))
            if n_drawn < n_features:
                draws = sample_features(keys[pending], n_features, first + n_drawn)
            drawn = np.ascontiguousarray(draws[:, first:].T)
            for some, histograms in self._histograms(drawn, entries):
                cuts, gains = best_bins(histograms)
                best = gains.argmax(axis=0), np.arange(gains.shape[1])
                for so_far, new in zip(
                    (feature, cut, gain), (drawn[:, some], cuts, gains)
                ):
                    so_far[pending[some]] = new[best]
        return feature, cut, gain

    def _histograms(
        self, tried: np.ndarray, entries: _NodeSamples
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """A few nodes at a time, with their summed amounts by [tried feature, node, bin]."""
        together = max(CACHED_CELLS // (len(tried) * self.n_bins), 1)
        start = 0
        for first in range(0, tried.shape[1], together):
            some = slice(first, first + together)
            features = tried[:, some]
            size = entries.size[some]
            ends = start + size.cumsum()
            is_large = size >= LARGE_NODE_ROWS
            own = _NodeSamples(
                size, entries.row[start : ends[-1]], entries.amount[start : ends[-1]]
            )
            sums = np.zeros((*features.shape, self.n_bins), np.int64)
            for node in np.flatnonzero(is_large).tolist():
                span = slice(ends[node] - size[node], ends[node])
                row = entries.row[span]
                amount = entries.amount[span]
                for feature, histogram in zip(
                    features[:, node].tolist(), sums[:, node]
                ):
                    np.add.at(
                        histogram,
                        _take_unchecked(self.by_feature[feature], row),
                        amount,
                    )
            if len(small := np.flatnonzero(~is_large)):
                self._add_by_row(sums, small, features[:, small], own.within(~is_large))
            start = ends[-1]
            yield some, sums

    def _add_by_row(
        self,
        sums: np.ndarray,
        nodes: np.ndarray,
        features: np.ndarray,
        entries: _NodeSamples,
    ) -> None:
        """Add the entries of many small nodes to their histograms, all features at once."""
        first_cells = np.arange(0, sums.size, self.n_bins).reshape(sums.shape[:2])[
            :, nodes
        ]
        bounds = np.append(0, entries.size.cumsum())
        step = max(CACHED_CELLS // len(features), 1)
        for start in range(0, bounds[-1], step):
            ends = np.minimum(np.maximum(bounds, start), start + step)
            sizes = ends[1:] - ends[:-1]
            span = slice(start, start + step)
            places = features.repeat(sizes, axis=1)
            places += entries.row[span] * self.bins.shape[1]
            cells = first_cells.repeat(sizes, axis=1)
            cells += _take_unchecked(self.bins, places)
            places[:] = entries.amount[span]
            np.add.at(sums.ravel(), cells.ravel(), places.ravel())


class _NodeSamples(NamedTuple):
    """The drawn rows of some nodes and their amounts, node after node. ``size`` is per node."""

    size: np.ndarray
    row: np.ndarray
    amount: np.ndarray

    def within(self, chosen: np.ndarray) -> _NodeSamples:
        """The entries of the chosen nodes."""
        if chosen.all():
            return self
        kept = chosen.repeat(self.size)
        return _NodeSamples(self.size[chosen], self.row[kept], self.amount[kept])

    def sides(
        self, goes_right: np.ndarray, total: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The sizes and summed amounts of all left children, then of all right ones."""
        starts = self.size.cumsum() - self.size
        n_right = np.add.reduceat(goes_right, starts, dtype=np.intp)
        on_right = np.add.reduceat(self.amount * goes_right, starts)
        return np.append(self.size - n_right, n_right), np.append(
            total - on_right, on_right
        )

    def children(
        self, goes_right: np.ndarray, size: np.ndarray, chosen: np.ndarray
    ) -> _NodeSamples:
        """The entries of the chosen ones of the children that :meth:`sides` describes."""
        left, right = chosen.reshape(2, -1).repeat(self.size, axis=1)
        kept = np.append(
            np.flatnonzero(left & ~goes_right), np.flatnonzero(right & goes_right)
        )
        return _NodeSamples(
            size[chosen],
            _take_unchecked(self.row, kept),
            _take_unchecked(self.amount, kept),
        )


def sample_features(keys: np.ndarray, n_features: int, count: int) -> np.ndarray:
    """Per node, the ``count`` features with the lowest hashes, in that order.

    Sorting the leading bits of each hash with the feature's number behind them is several times
    faster than ranking whole hashes, which is left for the nodes where those bits tie.
    """
    numbers = np.arange(n_features, dtype=np.uint32)
    bits = n_features.bit_length()
    hashes = splitmix64(keys[:, None], 2 + numbers)
    short = (hashes >> (32 + bits)).astype(np.uint32) << bits | numbers
    short.sort()
    leading = short[:, : count + 1] >> bits
    draws = (short[:, :count] % 2**bits).astype(np.intp)
    tied = np.flatnonzero((leading[:, 1:] == leading[:, :-1]).any(axis=1))
    draws[tied] = hashes[tied].argsort()[:, :count]
    return draws


def compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """The upper edge of each bin for sorted values. Bins that are not needed end at infinity."""
    distinct = np.unique(column)
    lows = distinct[:-1]
    if len(distinct) > n_bins:
        quantiles = column[len(column) * np.arange(1, n_bins) // n_bins]
        lows = np.unique(np.minimum(quantiles, distinct[-2]))
    highs = distinct[np.searchsorted(distinct, lows, "right")]
    middles = lows / 2 + highs / 2
    edges = np.full(n_bins, np.inf, np.float32)
    edges[: len(lows)] = np.where(middles < highs, middles, lows)
    return edges


class TreeArrays:
    """Grown nodes with one plain array per field, which rows walk down faster than records."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._feature = nodes["feature"].astype(np.intp)
        self._threshold = nodes["threshold"].copy()
        self._left = np.arange(len(nodes)) + nodes["step"]
        self._value = nodes["value"].copy()

    def values(
        self, roots: np.ndarray, x: np.ndarray, depths: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """At each rising depth, the value that every [tree, row] has reached, from one walk."""
        at, level = roots.repeat(len(x)), 0
        here, moving = at.copy(), np.arange(len(at))
        cells = np.tile(np.arange(len(x)) * x.shape[1], len(roots))
        for depth in depths:
            while level < depth and len(here):
                left = _take_unchecked(self._left, here)
                if (
                    level % LEVELS_PER_SWEEP == 0
                    and not (is_inner := left != here).all()
                ):
                    at[moving], inner = here, np.flatnonzero(is_inner)
                    here = _take_unchecked(here, inner)
                    left = _take_unchecked(left, inner)
                    moving = _take_unchecked(moving, inner)
                    cells = _take_unchecked(cells, inner)
                looked_at = _take_unchecked(self._feature, here)
                looked_at += cells
                left += _take_unchecked(x, looked_at) > _take_unchecked(
                    self._threshold, here
                )
                here, level = left, level + 1
            at[moving] = here
            yield _take_unchecked(self._value, at).reshape(len(roots), len(x))


def compute_impurity_importances(
    nodes: np.ndarray, root: int, x: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Each feature's share of the impurity that a tree removes from its weighted training rows."""
    rows = np.flatnonzero(weights)
    gains = np.zeros(x.shape[1])
    at = np.full(len(rows), root)
    while (is_inner := nodes["step"][at] > 0).any():
        rows, here = rows[is_inner], nodes[at[is_inner]]
        at = (
            at[is_inner] + here["step"] + (x[rows, here["feature"]] > here["threshold"])
        )
        moved = nodes["value"][at].astype(float) - here["value"]
        gains += np.bincount(here["feature"], weights[rows] * moved**2, len(gains))
    return gains / (gains.sum() or 1)


def generate_tree_keys(seed: int, trees: range) -> np.ndarray:
    """The random key of each numbered tree."""
    return splitmix64(splitmix64(np.array([seed]), np.array([0])), np.array(trees))


def bootstrap_weights(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How often each tree draws each row: Poisson with mean 1, which needs no row count."""
    uniform = splitmix64(keys[:, None], ids) / 2.0**64
    chances = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(12)])
    return sum((uniform > chance).view(np.uint8) for chance in chances).astype(
        np.float64
    )


def splitmix64(keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Mix integers into pseudo-random 64-bit keys (the SplitMix64 finaliser)."""
    keys = keys.astype(np.uint64) + (salt.astype(np.uint64) + 1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def _take_unchecked(cells: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The cells at places that are known to be valid. Not checking them is twice as fast."""
    return cells.take(places, mode="wrap")


def _can_split(
    rules: TreeParams, depth: int, size: np.ndarray, total: np.ndarray
) -> np.ndarray:
    target, weight = _unpack_targets_and_weights(total)
    return (
        (target > 0)
        & (target < weight)
        & (size >= rules.min_split)
        & (depth < rules.max_depth)
    )


def _unpack_targets_and_weights(amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The targets and weights of complex or of whole-numbered amounts."""
    if np.iscomplexobj(amounts):
        return amounts.real, amounts.imag
    return (amounts >> WEIGHT_BITS).astype(float), (
        amounts & (2**WEIGHT_BITS - 1)
    ).astype(float)


def best_bins(
    histograms: np.ndarray, penalty: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Per histogram, the first bin after which a cut gains most, and that gain.

    Either side needs a weight of 1. Most bins of a small node are empty and are not looked at.
    """

    def quality(target: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return target**2 / (weight + (penalty or sys.float_info.min))

    *shape, n_bins = histograms.shape
    filled = np.flatnonzero(
        (histograms.imag if np.iscomplexobj(histograms) else histograms) > 0
    )
    owner = filled // n_bins
    bounds = np.append(0, np.bincount(owner, minlength=math.prod(shape)).cumsum())
    running = np.append(0, _take_unchecked(histograms, filled)).cumsum()
    before = running[bounds[:-1]]
    through = running[bounds[1:]]
    left = _unpack_targets_and_weights(running[1:] - _take_unchecked(before, owner))
    right = _unpack_targets_and_weights(_take_unchecked(through, owner) - running[1:])
    gains = quality(*left)
    gains += quality(*right)
    gains -= _take_unchecked(
        quality(*_unpack_targets_and_weights(through - before)), owner
    )
    np.maximum(gains, 0, out=gains)
    gains[np.flatnonzero((left[1] < 1) | (right[1] < 1))] = NO_SPLIT_GAIN
    highest = np.full(len(before), NO_SPLIT_GAIN)
    np.maximum.at(highest, owner, gains)
    winners = np.flatnonzero(gains == _take_unchecked(highest, owner))
    cuts = np.full(len(before), histograms.size)
    np.minimum.at(
        cuts, _take_unchecked(owner, winners), _take_unchecked(filled, winners)
    )
    return (cuts % n_bins).reshape(shape), highest.reshape(shape)
