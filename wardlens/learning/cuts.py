"""Per-task steps of decision tree training: class histograms, split selection and pruning.

Thresholds, gains and tie-breaking match MLlib, so that both produce the same tree.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

MAX_BINS = 32
MAX_HISTOGRAM_CELLS = 100_000


def _gini(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=0), 1)
    return 1 - proportions[0] ** 2 - proportions[1] ** 2


def _entropy(counts: np.ndarray) -> np.ndarray:
    proportions = counts / np.maximum(counts.sum(axis=0), 1)
    return -(
        proportions * (np.log(np.where(proportions > 0, proportions, 1)) / np.log(2))
    ).sum(axis=0)


IMPURITY_FUNCTIONS = {"gini": _gini, "entropy": _entropy}


def compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values for up to ``MAX_BINS`` approximate quantile bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= MAX_BINS:
        return midpoints
    # End a bin once the next value would move the cumulative count further from its target.
    midpoint_counts = counts.cumsum()[:-1] + counts[1:] / 2
    indices = [-1]
    for target_count in len(values) / MAX_BINS * np.arange(1, MAX_BINS):
        indices.append(
            max(
                np.searchsorted(midpoint_counts, target_count, "right"), indices[-1] + 1
            )
        )
    return midpoints[[idx for idx in indices[1:] if idx < len(midpoints)]]


def compute_class_histograms(
    classes: np.ndarray,
    nodes: np.ndarray,
    bins: np.ndarray,
    n_classes: int,
    n_nodes: int,
) -> np.ndarray:
    """Return row counts indexed by [class, node, feature, bin]."""
    cells_per_node = bins.shape[1] * MAX_BINS
    flat_indices = bins + np.arange(0, cells_per_node, MAX_BINS)
    flat_indices += ((classes * n_nodes + nodes) * cells_per_node)[:, None]
    counts = np.bincount(
        flat_indices.ravel(), minlength=n_classes * n_nodes * cells_per_node
    )
    return counts.reshape(n_classes, n_nodes, -1, MAX_BINS)


def find_best_splits(counts: np.ndarray, impurity: str) -> np.ndarray:
    """Return each node's best split: gain, feature, last left bin and both children's counts.

    ``counts`` comes from :func:`compute_class_histograms`. Only classes 0 and 1 affect the gain.
    Ties are broken in favour of the first split.
    """
    (_, n_nodes, n_features, _), impurity_fn = (
        counts.shape,
        IMPURITY_FUNCTIONS[impurity],
    )
    node_ids = np.arange(n_nodes)
    totals = counts[:, :, 0].sum(axis=2)
    nonempty_cells = np.flatnonzero(counts[0] + counts[1] > 0)
    cell_nodes = nonempty_cells // (n_features * MAX_BINS)
    feature_totals = totals[:2].repeat(n_features, axis=1)
    left = counts[:2].reshape(2, -1).take(nonempty_cells, axis=1).cumsum(axis=1)
    left -= (feature_totals.cumsum(axis=1) - feature_totals).take(
        nonempty_cells // MAX_BINS, axis=1
    )
    right = totals[:2].take(cell_nodes, axis=1) - left
    gains = impurity_fn(totals[:2]).take(cell_nodes)
    node_sizes = totals[:2].sum(axis=0).take(cell_nodes)
    for child_counts in (left, right):
        gains -= child_counts.sum(axis=0) / node_sizes * impurity_fn(child_counts)
    gains[right.sum(axis=0) == 0] = -1

    node_offsets = np.searchsorted(cell_nodes, node_ids)
    max_gains = np.maximum.reduceat(gains, node_offsets)
    best_indices = np.flatnonzero(gains == max_gains.take(cell_nodes))
    best_cells = nonempty_cells[
        best_indices[np.searchsorted(best_indices, node_offsets)]
    ]
    feature = best_cells // MAX_BINS % n_features
    split_bin = best_cells % MAX_BINS
    left_counts = counts[:, node_ids, feature].sum(
        axis=2, where=np.arange(MAX_BINS) <= split_bin[:, None]
    )
    return np.column_stack(
        [max_gains, feature, split_bin, left_counts.T, (totals - left_counts).T]
    )


class Tree:
    """A tree stored as parallel arrays, root first. Values above ``cut`` go to ``left + 1``.

    ``left`` is 0 for a leaf, and ``is_open`` marks the leaves that can still be split.
    """

    def __init__(self, counts: np.ndarray, depth: int, max_depth: int) -> None:
        self.max_depth = max_depth
        self.counts = np.zeros((0, len(counts)), np.int64)
        self.feature, self.left, self.depth = np.zeros((3, 0), np.int64)
        self.cut = np.zeros(0)
        self.is_open = np.zeros(0, bool)
        self._add_leaves(counts[None], np.array([depth]))

    def leaves(self) -> np.ndarray:
        """Return the indices of the leaf nodes."""
        return np.flatnonzero(self.left == 0)

    def open_nodes(self, row_threshold: int = 0) -> np.ndarray:
        """Return the splittable leaves with more than ``row_threshold`` rows."""
        return np.flatnonzero(self.is_open & (self.counts.sum(axis=1) > row_threshold))

    def reach(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        row_nodes = np.zeros(len(x), np.int64)
        rows = np.arange(len(x))
        while len(rows := rows[self.left[row_nodes[rows]] > 0]):
            row_nodes[rows] = self._children(row_nodes[rows], x, rows)
        return row_nodes

    def split(self, nodes: np.ndarray, splits: np.ndarray) -> None:
        """Apply :func:`find_best_splits` output to open nodes. Nodes with no gain stay leaves."""
        self.is_open[nodes] = False
        nodes = nodes[splits[:, 0] > 0]
        splits = splits[splits[:, 0] > 0]
        self.feature[nodes], self.cut[nodes] = splits[:, 1], splits[:, 2]
        self.left[nodes] = len(self.left) + 2 * np.arange(len(nodes))
        child_counts = splits[:, 3:].reshape(-1, self.counts.shape[1]).astype(np.int64)
        self._add_leaves(child_counts, self.depth[nodes].repeat(2) + 1)

    def grow(self, bins: np.ndarray, labels: np.ndarray, impurity: str) -> None:
        """Grow the tree from the root's binned training rows until no leaf can be split."""
        rows = np.arange(len(bins))
        row_nodes = np.zeros(len(bins), np.int64)
        batch_size = max(MAX_HISTOGRAM_CELLS // (bins.shape[1] * MAX_BINS), 1)
        while len(nodes := self.open_nodes()):
            active_indices = np.flatnonzero(self.is_open[row_nodes])
            active_indices = active_indices[row_nodes[active_indices].argsort()]
            splits = []
            rows = rows[active_indices]
            row_nodes = row_nodes[active_indices]
            for node_batch in np.split(
                nodes, range(batch_size, len(nodes), batch_size)
            ):
                row_slice = slice(
                    *row_nodes.searchsorted([node_batch[0], node_batch[-1] + 1])
                )
                batch_data = (
                    labels[rows[row_slice]],
                    node_batch.searchsorted(row_nodes[row_slice]),
                    bins[rows[row_slice]],
                )
                splits.append(
                    find_best_splits(
                        compute_class_histograms(*batch_data, 2, len(node_batch)),
                        impurity,
                    )
                )
            self.split(nodes, np.concatenate(splits))
            rows = rows[self.left[row_nodes] > 0]
            row_nodes = row_nodes[self.left[row_nodes] > 0]
            row_nodes = self._children(row_nodes, bins, rows)

    def pruned(
        self, max_depth: int, subtree_predictions: Mapping[int, float]
    ) -> tuple[float, np.ndarray]:
        """Return the root's prediction and each leaf's score, as if pruned to ``max_depth``.

        A node's prediction is the class that all its leaves predict, or NaN if they differ.
        ``subtree_predictions`` holds the predictions of subtrees attached to leaves. A score is the
        proportion of class 1 in the first node with a prediction on the path from the root, or NaN
        if there is none.
        """
        negatives, positives = self.counts.T[:2]
        predictions = (positives > negatives).astype(float)
        predictions[list(subtree_predictions)] = list(subtree_predictions.values())
        internal_nodes = np.flatnonzero(self.left)
        levels = [
            internal_nodes[self.depth[internal_nodes] == depth]
            for depth in range(self.depth.max())
        ]
        for nodes in reversed(levels[:max_depth]):
            left = predictions[self.left[nodes]]
            right = predictions[self.left[nodes] + 1]
            predictions[nodes] = np.where(left == right, left, np.nan)
        scores = positives / np.maximum(negatives + positives, 1)
        scores[np.isnan(predictions)] = np.nan
        for nodes in levels:
            collapsed = nodes[~np.isnan(scores[nodes])]
            scores[self.left[collapsed]] = scores[self.left[collapsed] + 1] = scores[
                collapsed
            ]
        return predictions[0], scores

    def _children(
        self, nodes: np.ndarray, x: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return self.left[nodes] + (x[rows, self.feature[nodes]] > self.cut[nodes])

    def _add_leaves(self, counts: np.ndarray, depth: np.ndarray) -> None:
        is_open = counts[:, :2].all(axis=1) & (depth < self.max_depth)
        self.counts, self.depth = np.vstack([self.counts, counts]), np.append(
            self.depth, depth
        )
        self.is_open = np.append(self.is_open, is_open)
        self.feature, self.left, self.cut = (
            np.pad(array, (0, len(depth)))
            for array in (self.feature, self.left, self.cut)
        )
