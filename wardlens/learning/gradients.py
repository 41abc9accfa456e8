"""The two stages of a boosting pass: building per-block gradient histograms and finding splits.

Gradient statistics are packed into complex numbers, with the residual as the real part and the
Hessian as the imaginary part. Both are multiples of ``FIXED_POINT_UNIT``, so their sums do not
depend on partitioning or merge order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from wardlens.learning.trees import LEAF_NODE, best_bins

FIXED_POINT_UNIT = 2.0**-30
LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 1e-9
# Up to this many nodes, scanning whole byte columns is faster than traversing the tree per row.
SWEPT_NODES = 255

# Sparse format: flat (node, feature, bin) indices of non-empty bins, and their gradient statistics.
Histograms = tuple[np.ndarray, np.ndarray]


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Convert margins to class 1 probabilities with the sigmoid function."""
    return (1 + np.tanh(margins / 2)) / 2


def leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the current leaf index of each binned row. Fastest if ``bins`` is column-major."""
    feature = tree["feature"]
    child_offset = tree["step"]
    threshold = tree["threshold"]
    if len(tree) <= SWEPT_NODES:
        node_ids = np.zeros(len(bins), np.uint8)
        for node in np.flatnonzero(child_offset).tolist():
            goes_right = (bins[:, feature[node]] > int(threshold[node])).view(np.uint8)
            node_ids += (goes_right + int(child_offset[node])) * (
                node_ids == node
            ).view(np.uint8)
        return node_ids.astype(int)
    node_ids = np.zeros(len(bins), int)
    rows = np.arange(len(bins))
    while (offsets := child_offset[node_ids]).any():
        node_ids += offsets + (bins[rows, feature[node_ids]] > threshold[node_ids])
    return node_ids


def update_margins(
    margins: np.ndarray, trees: Sequence[np.ndarray], bins: np.ndarray
) -> np.ndarray:
    """Return the margins of binned rows after adding the predictions of ``trees``."""
    return sum((tree["value"][leaves(tree, bins)] for tree in trees), margins)


def histograms(
    tree: np.ndarray,
    requested_nodes: list[int],
    n_bins: int,
    bins: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
) -> Histograms:
    """Build gradient histograms for ``requested_nodes`` from a block of training rows."""
    node_slots = np.full(len(tree), -1)
    node_slots[requested_nodes] = np.arange(len(requested_nodes))
    row_slots = node_slots[leaves(tree, bins)]
    n_features = bins.shape[1]
    rows = np.flatnonzero(row_slots >= 0)
    probabilities = margins_to_probabilities(margins[rows])
    hessians = np.maximum(
        np.rint(probabilities * (1 - probabilities) / FIXED_POINT_UNIT), 1
    )
    grad_stats = (
        np.rint((labels[rows] - probabilities) / FIXED_POINT_UNIT) + 1j * hessians
    ) * FIXED_POINT_UNIT
    sums = np.zeros(len(requested_nodes) * n_features * n_bins, complex)
    slot_offsets = row_slots[rows] * (n_features * n_bins)
    for feature, column in enumerate(bins.T):
        row_bins = column if len(rows) == len(column) else column.take(rows)
        np.add.at(sums[feature * n_bins :], slot_offsets + row_bins, grad_stats)
    return _to_sparse(sums)


def merge_histograms(parts: Sequence[Histograms]) -> Histograms:
    """Sum partial histograms."""
    return _to_sparse(
        _to_dense(parts, max(indices.max(initial=0) for indices, _ in parts) + 1)
    )


class TreeBuilder:
    """Builds a tree level by level from histograms of the nodes in ``asked``, until it is empty.

    Only the child with the smaller Hessian sum needs a histogram; its sibling's is derived by
    subtraction from the parent's. Node thresholds are bin indices, and node values are already
    scaled by the learning rate.
    """

    def __init__(
        self, n_features: int, n_bins: int, max_depth: int, learning_rate: float
    ) -> None:
        self.nodes = np.full(1, LEAF_NODE)
        self.asked = np.zeros(1, np.int64)
        self.n_bins = n_bins
        self._n_features = n_features
        self._levels_left = max_depth
        self._rate = learning_rate
        self._siblings = np.zeros(0, np.int64)
        self._parents = None

    def add_level(self, parts: Sequence[Histograms]) -> None:
        """Split the frontier nodes, given every block's histograms for the nodes in ``asked``."""
        shape = len(self.asked), self._n_features, self.n_bins
        sums = _to_dense(parts, np.prod(shape)).reshape(shape)
        if self._parents is None:
            self.nodes["value"] = self._value(sums[0, 0].sum())
        else:
            sums = np.concatenate([sums, self._parents - sums])
        node_ids = np.append(self.asked, self._siblings)
        totals = sums[:, 0].sum(axis=1)
        # Each child of a split needs a Hessian sum of at least 1.
        candidates = np.flatnonzero((totals.imag >= 2) & (self._levels_left > 0))
        if not len(candidates):
            self.asked = candidates
            return
        candidate_bins, gains = best_bins(sums[candidates], LEAF_L2_PENALTY)
        accepted = np.flatnonzero(gains.max(axis=1) >= MIN_SPLIT_GAIN)
        split_slots = candidates[accepted]
        feature = gains[accepted].argmax(axis=1)
        split_bins = candidate_bins[accepted, feature]
        left_stats = sums[split_slots, feature].sum(
            axis=1, where=np.arange(self.n_bins) <= split_bins[:, None]
        )
        child_stats = np.column_stack([left_stats, totals[split_slots] - left_stats])
        left_ids = self._add_children(
            node_ids[split_slots], feature, split_bins, child_stats
        )

        self._levels_left -= 1
        can_split = (child_stats.imag.max(axis=1) >= 2) & (self._levels_left > 0)
        smaller_child = child_stats.imag.argmin(axis=1)
        self.asked, self._siblings = (left_ids + smaller_child)[can_split], (
            left_ids + 1 - smaller_child
        )[can_split]
        self._parents = sums[split_slots[can_split]]

    def _add_children(
        self,
        parents: np.ndarray,
        feature: np.ndarray,
        split_bins: np.ndarray,
        child_stats: np.ndarray,
    ) -> np.ndarray:
        left_ids = len(self.nodes) + 2 * np.arange(len(parents))
        for field, values in {
            "feature": feature,
            "threshold": split_bins,
            "step": left_ids - parents,
        }.items():
            self.nodes[field][parents] = values
        children = np.full(child_stats.size, LEAF_NODE)
        children["value"] = self._value(child_stats.ravel())
        self.nodes = np.concatenate([self.nodes, children])
        return left_ids

    def _value(self, grad_stats: np.ndarray) -> np.ndarray:
        return self._rate * grad_stats.real / (grad_stats.imag + LEAF_L2_PENALTY)


def _to_dense(parts: Sequence[Histograms], size: int) -> np.ndarray:
    sums = np.zeros(size, complex)
    for indices, grad_stats in parts:
        sums[indices.astype(int)] += grad_stats
    return sums


def _to_sparse(sums: np.ndarray) -> Histograms:
    indices = np.flatnonzero(sums.imag > 0)
    return indices.astype(np.int32), sums[indices]
