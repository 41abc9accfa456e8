"""Vantage-point trees over 64-bit fingerprints, for exact searches by Hamming distance.

A node partitions its points by their distance to a vantage point. By the triangle inequality, two
points within a radius of each other differ by no more than that radius in this distance, so only
points near the boundary need to search the other subtree.

Fingerprints of unrelated texts are all about 32 bits apart, and at a radius of four, two thirds of
them are near any boundary. To improve pruning, the bits are split into bands with one tree each,
and the radii are chosen so that every matching pair is within the radius of at least one band. At
a radius of one, only a third of the points are near the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

FINGERPRINT_BITS = 64
MAX_LEAF_POINTS = 128
# Each node evaluates VANTAGE_CANDIDATES vantage points on at most 2 * SPLIT_SAMPLE_SIZE points.
VANTAGE_CANDIDATES = 4
SPLIT_SAMPLE_SIZE = 512
COMPARISON_BATCH_SIZE = 2048
EMPTY_POINTS = np.zeros(0, np.uint64)

Pairs = tuple[np.ndarray, np.ndarray]


class Band(NamedTuple):
    """A bit mask and the maximum Hamming distance at which two points match on those bits."""

    mask: np.uint64
    radius: int

    def distance(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the Hamming distance over this band's bits."""
        return np.bitwise_count((points ^ others) & self.mask)


class Node(NamedTuple):
    """A split: points within ``boundary`` of ``vantage`` go to ``inner``. Leaves are integer ids."""

    band: Band
    vantage: np.uint64
    boundary: int
    inner: Node | int
    outer: Node | int


def split_into_bands(max_distance: int, n_bands: int) -> list[Band]:
    """Split the bits into bands so that any pair within ``max_distance`` matches in at least one."""
    if not 1 <= n_bands <= max_distance + 1 <= FINGERPRINT_BITS:
        raise ValueError(f"Need 1 <= n_bands <= max_distance + 1 <= {FINGERPRINT_BITS}")
    bit_ranges = pairwise(FINGERPRINT_BITS * i // n_bands for i in range(n_bands + 1))
    return [
        Band(
            np.uint64((1 << end) - (1 << start)), (max_distance + 1 + i) // n_bands - 1
        )
        for i, (start, end) in enumerate(bit_ranges)
    ]


def build_tree(
    points: np.ndarray, bands: Sequence[Band], leaf_size: int, leaf_ids: Iterator[int]
) -> Node | int:
    """Recursively partition distinct points until no leaf has more than ``leaf_size``.

    Each node splits on whichever of ``bands`` prunes the most pairs. Including a full-width band
    allows splitting clusters of points that are identical in the tree's own band.
    """
    if len(points) <= leaf_size:
        return next(leaf_ids)
    sample = points[:: max(len(points) // SPLIT_SAMPLE_SIZE, 1)]
    candidates = sample[:: max(len(sample) // VANTAGE_CANDIDATES, 1)][
        :VANTAGE_CANDIDATES
    ]
    _, band, vantage, boundary = max(
        _find_best_split(band, candidates, sample) for band in bands
    )
    inside = band.distance(points, vantage) <= boundary
    children = (
        build_tree(points[mask], bands, leaf_size, leaf_ids)
        for mask in (inside, ~inside)
    )
    return Node(band, vantage, boundary, *children)


def route_to_leaves(
    tree: Node | int, points: np.ndarray, queries: np.ndarray = EMPTY_POINTS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Route each indexed point to its leaf, and each query to every leaf that may hold a match.

    An indexed point just outside a boundary also queries the inner subtree. Two matching indexed
    points are therefore paired exactly once: in a shared leaf, or with one acting as a query.
    """
    if not len(points) and not len(queries):
        return
    if isinstance(tree, int):
        yield tree, points, queries
        return
    band, vantage, boundary, inner, outer = tree
    point_dist = band.distance(points, vantage)
    query_dist = band.distance(queries, vantage)
    outside = point_dist > boundary
    near_boundary = points[outside & (point_dist <= boundary + band.radius)]
    inner_queries = np.concatenate(
        [queries[query_dist <= boundary + band.radius], near_boundary]
    )
    yield from route_to_leaves(inner, points[~outside], inner_queries)
    yield from route_to_leaves(
        outer, points[outside], queries[query_dist + band.radius > boundary]
    )


class ShardIndex:
    """A vantage-point tree over one task's distinct points, for a single band.

    It reports the pairs within ``max_distance`` that match in its band and in no earlier band.
    """

    def __init__(
        self,
        points: np.ndarray,
        bands: Sequence[Band],
        band_idx: int,
        max_distance: int,
    ) -> None:
        (self._whole,) = split_into_bands(max_distance, 1)
        self._band = bands[band_idx]
        self._earlier = bands[:band_idx]
        self._tree = build_tree(
            points, [self._band, self._whole], MAX_LEAF_POINTS, count()
        )
        self._residents = points
        self._leaves = {
            leaf: members for leaf, members, _ in route_to_leaves(self._tree, points)
        }

    def own_pairs(self) -> Iterator[Pairs]:
        """Yield each matching pair of indexed points once."""
        for _, leaf_points, leaf_queries in route_to_leaves(
            self._tree, self._residents
        ):
            yield from self._compare(leaf_queries, leaf_points)
            for left, right in self._compare(leaf_points, leaf_points):
                yield left[left < right], right[left < right]

    def pairs_with(self, queries: np.ndarray) -> Iterator[Pairs]:
        """Yield the matching (query, indexed point) pairs."""
        for leaf, _, leaf_queries in route_to_leaves(self._tree, EMPTY_POINTS, queries):
            yield from self._compare(leaf_queries, self._leaves.get(leaf, EMPTY_POINTS))

    def _compare(self, queries: np.ndarray, leaf_points: np.ndarray) -> Iterator[Pairs]:
        for start in range(0, len(queries), COMPARISON_BATCH_SIZE):
            batch = queries[start : start + COMPARISON_BATCH_SIZE]
            matches = np.flatnonzero(
                np.bitwise_count(leaf_points[:, None] ^ batch) <= self._whole.radius
            )
            if len(matches):
                left = batch[matches % len(batch)]
                right = leaf_points[matches // len(batch)]
                is_first_match = self._band.distance(left, right) <= self._band.radius
                for band in self._earlier:
                    is_first_match &= band.distance(left, right) > band.radius
                yield left[is_first_match], right[is_first_match]


def _find_best_split(
    band: Band, candidates: np.ndarray, points: np.ndarray
) -> tuple[float, Band, np.uint64, int]:
    """Return the score, band, vantage point and boundary of the split that prunes the most pairs.

    Pairs that are separated but not pruned get a small weight, so the split stays balanced when
    all points are near the boundary.
    """
    bins = (
        band.distance(points, candidates[:, None])
        + np.arange(len(candidates))[:, None] * 2 * FINGERPRINT_BITS
    )
    counts = np.bincount(bins.ravel(), minlength=len(candidates) * 2 * FINGERPRINT_BITS)
    cumulative = counts.reshape(len(candidates), -1).cumsum(axis=1)
    n_inside = cumulative[:, :FINGERPRINT_BITS]
    n_in_range = cumulative[:, band.radius : band.radius + FINGERPRINT_BITS]
    scores = n_inside * (len(points) - n_in_range + (n_in_range - n_inside) / 8)
    best_idx, boundary = divmod(int(scores.argmax()), FINGERPRINT_BITS)
    return scores[best_idx, boundary], band, candidates[best_idx], boundary
