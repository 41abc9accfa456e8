"""Prefix-filter signatures over shingle combinations: any two similar sets share at least one.

Shingles are sorted by ascending frequency. The classic prefix filter indexes the first few of each
set, which produces very large buckets when even those are frequent. This module indexes frequent
shingles in pairs and very frequent ones in triples, and extends the prefix to compensate (Wang et
al., "Local Similarity Search for Unstructured Text").

The prefix is partitioned into groups by frequency class and hash. A set that shares no
``k``-combination of a group of ``n`` lacks at least ``n - k + 1`` of its shingles. The prefix ends
once these guaranteed mismatches exceed what the similarity threshold allows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np

# Shingles above these frequency grades (over 16 and 256 documents) form pairs and triples.
CLASS_GRADES = (4, 8)
# Maximum number of shingles that one group per class adds to the prefix: 0 + 1 + 2.
PREFIX_EXTENSION = sum(range(len(CLASS_GRADES) + 1))
MISSES_PER_GROUP = 2


def compute_signatures(
    hashes: np.ndarray, grades: np.ndarray, threshold: Fraction
) -> dict[int, int]:
    """Return the signatures of a set of sorted shingle hashes, mapped to their overlap bounds.

    The bound is the maximum number of shingles the set can share with another set, given that this
    is their first common signature. Shingles of grade 0 are guaranteed mismatches, so a mostly
    unique text has no signatures.
    """
    size = len(hashes)
    n_shared = int(np.count_nonzero(grades))
    if not size or n_shared * threshold.denominator < size * threshold.numerator:
        return {}
    order = np.argsort(grades, kind="stable")[size - n_shared :]
    shingles = hashes[order] >> 2
    arities = 1 + np.searchsorted(CLASS_GRADES, grades[order])
    signatures = {}
    # Both sets in a pair must form the same groups, so they use the larger set's size class.
    for bits in range(size.bit_length(), math.floor(size / threshold).bit_length() + 1):
        for signature, max_overlap in _iter_prefix_signatures(
            shingles, arities, size, 1 << (bits - 1), threshold
        ):
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
    return signatures


def _iter_prefix_signatures(
    shingles: np.ndarray,
    arities: np.ndarray,
    size: int,
    class_size: int,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield ``(signature, max_overlap)`` for pairs whose larger set is 1-2x ``class_size``."""
    class_overlap = math.ceil(threshold * class_size)
    # Cap the group count so any prefix ends within its set. The smallest sets use no combinations.
    n_groups = min(
        (class_size - class_overlap) // MISSES_PER_GROUP + 1,
        (class_overlap - 1) // PREFIX_EXTENSION,
    )
    required_overlap = max(class_overlap, math.ceil(threshold * size))
    max_overlap = len(shingles)
    max_prefix_len = max(
        max_overlap - required_overlap + 1 + PREFIX_EXTENSION * n_groups, 0
    )
    groups = defaultdict(list)
    for shingle, arity in zip(
        shingles[:max_prefix_len].tolist(), arities[:max_prefix_len].tolist()
    ):
        if max_overlap < required_overlap:
            return
        if arity == 1 or not n_groups:
            yield shingle, max_overlap
            max_overlap -= 1
            continue
        group = groups[arity, shingle % n_groups]
        for others in combinations(group, arity - 1):
            yield sum(others, shingle) >> 1, max_overlap
        group.append(shingle)
        max_overlap -= len(group) >= arity
