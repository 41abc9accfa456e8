"""Tests that boosting histograms merge across blocks and do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.support import make_samples, collect_scores
from wardlens.learning import boosting, gradients
from wardlens.learning.boosting import BinnedBlocks, BoostedTrees
from wardlens.learning.samples import LearnerVariant

BOOSTER = BoostedTrees(trees=3, max_depth=2)


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(11)
    x = rng.normal(size=(900, 5))
    return x, (x[:, 0] * x[:, 1] + x[:, 2] > 0).astype(int), rng.random((900, 2)) < 0.3


@pytest.fixture(scope="module")
def samples(spark, data):
    return make_samples(spark, *data, partitions=1)


@pytest.fixture(scope="module")
def usual_scores(samples):
    return collect_scores(BOOSTER.score(samples, [samples.fit()])).score.tolist()


@pytest.mark.parametrize("block_rows", [10_000, 150])
def test_training_rows_of_each_fit_are_split_across_partitions(
    samples, data, monkeypatch, block_rows
):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", block_rows)
    blocks = BinnedBlocks(samples, [samples.fit(split=split) for split in (0, 1)], None)
    partition_counts = [
        Counter(
            {
                fit_no: n
                for _, by_fit in partition
                for fit_no, (_, n, _) in by_fit.items()
            }
        )
        for partition in blocks.rdd.glom().collect()
    ]
    for fit_no, n_training in enumerate((~data[2]).sum(axis=0)):
        assert sum(counts[fit_no] for counts in partition_counts) == n_training
        assert max(counts[fit_no] for counts in partition_counts) < min(
            0.6 * n_training, block_rows
        )


def test_scores_are_independent_of_block_size_and_other_variants(
    samples, usual_scores, monkeypatch
):
    overrides = {
        "BLOCK_ROWS": 180,
        "FAN_IN": 2,
        "COLLECTED_PARTS": 2,
        "TREES_PER_CHECKPOINT": 2,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(boosting, name, value)
    other_variants = [
        LearnerVariant(BoostedTrees(4, 1, 0.9), samples.fit(split=1)),
        (BOOSTER, samples.fit([])),
    ]
    scores = collect_scores(
        BoostedTrees.score_variants(
            samples, [*other_variants, (BOOSTER, samples.fit())]
        )
    )
    assert scores.query("fit == 2").score.tolist() == usual_scores
    assert scores.query("fit == 1").score.nunique() == 1


def test_evicted_blocks_are_restored_from_checkpoint(
    samples, usual_scores, monkeypatch
):
    original_histograms = BinnedBlocks.histograms

    def compute_and_unpersist(blocks: BinnedBlocks, trees):
        histograms = original_histograms(blocks, trees)
        assert blocks.rdd.unpersist(blocking=True).getCheckpointFile()
        return histograms

    monkeypatch.setattr(BinnedBlocks, "histograms", compute_and_unpersist)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    assert (
        collect_scores(BOOSTER.score(samples, [samples.fit()])).score.tolist()
        == usual_scores
    )


def test_boosters_with_same_fit_share_binned_rows(samples):
    def count_copies(block: tuple) -> int:
        return len({id(rows[2]) for rows, _, _ in block[1].values()})

    assert BinnedBlocks(samples, [samples.fit()] * 4, None).rdd.map(
        count_copies
    ).collect() == [1, 1]


def test_columnwise_leaf_assignment_matches_rowwise_traversal(data, monkeypatch):
    bins = (data[0] * 30 + 128).clip(0, 255).astype(np.uint8, order="F")
    labels = data[1]
    tree = gradients.TreeBuilder(5, 256, max_depth=6, learning_rate=0.3)
    while pending_nodes := tree.asked.tolist():
        tree.add_level(
            [
                gradients.histograms(
                    tree.nodes, pending_nodes, 256, bins, labels, np.zeros(900)
                )
            ]
        )
    columnwise_leaves = gradients.leaves(tree.nodes, bins)
    monkeypatch.setattr(gradients, "SWEPT_NODES", 0)
    assert (
        len(set(columnwise_leaves)) > 10
        and columnwise_leaves.tolist() == gradients.leaves(tree.nodes, bins).tolist()
    )
