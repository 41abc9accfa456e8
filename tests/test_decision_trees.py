"""Tests that the decision tree matches MLlib's for any division into top levels and subtrees."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import make_samples, collect_scores, collect_stage_metrics
from wardlens.learning import decision
from wardlens.learning.estimators import EstimatorLearner
from wardlens.learning.samples import LearnerVariant
from wardlens.plans.settings import CLASSIFIERS

TREE = CLASSIFIERS["tree"]
MLLIB_TREE = EstimatorLearner(decision.MAX_DEPTH_TREE_FACTORY)


@pytest.fixture(scope="module")
def samples(spark):
    """Build samples in which a third of the rows have identical features but mixed labels.

    The second split has no training rows.
    """
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [rng.normal(size=(900, 3)).round(2), rng.integers(0, 3, 900), np.ones(900)]
    )
    x[::3] = 1.0
    labels = (x[:, 0] - x[:, 1] + rng.normal(0, 0.7, 900) > 0).astype(int)
    return make_samples(spark, x, labels, rng.random((900, 2)) < [0.25, 1])


@pytest.fixture(scope="module")
def expected(samples) -> pd.DataFrame:
    fits = [samples.fit(), samples.fit(split=1)]
    return collect_scores(MLLIB_TREE.score(samples, fits, all_rows=True))


@pytest.mark.parametrize(
    "branch_rows", [10_000, 200], ids=["one branch", "many branches"]
)
def test_tree_scores_match_mllib(samples, expected, monkeypatch, branch_rows):
    monkeypatch.setattr(decision, "BRANCH_ROWS", branch_rows)
    scores_df = TREE.score(
        samples, [samples.fit(), samples.fit(split=1)], all_rows=True
    )
    pd.testing.assert_frame_equal(collect_scores(scores_df), expected)


def test_small_nodes_do_not_trigger_extra_scans(spark, samples):
    stages = collect_stage_metrics(
        spark, lambda: TREE.score(samples, [samples.fit()]).count()
    )
    assert sum(stage.numCompleteTasks() > 0 for stage in stages) < 20


def test_max_depth_variants_share_one_trained_tree(samples, monkeypatch):
    original_fn, tree_counts = decision._crowns, []

    def record_tree_count(rows, shapes, points):
        tree_counts.append(len(shapes))
        return original_fn(rows, shapes, points)

    def score_by_depth(learner) -> pd.DataFrame:
        depth_learners = (
            learner.with_settings(max_depth=depth) for depth in (0, 1, 3, 6)
        )
        variants = [
            LearnerVariant(depth_learner, samples.fit())
            for depth_learner in depth_learners
        ]
        return collect_scores(learner.score_variants(samples, variants))

    monkeypatch.setattr(decision, "_crowns", record_tree_count)
    monkeypatch.setattr(decision, "BRANCH_ROWS", 400)
    pd.testing.assert_frame_equal(score_by_depth(TREE), score_by_depth(MLLIB_TREE))
    assert tree_counts == [1]
