"""Test the remaining learners against reference implementations or holdout accuracy."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from tests.support import (
    pairwise_auc,
    make_samples,
    collect_scores,
    collect_stage_metrics,
)
from wardlens.learning.bayes import NaiveBayes, leave_one_out_log_odds
from wardlens.learning.boosting import BoostedTrees
from wardlens.learning.estimators import (
    INTERCEPT,
    EstimatorLearner,
    fit_logistic_coefficients,
)
from wardlens.learning.forest import Forest
from wardlens.learning.linear import KernelSvm, Logistic
from wardlens.learning.neighbours import CellIndex, NearestNeighbours
from wardlens.plans.settings import CLASSIFIERS
from wardlens.runtime import run_concurrently

N_ROWS = 600


@pytest.fixture(scope="module")
def data():
    """Synthetic data with class 1 outside an off-centre circle and two noise features."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(N_ROWS, 4))
    labels = (
        np.hypot(x[:, 0] + 0.5, x[:, 1]) + rng.normal(0, 0.15, N_ROWS) > 1.25
    ).astype(int)
    return x, labels, rng.random((N_ROWS, 2)) < 0.3


@pytest.fixture(scope="module")
def samples(spark, data):
    return make_samples(spark, *data)


@pytest.fixture(scope="module")
def altered(data) -> np.ndarray:
    return data[2][:, 0] & (np.arange(N_ROWS) % 2 == 0)


@pytest.fixture(scope="module")
def standard_scores(spark, samples, data, altered) -> dict:
    """Each standard learner's scores on the original data and with ``altered`` rows perturbed.

    Training runs concurrently because fitting 100 boosted trees mostly waits on Spark.
    """
    x, labels, held_out = data
    perturbed = make_samples(
        spark, x + 9 * altered[:, None], labels ^ altered, held_out
    )

    def fit_and_score(learner, dataset):
        return collect_scores(
            learner.score(dataset, [dataset.fit(split=split) for split in (0, 1)])
        )

    jobs = {
        (name, variant): partial(fit_and_score, learner, dataset)
        for name, learner in sorted({**CLASSIFIERS, "logistic": Logistic()}.items())
        for variant, dataset in {"given": samples, "disguised": perturbed}.items()
    }
    return dict(zip(jobs, run_concurrently(spark, jobs.values())))


def fit_reference_logistic(x, labels) -> np.ndarray:
    """Minimise summed log loss plus half the squared weights by gradient descent."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-design @ weights)) - labels
        weights -= (errors @ design + np.append(weights[:-1], 0)) / len(x)
    return weights


def reference_bayes_log_odds(x, labels, point) -> float:
    def neg_log_likelihood(rows):
        variance = rows.var(axis=0) + 1e-9 * x.var(axis=0).max()
        return (np.log(variance) + (point - rows.mean(axis=0)) ** 2 / variance) / 2

    log_ratios = neg_log_likelihood(x[labels == 0]) - neg_log_likelihood(x[labels == 1])
    return np.log(labels.mean() / (1 - labels.mean())) + log_ratios.sum()


def reference_boosting_probabilities(
    x, labels, train_mask, trees: int, max_depth: int
) -> np.ndarray:
    """Return probabilities from Newton boosting with an exhaustive split search at each node."""

    def node_score(mask):
        return residual[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    def grow_tree(mask, depth):
        left_masks = [
            column <= value
            for column in x.T
            for value in np.unique(column[mask & train_mask])
        ]
        splits = [
            (mask & left_mask, mask & ~left_mask)
            for left_mask in left_masks
            if depth < max_depth
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= 1
        ]
        gains = [
            round(node_score(left) + node_score(right) - node_score(mask), 9)
            for left, right in splits
        ]
        if max(gains, default=0) <= 0:
            return mask * residual[mask].sum() / (hessian[mask].sum() + 1)
        return sum(grow_tree(child, depth + 1) for child in splits[np.argmax(gains)])

    margin = np.zeros(len(x))
    for _ in range(trees):
        prob = 1 / (1 + np.exp(-margin))
        residual, hessian = (labels - prob) * train_mask, prob * (1 - prob) * train_mask
        margin += 0.3 * grow_tree(np.ones(len(x), bool), 0)
    return 1 / (1 + np.exp(-margin))


def brute_force_neighbours(x, query_id, candidate_mask, k=5) -> list[int]:
    distances = np.sqrt(((x - x[query_id]) ** 2).sum(axis=1))
    return sorted(
        (i for i in np.flatnonzero(candidate_mask) if i != query_id),
        key=distances.__getitem__,
    )[:k]


@pytest.mark.parametrize("merged_together", [64, 2], ids=["one merge", "two levels"])
def test_batched_logistic_fits_each_match_reference(
    samples, data, monkeypatch, merged_together
):
    monkeypatch.setattr("wardlens.learning.samples.MERGED_TOGETHER", merged_together)
    x, labels, held_out = data
    fits = [samples.fit(), samples.fit(["x2", "x0"], split=1)]
    scored = collect_scores(Logistic().score(samples, fits))
    for fit_no, fit in enumerate(fits):
        features = x[:, list(fit.features)]
        test_mask = held_out[:, fit.split]
        *weights, intercept = fit_reference_logistic(
            features[~test_mask], labels[~test_mask]
        )
        expected = 1 / (1 + np.exp(-features[test_mask] @ weights - intercept))
        assert scored[scored.fit == fit_no].score.to_numpy() == pytest.approx(
            expected, abs=1e-5
        )


def test_logistic_coefficients_match_reference_and_are_empty_for_single_class(
    spark, samples, data
):
    x, labels, _ = data
    actual = {
        row.feature: row.coefficient
        for row in fit_logistic_coefficients(samples).collect()
    }
    expected = dict(
        zip([*samples.features, INTERCEPT], fit_reference_logistic(x, labels))
    )
    assert actual == pytest.approx(expected, abs=1e-4)
    assert fit_logistic_coefficients(make_samples(spark, x, labels * 0)).isEmpty()


@pytest.mark.parametrize(
    ("make_learner", "least_auc"),
    [
        (KernelSvm, 0.96),
        (lambda: BoostedTrees(trees=4, max_depth=4), 0.93),
        (lambda: EstimatorLearner(partial(LinearSVC, maxIter=5), threshold=0.0), 0.65),
    ],
    ids=["kernel machine", "boosted trees", "any estimator"],
)
def test_learners_meet_minimum_holdout_auc_and_accuracy(
    samples, data, make_learner, least_auc
):
    learner = make_learner()
    scored = collect_scores(learner.score(samples, [samples.fit(split=1)]))
    assert scored.id.tolist() == np.flatnonzero(data[2][:, 1]).tolist()
    assert pairwise_auc(scored.label, scored.score) > least_auc
    assert ((scored.score > learner.threshold) == scored.label).mean() > least_auc - 0.1


def test_histogram_boosting_matches_exhaustive_split_search(spark, data):
    x = (data[0] * 3).round()
    labels = data[1]
    held_out = data[2]
    dataset = make_samples(spark, x, labels, held_out)
    fits = [dataset.fit(split=split) for split in (0, 1)]
    scored = collect_scores(
        BoostedTrees(trees=8, max_depth=4).score(dataset, fits, all_rows=True)
    )
    for scores, train_mask in zip(scored.score.to_numpy().reshape(2, -1), ~held_out.T):
        expected = reference_boosting_probabilities(
            x, labels, train_mask, trees=8, max_depth=4
        )
        assert scores[train_mask] == pytest.approx(expected[train_mask])


def test_default_boosted_trees_meet_minimum_holdout_auc_and_accuracy(
    standard_scores, data
):
    assert CLASSIFIERS["boosted"] == BoostedTrees()
    scored = standard_scores["boosted", "given"].query("fit == 1")
    assert scored.id.tolist() == np.flatnonzero(data[2][:, 1]).tolist()
    # reference_boosting_probabilities (no binning) reaches AUC 0.9523 here but takes a minute.
    assert pairwise_auc(scored.label, scored.score) > 0.95
    assert ((scored.score > 0.5) == scored.label).mean() > 0.85


def test_naive_bayes_matches_reference(samples, data):
    x, labels, held_out = data
    test_mask = held_out[:, 1]
    scored = collect_scores(
        NaiveBayes().score(samples, [samples.fit(["x0", "x1"], split=1)])
    )
    expected = [
        reference_bayes_log_odds(x[~test_mask, :2], labels[~test_mask], row)
        for row in x[test_mask, :2]
    ]
    assert scored.score.to_numpy() == pytest.approx(expected)


def test_leave_one_out_matches_refit_when_only_one_row_has_a_flag(spark, data):
    x = np.column_stack([data[0][:47], np.arange(47) == 3])
    labels = data[1][:47]
    actual = sorted(leave_one_out_log_odds(make_samples(spark, x, labels)).collect())
    expected = [
        reference_bayes_log_odds(np.delete(x, i, 0), np.delete(labels, i), x[i])
        for i in range(47)
    ]
    assert [row.score for row in actual] == pytest.approx(expected)


def test_exact_neighbours_break_ties_by_id_among_duplicates(spark):
    x = np.random.default_rng(8).integers(0, 4, (450, 5)).astype(float)
    x[::3], x[1] = 2.0, 90.0
    dataset = make_samples(spark, x, np.arange(450) % 2)
    index = CellIndex(dataset, dataset.fit(), k=5, tile_rows=60)
    actual = (
        index.exact(index.everyone()).toPandas().sort_values(["id", "neighbour_no"])
    )
    expected = [brute_force_neighbours(x, i, np.ones(450, bool)) for i in range(450)]
    assert actual.neighbour.to_numpy().reshape(450, 5).tolist() == expected


def test_fraction_of_pairs_compared_decreases_with_row_count(spark):
    x = np.random.default_rng(10).normal(size=(4000, 6))
    fractions = []
    for n_rows in (400, 4000):
        dataset = make_samples(spark, x[:n_rows], np.zeros(n_rows, int))
        index = CellIndex(dataset, dataset.fit(), k=5)
        index.exact(index.everyone())
        fractions.append(index.pairs_compared / n_rows**2)
    assert fractions[1] < min(0.6 * fractions[0], 0.3)


def test_query_is_shuffled_once_regardless_of_cells_probed(spark):
    x = np.random.default_rng(12).normal(size=(900, 40))
    results = []
    dataset = make_samples(spark, x, np.zeros(900, int))
    index = CellIndex(dataset, dataset.fit(), k=5, tile_rows=200)
    stages = collect_stage_metrics(
        spark, lambda: results.append(index.exact(index.everyone()).toPandas())
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * 900
    actual = (
        results[0]
        .sort_values(["id", "neighbour_no"])
        .neighbour.to_numpy()
        .reshape(900, 5)
    )
    assert actual.tolist() == [
        brute_force_neighbours(x, i, np.ones(900, bool)) for i in range(900)
    ]


def test_knn_uses_only_training_rows_as_neighbours(samples, data):
    x, labels, held_out = data
    fits = [samples.fit(split=split) for split in (0, 1)]
    scored = collect_scores(NearestNeighbours().score(samples, fits))
    assert len(scored) == held_out.sum()
    neighbour_ids = [
        brute_force_neighbours(x, row.id, ~held_out[:, row.fit])
        for row in scored.itertuples()
    ]
    assert scored.score.to_numpy() == pytest.approx(labels[neighbour_ids].mean(axis=1))


def test_approximate_neighbours_maintain_recall_on_unclustered_data(spark):
    x = np.random.default_rng(9).normal(size=(1600, 30))
    dataset = make_samples(spark, x, np.zeros(1600, int))
    actual = CellIndex(dataset, dataset.fit(), k=5).approximate().toPandas()
    distances = np.array([np.linalg.norm(x - row, axis=1) for row in x])
    assert (actual.groupby("id").neighbour.nunique() == 5).sum() == 1600
    assert actual.distance.to_numpy() == pytest.approx(
        distances[actual.id, actual.neighbour]
    )
    assert (actual.distance <= np.sort(distances)[actual.id, 5] + 1e-9).mean() > 0.88


def test_learners_handle_single_class_and_empty_training_sets(spark):
    held_out = np.array([[True, True], [False, True], [False, True]])
    dataset = make_samples(
        spark, np.arange(6.0).reshape(3, 2), np.ones(3, int), held_out
    )
    fits = [dataset.fit(split=split) for split in (0, 1)]
    learner_classes = (
        Forest,
        BoostedTrees,
        Logistic,
        KernelSvm,
        NaiveBayes,
        NearestNeighbours,
    )
    learners = [learner_class() for learner_class in learner_classes]
    jobs = [
        lambda learner=learner: collect_scores(learner.score(dataset, fits))
        for learner in learners
    ]
    for learner, scored in zip(learners, run_concurrently(spark, jobs)):
        assert (scored.score > learner.threshold).tolist() == [
            True,
            False,
            False,
            False,
        ], learner


def test_held_out_rows_do_not_leak_into_training(standard_scores, altered):
    def get_unaltered_scores(*key: str) -> np.ndarray:
        scored = standard_scores[key].query("fit == 0")
        return scored.score[~altered[scored.id]].to_numpy()

    for name in (*CLASSIFIERS, "logistic"):
        baseline = get_unaltered_scores(name, "given")
        perturbed = get_unaltered_scores(name, "disguised")
        assert baseline == pytest.approx(perturbed, abs=1e-7), name
