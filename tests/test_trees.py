"""Tree growing against brute force, and ensembles however their work is spread."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_tables_equal,
    pairwise_auc,
    make_samples,
    collect_scores,
    collect_stage_metrics,
)
from wardlens.learning import ensembles, trees
from wardlens.learning.boosting import BoostedTrees
from wardlens.learning.ensembles import VoteScope
from wardlens.learning.estimators import RiskForest
from wardlens.learning.forest import Forest, ForestModel
from wardlens.learning.samples import with_prediction
from wardlens.learning.trees import (
    BinnedRows,
    TreeArrays,
    TreeParams,
    bootstrap_weights,
    compute_impurity_importances,
    generate_tree_keys,
)
from wardlens.operators.metrics import confusion_matrix
from wardlens.sources.workspace import Workspace

N_ROWS = 1500


def impurity(labels, weights) -> float:
    total, positive = weights.sum(), weights @ labels
    return positive * (total - positive) / total


def assert_node_optimal(nodes, at, x, labels, weights, rules, depth=0) -> None:
    """Every split is the best there is, and every leaf has a reason to be one."""
    feature, threshold, step, value = nodes[at]
    assert value == pytest.approx(weights @ labels / max(weights.sum(), 1), abs=1e-6)

    def after(side):
        return impurity(labels[side], weights[side]) + impurity(
            labels[~side], weights[~side]
        )

    options = [
        after(column <= value) for column in x.T for value in np.unique(column)[:-1]
    ]
    may_split = (
        len(set(labels)) == 2 and len(x) >= rules.min_split and depth < rules.max_depth
    )
    assert (step > 0) == (may_split and bool(options))
    if step:
        left = x[:, feature] <= threshold
        if rules.max_features == x.shape[1]:
            assert after(left) == pytest.approx(min(options))
        for child, side in enumerate((left, ~left), start=at + step):
            assert_node_optimal(
                nodes, child, x[side], labels[side], weights[side], rules, depth + 1
            )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    n_rows=st.integers(0, 60),
    levels=st.integers(1, 12),
    rules=st.builds(
        TreeParams,
        max_depth=st.integers(1, 30),
        max_features=st.sampled_from([1, 3, 4]),
        min_split=st.integers(2, 6),
    ),
)
def test_trees_make_the_best_cuts(seed, n_rows, levels, rules):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, [1, 2, levels, levels], (n_rows, 4)).astype(np.float32)
    labels = rng.integers(0, 2, n_rows)
    keys = generate_tree_keys(seed, range(3))
    weights = bootstrap_weights(keys, np.arange(n_rows))
    nodes = BinnedRows(x, 12).grow(rules, keys, weights * labels, weights)
    for root, weight in enumerate(weights):
        drawn = weight > 0
        assert_node_optimal(nodes, root, x[drawn], labels[drawn], weight[drawn], rules)


def test_one_walk_gives_the_values_at_every_depth():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3)).astype(np.float32)
    keys = generate_tree_keys(0, range(2))
    weights = bootstrap_weights(keys, np.arange(200))
    nodes = BinnedRows(x, 32).grow(
        TreeParams(), keys, weights * rng.integers(0, 2, 200), weights
    )

    def value_of(row, at, depth):
        feature, threshold, step, value = nodes[at]
        child = at + step + (row[feature] > threshold)
        return value_of(row, child, depth - 1) if step and depth else value

    depths = [0, 1, 4, 5, 11, 2**31 - 1]
    for depth, got in zip(
        depths, TreeArrays(nodes).values(np.arange(2), x, depths), strict=True
    ):
        assert got.tolist() == [
            [value_of(row, root, depth) for row in x] for root in (0, 1)
        ]


def test_histograms_stay_small_however_many_nodes_a_level_has(monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 4)).astype(np.float32)
    keys = generate_tree_keys(0, range(3))
    weights = bootstrap_weights(keys, np.arange(600))
    rows = BinnedRows(x, 32)
    targets = weights * rng.integers(0, 2, 600)
    usual = rows.grow(TreeParams(), keys, targets, weights)
    best_bins = trees.best_bins
    sizes = []

    def measured(histograms):
        sizes.append(histograms.size)
        return best_bins(histograms)

    monkeypatch.setattr(trees, "CACHED_CELLS", 256)
    monkeypatch.setattr(trees, "best_bins", measured)
    assert rows.grow(TreeParams(), keys, targets, weights).tolist() == usual.tolist()
    assert max(sizes) <= 256


def test_large_nodes_are_summed_by_column_and_give_the_same_trees(monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(600, 9)).round().astype(np.float32)
    keys = generate_tree_keys(0, range(3))
    weights = bootstrap_weights(keys, np.arange(600))
    rows = BinnedRows(x, 32)
    targets = weights * rng.integers(0, 2, 600)
    usual = rows.grow(TreeParams(), keys, targets, weights)
    add_by_row = rows._add_by_row
    sizes = []

    def measured(sums, nodes, features, entries):
        sizes.extend(entries.size)
        add_by_row(sums, nodes, features, entries)

    monkeypatch.setattr(trees, "LARGE_NODE_ROWS", 20)
    monkeypatch.setattr(rows, "_add_by_row", measured)
    assert rows.grow(TreeParams(), keys, targets, weights).tolist() == usual.tolist()
    assert max(sizes) < 20


@pytest.mark.parametrize(
    ("n_features", "count"), [(2, 1), (16, 4), (69, 72), (2**16, 2000)]
)
def test_features_are_drawn_in_the_order_of_their_whole_hashes(n_features, count):
    # With 2^16 features few leading bits are left, so they tie in every node.
    keys = generate_tree_keys(3, range(20))
    ranked = trees.splitmix64(keys[:, None], 2 + np.arange(n_features)).argsort()
    assert (
        trees.sample_features(keys, n_features, count).tolist()
        == ranked[:, :count].tolist()
    )


def test_bootstrap_weights_are_poisson_with_mean_one():
    weights = bootstrap_weights(
        generate_tree_keys(1, range(20)), np.arange(-5000, 5000)
    )
    figures = (weights.mean(), weights.var(), (weights == 0).mean())
    assert figures == pytest.approx((1, 1, np.exp(-1)), abs=0.01)


@pytest.fixture(scope="module")
def data():
    """Two informative features of six. A third of the rows are copies with mixed labels."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(N_ROWS, 6)).round(2)
    x[::3] = 0.25
    labels = (x[:, 1] - x[:, 4] + rng.normal(0, 0.3, N_ROWS) > 0).astype(int)
    return x, labels, rng.random((N_ROWS, 2)) < 0.25


@pytest.fixture(scope="module")
def samples(spark, data):
    return make_samples(spark, *data)


def test_a_forest_generalises_and_scores_the_same_once_saved(spark, samples, tmp_path):
    forest = Forest(12, TreeParams(max_features=4))
    fit = samples.fit()
    direct = collect_scores(forest.score(samples, [fit], all_rows=True))
    unseen = direct[direct.held_out]
    assert len(direct) == N_ROWS
    assert pairwise_auc(unseen.label, unseen.score) > 0.87
    assert direct.score[::3].nunique() == 1

    forest.train(samples, fit).save(Workspace(spark, tmp_path))
    assert collect_scores(
        ForestModel.load(Workspace(spark, tmp_path)).score(samples)
    ).equals(direct)


@pytest.mark.parametrize(
    "learner", [Forest(35), BoostedTrees(8)], ids=["forest", "boosted"]
)
def test_scores_depend_neither_on_task_sizes_nor_on_other_fits(
    samples, learner, monkeypatch
):
    fit = samples.fit(seed=3)
    alone = collect_scores(learner.score(samples, [fit]))
    for name, size in {
        "TASK_ENTRIES": 10_000,
        "ARRAY_ENTRIES": 500,
        "SCORED_CELLS": 2000,
    }.items():
        monkeypatch.setattr(ensembles, name, size)
    others = [samples.fit(["x1", "x0"], split=1), samples.fit(seed=4)]
    among_others = collect_scores(learner.score(samples, [*others, fit])).query(
        "fit == 2"
    )
    assert among_others.score.tolist() == alone.score.tolist()


def test_no_tree_passes_through_the_driver(spark, samples, monkeypatch, tmp_path):
    folder = Workspace(spark, tmp_path / "a b%20c")
    fit = samples.fit()
    Forest(12).train(samples, fit).save(folder)
    saved = ForestModel.load(folder)
    with monkeypatch.context() as patch:
        for method in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(type(samples.rows), method, pytest.fail)
        patch.setattr(spark.sparkContext, "broadcast", pytest.fail)
        assert saved.score(samples).count() == N_ROWS
        assert Forest(12).score(samples, [fit], all_rows=True).count() == N_ROWS


def test_rows_are_scored_in_place_and_not_copied_per_tree(spark, samples, capsys):
    Forest(12).score(samples, [samples.fit()]).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("Scan") == 1
    groves = Forest(1000).train(samples, samples.fit()).groves
    assert groves.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "learner", [Forest(12), BoostedTrees(2, 2)], ids=["forest", "boosted"]
)
def test_the_training_bound_limits_the_rows_learnt_from_but_not_those_scored(
    spark, samples, data, learner
):
    x, labels, held_out = data
    sample = samples.sampled(500).toPandas()
    trains = ~np.stack(sample.held_out)
    assert (
        trains.sum(axis=0).tolist() == [500, 500]
        and not (trains & held_out[sample.id]).any()
    )
    drawn = np.isin(np.arange(N_ROWS), sample.id[trains[:, 0]])
    relabelled = make_samples(spark, x, labels ^ ~drawn, held_out)
    first, second = (
        collect_scores(
            replace(learner, training_rows=500).score(rows, [rows.fit()], all_rows=True)
        )
        for rows in (samples, relabelled)
    )
    assert len(first) == N_ROWS and first.score.tolist() == second.score.tolist()


def test_training_rows_are_not_shuffled_to_every_task(spark, samples, monkeypatch):
    usual = collect_scores(Forest(40).score(samples, [samples.fit()]))
    found = []
    for name, size in {
        "TASK_ENTRIES": 10_000,
        "ARRAY_ENTRIES": 4000,
        "GROVE_BYTES": 9000,
    }.items():
        monkeypatch.setattr(ensembles, name, size)
    stages = collect_stage_metrics(
        spark, lambda: found.append(Forest(40).score(samples, [samples.fit()]))
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 0
    assert collect_scores(found[0]).equals(usual)


def test_small_partitions_share_a_reading_of_the_trees_of_many_fits(
    spark, samples, data
):
    cores = spark.sparkContext.defaultParallelism
    scattered = make_samples(spark, *data, partitions=3 * cores)
    fits = [samples.fit(split=seed % 2, seed=seed) for seed in range(4 * cores)]
    scored = Forest(3).score(scattered, fits)
    assert scored.rdd.getNumPartitions() <= cores
    found = collect_scores(scored)
    alone = collect_scores(Forest(3).score(samples, fits[3:4]))
    assert len(found) == 2 * cores * data[2].sum()
    assert found.query("fit == 3").score.tolist() == alone.score.tolist()


def test_a_deep_forest_cut_off_is_the_shallow_forest(samples):
    deep = Forest(4, TreeParams(max_depth=3))
    fit = samples.fit()
    by_depth = collect_scores(
        deep.vote(samples, [(fit, deep.rules)], VoteScope.HELD_OUT, [1, 2, 3])
    )
    for depth in (1, 2):
        shallow = collect_scores(
            replace(deep, rules=TreeParams(max_depth=depth)).score(samples, [fit])
        )
        assert shallow.held_out.all()
        assert (
            by_depth[by_depth.depth == depth].score.tolist() == shallow.score.tolist()
        )


def test_counting_all_depths_side_by_side_equals_counting_their_scores(samples):
    forest, depths = Forest(4), [1, 2, 5]
    variants = [(samples.fit(split=split), forest.rules) for split in (0, 1)]
    scored = with_prediction(
        forest.vote(samples, variants, VoteScope.HELD_OUT, depths), 0.5
    )
    expected = confusion_matrix(scored, ["fit", "depth"])
    assert_tables_equal(forest.confusion_by_depth(samples, variants, depths), expected)


def test_a_rows_own_label_does_not_reach_its_out_of_bag_score(spark, data):
    x, labels, _ = data
    both = (
        make_samples(spark, x, given)
        for given in (labels, labels ^ (np.arange(N_ROWS) == 1))
    )
    first, second = (
        collect_scores(Forest(30).score_out_of_bag(rows, [rows.fit()])) for rows in both
    )
    assert first.score[1] == second.score[1]
    assert (first.score != second.score).any()
    assert 0.85 < pairwise_auc(first.label, first.score) < 0.97


@pytest.mark.parametrize("n_rows", [0, 3], ids=["no rows", "one class"])
def test_a_risk_forest_without_admissions_scores_zero(spark, data, n_rows, tmp_path):
    training = make_samples(spark, data[0][:n_rows], np.zeros(n_rows, int))
    model = RiskForest.saved(Workspace(spark, tmp_path), lambda: training)
    rows = spark.range(2).selectExpr(
        "id", "array_repeat(nullif(double(id), 1), 6) AS x"
    )
    assert dict(model.with_score(rows).collect()) == {0: 0.0, 1: None}
    assert {row.importance for row in model.importances(spark).collect()} == {0.0}


def test_a_saved_risk_forest_scores_as_the_forest_that_tasks_grow(
    spark, data, tmp_path
):
    x, labels, _ = data
    training = make_samples(spark, x, labels)
    RiskForest.saved(Workspace(spark, tmp_path), lambda: training)
    model = RiskForest.saved(Workspace(spark, tmp_path), pytest.fail)
    scored = (
        model.with_score(training.rows.select("id", "x")).toPandas().sort_values("id")
    )
    expected = collect_scores(
        Forest(100).score(training, [training.fit()], all_rows=True)
    )
    assert scored.score.tolist() == expected.score.tolist()
    ranking = model.importances(spark).toPandas().sort_values("place")
    assert set(ranking.feature[:2]) == {"x1", "x4"}
    assert ranking.importance.sum() == pytest.approx(1)


def test_importances_are_the_shares_of_the_impurity_removed(data):
    x = data[0].astype(np.float32)
    labels = data[1]
    keys = generate_tree_keys(0, range(2))
    weights = bootstrap_weights(keys, np.arange(N_ROWS))
    removed = np.zeros(6)
    nodes = BinnedRows(x, 32).grow(TreeParams(), keys, weights * labels, weights)

    def impurity_at(at, rows) -> float:
        feature, threshold, step, _ = nodes[at]
        own = impurity(labels[rows], weights[1, rows])
        right = x[:, feature] > threshold
        if step:
            sides = impurity_at(at + step, rows & ~right) + impurity_at(
                at + step + 1, rows & right
            )
            removed[feature] += own - sides
        return own

    impurity_at(1, weights[1] > 0)
    shares = compute_impurity_importances(nodes, 1, x, weights[1])
    assert shares == pytest.approx(removed / removed.sum(), abs=1e-5)
