"""Test random splits, sampling and classification metrics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, count, desc, lit, nullif

from tests.support import assert_tables_equal, pairwise_auc, run_sql
from wardlens.operators import metrics
from wardlens.operators.splits import fold_number, holdout_flags
from wardlens.plans import (
    charts,
    charts_sql,
    cleaning_sql,
    cohorts,
    profiling,
    run_logs,
)
from wardlens.plans.run_logs_sql import EXACT_ROC_AUC
from wardlens.runtime import create_lookup_table
from wardlens.schema import VISIT


@pytest.fixture(scope="module")
def cases(spark):
    return spark.range(-500, 1503).withColumn("label", (col("id") % 3 == 0).cast("int"))


def test_holdouts_have_exact_class_counts_and_differ_by_seed(cases):
    actual = cases.withColumn(
        "out", holdout_flags(cases, "id", "label", [0, 1, 0])
    ).toPandas()
    flags = np.stack(actual["out"])
    for label in (0, 1):
        class_flags = flags[actual["label"] == label]
        assert (class_flags.sum(axis=0) == math.ceil(len(class_flags) / 4)).all()
    assert (flags[:, 0] == flags[:, 2]).all()
    assert abs(np.corrcoef(flags[:, 0], flags[:, 1])[0, 1]) < 0.1
    assert abs(np.corrcoef(flags[:, 0], actual["id"])[0, 1]) < 0.1


def test_folds_are_balanced_and_independent_of_partitioning(cases):
    def assign_folds(df):
        return dict(df.select("id", fold_number(df, "id", 10, 42)).collect())

    folds = assign_folds(cases)
    assert np.bincount(list(folds.values())).tolist() == [201] * 3 + [200] * 7
    assert assign_folds(cases.repartition(5).sortWithinPartitions(desc("id"))) == folds
    assert sorted(assign_folds(cases.where("id BETWEEN 0 AND 2")).values()) == [0, 1, 2]


def test_holdout_flags_rejects_null_labels(cases):
    with pytest.raises(ValueError, match="without a class"):
        holdout_flags(
            cases.withColumn("label", nullif("label", lit(1))), "id", "label", [0]
        )


def test_split_jobs_cover_cohort_exactly(spark, odd_dir, odd_cohort):
    jobs = (
        cohorts.stratified_holdout,
        cohorts.shuffled_folds,
        cohorts.stratified_folds,
    )
    holdout, shuffled, stratified = (job(spark, odd_dir).toPandas() for job in jobs)
    outcomes = dict(zip(odd_cohort[VISIT], odd_cohort["icu"]))
    for split in (holdout, shuffled, stratified):
        assert len(split) == len(outcomes)
        assert dict(zip(split[VISIT], split["icu"])) == outcomes
    for _, class_rows in holdout.groupby("icu"):
        assert (class_rows["split"] == "test").sum() == math.ceil(len(class_rows) / 4)
    assert np.ptp(np.bincount(shuffled["fold"], minlength=10)) <= 1
    for _, class_rows in stratified.groupby("icu"):
        assert np.ptp(np.bincount(class_rows["fold"], minlength=5)) <= 1


@pytest.mark.parametrize(
    ("job", "all_rows"),
    [
        (profiling.random_row_sample, cleaning_sql.FILL_WITHIN_VISIT),
        (
            charts.icu_entry_sample,
            charts_sql.ENTRY_COMPARISON_ROWS + " WHERE entry_group = 'icu'",
        ),
    ],
    ids=["sheet", "entries"],
)
def test_samples_are_subsets_of_filled_rows_and_differ_by_seed(
    spark, odd_dir, job, all_rows
):
    sample, other_sample = (job(spark, odd_dir, seed=seed).toArrow() for seed in (0, 1))
    expected = run_sql(all_rows, odd_dir)
    assert sample.num_rows == 10
    assert_tables_equal(
        sample, expected.filter(pc.field("row_no").isin(sample["row_no"]))
    )
    assert set(sample["row_no"].to_pylist()) != set(other_sample["row_no"].to_pylist())


def test_exact_and_approximate_auc_handle_skewed_runs_and_tied_scores(
    spark, uncoalesced
):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 9000)
    runs = np.where(np.arange(9000) < 6000, 0, rng.integers(1, 4, 9000))
    margins = rng.normal(labels, 1.5) * 1000
    scores = np.choose(runs, [margins, margins > 0, np.zeros(9000), margins.round(-3)])
    pdf = pd.DataFrame({"run": runs, "label": labels, "score": scores})
    scored = spark.createDataFrame(pdf)
    exact = {row.run: row.auc for row in metrics.roc_auc(scored, ["run"]).collect()}
    approx = {
        row.run: row[3]
        for row in metrics.approximate_roc_auc(scored, ["run"]).collect()
    }
    expected = {
        run: pairwise_auc(rows.label, rows.score) for run, rows in pdf.groupby("run")
    }
    assert exact == pytest.approx(expected, abs=1e-12)
    assert approx == pytest.approx(expected, abs=0.0035)


def test_approximate_auc_handles_small_and_single_class_runs(spark, odd_dir):
    rows = run_sql(EXACT_ROC_AUC, odd_dir).to_pylist()
    exact = {tuple(row.values())[:4]: row["auc"] for row in rows}
    approx = {
        row[:4]: row.approx_auc
        for row in run_logs.approx_roc_auc(spark, odd_dir).collect()
    }
    assert approx == pytest.approx(exact, abs=0.0035)


def test_negative_predictive_value_is_not_specificity(spark):
    counts_df = create_lookup_table(
        spark, [(6, 2, 4, 0), (0, 0, 0, 0)], "tn int, fp int, fn int, tp int"
    )
    assert counts_df.select(
        metrics.confusion_rates("npv", "specificity")
    ).collect() == [(0.6, 0.75), (0.0, 0.0)]


def test_fold_report_pads_names_and_rounds_metrics(spark):
    folds = create_lookup_table(
        spark,
        [("s", "tree", None, 0.5, 0.12345), ("s", "tree", None, 1.0, 0.12345)],
        "study string, model string, auc double, recall double, f1 double",
    )
    summary = metrics.summarise_folds(folds, ["study", "model"], count("*"))
    (row,) = metrics.format_fold_report(summary, ["study"]).collect()
    assert (
        row.line
        == f"{'tree':22}  auc undefined  recall 0.750 (0.25)  f1 0.123 (0.00)  s"
    )
