"""Small-scale tests of experiments and end-to-end studies, using the same code as a full run."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from wardlens.learning.boosting import BoostedTrees
from wardlens.learning.forest import Forest
from wardlens.learning.trees import TreeParams
from wardlens.plans import report
from wardlens.plans.settings import CLASSIFIERS, StudySettings

TEST_SETTINGS = StudySettings(
    classifiers={
        **{name: CLASSIFIERS[name] for name in ("tree", "neighbours", "bayes", "svm")},
        "forest": Forest(20),
        "boosted": BoostedTrees(trees=10),
    },
    forest=Forest(20),
    preset_forest=Forest(40, TreeParams(max_depth=20, max_features=11, min_split=5)),
    out_of_bag_forest=Forest(30),
    repeats=4,
    folds=3,
    grid_depths=(2, 5),
    grid_feature_counts=(1, 8),
)


def test_exploratory_report_writes_all_listed_tables(
    spark, odd_dir, odd_cohort, tmp_path
):
    stats = report.exploratory_report(spark, odd_dir, str(tmp_path)).toPandas()
    values = stats.set_index(["chart", "subject", "statistic"]).value
    assert values.index.is_unique
    assert set(stats.chart) == {path.name for path in tmp_path.glob("[a-z]*")}
    assert values["class_balance", "cohort / 1", "n"] == odd_cohort.icu.sum()
    icu_pcr = odd_cohort.pcr_mean[odd_cohort.icu == 1]
    assert values["outcome_boxes", "pcr_mean / 1", "median"] == pytest.approx(
        icu_pcr.median()
    )
