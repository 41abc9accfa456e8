"""Tests for the intermediate tables and reports that jobs produce, using hand-computed values."""

from __future__ import annotations

import re
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import made_up
from wardlens.plans import (
    cleaning,
    cohorts,
    column_lists,
    features,
    ingest,
    run_logs,
)
from wardlens.plans.correlations_sql import MEDIAN_SET_CORRELATED_PAIRS
from wardlens.schema import MEASURES, SHEET_COLUMNS, TABLE_SCHEMAS, VISIT

row = made_up.sheet_row


def read_output_lines(directory: Path) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()


def find_matching_measures(pattern: str) -> list[str]:
    return [name for name in MEASURES if re.search(pattern, name)]


def test_feature_vectors_match_feature_name_metadata(spark, odd_dir, odd_cohort):
    vectors_df = features.feature_vectors(spark, odd_dir)
    names = vectors_df.schema["features"].metadata["feature_names"]
    first = vectors_df.first()
    assert (
        first.features == odd_cohort.set_index(VISIT).loc[first[VISIT], names].tolist()
    )


def test_kfold_report_has_one_padded_line_per_experiment(spark, small_dir, tmp_path):
    summary = run_logs.kfold_score_table(spark, small_dir, tmp_path).collect()
    report_lines = read_output_lines(tmp_path / "report")
    assert len(report_lines) == len(summary) > 0
    for entry in filter(lambda entry: entry.auc_median is not None, summary):
        # Add an epsilon to match the report's half-up rounding.
        median = entry.auc_median + 1e-12
        std = entry.auc_std + 1e-12
        prefix = f"{entry.model:22}  auc {median:.3f} ({std:.2f})"
        assert any(line.startswith(prefix) for line in report_lines)


def test_csv_ingestion_builds_cohort_and_quarantines_malformed_lines(spark, tmp_path):
    def csv_line(*args, **overrides) -> str:
        return ",".join(str(row(0, *args, **overrides)[name]) for name in SHEET_COLUMNS)

    # One line is deliberately truncated.
    files = {
        "a b+c.csv": [
            csv_line(1, "2-4", 1, albumin_median=7.0),
            "",
            csv_line(3)[:40],
            csv_line(2),
            csv_line(2),
        ],
        "Z.csv": [
            "﻿" + ",".join(SHEET_COLUMNS).upper(),
            csv_line(1, albumin_median=""),
        ],
    }
    (tmp_path / "files").mkdir()
    for name, lines in files.items():
        (tmp_path / "files" / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    output = tmp_path / "out"
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    cohort = ingest.sheet_files_to_cohort(
        session, tmp_path, output, tmp_path / "files"
    ).collect()
    actual = [
        (r.row_no, Path(r.file_name).name, r[VISIT], r.measures[0], r.icu)
        for r in cohort
    ]
    assert sorted(actual) == [(1, "Z.csv", 1, 7.0, 1), (3, "a b+c.csv", 2, 0.0, 0)]

    quarantine = pd.read_parquet(output / "quarantine")
    assert quarantine[["line_id", "reason"]].to_numpy().tolist() == [[3, "field_count"]]
    sheet_df = spark.read.parquet(str(output / "visit_windows.parquet"))
    assert sheet_df.schema == TABLE_SCHEMAS["visit_windows"]
    assert sorted(r.row_no for r in sheet_df.select("row_no").collect()) == [1, 2, 3, 4]


def test_fill_gaps_and_leak_audit_match_expected_values(spark, tmp_path):
    sheet = [
        row(1, 1, urea_min=None),
        row(2, 2, urea_min=None, htn=None),
        row(3, 2, "2-4", icu=1, urea_min=4.0),
        row(4, 3, "4-6", urea_min=2.0),
        row(5, 3, urea_min=made_up.NAN),
        row(6, 3, "6-12", icu=1, urea_min=None),
        row(7, 4, urea_min=1.0),
    ]
    made_up.write_table(tmp_path, "visit_windows", sheet)
    gaps = {
        r.column_name: r[2:]
        for r in cleaning.carried_fill_gaps(spark, tmp_path).collect()
    }
    assert gaps["urea_min"] == (2, 1, 4, 2)
    assert (gaps["htn"], gaps["icu"]) == ((0, 1, 4, 2), (0, 0, 4, 2))
    leaks_df = cohorts.cohort_outcome_leak_audit(spark, tmp_path).where(
        "column_name = 'urea_min'"
    )
    assert sorted(r[1:] for r in leaks_df.collect()) == [
        (0, 1, 1, 0, 0, None, 1.0),
        (1, 2, 0, 1, 1, 4.0, 2.0),
    ]


def test_roc_curve_points_match_expected_values(spark, tmp_path):
    cases = [(1, 0.9), (0, 0.0), (1, -0.0), (0, -2.0), (1, None), (None, 5.0)]
    rows = [
        {"run_id": 1, "split": "test", "label": label, "score": s} for label, s in cases
    ]
    made_up.write_table(tmp_path, "run_predictions", rows)
    assert sorted(
        r[2:] for r in run_logs.roc_curve_points(spark, tmp_path).collect()
    ) == [
        (1, 0.9, 1, 0, 0.5, 0.0, 1.0),
        (2, 0.0, 2, 1, 1.0, 0.5, pytest.approx(2 / 3)),
        (3, -2.0, 2, 2, 1.0, 1.0, 0.5),
    ]


def test_fill_source_audit_matches_expected_counts(spark, tmp_path):
    readings = [(1, None), (2, None), (2, 3.0), (2, None), (3, None), (3, made_up.NAN)]
    sheet = [
        row(row_no, visit, urea_min=value)
        for row_no, (visit, value) in enumerate(readings)
    ]
    made_up.write_table(tmp_path, "visit_windows", sheet)
    audit_df = cleaning.fill_source_audit(spark, tmp_path).where(
        "column_name = 'urea_min'"
    )
    assert audit_df.first()[1:] == (1, 1, 1, 3, 2)


def test_natural_join_matches_profiles_by_value_and_counts_each_side(spark, tmp_path):
    # The cross-visit fill completes visit 3; only the within-visit fill completes visit 4.
    sheet = [row(1, 1), row(2, 2), row(3, 3, urea_min=None), row(4, 4, htn=None)]
    sheet += [row(5, 4, "2-4", htn=1), row(6, 5, other=1)]
    made_up.write_table(tmp_path, "visit_windows", sheet)
    matched = features.natural_join_profiles(spark, tmp_path).collect()
    actual = sorted((r.htn, r.other, *r[-4:]) for r in matched)
    assert actual == [(0, 0, 1, 1, 2, 3), (0, 1, 5, 5, 1, 1)]


def test_feature_list_overlap_matches_expected_rows(spark, tmp_path):
    entries = [("a", "x"), ("a", "x"), ("a", "y"), ("B", "y"), ("B", "X"), ("c", None)]
    rows = [{"list_name": name, "column_name": column} for name, column in entries]
    made_up.write_table(tmp_path, "feature_lists", rows)
    assert sorted(
        map(tuple, column_lists.feature_list_overlap(spark, tmp_path).collect())
    ) == [
        ("B", "a", "X", True, False, 2),
        ("B", "a", "x", False, True, 2),
        ("B", "a", "y", True, True, 2),
        *(("B", "c", name, True, False, 2) for name in "Xy"),
        *(("a", "c", name, True, False, 2) for name in "xy"),
    ]


def test_best_grid_point_is_simplest_with_highest_mean_f1(spark, tmp_path):
    # Each run has a single positive test sample, so its F1 score equals its prediction.
    runs = [(1, 1, 1), (1, 1, 0), (2, 9, 1), (2, 9, 1), (3, 1, 1), (None, 1, 1)]
    model_runs, predictions = [], []
    for run_id, (depth, n_features, prediction) in enumerate(runs):
        params = {"max_depth": depth, "max_features": n_features}
        model_runs.append(
            {"run_id": run_id, "study": "s", "scheme": "grid", "params": params}
        )
        predictions.append(
            dict(run_id=run_id, split="test", label=1, prediction=prediction)
        )
    made_up.write_table(tmp_path, "model_runs", model_runs)
    made_up.write_table(tmp_path, "run_predictions", predictions)
    (best,) = run_logs.best_grid_point(spark, tmp_path).collect()
    assert tuple(best) == ("s", 2, 9, 2, 1.0)
