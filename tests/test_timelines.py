"""Tests of user-defined group functions against pandas, and of the backtest for data leakage."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from tests import made_up
from tests.support import pairwise_auc, run_sql
from wardlens.__main__ import build_parser
from wardlens.learning.forest import Forest
from wardlens.operators.group_functions import (
    apply_per_group,
    frame_function,
    row_function,
)
from wardlens.operators.history import impute_medians, build_at_risk_states
from wardlens.plans import timelines
from wardlens.plans.recipes import RISK_FEATURES
from wardlens.plans.timelines_sql import STATES_AT_RISK
from wardlens.schema import VISIT, VITALS, WINDOWS
from wardlens.sources.tables import read_sheet

STATE_KEY_COLUMNS = [VISIT, "time_window"]


@pytest.fixture(scope="module")
def sheet(odd_dir) -> pd.DataFrame:
    """Load the edge-case sheet, whose skewed visit spans more than one Arrow batch."""
    return pd.read_parquet(f"{odd_dir}/visit_windows.parquet").sort_values("row_no")


def test_smoothing_matches_pandas_ewm(spark, odd_dir, sheet):
    visits = sheet.groupby(VISIT)
    not_in_icu = sheet.icu == 0
    vitals = sheet.loc[not_in_icu, [f"{vital}_mean" for vital in VITALS]]
    stays = vitals.groupby([sheet[VISIT], visits.icu.cumsum()])
    expected = stays.transform(
        lambda s: s.ewm(alpha=0.5, adjust=False, ignore_na=True).mean()
    )
    actual = (
        timelines.apply_per_visit_function(spark, odd_dir)
        .toPandas()
        .sort_values("row_no")
    )
    assert actual.position.tolist() == (visits.cumcount() + 1)[not_in_icu].tolist()
    np.testing.assert_allclose(
        np.array(actual.levels.tolist(), float), expected, atol=1e-12
    )
    assert actual.position[actual[VISIT] == made_up.SKEWED_VISIT_ID].max() > 150


def test_frame_function_matches_pandas(spark, odd_dir, sheet):
    @frame_function(["row_no", "time_window", "icu"], "row_no long, icu int")
    def label_first_windows(frames):
        first_windows, outcome = [], 0
        for frame in frames:
            first_windows.append(frame[frame.time_window == "0-2"])
            outcome = max(outcome, frame.icu.max())
        return (window.assign(icu=outcome) for window in first_windows)

    expected = sheet.assign(icu=sheet.groupby(VISIT).icu.transform("max"))
    expected = expected[expected.time_window == "0-2"].set_index("row_no").icu.to_dict()
    actual = timelines.apply_per_visit_function(spark, odd_dir, label_first_windows)
    assert dict(actual.collect()) == expected


def test_row_function_supports_early_exit_list_reuse_and_null_keys(spark):
    @row_function(["a b"], "seen array<long>")
    def accumulate_first_two(rows):
        seen = []
        for _, (value,) in zip(range(2), rows):
            seen.append(value)
            yield (seen,)

    df = spark.range(1000).selectExpr("nullif(id % 2, 0) AS key", "-id AS `a b`")
    actual = apply_per_group(df, "key", ["a b"], accumulate_first_two).collect()
    assert sorted(row.seen for row in actual) == [
        [-999],
        [-999, -997],
        [-998],
        [-998, -996],
    ]


def test_group_function_error_includes_group_key(spark):
    failing_func = row_function(["id"], "x double")(
        lambda rows: [(1 / (next(rows).id - 3),)]
    )
    with pytest.raises(PythonException, match="failed on id 3"):
        apply_per_group(spark.range(5), "id", [], failing_func).collect()


def test_cli_resolves_function_by_name():
    option = "--function=wardlens.plans.timelines:smoothed_vitals"
    args = build_parser().parse_args(
        ["apply_per_visit_function", "--data=ward", option]
    )
    assert args.function is timelines.smoothed_vitals


def test_states_are_point_in_time_and_imputed_with_training_medians(spark, odd_dir):
    expected = (
        run_sql(STATES_AT_RISK, odd_dir)
        .to_pandas()
        .sort_values(STATE_KEY_COLUMNS, ignore_index=True)
    )
    known = pd.DataFrame(np.stack(expected.known))
    is_train = expected[VISIT] % 9 == 1
    medians = (
        known.where(is_train, axis=0).groupby(expected.time_window).transform("median")
    )
    states_df = build_at_risk_states(read_sheet(spark, odd_dir), RISK_FEATURES)
    x = impute_medians(states_df.where(f"pmod({VISIT}, 9) = 1"), len(RISK_FEATURES))
    actual = states_df.withColumn("x", x).toPandas().sort_values([VISIT, "window_no"])
    assert [
        WINDOWS[index] for index in actual.window_no
    ] == expected.time_window.tolist()
    assert actual.label.tolist() == expected.label.tolist()
    np.testing.assert_allclose(
        np.stack(actual.x), known.fillna(medians).fillna(0), atol=1e-12
    )


def test_backtest_has_no_leakage_from_later_windows_or_other_test_visits(
    spark, odd_dir
):
    def run_backtest(df) -> pd.DataFrame:
        return (
            timelines.backtest(df, Forest(10))
            .toPandas()
            .sort_values(STATE_KEY_COLUMNS, ignore_index=True)
        )

    sheet_df = read_sheet(spark, odd_dir)
    before = run_backtest(sheet_df)
    perturbed_ids = before[VISIT][before.split == "test"].unique()[::2].tolist()
    is_perturbed = (
        sheet_df[VISIT].isin(perturbed_ids) | sheet_df.time_window.isin(*WINDOWS[2:])
    ).cast("int")
    after = run_backtest(
        sheet_df.withColumn("pcr_median", sheet_df.pcr_median - 5 * is_perturbed)
    )
    unaffected = ~before[VISIT].isin(perturbed_ids) & before.time_window.isin(
        WINDOWS[:2]
    )
    assert after[unaffected].equals(before[unaffected]) and not after.equals(before)


def test_backtest_predicts_admissions_and_writes_metrics(spark, medium_dir, tmp_path):
    actual = timelines.early_warning_backtest(spark, medium_dir, tmp_path).toPandas()
    expected = run_sql(STATES_AT_RISK, medium_dir).to_pandas()
    expected["n_known"] = np.isfinite(np.stack(expected.pop("known"))).sum(axis=1)
    assert len(actual) == len(expected) == len(actual.merge(expected, validate="1:1"))
    splits = actual.drop_duplicates([VISIT, "split"])
    assert splits[VISIT].is_unique and (splits.split == "test").sum() == math.ceil(
        len(splits) / 4
    )

    metrics = pd.read_parquet(tmp_path / "metrics").set_index(["time_window", "split"])
    assert len(metrics) == 8 and {"recall", "precision", "f1"} < set(metrics)
    for window, test_rows in actual[actual.split == "test"].groupby("time_window"):
        auc = pairwise_auc(test_rows.label, test_rows.score)
        assert metrics.auc[window, "test"] == pytest.approx(auc) and 0.65 < auc < 0.95
