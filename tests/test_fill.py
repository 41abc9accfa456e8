"""Tests that imputation matches pandas on every code path selected by group size."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import assert_tables_equal, run_sql
from wardlens.operators import fill
from wardlens.operators.cohort import (
    CohortError,
    validate_cohort,
    build_cohort_from_packed,
    fill_from_own_visit,
    fill_with_carry,
)
from wardlens.operators.fill import (
    FillSource,
    GroupSummary,
    backfill_then_forward_fill,
    forward_fill_table,
    fill_within_groups,
)
from wardlens.operators.reshape import pack_measures
from wardlens.plans.cleaning_sql import FILL_ACROSS_VISITS
from wardlens.plans.cohorts_sql import FIRST_WINDOW_COHORT
from wardlens.schema import VISIT
from wardlens.sources.tables import read_sheet

COLUMNS = ["text", "number", "first", "second"]


@pytest.fixture(scope="module")
def gappy() -> pd.DataFrame:
    """Build two large groups and many small ones, with sparse values and widely spaced sort keys."""
    rng, n = np.random.default_rng(0), 600
    steps = rng.choice([1, 2, 50, 1 << 12], n, p=[0.8, 0.15, 0.04, 0.01])

    def make_sparse_column(density: float) -> np.ndarray:
        return np.where(rng.random(n) < density, rng.random(n), np.nan)

    return pd.DataFrame(
        {
            "key": np.where(
                rng.random(n) < 0.6, rng.integers(-2, 0, n), rng.integers(0, 60, n)
            ),
            "place": steps.cumsum() - 3000,
            "text": np.where(rng.random(n) < 0.1, rng.choice(["", "a", "b"], n), None),
            "number": make_sparse_column(0.3),
            "first": make_sparse_column(0.01),
            "second": make_sparse_column(0.5),
        }
    )


def packed(spark, pdf: pd.DataFrame):
    rows = pdf.sample(frac=1, random_state=0).to_numpy().tolist()
    schema = (
        "key long, place long, text string, number double, first double, second double"
    )
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "array(first, second) AS pair"
    )


def assert_imputed_equal(actual, expected: pd.DataFrame) -> None:
    unpacked_df = actual.selectExpr(
        "place", "text", "number", "pair[0] first", "pair[1] second"
    )
    actual_table = unpacked_df.toArrow().sort_by("place")
    for name in expected:
        assert actual_table[name].to_pylist() == [
            None if pd.isna(v) else v for v in expected[name]
        ], name


def impute_with_pandas(pdf: pd.DataFrame, fill_sources) -> pd.DataFrame:
    filled_pdf = pdf[COLUMNS]
    for source in fill_sources:
        groups = filled_pdf.groupby(pdf["key"])
        filled_pdf = groups.bfill() if source is FillSource.LATER else groups.ffill()
    return filled_pdf


@pytest.mark.parametrize(
    ("donors", "long_group_rows"),
    [
        ((FillSource.LATER, FillSource.EARLIER), 1000),
        ((FillSource.LATER, FillSource.EARLIER), 50),
        ((FillSource.EARLIER, FillSource.LATER), 50),
        ((FillSource.LATER,), 50),
        ((FillSource.EARLIER,), 50),
    ],
)
def test_fill_within_groups_matches_pandas(spark, gappy, donors, long_group_rows):
    options = {"long_group_rows": long_group_rows, "block_bits": 7}
    columns = ["text", "number", "pair"]
    filled_df = fill_within_groups(
        packed(spark, gappy), columns, "key", "place", donors, **options
    )
    assert_imputed_equal(filled_df, impute_with_pandas(gappy, donors))


def test_fill_falls_back_to_blocks_when_large_group_limit_is_exceeded(
    spark, gappy, monkeypatch
):
    monkeypatch.setattr(fill, "MAX_LISTED_GROUPS", 1)
    fill_sources = (FillSource.LATER, FillSource.EARLIER)
    filled_df = fill_within_groups(
        packed(spark, gappy),
        ["text", "number"],
        "key",
        "place",
        fill_sources,
        long_group_rows=50,
    )
    assert_imputed_equal(
        filled_df, impute_with_pandas(gappy, fill_sources)[["text", "number"]]
    )


@pytest.mark.parametrize("stretch", [1, 10**12])
def test_forward_fill_table_crosses_groups_and_empty_blocks(spark, gappy, stretch):
    df = packed(spark, gappy.assign(place=gappy["place"] * stretch))
    options = {"long_group_rows": 50, "block_bits": 6}
    filled_df = forward_fill_table(df, ["text", "number", "pair"], "place", **options)
    assert_imputed_equal(filled_df, gappy[COLUMNS].ffill())


@pytest.mark.parametrize(
    ("scattered", "long_group_rows", "block_bits"),
    [(True, 1000, 4), (False, 50, 5), (True, 50, 7)],
)
def test_single_shuffle_fill_matches_sequential_backfill_and_forward_fill(
    spark, gappy, scattered, long_group_rows, block_bits
):
    # Unless scattered, each small group's rows are clustered, so most groups fit in one block.
    pdf = gappy.assign(
        key=gappy.key.where(scattered | (gappy.key < 0), gappy.index // 9)
    )
    options = {"long_group_rows": long_group_rows, "block_bits": block_bits}
    columns = ["text", "number", "pair"]
    filled_df = backfill_then_forward_fill(
        packed(spark, pdf), columns, "key", "place", **options
    )
    assert_imputed_equal(filled_df, impute_with_pandas(pdf, [FillSource.LATER]).ffill())


def test_group_filter_pushdown_preserves_results(spark, gappy):
    fill_sources = [FillSource.LATER]
    columns = ["text", "number", "pair"]
    passthrough_summary = GroupSummary(
        needed=F.max("key") != -1,
        of_rows=lambda df: df,
        of_runs=lambda runs: runs.filled(
            columns, fill_sources, np.arange(len(runs.rows))
        ),
    )
    options = {"summary": passthrough_summary, "long_group_rows": 50}
    filled_df = fill_within_groups(
        packed(spark, gappy), columns, "key", "place", fill_sources, **options
    )
    assert_imputed_equal(
        filled_df, impute_with_pandas(gappy, fill_sources)[gappy["key"] != -1]
    )


def test_only_fill_with_carry_imputes_across_visits(spark, tmp_path):
    values = [1.0, None, None, made_up.NAN, None, 5.0]
    rows = [
        made_up.sheet_row(row_no, row_no // 2, albumin_median=v)
        for row_no, v in enumerate(values)
    ]
    made_up.write_table(tmp_path, "visit_windows", rows)
    sheet_df = read_sheet(spark, tmp_path)

    def collect_albumin(filled_df):
        return [row.measures[0] for row in sorted(filled_df.collect())]

    assert collect_albumin(fill_from_own_visit(sheet_df)) == [1, 1, None, None, 5, 5]
    assert collect_albumin(fill_with_carry(sheet_df)) == [1, 1, 1, 1, 5, 5]


def test_validate_cohort_rejects_missing_values_and_early_icu_admissions(
    spark, tmp_path
):
    rows = [made_up.sheet_row(1, 1, icu=1), made_up.sheet_row(2, 2, urea_max=None)]
    made_up.write_table(
        tmp_path, "visit_windows", [*rows, made_up.sheet_row(3, 3, htn=None)]
    )
    sheet_df = read_sheet(spark, tmp_path)
    with pytest.raises(CohortError, match="2 incomplete and 1 early"):
        validate_cohort(pack_measures(sheet_df), sheet_df)


def test_cohort_matches_sql_for_long_and_short_visits(spark, odd_dir):
    cohort_df = build_cohort_from_packed(
        pack_measures(read_sheet(spark, odd_dir)), long_visit_rows=50
    )
    assert_tables_equal(cohort_df, run_sql(FIRST_WINDOW_COHORT, odd_dir))


def test_skewed_visit_with_large_summary_is_filled_across_blocks(spark, odd_dir):
    sheet_df = pack_measures(read_sheet(spark, odd_dir), keep_nan=True)
    options = {"long_group_rows": 50, "block_bits": 6}
    filled_df = backfill_then_forward_fill(
        sheet_df, ["measures"], VISIT, "row_no", **options
    )
    assert_tables_equal(filled_df, run_sql(FILL_ACROSS_VISITS, odd_dir))


@pytest.mark.parametrize("fill_sheet", [fill_from_own_visit, fill_with_carry])
def test_partition_count_is_capped_at_streamed_shuffle_limit(
    spark, odd_dir, monkeypatch, fill_sheet
):
    sheet_df = read_sheet(spark, odd_dir)
    expected = fill_sheet(sheet_df).toArrow()
    n_tasks = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(fill, "BUNDLE_ROWS", max(sheet_df.count() // (4 * n_tasks), 1))
    monkeypatch.setattr(fill, "STREAMED_SHUFFLE_TASKS", n_tasks)
    filled_df = fill_sheet(sheet_df)
    assert filled_df.rdd.getNumPartitions() <= n_tasks
    assert_tables_equal(filled_df, expected)
