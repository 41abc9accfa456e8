"""Test physical plan properties that matter at scale but go unnoticed on small data."""

from __future__ import annotations

import re

import pytest

from wardlens.operators.ranking import running_totals
from wardlens.plans import (
    cleaning,
    cohorts,
    features,
    ingest,
    models,
    profiling,
    run_logs,
)
from wardlens.sources import workspace


@pytest.fixture
def final_plan(spark, medium_dir, capsys):
    def explain(job) -> str:
        result = job(spark, medium_dir)
        result.collect()
        capsys.readouterr()
        result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def get_scanned_columns(plan: str) -> list[list[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [re.findall(r"(\w+)#", columns) for columns in scans]


def get_shuffle_row_counts(node, column: str) -> list[int]:
    """Return the row count written by each executed shuffle whose schema includes ``column``."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_row_counts(node.executedPlan(), column)
    if node_type.endswith("QueryStageExec"):
        return get_shuffle_row_counts(node.plan(), column)
    children = map(node.children().apply, range(node.children().size()))
    row_counts = [
        n_rows for child in children for n_rows in get_shuffle_row_counts(child, column)
    ]
    if node_type == "ShuffleExchangeExec" and column in list(
        node.schema().fieldNames()
    ):
        row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def test_narrow_jobs_prune_columns_and_run_in_jvm(final_plan):
    encoding_plan = final_plan(features.ordinal_age_encoding)
    assert get_scanned_columns(encoding_plan) == [["row_no", "age_percentil"]]
    assert "Exchange" not in encoding_plan
    flag_plan = final_plan(cleaning.blood_gas_measured_flag)
    assert [len(columns) for columns in get_scanned_columns(flag_plan)] == [4]
    assert "Arrow" not in flag_plan


def test_confusion_matrix_uses_filter_pushdown_and_partial_aggregation(final_plan):
    plan = final_plan(run_logs.confusion_matrix_cells)
    assert "PushedFilters: [In(label, [0,1]), In(prediction, [0,1])]" in plan
    assert plan.index("Exchange") < plan.index("partial_count")


def test_carried_fill_cohort_scans_once_and_reuses_exchange(final_plan):
    plan = final_plan(cohorts.carried_fill_cohort)
    assert len(get_scanned_columns(plan)) == 1
    assert "ReusedExchange" in plan


def test_fill_across_visits_shuffles_wide_rows_once(spark, medium_dir):
    filled_df = cleaning.fill_across_visits(spark, medium_dir)
    n_rows = len(filled_df.collect())
    *summary_counts, full_count = sorted(
        get_shuffle_row_counts(
            filled_df._jdf.queryExecution().executedPlan(), "measures"
        )
    )
    assert full_count == n_rows
    assert max(summary_counts) < n_rows / 10


def test_running_totals_shuffle_input_once(spark, monkeypatch):
    monkeypatch.setattr("wardlens.operators.ranking.checkpoint", lambda df: df)
    input_df = spark.range(20_000).selectExpr(
        "least(id % 9, 3) AS key", "id", "id % 7 AS n"
    )
    totals_df = running_totals(input_df, ["key"], ["id"], ["n"])
    assert len(totals_df.collect()) == 20_000
    *subtotal_counts, full_count = sorted(
        get_shuffle_row_counts(totals_df._jdf.queryExecution().executedPlan(), "key")
    )
    assert 20_000 < full_count < 20_020 and sum(subtotal_counts) < 1000


def test_missing_value_profiling_aggregates_bitmasks_before_shuffle(final_plan):
    plan = final_plan(profiling.outcome_balance)
    assert len(get_scanned_columns(plan)) == 1
    assert plan.rindex("Exchange") < plan.index("partial_bit_or")


@pytest.mark.parametrize(
    "job", [profiling.approx_distinct_counts, profiling.approx_quartiles_by_outcome]
)
def test_sketches_are_merged_by_part_and_then_by_column(final_plan, job):
    plan = final_plan(job)
    assert "SinglePartition" not in plan
    partition_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert "column_no" in partition_keys[0] and "_part" in partition_keys[1]


def test_cohort_of_short_visits_requires_one_shuffle(final_plan):
    assert final_plan(features.clinical_features).count("Exchange") == 1


@pytest.mark.parametrize(
    "job", [ingest.load_sheets_by_header, ingest.sheet_files_to_cohort]
)
def test_loaded_rows_are_never_broadcast(spark, odd_dir, monkeypatch, job):
    written_dfs = []
    original_write = workspace.write_checked

    def record_and_write(df, *args):
        written_dfs.append(df)
        original_write(df, *args)

    monkeypatch.setattr(workspace, "write_checked", record_and_write)
    result = job(spark, odd_dir)
    assert len(written_dfs) == 4
    for df in (*written_dfs, result):
        assert (
            "BroadcastExchange"
            not in df._jdf.queryExecution().executedPlan().toString()
        )


def test_new_visits_are_shuffled_once_without_map_side_sort(spark, odd_dir):
    df = models._new_visit_rows(spark, odd_dir)
    assert df.collect()
    executed_plan = df._jdf.queryExecution().executedPlan()
    assert len(get_shuffle_row_counts(executed_plan, "urea_max")) == 1
    map_side_plan = (
        executed_plan.toString().partition("FileScan")[0].rpartition("- Exchange")[2]
    )
    assert "Sort" not in map_side_plan
