"""Tests that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from tests import made_up
from tests.support import assert_tables_equal, run_sql
from wardlens.plans.cohorts_sql import FIRST_WINDOW_COHORT
from wardlens.runtime import run_concurrently
from wardlens.schema import VISIT
from wardlens.streaming import cohort, feed, feed_sql

SQL_BY_JOB = {
    feed.stream_window_upsert: feed_sql.CURRENT_WINDOWS,
    feed.stream_last_known_measures: feed_sql.LAST_KNOWN_MEASURES,
    feed.stream_icu_entries: feed_sql.ICU_ENTRIES,
    feed.stream_daily_missing_counts: feed_sql.DAILY_MISSING_COUNTS,
}


def write_input_batch(data_dir: Path, batch_id: int) -> None:
    """Append one of two interleaved halves of the feed messages and predictions."""
    made_up.write_table(
        data_dir,
        "window_feed",
        made_up.make_edge_case_feed()[batch_id::2],
        first=batch_id,
    )
    made_up.write_table(
        data_dir,
        "run_predictions",
        made_up.make_edge_case_predictions()[batch_id::2],
        first=batch_id,
    )


def test_restarted_streams_handle_late_and_duplicate_rows(spark, tmp_path):
    made_up.write_table(tmp_path, "model_runs", made_up.make_edge_case_runs())
    jobs = [
        partial(job, spark, tmp_path, tmp_path / job.__name__) for job in SQL_BY_JOB
    ]
    for batch_id in (0, 1):
        write_input_batch(tmp_path, batch_id)
        tables = run_concurrently(spark, jobs)
    for table, sql in zip(tables, SQL_BY_JOB.values()):
        assert_tables_equal(table, run_sql(sql, tmp_path))


def test_late_rows_insert_update_and_delete_cohort_visits(spark, tmp_path):
    row = made_up.sheet_row

    def process_batch(batch_id, rows):
        made_up.write_table(tmp_path, "visit_windows", rows, first=batch_id)
        visits = cohort.stream_first_window_cohort(
            spark, tmp_path, tmp_path / "out"
        ).collect()
        return {
            visit[VISIT]: (visit.row_no, visit.measures[0], visit.icu)
            for visit in visits
        }

    first = [
        row(10, 1),
        row(20, 2, albumin_median=None),
        row(30, 3, albumin_median=None),
        row(39, 3, "6-12", albumin_median=9.0),
        row(45, 4),
        row(50, 5),
        row(60, 6, icu=1),
    ]
    second = [
        row(11, 1, icu=1),
        row(21, 2, "2-4", icu=1, albumin_median=2.0),
        row(35, 3, "2-4", albumin_median=5.0),
        row(41, 4, albumin_median=4.0),
        row(59, 6),
    ]
    assert process_batch(0, first) == {
        1: (10, 0, 0),
        3: (30, 9, 0),
        4: (45, 0, 0),
        5: (50, 0, 0),
    }
    assert process_batch(1, second) == {
        2: (20, 2, 1),
        3: (30, 5, 0),
        4: (41, 4, 0),
        5: (50, 0, 0),
    }


def test_prunes_skewed_visit_history_and_skips_unaffected_visits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cohort, "LONG_VISIT_ROWS", 20)
    run_stream = partial(
        cohort.stream_first_window_cohort, spark, tmp_path, tmp_path / "out"
    )
    sheet = made_up.make_edge_case_sheet()
    unrelated_row = made_up.sheet_row(-(10**12), 5000)
    made_up.write_table(tmp_path, "visit_windows", [unrelated_row])
    run_stream()
    # No later batch touches this visit, so corrupting its history files must have no effect.
    for part_file in (tmp_path / "out/arrived").rglob("*.parquet"):
        part_file.write_bytes(b"")
    for batch_id in range(4):
        made_up.write_table(
            tmp_path, "visit_windows", sheet[3 - batch_id :: 4], first=1 + batch_id
        )
        cohort_df = run_stream()
    assert_tables_equal(cohort_df, run_sql(FIRST_WINDOW_COHORT, tmp_path))
    assert cohort_df.where(f"{VISIT} = {made_up.SKEWED_VISIT_ID}").count() == 1
    retained_ids = pd.read_parquet(max((tmp_path / "out/arrived").glob("batch-*")))[
        VISIT
    ]
    n_skewed_rows = sum(row[VISIT] == made_up.SKEWED_VISIT_ID for row in sheet)
    assert (retained_ids == made_up.SKEWED_VISIT_ID).sum() < 0.4 * n_skewed_rows
