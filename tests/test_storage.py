"""Test that writes are atomic and idempotent, and never mix results from different inputs."""

from __future__ import annotations

from datetime import timedelta
from types import SimpleNamespace

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests import made_up
from tests.support import assert_tables_equal, run_sql
from wardlens import runtime
from wardlens.__main__ import main
from wardlens.functions.names import (
    filter_by_substring,
    filter_by_suffix,
    decode_name,
    encode_name,
)
from wardlens.operators.reshape import pack_measures
from wardlens.plans import column_lists, ingest, ingest_sql
from wardlens.schema import MEASURES, SHEET_COLUMNS, VISIT
from wardlens.sources.spreadsheet import read_sheet_csv
from wardlens.sources.tables import read_sheet
from wardlens.sources.workspace import Workspace


def test_failed_or_rejected_write_leaves_no_table(spark, tmp_path):
    def reject(_):
        raise ValueError("rejected")

    workspace = Workspace(spark, tmp_path)
    with pytest.raises(PySparkException):
        workspace.table(
            "result", lambda: spark.range(9).selectExpr("1 / (id - 8) AS x")
        )
    with pytest.raises(ValueError, match="rejected"):
        workspace.table("result", lambda: spark.range(9), check=reject)
    assert not workspace.has("result")
    assert workspace.table("result", lambda: spark.range(3)).count() == 3
    assert Workspace(spark, tmp_path).table("result", pytest.fail).count() == 3


def test_workspace_rejects_resume_with_different_input_or_settings(
    spark, odd_dir, small_dir, tmp_path
):
    workspace = Workspace(spark, tmp_path).tied_to(odd_dir).tied_to(odd_dir)
    with pytest.raises(ValueError, match="other input"):
        workspace.tied_to(small_dir)
    with pytest.raises(ValueError, match="other settings"):
        workspace.tied_to_settings(5, None).tied_to_settings(5, None).tied_to_settings(
            5, 100
        )


def test_output_defaults_to_shared_dir_which_must_be_configured_on_cluster(spark):
    shared_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert Workspace.open(spark, "job", None).root.startswith(f"{shared_dir}/job-")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 things"):
        runtime.collect_at_most(spark.range(3), 2, "things")


def test_incremental_load_appends_only_new_lines(spark, tmp_path):
    lines = made_up.make_edge_case_export_lines()
    output_dir = tmp_path / "out"
    made_up.write_table(tmp_path, "export_lines", lines[:20])
    ingest.load_observation_export(spark, tmp_path, output_dir)
    made_up.write_table(tmp_path, "export_lines", lines[20:], first=1)
    loaded_df = ingest.load_observation_export(spark, tmp_path, output_dir)
    assert_tables_equal(
        loaded_df, run_sql(ingest_sql.LOAD_OBSERVATION_EXPORT, tmp_path)
    )

    report = run_sql(ingest_sql.EXPORT_VALIDATION_REPORT, tmp_path).to_pandas()
    expected = (
        report.groupby("status").n_lines.sum().drop(["blank", "header"]).to_dict()
    )
    accepted, quarantined = (
        pd.read_parquet(output_dir / name) for name in ("observations", "quarantine")
    )
    assert set(MEASURES) < set(accepted)
    assert {"accepted": len(accepted), **quarantined.reason.value_counts()} == expected


def test_feed_merge_is_incremental_and_idempotent(spark, tmp_path):
    def make_message(message_id, visit, hours):
        metadata = {
            "message_id": message_id,
            "recorded_at": made_up.START_TIME + timedelta(hours=hours),
        }
        return made_up.sheet_row(0, visit, albumin_median=float(message_id), **metadata)

    def merge():
        merged_df = ingest.merge_feed_into_observations(
            spark, tmp_path, tmp_path / "out"
        )
        return {
            row[VISIT]: (row.measures[0], row.merge_action)
            for row in merged_df.collect()
        }

    made_up.write_table(
        tmp_path, "visit_windows", [made_up.sheet_row(n, n) for n in (1, 2)]
    )
    made_up.write_table(
        tmp_path, "window_feed", [make_message(10, 2, 5), make_message(11, 3, 5)]
    )
    merge()
    made_up.write_table(
        tmp_path,
        "window_feed",
        [make_message(12, 2, 1), make_message(13, 3, 5)],
        first=1,
    )
    assert merge() == {1: (0, "kept"), 2: (10, "updated"), 3: (13, "inserted")}
    assert len(pd.read_parquet(tmp_path / "out/observations")) == 5


def test_writes_one_extract_per_feature_list(spark, odd_dir, tmp_path):
    for row in column_lists.feature_list_extracts(spark, odd_dir, tmp_path).collect():
        if row.known_columns:
            extract = pd.read_parquet(
                tmp_path / column_lists.extract_table_name(row.list_name)
            )
            assert (",".join(extract), len(extract)) == (
                row.known_columns,
                row.n_distinct_rows,
            )


@settings(derandomize=True, database=None, deadline=None)
@given(st.text())
def test_encoded_names_round_trip_and_use_safe_characters(text):
    name = encode_name(text)
    assert decode_name(name) == text
    assert set(name) <= set("abcdefghijklmnopqrstuvwxyz0123456789_%")


def test_substring_filter_matches_more_names_than_suffix_filter():
    names = ["pulse_diff", "pulse_diff_rel", "pulse_mean"]
    assert filter_by_substring(names, ["_diff"]) == names[:2]
    assert filter_by_suffix(names, ["_diff"]) == names[:1]


def test_read_sheet_csv_maps_columns_by_header_and_preserves_row_order(
    spark, small_dir, tmp_path
):
    sheet = pd.read_parquet(f"{small_dir}/visit_windows.parquet").sort_values("row_no")
    export = sheet[sorted(SHEET_COLUMNS)].rename(columns={"time_window": "window"})
    export.columns = export.columns.str.upper().str.replace("_GROUPING_", " GROUPING ")
    export.to_csv(tmp_path / "sheet.csv", index=False)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")

    def collect_in_order(df):
        return (
            pack_measures(df)
            .toArrow()
            .sort_by("row_no")
            .drop_columns("row_no")
            .to_pylist()
        )

    actual = read_sheet_csv(session, str(tmp_path / "sheet.csv"))
    assert collect_in_order(actual) == collect_in_order(read_sheet(spark, small_dir))


def test_cli_runs_job_with_options(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("wardlens.command_line.build_session", lambda: spark)
    main(
        [
            "first_rows_preview",
            "--data",
            small_dir,
            "--rows",
            "3",
            "--result",
            f"{tmp_path}/top",
        ]
    )
    assert len(pd.read_parquet(tmp_path / "top")) == 3
