"""Tests for header-based CSV loading, using synthetic files from Python's CSV writer."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pandas as pd
from pyspark.sql.functions import col

from tests import made_up
from wardlens.plans.ingest import load_sheets_by_header
from wardlens.runtime import create_lookup_table
from wardlens.schema import AGE_BAND, SHEET_COLUMNS, TABLE_SCHEMAS, VISIT
from wardlens.sources.headed import split_record
from wardlens.sources.tables import read_sheet


def written(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_split_record_round_trips_valid_csv_and_returns_null_if_malformed(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a,,"" é😀\\\n', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    records.append(['"', "x," * 100_000, *["y"] * 50_000])
    expected = {written(fields, n % 2): fields for n, fields in enumerate(records)}
    expected |= dict.fromkeys(
        ['a"b', '"a', 'a,"b""', '"a"b', '"a" ,b', ' "a"', '"', 'a,b"']
    )
    lines_df = create_lookup_table(spark, zip(expected), "line string")
    assert (
        dict(lines_df.select("line", split_record(col("line"))).collect()) == expected
    )


def test_merges_files_in_any_column_order_and_quarantines_invalid_lines(
    spark, tmp_path
):
    rng = random.Random(1)
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "out"
    rows = [
        made_up.sheet_row(
            row_no, row_no // 3, pcr_mean=rng.random(), urea_max=None, htn=row_no % 2
        )
        | {AGE_BAND: rng.choice(["10th", 'over "90", or so', None])}
        for row_no in range(1, 31)
    ]
    (input_dir / "ward 2").mkdir(parents=True)
    for file_index, file_name in enumerate(["B.csv", "a.csv", "ward 2/a.csv"]):
        columns = rng.sample([*SHEET_COLUMNS, "note", "note"], len(SHEET_COLUMNS) + 2)
        header = [
            f" {c.upper().replace('_', ' ')}".replace("TIME WINDOW", "Window")
            for c in columns
        ]
        records = [
            [row.get(c, 'a "b", c') for c in columns]
            for row in rows[10 * file_index :][:10]
        ]
        lines = [written(fields, file_index % 2) for fields in (header, *records)]
        extra_lines = [
            "",
            written(columns, csv.QUOTE_ALL),
            lines[1] + ",",
            lines[1] + '"',
        ]
        (input_dir / file_name).write_text(
            "\r\n".join(["  ", *lines[:4], *extra_lines, *lines[4:]]), "utf-8-sig"
        )
    (input_dir / "lacking.csv").write_text(",".join(SHEET_COLUMNS[1:]) + "\n1,2")
    (input_dir / "twice.csv").write_text(",".join([*SHEET_COLUMNS, "window"]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")

    status_counts_df = (
        load_sheets_by_header(session, tmp_path, output_dir, input_dir)
        .groupBy("status")
        .count()
    )
    assert dict(status_counts_df.collect()) == {
        "accepted": 30,
        "malformed": 6,
        "no_header": 3,
    }
    assert read_sheet(spark, output_dir).toArrow().sort_by("row_no").to_pylist() == rows
    output_df = spark.read.parquet(str(output_dir / "visit_windows.parquet"))
    assert output_df.schema == TABLE_SCHEMAS["visit_windows"]

    quarantine = pd.read_parquet(output_dir / "quarantine").query(
        "reason == 'malformed'"
    )
    assert (
        set(quarantine.line_id) == {8, 9}
        and quarantine.line_text.str.endswith((",", '"')).all()
    )
    header_issues = {
        Path(row.file_name).name: (
            *row.missing_columns,
            *row.repeated_columns,
            row.n_ignored,
        )
        for row in pd.read_parquet(output_dir / "headers").itertuples()
    }
    assert header_issues["a.csv"] == (2,) and header_issues["lacking.csv"] == (VISIT, 0)
    assert header_issues["twice.csv"] == ("time_window", 0)
