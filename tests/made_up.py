"""Small synthetic test tables covering edge cases. All patients and values are fictitious."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.schema import (
    AGE_BAND,
    AGE_BANDS,
    FLAGS,
    LAB_STATISTICS,
    LABS,
    MEASURES,
    SHEET_COLUMNS,
    TABLE_SCHEMAS,
    VISIT,
    VITALS,
)

NAN = float("nan")
SKEWED_VISIT_ID = 999
WINDOWS = ("0-2", "2-4", "4-6", "6-12", "ABOVE_12")
MALFORMED_WINDOWS = ("0–2", "0-2 ", "above_12", "")
EDGE_CASE_AGE_BANDS = ("60TH", "above 90th", "não informado", "", "a.b `c` %41_max")
START_TIME = datetime(2024, 3, 1, 22)


def write_table(
    data_dir: Path, name: str, rows: Sequence[dict], files: int = 1, first: int = 0
) -> None:
    """Write rows to a table, round-robin across Parquet part files numbered from ``first``."""
    declared_schema = TABLE_SCHEMAS[name]
    schema = (
        StructType.fromDDL(declared_schema)
        if isinstance(declared_schema, str)
        else declared_schema
    )
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for part in range(files):
        table = pa.Table.from_pylist(rows[part::files], to_arrow_schema(schema))
        pq.write_table(
            table, data_dir / f"{name}.parquet" / f"part-{first + part}.parquet"
        )


def sheet_row(
    row_no: int, visit: int, window: str = "0-2", icu: int = 0, **cells
) -> dict:
    """Build a complete sheet row with zeroed flags and measures, overridden by ``cells``."""
    defaults = {
        **dict.fromkeys(FLAGS, 0),
        AGE_BAND: "10th",
        **dict.fromkeys(MEASURES, 0.0),
    }
    return {
        **defaults,
        "row_no": row_no,
        VISIT: visit,
        "time_window": window,
        "icu": icu,
        **cells,
    }


def make_edge_case_sheet(
    n_visits: int = 70, seed: int = 1, first_visit: int = -3
) -> list[dict]:
    """Generate a sheet with out-of-order rows, duplicates and irregular row numbers.

    The data is skewed: a third of the rows belong to one visit.
    """
    rng = random.Random(seed)
    rows = []
    for visit in range(first_visit, first_visit + n_visits):
        severity = rng.gauss(0, 1)
        patient = _random_patient(rng)
        missing_prefix = rng.choice([*LABS, "htn"]) if rng.random() < 0.1 else "nothing"
        admission_index = rng.randrange(5) if severity + rng.gauss(0, 0.5) > 0 else 9
        for window_index, window in enumerate(WINDOWS):
            window_label = (
                rng.choice(MALFORMED_WINDOWS) if rng.random() < 0.04 else window
            )
            in_icu = window_index >= admission_index and rng.random() < 0.9
            row = {VISIT: visit, "time_window": window_label, "icu": int(in_icu)}
            values = {**patient, **_random_measures(rng, severity)}
            row |= {
                name: None if name.startswith(missing_prefix) else value
                for name, value in values.items()
            }
            if rng.random() < 0.1:
                row[rng.choice([*FLAGS, AGE_BAND])] = None
            rows += [row] * rng.choices([0, 1, 2], [1, 16, 2])[0]
    for _ in range(len(rows) // 12):
        rows.insert(rng.randrange(len(rows)), rows.pop(rng.randrange(len(rows))))
    for _ in range(len(rows) // 2):
        window = rng.choice(WINDOWS)
        row = {
            VISIT: SKEWED_VISIT_ID,
            "time_window": window,
            "icu": int(window == "6-12"),
        }
        rows.insert(
            rng.randrange(9, len(rows)),
            {**row, **_random_patient(rng), **_random_measures(rng, 0)},
        )

    numbered_rows, row_no = [], -40
    for row in rows:
        row_no += rng.choices([1, 700, 1 << 40], [40, 5, 1])[0]
        # Null out one lab in the first visit, where there is no earlier row to forward-fill from.
        overrides = {"urea_max": None} if row[VISIT] == rows[0][VISIT] else {}
        numbered_rows.append({**row, **overrides, "row_no": row_no})
    rng.shuffle(numbered_rows)
    return numbered_rows


def make_edge_case_feed(seed: int = 2) -> list[dict]:
    """Generate messages for known and new visits, with timestamp ties, updates and redeliveries."""
    rng = random.Random(seed)
    messages = [
        {
            **row,
            "message_id": message_id,
            "recorded_at": START_TIME + timedelta(hours=rng.randrange(8) * 7),
        }
        for message_id, row in enumerate(make_edge_case_sheet(30, seed, first_visit=55))
    ]
    messages += rng.sample(messages, 25)
    rng.shuffle(messages)
    return messages


def make_edge_case_export_lines() -> list[dict]:
    """Generate valid CSV lines and lines that are deliberately corrupted in one field each."""

    def make_line(**overrides: str) -> str:
        row = {**sheet_row(0, 17, albumin_mean=-0.25), **overrides}
        return ",".join(str(row[name]) for name in SHEET_COLUMNS)

    numbers = (
        "",
        " NA ",
        "nan",
        "+1.5E-3",
        "007",
        "1e999",
        "-1e999",
        "1e-999",
        "9" * 400,
        "inf",
    )
    numbers += (
        ".5",
        "5.",
        "1d",
        "0x1p3",
        "1 2",
        "\t1",
        "1\n",
        "<0.1",
        "#DIV/0!",
        "１",
        '"1"',
        "1e",
    )
    identifiers = ("", "NaN", "-1", "1.0", "9" * 18, "9" * 19, " 012 ", "1\n")
    lines = [
        make_line(),
        make_line(),
        make_line() + ",",
        make_line()[:90],
        make_line().replace(",", ";"),
    ]
    lines += [None, "", "   ", "\t", make_line(urea_min="--1")]
    lines += [
        ",".join(SHEET_COLUMNS),
        " PATIENT_VISIT_IDENTIFIER ,x",
        "," * 230,
        "," * 20_000,
    ]
    lines += [make_line(temperature_diff_rel=text) for text in numbers]
    lines += [make_line(**{VISIT: text}) for text in identifiers]
    lines += [
        make_line(gender=text) for text in ("1.0", "0.0", "", "2", "1.00", "true")
    ]
    lines += [make_line(icu=text) for text in ("1.0", "na", "2", "1\r")]
    lines += [make_line(time_window=text) for text in (" 4-Feb ", "NA", "")]
    lines += [
        make_line(age_percentil=" 60TH "),
        make_line(**dict.fromkeys(MEASURES, "")),
    ]
    file_names = ("a.csv", "A.csv", "b/c.csv")
    records = [
        (100 - index, file_names[index % 3], text) for index, text in enumerate(lines)
    ]

    # Repeat the same lines with a header, and again with the columns reversed and quoted.
    lines_with_header = [
        " ",
        ",".join(SHEET_COLUMNS).replace("time_window", "WINDOW"),
        *lines,
    ]
    lines_with_header += [
        make_line(urea_min='"1,5"'),
        make_line(age_percentil='"a,""b"""'),
        make_line(gender='1"'),
    ]
    reversed_rows = (
        text.replace('"', '""').split(",")[::-1]
        for text in filter(None, lines_with_header[1:])
    )
    reversed_lines = [
        '"' + '","'.join([*fields, "remark"]) + '"' for fields in reversed_rows
    ]
    records += [
        (200 + index, "headed.csv", text)
        for index, text in enumerate(lines_with_header)
    ]
    records += [
        (400 + index, "Turned.csv", text) for index, text in enumerate(reversed_lines)
    ]
    return [dict(zip(("line_id", "file_name", "line_text"), row)) for row in records]


def make_edge_case_runs(seed: int = 3) -> list[dict]:
    """Generate runs of every scheme, with null feature sets and partial or out-of-range params."""
    rng = random.Random(seed)
    return [
        {
            "run_id": run_id,
            "study": rng.choice(["a", "A"]),
            "scheme": ("holdout", "kfold", "grid", "grid", "final")[run_id % 5],
            "model": rng.choice(["forest", "a classifier with a very long name"]),
            "feature_set": rng.choice(["median", None]),
            "round_no": rng.randrange(3),
            "params": rng.choice([None, *[_random_grid_point(rng)] * 9]),
        }
        for run_id in range(80)
    ]


def make_edge_case_predictions(seed: int = 4) -> list[dict]:
    """Generate predictions with key skew, unknown or single-class runs, ties and invalid values."""
    rng = random.Random(seed)
    rows = []
    for case_id in range(2400):
        run_id = 1 if case_id % 3 == 0 else rng.randrange(2, 84)
        label = (
            1 if run_id % 7 == 0 else rng.choices([0, 1, None, 2], [20, 20, 1, 1])[0]
        )
        score = round(rng.gauss(label or 0, 1), run_id % 3)
        rows.append(
            {
                "run_id": run_id,
                "case_id": case_id,
                "split": rng.choices(["train", "test", "Test"], [5, 9, 1])[0],
                "label": label,
                "prediction": rng.choices([int(score > 0.5), None, -1], [30, 1, 1])[0],
                "score": rng.choices(
                    [score, None, NAN, -0.0, float("inf")], [40, 1, 1, 1, 1]
                )[0],
                "scored_at": START_TIME + timedelta(minutes=rng.randrange(3000)),
            }
        )
    return rows + rows[:30]


def make_edge_case_column_lists() -> list[dict]:
    """Generate column lists with duplicates, nulls, unknown columns and path-unsafe list names."""
    column_lists = {
        "bedside": ["heart_rate_mean", "gender", "gender", "icu", "Gender", None],
        "Bedside": ["gender", "blast_diff", "time_window", " htn", "row_no"],
        "../up/" + "x" * 300: [VISIT, AGE_BAND],
        "": ["pcr_mean"],
        "unknown only": ["height"],
        "empty": [None],
        "empty too": [None, None],
    }
    return [
        {"list_name": name, "column_name": column}
        for name in column_lists
        for column in column_lists[name]
    ]


def _random_grid_point(rng: random.Random) -> dict:
    depths = [1, 2, 19, 25, None]
    feature_counts = [1, 3, 3, None]
    return {"max_depth": rng.choice(depths), "max_features": rng.choice(feature_counts)}


def _random_patient(rng: random.Random) -> dict:
    age_band = rng.choice(EDGE_CASE_AGE_BANDS if rng.random() < 0.25 else AGE_BANDS)
    return {
        **{flag: int(rng.random() < 0.3) for flag in FLAGS},
        "other": 1,
        AGE_BAND: age_band,
    }


def _random_measures(rng: random.Random, severity: float) -> dict:
    measures = {}
    for analyte in (*LABS, *VITALS):
        effect = severity / 3 if analyte in ("pcr", "respiratory_rate") else 0
        median = round(rng.gauss(effect, 0.2), 2)
        if analyte == "hemoglobin":
            # Derive hemoglobin from hematocrite, missing values included, to exercise
            # correlation pruning.
            for statistic in LAB_STATISTICS:
                hematocrite = measures[f"hematocrite_{statistic}"]
                measures[f"hemoglobin_{statistic}"] = (
                    None if hematocrite is None else median / 9 - hematocrite
                )
            continue
        spread = round(rng.random() / 3, 3) if analyte in (*VITALS, "glucose") else 0.0
        values = {"median": median, "mean": median + spread / 9, "min": median - spread}
        values |= {"max": median + spread, "diff": spread - 1}
        values["diff_rel"] = -1.0 if spread < 0.3 else spread
        missing_value = rng.choice([None, None, NAN]) if rng.random() < 0.3 else False
        for statistic, value in values.items():
            measures[f"{analyte}_{statistic}"] = (
                value if missing_value is False else missing_value
            )
    measures["blast_diff"] = rng.choice([0.0, -0.0])
    return {name: measures[name] for name in MEASURES}
