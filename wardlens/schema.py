"""Column names, column roles and declared schemas of the input tables.

The observation sheet has several rows per hospital visit, normally one per time window. Code
selects columns by the roles below and never by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_NO = "row_no"
VISIT = "patient_visit_identifier"
AGE_BAND = "age_percentil"
WINDOW = "time_window"
LABEL = "icu"
MESSAGE_ID = "message_id"
RECORDED_AT = "recorded_at"

# Array column that holds all of a row's measures during shuffles.
PACKED_MEASURES = "measures"

# Hours since admission, in order.
WINDOWS = ("0-2", "2-4", "4-6", "6-12", "ABOVE_12")
FIRST_WINDOW = WINDOWS[0]

# Age bands from youngest to oldest.
AGE_BANDS = (
    "10th",
    "20th",
    "30th",
    "40th",
    "50th",
    "60th",
    "70th",
    "80th",
    "90th",
    "Above 90th",
)

DISEASE_GROUPS = tuple(f"disease_grouping_{number}" for number in range(1, 7))
HISTORY_FLAGS = (*DISEASE_GROUPS, "htn", "immunocompromised", "other")
FLAGS = ("age_above65", "gender", *HISTORY_FLAGS)
PATIENT_COLUMNS = ("age_above65", AGE_BAND, "gender", *HISTORY_FLAGS)

# Laboratory tests and vital signs. Order and spelling match the source sheet.
LABS = tuple("""
    albumin be_arterial be_venous bic_arterial bic_venous billirubin blast calcium creatinin dimer
    ffa ggt glucose hematocrite hemoglobin inr lactate leukocytes linfocitos neutrophiles
    p02_arterial p02_venous pc02_arterial pc02_venous pcr ph_arterial ph_venous platelets potassium
    sat02_arterial sat02_venous sodium tgo tgp ttpa urea
    """.split())
VITALS = (
    "bloodpressure_diastolic",
    "bloodpressure_sistolic",
    "heart_rate",
    "oxygen_saturation",
    "respiratory_rate",
    "temperature",
)
LAB_STATISTICS = ("median", "mean", "min", "max", "diff")
VITAL_STATISTICS = (*LAB_STATISTICS, "diff_rel")

MEASURES = (
    *(f"{lab}_{statistic}" for lab in LABS for statistic in LAB_STATISTICS),
    *(f"{vital}_{statistic}" for vital in VITALS for statistic in VITAL_STATISTICS),
)
SHEET_COLUMNS = (VISIT, *PATIENT_COLUMNS, *MEASURES, WINDOW, LABEL)
NUMERIC_COLUMNS = (*FLAGS, *MEASURES, LABEL)

SHEET_FIELDS = (
    StructField(VISIT, LongType()),
    *(
        StructField(name, StringType() if name == AGE_BAND else IntegerType())
        for name in PATIENT_COLUMNS
    ),
    *(StructField(name, DoubleType()) for name in MEASURES),
    StructField(WINDOW, StringType()),
    StructField(LABEL, IntegerType()),
)

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "visit_windows": StructType([StructField(ROW_NO, LongType()), *SHEET_FIELDS]),
    "window_feed": StructType(
        [
            StructField(MESSAGE_ID, LongType()),
            StructField(RECORDED_AT, TimestampNTZType()),
            *SHEET_FIELDS,
        ]
    ),
    "export_lines": "line_id bigint, file_name string, line_text string",
    "run_predictions": (
        "run_id bigint, case_id bigint, split string, label int, prediction int, score double, "
        "scored_at timestamp_ntz"
    ),
    "model_runs": (
        "run_id bigint, study string, scheme string, model string, feature_set string, "
        "round_no int, params struct<max_depth: int, max_features: int>, remark string"
    ),
    "feature_lists": "list_name string, column_name string",
}
