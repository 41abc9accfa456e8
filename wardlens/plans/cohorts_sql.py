"""Reference SQL queries for the jobs in :mod:`wardlens.plans.cohorts`."""

from wardlens.plans.sheet_sql import (
    CROSS_VISIT_FILL_CTE,
    WITHIN_VISIT_FILL_CTE,
    PACKED_COHORT_ROW,
    SHEET_CTE,
    cells,
)
from wardlens.schema import MEASURES, VISIT

_STAGE_TABLES = {
    ("within", "raw"): "sheet",
    ("within", "complete"): "filled_complete",
    ("within", "not_early"): "filled_not_early",
    ("within", "cohort"): "cohort",
    ("carried", "raw"): "sheet",
    ("carried", "complete"): "carried_complete",
    ("carried", "not_early"): "carried_not_early",
    ("carried", "cohort"): "carried_cohort",
}

FIRST_WINDOW_COHORT = (
    f"WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE} SELECT {PACKED_COHORT_ROW} FROM cohort"
)

CARRIED_FILL_COHORT = f"WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE} SELECT {PACKED_COHORT_ROW} FROM carried_cohort"

ICU_ANYTIME_LABEL = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}
    SELECT row_no, {VISIT}, time_window, icu, icu_anytime FROM filled_not_early"""

COHORT_ATTRITION = (
    f"WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {CROSS_VISIT_FILL_CTE}"
    + " UNION ALL ".join(f"""
    SELECT '{rule}' AS fill_rule, '{stage}' AS stage, count(*) AS n_rows,
           count(DISTINCT {VISIT}) AS n_visits,
           count(DISTINCT {VISIT}) FILTER (icu = 1) AS n_icu_visits
    FROM {table}""" for (rule, stage), table in _STAGE_TABLES.items())
)

COHORT_OUTCOME_LEAK_AUDIT = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE},
    sources AS (
        SELECT column_name, value, cohort.icu, raw.icu = 1 AS in_icu, time_window
        FROM {cells("sheet", MEASURES, f"row_no, {VISIT}, time_window, icu")} raw
        JOIN cohort USING ({VISIT})
        WHERE value IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {VISIT}, column_no
            ORDER BY raw.row_no < cohort.row_no, abs(raw.row_no::HUGEINT - cohort.row_no)) = 1),
    figures AS (
        SELECT column_name, icu, count(*) AS n,
               count(*) FILTER (time_window = '0-2') AS n_first_window,
               count(*) FILTER (time_window <> '0-2' AND NOT in_icu) AS n_other_window,
               count(*) FILTER (in_icu) AS n_in_icu,
               avg(value) FILTER (in_icu) AS inside, avg(value) FILTER (NOT in_icu) AS outside
        FROM sources GROUP BY ALL)
    SELECT * EXCLUDE (inside, outside), if(abs(inside) < 1e-9, 0, inside) AS mean_in_icu,
           if(abs(outside) < 1e-9, 0, outside) AS mean_outside_icu
    FROM figures"""
