"""Reference SQL for the job in :mod:`wardlens.plans.publishing`."""

from wardlens.plans.sheet_sql import (
    FEED_CTE,
    WITHIN_VISIT_FILL_CTE,
    SHEET_CTE,
    format_each,
)
from wardlens.schema import MEASURES, PATIENT_COLUMNS, VISIT

COHORT_VERSION_CHANGES = f"""
    WITH original AS (WITH {SHEET_CTE} FROM sheet), {FEED_CTE},
    newest AS (
        SELECT DISTINCT ON ({VISIT}, time_window) *
        FROM feed ORDER BY recorded_at DESC, message_id DESC),
    corrected AS MATERIALIZED (
        SELECT * FROM original ANTI JOIN newest USING ({VISIT}, time_window)
        UNION ALL BY NAME
        SELECT row_no, newest.* FROM original JOIN newest USING ({VISIT}, time_window)
        UNION ALL BY NAME
        SELECT (SELECT coalesce(max(row_no), 0) FROM original)
                   + row_number() OVER (ORDER BY recorded_at, message_id) AS row_no, *
        FROM newest ANTI JOIN original USING ({VISIT}, time_window)),
    was AS (WITH sheet AS (FROM original), {WITHIN_VISIT_FILL_CTE} FROM cohort),
    now AS (WITH sheet AS (FROM corrected), {WITHIN_VISIT_FILL_CTE} FROM cohort),
    compared AS (
        SELECT {VISIT}, was.icu AS old_icu, now.icu AS new_icu,
               list_sum([{format_each("(was.{0} <> now.{0})::INT", (*PATIENT_COLUMNS, *MEASURES))}])::INT
                   AS n_changed_cells
        FROM was FULL JOIN now USING ({VISIT}))
    SELECT {VISIT},
           CASE WHEN old_icu IS NULL THEN 'added'
                WHEN new_icu IS NULL THEN 'withdrawn'
                WHEN old_icu <> new_icu OR n_changed_cells > 0 THEN 'revised'
                ELSE 'unchanged' END AS change,
           old_icu, new_icu, n_changed_cells
    FROM compared"""
