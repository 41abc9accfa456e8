"""Reference SQL for the exact (non-approximate) jobs in :mod:`wardlens.plans.profiling`."""

from wardlens.plans.sheet_sql import (
    WITHIN_VISIT_FILL_CTE,
    PACKED_ROW,
    SHEET_CTE,
    SHEET_CELLS_CTE,
    cells,
    listing,
)
from wardlens.schema import NUMERIC_COLUMNS, SHEET_COLUMNS, VISIT

TABLE_OVERVIEW = f"""
    WITH {SHEET_CTE}, {SHEET_CELLS_CTE}
    SELECT count(DISTINCT row_no) AS n_rows,
           {len(SHEET_COLUMNS)} AS n_columns,
           count(DISTINCT {VISIT}) AS n_visits,
           count(DISTINCT row_no) FILTER (time_window = '0-2') AS n_first_window_rows,
           (count(DISTINCT column_no) FILTER (value IS NULL))::INT AS n_columns_with_missing,
           n_columns - n_columns_with_missing AS n_columns_complete,
           count(DISTINCT row_no) FILTER (value IS NULL) AS n_incomplete_rows
    FROM sheet_cells"""

FIRST_ROWS_PREVIEW = (
    f"WITH {SHEET_CTE} SELECT row_no, {PACKED_ROW} FROM sheet ORDER BY row_no LIMIT 5"
)

MISSING_BY_COLUMN = f"""
    WITH {SHEET_CTE}, {SHEET_CELLS_CTE}
    SELECT column_name, column_no, column_name IN ('age_percentil', 'time_window') AS is_text,
           count(row_no) FILTER (value IS NULL) AS n_missing,
           count(row_no) FILTER (value IS NULL AND time_window = '0-2') AS n_missing_first_window,
           count(row_no) FILTER (never_measured) AS n_missing_after_fill
    FROM {listing(SHEET_COLUMNS)} LEFT JOIN sheet_cells USING (column_name, column_no)
    GROUP BY ALL"""

OUTCOME_BALANCE = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE},
    members AS (
        SELECT 'rows' AS population, icu, 1 AS weight FROM sheet
        UNION ALL SELECT 'visits', max(icu), 1 FROM filled_complete GROUP BY {VISIT}
        UNION ALL SELECT 'cohort', icu, 1 FROM cohort
        UNION ALL SELECT unnest(['rows', 'visits', 'cohort']), range::INT, 0 FROM range(2))
    SELECT population, icu, sum(weight)::BIGINT AS n,
           sum(weight) / nullif(sum(sum(weight)) OVER (PARTITION BY population), 0) AS share
    FROM members GROUP BY population, icu"""

WINDOW_OUTCOME_CROSSTAB = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}
    SELECT time_window, count(*) FILTER (icu = 0) AS icu_0, count(*) FILTER (icu = 1) AS icu_1
    FROM filled_not_early GROUP BY ALL"""

NUMERIC_SUMMARY = f"""
    WITH {SHEET_CTE}
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM {listing(NUMERIC_COLUMNS)} LEFT JOIN {cells("sheet", NUMERIC_COLUMNS)} USING (column_name)
    GROUP BY ALL"""
