"""Reference SQL queries for the jobs in :mod:`wardlens.plans.cleaning`."""

from wardlens.plans.sheet_sql import (
    CROSS_VISIT_FILL_CTE,
    WITHIN_VISIT_FILL_CTE,
    PACKED_ROW,
    SHEET_CTE,
    SHEET_CELLS_CTE,
    cells,
    format_each,
    listing,
)
from wardlens.schema import MEASURES, PATIENT_COLUMNS, SHEET_COLUMNS, VISIT

_MISSING_COLUMNS_SELECT = f"""
    SELECT row_no, {VISIT}, time_window, count(*)::INT AS n_missing,
           string_agg(column_name, ',' ORDER BY column_no) AS missing_columns
    FROM sheet_cells"""

FILL_WITHIN_VISIT = (
    f"WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE} SELECT row_no, {PACKED_ROW} FROM filled"
)

FILL_ACROSS_VISITS = (
    f"WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE} SELECT row_no, {PACKED_ROW} FROM carried"
)

FILL_SOURCE_AUDIT = f"""
    WITH {SHEET_CTE},
    kinds AS (
        SELECT *, CASE WHEN value IS NOT NULL THEN 'present'
                       WHEN count(value) OVER (visit ORDER BY row_no DESC) > 0 THEN 'later'
                       WHEN count(value) OVER visit > 0 THEN 'earlier'
                       ELSE 'never' END AS kind
        FROM {cells("sheet", MEASURES, f"row_no, {VISIT}")}
        WINDOW visit AS (PARTITION BY {VISIT}, column_no)),
    donors AS (
        SELECT *, last_value(CASE WHEN kind IN ('present', 'later') THEN {VISIT} END IGNORE NULLS)
                      OVER (PARTITION BY column_no ORDER BY row_no) AS donor
        FROM kinds)
    SELECT column_name,
           count(*) FILTER (kind = 'present') AS n_present,
           count(*) FILTER (kind = 'later') AS n_from_later,
           count(*) FILTER (kind = 'earlier') AS n_from_earlier,
           count(*) FILTER (kind = 'never') AS n_never_measured,
           count(*) FILTER (donor <> {VISIT}) AS n_borrowed
    FROM {listing(MEASURES)} LEFT JOIN donors USING (column_name) GROUP BY ALL"""

CARRIED_FILL_GAPS = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE},
    counts AS (
        SELECT column_name,
               count(*) FILTER (raw.value IS NULL AND done.value IS NOT NULL) AS n_filled,
               count(*) FILTER (done.value IS NULL) AS n_still_missing
        FROM {cells("sheet", SHEET_COLUMNS, "row_no, time_window", "VARCHAR")} raw
        JOIN {cells("carried", SHEET_COLUMNS, "row_no", "VARCHAR")} done USING (row_no, column_name)
        WHERE time_window = '0-2' GROUP BY ALL)
    SELECT column_name, column_no, coalesce(n_filled, 0) AS n_filled,
           coalesce(n_still_missing, 0) AS n_still_missing,
           (SELECT count(*) FROM sheet WHERE time_window = '0-2') AS n_first_window_rows,
           (SELECT count(*) FROM carried_complete WHERE time_window = '0-2') AS n_complete_rows
    FROM {listing(SHEET_COLUMNS)} LEFT JOIN counts USING (column_name)"""

INCOMPLETE_ROWS_AFTER_FILL = f"""
    WITH {SHEET_CTE}, {SHEET_CELLS_CTE} {_MISSING_COLUMNS_SELECT} WHERE never_measured GROUP BY ALL"""

ROWS_MISSING_PATIENT_DETAILS = f"""
    WITH {SHEET_CTE}, {SHEET_CELLS_CTE} {_MISSING_COLUMNS_SELECT}
    WHERE value IS NULL AND column_name IN ({format_each("'{0}'", PATIENT_COLUMNS)}) GROUP BY ALL"""

BLOOD_GAS_MEASURED_FLAG = f"""
    WITH {SHEET_CTE}
    SELECT row_no, {VISIT}, time_window,
           last_value(p02_arterial_mean IGNORE NULLS) OVER so_far AS last_p02,
           (count(p02_arterial_mean) OVER so_far > 0)::INT AS gaso
    FROM sheet WINDOW so_far AS (PARTITION BY {VISIT} ORDER BY row_no)"""
