"""Reference SQL queries for the jobs in :mod:`wardlens.plans.column_lists`."""

from wardlens.plans.sheet_sql import SHEET_CTE, SHEET_CELLS_CTE, listing
from wardlens.schema import SHEET_COLUMNS

FEATURE_LIST_OVERLAP = """
    WITH lists AS (
        SELECT list_name, list_distinct(list(column_name)) AS names
        FROM feature_lists GROUP BY ALL),
    pairs AS (
        SELECT a.list_name AS left_list, b.list_name AS right_list, a.names AS left_names,
               b.names AS right_names, unnest(list_distinct(a.names || b.names)) AS column_name
        FROM lists a JOIN lists b ON a.list_name < b.list_name),
    flagged AS (
        SELECT left_list, right_list, column_name,
               list_contains(left_names, column_name) AS in_left,
               list_contains(right_names, column_name) AS in_right
        FROM pairs)
    SELECT *, count(*) FILTER (in_left <> in_right) OVER (PARTITION BY left_list, right_list)
                  AS n_different
    FROM flagged"""

FEATURE_LIST_EXTRACTS = f"""
    WITH {SHEET_CTE}, {SHEET_CELLS_CTE},
    entries AS (
        SELECT DISTINCT * FROM feature_lists
        LEFT JOIN {listing(SHEET_COLUMNS)} USING (column_name)),
    lists AS (
        SELECT list_name,
               coalesce(string_agg(column_name, ',' ORDER BY column_name)
                        FILTER (column_no IS NOT NULL), '') AS known_columns,
               count(column_name) - count(column_no) AS n_unknown
        FROM entries GROUP BY ALL),
    complete AS (
        SELECT list_name, row_no, list(if(value = '-0.0', '0.0', value) ORDER BY column_name) AS cut
        FROM entries JOIN sheet_cells USING (column_name)
        GROUP BY ALL HAVING count(value) = count(*))
    SELECT list_name, known_columns, n_unknown, count(cut) AS n_complete_rows,
           count(DISTINCT cut) AS n_distinct_rows
    FROM lists LEFT JOIN complete USING (list_name) GROUP BY ALL"""
