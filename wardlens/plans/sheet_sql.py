"""Shared fragments of the reference SQL that defines the jobs' expected results.

The ``*_sql`` modules target DuckDB and query views named after the input tables. They implement
the definitions directly, without optimising for scale, and the tests compare job output against
them. Each CTE fragment here is a list of common table expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from wardlens.schema import (
    FLAGS,
    MEASURES,
    NUMERIC_COLUMNS,
    PATIENT_COLUMNS,
    SHEET_COLUMNS,
    VISIT,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def listing(columns: Iterable[str]) -> str:
    """Build a subquery listing each ``column_name`` with its one-based ``column_no``."""
    rows = ", ".join(
        f"('{name}', {position})" for position, name in enumerate(columns, start=1)
    )
    return f"(SELECT * FROM (VALUES {rows}) AS listed(column_name, column_no))"


def cells(
    table: str,
    columns: Iterable[str],
    id_columns: str = VISIT,
    value_type: str = "DOUBLE",
) -> str:
    """Build an unpivot subquery with ``id_columns``, ``column_name``, ``column_no`` and ``value``."""
    columns = list(columns)
    return f"""(
        SELECT {id_columns},
               unnest([{format_each("'{0}'", columns)}]) AS column_name,
               unnest(range(1, {len(columns) + 1})) AS column_no,
               unnest([{format_each("{0}::" + value_type, columns)}]) AS value
        FROM {table})"""


def pearson_subquery(long_table: str, join_key: str) -> str:
    """Build a subquery of pairwise Pearson correlations over ``cells`` output, null where undefined."""
    return f"""(
        SELECT a.column_name AS earlier_column, b.column_name AS later_column,
               b.column_no AS later_no, count(*) AS n,
               CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                    THEN corr(a.value, b.value) END AS pearson
        FROM {long_table} a JOIN {long_table} b ON a.{join_key} = b.{join_key} AND a.column_no < b.column_no
        WHERE a.value IS NOT NULL AND b.value IS NOT NULL
        GROUP BY ALL)"""


def box_plot_subquery(table: str, group_keys: str) -> str:
    """Build a subquery with the box plot statistics of ``value`` per group."""
    return f"""(
        WITH marked AS (
            SELECT *, greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
            FROM {table} JOIN (SELECT {group_keys}, {QUARTILES} FROM {table} GROUP BY ALL) USING ({group_keys}))
        SELECT {group_keys}, count(*) AS n, q1, median, q3,
               least(q1, min(value) FILTER (NOT is_outlier)) AS whisker_low,
               greatest(q3, max(value) FILTER (NOT is_outlier)) AS whisker_high,
               count(*) FILTER (is_outlier) AS n_outliers
        FROM marked GROUP BY {group_keys}, q1, median, q3)"""


def _cohort_ctes(filled_cte: str, cohort_cte: str) -> str:
    return f"""
    {filled_cte}_complete AS (
        SELECT * FROM {filled_cte}
        WHERE {format_each("{0} IS NOT NULL", PATIENT_COLUMNS, " AND ")}
          AND list_count({MEASURE_LIST}) = {len(MEASURES)}),
    {filled_cte}_not_early AS (
        SELECT *, max(icu) OVER (PARTITION BY {VISIT}) AS icu_anytime
        FROM {filled_cte}_complete
        WHERE {VISIT} NOT IN (
            SELECT {VISIT} FROM {filled_cte}_complete WHERE time_window = '0-2' AND icu = 1)),
    {cohort_cte} AS MATERIALIZED (
        SELECT * EXCLUDE (time_window, icu, icu_anytime), icu_anytime AS icu,
               (bloodpressure_sistolic_mean + 2 * bloodpressure_diastolic_mean) / 3
                   AS bloodpressure_arterial_mean
        FROM {filled_cte}_not_early WHERE time_window = '0-2'
        QUALIFY row_number() OVER (PARTITION BY {VISIT} ORDER BY row_no) = 1)"""


QUARTILES = "quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3"
PATIENT_COLUMNS_SQL = ", ".join(PATIENT_COLUMNS)
MEASURE_LIST = f"[{', '.join(MEASURES)}]"
NAN_AS_NULL = format_each("if(isnan({0}), NULL, {0}) AS {0}", MEASURES)
PACKED_ROW = (
    f"{VISIT}, {PATIENT_COLUMNS_SQL}, {MEASURE_LIST} AS measures, time_window, icu"
)
PACKED_COHORT_ROW = (
    f"row_no, {VISIT}, {PATIENT_COLUMNS_SQL}, {MEASURE_LIST} AS measures, icu"
)

_NEXT_NON_NULL = "first_value({0} IGNORE NULLS) OVER later"
_PREVIOUS_NON_NULL = "last_value({0} IGNORE NULLS) OVER earlier"
_NEXT_OR_PREVIOUS = f"coalesce({_NEXT_NON_NULL}, {_PREVIOUS_NON_NULL})"
_VISIT_WINDOW_SPEC = f"PARTITION BY {VISIT} ORDER BY row_no"
_FOLLOWING_ROWS_WINDOW = (
    f"later AS ({_VISIT_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
)

SHEET_CTE = f"sheet AS (SELECT * REPLACE ({NAN_AS_NULL}) FROM visit_windows)"
FEED_CTE = f"feed AS (SELECT DISTINCT ON (message_id) * REPLACE ({NAN_AS_NULL}) FROM window_feed)"

WITHIN_VISIT_FILL_CTE = f"""
    filled AS MATERIALIZED (
        SELECT * REPLACE ({format_each(_NEXT_OR_PREVIOUS + " AS {0}", (*PATIENT_COLUMNS, *MEASURES))})
        FROM sheet
        WINDOW {_FOLLOWING_ROWS_WINDOW}, earlier AS ({_VISIT_WINDOW_SPEC})),
    {_cohort_ctes("filled", "cohort")}"""

CROSS_VISIT_FILL_CTE = f"""
    from_later AS (
        SELECT * REPLACE ({format_each(_NEXT_NON_NULL + " AS {0}", MEASURES)}) FROM sheet WINDOW {_FOLLOWING_ROWS_WINDOW}),
    carried AS MATERIALIZED (
        SELECT * REPLACE ({format_each(_PREVIOUS_NON_NULL + " AS {0}", MEASURES)})
        FROM from_later WINDOW earlier AS (ORDER BY row_no)),
    {_cohort_ctes("carried", "carried_cohort")}"""

SHEET_CELLS_CTE = f"""
    sheet_cells AS (
        SELECT *, count(value) OVER (PARTITION BY {VISIT}, column_no) = 0 AS never_measured
        FROM {cells("sheet", SHEET_COLUMNS, f"row_no, {VISIT}, time_window", "VARCHAR")})"""

NON_CONSTANT_CELLS_CTE = f"""
    varying AS MATERIALIZED (
        SELECT * FROM {cells("cohort", NUMERIC_COLUMNS, f"{VISIT}, icu")}
        QUALIFY count(DISTINCT value) OVER (PARTITION BY column_no) > 1)"""

MEDIAN_SET_CELLS_CTE = f"""
    {NON_CONSTANT_CELLS_CTE},
    median_set AS (
        SELECT * FROM varying
        WHERE column_name IN ({format_each("'{0}'", FLAGS)})
           OR regexp_matches(column_name, '_(median|diff|diff_rel)$'))"""
