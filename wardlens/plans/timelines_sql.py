"""Reference SQL for the parts of :mod:`wardlens.plans.timelines` that SQL can express."""

from wardlens.plans.recipes import RISK_FEATURES
from wardlens.plans.sheet_sql import SHEET_CTE, format_each
from wardlens.schema import VISIT, VITALS

_SMOOTHED_LEVEL = """list_reduce(
    list({0}_mean) FILTER ({0}_mean IS NOT NULL) OVER stay,
    lambda level, value: (level + value) / 2)"""

SMOOTHED_VITALS = f"""
    WITH {SHEET_CTE},
    numbered AS (
        SELECT *, row_number() OVER visit AS position, sum((icu = 1)::INT) OVER visit AS n_resets
        FROM sheet WINDOW visit AS (PARTITION BY {VISIT} ORDER BY row_no))
    SELECT row_no, {VISIT}, position, [{format_each(_SMOOTHED_LEVEL, VITALS)}] AS levels
    FROM numbered WHERE icu <> 1
    WINDOW stay AS (PARTITION BY {VISIT}, n_resets ORDER BY row_no)"""

STATES_AT_RISK = f"""
    WITH {SHEET_CTE},
    timed AS (
        SELECT *, list_position(['0-2', '2-4', '4-6', '6-12', 'ABOVE_12'], time_window) AS place
        FROM sheet WHERE place IS NOT NULL)
    SELECT {VISIT}, time_window, max(icu) OVER (PARTITION BY {VISIT}) AS label,
           [{format_each("last_value({0} IGNORE NULLS) OVER so_far", RISK_FEATURES)}] AS known
    FROM timed
    WINDOW so_far AS (PARTITION BY {VISIT} ORDER BY place, row_no)
    QUALIFY place < 5 AND max(icu) OVER so_far = 0
        AND row_no = max(row_no) OVER (PARTITION BY {VISIT}, place)"""
