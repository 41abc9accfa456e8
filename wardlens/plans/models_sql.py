"""Reference SQL for the results of :mod:`wardlens.plans.models` that SQL can express."""

from wardlens.plans.sheet_sql import (
    FEED_CTE,
    MEDIAN_SET_CELLS_CTE,
    WITHIN_VISIT_FILL_CTE,
    SHEET_CTE,
)
from wardlens.schema import VISIT

NAIVE_BAYES_FIT = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {MEDIAN_SET_CELLS_CTE},
    spreads AS (SELECT var_pop(value) AS variance FROM median_set GROUP BY column_no)
    SELECT column_name AS feature, icu, count(*) AS n,
           count(*) / (SELECT count(*) FROM cohort) AS prior, avg(value) AS mean,
           var_pop(value) + 1e-9 * (SELECT max(variance) FROM spreads) AS variance
    FROM median_set GROUP BY column_name, icu"""

NEW_VISITS = f"""
    WITH {FEED_CTE},
    newest AS (
        SELECT DISTINCT ON ({VISIT}, time_window) *
        FROM feed ANTI JOIN visit_windows USING ({VISIT})
        ORDER BY recorded_at DESC, message_id DESC),
    sheet AS (SELECT *, row_number() OVER (ORDER BY recorded_at, message_id) AS row_no FROM newest),
    {WITHIN_VISIT_FILL_CTE}
    SELECT * FROM cohort"""

NEW_VISIT_OUTCOMES = f"SELECT {VISIT}, icu FROM ({NEW_VISITS})"
