"""Reference SQL queries for the closed-form jobs in :mod:`wardlens.plans.experiments`."""

from wardlens.plans.sheet_sql import (
    MEDIAN_SET_CELLS_CTE,
    WITHIN_VISIT_FILL_CTE,
    SHEET_CTE,
)
from wardlens.schema import VISIT

_WITH_ACCURACY = (
    "SELECT *, avg((prediction = icu)::INT) OVER () AS accuracy FROM predicted"
)

LEAVE_ONE_OUT_NEIGHBOURS = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {MEDIAN_SET_CELLS_CTE},
    vectors AS (
        SELECT {VISIT} AS id, icu, list(value ORDER BY column_no) AS x
        FROM median_set GROUP BY ALL),
    nearest AS (
        SELECT a.id, a.icu, b.icu AS vote FROM vectors a JOIN vectors b ON a.id <> b.id
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY list_distance(a.x, b.x), b.id) <= 5),
    predicted AS (
        SELECT id AS {VISIT}, icu, avg(vote) AS score, (avg(vote) > 0.5)::INT AS prediction
        FROM nearest GROUP BY ALL)
    {_WITH_ACCURACY}"""

LEAVE_ONE_OUT_NAIVE_BAYES = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {MEDIAN_SET_CELLS_CTE},
    others AS (
        SELECT a.{VISIT}, a.icu, a.value AS own, column_no, b.icu AS class, b.value
        FROM median_set a JOIN median_set b USING (column_no) WHERE a.{VISIT} <> b.{VISIT}),
    moments AS MATERIALIZED (
        SELECT {VISIT}, icu, own, column_no, class, count(*) AS n,
               if(min(value) = max(value), min(value), avg(value)) AS mean,
               var_pop(value) AS variance
        FROM others GROUP BY {VISIT}, icu, own, column_no, ROLLUP (class)),
    smoothed AS (
        SELECT *, variance + 1e-9 * max(variance) FILTER (class IS NULL) OVER (PARTITION BY {VISIT})
                      AS spread
        FROM moments),
    evidence AS (
        SELECT {VISIT}, icu, sum((2 * class - 1) * ln(n)) AS prior,
               sum((1 - 2 * class) * (ln(spread) + (own - mean) ** 2 / spread)) / 2 AS weight
        FROM smoothed WHERE class IS NOT NULL GROUP BY {VISIT}, icu, column_no),
    predicted AS (
        SELECT {VISIT}, icu, max(prior) + sum(weight) AS log_odds, (log_odds > 0)::INT AS prediction
        FROM evidence
        WHERE (SELECT least(count(*) FILTER (icu = 0), count(*) FILTER (icu = 1)) FROM cohort) >= 2
        GROUP BY {VISIT}, icu)
    {_WITH_ACCURACY}"""
