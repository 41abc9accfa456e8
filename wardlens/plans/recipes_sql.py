"""The feature recipes of :mod:`wardlens.plans.recipes` as common table expressions."""

from wardlens.plans.recipes import (
    CLINICAL_FEATURES,
    NON_DISCRIMINATIVE_MEDIANS,
    ONE_HOT_COLUMNS,
    REDUCED_CANDIDATES,
    DISCRIMINATIVE_MEDIANS,
)
from wardlens.plans.sheet_sql import cells, format_each, listing, pearson_subquery
from wardlens.schema import (
    AGE_BANDS,
    HISTORY_FLAGS,
    MEASURES,
    NUMERIC_COLUMNS,
    VISIT,
    VITALS,
)

_VISIT_AND_LABEL = f"{VISIT}, icu"


def _feature_set_cells_cte(candidates_sql: str) -> str:
    """Build the CTEs for ``set_cells``, which has one row per feature set, visit and feature."""
    return f"""
    base AS MATERIALIZED (
        SELECT *, column_name IN ({format_each("'{0}'", MEASURES)}) AS is_measure FROM {candidates_sql}
        QUALIFY count(DISTINCT value) OVER (PARTITION BY column_no) > 1),
    strong AS (SELECT * FROM {pearson_subquery("base", VISIT)} WHERE abs(pearson) > 0.90),
    median_set AS (
        SELECT * FROM base
        WHERE NOT (is_measure AND regexp_matches(column_name, '_max|_min|_mean'))),
    median_cut AS (
        SELECT * FROM median_set WHERE column_name NOT IN ({format_each("'{0}'", NON_DISCRIMINATIVE_MEDIANS)})),
    set_cells AS (
        SELECT 'median' AS feature_set, * FROM median_set
        UNION ALL SELECT 'median_cut', * FROM median_cut
        UNION ALL SELECT 'separating', * FROM median_cut
            WHERE NOT regexp_matches(column_name, '^({"|".join(VITALS)})_diff|_median$')
               OR column_name IN ({format_each("'{0}'", DISCRIMINATIVE_MEDIANS)})
        UNION ALL SELECT 'mean_diff', * FROM base
            WHERE NOT regexp_matches(column_name, '_max|_min|_median')
        UNION ALL SELECT 'mean', * FROM base
            WHERE NOT regexp_matches(column_name, '_max|_min|_median|_diff')
        UNION ALL SELECT 'uncorrelated', * FROM base
            WHERE column_name NOT IN (
                SELECT earlier_column FROM strong
                WHERE later_column NOT IN (SELECT earlier_column FROM strong))
        UNION ALL SELECT 'clinical', *, NULL
            FROM {cells("cohort", CLINICAL_FEATURES, _VISIT_AND_LABEL)})"""


FULL_STUDY_SETS_CTE = _feature_set_cells_cte(
    cells("cohort", NUMERIC_COLUMNS, _VISIT_AND_LABEL)
)

ONE_HOT_SETS_CTE = f"""
    categories AS {cells("cohort", ONE_HOT_COLUMNS, _VISIT_AND_LABEL, "VARCHAR")},
    levels AS (
        SELECT column_name, value AS level,
               row_number() OVER (ORDER BY column_no, value) AS level_no
        FROM categories GROUP BY column_name, column_no, value),
    encoded AS (
        SELECT * FROM {cells("cohort", (*HISTORY_FLAGS, *MEASURES), _VISIT_AND_LABEL)}
        UNION ALL SELECT {_VISIT_AND_LABEL}, column_name || '_' || level, 1000 + level_no,
                         (value = level)::INT
            FROM categories JOIN levels USING (column_name)
        UNION ALL SELECT {_VISIT_AND_LABEL}, 'icu', 1000000, icu FROM cohort),
    {_feature_set_cells_cte("encoded")}"""

REDUCTION_CTE = f"""
    ranked AS (
        SELECT * REPLACE (
            list_position([{format_each("'{0}'", AGE_BANDS)}], age_percentil) - 1 AS age_percentil)
        FROM carried_cohort),
    candidates AS MATERIALIZED {cells("ranked", REDUCED_CANDIDATES)},
    candidate_pairs AS {pearson_subquery("candidates", VISIT)},
    strongest AS (
        SELECT column_name, max(abs(pearson)) AS max_abs_pearson
        FROM {listing(REDUCED_CANDIDATES)} LEFT JOIN candidate_pairs ON column_name = later_column
        GROUP BY ALL),
    kept AS (SELECT column_name FROM strongest WHERE NOT coalesce(max_abs_pearson > 0.81, false)),
    reduced AS (SELECT * FROM candidates JOIN kept USING (column_name))"""
