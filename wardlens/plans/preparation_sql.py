"""Reference SQL for :mod:`wardlens.plans.preparation`. Assumes both outcome classes are present."""

from wardlens.plans.recipes_sql import (
    FULL_STUDY_SETS_CTE,
    ONE_HOT_SETS_CTE,
    REDUCTION_CTE,
)
from wardlens.plans.sheet_sql import (
    CROSS_VISIT_FILL_CTE,
    WITHIN_VISIT_FILL_CTE,
    SHEET_CTE,
    format_each,
    listing,
)
from wardlens.schema import DISEASE_GROUPS, MEASURES, VISIT


def _class_means_sql(feature_sets_cte: str, *set_names: str) -> str:
    return f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {feature_sets_cte}
    SELECT feature_set, column_name AS feature, count(*) AS n_rows,
           avg(value) FILTER (icu = 0) AS mean_icu_0, avg(value) FILTER (icu = 1) AS mean_icu_1
    FROM set_cells WHERE column_name <> 'icu' AND feature_set IN ({format_each("'{0}'", set_names)})
    GROUP BY ALL"""


FIVE_FEATURE_SETS = _class_means_sql(
    FULL_STUDY_SETS_CTE, "uncorrelated", "median", "clinical", "mean_diff", "mean"
)

ONEHOT_FEATURE_SETS = _class_means_sql(
    ONE_HOT_SETS_CTE, "uncorrelated", "median", "clinical"
)

CURATED_CUT_SETS = _class_means_sql(FULL_STUDY_SETS_CTE, "median_cut", "separating")

REDUCED_FEATURE_TABLE = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE}, {REDUCTION_CTE}
    SELECT {VISIT}, column_name AS feature, value FROM reduced"""

REDUCTION_STAGE_SHAPES = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE}, {REDUCTION_CTE}
    SELECT 0 AS stage_no, 'raw' AS stage, count(*) AS n_rows, 231 AS n_columns, 0 AS n_changed
    FROM sheet
    UNION ALL SELECT 1, 'complete', count(*), 231, 0 FROM carried_complete
    UNION ALL SELECT 2, 'not_early', count(*), 231, 0 FROM carried_not_early
    UNION ALL SELECT 3, 'cohort', count(*), 231, 0 FROM carried_cohort
    UNION ALL SELECT 4, 'mean_only', count(*), 63, 168 FROM carried_cohort
    UNION ALL SELECT 5, 'clinical', count(*), 19, 216 FROM carried_cohort
    UNION ALL SELECT 6, 'joined', count(*), 68, 5 FROM carried_cohort
    UNION ALL SELECT 7, 'trimmed', count(*), 66, 2 FROM carried_cohort
    UNION ALL SELECT 8, 'candidates', count(*), 63, 3 FROM carried_cohort
    UNION ALL SELECT 9, 'reduced', (SELECT count(*) FROM carried_cohort), count(*)::INT,
                     63 - count(*)::INT FROM kept"""

REDUCTION_COLUMN_CHANGES = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE}, {REDUCTION_CTE}
    SELECT 4 AS stage_no, 'mean_only' AS stage, column_name, 'dropped' AS change
    FROM {listing(MEASURES)} WHERE regexp_matches(column_name, '_(min|max|median|diff)$')
    UNION ALL SELECT 6, 'joined', unnest([
        'bloodpressure_arterial_mean', 'respiratory_rate_max', 'gaso', 'oxygen_saturation_min',
        'heart_rate_max']), 'added'
    UNION ALL SELECT 6, 'joined', unnest([
        'icu', 'time_window', 'age_above65', 'gender', 'htn', {format_each("'{0}'", DISEASE_GROUPS)},
        'pcr_mean', 'creatinin_mean']), 'repeated'
    UNION ALL SELECT 7, 'trimmed', unnest(['time_window', 'gaso']), 'dropped'
    UNION ALL SELECT 8, 'candidates', unnest(['{VISIT}', 'hematocrite_mean', 'leukocytes_mean']),
                     'dropped'
    UNION ALL SELECT 9, 'reduced', column_name, 'dropped'
              FROM strongest WHERE max_abs_pearson > 0.81"""

COMBINED_FEATURE_TABLE = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {CROSS_VISIT_FILL_CTE}, {ONE_HOT_SETS_CTE}, {REDUCTION_CTE}
    SELECT {VISIT}, column_name AS feature,
           CASE WHEN r.column_no IS NULL THEN 'left' WHEN l.column_no IS NULL THEN 'right'
                ELSE 'both' END AS side,
           coalesce(l.value, r.value) AS value
    FROM median_cut l FULL JOIN reduced r USING ({VISIT}, column_name)
    WHERE {VISIT} IN (SELECT {VISIT} FROM cohort INTERSECT SELECT {VISIT} FROM carried_cohort)"""
