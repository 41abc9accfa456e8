"""Reference SQL queries for the jobs in :mod:`wardlens.plans.features`.

The queries assume that both outcome classes are present.
"""

from wardlens.plans.recipes_sql import FULL_STUDY_SETS_CTE, REDUCTION_CTE
from wardlens.plans.sheet_sql import (
    CROSS_VISIT_FILL_CTE,
    MEDIAN_SET_CELLS_CTE,
    WITHIN_VISIT_FILL_CTE,
    PATIENT_COLUMNS_SQL,
    SHEET_CTE,
    cells,
    format_each,
    listing,
)
from wardlens.schema import (
    AGE_BANDS,
    DISEASE_GROUPS,
    HISTORY_FLAGS,
    MEASURES,
    NUMERIC_COLUMNS,
    VISIT,
    VITALS,
)

_MEAN_COLUMNS = [
    name
    for name in MEASURES
    if name.endswith(("_mean", "_diff_rel"))
    and name not in ("hematocrite_mean", "leukocytes_mean")
]
_ENCODED_COLUMNS = ("gender", "age_percentil", "age_above65")
_PROFILE_COLUMNS = (
    f"{', '.join(HISTORY_FLAGS)}, {format_each('{0}_diff_rel', VITALS)}, icu"
)

JOINED_FEATURE_TABLE = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE}, {REDUCTION_CTE}
    SELECT {VISIT}, {PATIENT_COLUMNS_SQL}, [{", ".join(_MEAN_COLUMNS)}] AS measures, icu, bloodpressure_arterial_mean,
           respiratory_rate_max, oxygen_saturation_min, heart_rate_max
    FROM ranked"""

CLINICAL_FEATURES = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}
    SELECT {VISIT}, age_above65, gender, bloodpressure_arterial_mean, respiratory_rate_max, htn,
           p02_arterial_mean, {", ".join(DISEASE_GROUPS)}, 1 AS gaso, oxygen_saturation_min,
           heart_rate_max, pcr_mean, creatinin_mean,
           neutrophiles_mean / nullif(linfocitos_mean, 0) AS neutrophil_lymphocyte_ratio, icu
    FROM cohort"""

FEATURE_VECTORS = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {MEDIAN_SET_CELLS_CTE}
    SELECT {VISIT}, list(value ORDER BY column_no) AS features, icu::DOUBLE AS label
    FROM median_set GROUP BY ALL"""

CONSTANT_COLUMNS = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE},
    counts AS (
        SELECT column_name, count(DISTINCT value) AS n_distinct
        FROM {listing(NUMERIC_COLUMNS)}
        LEFT JOIN {cells("cohort", NUMERIC_COLUMNS)} USING (column_name)
        GROUP BY ALL
        UNION ALL SELECT 'age_percentil', count(DISTINCT age_percentil) FROM cohort)
    SELECT *, n_distinct = 1 AS is_constant FROM counts"""

ORDINAL_AGE_ENCODING = f"""
    SELECT row_no, age_percentil,
           list_position([{format_each("'{0}'", AGE_BANDS)}], age_percentil) - 1 AS age_rank,
           age_percentil IS NOT NULL AND age_rank IS NULL AS is_unknown
    FROM visit_windows"""

ONEHOT_ENCODING = f"""
    WITH points AS {cells("visit_windows", _ENCODED_COLUMNS, "row_no", "VARCHAR")},
    levels AS (SELECT DISTINCT column_no, value AS level FROM points WHERE value IS NOT NULL)
    SELECT row_no,
           list((value IS NOT DISTINCT FROM level)::INT ORDER BY column_no, level) AS indicators,
           coalesce(list(column_name || '_' || level ORDER BY column_no) FILTER (value = level), [])
               AS active_names
    FROM points JOIN levels USING (column_no) GROUP BY ALL"""

NATURAL_JOIN_PROFILES = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {CROSS_VISIT_FILL_CTE}
    SELECT {_PROFILE_COLUMNS}, left_visit, right_visit, n_left, n_right
    FROM (SELECT {_PROFILE_COLUMNS}, min({VISIT}) AS left_visit, count(*) AS n_left
          FROM cohort GROUP BY ALL)
    NATURAL JOIN (SELECT {_PROFILE_COLUMNS}, min({VISIT}) AS right_visit, count(*) AS n_right
                  FROM carried_cohort GROUP BY ALL)"""

FINAL_COLUMN_COMPARISON = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {CROSS_VISIT_FILL_CTE}, {FULL_STUDY_SETS_CTE}, {REDUCTION_CTE},
    members AS (
        SELECT feature_set, column_name FROM set_cells WHERE feature_set IN ('mean', 'median_cut')
        UNION SELECT unnest(['mean', 'median_cut']), 'icu'
        UNION SELECT 'reduced', column_name FROM kept)
    SELECT column_name, bool_or(feature_set = 'mean') AS in_mean,
           bool_or(feature_set = 'median_cut') AS in_median_cut,
           bool_or(feature_set = 'reduced') AS in_reduced
    FROM members GROUP BY ALL"""
