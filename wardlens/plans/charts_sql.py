"""Plain SQL equivalents of the jobs in :mod:`wardlens.plans.charts`."""

from wardlens.plans.sheet_sql import (
    CROSS_VISIT_FILL_CTE,
    WITHIN_VISIT_FILL_CTE,
    QUARTILES,
    SHEET_CTE,
    NON_CONSTANT_CELLS_CTE,
    box_plot_subquery,
    cells,
    format_each,
)
from wardlens.schema import AGE_BANDS, DISEASE_GROUPS, MEASURES, PATIENT_COLUMNS, VISIT

_GAP_COLUMNS = ("q1_gap", "median_gap", "q3_gap", "iqr")
_ENTRY_FLAGS = ("age_above65", "gender", "immunocompromised", *DISEASE_GROUPS)
_ENTRIES_CTE = f"""
    entries AS (
        SELECT {VISIT}, CASE WHEN icu = 1 THEN 'icu' ELSE 'no_icu' END AS entry_group, row_no,
               age_above65, age_percentil, gender, immunocompromised, respiratory_rate_median,
               {", ".join(DISEASE_GROUPS)}
        FROM filled_complete
        WINDOW visit AS (PARTITION BY {VISIT})
        QUALIFY row_no = coalesce(min(row_no) FILTER (icu = 1) OVER visit,
                                  min(row_no) OVER visit))"""

CATEGORY_SHARES = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE},
    counts AS (
        SELECT column_name, value AS category, count(*) AS n
        FROM {cells("carried_cohort", (*PATIENT_COLUMNS, "icu"), value_type="VARCHAR")}
        GROUP BY ALL)
    SELECT *, n / (SELECT count(*) FROM carried_cohort) AS share,
           (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category))::INT AS place
    FROM counts"""

CENTER_STATISTICS = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE},
    points AS (
        SELECT *, count(*) OVER (PARTITION BY column_no, value) AS copies
        FROM {cells("carried_cohort", MEASURES)})
    SELECT column_name, avg(value) AS mean, median(value) AS median,
           first(value ORDER BY copies DESC, value) AS mode_value, max(copies) AS mode_count
    FROM points GROUP BY ALL"""

MEASURE_HISTOGRAMS = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE},
    points AS {cells("carried_cohort", MEASURES)},
    ranges AS (
        SELECT column_name, min(value) - 0.5 * (min(value) = max(value))::INT AS range_min,
               max(value) + 0.5 * (min(value) = max(value))::INT AS range_max
        FROM points GROUP BY ALL),
    bins AS (
        SELECT *, unnest([0, 1, 2, 3, 4]) AS bin_no, (range_max - range_min) / 5 AS width
        FROM ranges)
    SELECT column_name, bin_no, range_min, range_max,
           count(*) FILTER (value > range_min + bin_no * width - 1e-9
               AND (bin_no = 4 OR value <= range_min + (bin_no + 1) * width - 1e-9)) AS n
    FROM bins JOIN points USING (column_name) GROUP BY ALL"""

BOX_STATISTICS_BY_OUTCOME = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, points AS {cells("cohort", MEASURES, "icu")}
    SELECT * FROM {box_plot_subquery("points", "column_name, icu")}"""

OUTCOME_QUARTILE_GAPS = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, points AS {cells("cohort", MEASURES, "icu")},
    classes AS (SELECT column_name, icu, {QUARTILES} FROM points GROUP BY ALL),
    pooled AS (SELECT column_name, {QUARTILES} FROM points GROUP BY ALL),
    gaps AS (
        SELECT column_name, a.q1 - b.q1 AS q1_gap, a.median - b.median AS median_gap,
               a.q3 - b.q3 AS q3_gap, pooled.q3 - pooled.q1 AS iqr
        FROM classes a JOIN classes b USING (column_name) JOIN pooled USING (column_name)
        WHERE a.icu = 1 AND b.icu = 0),
    snapped AS (
        SELECT column_name, {format_each("if(abs({0}) < 1e-9, 0, {0}) AS {0}", _GAP_COLUMNS)}
        FROM gaps)
    SELECT *, greatest(abs(q1_gap), abs(median_gap), abs(q3_gap)) / nullif(iqr, 0) AS separation
    FROM snapped"""

JARQUE_BERA_SCREEN = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {NON_CONSTANT_CELLS_CTE},
    centred AS (
        SELECT column_name, value - avg(value) OVER (PARTITION BY column_no) AS d
        FROM varying WHERE regexp_matches(column_name, '_median|_mean|_diff'))
    SELECT column_name, count(*) AS n, avg(d ** 3) / avg(d ** 2) ** 1.5 AS skewness,
           avg(d ** 4) / avg(d ** 2) ** 2 - 3 AS excess_kurtosis,
           n / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS jb,
           exp(-jb / 2) > 0.005 AS looks_normal
    FROM centred GROUP BY column_name"""

ENTRY_COMPARISON_ROWS = (
    f"WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {_ENTRIES_CTE} SELECT * FROM entries"
)

ENTRY_RESPIRATORY_BOX = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {_ENTRIES_CTE},
    points AS (SELECT entry_group, respiratory_rate_median AS value FROM entries)
    SELECT * FROM {box_plot_subquery("points", "entry_group")}"""

ENTRY_CATEGORY_COUNTS = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {_ENTRIES_CTE},
    categories AS (
        SELECT 'age_percentil' AS column_name, unnest([{format_each("'{0}'", AGE_BANDS)}]) AS value,
               unnest(range(10)) AS category_no
        UNION ALL SELECT unnest([{format_each("'{0}'", _ENTRY_FLAGS)}]), range::VARCHAR, range
        FROM range(2)),
    bars AS (SELECT unnest(['icu', 'no_icu']) AS entry_group, * FROM categories),
    points AS {cells("entries", ("age_percentil", *_ENTRY_FLAGS), "entry_group", "VARCHAR")}
    SELECT entry_group, column_name, value AS category, category_no::INT AS category_no,
           count(column_no) AS n
    FROM bars LEFT JOIN points USING (entry_group, column_name, value) GROUP BY ALL"""
