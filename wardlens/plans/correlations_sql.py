"""Reference SQL queries for the jobs in :mod:`wardlens.plans.correlations`."""

from collections.abc import Sequence

from wardlens.plans.correlations import BLOOD_COUNTS
from wardlens.plans.recipes import REDUCED_CANDIDATES
from wardlens.plans.recipes_sql import FULL_STUDY_SETS_CTE, REDUCTION_CTE
from wardlens.plans.sheet_sql import (
    CROSS_VISIT_FILL_CTE,
    WITHIN_VISIT_FILL_CTE,
    SHEET_CTE,
    box_plot_subquery,
    cells,
    listing,
    pearson_subquery,
)
from wardlens.schema import NUMERIC_COLUMNS, VISIT


def _upper_triangle_sql(pairs: str, columns: Sequence[str]) -> str:
    return f"""
    SELECT a.column_name AS earlier_column, b.column_name AS later_column, coalesce(n, 0) AS n,
           if(abs(pearson) < 1e-9, 0, pearson) AS pearson
    FROM {listing(columns)} a JOIN {listing(columns)} b ON a.column_no < b.column_no
    LEFT JOIN {pairs} p ON p.earlier_column = a.column_name AND p.later_column = b.column_name"""


def _redundant_pairs_sql(cells_table: str, join_key: str, threshold: float) -> str:
    return f"""
    alike AS (SELECT * FROM {pearson_subquery(cells_table, join_key)} WHERE abs(pearson) > {threshold})
    SELECT earlier_column, later_column, pearson
    FROM alike WHERE later_column NOT IN (SELECT earlier_column FROM alike)"""


CORRELATION_MATRIX = f"""
    WITH {SHEET_CTE}, points AS MATERIALIZED {cells("sheet", NUMERIC_COLUMNS, "row_no")}
    {_upper_triangle_sql(pearson_subquery("points", "row_no"), NUMERIC_COLUMNS)}"""

CORRELATED_PAIRS_REPORT = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE},
    points AS MATERIALIZED {cells("filled_complete", NUMERIC_COLUMNS, "row_no")},
    {_redundant_pairs_sql("points", "row_no", 0.95)}"""

MEDIAN_SET_CORRELATED_PAIRS = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {FULL_STUDY_SETS_CTE}, {_redundant_pairs_sql("median_set", VISIT, 0.90)}"""

CANDIDATE_CORRELATION_HEAT_MAP = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE}, {REDUCTION_CTE} {_upper_triangle_sql("candidate_pairs", REDUCED_CANDIDATES)}"""

BLOOD_COUNT_COMPARISON = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE}, points AS {cells("carried_cohort", BLOOD_COUNTS)},
    pairs AS (SELECT * FROM {pearson_subquery("points", VISIT)} WHERE pearson IS NOT NULL),
    both_ways AS (
        SELECT earlier_column AS column_name, later_column AS partner, pearson FROM pairs
        UNION ALL SELECT later_column, earlier_column, pearson FROM pairs),
    closest AS (
        SELECT DISTINCT ON (column_name) * FROM both_ways
        ORDER BY column_name, abs(pearson) DESC, partner DESC)
    SELECT *, column_name IN ('hematocrite_mean', 'leukocytes_mean') AS dropped
    FROM {box_plot_subquery("points", "column_name")} LEFT JOIN closest USING (column_name)"""

PRUNE_EARLIER_CORRELATED = f"""
    WITH {SHEET_CTE}, {WITHIN_VISIT_FILL_CTE}, {FULL_STUDY_SETS_CTE},
    partners AS (
        SELECT *, later_column NOT IN (SELECT earlier_column FROM strong) AS stays FROM strong)
    SELECT column_name, count(later_column)::INT AS n_partners,
           coalesce(bool_or(stays), false) AS dropped,
           arg_min(later_column, later_no) FILTER (stays) AS kept_instead,
           arg_min(pearson, later_no) FILTER (stays) AS pearson
    FROM (SELECT DISTINCT column_name FROM base) LEFT JOIN partners ON column_name = earlier_column
    GROUP BY ALL"""

PRUNE_LATER_CORRELATED = f"""
    WITH {SHEET_CTE}, {CROSS_VISIT_FILL_CTE}, {REDUCTION_CTE}
    SELECT *, coalesce(max_abs_pearson > 0.81, false) AS dropped_at_081,
           coalesce(max_abs_pearson > 0.90, false) AS dropped_at_090
    FROM strongest"""
