"""Reference SQL for the exact (non-approximate) jobs in :mod:`wardlens.plans.run_logs`."""

from wardlens.plans.sheet_sql import format_each

_HAS_SCORE = "label IN (0, 1) AND NOT isnan(score)"
HAS_PREDICTION = "label IN (0, 1) AND prediction IN (0, 1)"
CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp"""
RECALL_AND_PRECISION = """
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision"""
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"

# The rank-sum form of the AUC, with tied scores sharing their mean rank.
_AUC = """
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0) AS auc"""


def _mid_rank_subquery(predicate: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY run_id, split ORDER BY score)
                  + (count(*) OVER (PARTITION BY run_id, split, score) - 1) / 2 AS mid_rank
        FROM run_predictions WHERE {predicate})"""


_SCORECARDS_CTE = f"""
    scorecards AS (
        SELECT run_id, split, {CONFUSION_COUNTS}, {_AUC}, {RECALL_AND_PRECISION}, {_F1},
               (tp + tn) / count(*) AS accuracy, coalesce(tn / nullif(tn + fn, 0), 0) AS npv,
               coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
        FROM {_mid_rank_subquery(f"{HAS_PREDICTION} AND {_HAS_SCORE}")} GROUP BY run_id, split)"""

_GRID_RUNS_CTE = f"""
    grid_runs AS (
        SELECT study, params.max_depth AS max_depth, params.max_features AS max_features, f1
        FROM (SELECT run_id, {CONFUSION_COUNTS}, {_F1} FROM run_predictions
              WHERE {HAS_PREDICTION} AND split = 'test' GROUP BY run_id)
        JOIN model_runs USING (run_id)
        WHERE scheme = 'grid'
          AND params.max_depth IS NOT NULL AND params.max_features IS NOT NULL)"""

CONFUSION_MATRIX_CELLS = f"""
    SELECT run_id, split, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
           unnest([tn, fp, fn, tp]) AS n
    FROM (SELECT run_id, split, {CONFUSION_COUNTS} FROM run_predictions WHERE {HAS_PREDICTION} GROUP BY ALL)"""

EXACT_ROC_AUC = f"""
    SELECT run_id, split, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative, {_AUC}
    FROM {_mid_rank_subquery(_HAS_SCORE)} GROUP BY ALL"""

RUN_SCORECARD = f"""
    WITH {_SCORECARDS_CTE}
    SELECT run_id, split, model, feature_set, scorecards.* EXCLUDE (run_id, split)
    FROM scorecards LEFT JOIN model_runs USING (run_id)"""

HOLDOUT_MEDIAN_SCORES = f"""
    WITH {_SCORECARDS_CTE}
    SELECT study, model, feature_set, count(*) AS n_runs,
           {format_each("median({0}) AS {0}", ("auc", "recall", "precision", "f1", "accuracy", "npv"))}
    FROM scorecards JOIN model_runs USING (run_id)
    WHERE scheme = 'holdout' AND split = 'test' GROUP BY ALL"""

KFOLD_SCORE_TABLE = f"""
    WITH {_SCORECARDS_CTE}
    SELECT study, model, feature_set, count(*) AS n_runs,
           {format_each("median({0}) AS {0}_median, stddev_pop({0}) AS {0}_std", ("auc", "recall", "f1"))}
    FROM scorecards JOIN model_runs USING (run_id)
    WHERE scheme = 'kfold' AND split = 'test' GROUP BY ALL"""

GRID_SCORE_SURFACE = f"""
    WITH {_GRID_RUNS_CTE}
    SELECT study, max_features,
           {format_each("avg(f1) FILTER (max_depth = {0}) AS depth_{0}", map(str, range(1, 20)))}
    FROM grid_runs WHERE max_depth BETWEEN 1 AND 19 GROUP BY ALL"""

BEST_GRID_POINT = f"""
    WITH {_GRID_RUNS_CTE},
    leaders AS (
        SELECT study, max_depth, max_features, count(*) AS n_runs, avg(f1) AS mean_f1
        FROM grid_runs GROUP BY study, max_depth, max_features
        QUALIFY max(avg(f1)) OVER (PARTITION BY study) - avg(f1) <= 1e-9)
    SELECT DISTINCT ON (study) * FROM leaders ORDER BY study, max_depth, max_features"""

ROC_CURVE_POINTS = f"""
    WITH points AS (
        SELECT DISTINCT run_id, split, dense_rank() OVER falling AS point_no, score AS threshold,
               (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp
        FROM run_predictions WHERE {_HAS_SCORE}
        WINDOW falling AS (PARTITION BY run_id, split ORDER BY score DESC))
    SELECT *, tp / nullif(max(tp) OVER curve, 0) AS recall,
           fp / nullif(max(fp) OVER curve, 0) AS false_positive_rate, tp / (tp + fp) AS precision
    FROM points WINDOW curve AS (PARTITION BY run_id, split)"""
