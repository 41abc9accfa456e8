"""Binary classification metrics, computed from ``label``, ``prediction`` and ``score`` columns.

Every function evaluates all groups of ``by`` in one job. The positive class is 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    lit,
    median,
    percentile_approx,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from wardlens.functions.expressions import constant_literal, rate
from wardlens.operators.ranking import running_totals

# (label, prediction) for each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
METRICS = ("auc", "recall", "precision", "f1", "accuracy", "npv")
FOLD_METRICS = ("auc", "recall", "f1")

# Each class's scores are approximated by this many quantiles at this accuracy, which bounds the
# error of the estimated AUC by 1 / 400 + 2 / 2000.
SKETCH_POINTS = 400
SKETCH_ACCURACY = 2000

REPORT_NAME_WIDTH = 22


def confusion_matrix(scored_df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Also supports streaming DataFrames."""
    return scored_df.groupBy(*by).agg(*_confusion_counts())


def confusion_rates(*names: str) -> list[Column]:
    """Return the named confusion matrix rates, each 0 if its denominator is zero.

    ``npv`` is the fraction of negative predictions that are correct. Do not confuse it with
    ``specificity``, the fraction of actual negatives that are predicted negative.
    """
    tn, fp, fn, tp = map(col, CONFUSION_CELLS)
    fractions = {
        "recall": (tp, tp + fn),
        "precision": (tp, tp + fp),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "npv": (tn, tn + fn),
        "specificity": (tn, tn + fp),
    }
    return [rate(*fractions[name]).alias(name) for name in names]


def roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` (null if a class is absent).

    The AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    It is computed by counting the negatives below each distinct score.
    """
    return (
        _rank_scores(scored_df, by)
        .groupBy(*by)
        .agg(*_class_totals(), _auc().alias("auc"))
    )


def roc_points(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC curve point per distinct score, numbered from the highest score down.

    Scores at or above ``threshold`` count as positive predictions. ``recall`` and
    ``false_positive_rate`` are null if their class is absent.
    """
    per_score_df = scored_df.groupBy(*by, "score").agg(
        *_class_counts(), lit(1).alias("points")
    )
    negated_df = per_score_df.withColumn("falling", -col("score"))
    return running_totals(
        negated_df, by, ["falling"], ["points", "positives", "negatives"]
    ).select(
        *by,
        (col("points_before") + 1).alias("point_no"),
        col("score").alias("threshold"),
        (tp := col("positives_before") + col("positives")).alias("tp"),
        (fp := col("negatives_before") + col("negatives")).alias("fp"),
        try_divide(tp, "positives_total").alias("recall"),
        try_divide(fp, "negatives_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def classification_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row and class counts, the confusion matrix, exact AUC and all rates in one pass."""
    return (
        _rank_scores(scored_df, by, _confusion_counts())
        .groupBy(*by)
        .agg(
            F.sum(col("positives") + col("negatives")).alias("n_rows"),
            *_class_totals(),
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
            _auc().alias("auc"),
        )
        .select("*", *confusion_rates(*METRICS[1:], "specificity"))
    )


def approximate_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact class counts and ``approx_auc`` within 0.0035 in one pass, ranking no rows."""
    probabilities = [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)]

    def build_sketch(label: int) -> Column:
        scores = when(col("label") == label, col("score"))
        quantiles = percentile_approx(
            scores, constant_literal(probabilities, "array<double>"), SKETCH_ACCURACY
        )
        return coalesce(quantiles, array(lit(0.0)))

    group_columns = [*by, "n_positive", "n_negative"]
    quantiles_df = (
        scored_df.groupBy(*by)
        .agg(
            count_if(col("label") == 1).alias("n_positive"),
            count_if(col("label") == 0).alias("n_negative"),
            array(build_sketch(0), build_sketch(1)).alias("sketches"),
        )
        .select(*group_columns, posexplode("sketches").alias("label", "quantiles"))
        .withColumn("score", explode("quantiles"))
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("score")
    )
    has_both_classes = (col("n_positive") > 0) & (col("n_negative") > 0)
    return (
        quantiles_df.groupBy(*group_columns, "score")
        .agg(*_class_counts())
        .withColumn("negatives_before", cumulative_negatives - col("negatives"))
        .groupBy(*group_columns)
        .agg(when(has_both_classes, _auc()).alias("approx_auc"))
    )


def median_metrics(
    runs_df: DataFrame, by: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute ``n_runs`` and the median of each metric over a group's runs, ignoring nulls."""
    medians = (median(name).alias(name) for name in metrics)
    return runs_df.groupBy(*by).agg(count("*").alias("n_runs"), *medians)


def summarise_folds(
    folds_df: DataFrame, by: Sequence[str], size_agg: Column
) -> DataFrame:
    """Compute ``size_agg`` and the median and population stddev of AUC, recall and F1."""
    aggregates = []
    for name in FOLD_METRICS:
        aggregates += [
            median(name).alias(f"{name}_median"),
            stddev_pop(name).alias(f"{name}_std"),
        ]
    return folds_df.groupBy(*by).agg(size_agg, *aggregates)


def format_fold_report(summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Format :func:`summarise_folds` output as sorted lines, one per ``model`` and ``by`` group."""

    def format_metric(name: str) -> Column:
        text = format_string(f"{name} %.3f (%.2f)", f"{name}_median", f"{name}_std")
        return when(col(f"{name}_median").isNotNull(), text).otherwise(
            f"{name} undefined"
        )

    line = concat_ws(
        "  ",
        format_string(f"%-{REPORT_NAME_WIDTH}s", "model"),
        *map(format_metric, FOLD_METRICS),
        concat_ws(" / ", *by),
    )
    return summary_df.orderBy(*by, "model").select(line.alias("line"))


def pivot_mean_f1(
    runs_df: DataFrame, by: Sequence[str], depths: Sequence[int]
) -> DataFrame:
    """Pivot mean ``f1`` to a row per group and ``max_features`` and a column per listed depth."""
    depth = col("max_depth")
    means = (avg(when(depth == k, col("f1"))).alias(f"depth_{k}") for k in depths)
    return runs_df.where(depth.isin(*depths)).groupBy(*by, "max_features").agg(*means)


def _confusion_counts() -> list[Column]:
    return [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            cell
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def _class_counts() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def _class_totals() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def _rank_scores(
    scored_df: DataFrame, by: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    per_score_df = scored_df.groupBy(*by, "score").agg(*_class_counts(), *extra_aggs)
    return running_totals(per_score_df, by, ["score"], ["negatives"])


def _auc() -> Column:
    u_statistic = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    return try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    )
