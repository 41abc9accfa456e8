"""Evaluation metrics for classifiers, computed from their logged predictions.

A row contributes to a metric if it has the values that metric requires: a 0/1 label, a 0/1
prediction, a numeric score. Rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, inline

from wardlens.functions.expressions import is_valid_number
from wardlens.operators import metrics
from wardlens.operators.ranking import top_n_per_group
from wardlens.plans.settings import GRID_DEPTHS
from wardlens.sources.tables import read_table
from wardlens.sources.workspace import Workspace

RUN_SPLIT_KEYS = ("run_id", "split")
EXPERIMENT_KEYS = ("study", "model", "feature_set")
TIE_TOLERANCE = 1e-9


def has_prediction() -> Column:
    """True if a row has the binary label and prediction required for a confusion matrix."""
    return col("label").isin(0, 1) & col("prediction").isin(0, 1)


def has_score() -> Column:
    """True if a row has the binary label and valid score required for the AUC."""
    return col("label").isin(0, 1) & is_valid_number(col("score"))


def confusion_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per confusion matrix cell for each run and split, including zero counts."""
    cells = (
        expr(f"struct({label} AS label, {prediction} AS prediction, {cell} AS n)")
        for cell, (label, prediction) in metrics.CONFUSION_CELLS.items()
    )
    counts = metrics.confusion_matrix(
        _read_predictions(spark, data_dir, has_prediction()), RUN_SPLIT_KEYS
    )
    return counts.select(*RUN_SPLIT_KEYS, inline(array(*cells)))


def exact_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and split."""
    return metrics.roc_auc(
        _read_predictions(spark, data_dir, has_score()), RUN_SPLIT_KEYS
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve points and precision for each run and split, for alert threshold tuning."""
    return metrics.roc_points(
        _read_predictions(spark, data_dir, has_score()), RUN_SPLIT_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC with quantile sketches, for runs too large to rank exactly."""
    return metrics.approximate_roc_auc(
        _read_predictions(spark, data_dir, has_score()), RUN_SPLIT_KEYS
    )


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, AUC and rates for each run and split, with its model and feature set."""
    predictions = _read_predictions(spark, data_dir, has_prediction() & has_score())
    scorecards = metrics.classification_metrics(predictions, RUN_SPLIT_KEYS)
    return scorecards.join(
        read_table(spark, data_dir, "model_runs"), "run_id", "left"
    ).select(
        *RUN_SPLIT_KEYS,
        "model",
        "feature_set",
        *metrics.CONFUSION_CELLS,
        *metrics.METRICS,
        "specificity",
    )


def holdout_median_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median test metrics for each logged repeated-holdout experiment."""
    return metrics.median_metrics(
        _compute_test_scorecards(spark, data_dir, "holdout"), EXPERIMENT_KEYS
    )


def kfold_score_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the median and standard deviation of fold metrics for each logged cross-validation.

    Writes the results to the ``summary`` table and a rounded version to the text ``report``.
    """
    workspace = Workspace.open(spark, "kfold_score_table", output_dir)
    workspace.tied_to(data_dir, ["run_predictions", "model_runs"])
    summary = workspace.table(
        "summary",
        lambda: metrics.summarise_folds(
            _compute_test_scorecards(spark, data_dir, "kfold"),
            EXPERIMENT_KEYS,
            count("*").alias("n_runs"),
        ),
    )
    workspace.text(
        "report", lambda: metrics.format_fold_report(summary, ["study", "feature_set"])
    )
    return summary


def grid_score_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean F1 for each logged grid search, with feature counts as rows and depths as columns."""
    return metrics.pivot_mean_f1(
        _score_grid_runs(spark, data_dir), ["study"], GRID_DEPTHS
    )


def best_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's grid point with the highest mean F1, preferring the simplest forest on ties."""
    grid_points = (
        _score_grid_runs(spark, data_dir)
        .groupBy("study", "max_depth", "max_features")
        .agg(count("*").alias("n_runs"), avg("f1").alias("mean_f1"))
    )
    gap_to_best = F.max("mean_f1").over(Window.partitionBy("study")) - col("mean_f1")
    best_points = grid_points.withColumn("behind", gap_to_best).where(
        col("behind") <= TIE_TOLERANCE
    )
    return top_n_per_group(
        best_points.drop("behind"), ["study"], ["max_depth", "max_features"]
    )


def _read_predictions(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions").where(predicate)


def _read_runs(spark: SparkSession, data_dir: str, scheme: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs").where(col("scheme") == scheme)


def _compute_test_scorecards(
    spark: SparkSession, data_dir: str, scheme: str
) -> DataFrame:
    runs = _read_runs(spark, data_dir, scheme).select("run_id", *EXPERIMENT_KEYS)
    predictions = _read_predictions(
        spark, data_dir, has_prediction() & has_score()
    ).where("split = 'test'")
    return metrics.classification_metrics(
        predictions.join(runs, "run_id", "semi"), ["run_id"]
    ).join(runs, "run_id")


def _score_grid_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = (
        _read_runs(spark, data_dir, "grid")
        .select("run_id", "study", "params.*")
        .dropna()
    )
    predictions = _read_predictions(spark, data_dir, has_prediction()).where(
        "split = 'test'"
    )
    counts = metrics.confusion_matrix(predictions, ["run_id"])
    return counts.select("run_id", *metrics.confusion_rates("f1")).join(runs, "run_id")
