"""Gaussian naive Bayes.

The model is a count, a mean and a variance per class and feature, so one aggregation fits it for
all splits. A single row's contribution can be subtracted from these statistics, which makes
leave-one-out validation as cheap as one fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, posexplode, var_pop, when

from wardlens.functions.expressions import lookup_by_index
from wardlens.learning.samples import SampleBlock, FitSpec, Samples, apply_models

# Fraction of the largest feature variance that is added to every variance to keep it positive.
VAR_SMOOTHING = 1e-9

# A variance is treated as zero if removing one row reduces it to this fraction or less.
RELATIVE_NOISE_TOLERANCE = 1e-12

STAT_NAMES = ("n", "mean", "variance", "low", "high")


@dataclass(frozen=True)
class NaiveBayes:
    """Gaussian naive Bayes. The score is the log-odds of class 1."""

    threshold: float = 0.0

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Fit all models with one aggregation and score rows within their partitions."""
        stats_by_split = _collect_stats_by_split(samples)
        models = [
            stats_by_split[fit.split][:3, :, None, list(fit.features)] for fit in fits
        ]

        def predict(fit_no: int, rows: SampleBlock) -> np.ndarray:
            return _compute_log_odds(rows.x, *models[fit_no])

        return apply_models(samples, fits, predict, all_rows)


def compute_class_parameters(samples: Samples) -> DataFrame:
    """Return the first split's model: ``n``, ``prior``, ``mean`` and smoothed ``variance``."""
    n, prior, mean, variance = map(col, ("n", "prior", "mean", "variance"))
    feature_window = Window.partitionBy("split", "place")
    epsilon = VAR_SMOOTHING * F.max("overall_variance").over(
        Window.partitionBy("split")
    )
    return (
        _compute_class_moments(samples)
        .where(col("split") == 0)
        .withColumn("prior", n / F.sum(n).over(feature_window))
        .withColumn("shift", mean - F.sum(prior * mean).over(feature_window))
        .withColumn(
            "overall_variance",
            F.sum(prior * (variance + F.pow("shift", 2))).over(feature_window),
        )
        .select(
            lookup_by_index(samples.features, col("place")).alias("feature"),
            "label",
            n,
            prior,
            mean,
            (variance + epsilon).alias("variance"),
        )
    )


def leave_one_out_log_odds(samples: Samples) -> DataFrame:
    """Return ``id``, ``label`` and leave-one-out ``score`` for the first split's training rows.

    The result is empty unless each class has at least two rows.
    """
    n, mean, variance, low, high = _collect_stats_by_split(samples)[0][:, :, None]

    def predict_leave_one_out(_: int, rows: SampleBlock) -> np.ndarray:
        class_mask = (np.arange(2)[:, None] == rows.labels)[:, :, None]
        deviation = rows.x - mean
        loo_mean = mean - deviation / (n - 1)
        loo_variance = (variance - deviation**2 / (n - 1)) * n / (n - 1)
        # If only this row differs, the remaining values are constant. Use exact statistics, since
        # rounding error from the subtraction would otherwise dominate the tiny smoothing term.
        is_constant = loo_variance <= RELATIVE_NOISE_TOLERANCE * variance
        loo_mean = np.where(is_constant, np.where(deviation > 0, low, high), loo_mean)
        loo_variance[is_constant] = 0.0
        moments = (
            np.where(class_mask, loo_mean, mean),
            np.where(class_mask, loo_variance, variance),
        )
        return _compute_log_odds(rows.x, n - class_mask, *moments)

    scored_df = apply_models(
        samples, [samples.fit()], predict_leave_one_out, all_rows=True
    )
    has_enough_rows = bool(n.size and n.min() >= 2)
    return scored_df.where(~col("held_out") & has_enough_rows).select(
        "id", "label", "score"
    )


def _compute_class_moments(samples: Samples) -> DataFrame:
    low, high = F.min("value"), F.max("value")
    return (
        samples.rows.select(
            "label", "x", posexplode("held_out").alias("split", "held_out")
        )
        .where(~col("held_out"))
        .select("split", "label", posexplode("x").alias("place", "value"))
        .groupBy("split", "place", "label")
        .agg(
            count("*").alias("n"),
            when(low == high, low).otherwise(avg("value")).alias("mean"),
            var_pop("value").alias("variance"),
            low.alias("low"),
            high.alias("high"),
        )
    )


def _collect_stats_by_split(samples: Samples) -> Mapping[int, np.ndarray]:
    """Collect one [statistic, class, feature] array per split, with zeros for missing classes."""
    stats_by_split = defaultdict(
        lambda: np.zeros((len(STAT_NAMES), 2, len(samples.features)))
    )
    for row in _compute_class_moments(samples).collect():
        stats_by_split[row.split][:, row.label, row.place] = [
            row[name] for name in STAT_NAMES
        ]
    return stats_by_split


def _compute_log_odds(
    x: np.ndarray, n: np.ndarray, mean: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Compute log-odds from [class, row, feature] statistics. A shared model has a single row."""
    if not n.any():
        return np.zeros(len(x))
    prior = n / n.sum(axis=0)
    overall_variance = (prior * variance).sum(axis=0) + prior.prod(axis=0) * (
        mean[1] - mean[0]
    ) ** 2
    max_variance = overall_variance.max(axis=1, keepdims=True)
    smoothed_variance = variance + VAR_SMOOTHING * np.where(
        max_variance > 0, max_variance, 1.0
    )
    deviance = np.log(smoothed_variance) + (x - mean) ** 2 / smoothed_variance
    with np.errstate(divide="ignore"):
        return (
            np.log(n[1, :, 0] / n[0, :, 0])
            + (deviance[0] - deviance[1]).sum(axis=1) / 2
        )
