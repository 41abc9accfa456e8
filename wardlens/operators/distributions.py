"""Exact distribution statistics for long-format data: ``by`` columns and a non-missing ``value``.

Spark's exact ``percentile`` collects a group's distinct values in one task. This module instead
counts the values, ranks them with :func:`running_totals` and derives quantiles from the ranks, so
it scales to groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardlens.functions.expressions import snap_to_zero
from wardlens.operators.ranking import running_totals
from wardlens.runtime import broadcast_if_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Differences this small are treated as floating-point error.
TOLERANCE = 1e-9


def value_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct value with its count ``n`` per group."""
    return values.groupBy(*by, "value").agg(count("*").alias("n"))


def rank_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct value with its count ``n``, the count of lower values and group totals."""
    weighted = value_counts(values, by).withColumn("sum", col("value") * col("n"))
    return running_totals(weighted, by, ["value"], ["n", "sum"])


def describe(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles per group."""
    sum_of_squares = F.sum(
        col("n") * (col("value") - col("sum_total") / col("n_total")) ** 2
    )
    n = F.sum("n")
    has_variance = F.min("value") < F.max("value")
    return (
        rank_values(values, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            _mean().alias("mean"),
            when(has_variance, sqrt(sum_of_squares / (n - 1)))
            .when(n > 1, 0.0)
            .alias("std"),
            F.min("value").alias("min_value"),
            *_quartiles(),
            F.max("value").alias("max_value"),
        )
    )


def centers(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean, median and mode per group. Ties for the mode go to the smallest value."""
    mode = F.min(struct((-col("n")).alias("rarity"), "value"))
    return (
        rank_values(values, by)
        .groupBy(*by)
        .agg(
            _mean().alias("mean"),
            _quantile(QUARTILES["median"]).alias("median"),
            mode["value"].alias("mode_value"),
            (-mode["rarity"]).alias("mode_count"),
        )
    )


def box_figures(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics: quartiles, whisker ends and the outlier count (1.5 IQR rule)."""
    ranked = rank_values(values, by).withColumn("_group", struct(*by))
    quartiles = ranked.groupBy("_group").agg(*_quartiles())
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1) + TOLERANCE
    is_outlier = (q1 - value > max_whisker_length) | (value - q3 > max_whisker_length)
    return (
        ranked.select(*by, "_group", "value", "n")
        .join(broadcast_if_small(quartiles), "_group")
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(least(when(~is_outlier, value), q1)).alias("whisker_low"),
            F.max(greatest(when(~is_outlier, value), q3)).alias("whisker_high"),
            F.sum(when(is_outlier, col("n")).otherwise(0)).alias("n_outliers"),
        )
    )


def quartile_gaps(values: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Compute quartile differences (class 1 minus class 0) for groups that contain both classes.

    ``separation`` is the largest absolute difference divided by the pooled interquartile range.
    """
    pooled_label = -1
    exploded = values.withColumn(label, explode(array(col(label), lit(pooled_label))))
    quartiles = (
        rank_values(exploded, [*by, label]).groupBy(*by, label).agg(*_quartiles())
    )

    def class_quartile(class_label: int, quartile: str) -> Column:
        return F.max(when(col(label) == class_label, col(quartile)))

    differences = {
        f"{name}_gap": class_quartile(1, name) - class_quartile(0, name)
        for name in QUARTILES
    }
    stats = {
        **differences,
        "iqr": class_quartile(pooled_label, "q3") - class_quartile(pooled_label, "q1"),
    }
    return (
        quartiles.groupBy(*by)
        .agg(
            *(snap_to_zero(stat, TOLERANCE).alias(name) for name, stat in stats.items())
        )
        .where(col("median_gap").isNotNull())
        .withColumn("separation", try_divide(greatest(*map(F.abs, differences)), "iqr"))
    )


def histograms(values: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant group
    uses a range of width 1. ``values`` is scanned twice.
    """
    keyed_values = values.withColumn("_group", struct(*by))
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = (
        values.groupBy(*by)
        .agg(
            (min_value - padding).alias("range_min"),
            (max_value + padding).alias("range_max"),
        )
        .select(struct(*by).alias("_group"), "range_min", "range_max")
    )
    bin_width = (col("range_max") - col("range_min")) / bins
    position = try_divide(col("value") - col("range_min") + TOLERANCE, bin_width)
    counts = [count_if(col("bin_no") == k) for k in range(bins)]
    return (
        keyed_values.join(broadcast_if_small(ranges), "_group")
        .withColumn("bin_no", floor(least(position, lit(bins - 1.0))))
        .groupBy(*by, "range_min", "range_max")
        .agg(array(*counts).alias("counts"))
        .select("*", posexplode("counts").alias("bin_no", "n"))
        .select(*by, "bin_no", "range_min", "range_max", "n")
    )


def distinct_counts(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact distinct count per group as ``n_distinct``."""
    return value_counts(values, by).groupBy(*by).agg(count("*").alias("n_distinct"))


def value_shares(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each category's count, share and frequency rank (``place``), lower value first on ties."""
    group_window = Window.partitionBy(*by)
    counts = value_counts(values, by).withColumnRenamed("value", "category")
    return counts.select(
        "*",
        (col("n") / F.sum("n").over(group_window)).alias("share"),
        row_number().over(group_window.orderBy(desc("n"), "category")).alias("place"),
    )


def _mean() -> Column:
    return when(F.min("value") == F.max("value"), F.min("value")).otherwise(
        F.sum("sum") / F.sum("n")
    )


def _quantile(probability: float) -> Column:
    """Linearly interpolate the quantile at the zero-based position ``probability * (n - 1)``."""
    position = probability * (col("n_total") - 1)
    lower = F.max(when(col("n_before") <= floor(position), col("value")))
    upper = F.max(when(col("n_before") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def _quartiles() -> list[Column]:
    return [
        _quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
