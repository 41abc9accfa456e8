"""Pairwise-complete Pearson correlations and correlation-based feature selection for wide tables.

``corr`` would need one aggregate per pair, tens of thousands for the source table, and MLlib's
correlation matrix cannot skip missing values. Instead, each partition computes the moments of all
pairs with a few matrix products, and Spark merges them per pair. Input rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    signum,
    sqrt,
    try_divide,
    when,
)

from wardlens.functions.arrow import to_matrix
from wardlens.functions.expressions import (
    columns_to_array,
    constant_literal,
    lookup_by_index,
    snap_to_zero,
)
from wardlens.operators.reshape import pad_missing_columns
from wardlens.runtime import checkpoint

NEGLIGIBLE_CORRELATION = 1e-9

# A centred sum of squares below this fraction of the raw sum is unreliable due to cancellation.
CANCELLATION_LIMIT = 1e-6

MOMENTS_SCHEMA = (
    "earlier_no int, later_no int, n bigint, mean_x double, mean_y double, "
    "squares_x double, squares_y double, products double"
)


def pearson_pairs(
    df: DataFrame, columns: Sequence[str], array_col: Column | None = None
) -> DataFrame:
    """Return one row per column pair with its indices, names, ``n`` and ``pearson``.

    Each pair uses the rows in which both values are neither null nor NaN. ``pearson`` is null if
    either column is constant over those rows. If the columns are packed, ``array_col`` is the
    array that holds them.
    """
    n_columns = len(columns)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        zero_moments = _Moments(*np.zeros((4, n_columns, n_columns)))
        moments = reduce(
            _merge_moments,
            (_compute_moments(to_matrix(batch[0])) for batch in batches),
            zero_moments,
        )
        yield _moments_to_batch(moments)

    packed_df = df.select(
        (columns_to_array(columns) if array_col is None else array_col).alias("cells")
    )
    # An all-null row ensures that empty input still yields every pair, without affecting statistics.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).select(
        constant_literal([None] * n_columns, "array<double>")
    )
    partial_moments = packed_df.union(null_row_df).mapInArrow(
        compute_partition_moments, MOMENTS_SCHEMA
    )

    pair_keys = ["earlier_no", "later_no"]
    n = col("n")
    pair_window = Window.partitionBy(*pair_keys)

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    def root_sum_of_squares(side: str) -> Column:
        mean = when(n > 0, col(f"mean_{side}"))
        squares = col(f"squares_{side}")
        has_variance = (F.max(squares) > 0) | (F.min(mean) < F.max(mean))
        return when(has_variance, sqrt(F.sum(squares + n * col(f"offset_{side}") ** 2)))

    cross_products = F.sum(col("products") + n * col("offset_x") * col("offset_y"))
    pearson = col("pearson")
    return (
        partial_moments.withColumns(
            {"offset_x": mean_offset("x"), "offset_y": mean_offset("y")}
        )
        .groupBy(*pair_keys)
        .agg(
            F.sum(n).alias("n"),
            try_divide(
                cross_products, root_sum_of_squares("x") * root_sum_of_squares("y")
            ).alias("pearson"),
        )
        .select(
            *pair_keys,
            lookup_by_index(columns, col("earlier_no")).alias("earlier_column"),
            lookup_by_index(columns, col("later_no")).alias("later_column"),
            "n",
            when(F.abs(pearson) > 1, signum(pearson))
            .otherwise(snap_to_zero(pearson, NEGLIGIBLE_CORRELATION))
            .alias("pearson"),
        )
    )


def filter_strong_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose absolute correlation exceeds ``threshold``."""
    return pairs.where(F.abs("pearson") > threshold)


def find_redundant_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the strongly correlated pairs whose later column can replace the earlier one.

    The later column must itself be retained, meaning no column after it correlates strongly with it.
    """
    return _filter_retained_partners(checkpoint(filter_strong_pairs(pairs, threshold)))


def summarise_column_redundancy(
    pairs: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Count each column's strongly correlated later columns and report its replacement, if any."""
    column_name = col("earlier_column").alias("column_name")
    strong_pairs = checkpoint(filter_strong_pairs(pairs, threshold))
    pair_counts = strong_pairs.groupBy(column_name).count()
    replacements = (
        _filter_retained_partners(strong_pairs)
        .groupBy(column_name)
        .agg(
            min_by("later_column", "later_no").alias("kept_instead"),
            min_by("pearson", "later_no").alias("pearson"),
        )
    )
    return (
        pad_missing_columns(pair_counts, columns)
        .join(replacements, "column_name", "left")
        .select(
            "column_name",
            coalesce("count", lit(0)).cast("int").alias("n_partners"),
            col("kept_instead").isNotNull().alias("dropped"),
            "kept_instead",
            "pearson",
        )
    )


def max_earlier_correlation(pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``max_abs_pearson`` over all earlier columns, or null if undefined."""
    max_correlations = pairs.groupBy(col("later_column").alias("column_name")).agg(
        F.max(F.abs("pearson")).alias("max_abs_pearson")
    )
    return pad_missing_columns(max_correlations, columns)


def find_redundant_earlier_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> set[str]:
    """Return the columns that correlate strongly with a later, retained column."""
    return _collect_column_names(
        find_redundant_pairs(pearson_pairs(df, columns), threshold), "earlier_column"
    )


def find_redundant_later_columns(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> set[str]:
    """Return the columns that correlate strongly with any earlier column, retained or not."""
    return _collect_column_names(
        filter_strong_pairs(pearson_pairs(df, columns), threshold), "later_column"
    )


def _filter_retained_partners(strong_pairs: DataFrame) -> DataFrame:
    return strong_pairs.join(
        strong_pairs.select(col("earlier_no").alias("later_no")), "later_no", "anti"
    )


def _collect_column_names(pairs: DataFrame, name_col: str) -> set[str]:
    return {row[name_col] for row in pairs.select(name_col).distinct().collect()}


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[i, j]`` describes column i where both i and j are present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_moments(matrix: np.ndarray) -> _Moments:
    present = ~np.isnan(matrix)
    mask = present.astype(np.float64)
    shift = np.nan_to_num(matrix[present.argmax(axis=0), np.arange(matrix.shape[1])])
    shifted = np.where(present, matrix - shift, 0.0)

    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted**2).T @ mask
    mean = sums / np.maximum(n, 1)
    moments = _Moments(
        n,
        mean + shift[:, None],
        raw_squares - sums * mean,
        shifted.T @ shifted - sums * mean.T,
    )

    has_cancellation = moments.squares < CANCELLATION_LIMIT * raw_squares
    for column in np.flatnonzero(has_cancellation.any(axis=1)):
        paired_columns = np.flatnonzero(has_cancellation[column])
        both_present = present[:, [column]] & present[:, paired_columns]
        mean_x, x = _centre_columns(
            np.broadcast_to(matrix[:, [column]], both_present.shape), both_present
        )
        _, y = _centre_columns(matrix[:, paired_columns], both_present)
        moments.mean[column, paired_columns] = mean_x
        moments.squares[column, paired_columns] = (x * x).sum(axis=0)
        moments.products[column, paired_columns] = moments.products[
            paired_columns, column
        ] = (x * y).sum(0)
    return moments


def _centre_columns(
    matrix: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and deviations (exactly 0 for a constant column) where ``mask`` is true."""
    shift = matrix[mask.argmax(axis=0), np.arange(matrix.shape[1])]
    shifted = np.where(mask, matrix - shift, 0.0)
    mean = shifted.sum(axis=0) / mask.sum(axis=0)
    return shift + mean, np.where(mask, shifted - mean, 0.0)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )


def _moments_to_batch(moments: _Moments) -> pa.RecordBatch:
    earlier, later = np.triu_indices(len(moments.n), k=1)
    return pa.record_batch(
        {
            "earlier_no": earlier.astype(np.int32),
            "later_no": later.astype(np.int32),
            "n": moments.n[earlier, later].astype(np.int64),
            "mean_x": moments.mean[earlier, later],
            "mean_y": moments.mean[later, earlier],
            "squares_x": moments.squares[earlier, later],
            "squares_y": moments.squares[later, earlier],
            "products": moments.products[earlier, later],
        }
    )
