"""Ordinal and one-hot encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, transform, try_element_at

from wardlens.functions.expressions import constant_literal, quoted
from wardlens.functions.names import encode_name
from wardlens.operators.distributions import value_counts
from wardlens.operators.reshape import summarise_per_column
from wardlens.runtime import collect_at_most

# Each level adds an entry to every encoded row, so higher cardinality indicates the wrong column.
MAX_LEVELS = 100_000

Levels = Mapping[str, Sequence[str]]


def ordinal_rank(category: Column, order: Sequence[str]) -> Column:
    """Return the zero-based index of a category in ``order``, or null if it is not listed."""
    ranks = constant_literal(
        {name: rank for rank, name in enumerate(order)}, "map<string, int>"
    )
    return try_element_at(ranks, category)


def collect_category_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> Levels:
    """Collect each column's distinct non-null values as strings, sorted by code point.

    Raises if the total number of levels exceeds ``max_levels``.
    """
    level_counts = summarise_per_column(df, columns, value_counts, value_type="string")
    level_rows = collect_at_most(level_counts, max_levels, "category levels")
    return {
        name: sorted(row.value for row in level_rows if row.column_name == name)
        for name in columns
    }


def one_hot_array(levels: Levels) -> Column:
    """Build an array with one 0/1 entry per column and level. Null or unseen values are all zeros."""

    def encode_column(name: str) -> Column:
        value = col(quoted(name)).cast("string")
        column_levels = constant_literal(list(levels[name]), "array<string>")
        return transform(
            column_levels, lambda level: level.eqNullSafe(value).cast("int")
        )

    return concat(*map(encode_column, levels))


def one_hot_names(levels: Levels) -> list[str]:
    """Return a storage-safe ``<column>_<level>`` name for each entry of :func:`one_hot_array`."""
    return [encode_name(f"{name}_{level}") for name in levels for level in levels[name]]


def with_one_hot_columns(df: DataFrame, levels: Levels) -> DataFrame:
    """Append the entries of :func:`one_hot_array` as columns."""
    one_hot_exprs = (
        f"_hot[{i}] AS {quoted(name)}" for i, name in enumerate(one_hot_names(levels))
    )
    return df.withColumn("_hot", one_hot_array(levels)).selectExpr(
        "* EXCEPT (_hot)", *one_hot_exprs
    )
