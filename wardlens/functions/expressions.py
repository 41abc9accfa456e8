"""Column expressions used throughout the library.

Expressions that span hundreds of columns are written as one SQL string, because building them
from ``Column`` objects costs seconds in JVM round trips.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    explode,
    from_json,
    get,
    isnan,
    lit,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def constant_literal(value: Any, data_type: str) -> Column:
    """Build an array or map of any size that Spark constant-folds into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup_by_index(
    values: Sequence[Any], index: Column, element_type: str = "string"
) -> Column:
    """Return the element of a constant list at a zero-based index."""
    return get(constant_literal(list(values), f"array<{element_type}>"), index)


def columns_to_array(columns: Iterable[str], element_type: str = "double") -> Column:
    """Combine the named columns into one array column, preserving their order."""
    cast_exprs = ", ".join(
        f"CAST({quoted(name)} AS {element_type})" for name in columns
    )
    return F.expr(f"CAST(array({cast_exprs}) AS array<{element_type}>)")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark cannot inline it into later filters."""
    return explode(array(expr))


def is_valid_number(value: Column) -> Column:
    """Return true if the number is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def all_valid_numbers(values: Column) -> Column:
    """Return true if the array contains no nulls or NaNs.

    ``array_contains`` returns null for an array with nulls but no NaN, so only false means valid.
    """
    return array_contains(values, float("nan")).eqNullSafe(False)


def rate(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Set values with magnitude below ``tolerance`` to zero to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    """Evaluate a polynomial by Horner's method, with coefficients in ascending order of degree."""
    result = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result
