"""Conversions between wide format, the packed measures array and long format."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer

from wardlens.functions.expressions import (
    columns_to_array,
    is_valid_number,
    lookup_by_index,
    quoted,
)
from wardlens.runtime import create_lookup_table
from wardlens.schema import MEASURES, PACKED_MEASURES

COLUMN_NO = "column_no"


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, quoting their names to allow special characters."""
    return df.selectExpr(*map(quoted, columns))


def pack_measures(df: DataFrame, *, keep_nan: bool = False) -> DataFrame:
    """Replace the measure columns with one ``measures`` array at their position, with NaN as null.

    Rows are packed before they are shuffled: one array costs Spark far less to plan, compile and
    move than two hundred columns. ``keep_nan`` saves time where the next step handles NaN anyway.
    """
    elements = ", ".join(
        name if keep_nan else f"nanvl({name}, NULL)" for name in MEASURES
    )
    array_expr = f"array({elements}) AS {PACKED_MEASURES}"
    output_cols = (name for name in df.columns if name not in MEASURES[1:])
    return df.selectExpr(
        *(array_expr if name == MEASURES[0] else quoted(name) for name in output_cols)
    )


def unpack_measures(df: DataFrame) -> DataFrame:
    """Replace the ``measures`` array with one named column per measure."""
    columns = [quoted(name) for name in df.columns]
    index = df.columns.index(PACKED_MEASURES)
    columns[index : index + 1] = [
        f"{PACKED_MEASURES}[{i}] AS {name}" for i, name in enumerate(MEASURES)
    ]
    return df.selectExpr(*columns)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to rows of ``keep``, the zero-based ``column_no`` and ``value``, including nulls.

    This explodes one array, whereas ``unpivot`` would compile one projection per column. Columns
    are identified by index because grouping by an integer is cheaper than grouping by a name.
    """
    # Spark only generates code for an explode over a narrow row. A non-outer explode would also
    # build the array a second time to check whether it is empty.
    packed = df.select(*keep, columns_to_array(columns, value_type).alias("_cells"))
    exploded = packed.select(
        *keep, posexplode_outer("_cells").alias(COLUMN_NO, "value")
    )
    return exploded.where(col(COLUMN_NO).isNotNull())


def resolve_column_names(
    df: DataFrame, columns: Sequence[str], alias: str = "column_name"
) -> DataFrame:
    """Replace the ``column_no`` index with the corresponding column name."""
    resolved = df.withColumn(COLUMN_NO, lookup_by_index(columns, col(COLUMN_NO)))
    return resolved.withColumnRenamed(COLUMN_NO, alias)


def summarise_per_column(
    df: DataFrame,
    columns: Sequence[str],
    summarise: Callable[[DataFrame, Sequence[str]], DataFrame],
    group_cols: Sequence[str] = (),
    *,
    keep: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Apply ``summarise(values, group_columns)`` to the non-missing values of each column.

    Values are grouped by source column and ``group_cols``; the ``keep`` columns are passed through
    to ``summarise``. The result identifies the source column by ``column_name``.
    """
    value = col("value")
    melted = melt(df, columns, [*group_cols, *keep], value_type)
    non_missing = melted.where(
        is_valid_number(value) if value_type == "double" else value.isNotNull()
    )
    return resolve_column_names(
        summarise(non_missing, [COLUMN_NO, *group_cols]), columns
    )


def pad_missing_columns(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each of ``columns`` that has no ``column_name`` row in ``stats``."""
    column_lookup = create_lookup_table(
        stats.sparkSession, zip(columns), "column_name string"
    )
    return column_lookup.join(stats, "column_name", "left")
