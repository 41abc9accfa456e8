"""Approximate column statistics from mergeable sketches, in one scan that shuffles no input rows.

Each column gets its own aggregate. Melting first would make every column a group, and Spark
falls back to sort-based aggregation of all values when a task holds more than a few sketch groups.

Sketches are merged in two stages: first across a few partitions, then per column and group.
No task receives the sketches for all columns from all partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from wardlens.functions.expressions import quoted
from wardlens.operators.reshape import (
    COLUMN_NO,
    pad_missing_columns,
    resolve_column_names,
)

MERGED_TOGETHER = 64

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.05%. Count, min and max are exact.
QUANTILE_SKETCH_SIZE = 2000
FIVE_NUMBER_SUMMARY = {
    "min_value": 0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "max_value": 1,
}


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``n_present`` and HyperLogLog estimate ``approx_distinct``."""
    sketch_template = f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {DISTINCT_SKETCH_BITS})"
    merged = _partial_sketches(
        df, columns, [], f"count({{0}}) AS n, {sketch_template} AS sketch"
    ).agg(
        F.sum("n").alias("n_present"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )
    return pad_missing_columns(resolve_column_names(merged, columns), columns).fillna(0)


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return approximate quartiles and exact count, min and max per column and non-empty group."""
    sketch_template = (
        f"kll_sketch_agg_double(double({{0}}), {QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    merged = _partial_sketches(df, columns, group_cols, sketch_template).agg(
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    n = kll_sketch_get_n_double("sketch")
    probabilities = lit(list(map(float, FIVE_NUMBER_SUMMARY.values())))
    quantiles = when(n > 0, kll_sketch_get_quantile_double("sketch", probabilities))
    return (
        resolve_column_names(merged, columns)
        .withColumns({"n": n, "quantiles": quantiles})
        .where(col("n") > 0)
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(FIVE_NUMBER_SUMMARY)
            }
        )
        .drop("sketch", "quantiles")
    )


def _partial_sketches(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str], agg_template: str
) -> GroupedData:
    """Compute partial aggregates for each column and group them for the final merge.

    ``agg_template`` is SQL in which ``{0}`` is the placeholder for the column.
    """
    dtypes = dict(df.dtypes)

    def nan_to_null(name: str) -> str:
        may_be_nan = dtypes[name] in ("float", "double")
        return f"nanvl({quoted(name)}, NULL)" if may_be_nan else quoted(name)

    agg_exprs = ", ".join(
        f"struct({agg_template.format(nan_to_null(name))})" for name in columns
    )
    return (
        df.withColumn("_part", floor(spark_partition_id() / MERGED_TOGETHER))
        .groupBy(*group_cols, "_part")
        .agg(expr(f"array({agg_exprs})").alias("columns"))
        .select(posexplode("columns").alias(COLUMN_NO, "figures"), *group_cols)
        .select(COLUMN_NO, *group_cols, "figures.*")
        .groupBy(COLUMN_NO, *group_cols)
    )
