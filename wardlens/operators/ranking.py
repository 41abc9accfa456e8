"""Ranking, sampling and running totals for groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardlens.runtime import checkpoint

# With this sample size, range sizes vary by about 10%.
SAMPLES_PER_RANGE = 100
MIN_RANGE_ROWS = 250


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark applies the limit on both sides of the shuffle, so a hot key sends at most ``n`` rows
    from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """Sample ``n`` rows by a seeded hash of their unique ``key``, independent of partitioning."""
    return df.orderBy(xxhash64(lit(seed), key), key).limit(n)


def compute_range_partitions(df: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Compute range partitions for a materialised DataFrame on its unique ``keys``.

    Returns the number of ranges and an expression for each row's zero-based range ID.

    There are at most as many ranges as shuffle partitions. Unlike in ``repartitionByRange``, the
    bounds are literals in the plan, so every scan of the table uses the same ones without a
    shuffle. They come from a sample of fixed size per range, which affects only the balance: the
    binary search never assigns a higher key to a lower range, regardless of the bounds.
    """
    n_rows, key = df.count(), struct(*keys)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(shuffle_partitions, n_rows // MIN_RANGE_ROWS)
    if n_ranges <= 1:
        return 1, lit(0)

    sample_hash = pmod(xxhash64(lit("range bounds"), key), lit(n_rows))
    sampled_keys = df.where(sample_hash < n_ranges * SAMPLES_PER_RANGE).select(
        key.alias("key")
    )
    quantiles = transform(
        sequence(lit(1), lit(n_ranges - 1)),
        lambda i: get("sample", (size("sample") / n_ranges * i).cast("int")),
    )
    sorted_sample = sampled_keys.agg(sort_array(collect_list("key")).alias("sample"))
    (bounds_json,) = sorted_sample.select(to_json(quantiles)).first()
    bounds = from_json(lit(bounds_json), ArrayType(sampled_keys.schema["key"].dataType))
    steps = lit([1 << bit for bit in reversed(range((n_ranges - 1).bit_length()))])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    return n_ranges, aggregate(steps, lit(0), binary_search_step)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each group's exclusive running sum, ``<column>_before``, and its sum, ``<column>_total``.

    ``order_by`` must be unique within a group. The rows are computed once and shuffled once, into
    evenly sized ranges, regardless of group skew. Subtotals per group and range are aggregated
    before that shuffle. Each such segment then gets an offset row holding the sums of the
    preceding segments, and a window within the range continues from that offset.
    """
    checkpointed = checkpoint(df)
    segment_cols = ["_range", *group_cols]
    n_ranges, range_id = compute_range_partitions(
        checkpointed, [*group_cols, *order_by]
    )
    rows = checkpointed.withColumn("_range", range_id)

    group_window = Window.partitionBy(*group_cols)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_segments = group_window.orderBy("_range").rowsBetween(*preceding_frame)
    segment_window = Window.partitionBy(*group_cols, "_range").orderBy(
        desc("_opens"), *order_by
    )
    preceding_rows = segment_window.rowsBetween(*preceding_frame)

    def sum_over(name: str, window: Window) -> Column:
        return coalesce(F.sum(name).over(window), lit(0))

    def from_offset_row(name: str) -> Column:
        return first(name).over(preceding_rows)

    offset_rows = (
        rows.groupBy(*segment_cols)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *segment_cols,
            lit(True).alias("_opens"),
            *(
                sum_over(name, preceding_segments).alias(f"{name}_before")
                for name in value_cols
            ),
            *(
                sum_over(name, group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    prefix_sums = {
        f"{c}_before": from_offset_row(f"{c}_before") + sum_over(c, preceding_rows)
        for c in value_cols
    }
    return (
        rows.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(n_ranges, "_range")
        .withColumns(
            prefix_sums
            | {f"{name}_total": from_offset_row(f"{name}_total") for name in value_cols}
        )
        .where(isnull("_opens"))
        .drop("_range", "_opens")
    )
