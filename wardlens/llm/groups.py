"""Skew-tolerant group aggregation and row lookup by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from wardlens.functions.expressions import quoted
from wardlens.runtime import checkpoint

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

# A key is hot if its row count exceeds the threshold and it is among the most frequent keys.
# At most MAX_HOT_KEYS keys qualify.
HOT_KEY_ROW_THRESHOLD = 16
MAX_HOT_KEYS = 1_000_000


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    lookup: DataFrame | None = None,
    **agg_specs: AggregateSpec,
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Each aggregate is ``(F.sum | F.min | F.max, value)``. Groups are salted by hashing ``salt_by``.
    One partial aggregate per salt is merged, and the result is joined back on key and salt. The
    columns of ``lookup``, which must have one row per group, are attached the same way.
    ``keys`` must not be null. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", _salt(rows, salt_by))
    window = Window.partitionBy(*keys)
    aggregates = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in agg_specs.items())
        )
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in agg_specs.items()}
        )
    )
    if lookup is not None:
        aggregates = aggregates.join(lookup, list(keys))
    return salted.join(aggregates, [*keys, "_salt"]).drop("_salt")


def row_key(*content_cols: str) -> Column:
    """Build a compact key whose content hash distinguishes rows with null or duplicate IDs."""
    return struct("doc_id", xxhash64(*content_cols).alias("content")).alias("row_key")


def split_hot_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``docs`` into regular rows and rows with a hot ``doc_id`` (``None`` if there are none).

    Content hashing cannot distribute identical rows across tasks, so they need separate handling.
    Only ``doc_id`` is read to detect hot keys, and null is treated like any other ID.
    """
    key_col = f"_{uuid.uuid4().hex}"
    id_key = struct("doc_id")
    key_counts = checkpoint(
        docs.groupBy(id_key.alias(key_col))
        .count()
        .where(col("count") > HOT_KEY_ROW_THRESHOLD)
    )
    n_rows = key_counts.agg(F.sum("count")).first()[0]
    if not n_rows:
        return docs, None
    hot_keys = broadcast(
        key_counts.where(col("count") >= n_rows / MAX_HOT_KEYS).select(key_col)
    )
    is_hot = id_key == col(key_col)
    return docs.join(hot_keys, is_hot, "left_anti"), docs.join(
        hot_keys, is_hot, "left_semi"
    )


def lookup_rows_by_key(docs: DataFrame, selection: DataFrame, key: Column) -> DataFrame:
    """Join each row of ``selection`` to the row of ``docs`` identified by its ``row_key``.

    The other columns of ``selection`` are carried through. If several documents share a key, the
    first in sort order is used. Regular rows are shuffled once, on a key that duplicate texts share
    only if their ``doc_id`` also matches. Hot-key rows are reduced before the shuffle, and
    ``selection`` is salted by its other columns for the join with them.
    """
    key_col, temp_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    docs, hot_docs = split_hot_keys(docs.drop(*selection.drop("row_key").columns))
    selection = selection.withColumnRenamed("row_key", key_col)
    sort_cols = [
        quoted(field.name)
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
    ]
    window = (
        Window.partitionBy(key_col)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use a running count because row_number would make Spark sort the texts before the shuffle.
    ranked = docs.withColumn(key_col, key).withColumn(temp_col, count("*").over(window))
    matched = (
        ranked.where(col(temp_col) == 1)
        .join(selection, key_col)
        .drop(key_col, temp_col)
    )
    if hot_docs is None:
        return matched
    first_row = min_by(struct("*"), struct(*sort_cols)).alias(temp_col)
    deduplicated = (
        hot_docs.groupBy(key.alias(key_col))
        .agg(first_row)
        .select(key_col, f"{temp_col}.*")
    )
    return matched.union(_salted_join(deduplicated, selection, key_col).drop(key_col))


def _salted_join(unique_rows: DataFrame, skewed_rows: DataFrame, key: str) -> DataFrame:
    """Run a salted one-to-many join, replicating each unique row only to the salts its key uses."""
    salt_col = f"_{uuid.uuid4().hex}"
    salted = skewed_rows.withColumn(
        salt_col, _salt(skewed_rows, *map(quoted, skewed_rows.columns))
    )
    replicated = unique_rows.join(
        salted.select(key, salt_col).distinct(), key
    ).repartition(key, salt_col)
    return replicated.join(salted, [key, salt_col]).drop(salt_col)


def _salt(rows: DataFrame, *salt_by: str) -> Column:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*salt_by), lit(n_partitions)).cast("int")
