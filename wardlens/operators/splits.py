"""Seeded train/test splits and cross-validation folds with exact sizes, as column expressions.

Rows are ordered by a seeded hash of their integer key. The hash is one-to-one, so the order has no
ties and does not depend on the table's physical layout. Only the few hash values at the split
boundaries are collected; each row is then assigned to a split by comparing its hash with those
boundaries, without sorting or joining the table itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    broadcast,
    col,
    explode,
    get,
    lit,
    row_number,
    shiftright,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from wardlens.functions.expressions import constant_literal
from wardlens.runtime import collect_at_most

TEST_FRACTION = 0.25
MAX_CLASSES = 100
MAX_BUCKET_BITS = 16


def holdout_flags(
    df: DataFrame,
    key: str,
    label: str | None,
    seeds: Sequence[int],
    test_share: float = TEST_FRACTION,
    max_classes: int = MAX_CLASSES,
) -> Column:
    """Return one test-set flag per seed, holding out ``test_share`` of each class, rounded up.

    Without a ``label``, the split is not stratified.
    """
    if not 0 < test_share <= 1:
        raise ValueError("test_share must lie above 0 and at most at 1")
    stratum = col(label) if label else lit(0)
    split_ids = _assign_splits(
        df, key, stratum, seeds, lambda n: [math.ceil(n * test_share)], max_classes
    )
    return transform(split_ids, lambda split_id: split_id == 0)


def fold_number(
    df: DataFrame,
    key: str,
    n_folds: int,
    seed: int,
    stratify_by: str | None = None,
    max_classes: int = MAX_CLASSES,
) -> Column:
    """Return each row's zero-based fold. If sizes are uneven, the first folds get one extra row.

    With ``stratify_by``, each class is split into folds independently.
    """
    if n_folds < 2:
        raise ValueError("There must be at least two folds")

    def get_fold_end_ranks(n: int) -> list[int]:
        fold_size, remainder = divmod(n, n_folds)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    stratum = col(stratify_by) if stratify_by else lit(0)
    return get(
        _assign_splits(df, key, stratum, [seed], get_fold_end_ranks, max_classes), 0
    )


def fold_flags(fold: Column, n_folds: int) -> Column:
    """Return one flag per fold indicating whether the row is held out."""
    fold_ids = constant_literal(list(range(n_folds)), "array<int>")
    return zip_with(
        fold_ids,
        array_repeat(fold, n_folds),
        lambda fold_id, row_fold: fold_id == row_fold,
    )


def split_name(is_held_out: Column) -> Column:
    """Return ``test`` for held-out rows and ``train`` otherwise."""
    return when(is_held_out, "test").otherwise("train")


def _assign_splits(
    df: DataFrame,
    key: str,
    stratum: Column,
    seeds: Sequence[int],
    get_end_ranks: Callable[[int], list[int]],
    max_classes: int,
) -> Column:
    """Return each row's split index for every seed.

    ``get_end_ranks(n)`` gives the end rank of every split but the last, for a stratum of ``n`` rows.
    """
    stratum = stratum.cast("string")
    rows = df.select(stratum.alias("stratum"), key)
    stratum_sizes = dict(
        collect_at_most(rows.groupBy("stratum").count(), max_classes, "classes")
    )
    if None in stratum_sizes:
        raise ValueError("Rows without a class cannot be stratified")
    end_ranks = {name: get_end_ranks(size) for name, size in stratum_sizes.items()}

    seed_values = constant_literal(list(seeds), "array<bigint>")
    hashed = rows.withColumn("seed", explode(array_distinct(seed_values))).select(
        "seed", "stratum", xxhash64("seed", key).alias("hash")
    )
    hash_by_rank = hashes_at_ranks(hashed, end_ranks, sum(stratum_sizes.values()))
    split_bounds = {
        name: [[hash_by_rank[seed, name, rank] for rank in ranks] for seed in seeds]
        for name, ranks in end_ranks.items()
    }
    return zip_with(
        seed_values,
        try_element_at(
            constant_literal(split_bounds, "map<string, array<array<bigint>>>"), stratum
        ),
        lambda seed, bounds: F.size(
            F.filter(bounds, lambda bound: xxhash64(seed, key) > bound)
        ),
    )


def hashes_at_ranks(
    hashed: DataFrame, ranks: dict[str, list[int]], n_rows: int
) -> dict[tuple[int, str, int], int]:
    """Map ``(seed, stratum, rank)`` to its ``hash`` for each requested rank that exists.

    Rows are counted per hash-prefix bucket, and only buckets containing a requested rank are sorted.
    """
    bucket_bits = min(MAX_BUCKET_BITS, 1 + n_rows.bit_length() // 2)
    target_ranks = try_element_at(
        constant_literal(ranks, "map<string, array<bigint>>"), "stratum"
    )
    bucket_keys = ["seed", "stratum", "bucket"]
    bucketed = hashed.withColumn("bucket", shiftright("hash", 64 - bucket_bits))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("seed", "stratum").orderBy("bucket")
    )
    target_buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn("before", cumulative_count - col("count"))
        .withColumn("rank", explode(array_distinct(target_ranks)))
        .withColumn("wanted_place", col("rank") - col("before"))
        .where(col("wanted_place").between(1, col("count")))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("seed", "stratum", "rank").orderBy("hash")
    )
    # Both the broadcast table and the collected result have one row per seed and requested rank.
    matches = (
        bucketed.join(broadcast(target_buckets), bucket_keys)
        .withColumn("place", rank_in_bucket)
        .where(col("place") == col("wanted_place"))
    )
    return {(row.seed, row.stratum, row.rank): row.hash for row in matches.collect()}
