"""Preserve row order across Parquet files, which Spark reads in order of size rather than name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardlens.operators.ranking import running_totals
from wardlens.runtime import broadcast_if_small, checkpoint

MAX_BROADCAST_FILES = 200_000


def sort_by_uniform_range(df: DataFrame, column: str, upper_bound: float) -> DataFrame:
    """Sort by a column that is uniformly distributed between 0 and ``upper_bound``.

    When the result is written, file name order matches row order. Unlike ``orderBy``, this needs
    no sampling pass to find the partition bounds.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = least(
        floor(col(column) / max(upper_bound, 1) * n_partitions), lit(n_partitions - 1)
    )
    return df.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions(column)


def select_in_stored_order(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` in storage order, adding each row's zero-based ``position``.

    Rows read from Parquet are ordered by file path and row index, so filtered-out rows leave gaps.
    Shorter paths sort first, which puts part 100000 after part 99999. Any other input keeps its
    partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(*columns, metadata["file_path"], metadata["row_index"])
    except AnalysisException:
        fallback_keys = spark_partition_id(), monotonically_increasing_id()
        indexed = checkpoint(df.select(*columns, *fallback_keys))
    indexed = indexed.toDF(*columns, "_file", "_index")
    min_index = F.min("_index")
    max_index = F.max("_index")
    index_range = min_index.alias("first"), (max_index - min_index + 1).alias("n")
    files = checkpoint(indexed.groupBy("_file").agg(*index_range))
    with_path_length = files.withColumn("length", length("_file"))
    ranked = running_totals(with_path_length, [], ["length", "_file"], ["n"])
    file_offsets = ranked.selectExpr("_file", "n_before - first AS _shift")
    numbered = indexed.join(
        broadcast_if_small(file_offsets, MAX_BROADCAST_FILES), "_file"
    ).select(*columns, expr("_index + _shift AS position"))
    return sort_by_uniform_range(
        numbered, "position", files.agg(F.sum("n")).first()[0] or 0
    )
