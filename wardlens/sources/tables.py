"""Batch and stream readers for the input tables. Schemas are declared, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.schema import TABLE_SCHEMAS
from wardlens.sources.manifests import resolve_read_paths

BYTES_PER_MICRO_BATCH = 16 << 30
MAX_SMALL_SCAN_PARTITIONS = 8


def table_path(data_dir: str, name: str) -> str:
    """Return ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using the latest version if it is versioned."""
    paths = resolve_read_paths(spark, table_path(data_dir, name))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observation sheet. A missing measure is either null or NaN."""
    return read_table(spark, data_dir, "visit_windows")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files to increase parallelism.

    Such files may contain a single row group, which only one task can read. Use this before work
    that costs more than the shuffle. Larger inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if len(df.inputFiles()) >= parallelism or not 0 < num_partitions <= parallelism:
        return df
    return df.repartition(
        min(parallelism, MAX_SMALL_SCAN_PARTITIONS * num_partitions), key
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of bounded size."""
    # The file source rejects a plain file path, so use a glob that matches a file or a directory.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .parquet(pattern)
    )
