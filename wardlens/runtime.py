"""Spark session setup and helpers for checkpointing, join hints and concurrent execution."""

from __future__ import annotations

import os
import tempfile
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 6
BROADCAST_ROWS = 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Generated code for wide rows is slow to compile, and the default cache evicts it too soon.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# TCP delayed ACKs add latency to every Python task, which affects short tasks most.
UNIX_SOCKET_CONFIG = {"spark.python.unix.domain.socket.enabled": "true"}

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs do not require them."""
    builder = SparkSession.builder.appName("wardlens")
    if master:
        builder = builder.master(master)
    # Local mode only: a cluster's temp directories may exceed the Unix socket path length limit.
    if master and master.startswith("local") and os.name == "posix":
        builder = builder.config(map=UNIX_SOCKET_CONFIG)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, used for checkpoints and default outputs.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory.
    """
    context = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        )
        if not shared_dir:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
                )
            shared_dir = tempfile.mkdtemp(prefix="wardlens-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow join input and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark cannot estimate the size of an aggregate. It would shuffle the other side by the join key
    without being able to split skewed partitions, which it can do against a checkpointed table.
    """
    checkpointed = checkpoint(df)
    return (
        checkpointed.hint("broadcast")
        if checkpointed.count() <= max_rows
        else checkpointed
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins in which both sides grow with the input.

    Spark estimates size from compressed files and counts an array as a single value. It can mistake
    a gigabyte of packed rows for a few megabytes and collect them to the driver for a broadcast.
    """
    return df.hint("merge")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows, raising ``ValueError`` rather than truncating a larger result."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a lookup table as a local relation, so that the optimiser knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def once(factory: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``factory`` on first use and caches its result."""
    lock = threading.Lock()
    cached_factory = cache(factory)

    def get_result() -> Result:
        with lock:
            return cached_factory()

    return get_result
