"""Helpers for running Arrow functions inside Spark tasks.

They let a task buffer its input before writing output. A worker that writes a lot while much of its
input is still unread fills its socket buffers in both directions, which hangs on some Linux kernels.
On unaffected systems, set ``spark.wardlens.readAheadBytes`` to 0 to save memory.
"""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

State = TypeVar("State")

TASK_ID = "_task"
MAX_TASKS = 100_000
READ_AHEAD_CONFIG_KEY = "spark.wardlens.readAheadBytes"
READ_AHEAD_BYTES = 256 << 20
FAN_IN = 16
# Some Python versions freeze a few hundred objects of their own.
GC_FREEZE_THRESHOLD = 10_000


def group_by_task(df: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Group by the integer ``_task`` and ``keys``, assigning task IDs to partitions round-robin.

    These groups cost far more to process than their size suggests. Hash partitioning would leave
    some partitions empty, and adaptive query execution would coalesce the rest.
    """
    return df.repartitionById(min(n_tasks, MAX_TASKS), TASK_ID).groupBy(TASK_ID, *keys)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition's batches in order, producing any number of batches."""
    read_ahead_bytes = int(
        df.sparkSession.conf.get(READ_AHEAD_CONFIG_KEY, str(READ_AHEAD_BYTES))
    )

    def transform_with_read_ahead(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = buffer_batches(batches, read_ahead_bytes, lambda batch: batch.nbytes)
        return transform(batch for buffer in buffers for batch in buffer)

    return df.mapInArrow(transform_with_read_ahead, schema)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map ``transform`` over each record batch, without a shuffle."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from transform(batch)

    return map_partitions(df, transform_batches, schema)


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], State],
    merge: Callable[[State, State], State],
) -> State | None:
    """Summarise each batch of a materialised DataFrame and tree-reduce the summaries in row order.

    A summary consists of plain values and arrays, and its size must not grow with the row count. No
    task receives more than ``FAN_IN`` summaries. Returns ``None`` for an empty DataFrame.
    """
    return reduce_partitions(df, lambda batches: map(summarise, batches), merge)


def reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterator[State]],
    merge: Callable[[State, State], State],
) -> State | None:
    """Summarise each partition and tree-reduce the summaries, as in :func:`reduce_batches`.

    ``summarise`` takes a partition's batches and yields any number of summaries.
    """

    def merge_and_serialise(
        partition_id: int, states: Iterator[State]
    ) -> Iterator[pa.RecordBatch]:
        if (first := next(states, None)) is not None:
            payload = pickle.dumps(reduce(merge, states, first))
            yield pa.record_batch({"part": [partition_id], "state": [payload]})

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            TaskContext.get().partitionId(), summarise(filter(len, batches))
        )

    def merge_adjacent_partitions(partials: pa.Table) -> pa.Table:
        states = map(pickle.loads, partials.sort_by("part")["state"].to_pylist())
        return pa.Table.from_batches(
            merge_and_serialise(partials[TASK_ID][0].as_py(), states)
        )

    summaries = df.mapInArrow(summarise_partition, "part long, state binary")
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = -(-n_partitions // FAN_IN)
        with_task_id = summaries.withColumn(TASK_ID, (col("part") / FAN_IN).cast("int"))
        summaries = group_by_task(with_task_id, n_partitions).applyInArrow(
            merge_adjacent_partitions, summaries.schema
        )
    states = [pickle.loads(row.state) for row in sorted(summaries.collect())]
    return reduce(merge, states) if states else None


def buffer_batches(
    batches: Iterable[pa.RecordBatch],
    threshold: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[list[pa.RecordBatch]]:
    """Yield lists of batches, flushing when their total size reaches ``threshold`` or input ends."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= threshold:
            yield buffer
            buffer, buffered_size = [], 0
    if buffer:
        yield buffer


def freeze_imports() -> None:
    """Exclude loaded modules from garbage collection, once per worker, to speed up short tasks.

    Spark runs garbage collection on a reused worker after every task. Traversing NumPy, pandas and
    Arrow takes about 40 ms, which delays the next task. Reference cycles held by the calling task
    are also frozen and never freed, so call this before loading anything large.
    """
    if gc.get_freeze_count() < GC_FREEZE_THRESHOLD:
        gc.freeze()
