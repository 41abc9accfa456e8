"""Apply a stateful user-defined function to the sorted rows of each group.

``applyInPandas`` loads each group whole and unsorted, so a very large visit would exhaust a task's
memory. Here Spark sorts the rows, spilling to disk if needed, and the function consumes them from
an iterator. Only the columns that it reads are transferred to Python, in Arrow batches.

    @row_function(reads=["row_no", "icu"], returns="row_no long, n_icu_rows long")
    def count_icu_rows(rows):
        running_total = 0
        for row in rows:
            running_total += row.icu
            yield row.row_no, running_total
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby, pairwise, starmap
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.functions.expressions import quoted
from wardlens.operators.tasks import buffer_batches, map_partitions

OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class GroupFunction(ABC):
    """A user ``function`` with its input columns (``reads``) and output schema (``returns``)."""

    function: Callable[[Iterator], Iterable]
    reads: Sequence[str]
    returns: str

    @abstractmethod
    def decode(self, batch: pa.RecordBatch) -> Sequence | pd.DataFrame:
        """Convert an Arrow batch to a form that can be sliced by group."""

    @abstractmethod
    def call(self, chunks: Iterator) -> Iterable:
        """Apply the function to the chunks of one group and return its results."""

    @abstractmethod
    def encode(self, results: Iterator, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Convert the results of multiple groups to Arrow batches."""


class RowFunction(GroupFunction):
    """Takes an iterator of named tuples and returns or yields tuples. Nulls map to ``None``."""

    def decode(self, batch: pa.RecordBatch) -> Sequence:
        row_type = namedtuple("Row", self.reads, rename=True)
        return list(
            starmap(row_type, zip(*(column.to_pylist() for column in batch.columns)))
        )

    def call(self, chunks: Iterator) -> Iterable:
        return self.function(chain.from_iterable(chunks))

    def encode(self, results: Iterator, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for rows in batched(map(_copy_row, results), OUTPUT_BATCH_ROWS):
            columns = zip(zip(*rows, strict=True), schema.types, strict=True)
            yield pa.record_batch(list(starmap(pa.array, columns)), schema=schema)


class FrameFunction(GroupFunction):
    """Takes an iterator of pandas DataFrames (usually one) and returns or yields DataFrames."""

    def decode(self, batch: pa.RecordBatch) -> pd.DataFrame:
        return batch.to_pandas()

    def call(self, chunks: Iterator) -> Iterable:
        return self.function(chunk.reset_index(drop=True) for chunk in chunks)

    def encode(self, results: Iterator, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for frames in buffer_batches(filter(len, results), OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pandas(
                pd.concat(frames), schema, preserve_index=False
            )


def row_function(
    reads: Sequence[str], returns: str
) -> Callable[[Callable], RowFunction]:
    """Return a decorator that wraps a function in a :class:`RowFunction`."""
    return lambda func: RowFunction(func, tuple(reads), returns)


def frame_function(
    reads: Sequence[str], returns: str
) -> Callable[[Callable], FrameFunction]:
    """Return a decorator that wraps a function in a :class:`FrameFunction`."""
    return lambda func: FrameFunction(func, tuple(reads), returns)


def apply_per_group(
    df: DataFrame, key: str, order: Sequence[str], func: GroupFunction
) -> DataFrame:
    """Call ``func`` once per value of ``key``, including null, and return the combined output.

    The function receives the group's rows in ascending ``order``, including duplicates, and may
    stop early. State held in its local variables lasts for one group. It may be called again if a
    task is retried. A large group runs on a single core but needs no more memory than a small one.
    """
    schema = StructType.fromDDL(func.returns)
    arrow_schema = to_arrow_schema(schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for (_, key_value), chunks in groupby(
            _iter_group_slices(batches, func), itemgetter(0)
        ):
            try:
                yield from func.call(map(itemgetter(1), chunks))
            except Exception as error:
                error.add_note(f"The function failed on {key} {key_value}")
                raise

    sorted_df = (
        df.repartition(quoted(key))
        .sortWithinPartitions(*map(quoted, [key, *order]))
        .select(quoted(key), struct(*map(quoted, func.reads)))
        .toDF("key", "row")
    )
    return map_partitions(
        sorted_df,
        lambda batches: func.encode(process_groups(batches), arrow_schema),
        schema,
    )


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch], func: GroupFunction
) -> Iterator[tuple]:
    """Yield ``((group number, key), rows)`` for each group's slice of each batch."""
    group, previous_key = (0, None), None
    for batch in filter(len, batches):
        keys = batch["key"]
        rows = func.decode(pa.RecordBatch.from_struct_array(batch["row"]))
        # Dictionary encoding makes null equal null and NaN equal NaN, matching Spark's grouping.
        padded_keys = pa.concat_arrays(
            [keys[:1] if previous_key is None else previous_key, keys]
        )
        key_changed = (
            np.diff(padded_keys.dictionary_encode(null_encoding="encode").indices) != 0
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changed[1:]) + 1), len(keys)]
        ):
            if key_changed[start] or not group[0]:
                group = group[0] + 1, keys[start].as_py()
            yield group, rows[start:stop]
        previous_key = keys[-1:]


def _copy_row(row: Sequence[Any]) -> list[Any]:
    """Shallow-copy a row's lists and dicts, since a function may mutate them after yielding."""
    return [value.copy() if isinstance(value, list | dict) else value for value in row]
