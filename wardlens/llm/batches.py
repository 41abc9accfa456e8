"""Helpers for byte-level processing of Arrow text batches within a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.functions.arrow import ArrowColumn, to_contiguous_array
from wardlens.llm.columns import sanitise_utf8
from wardlens.operators.tasks import map_batches

SLICE_BYTES = 2 << 20


def map_texts(
    docs_df: DataFrame, func: Callable[[pa.Array], Sequence[pa.Array]], columns: str
) -> DataFrame:
    """Apply ``func`` to the texts and return ``doc_id`` plus the output ``columns`` for each row.

    ``func`` receives a few megabytes of complete texts per call. Nulls become empty strings, and
    invalid UTF-8 is replaced with U+FFFD. No shuffle is required.
    """
    schema = StructType(
        [docs_df.select("doc_id").schema[0], *StructType.fromDDL(columns)]
    )
    names = schema.names

    def transform(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batch(batch):
            yield pa.record_batch([chunk.column(0), *func(chunk["text"])], names=names)

    return map_batches(docs_df.select("doc_id", sanitise_utf8()), transform, schema)


def slice_text_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of a few megabytes of text."""
    _, offsets = unpack_strings(batch["text"])
    starts = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def unpack_strings(values: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = to_contiguous_array(values.cast(pa.large_binary()))
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and byte offsets. Inverse of :func:`unpack_strings`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
