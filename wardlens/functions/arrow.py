"""Executor-side helpers for reading Arrow data and converting it to and from NumPy arrays."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_vector(column: ArrowColumn) -> np.ndarray:
    """Convert a flat column to a 1-D NumPy array. Numeric nulls become NaN."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return _reshape_to_rows(
        to_vector(to_contiguous_array(column).flatten()), len(column)
    )


def to_blobs(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value to avoid per-element JVM work in shuffles."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_blobs(column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Decode a matrix encoded by :func:`to_blobs`."""
    return _reshape_to_rows(
        np.frombuffer(b"".join(to_vector(column)), dtype), len(column)
    )


def read_parquet_file(uri: str) -> pa.Table:
    """Read one Parquet file written by Spark to a shared mount, HDFS or an object store."""
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with filesystem.open_input_file(path) as source:
        return ParquetFile(source).read(use_threads=False)


def _reshape_to_rows(values: np.ndarray, n_rows: int) -> np.ndarray:
    return values.reshape(n_rows, len(values) // max(n_rows, 1))
