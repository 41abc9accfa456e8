"""PCA whitening of embeddings using an incremental eigendecomposition of their covariance.

Each partition computes the spectrum of its rows with centred rank-one updates, and the spectra are
merged by further updates in a tree reduction; see :mod:`wardlens.llm.spectra`. The covariance
matrix is never materialised. A second pass projects all rows onto the leading eigenvectors, and a
Rayleigh-Ritz step on that small matrix removes the rounding errors accumulated in that subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, arrow_udf, col, desc, lit, size, when

from wardlens.functions.arrow import to_matrix, to_vector
from wardlens.functions.expressions import quoted
from wardlens.llm.batches import lengths_to_offsets
from wardlens.llm.spectra import EPSILON, Spectrum, combine, extend, spectrum_of
from wardlens.operators.tasks import buffer_batches, reduce_batches, reduce_partitions
from wardlens.runtime import create_lookup_table
from wardlens.sources.workspace import Workspace

# Extra eigenvectors included in the refinement, as eigenvalues near the cutoff may nearly tie.
EXTRA_COMPONENTS = 8
# Approximate size of the row block used for each update of a partition's spectrum.
BLOCK_BYTES = 16 << 20
MODEL_SCHEMA = (
    "n_rows long, mean array<double>, variances array<double>, components array<double>, "
    "total_variance double"
)


@dataclass(frozen=True)
class Whitener:
    """The ``mean`` of ``n_rows`` vectors and their principal ``components``, one per row.

    ``variances`` are the eigenvalues of the population covariance (divisor ``n_rows``) in
    descending order, and ``total_variance`` is its trace.
    """

    n_rows: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def accepts(self, vector: Column) -> Column:
        """Check that a vector has the fitted dimension and contains only finite values."""
        return _is_valid_vector(vector, len(self.mean))

    def whiten(self, vector: Column) -> Column:
        """Return a vector's component scores scaled to unit variance, or null if it is invalid."""

        def project(vectors: pa.Array) -> pa.Array:
            is_valid = to_vector(vectors.is_valid())
            rows = to_vector(vectors.flatten()).reshape(is_valid.sum(), len(self.mean))
            offsets = pa.array(
                lengths_to_offsets(is_valid * len(self.variances)), pa.int32()
            )
            values = self._coordinates(rows).ravel()
            return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

        valid_vector = when(self.accepts(vector), vector.cast("array<double>"))
        return arrow_udf(project, "array<double>")(valid_vector)

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float | None:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This validates the fit on training data and measures drift on new data. Returns ``None``
        if there are no valid rows.
        """
        covariance = _covariance(
            _select_valid_vectors(df, column, len(self.mean)), self._coordinates
        )
        if covariance is None:
            return None
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def save(self, workspace: Workspace, name: str = "whitener") -> None:
        """Save the whitener as a single-row table."""
        arrays = (
            array.ravel().tolist()
            for array in (self.mean, self.variances, self.components)
        )
        row = (self.n_rows, *arrays, self.total_variance)
        workspace.table(
            name, lambda: create_lookup_table(workspace.spark, [row], MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str = "whitener") -> Whitener:
        """Load a whitener written by :meth:`save`."""
        n_rows, mean, variances, components, total_variance = workspace.read(
            name
        ).first()
        components = np.reshape(components, (len(variances), len(mean)))
        return cls(
            n_rows, np.array(mean), np.array(variances), components, total_variance
        )

    def _coordinates(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.components.T / np.sqrt(self.variances)


def fit_whitener(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> Whitener:
    """Fit up to ``n_components`` (default: all) on a numeric array column of a stored table.

    Only non-null, finite vectors are used, and only those with the most common length; ties go to
    the greater length. Duplicate rows are counted individually and other columns are ignored.
    Zero-variance directions are dropped, so empty or constant input yields no components.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace. Signs
    are chosen so that each component's largest-magnitude entry is positive.

    The table is scanned three times and never shuffled. A task holds one block of rows (16 MB or
    one Arrow batch) and a few d x d matrices, where d is the vector dimension. Each block costs d
    updates, each a product of such matrices, so use large Arrow batches when d is large.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("At least one component must be allowed")
    vector = col(quoted(column))
    length_counts = (
        df.where(is_finite(vector)).groupBy(size(vector).alias("length")).count()
    )
    most_common = (
        length_counts.where("length > 0").orderBy(desc("count"), desc("length")).first()
    )
    if not most_common:
        return Whitener(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)

    valid_df = _select_valid_vectors(df, column, most_common.length)
    n_rows, mean, eigenvalues, eigenvectors = reduce_partitions(
        valid_df, _partition_spectrum, combine
    )
    max_components = min(n_components or len(mean), n_rows - 1)
    basis = eigenvectors[:, ::-1][:, : max_components + EXTRA_COMPONENTS]
    variances, rotation = np.linalg.eigh(
        _covariance(valid_df, lambda block: (block - mean) @ basis)
    )
    selected = np.flatnonzero(variances > len(mean) * EPSILON * variances[-1])[::-1][
        :max_components
    ]
    # Rounding error in the mean gives identical vectors a tiny nonzero variance.
    selected = selected[
        variances[selected] > (len(mean) * EPSILON) ** 2 * (mean @ mean)
    ]
    components = (basis @ rotation[:, selected]).T
    largest = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    total_variance = float(eigenvalues.sum() / n_rows)
    return Whitener(
        n_rows, mean, variances[selected], components * np.sign(largest), total_variance
    )


def is_finite(vector: Column) -> Column:
    """Check that an array is not null and contains no null, NaN or infinite values."""
    non_finite = lit([float("nan"), float("inf"), float("-inf")])
    return arrays_overlap(vector.cast("array<double>"), non_finite).eqNullSafe(False)


def exact_squared_deviation(
    vector: Column, n_rows: int, sums: Sequence[int | None]
) -> Column:
    """Sum ``(n_rows * entry - sum) ** 2`` over the entries of an integer vector.

    Returns null if the vector is null or has the wrong length, or if the result or any of ``sums``
    overflows 64 bits.
    """
    if None in sums:
        return lit(None).cast("long")
    totals = np.array(sums, np.int64)

    def deviation(vectors: pa.Array) -> pa.Array:
        is_valid = to_vector(vectors.is_valid())
        x = np.zeros((len(vectors), len(totals)), np.int64)
        x[is_valid] = to_vector(vectors.flatten()).reshape(is_valid.sum(), len(totals))
        # Wrapping int64 arithmetic is exact if the result fits. A float estimate detects overflow.
        wrapped = np.square(n_rows * x - totals).sum(axis=1)
        estimate = np.square(float(n_rows) * x - totals).sum(axis=1)
        return pa.array(
            wrapped, mask=~is_valid | (wrapped < 0) | (estimate > 1.5 * 2**63)
        )

    return arrow_udf(deviation, "long")(when(size(vector) == len(totals), vector))


def _partition_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[Spectrum]:
    batch_groups = buffer_batches(batches, BLOCK_BYTES, lambda batch: batch.nbytes)
    blocks = (
        np.concatenate([to_matrix(batch[0]) for batch in group])
        for group in batch_groups
    )
    if (first := next(blocks, None)) is not None:
        yield reduce(extend, blocks, spectrum_of(first))


def _is_valid_vector(vector: Column, length: int) -> Column:
    return is_finite(vector) & (size(vector) == length)


def _select_valid_vectors(df: DataFrame, column: str, length: int) -> DataFrame:
    vector = col(quoted(column))
    return df.where(_is_valid_vector(vector, length)).select(
        vector.cast("array<double>").alias("vector")
    )


def _covariance(
    df: DataFrame, project: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Compute the covariance of the projected rows in one pass. They must be nearly centred."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack([project(to_matrix(batch[0])), np.ones(len(batch))])
        return augmented.T @ augmented

    sums = reduce_batches(df, compute_moments, np.add)
    if sums is None:
        return None
    means = sums / sums[-1, -1]
    return means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
