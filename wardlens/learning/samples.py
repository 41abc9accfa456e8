"""The input table and interface shared by all learners.

An experiment fits the same type of model many times, with different feature sets and hold-out
splits. Rows are stored once with all features and hold-out flags, and a learner receives the full
list of fits so that they can share each pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    floor,
    lit,
    posexplode,
    xxhash64,
    zip_with,
)

from wardlens.functions.arrow import to_matrix, to_vector
from wardlens.functions.expressions import columns_to_array, constant_literal
from wardlens.operators.splits import hashes_at_ranks
from wardlens.operators.tasks import map_batches
from wardlens.runtime import checkpoint

# Default maximum number of labelled rows used to fit a forest.
DEFAULT_TRAINING_ROWS = 100_000
MAX_HASH = 2**63 - 1
# Tree aggregation fan-in: the number of partitions whose partial sums are merged in one task.
MERGED_TOGETHER = 64

SCORED_SCHEMA = "fit int, id bigint, label int, held_out boolean, score double"


@dataclass(frozen=True)
class FitSpec:
    """One model fit: its feature indices in ``x``, split index in ``held_out``, and seed."""

    features: tuple[int, ...]
    split: int = 0
    seed: int = 0

    def values(self) -> Column:
        """Return an array column of this fit's features, selected from ``x``."""
        indices = constant_literal(list(self.features), "array<int>")
        return F.transform(indices, lambda i: col("x")[i])


@dataclass(frozen=True)
class Samples:
    """Checkpointed rows with a unique ``id``, 0/1 ``label``, features ``x`` and ``held_out`` flags.

    ``features`` names the elements of ``x``, which must not be null or NaN.
    """

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        held_out: Column | None = None,
    ) -> Samples:
        """Build samples from the named columns. Defaults to one split with no rows held out."""
        samples_df = df.select(
            col(key).cast("bigint").alias("id"),
            col(label).cast("int").alias("label"),
            columns_to_array(features).alias("x"),
            (array(lit(False)) if held_out is None else held_out).alias("held_out"),
        )
        return cls(checkpoint(samples_df), tuple(features))

    @cached_property
    def n_rows(self) -> int:
        """The row count, which learners use to size their groups."""
        return self.rows.count()

    def fit(
        self, features: Sequence[str] | None = None, split: int = 0, seed: int = 0
    ) -> FitSpec:
        """Build a ``FitSpec`` for the named features, or for all features by default."""
        names = self.features if features is None else features
        return FitSpec(tuple(map(self.features.index, names)), split, seed)

    def names_of(self, fit: FitSpec) -> tuple[str, ...]:
        """Return the feature names of a fit, in the fit's order."""
        return tuple(self.features[i] for i in fit.features)

    def trains(self, training_rows: int | None) -> Column:
        """Return one flag per split indicating whether a row is in its training sample.

        Each split samples up to ``training_rows`` of the rows not held out, or all if ``None``.
        Sampling uses a hash of ``id``, so it is independent of feature values and partitioning.
        """
        if training_rows is not None and training_rows < 1:
            raise ValueError("training_rows must be positive, or None for all rows")
        if training_rows is None or self.n_rows <= training_rows:
            return F.transform("held_out", lambda held_out: ~held_out)
        id_hash = xxhash64(lit("training sample"), "id")
        n_splits = len(self.rows.first().held_out)
        candidates = (
            self.rows.select(
                id_hash.alias("hash"), posexplode("held_out").alias("split", "unseen")
            )
            .where("NOT unseen")
            .selectExpr("0 AS seed", "string(split) AS stratum", "hash")
        )
        ranks = {str(split): [training_rows] for split in range(n_splits)}
        hash_by_rank = hashes_at_ranks(candidates, ranks, self.n_rows)
        cutoffs = [
            hash_by_rank.get((0, split, training_rows), MAX_HASH) for split in ranks
        ]
        return zip_with(
            "held_out",
            constant_literal(cutoffs, "array<bigint>"),
            lambda held_out, cutoff: ~held_out & (id_hash <= cutoff),
        )

    def sampled(self, training_rows: int | None) -> DataFrame:
        """Return rows sampled for training in any split, marked as held out in the other splits."""
        not_sampled = F.transform(
            self.trains(training_rows), lambda is_sampled: ~is_sampled
        )
        return self.rows.withColumn("held_out", not_sampled).where(
            array_contains("held_out", False)
        )


class Learner(Protocol):
    """A classification algorithm and its hyperparameters, implemented as a frozen dataclass.

    For faster tuning, a learner may implement ``score_variants``, the equivalent of ``score`` for a
    list of :class:`LearnerVariant`, and set ``shares_passes`` if extra fits need no extra passes
    over the data. It must implement ``with_settings`` if any hyperparameters are not its own fields.
    """

    threshold: float
    """Scores above this predict class 1."""

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Train each fit on its training rows and score its held-out rows, or all if ``all_rows``.

        The result has ``SCORED_SCHEMA``, where ``fit`` is an index into ``fits``.
        """


class LearnerVariant(NamedTuple):
    """A fit paired with the learner that supplies its hyperparameters."""

    learner: Learner
    fit: FitSpec


def with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add a 0/1 ``prediction`` column by thresholding ``score``."""
    return scored_df.withColumn("prediction", (col("score") > threshold).cast("int"))


class SampleBlock(NamedTuple):
    """A batch of sample rows with the features and hold-out flags of a single fit."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    held_out: np.ndarray

    def where(self, indexer: np.ndarray) -> SampleBlock:
        """Select rows by boolean mask or index array."""
        return self._make(field[indexer] for field in self)

    def scored(self, fit_index: int, scores: np.ndarray) -> pa.RecordBatch:
        """Return these rows with their scores, in ``SCORED_SCHEMA``."""
        return self.described(fit_index, score=scores.astype(np.float64))

    def described(
        self, fit_index: int, **results: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a batch of ``fit``, ``id``, ``label`` and ``held_out``, followed by ``results``."""
        fit = np.full(len(self.ids), fit_index, np.int32)
        return pa.record_batch(
            {
                "fit": fit,
                "id": self.ids,
                "label": self.labels,
                "held_out": self.held_out,
                **results,
            }
        )


def blocks_of(batch: pa.RecordBatch | pa.Table) -> Callable[[FitSpec], SampleBlock]:
    """Decode a batch of samples once and return a function that extracts any fit's block."""
    ids = to_vector(batch["id"])
    labels = to_vector(batch["label"])
    x = to_matrix(batch["x"])
    held_out = to_matrix(batch["held_out"])

    def get_block(fit: FitSpec) -> SampleBlock:
        features = x.take(np.array(fit.features, int), axis=1)
        return SampleBlock(ids, labels, features, held_out[:, fit.split])

    return get_block


def reduce_training_rows(
    samples: Samples,
    fits: Mapping[int, FitSpec],
    summarise: Callable[[int, SampleBlock], np.ndarray],
    finalise: Callable[[int, np.ndarray], np.ndarray],
    *,
    with_held_out: bool = False,
) -> dict[int, np.ndarray]:
    """For each fit, sum ``summarise`` over its blocks of training rows and apply ``finalise``.

    Each partition emits one partial sum per fit. These are merged by tree aggregation, so no task
    receives more than ``MERGED_TOGETHER`` per fit. Only the final vectors, whose size is independent
    of the row count, are collected to the driver. An empty table gives an empty dict. Set
    ``with_held_out`` to include held-out rows in the blocks.
    """

    def serialise_vector(
        fit_index: int, partition_id: int, vector: np.ndarray
    ) -> pa.RecordBatch:
        row = {
            "fit": fit_index,
            "part": partition_id,
            "vector": vector.astype(np.float64).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for get_block in map(blocks_of, batches):
            for fit_index, fit in fits.items():
                block = get_block(fit)
                block = block if with_held_out else block.where(~block.held_out)
                sums[fit_index] = sums.get(fit_index, 0) + summarise(fit_index, block)
        partition_id = TaskContext.get().partitionId()
        yield from (
            serialise_vector(fit_index, partition_id, total)
            for fit_index, total in sums.items()
        )

    def merge_sums(
        sums_df: DataFrame, transform: Callable[[int, np.ndarray], np.ndarray]
    ) -> DataFrame:
        def sum_group(group: pa.Table) -> pa.Table:
            fit_index = group["fit"][0].as_py()
            partition_id = group["part"][0].as_py()
            total = sum(map(np.frombuffer, to_vector(group["vector"])))
            return pa.table(
                serialise_vector(fit_index, partition_id, transform(fit_index, total))
            )

        bucketed_df = sums_df.withColumn("part", floor(col("part") / MERGED_TOGETHER))
        return bucketed_df.groupBy("fit", "part").applyInArrow(
            sum_group, sums_df.schema
        )

    sums_df = samples.rows.mapInArrow(
        sum_partition, "fit long, part long, vector binary"
    )
    n_partitions = samples.rows.rdd.getNumPartitions()
    while n_partitions > MERGED_TOGETHER:
        sums_df, n_partitions = (
            merge_sums(sums_df, lambda _, total: total),
            n_partitions / MERGED_TOGETHER,
        )
    return {
        row.fit: np.frombuffer(row.vector)
        for row in merge_sums(sums_df, finalise).collect()
    }


def apply_models(
    samples: Samples,
    fits: Sequence[FitSpec],
    predict: Callable[[int, SampleBlock], np.ndarray],
    all_rows: bool,
) -> DataFrame:
    """Score rows with small fitted models via ``predict(fit_index, block)``, without a shuffle."""

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for fit_index, block in enumerate(map(blocks_of(batch), fits)):
            to_score = block.where(block.held_out | all_rows)
            yield to_score.scored(fit_index, predict(fit_index, to_score))

    return map_batches(samples.rows, score_batch, SCORED_SCHEMA)
