"""Train the forests of many fits in one job, and score rows without a shuffle.

An experiment needs tens of thousands of trees, so training is parallelized over *trees*. They are
fitted on a bounded sample of the labelled rows, which is stored once and read by each training
task. The resulting *tree batches* are stored as a table. For scoring, the rows, which are not
bounded, stay in their partitions, and each task reads the tree batches from storage one file at a
time. No tree passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import Enum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlens.functions.arrow import read_parquet_file, to_matrix, to_vector
from wardlens.learning.samples import SampleBlock, FitSpec, Samples, blocks_of
from wardlens.learning.trees import (
    NODE_DTYPE,
    TreeArrays,
    bootstrap_weights,
    compute_impurity_importances,
    generate_tree_keys,
)
from wardlens.operators.tasks import (
    buffer_batches,
    map_batches,
    map_partitions,
    reduce_batches,
)
from wardlens.sources.workspace import Workspace

# Target entries (trees times rows) per task, and per array within a task. Neither affects results.
TASK_ENTRIES = 20_000_000
ARRAY_ENTRIES = 60_000
GROVE_BYTES = 4 << 20
# Number of feature values and vote totals that a task buffers per scan of the tree batches.
SCORED_CELLS = 16_000_000
FULL_DEPTH = (2**31 - 1,)
# Importances are rounded to multiples of this, so their sums are exact in any order.
IMPORTANCE_UNIT = 2.0**-36

TREE_BATCH_SCHEMA = "fit long, first_tree long, roots array<long>, nodes binary"
VOTES_SCHEMA = "fit int, id bigint, label int, held_out boolean, voters bigint, votes array<double>"


class VoteScope(Enum):
    """Which rows a tree votes on."""

    HELD_OUT = "the held-out rows"
    ALL = "all rows"
    OUT_OF_BAG = "the rows that it did not train on"


class TreeTrainingTask(NamedTuple):
    """Trees to train for one fit. ``grow(training rows, trees)`` yields ``(nodes, n_trees)``."""

    fit_no: int
    fit: FitSpec
    trees: range
    grow: Callable[[SampleBlock, range], Iterable[tuple[np.ndarray, int]]]


def compute_task_count(
    samples: Samples, training_rows: int | None, n_trees: int
) -> int:
    """Return a task count that bounds the work per task and is a multiple of the core count."""
    cores = samples.rows.sparkSession.sparkContext.defaultParallelism
    entries = max(min(samples.n_rows, training_rows or samples.n_rows), 1) * n_trees
    return cores * math.ceil(entries / TASK_ENTRIES / cores)


def compute_trees_per_task(samples: Samples, training_rows: int | None) -> int:
    """Return the number of trees that fill one task's ``TASK_ENTRIES`` budget."""
    return max(
        TASK_ENTRIES // max(min(samples.n_rows, training_rows or samples.n_rows), 1), 1
    )


def compute_trees_per_array(n_rows: int) -> int:
    """Return the number of trees that a task processes at once for ``n_rows`` rows."""
    return max(ARRAY_ENTRIES // max(n_rows, 1), 1)


def train_tree_batches(
    samples: Samples,
    training_tasks: Sequence[TreeTrainingTask],
    training_rows: int | None,
) -> DataFrame:
    """Train the trees, excluding held-out rows, and return them in ``TREE_BATCH_SCHEMA``."""
    spark = samples.rows.sparkSession
    n_trees = sum(len(training_task.trees) for training_task in training_tasks)
    n_tasks = min(
        compute_task_count(samples, training_rows, n_trees), len(training_tasks)
    )
    read_sample = _store_training_sample(samples, training_rows)

    def run_training_tasks(task_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = read_sample()
        if not len(rows):
            return
        get_block = blocks_of(rows)
        for task_id in task_batch["id"].to_pylist():
            for training_task in training_tasks[task_id::n_tasks]:
                block = get_block(training_task.fit)
                yield from _build_tree_batches(
                    training_task, block.where(~block.held_out)
                )

    return map_batches(
        spark.range(n_tasks, numPartitions=n_tasks),
        run_training_tasks,
        TREE_BATCH_SCHEMA,
    )


def sum_feature_importances(
    tree_batches: DataFrame, samples: Samples, fit: FitSpec, training_rows: int | None
) -> np.ndarray:
    """Sum :func:`compute_impurity_importances` per feature over a fit's stored trees."""
    read_sample = _store_training_sample(samples, training_rows)

    def sum_batch_importances(batch: pa.RecordBatch) -> np.ndarray:
        rows = blocks_of(read_sample())(fit)
        total = np.zeros(len(fit.features))
        rows = rows.where(~rows.held_out)
        for tree_batch in batch.to_pylist():
            nodes = np.frombuffer(tree_batch["nodes"], NODE_DTYPE)
            for tree_no, root in enumerate(
                tree_batch["roots"], tree_batch["first_tree"]
            ):
                (weights,) = bootstrap_weights(
                    generate_tree_keys(fit.seed, range(tree_no, tree_no + 1)), rows.ids
                )
                total += np.rint(
                    compute_impurity_importances(nodes, root, rows.x, weights)
                    / IMPORTANCE_UNIT
                )
        return total

    total = reduce_batches(tree_batches, sum_batch_importances, np.add)
    return np.zeros(len(fit.features)) if total is None else total * IMPORTANCE_UNIT


def _store_training_sample(
    samples: Samples, training_rows: int | None
) -> Callable[[], pa.Table]:
    """Write the training sample to storage and return a function that tasks call to read it."""
    spark, sample_df = samples.rows.sparkSession, _cast_features_to_float(
        samples.sampled(training_rows)
    )
    sample_df = sample_df.coalesce(spark.sparkContext.defaultParallelism)
    files = (
        Workspace.open(spark, "sample", None)
        .table("rows", lambda: sample_df)
        .inputFiles()
    )
    return lambda: pa.concat_tables(map(read_parquet_file, files)).sort_by("id")


def _build_tree_batches(
    training_task: TreeTrainingTask, rows: SampleBlock
) -> Iterator[pa.RecordBatch]:
    """Train a task's trees and yield them in batches, flushing on reaching ``GROVE_BYTES``."""
    first_tree = training_task.trees.start
    roots = []
    nodes = bytearray()
    for new_nodes, n_trees in training_task.grow(rows, training_task.trees):
        node_offset = len(nodes) // NODE_DTYPE.itemsize
        roots += range(node_offset, node_offset + n_trees)
        nodes += new_nodes.tobytes()
        if (
            len(nodes) >= GROVE_BYTES
            or first_tree + len(roots) == training_task.trees.stop
        ):
            tree_batch = {
                "fit": training_task.fit_no,
                "first_tree": first_tree,
                "roots": roots,
            }
            yield pa.RecordBatch.from_pylist([tree_batch | {"nodes": nodes}])
            first_tree = first_tree + len(roots)
            roots = []
            nodes = bytearray()


def aggregate_votes(
    tree_batches: DataFrame,
    samples: Samples,
    fits: Sequence[FitSpec],
    scope: VoteScope,
    depths: Sequence[int] = FULL_DEPTH,
    *,
    fit_by_fit: bool = False,
) -> DataFrame:
    """Count the voting trees per fit and row, and sum their predictions at each ascending depth.

    ``tree_batches`` must be a stored table. The rows are scanned once regardless of the tree count,
    but every chunk of rows reads all tree batches, so small partitions are coalesced into the
    largest chunks that fit in memory. Set ``fit_by_fit`` if each fit's tree batches are contiguous,
    so that only one fit's vote totals are held at a time.
    """
    files = sorted(tree_batches.inputFiles())
    if not files:
        raise ValueError("Groves must be stored before they can vote")
    n_buffered_fits = 1 if fit_by_fit else len(fits)
    rows_per_chunk = max(
        SCORED_CELLS // (len(samples.features) + n_buffered_fits * (len(depths) + 1)), 1
    )
    cores = samples.rows.sparkSession.sparkContext.defaultParallelism

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in buffer_batches(batches, rows_per_chunk):
            accumulator = _VoteAccumulator(
                blocks_of(pa.Table.from_batches(chunk)), fits, scope, depths
            )
            for tree_table in map(read_parquet_file, files):
                for fit_no, first_tree, roots, nodes in zip(*tree_table.columns):
                    if fit_by_fit:
                        yield from accumulator.close_all_but(fit_no.as_py())
                    trees = np.frombuffer(nodes.as_buffer(), NODE_DTYPE)
                    accumulator.add(
                        fit_no.as_py(),
                        first_tree.as_py(),
                        roots.values.to_numpy(),
                        trees,
                    )
            yield from accumulator.results()

    rows = samples.rows.coalesce(
        cores * max(math.ceil(samples.n_rows / rows_per_chunk / cores), 1)
    )
    return map_partitions(
        _cast_features_to_float(rows), aggregate_partition, VOTES_SCHEMA
    )


def with_forest_score(tree_batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace the array ``x`` with the ``score`` of one stored forest, null where ``x`` is null."""
    files = sorted(tree_batches.inputFiles())
    rows = _cast_features_to_float(rows)

    def compute_mean_votes(x: np.ndarray) -> np.ndarray:
        votes = np.zeros(len(x))
        n_trees = 0
        trees_per_array = compute_trees_per_array(len(x))
        for tree_table in map(read_parquet_file, files if len(x) else ()):
            for roots, nodes in zip(tree_table["roots"], tree_table["nodes"]):
                tree_arrays = TreeArrays(np.frombuffer(nodes.as_buffer(), NODE_DTYPE))
                n_trees = n_trees + len(roots)
                for start in range(0, len(roots), trees_per_array):
                    root_chunk = roots.values.to_numpy()[
                        start : start + trees_per_array
                    ]
                    votes += next(tree_arrays.values(root_chunk, x, FULL_DEPTH)).sum(
                        0, np.float64
                    )
        return votes / max(n_trees, 1)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, buffer_batches(batches, ARRAY_ENTRIES)):
            is_null = to_vector(chunk["x"].is_null())
            scores = np.zeros(len(chunk))
            scores[~is_null] = compute_mean_votes(to_matrix(chunk["x"].drop_null()))
            yield chunk.append_column(
                "score", pa.array(scores, mask=is_null)
            ).drop_columns("x")

    schema = rows.drop("x").withColumn("score", lit(0.0)).schema.toNullable()
    return map_partitions(rows, score_partition, schema)


class _VoteAccumulator:
    """Vote totals for a chunk of rows. Each fit's array holds tree counts, then a row per depth."""

    def __init__(
        self,
        get_block: Callable[[FitSpec], SampleBlock],
        fits: Sequence[FitSpec],
        scope: VoteScope,
        depths: Sequence[int],
    ) -> None:
        self._view = get_block
        self._fits = fits
        self._scope = scope
        self._depths = depths
        self._tallies: dict[int, np.ndarray] = {}
        self._latest: dict[int, SampleBlock] = {}
        self._open = set(range(len(fits)))

    def add(
        self, fit_no: int, first_tree: int, roots: np.ndarray, nodes: np.ndarray
    ) -> None:
        """Accumulate the votes of one tree batch, a few trees at a time."""
        rows, (tree_counts, *votes) = self._rows_and_tally(fit_no)
        tree_arrays = TreeArrays(nodes)
        trees_per_array = compute_trees_per_array(len(rows.ids))
        for start in range(0, len(roots), trees_per_array):
            root_chunk = roots[start : start + trees_per_array]
            vote_mask = True
            if self._scope is VoteScope.OUT_OF_BAG:
                trees = range(first_tree + start, first_tree + start + len(root_chunk))
                keys = generate_tree_keys(self._fits[fit_no].seed, trees)
                vote_mask = bootstrap_weights(keys, rows.ids) == 0
                tree_counts += vote_mask.sum(axis=0)
            else:
                tree_counts += len(root_chunk)
            for depth_votes, values in zip(
                votes, tree_arrays.values(root_chunk, rows.x, self._depths)
            ):
                depth_votes += values.sum(0, np.float64, where=vote_mask)

    def close_all_but(self, fit_no: int) -> Iterator[pa.RecordBatch]:
        """Flush the vote totals of all in-progress fits except ``fit_no``."""
        return map(self._close, sorted(self._tallies.keys() - {fit_no}))

    def results(self) -> Iterator[pa.RecordBatch]:
        """Flush the remaining vote totals as batches in ``VOTES_SCHEMA``."""
        return map(self._close, sorted(self._open))

    def _close(self, fit_no: int) -> pa.RecordBatch:
        rows, totals = self._rows_and_tally(fit_no)
        self._open.remove(fit_no)
        del self._tallies[fit_no]
        offsets = np.arange(len(rows.ids) + 1, dtype=np.int32) * len(self._depths)
        votes = pa.ListArray.from_arrays(offsets, totals[1:].T.ravel())
        return rows.described(fit_no, voters=totals[0].astype(np.int64), votes=votes)

    def _rows_and_tally(self, fit_no: int) -> tuple[SampleBlock, np.ndarray]:
        if fit_no not in self._latest:
            rows = self._view(self._fits[fit_no])
            rows = (
                rows.where(rows.held_out) if self._scope is VoteScope.HELD_OUT else rows
            )
            self._latest = {fit_no: rows}
            self._tallies.setdefault(
                fit_no, np.zeros((len(self._depths) + 1, len(rows.ids)))
            )
        return self._latest[fit_no], self._tallies[fit_no]


def _cast_features_to_float(rows: DataFrame) -> DataFrame:
    return rows.withColumn("x", col("x").cast("array<float>"))
