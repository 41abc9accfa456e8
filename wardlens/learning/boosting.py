"""Gradient-boosted trees with logistic loss, by Newton steps (Friedman, Hastie and Tibshirani).

The rows are binned once and dealt into blocks, which stay on their executors. In each pass every
block sums its rows' gradients into histograms, these are merged in a tree, and one more level of
each tree is chosen from the sums. So no task ever holds all rows of a fit, and what reaches the
driver is bounded by the settings. A pass serves all fits of an experiment, whatever their settings.

The blocks are an RDD, so that hundreds of short passes need not plan a query each. They are
checkpointed every few trees, so a lost executor costs no more than one pass.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, posexplode, xxhash64

from wardlens.functions.arrow import to_matrix, to_vector
from wardlens.functions.expressions import constant_literal
from wardlens.learning.gradients import (
    TreeBuilder,
    Histograms,
    histograms,
    merge_histograms,
    margins_to_probabilities,
    update_margins,
)
from wardlens.learning.samples import (
    SCORED_SCHEMA,
    SampleBlock,
    FitSpec,
    Samples,
    LearnerVariant,
    blocks_of,
)
from wardlens.learning.trees import NODE_DTYPE, compute_bin_edges
from wardlens.operators.tasks import (
    FAN_IN,
    TASK_ID,
    group_by_task,
    freeze_imports,
    map_batches,
)
from wardlens.runtime import checkpoint

# Approximate per-block limits on rows and on entries (rows times fits). Neither affects scores.
BLOCK_ROWS = 100_000
ENTRIES_PER_BLOCK = 600_000
# Histograms are merged on the executors until at most this many remain per fit.
COLLECTED_PARTS = 4
TREES_PER_CHECKPOINT = 5

# A node's histogram cells are divided among the features, within these per-feature bin limits.
HISTOGRAM_CELLS_PER_NODE = 2048
FEWEST_BINS, MOST_BINS = 32, 256
BIN_EDGE_SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. The score is the probability of class 1.

    Fitting uses all training rows unless capped by ``training_rows``. Scoring is not capped.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    training_rows: int | None = None
    threshold: float = 0.5
    shares_passes: ClassVar[bool] = True

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Train one boosted model per fit and score rows with it."""
        return self.score_variants(
            samples, [LearnerVariant(self, fit) for fit in fits], all_rows=all_rows
        )

    @staticmethod
    def score_variants(
        samples: Samples, variants: Sequence[LearnerVariant], *, all_rows: bool = False
    ) -> DataFrame:
        """Train boosters with different hyperparameters in shared passes and score rows."""
        row_limits = {booster.training_rows for booster, _ in variants}
        if len(row_limits) > 1:
            raise ValueError(
                "Boosters that are fitted together must agree in training_rows"
            )
        blocks = BinnedBlocks(samples, [fit for _, fit in variants], *row_limits)
        for tree_no in range(max(booster.trees for booster, _ in variants)):
            trees = {
                fit_no: TreeBuilder(
                    *_get_histogram_shape(fit), booster.max_depth, booster.learning_rate
                )
                for fit_no, (booster, fit) in enumerate(variants)
                if tree_no < booster.trees
            }
            while active_trees := {
                fit_no: tree for fit_no, tree in trees.items() if len(tree.asked)
            }:
                histograms_by_fit = blocks.histograms(active_trees)
                for fit_no, tree in active_trees.items():
                    tree.add_level(histograms_by_fit[fit_no])
            blocks.add({fit_no: tree.nodes for fit_no, tree in trees.items()})
        return blocks.finish(all_rows)


class BinnedBlocks:
    """Binned rows and their margins from the trees trained so far.

    Each element of ``rdd`` is ``(partition_id, {fit_no: (rows, n_train, margins)})``, where
    ``rows`` holds the fields of a :class:`SampleBlock`, training rows first. There are always at
    least two row partitions. Fits are assigned to groups round-robin, to limit block size and use
    all cores without producing more histograms. Boosters with the same fit share its binned rows,
    which every pass has to read.
    """

    def __init__(
        self, samples: Samples, fits: Sequence[FitSpec], training_rows: int | None
    ) -> None:
        self._spark = samples.rows.sparkSession
        self._n_parts = max(math.ceil(samples.n_rows / BLOCK_ROWS), 2)
        self._recent: list[Mapping[int, bytes]] = []
        self._cached: list[RDD] = []
        self._keep(_build_binned_rdd(samples, fits, training_rows, self._n_parts))

    @property
    def rdd(self) -> RDD:
        """The blocks as of the last checkpoint."""
        return self._cached[-1]

    def histograms(
        self, trees: Mapping[int, TreeBuilder]
    ) -> Mapping[int, list[Histograms]]:
        """Compute a few partial histograms per fit for the requested nodes, in one pass."""
        requests = {
            fit_no: (tree.nodes.tobytes(), tree.asked.tolist(), tree.n_bins)
            for fit_no, tree in trees.items()
        }
        pending_trees = self._recent

        def compute_partial_histograms(blocks: Iterator[tuple]) -> Iterator[tuple]:
            freeze_imports()
            for partition_id, state_by_fit in blocks:
                for fit_no in state_by_fit.keys() & requests:
                    (_, labels, bins, _), n_train, margins = state_by_fit[fit_no]
                    margins = update_margins(
                        margins[:n_train],
                        _get_fit_trees(pending_trees, fit_no),
                        bins[:n_train],
                    )
                    nodes, requested_nodes, n_bins = requests[fit_no]
                    train_data = bins[:n_train], labels[:n_train], margins
                    yield (fit_no, partition_id), histograms(
                        _deserialize_tree(nodes), requested_nodes, n_bins, *train_data
                    )

        histogram_rdd = self.rdd.mapPartitions(compute_partial_histograms)
        n_partitions = self._n_parts
        while n_partitions > COLLECTED_PARTS:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            rekeyed_rdd = histogram_rdd.map(
                lambda item: ((item[0][0], item[0][1] // FAN_IN), item[1])
            )
            histogram_rdd = rekeyed_rdd.reduceByKey(
                lambda *pair: merge_histograms(pair),
                histogram_rdd.getNumPartitions() // 4 + 1,
            )
        histograms_by_fit = defaultdict(list)
        for (fit_no, _), partial_histogram in histogram_rdd.collect():
            histograms_by_fit[fit_no].append(partial_histogram)
        return histograms_by_fit

    def add(self, trees: Mapping[int, np.ndarray]) -> None:
        """Add a finished tree to each fit. Trees are sent in task closures until checkpointed."""
        self._recent = [
            *self._recent,
            {fit_no: tree.tobytes() for fit_no, tree in trees.items()},
        ]
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        if len(self._recent) == TREES_PER_CHECKPOINT:
            self._keep(self._current())
            self._recent = []

    def finish(self, all_rows: bool) -> DataFrame:
        """Checkpoint and return scores for held-out rows, or all rows, and unpersist the blocks."""

        def score_block(block: tuple) -> Iterator[tuple[bytes]]:
            for fit_no, (fields, _, margins) in block[1].items():
                rows = SampleBlock(*fields)
                scored_batch = rows.scored(fit_no, margins_to_probabilities(margins))
                yield (pickle.dumps(scored_batch.filter(rows.held_out | all_rows)),)

        pickled_df = self._spark.createDataFrame(
            self._current().flatMap(score_block), "batch binary"
        )
        scored_df = map_batches(
            pickled_df,
            lambda batch: map(pickle.loads, batch[0].to_pylist()),
            SCORED_SCHEMA,
        )
        checkpointed_df = checkpoint(scored_df)
        for blocks in self._cached:
            blocks.unpersist()
        return checkpointed_df

    def _current(self) -> RDD:
        pending_trees = self._recent

        def apply_pending_trees(state_by_fit: dict) -> dict:
            return {
                fit_no: (
                    rows,
                    n_train,
                    update_margins(
                        margins,
                        _get_fit_trees(pending_trees, fit_no),
                        SampleBlock(*rows).x,
                    ),
                )
                for fit_no, (rows, n_train, margins) in state_by_fit.items()
            }

        return self.rdd.mapValues(apply_pending_trees)

    def _keep(self, blocks: RDD) -> None:
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._cached.append(blocks)


def _get_fit_trees(
    pending_trees: Sequence[Mapping[int, bytes]], fit_no: int
) -> list[np.ndarray]:
    return [
        _deserialize_tree(trees[fit_no]) for trees in pending_trees if fit_no in trees
    ]


def _deserialize_tree(tree: bytes) -> np.ndarray:
    """Decode a tree. Trees are sent as bytes so that a task decodes only those of its own fits."""
    return np.frombuffer(tree, NODE_DTYPE)


def _get_histogram_shape(fit: FitSpec) -> tuple[int, int]:
    """Return ``(n_features, n_bins)``. A fit without features gets one constant feature."""
    n_features = max(len(fit.features), 1)
    return n_features, min(
        max(HISTOGRAM_CELLS_PER_NODE // n_features, FEWEST_BINS), MOST_BINS
    )


def _build_binned_rdd(
    samples: Samples,
    fits: Sequence[FitSpec],
    training_rows: int | None,
    n_partitions: int,
) -> RDD:
    cores = samples.rows.sparkSession.sparkContext.defaultParallelism
    min_groups = math.ceil(
        samples.n_rows / n_partitions * len(fits) / ENTRIES_PER_BLOCK
    )
    indices_by_fit = defaultdict(list)
    for fit_no, fit in enumerate(fits):
        indices_by_fit[fit].append(fit_no)
    n_groups = min(max(min_groups, cores // n_partitions, 1), len(indices_by_fit))
    edges = _edges(
        samples, fits, min(training_rows or BIN_EDGE_SAMPLE_ROWS, BIN_EDGE_SAMPLE_ROWS)
    )

    def build_block(table: pa.Table) -> pa.Table:
        group_id, partition_id = divmod(table[TASK_ID][0].as_py(), n_partitions)
        get_block = blocks_of(table)
        train_masks = to_matrix(table["trains"])
        state_by_fit = {}
        for fit in list(indices_by_fit)[group_id::n_groups]:
            train_mask = train_masks[:, fit.split]
            fit_edges = edges[indices_by_fit[fit][0]]
            rows = get_block(fit).where(np.argsort(~train_mask, kind="stable"))
            bins = np.zeros((len(train_mask), len(fit_edges)), np.uint8, order="F")
            for feature, values in enumerate(rows.x.T):
                bins[:, feature] = np.searchsorted(fit_edges[feature], values)
            initial_state = (
                tuple(rows._replace(x=bins)),
                train_mask.sum(),
                np.zeros(len(train_mask)),
            )
            state_by_fit |= dict.fromkeys(indices_by_fit[fit], initial_state)
        return pa.table({"block": [pickle.dumps((partition_id, state_by_fit))]})

    replicated_df = (
        samples.rows.withColumn("trains", samples.trains(training_rows))
        .withColumn("x", col("x").cast("array<float>"))
        .withColumn("part", pmod(xxhash64("id"), lit(n_partitions)).cast("int"))
        .withColumn(
            "team", explode(constant_literal(list(range(n_groups)), "array<int>"))
        )
        .withColumn(TASK_ID, col("team") * n_partitions + col("part"))
    )
    pickled_df = group_by_task(replicated_df, n_groups * n_partitions).applyInArrow(
        build_block, "block binary"
    )
    return pickled_df.rdd.map(lambda row: pickle.loads(row.block))


def _edges(samples: Samples, fits: Sequence[FitSpec], n_rows: int) -> list[np.ndarray]:
    """Compute each fit's bin edges from a sample of training rows, grouped by feature."""
    bin_specs = defaultdict(set)
    for fit in fits:
        for feature in fit.features:
            bin_specs[feature].add((fit.split, _get_histogram_shape(fit)[1]))

    def compute_feature_edges(table: pa.Table) -> pa.Table:
        feature = table["feature"][0].as_py()
        values = to_vector(table["value"]).astype(np.float32)
        held_out = to_matrix(table["held_out"])
        edges_by_key = {
            (feature, split, n_bins): compute_bin_edges(
                np.sort(values[~held_out[:, split]]), n_bins
            )
            for split, n_bins in bin_specs[feature]
        }
        return pa.table({"edges": [pickle.dumps(edges_by_key)]})

    values_df = samples.sampled(n_rows).select(
        "held_out", posexplode("x").alias("feature", "value")
    )
    edges_by_key = {}
    for row in (
        values_df.groupBy("feature")
        .applyInArrow(compute_feature_edges, "edges binary")
        .collect()
    ):
        edges_by_key |= pickle.loads(row.edges)
    edges = [np.full(_get_histogram_shape(fit), np.inf, np.float32) for fit in fits]
    for fit_edges, fit in zip(edges, fits):
        for position, feature in enumerate(fit.features):
            fit_edges[position] = edges_by_key.get(
                (feature, fit.split, fit_edges.shape[1]), np.inf
            )
    return edges
