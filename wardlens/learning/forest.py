"""The random forest used in experiments and studies.

Provides what MLlib's forest lacks: hundreds of fits in one job, per-depth and out-of-bag votes, a
minimum node size for splitting, and scores that do not depend on how the rows are partitioned.
See :mod:`wardlens.learning.ensembles` for how the work is distributed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from wardlens.functions.expressions import lookup_by_index, rate
from wardlens.learning.ensembles import (
    FULL_DEPTH,
    TreeTrainingTask,
    VoteScope,
    aggregate_votes,
    train_tree_batches,
    compute_trees_per_array,
    compute_trees_per_task,
)
from wardlens.learning.samples import (
    DEFAULT_TRAINING_ROWS,
    SampleBlock,
    FitSpec,
    Samples,
)
from wardlens.learning.trees import (
    BinnedRows,
    TreeParams,
    bootstrap_weights,
    generate_tree_keys,
)
from wardlens.operators.metrics import CONFUSION_CELLS
from wardlens.sources.workspace import Workspace

# Matches MLlib's forest. Most nodes of a full tree have few rows, so extra bins would mostly be empty.
MAX_BINS = 32
MIN_TREES_PER_TASK = 10


@dataclass(frozen=True)
class Forest:
    """A random forest. The score is the mean fraction of class 1 in the leaves a row reaches.

    ``training_rows`` caps the training rows per fit, and a task must hold that many in memory.
    ``None`` removes the limit. Held-out rows do not count towards it, and it does not limit scoring.
    """

    trees: int = 100
    rules: TreeParams = TreeParams()
    training_rows: int | None = DEFAULT_TRAINING_ROWS
    threshold: float = 0.5

    def with_settings(self, **settings: object) -> Forest:
        """Return a copy with the given forest fields or tree parameters overridden."""
        tree_settings = {
            name: settings.pop(name) for name in vars(self.rules) if name in settings
        }
        return replace(
            replace(self, rules=replace(self.rules, **tree_settings)), **settings
        )

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Train one forest per fit and score rows with it."""
        scope = VoteScope.ALL if all_rows else VoteScope.HELD_OUT
        return self.vote(samples, [(fit, self.rules) for fit in fits], scope).drop(
            "depth"
        )

    def score_out_of_bag(self, samples: Samples, fits: Sequence[FitSpec]) -> DataFrame:
        """Score each row using only the trees not trained on it (about ``trees / e``)."""
        variants = [(fit, self.rules) for fit in fits]
        return self.vote(samples, variants, VoteScope.OUT_OF_BAG).drop("depth")

    def vote(
        self,
        samples: Samples,
        variants: Sequence[tuple[FitSpec, TreeParams]],
        scope: VoteScope,
        depths: Sequence[int] = FULL_DEPTH,
    ) -> DataFrame:
        """Score rows with one forest per variant, truncated at each of ``depths``.

        Truncating a tree at a given depth is equivalent to training it to that depth, so one deep
        forest also provides the scores of all shallower ones.
        """
        depths = sorted(set(depths))
        return _average_votes(self._votes(samples, variants, scope, depths), depths)

    def confusion_by_depth(
        self,
        samples: Samples,
        variants: Sequence[tuple[FitSpec, TreeParams]],
        depths: Sequence[int],
    ) -> DataFrame:
        """Return the held-out confusion matrix of :meth:`vote` per ``fit`` and ``depth``.

        All depths are aggregated together to avoid exploding the scored rows by depth.
        """
        depths = sorted(set(depths))
        scores = (
            rate(col("votes")[depth_idx], col("voters"))
            for depth_idx in range(len(depths))
        )
        alert_counts = array(*(count_if(score > self.threshold) for score in scores))
        predicted_counts = {1: col("n_alerts"), 0: col("n") - col("n_alerts")}
        confusion_aggs = (
            F.sum(
                when(col("label") == label, predicted_counts[prediction]).otherwise(0)
            ).alias(cell)
            for cell, (label, prediction) in CONFUSION_CELLS.items()
        )
        return (
            self._votes(samples, variants, VoteScope.HELD_OUT, depths)
            .groupBy("fit", "label")
            .agg(count("*").alias("n"), alert_counts.alias("alerts"))
            .select("*", posexplode("alerts").alias("place", "n_alerts"))
            .groupBy("fit", lookup_by_index(depths, col("place"), "int").alias("depth"))
            .agg(*confusion_aggs)
        )

    def train(self, samples: Samples, fit: FitSpec) -> ForestModel:
        """Return a single forest to save. Training is lazy and runs when the trees are written."""
        return ForestModel(
            self._groves(samples, [(fit, self.rules)]), samples.names_of(fit)
        )

    def _votes(
        self,
        samples: Samples,
        variants: Sequence[tuple[FitSpec, TreeParams]],
        scope: VoteScope,
        depths: Sequence[int],
    ) -> DataFrame:
        scratch = Workspace.open(samples.rows.sparkSession, "groves", None)
        trees_df = scratch.table("trees", lambda: self._groves(samples, variants))
        fits = [fit for fit, _ in variants]
        single_task_per_fit = self._planting_size(samples, len(fits)) >= self.trees
        return aggregate_votes(
            trees_df, samples, fits, scope, depths, fit_by_fit=single_task_per_fit
        )

    def _planting_size(self, samples: Samples, n_fits: int) -> int:
        """Return the number of trees per training task. Each task repeats the row binning."""
        cores = samples.rows.sparkSession.sparkContext.defaultParallelism
        # With few fits, split each into tasks so that every core gets the same number of tasks.
        tasks_per_fit = 1 if n_fits >= 4 * cores else cores // math.gcd(cores, n_fits)
        trees_per_task = min(
            math.ceil(self.trees / tasks_per_fit),
            compute_trees_per_task(samples, self.training_rows),
        )
        return max(trees_per_task, MIN_TREES_PER_TASK)

    def _groves(
        self, samples: Samples, variants: Sequence[tuple[FitSpec, TreeParams]]
    ) -> DataFrame:
        trees_per_task = self._planting_size(samples, len(variants))
        tasks = [
            TreeTrainingTask(
                fit_idx,
                fit,
                range(self.trees)[start : start + trees_per_task],
                partial(_grow_trees, fit, rules),
            )
            for fit_idx, (fit, rules) in enumerate(variants)
            for start in range(0, self.trees, trees_per_task)
        ]
        return train_tree_batches(samples, tasks, self.training_rows)


@dataclass(frozen=True)
class ForestModel:
    """A trained forest: a table of tree batches (``groves``) and its feature names."""

    groves: DataFrame
    features: tuple[str, ...]

    def save(self, workspace: Workspace) -> None:
        """Store the feature list and the trees as two tables."""
        workspace.store_list("features", self.features)
        workspace.table("trees", lambda: self.groves)

    @classmethod
    def is_saved(cls, workspace: Workspace) -> bool:
        """Return whether :meth:`save` has completed in this workspace."""
        return workspace.has("trees")

    @classmethod
    def load(cls, workspace: Workspace) -> ForestModel:
        """Load a forest written by :meth:`save`."""
        return cls(workspace.read("trees"), workspace.read_list("features"))

    def score(self, samples: Samples, split: int = 0) -> DataFrame:
        """Score all sample rows with a loaded forest."""
        votes_df = aggregate_votes(
            self.groves, samples, [samples.fit(self.features, split)], VoteScope.ALL
        )
        return _average_votes(votes_df, FULL_DEPTH).drop("depth")


def _grow_trees(
    fit: FitSpec, rules: TreeParams, block: SampleBlock, trees: range
) -> Iterator[tuple[np.ndarray, int]]:
    binned_rows = BinnedRows(block.x, MAX_BINS)
    batch_size = compute_trees_per_array(len(block.x))
    for start in range(0, len(trees), batch_size):
        keys = generate_tree_keys(fit.seed, trees[start : start + batch_size])
        weights = bootstrap_weights(keys, block.ids)
        yield binned_rows.grow(rules, keys, weights * block.labels, weights), len(keys)


def _average_votes(votes_df: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Average the votes into one score per row and depth. Rows with no votes score 0."""
    return votes_df.select("*", posexplode("votes").alias("place", "vote")).select(
        "fit",
        lookup_by_index(depths, col("place"), "int").alias("depth"),
        "id",
        "label",
        "held_out",
        rate(col("vote"), col("voters")).alias("score"),
    )
