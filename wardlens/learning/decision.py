"""MLlib-compatible decision trees whose training time is linear, not quadratic, in the row count.

In MLlib every partition emits a histogram for every open node, and a fully grown tree's node count
is proportional to its row count. Here only the *top tree*, the few nodes with many rows, is grown
from histograms merged across partitions. The rows are then shuffled once, keyed by the top-tree
leaf they reach (the ``tip`` column), and each group fits its own *subtree* and scores its rows. The
driver holds only the top trees, and all fits share each pass.

As in MLlib, leaves that all predict the same class are merged into their common ancestor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import Classifier, DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    isnotnull,
    isnull,
    nanvl,
    posexplode,
    when,
)

from wardlens.functions.arrow import from_blobs, to_blobs, to_matrix, to_vector
from wardlens.learning.cuts import (
    MAX_BINS,
    IMPURITY_FUNCTIONS,
    Tree,
    find_best_splits,
    compute_class_histograms,
    compute_split_thresholds,
)
from wardlens.learning.estimators import MAX_TREE_DEPTH, EstimatorLearner
from wardlens.learning.samples import (
    SampleBlock,
    FitSpec,
    Samples,
    LearnerVariant,
    blocks_of,
    reduce_training_rows,
)
from wardlens.learning.trees import splitmix64
from wardlens.operators.tasks import TASK_ID, group_by_task, map_batches
from wardlens.runtime import checkpoint, create_lookup_table

# Maximum rows per subtree, including held-out rows. Does not affect scores.
BRANCH_ROWS = 100_000
# As in MLlib, candidate split thresholds are computed from this many training rows.
THRESHOLD_SAMPLE_ROWS = 10_000
# The top tree counts held-out rows as a third class, which is ignored when choosing splits.
HELD_OUT = 2

MAX_DEPTH_TREE_FACTORY = partial(DecisionTreeClassifier, maxDepth=MAX_TREE_DEPTH)
ROW_SCHEMA = "tip int, id bigint, label int, held_out boolean"


@dataclass(frozen=True)
class DecisionTree(EstimatorLearner):
    """A fully grown tree. Falls back to MLlib for parameters other than depth and impurity."""

    make: Callable[[], Classifier] = field(
        default_factory=lambda: MAX_DEPTH_TREE_FACTORY, init=False
    )

    def score_variants(
        self,
        samples: Samples,
        variants: Sequence[LearnerVariant],
        *,
        all_rows: bool = False,
    ) -> DataFrame:
        """Train one tree per fit and impurity, and score each variant at its own maximum depth."""
        is_supported = all(
            learner.params.keys() <= {"maxDepth", "impurity"} for learner, _ in variants
        )
        if not (
            is_supported and samples.n_rows and all(fit.features for _, fit in variants)
        ):
            return super().score_variants(samples, variants, all_rows=all_rows)
        depths = defaultdict(dict)
        for variant_no, (learner, fit) in enumerate(variants):
            estimator = self.make().setParams(**learner.params)
            impurity = estimator.getImpurity().lower()
            depth = estimator.getMaxDepth()
            if impurity not in IMPURITY_FUNCTIONS or not 0 <= depth <= MAX_TREE_DEPTH:
                raise ValueError(f"Cannot grow a tree by {impurity} to depth {depth}")
            depths[fit, impurity][variant_no] = depth
        tree_specs = [
            _TreeSpec(*tree_key, depth_by_variant)
            for tree_key, depth_by_variant in depths.items()
        ]
        thresholds = _compute_candidate_thresholds(
            samples, [spec.fit for spec in tree_specs]
        )
        top_trees = _crowns(samples, tree_specs, thresholds)
        return _score_rows(samples, tree_specs, thresholds, top_trees, all_rows)


class _TreeSpec(NamedTuple):
    """A tree to train, with the maximum scoring depth keyed by variant index."""

    fit: FitSpec
    impurity: str
    depths: dict[int, int]


def _compute_candidate_thresholds(
    samples: Samples, fits: Sequence[FitSpec]
) -> dict[tuple[int, int], np.ndarray]:
    """Compute thresholds per data split and feature from a bounded sample, grouped by feature."""
    splits = {fit.split for fit in fits}

    def compute_feature_thresholds(table: pa.Table) -> pa.Table:
        feature = table["feature"][0].as_py()
        values = to_vector(table["value"])
        train_masks = ~to_matrix(table["held_out"])
        return pa.Table.from_pylist(
            [
                {
                    "split": split,
                    "feature": feature,
                    "at": compute_split_thresholds(
                        values[train_masks[:, split]]
                    ).tobytes(),
                }
                for split in splits
            ]
        )

    thresholds_df = (
        samples.sampled(THRESHOLD_SAMPLE_ROWS)
        .select("held_out", posexplode("x").alias("feature", "value"))
        .groupBy("feature")
        .applyInArrow(compute_feature_thresholds, "split long, feature long, at binary")
    )
    return {
        (row.split, row.feature): np.frombuffer(row.at)
        for row in thresholds_df.collect()
    }


def _bin_features(x: np.ndarray, fit: FitSpec, points: dict) -> np.ndarray:
    bins = np.empty(x.shape, np.uint8)
    for position, feature in enumerate(fit.features):
        bins[:, position] = np.searchsorted(points[fit.split, feature], x[:, position])
    return bins


def _crowns(samples: Samples, shapes: Sequence[_TreeSpec], points: dict) -> list[Tree]:
    """Build all top trees, one level per pass, by splitting nodes too large for a subtree."""
    root_counts = defaultdict(lambda: np.zeros(HELD_OUT + 1, np.int64))
    labels_df = samples.rows.select(
        "label", posexplode("held_out").alias("split", "is_out")
    )
    class_col = when(col("is_out"), HELD_OUT).otherwise(col("label"))
    for split, class_id, n_rows in (
        labels_df.groupBy("split", class_col).count().collect()
    ):
        root_counts[split][class_id] = n_rows
    top_trees = [
        Tree(root_counts[spec.fit.split], 0, max(spec.depths.values()))
        for spec in shapes
    ]

    def compute_histograms(tree_no: int, rows: SampleBlock) -> np.ndarray:
        nodes = top_trees[tree_no].reach(rows.x)
        large_nodes = top_trees[tree_no].open_nodes(BRANCH_ROWS)
        in_large_node = np.isin(nodes, large_nodes)
        classes = np.where(rows.held_out, HELD_OUT, rows.labels)[in_large_node]
        bins = _bin_features(rows.x[in_large_node], shapes[tree_no].fit, points)
        return compute_class_histograms(
            classes,
            large_nodes.searchsorted(nodes[in_large_node]),
            bins,
            HELD_OUT + 1,
            len(large_nodes),
        )

    def select_splits(tree_no: int, counts: np.ndarray) -> np.ndarray:
        fit, impurity, _ = shapes[tree_no]
        return find_best_splits(
            counts.reshape(HELD_OUT + 1, -1, len(fit.features), MAX_BINS), impurity
        )

    cores = samples.rows.sparkSession.sparkContext.defaultParallelism
    rows = samples.rows.coalesce(max(cores, samples.n_rows // BRANCH_ROWS))
    while active_fits := {
        tree_no: shapes[tree_no].fit
        for tree_no, top_tree in enumerate(top_trees)
        if len(top_tree.open_nodes(BRANCH_ROWS))
    }:
        best_splits = reduce_training_rows(
            Samples(rows, samples.features),
            active_fits,
            compute_histograms,
            select_splits,
            with_held_out=True,
        )
        for tree_no, fit in active_fits.items():
            large_nodes = top_trees[tree_no].open_nodes(BRANCH_ROWS)
            node_splits = best_splits[tree_no].reshape(len(large_nodes), -1).copy()
            # Convert bin indices to thresholds so rows can traverse the top tree without binning.
            for idx in np.flatnonzero(node_splits[:, 0] > 0):
                feature, last_bin = node_splits[idx, 1:3].astype(int)
                node_splits[idx, 2] = points[fit.split, fit.features[feature]][last_bin]
            top_trees[tree_no].split(large_nodes, node_splits)
    return top_trees


def _score_rows(
    samples: Samples,
    shapes: Sequence[_TreeSpec],
    points: dict,
    top_trees: Sequence[Tree],
    all_rows: bool,
) -> DataFrame:
    """Score each row with its subtree, or with the top tree if its path ends or is pruned there."""
    top_leaves = [
        (tree_no, int(node))
        for tree_no, top_tree in enumerate(top_trees)
        for node in top_tree.leaves()
    ]
    subtree_df = checkpoint(
        _fit_subtrees(samples, shapes, points, top_trees, top_leaves, all_rows)
    )
    subtree_predictions = defaultdict(dict)
    lookup_rows = []
    for leaf_id, predictions in (
        subtree_df.where(isnull("id")).select("tip", "scores").collect()
    ):
        for depth_idx, prediction in enumerate(predictions):
            subtree_predictions[top_leaves[leaf_id][0], depth_idx][
                top_leaves[leaf_id][1]
            ] = prediction
    for tree_no, (spec, top_tree) in enumerate(zip(shapes, top_trees)):
        leaf_offset = top_leaves.index((tree_no, top_tree.leaves()[0]))
        for depth_idx, (variant_no, depth) in enumerate(spec.depths.items()):
            leaf_scores = top_tree.pruned(
                depth, subtree_predictions[tree_no, depth_idx]
            )[1][top_tree.leaves()].tolist()
            lookup_rows += [
                (leaf_id, variant_no, depth_idx, score)
                for leaf_id, score in enumerate(leaf_scores, leaf_offset)
            ]
    schema = "tip int, fit int, place int, settled double"
    lookup_df = broadcast(
        create_lookup_table(subtree_df.sparkSession, lookup_rows, schema)
    )
    score = nanvl("settled", get("scores", "place")).alias("score")
    scored_df = subtree_df.where(isnotnull("id")).join(lookup_df, "tip")
    return scored_df.select("fit", "id", "label", "held_out", score)


def _fit_subtrees(
    samples: Samples,
    shapes: Sequence[_TreeSpec],
    points: dict,
    top_trees: Sequence[Tree],
    top_leaves: Sequence[tuple[int, int]],
    all_rows: bool,
) -> DataFrame:
    """Return each row's ``scores`` by depth, plus a null-``id`` row of predictions per subtree."""
    n_tasks = max(len(top_leaves), len(shapes) * samples.n_rows // BRANCH_ROWS)

    def assign_tasks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        get_block, leaf_offset = blocks_of(batch), 0
        for (fit, *_), top_tree in zip(shapes, top_trees):
            rows = get_block(fit)
            nodes = top_tree.reach(rows.x)
            leaf_ids = (leaf_offset + top_tree.leaves().searchsorted(nodes)).astype(
                np.int32
            )
            # Salt unsplittable leaves: they can be any size, and their rows need not be co-located.
            salted_task_ids = len(top_leaves) + (
                splitmix64(rows.ids, leaf_ids) % n_tasks
            ).astype(np.int32)
            task_ids = np.where(top_tree.is_open[nodes], leaf_ids, salted_task_ids)
            bins = to_blobs(_bin_features(rows.x, fit, points))
            columns = {
                "tip": leaf_ids,
                "id": rows.ids,
                "label": rows.labels,
                "held_out": rows.held_out,
            }
            yield pa.record_batch(columns | {TASK_ID: task_ids, "bins": bins})
            leaf_offset += len(top_tree.leaves())

    def fit_and_score_subtree(rows: pa.Table) -> pa.Table:
        held_out = to_vector(rows["held_out"])
        task_id = rows[TASK_ID][0].as_py()
        output_rows = rows.drop_columns([TASK_ID, "bins"]).filter(held_out | all_rows)
        if task_id >= len(top_leaves):
            return output_rows.append_column(
                "scores", pa.nulls(len(output_rows), pa.list_(pa.float64()))
            )
        (tree_no, node), bins = top_leaves[task_id], from_blobs(rows["bins"], np.uint8)
        top_tree, (_, impurity, depths) = top_trees[tree_no], shapes[tree_no]
        subtree = Tree(
            top_tree.counts[node, :HELD_OUT], top_tree.depth[node], top_tree.max_depth
        )
        subtree.grow(bins[~held_out], to_vector(rows["label"])[~held_out], impurity)
        predictions, scores_by_depth = zip(
            *(subtree.pruned(depth, {}) for depth in depths.values())
        )
        scores = np.column_stack(scores_by_depth)[
            subtree.reach(bins[held_out | all_rows])
        ]
        offsets = np.arange(len(scores) + 1, dtype=np.int32) * len(depths)
        scored_rows = output_rows.append_column(
            "scores", pa.ListArray.from_arrays(offsets, scores.ravel())
        )
        summary = pa.table({"tip": rows["tip"][:1], "scores": [list(predictions)]})
        return pa.concat_tables([scored_rows, summary], promote_options="default")

    assigned_df = map_batches(
        samples.rows, assign_tasks, f"{ROW_SCHEMA}, {TASK_ID} int, bins binary"
    )
    return group_by_task(assigned_df, n_tasks).applyInArrow(
        fit_and_score_subtree, f"{ROW_SCHEMA}, scores array<double>"
    )
