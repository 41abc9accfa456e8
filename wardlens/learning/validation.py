"""Model validation: repeated hold-out, cross-validation and forest grid search.

Each experiment submits all fits to the learner at once and evaluates them in one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    median,
    sort_array,
    struct,
)

from wardlens.functions.expressions import lookup_by_index
from wardlens.learning.forest import Forest
from wardlens.learning.samples import Learner, Samples, with_prediction
from wardlens.operators import metrics
from wardlens.operators.feature_sets import FeatureSets
from wardlens.operators.splits import fold_flags, fold_number, holdout_flags
from wardlens.runtime import checkpoint, run_concurrently, create_lookup_table

MEDIAN_REPEAT_NO = -1
HOLDOUT_SEED = 0
SHUFFLE_SEED = 42


def build_samples(feature_sets: FeatureSets, held_out: Column | None = None) -> Samples:
    """Build samples containing the union of all feature sets."""
    return Samples.of(
        feature_sets.table,
        feature_sets.key,
        feature_sets.label,
        feature_sets.all_features(),
        held_out,
    )


def build_holdout_samples(
    feature_sets: FeatureSets, seeds: Sequence[int] = (HOLDOUT_SEED,)
) -> Samples:
    """Build samples with one stratified hold-out split per seed."""
    return build_samples(
        feature_sets,
        holdout_flags(feature_sets.table, feature_sets.key, feature_sets.label, seeds),
    )


def run_repeated_holdout(
    feature_sets: FeatureSets, learner: Learner, repeats: int = 50
) -> DataFrame:
    """Return test metrics per ``feature_set`` and ``repeat_no``, with medians as repeat -1.

    The repeat number seeds both the split and the model. All feature sets use the same splits.
    """
    samples = build_holdout_samples(feature_sets, range(repeats))
    runs = [
        (name, repeat) for name in feature_sets.names() for repeat in range(repeats)
    ]
    fits = [
        samples.fit(feature_sets[name], split=repeat, seed=repeat)
        for name, repeat in runs
    ]
    scored_df = with_prediction(learner.score(samples, fits), learner.threshold)
    repeat = lookup_by_index([repeat for _, repeat in runs], col("fit"), "int")
    # Explode each run into two rows: one for its own repeat and one for the feature set's median.
    return (
        metrics.classification_metrics(scored_df, ["fit"])
        .withColumn(
            "feature_set", lookup_by_index([name for name, _ in runs], col("fit"))
        )
        .withColumn("repeat_no", explode(array(repeat, lit(MEDIAN_REPEAT_NO))))
        .groupBy("feature_set", "repeat_no")
        .agg(
            median("n_rows").cast("bigint").alias("n_test"),
            median("n_positive").cast("bigint").alias("n_positive"),
            *(median(metric).alias(metric) for metric in metrics.METRICS),
        )
    )


def cross_validate(
    feature_sets: FeatureSets,
    learners: Mapping[str, Learner],
    folds: int = 10,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Return each metric's median and deviation across folds, per ``feature_set`` and ``model``.

    All feature sets and models use the same shuffled folds.
    """
    samples = build_samples(
        feature_sets,
        fold_flags(
            fold_number(feature_sets.table, feature_sets.key, folds, seed), folds
        ),
    )
    names = [name for name in feature_sets.names() for _ in range(folds)]
    fits = [
        samples.fit(feature_sets[name], fit_no % folds, seed)
        for fit_no, name in enumerate(names)
    ]

    def score_folds(model: str, learner: Learner) -> DataFrame:
        scored_df = with_prediction(learner.score(samples, fits), learner.threshold)
        return checkpoint(
            scored_df.withColumn("model", lit(model)).drop("id", "held_out")
        )

    n_visits = lit(samples.n_rows).cast("bigint").alias("n_visits")
    jobs = [partial(score_folds, model, learner) for model, learner in learners.items()]
    scored_df = reduce(
        DataFrame.union, run_concurrently(feature_sets.table.sparkSession, jobs)
    )
    fold_metrics_df = metrics.classification_metrics(scored_df, ["model", "fit"])
    fold_metrics_df = fold_metrics_df.withColumn(
        "feature_set", lookup_by_index(names, col("fit"))
    )
    return metrics.summarise_folds(fold_metrics_df, ["feature_set", "model"], n_visits)


def grid_search_forest(
    feature_sets: FeatureSets,
    forest: Forest,
    depths: Sequence[int],
    feature_counts: Sequence[int],
    folds: int = 5,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Return cross-validated F1 for each ``max_depth`` and ``max_features``, using all features.

    ``is_best`` marks the highest ``mean_f1``; ties go to the lower depth, then to fewer features.
    Only the deepest forests are trained; lower depths are evaluated by truncating their trees.
    """
    fold = fold_number(
        feature_sets.table,
        feature_sets.key,
        folds,
        seed,
        stratify_by=feature_sets.label,
    )
    samples = build_samples(feature_sets, fold_flags(fold, folds))
    runs = [(count, fold_no) for count in feature_counts for fold_no in range(folds)]
    max_depth_params = replace(forest.rules, max_depth=max(depths))
    variants = [
        (
            samples.fit(split=fold_no, seed=seed),
            replace(max_depth_params, max_features=count),
        )
        for count, fold_no in runs
    ]
    confusion_df = forest.confusion_by_depth(samples, variants, depths)
    f1_df = confusion_df.select("fit", "depth", *metrics.confusion_rates("f1"))

    param_grid_df = create_lookup_table(
        feature_sets.table.sparkSession,
        [(fit_no, depth, *run) for fit_no, run in enumerate(runs) for depth in depths],
        "fit int, depth int, max_features int, fold int",
    )
    f1_by_fold = sort_array(collect_list(struct("fold", "f1")))["f1"]
    results_df = checkpoint(
        param_grid_df.join(f1_df, ["fit", "depth"], "left")
        .fillna({"f1": 0.0})
        .groupBy(col("depth").alias("max_depth"), "max_features")
        .agg(
            lit(samples.n_rows).cast("bigint").alias("n_train"),
            f1_by_fold.alias("fold_f1"),
        )
        .withColumn(
            "mean_f1", aggregate("fold_f1", lit(0.0), lambda acc, x: acc + x) / folds
        )
    )
    best = results_df.orderBy(desc("mean_f1"), "max_depth", "max_features").first()
    is_best = (col("max_depth") == best.max_depth) & (
        col("max_features") == best.max_features
    )
    return results_df.withColumn("is_best", is_best)


def with_accuracy(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each group's ``accuracy`` to its rows. Assumes few enough groups to broadcast."""
    df = checkpoint(predictions_df)
    accuracy = avg((col("prediction") == col("label")).cast("double")).alias("accuracy")
    if not group_cols:
        return df.withColumn("accuracy", df.agg(accuracy).scalar())
    return df.join(broadcast(df.groupBy(*group_cols).agg(accuracy)), list(group_cols))
