"""Jobs that fit individual models on the cohort, report their parameters and score visits.

Unless stated otherwise, jobs use the median feature set: all flags plus the median and spread of
every measure, excluding constant columns. The ``*_scores`` jobs train on a stratified 75% split
and score every visit. ``training_rows`` caps the number of visits used to train a forest or
boosted model; ``None`` means no limit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from wardlens.functions.expressions import columns_to_array
from wardlens.learning.bayes import compute_class_parameters
from wardlens.learning.estimators import RiskForest, fit_logistic_coefficients
from wardlens.learning.forest import Forest, ForestModel
from wardlens.learning.neighbours import CellIndex
from wardlens.learning.prepared import ClassifierPipelineModel
from wardlens.learning.samples import (
    DEFAULT_TRAINING_ROWS,
    Learner,
    Samples,
    with_prediction,
)
from wardlens.learning.validation import build_holdout_samples, build_samples
from wardlens.operators.cohort import build_own_fill_cohort
from wardlens.operators.feature_sets import FeatureSets
from wardlens.operators.splits import split_name
from wardlens.operators.versions import newest_messages
from wardlens.plans import recipes
from wardlens.plans.settings import CLASSIFIERS, NUM_NEIGHBOURS, PRESET_FOREST
from wardlens.runtime import (
    checkpoint,
    run_concurrently,
    disable_broadcast,
    create_lookup_table,
)
from wardlens.schema import HISTORY_FLAGS, LABEL, MESSAGE_ID, RECORDED_AT, ROW_NO, VISIT
from wardlens.sources.tables import read_sheet, read_table
from wardlens.sources.workspace import Workspace

SHEET_COLUMN_MAPPING = {"id": VISIT, "label": LABEL}
PREPARED_SCORES_SCHEMA = f"{VISIT} bigint, {LABEL} int, n_unseen int, n_features int, score double, prediction int"


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularised logistic baseline on the full cohort and return its coefficients."""
    return fit_logistic_coefficients(
        build_samples(build_cohort_feature_sets(spark, data_dir))
    )


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes on the full cohort and return its priors, means and variances."""
    samples = build_samples(build_cohort_feature_sets(spark, data_dir))
    return compute_class_parameters(samples).withColumnsRenamed(SHEET_COLUMN_MAPPING)


def decision_tree_scores(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Score every visit with one fully grown decision tree."""
    return _train_and_score(
        build_cohort_feature_sets(spark, data_dir), CLASSIFIERS["tree"], seed
    )


def support_vector_scores(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Score every visit with an RBF-kernel SVM, using the margin as the score."""
    return _train_and_score(
        build_cohort_feature_sets(spark, data_dir), CLASSIFIERS["svm"], seed
    )


def random_forest_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    training_rows: int | None = DEFAULT_TRAINING_ROWS,
) -> DataFrame:
    """Score every visit with a random forest of 100 fully grown trees."""
    forest = replace(CLASSIFIERS["forest"], training_rows=training_rows)
    return _train_and_score(build_cohort_feature_sets(spark, data_dir), forest, seed)


def boosted_trees_scores(
    spark: SparkSession, data_dir: str, seed: int = 0, training_rows: int | None = None
) -> DataFrame:
    """Score every visit with 100 gradient-boosted trees of depth 6."""
    booster = replace(CLASSIFIERS["boosted"], training_rows=training_rows)
    return _train_and_score(build_cohort_feature_sets(spark, data_dir), booster, seed)


def preset_forest_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    training_rows: int | None = DEFAULT_TRAINING_ROWS,
) -> DataFrame:
    """Score every visit with the final 1000-tree forest, using the curated median features."""
    forest = replace(PRESET_FOREST, training_rows=training_rows)
    return _train_and_score(
        build_cohort_feature_sets(spark, data_dir, ["median_cut"]), forest, seed
    )


def forest_feature_importances(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    training_rows: int | None = DEFAULT_TRAINING_ROWS,
) -> DataFrame:
    """Train a random forest on the cohort and rank features by impurity-based importance."""
    samples = build_samples(build_cohort_feature_sets(spark, data_dir))
    return RiskForest.train(
        samples, seed=seed, training_rows=training_rows
    ).importances(spark)


def approx_nearest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per visit, probing only the closest index cells."""
    samples = build_samples(build_cohort_feature_sets(spark, data_dir))
    neighbours = CellIndex(samples, samples.fit(), NUM_NEIGHBOURS).approximate()
    return neighbours.selectExpr(
        f"id AS {VISIT}",
        "neighbour_no",
        "neighbour AS neighbour_visit",
        "neighbour_label AS neighbour_icu",
        "distance",
    )


def score_new_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_rows: int | None = DEFAULT_TRAINING_ROWS,
) -> DataFrame:
    """Score feed visits that are not in the sheet, using a forest trained on the sheet's cohort.

    New visits get the same preprocessing as the cohort. Writes ``model`` and ``scores``. Scoring
    uses the model reloaded from storage.
    """
    workspace = Workspace.open(spark, "score_new_visits", output_dir)
    workspace.tied_to(data_dir, ["visit_windows", "window_feed"]).tied_to_settings(
        training_rows
    )

    def build_training_samples() -> Samples:
        return build_samples(build_cohort_feature_sets(spark, data_dir))

    def compute_scores() -> DataFrame:
        model, new_visits = run_concurrently(
            spark,
            [
                lambda: RiskForest.saved(
                    workspace.folder("model"), build_training_samples, training_rows
                ),
                lambda: build_own_fill_cohort(_new_visit_rows(spark, data_dir)),
            ],
        )
        features_df = new_visits.select(
            VISIT, LABEL, columns_to_array(model.features).alias("x")
        )
        return with_prediction(model.with_score(features_df), model.threshold)

    return workspace.table("scores", compute_scores)


def saved_preparation_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new, unencoded feed visits with a saved pipeline model that includes the encoding.

    The model is the logistic baseline on the one-hot study's median set. ``n_unseen`` counts a
    visit's category levels that are absent from the sheet's cohort. Writes ``model`` and
    ``scores``. Scoring uses the model reloaded from storage. If the cohort lacks either outcome
    class, no model is fitted and the result is empty.
    """
    workspace = Workspace.open(spark, "saved_preparation_scoring", output_dir)
    workspace.tied_to(data_dir, ["visit_windows", "window_feed"])

    def fit_pipeline() -> ClassifierPipelineModel | None:
        cohort = build_own_fill_cohort(read_sheet(spark, data_dir))
        numeric_columns = (*HISTORY_FLAGS, *recipes.MEDIAN_AND_DIFF_COLUMNS)
        return ClassifierPipelineModel.fit(
            cohort, LABEL, numeric_columns, recipes.ONE_HOT_COLUMNS
        )

    def compute_scores() -> DataFrame:
        model, new_visits = run_concurrently(
            spark,
            [
                lambda: ClassifierPipelineModel.saved(workspace, fit_pipeline),
                lambda: build_own_fill_cohort(_new_visit_rows(spark, data_dir)),
            ],
        )
        if not model:
            return create_lookup_table(spark, [], PREPARED_SCORES_SCHEMA)
        n_features = lit(len(model.features())).alias("n_features")
        scored_df = model.score(new_visits, keep=[VISIT, LABEL])
        return with_prediction(
            scored_df.select(VISIT, LABEL, "n_unseen", n_features, "score"), 0.5
        )

    return workspace.table("scores", compute_scores)


def build_cohort_feature_sets(
    spark: SparkSession, data_dir: str, set_names: Sequence[str] = ("median",)
) -> FeatureSets:
    """Read the sheet and build the requested feature sets of the full study."""
    return recipes.build_full_study_sets(
        build_own_fill_cohort(read_sheet(spark, data_dir)), set_names
    )


def to_visit_scores(scored_df: DataFrame, learner: Learner) -> DataFrame:
    """Return the visit, outcome, split, score and prediction, using the sheet's column names."""
    return (
        with_prediction(scored_df, learner.threshold)
        .select(
            "id",
            "label",
            split_name(col("held_out")).alias("split"),
            "score",
            "prediction",
        )
        .withColumnsRenamed(SHEET_COLUMN_MAPPING)
    )


def load_or_train_forest(
    workspace: Workspace,
    forest: Forest,
    get_samples: Callable[[], Samples],
    features: Sequence[str] | None = None,
) -> ForestModel:
    """Load the workspace's ``model``, training and saving it first if it does not exist."""
    model_dir = workspace.folder("model")
    if not ForestModel.is_saved(model_dir):
        training_samples = get_samples()
        forest.train(training_samples, training_samples.fit(features)).save(model_dir)
    return ForestModel.load(model_dir)


def _train_and_score(
    feature_sets: FeatureSets, learner: Learner, seed: int
) -> DataFrame:
    samples = build_holdout_samples(feature_sets, [seed])
    return to_visit_scores(
        learner.score(samples, [samples.fit(seed=seed)], all_rows=True), learner
    )


def _new_visit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed rows for visits not in the sheet, numbered by time per visit."""
    feed = read_table(spark, data_dir, "window_feed")
    existing_visits = read_sheet(spark, data_dir).groupBy(VISIT).count()
    # Checkpoint so that the join below shuffles these visits without reshuffling the messages.
    matched_visits = checkpoint(
        existing_visits.join(disable_broadcast(feed.select(VISIT).distinct()), VISIT)
    )
    # Avoid an anti join: Spark would push it below the deduplication, where a visit can be a hot key.
    latest_rows = (
        newest_messages(feed, together=[VISIT])
        .join(disable_broadcast(matched_visits), VISIT, "left")
        .where(col("count").isNull())
        .drop("count")
    )
    # A visit now has one row per time window, so window partitions are small even for hot keys.
    visit_window = Window.partitionBy(VISIT).orderBy(RECORDED_AT, MESSAGE_ID)
    return latest_rows.withColumn(ROW_NO, row_number().over(visit_window)).drop(
        RECORDED_AT, MESSAGE_ID
    )
