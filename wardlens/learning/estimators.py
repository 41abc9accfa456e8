"""MLlib classifiers adapted to the shared learner interface, and the deployed random forest."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.ml import Model
from pyspark.ml.classification import Classifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    struct,
    when,
)

from wardlens.functions.expressions import all_valid_numbers
from wardlens.learning.ensembles import sum_feature_importances, with_forest_score
from wardlens.learning.forest import Forest
from wardlens.learning.samples import (
    DEFAULT_TRAINING_ROWS,
    FitSpec,
    Samples,
    LearnerVariant,
)
from wardlens.runtime import checkpoint, run_concurrently, create_lookup_table
from wardlens.sources.workspace import Workspace

INTERCEPT = "(intercept)"
MAX_TREE_DEPTH = 30
# MLlib makes many passes, and smaller partitions cost more to schedule than to read on each one.
ROWS_PER_PARTITION = 5_000
# Without this, MLlib infers the class count and finds only one in a cohort with no admissions.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class EstimatorLearner:
    """Trains one distributed MLlib classifier per fit, using all training rows.

    ``make`` is a factory because MLlib classifiers can only be created with an active session.
    The score is the probability of class 1, or the margin if the classifier has no probability
    output, in which case ``threshold`` should be 0. With no features or training rows, every
    score is 0.
    """

    make: Callable[[], Classifier]
    threshold: float = 0.5
    params: Mapping[str, object] = field(default_factory=dict, hash=False)

    def with_settings(self, **settings: object) -> EstimatorLearner:
        """Return a copy with updated parameters. Names like ``max_depth`` map to ``maxDepth``."""
        threshold = settings.pop("threshold", self.threshold)
        overrides = {
            re.sub("_(.)", lambda m: m[1].upper(), name): settings[name]
            for name in settings
        }
        return replace(self, threshold=threshold, params={**self.params, **overrides})

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Train and score the fits with bounded concurrency."""
        return self.score_variants(
            samples, [LearnerVariant(self, fit) for fit in fits], all_rows=all_rows
        )

    def score_variants(
        self,
        samples: Samples,
        variants: Sequence[LearnerVariant],
        *,
        all_rows: bool = False,
    ) -> DataFrame:
        """Train variants with different ``params`` and score them in a single scan per fit."""
        params_by_fit = defaultdict(dict)
        for variant_idx, (learner, fit) in enumerate(variants):
            params_by_fit[fit][variant_idx] = learner.params

        def score_fit(fit: FitSpec, params: Mapping[int, Mapping]) -> DataFrame:
            features_df = build_feature_vectors(samples, fit).coalesce(
                samples.n_rows // ROWS_PER_PARTITION + 1
            )
            scored_df = features_df if all_rows else features_df.where("held_out")
            scores = dict.fromkeys(params, lit(0.0))
            for variant_idx, model in self._models(
                features_df.where(~col("held_out")), fit, params
            ):
                predictions_df = model.transform(scored_df)
                score_col = f"score_{variant_idx}"
                scored_df = predictions_df.select(
                    *scored_df.columns,
                    get_score_column(predictions_df).alias(score_col),
                )
                scores[variant_idx] = col(score_col)
            score_structs = (
                struct(lit(n).alias("fit"), s.alias("score")) for n, s in scores.items()
            )
            unpivoted_df = scored_df.select(
                "id", "label", "held_out", inline(array(*score_structs))
            )
            return checkpoint(
                unpivoted_df.select("fit", "id", "label", "held_out", "score")
            )

        jobs = [partial(score_fit, *entry) for entry in params_by_fit.items()]
        return reduce(
            DataFrame.union, run_concurrently(samples.rows.sparkSession, jobs)
        )

    def _models(
        self, training_df: DataFrame, fit: FitSpec, params: Mapping[int, Mapping]
    ) -> Iterator[tuple[int, Model]]:
        if not fit.features or training_df.isEmpty():
            return
        estimator = self.make()
        variant_indices = list(params)
        if estimator.hasParam("seed"):
            estimator.setSeed(fit.seed)
        param_maps = [
            {estimator.getParam(name): settings[name] for name in settings}
            for settings in params.values()
        ]
        shared_df = checkpoint(training_df) if len(param_maps) > 1 else training_df
        for model_idx, model in estimator.fitMultiple(shared_df, param_maps):
            yield variant_indices[model_idx], model


@dataclass(frozen=True)
class RiskForest:
    """A random forest of full-depth trees, used to explain and deploy a single cohort model.

    These trees have millions of nodes, so they are trained, written and read on executors and
    never collected to the driver. ``model`` is the table of trees, or ``None`` if there were no
    rows or features to train on, in which case every score is 0. ``shares`` holds the feature
    importances.
    """

    model: DataFrame | None
    features: tuple[str, ...]
    threshold: float = 0.5
    shares: tuple[float, ...] = ()

    @classmethod
    def train(
        cls,
        samples: Samples,
        n_trees: int = 100,
        seed: int = 0,
        training_rows: int | None = DEFAULT_TRAINING_ROWS,
    ) -> RiskForest:
        """Train on all features, using up to ``training_rows`` rows (all rows if ``None``)."""
        if not samples.n_rows or not samples.features:
            return cls(None, samples.features)
        forest = Forest(n_trees, training_rows=training_rows)
        fit = samples.fit(seed=seed)
        scratch = Workspace.open(samples.rows.sparkSession, "groves", None)
        trees_df = scratch.table("trees", lambda: forest.train(samples, fit).groves)
        importances = sum_feature_importances(trees_df, samples, fit, training_rows)
        return cls(
            trees_df,
            samples.features,
            shares=tuple((importances / (importances.sum() or 1)).tolist()),
        )

    @classmethod
    def saved(
        cls,
        workspace: Workspace,
        load_samples: Callable[[], Samples],
        training_rows: int | None = DEFAULT_TRAINING_ROWS,
    ) -> RiskForest:
        """Load the forest from a workspace, training and saving it first if it is missing."""
        if workspace.has("trees") and not workspace.has("shares"):
            raise ValueError(
                f"{workspace.root} holds a forest in another format; choose a new folder"
            )
        if not workspace.has("features"):
            trained = cls.train(load_samples(), training_rows=training_rows)
            if trained.model:
                workspace.store_list("shares", list(map(repr, trained.shares)))
                workspace.table("trees", lambda: trained.model)
            workspace.store_list("features", trained.features)
        if not workspace.has("trees"):
            return cls(None, workspace.read_list("features"))
        importances = tuple(map(float, workspace.read_list("shares")))
        return cls(
            workspace.read("trees"), workspace.read_list("features"), shares=importances
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Replace array ``x`` with ``score``, null if any value is invalid. Supports streaming."""
        is_valid = all_valid_numbers(col("x"))
        if not self.model:
            return df.select(*df.drop("x").columns, when(is_valid, 0.0).alias("score"))
        return with_forest_score(
            self.model, df.withColumn("x", when(is_valid, col("x")))
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` with its normalised Gini ``importance`` and rank (``place``)."""
        importances = dict.fromkeys(self.features, 0.0) | dict(
            zip(self.features, self.shares)
        )
        ranking = sorted(importances, key=lambda name: (-importances[name], name))
        rows = [
            (name, importances[name], rank)
            for rank, name in enumerate(ranking, start=1)
        ]
        return create_lookup_table(
            spark, rows, "feature string, importance double, place int"
        )


def get_score_column(predictions_df: DataFrame) -> Column:
    """Return the predicted probability of class 1, falling back to the raw margin."""
    output_col = (
        "probability" if "probability" in predictions_df.columns else "rawPrediction"
    )
    return vector_to_array(col(output_col))[1]


def penalised_logistic(n_rows: int) -> LogisticRegression:
    """Create an estimator minimising summed log loss plus ``||w||^2 / 2`` on unscaled features."""
    # MLlib averages the loss, so the penalty must be divided by the row count.
    return LogisticRegression(
        maxIter=2000, regParam=1 / n_rows, standardization=False, tol=1e-9
    )


def build_feature_vectors(samples: Samples, fit: FitSpec) -> DataFrame:
    """Select the columns a fit needs, with its ``features`` as an MLlib vector."""
    return samples.rows.select(
        "id",
        col("label").alias("label", metadata=BINARY_LABEL_METADATA),
        col("held_out")[fit.split].alias("held_out"),
        array_to_vector(fit.values()).alias("features"),
    )


def fit_logistic_coefficients(
    samples: Samples, max_iterations: int = 2000
) -> DataFrame:
    """Fit a logistic regression on all samples; return ``feature``, ``coefficient``, ``odds_ratio``.

    Minimises summed log loss plus the L2 penalty ``||w||^2 / 2``, with unscaled features and an
    unpenalised intercept. If either class is missing, no finite optimum exists and the result is
    empty.
    """
    training_df = samples.rows.select(
        "label", array_to_vector(col("x")).alias("features")
    )
    n_rows, n_positive = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    coefficients = []
    if 0 < n_positive < n_rows:
        model = penalised_logistic(n_rows).setMaxIter(max_iterations).fit(training_df)
        values = [*model.coefficients.toArray(), model.intercept]
        coefficients = list(zip([*samples.features, INTERCEPT], values))
    coefficients_df = create_lookup_table(
        training_df.sparkSession, coefficients, "feature string, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", exp("coefficient"))
