"""A classifier persisted together with its feature preprocessing.

Collecting category levels separately for each table produces inconsistent feature columns, so a
model would read the wrong ones. Here the levels, feature selection and order, and classifier form
one MLlib ``PipelineModel``. All its stages are built in, so any Spark application can load it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from wardlens.functions.expressions import all_valid_numbers, columns_to_array, quoted
from wardlens.learning.estimators import (
    ROWS_PER_PARTITION,
    BINARY_LABEL_METADATA,
    penalised_logistic,
    get_score_column,
)
from wardlens.operators.encoding import MAX_LEVELS, Levels, collect_category_levels
from wardlens.runtime import checkpoint
from wardlens.sources.workspace import Workspace

# Prefixes of the intermediate columns derived from each categorical column.
TEXT = "_text_"
INDEX = "_index_"
INDICATORS = "_indicators_"
# Prepended to every level, as MLlib names indicators after their levels and rejects empty names.
LEVEL_SEPARATOR = "="


@dataclass(frozen=True)
class ClassifierPipelineModel:
    """Six fitted stages: cast to string, index, one-hot encode, assemble, select and classify."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label: str,
        numbers: Sequence[str],
        categories: Sequence[str],
        classifier: Callable[[int], Classifier] = penalised_logistic,
        max_levels: int = MAX_LEVELS,
    ) -> ClassifierPipelineModel | None:
        """Fit a model on rows with no missing values. Return ``None`` if either class is absent.

        The features are the ``numbers`` columns followed by one sparse indicator per level of each
        ``categories`` column, in code point order. Constant features are dropped. The
        ``classifier`` factory receives the row count, since regularisation may depend on it.
        """
        n_rows, n_positive = train_df.agg(count("*"), count_if(col(label) == 1)).first()
        if not 0 < n_positive < n_rows:
            return None
        label_col = col(label).alias("label", metadata=BINARY_LABEL_METADATA)
        df = train_df.select(label_col, *map(quoted, [*numbers, *categories]))
        # Check cardinality first, because MLlib does not limit how many levels it collects.
        if not categories or not all(
            collect_category_levels(df, categories, max_levels).values()
        ):
            raise ValueError("There must be a category, and each must have a level")
        encoder = _build_encoding_pipeline(numbers, categories).fit(df)
        encoded_df = checkpoint(encoder.transform(df).select("label", "_candidates"))

        min_max = Summarizer.metrics("min", "max").summary(col("_candidates"))
        min_values, max_values = encoded_df.agg(min_max).first()[0]
        varying_indices = np.flatnonzero(
            min_values.toArray() < max_values.toArray()
        ).tolist()
        if not varying_indices:
            raise ValueError(
                "Every feature is constant, so there is nothing to learn from"
            )
        slicer = VectorSlicer(
            inputCol="_candidates", outputCol="features", indices=varying_indices
        )
        features_df = slicer.transform(encoded_df).coalesce(
            n_rows // ROWS_PER_PARTITION + 1
        )
        return cls(
            PipelineModel(
                [*encoder.stages, slicer, classifier(n_rows).fit(features_df)]
            )
        )

    @classmethod
    def saved(
        cls,
        workspace: Workspace,
        fit: Callable[[], ClassifierPipelineModel | None],
        name: str = "model",
    ) -> ClassifierPipelineModel | None:
        """Load a model from the workspace, fitting and saving it first if it does not exist."""
        if not workspace.has(name) and (model := fit()):
            workspace.files(name, model.pipeline.save)
        return cls.load(workspace, name) if workspace.has(name) else None

    @classmethod
    def load(cls, workspace: Workspace, name: str = "model") -> ClassifierPipelineModel:
        """Load a saved model. The training data is not required."""
        return cls(PipelineModel.load(workspace.location(name)))

    def levels(self) -> Levels:
        """Return the levels seen during training for each categorical column."""
        indexer = self.pipeline.stages[1]
        return {
            column.removeprefix(TEXT): [
                level.removeprefix(LEVEL_SEPARATOR) for level in labels
            ]
            for column, labels in zip(indexer.getInputCols(), indexer.labelsArray)
        }

    def numbers(self) -> list[str]:
        """Return the model's numeric input columns, including constant ones."""
        columns = self.pipeline.stages[3].getInputCols()
        return [name for name in columns if not name.startswith(INDICATORS)]

    def features(self) -> list[str]:
        """Return the classifier's feature names in order, with indicators as ``<column>_<level>``."""
        indicators = [
            f"{name}_{level}"
            for name, values in self.levels().items()
            for level in values
        ]
        candidates = [*self.numbers(), *indicators]
        return [candidates[i] for i in self.pipeline.stages[4].getIndices()]

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score unencoded rows, returning the ``keep`` columns, ``n_unseen`` and ``score``.

        Unseen levels and nulls are one-hot encoded as all zeros and counted in ``n_unseen``. Rows
        missing a numeric feature get a null score. Rows are scored independently and none are
        dropped. Streaming DataFrames are supported.
        """
        levels = self.levels()
        numeric_cols = self.numbers()
        features = set(self.features())
        input_df = df.select(
            struct(*keep).alias("_kept"), *map(quoted, [*numeric_cols, *levels])
        )
        scored_df = self.pipeline.transform(input_df)
        unseen = (
            (col(INDEX + name) == len(values)).cast("int")
            for name, values in levels.items()
        )
        is_complete = all_valid_numbers(
            columns_to_array(name for name in numeric_cols if name in features)
        )
        score = when(is_complete, get_score_column(scored_df))
        return scored_df.select(
            "_kept.*", sum(unseen).alias("n_unseen"), score.alias("score")
        )


def _build_encoding_pipeline(
    numbers: Sequence[str], categories: Sequence[str]
) -> Pipeline:
    text_cols, index_cols, indicator_cols = (
        [prefix + name for name in categories] for prefix in (TEXT, INDEX, INDICATORS)
    )
    cast_exprs = (
        f"'{LEVEL_SEPARATOR}' || string({quoted(n)}) AS {quoted(TEXT + n)}"
        for n in categories
    )
    # Unseen levels get the last index, which dropLast encodes as all zeros.
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(cast_exprs)} FROM __THIS__"),
        StringIndexer(
            inputCols=text_cols,
            outputCols=index_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols, dropLast=True),
        VectorAssembler(
            inputCols=[*numbers, *indicator_cols],
            outputCol="_candidates",
            handleInvalid="keep",
        ),
    ]
    return Pipeline(stages=stages)
