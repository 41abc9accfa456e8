"""Per-visit time series jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, lit, size

from wardlens.learning.samples import (
    DEFAULT_TRAINING_ROWS,
    Learner,
    Samples,
    with_prediction,
)
from wardlens.operators import metrics
from wardlens.operators.group_functions import (
    GroupFunction,
    apply_per_group,
    row_function,
)
from wardlens.operators.history import impute_medians, build_at_risk_states
from wardlens.operators.splits import holdout_flags, split_name
from wardlens.plans.recipes import RISK_FEATURES
from wardlens.plans.settings import DEFAULT_FOREST
from wardlens.runtime import checkpoint, run_concurrently
from wardlens.schema import LABEL, ROW_NO, VISIT, VITALS, WINDOW, WINDOWS
from wardlens.sources.tables import read_sheet
from wardlens.sources.workspace import Workspace


@row_function(
    reads=[ROW_NO, VISIT, LABEL, *(f"{vital}_mean" for vital in VITALS)],
    returns=f"{ROW_NO} bigint, {VISIT} bigint, position bigint, levels array<double>",
)
def smoothed_vitals(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Exponentially smooth each vital sign (alpha = 0.5). ICU rows reset the state and are skipped."""

    def update_level(level: float | None, value: float | None) -> float | None:
        if value is None or math.isnan(value):
            return level
        return value if level is None else (level + value) / 2

    levels = initial_levels = [None] * len(VITALS)
    for position, (row_no, visit, icu, *values) in enumerate(rows, start=1):
        if icu == 1:
            levels = initial_levels
        else:
            levels = list(map(update_level, levels, values))
            yield row_no, visit, position, levels


def apply_per_visit_function(
    spark: SparkSession, data_dir: str, function: GroupFunction = smoothed_vitals
) -> DataFrame:
    """Apply a stateful function to each visit's raw rows in sheet order, for visits of any size.

    The default smooths the vital signs of non-ICU rows. To write a custom function, see
    :mod:`wardlens.operators.group_functions`.
    """
    return apply_per_group(read_sheet(spark, data_dir), VISIT, [ROW_NO], function)


def early_warning_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    training_rows: int | None = DEFAULT_TRAINING_ROWS,
) -> DataFrame:
    """Backtest how early ICU admission can be predicted from point-in-time features at each window.

    Trains one forest per window on the patients not yet admitted to the ICU. The same 25% of
    visits are held out in every window. Writes the ``scores`` table and a ``metrics`` table
    aggregated by window and split.
    """
    workspace = Workspace.open(spark, "early_warning_backtest", output_dir).tied_to(
        data_dir
    )
    workspace.tied_to_settings(seed, training_rows)
    forest = replace(DEFAULT_FOREST, training_rows=training_rows)
    scores = workspace.table(
        "scores", lambda: backtest(read_sheet(spark, data_dir), forest, seed)
    )

    def compute_metrics() -> DataFrame:
        scorecards = metrics.classification_metrics(
            with_prediction(scores, forest.threshold), [WINDOW, "split"]
        )
        return scorecards.select(
            WINDOW, "split", "n_rows", "n_positive", *metrics.METRICS
        )

    workspace.table("metrics", compute_metrics)
    return scores


def backtest(sheet: DataFrame, learner: Learner, seed: int = 0) -> DataFrame:
    """Score each visit with the given learner at every window in which it is at risk."""
    states = checkpoint(
        build_at_risk_states(sheet, RISK_FEATURES).withColumnRenamed(VISIT, "id")
    )
    held_out = holdout_flags(states.select("id").distinct(), "id", None, [seed])
    imputed_features = impute_medians(states.where(~held_out[0]), len(RISK_FEATURES))

    def score_window(window_no: int) -> DataFrame:
        at_risk = states.where(col("window_no") == window_no)
        samples_df = checkpoint(
            at_risk.select(
                "id", "label", imputed_features.alias("x"), held_out.alias("held_out")
            )
        )
        samples = Samples(samples_df, RISK_FEATURES)
        scored = learner.score(samples, [samples.fit(seed=seed)], all_rows=True)
        non_null_counts = at_risk.select(
            "id", size(array_compact("known")).alias("n_known")
        )
        return scored.join(non_null_counts, "id").select(
            col("id").alias(VISIT),
            lit(WINDOWS[window_no]).alias(WINDOW),
            "label",
            "n_known",
            split_name(col("held_out")).alias("split"),
            "score",
        )

    jobs = [partial(score_window, window_no) for window_no in range(len(WINDOWS) - 1)]
    return reduce(DataFrame.union, run_concurrently(sheet.sparkSession, jobs))
