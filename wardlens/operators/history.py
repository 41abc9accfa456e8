"""Point-in-time features of a visit at the end of each window, with no leakage from later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    posexplode,
    zip_with,
)

from wardlens.functions.expressions import constant_literal, quoted
from wardlens.operators.distributions import centers
from wardlens.schema import LABEL, ROW_NO, VISIT, WINDOW, WINDOWS


def build_at_risk_states(sheet_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``known`` and ``label`` for each visit and ``window_no`` at risk of ICU admission.

    A visit is at risk in each of its windows before admission, except the last of ``WINDOWS``.
    ``known`` holds the latest value of each feature so far, by window and then ``row_no``, and
    ``label`` indicates a later ICU admission. Rows with an invalid window are ignored.

    Each visit is first reduced to one row per window with a plain aggregation, whatever its size.
    """
    latest_values_sql = ", ".join(
        f"double(max_by({name}, IF(nanvl({name}, NULL) IS NULL, NULL, {ROW_NO})))"
        for name in map(quoted, features)
    )
    window_no = (
        array_position(constant_literal(WINDOWS, "array<string>"), col(WINDOW)) - 1
    )
    per_window_df = (
        sheet_df.where(col(WINDOW).isin(*WINDOWS))
        .groupBy(VISIT, window_no.cast("int").alias("window_no"))
        .agg(
            expr(f"array({latest_values_sql}) AS measured"),
            bool_or(col(LABEL) == 1).alias("in_icu"),
        )
    )

    def forward_fill(acc: Column, measured: Column) -> Column:
        return zip_with(measured, acc, lambda new, old: coalesce(new, old))

    visit_window = Window.partitionBy(VISIT)
    running_window = visit_window.orderBy("window_no")
    return (
        per_window_df.select(
            VISIT,
            "window_no",
            bool_or("in_icu").over(running_window).alias("admitted"),
            bool_or("in_icu").over(visit_window).cast("int").alias("label"),
            collect_list("measured").over(running_window).alias("history"),
        )
        .where(~col("admitted") & (col("window_no") < len(WINDOWS) - 1))
        .withColumn("known", aggregate("history", col("history")[0], forward_fill))
        .drop("admitted", "history")
    )


def impute_medians(train_df: DataFrame, n_features: int) -> Column:
    """Impute nulls in ``known`` with the window's exact training median, or 0 if there is none."""
    values_df = train_df.select(
        "window_no", posexplode("known").alias("place", "value")
    )
    stats_df = centers(
        values_df.where(col("value").isNotNull()), ["window_no", "place"]
    )
    medians = [[0.0] * n_features for _ in WINDOWS]
    for window_no, feature_idx, median in stats_df.select(
        "window_no", "place", "median"
    ).collect():
        medians[window_no][feature_idx] = median
    window_medians = get(constant_literal(medians, "array<array<double>>"), "window_no")
    return zip_with(
        "known", window_medians, lambda value, median: coalesce(value, median)
    )
