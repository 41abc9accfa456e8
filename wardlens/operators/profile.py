"""Profiling summaries of the sheet's size, missing values and outcomes.

Functions that take ``presence`` expect the result of
:func:`wardlens.operators.presence.row_presence`, so they can share a single scan of the sheet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from wardlens.operators.cohort import (
    LATER_THEN_EARLIER,
    CohortError,
    in_first_window,
    is_eligible,
)
from wardlens.operators.distributions import value_counts
from wardlens.operators.fill import fill_within_groups
from wardlens.operators.presence import (
    MASK_WORDS,
    apply_carry_to_masks,
    find_carry_start_rows,
    count_missing,
    has_all_columns,
    is_complete_after_carry,
    visit_presence,
    with_visit_presence,
)
from wardlens.operators.ranking import top_n_per_group
from wardlens.operators.reshape import summarise_per_column
from wardlens.runtime import checkpoint, create_lookup_table
from wardlens.schema import LABEL, ROW_NO, SHEET_COLUMNS, SHEET_FIELDS, VISIT, WINDOW


def overview(presence: DataFrame) -> DataFrame:
    """Summarise the sheet's shape, visit counts and missing values in a single row.

    Visits are counted both by distinct ID and by first-window rows.
    """
    n_columns = lit(len(SHEET_COLUMNS))
    n_complete = coalesce(
        sum(bit_count(bit_and(word)) for word in MASK_WORDS), n_columns
    )
    return presence.agg(
        count("*").alias("n_rows"),
        n_columns.alias("n_columns"),
        count_distinct(VISIT).alias("n_visits"),
        count_if(in_first_window()).alias("n_first_window_rows"),
        (n_columns - n_complete).alias("n_columns_with_missing"),
        n_complete.alias("n_columns_complete"),
        count_if(~has_all_columns()).alias("n_incomplete_rows"),
    )


def missing_counts(presence: DataFrame) -> DataFrame:
    """Count missing values per column: overall, in the first window and after within-visit fill."""
    count_cols = ["n_missing", "n_missing_first_window", "n_missing_after_fill"]
    row_masks = presence.select(
        *MASK_WORDS, lit(1), in_first_window().cast("int"), lit(0)
    )
    visit_masks = visit_presence(presence).select(*MASK_WORDS, lit(0), lit(0), "n_rows")
    column_lookup = create_lookup_table(
        presence.sparkSession,
        [
            (index, field.name, index + 1, isinstance(field.dataType, StringType))
            for index, field in enumerate(SHEET_FIELDS)
        ],
        "place int, column_name string, column_no int, is_text boolean",
    )
    missing = count_missing(
        row_masks.union(visit_masks).toDF(*MASK_WORDS, *count_cols), count_cols
    )
    return (
        column_lookup.join(missing, "place", "left").drop("place").fillna(0, count_cols)
    )


def count_missing_after_carry(presence: DataFrame) -> DataFrame:
    """Count, per column, the first-window values the cross-visit fill imputes or leaves missing.

    Raises ``CohortError`` if a row that would be kept as complete still has a missing value.
    """
    start_rows = find_carry_start_rows(presence)
    rows = presence.where(in_first_window())
    rows = rows.withColumn("kept", is_complete_after_carry(start_rows).cast("int"))
    n_rows, n_complete = rows.agg(count("*"), count_if(col("kept") == 1)).first()
    count_cols = ["before", "after", "in_kept_rows"]
    before = rows.select(*MASK_WORDS, lit(1), lit(0), lit(0))
    after = apply_carry_to_masks(rows, start_rows).select(
        *MASK_WORDS, lit(0), lit(1), "kept"
    )
    missing = checkpoint(
        count_missing(before.union(after).toDF(*MASK_WORDS, *count_cols), count_cols)
    )
    if not missing.where("in_kept_rows > 0").isEmpty():
        raise CohortError("Gaps are left after dropping the incomplete rows")
    column_lookup = create_lookup_table(
        presence.sparkSession, enumerate(SHEET_COLUMNS), "place int, name string"
    )
    return (
        column_lookup.join(missing, "place", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "name AS column_name",
            "place + 1 AS column_no",
            "before - after AS n_filled",
            "after AS n_still_missing",
            f"{n_rows}L AS n_first_window_rows",
            f"{n_complete}L AS n_complete_rows",
        )
    )


def class_balance(presence: DataFrame) -> DataFrame:
    """Return the count and share of each class among raw rows, complete visits and the cohort."""
    outcome = col("icu_anytime")
    n_icu_rows = col("n_icu_rows")
    populations = {
        "rows": [_total(col("n_rows") - n_icu_rows), _total(n_icu_rows)],
        "visits": [
            count_if(has_all_columns() & (outcome == label)) for label in (0, 1)
        ],
        "cohort": [
            count_if(has_all_columns() & is_eligible() & (outcome == label))
            for label in (0, 1)
        ],
    }
    return (
        visit_presence(presence)
        .agg(*(array(*counts).alias(name) for name, counts in populations.items()))
        .unpivot([], list(populations), "population", "counts")
        .select("*", posexplode("counts").alias(LABEL, "n"))
        .withColumn("share", try_divide("n", col("counts")[0] + col("counts")[1]))
        .drop("counts")
    )


def label_eligible_rows(presence: DataFrame) -> DataFrame:
    """Return rows of complete visits not flagged ``is_early``, with the visit's ``icu_anytime``."""
    return (
        with_visit_presence(presence)
        .where(has_all_columns() & ~col("is_early"))
        .select(ROW_NO, VISIT, WINDOW, LABEL, "icu_anytime")
    )


def window_crosstab(presence: DataFrame) -> DataFrame:
    """Cross-tabulate the result of :func:`label_eligible_rows` by window and row-level label."""
    label_counts = (
        count_if(col(LABEL) == label).alias(f"{LABEL}_{label}") for label in (0, 1)
    )
    return label_eligible_rows(presence).groupBy(WINDOW).agg(*label_counts)


def count_by_stage(visits: DataFrame, is_complete: Column) -> DataFrame:
    """Count rows, visits and ICU visits at each filter ``stage``, from one summary row per visit."""
    stages = {
        "raw": (lit(True), col("n_rows")),
        "complete": (is_complete, col("n_rows")),
        "not_early": (is_complete & ~col("is_early"), col("n_rows")),
        "cohort": (is_complete & is_eligible(), lit(1)),
    }
    counts = (
        struct(
            lit(stage).alias("stage"),
            _total(when(condition, row_count)).alias("n_rows"),
            count_if(condition).alias("n_visits"),
            count_if(condition & (col("icu_anytime") == 1)).alias("n_icu_visits"),
        )
        for stage, (condition, row_count) in stages.items()
    )
    return visits.agg(array(*counts).alias("stages")).select(inline("stages"))


def select_entry_rows(
    sheet: DataFrame, presence: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each complete visit's filled ``columns`` at ICU entry, or else at hospital admission."""
    projected = sheet.select(ROW_NO, VISIT, LABEL, *columns)
    filled = fill_within_groups(projected, columns, VISIT, ROW_NO, LATER_THEN_EARLIER)
    entry_group = when(col(LABEL) == 1, "icu").otherwise("no_icu")
    return (
        top_n_per_group(filled, [VISIT], [desc(LABEL), ROW_NO])
        .join(visit_presence(presence).where(has_all_columns()), VISIT)
        .select(VISIT, entry_group.alias("entry_group"), ROW_NO, *columns)
    )


def count_listed_categories(
    df: DataFrame,
    group_col: str,
    groups: Sequence[str],
    categories: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count the given categories of each column in each given group, including zero counts."""
    category_lookup = create_lookup_table(
        df.sparkSession,
        [
            (group, column, category, index)
            for group in groups
            for column, column_categories in categories.items()
            for index, category in enumerate(column_categories)
        ],
        f"{group_col} string, column_name string, category string, category_no int",
    )
    counts = summarise_per_column(
        df, list(categories), value_counts, [group_col], value_type="string"
    )
    counts = counts.withColumnRenamed("value", "category")
    return category_lookup.join(
        counts, [group_col, "column_name", "category"], "left"
    ).fillna({"n": 0})


def _total(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
