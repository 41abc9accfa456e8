"""Impute missing values in the source table and aggregate it to one labelled row per visit.

The goal is to predict ICU admission from the first two hours of a visit. Visits already in the
ICU during that window (*early* admissions) have a known outcome and are excluded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    min_by,
    struct,
    when,
)

from wardlens.functions.arrow import to_matrix, to_vector
from wardlens.functions.expressions import all_valid_numbers
from wardlens.operators.fill import (
    LARGE_GROUP_ROWS,
    FillSource,
    SortedRuns,
    GroupSummary,
    backfill_then_forward_fill,
    fill_within_groups,
)
from wardlens.operators.reshape import pack_measures, unpack_measures
from wardlens.runtime import checkpoint
from wardlens.schema import (
    FIRST_WINDOW,
    LABEL,
    PACKED_MEASURES,
    PATIENT_COLUMNS,
    ROW_NO,
    VISIT,
    WINDOW,
)

LATER_THEN_EARLIER = (FillSource.LATER, FillSource.EARLIER)
FILLED_COLUMNS = (*PATIENT_COLUMNS, PACKED_MEASURES)


class CohortError(ValueError):
    """Raised when a cohort fails validation."""


def fill_from_own_visit(sheet: DataFrame) -> DataFrame:
    """Backfill, then forward-fill missing values within each visit, ordered by ``row_no``.

    Like :func:`fill_with_carry`, this returns rows with their measures packed into an array.
    """
    packed_df = pack_measures(sheet, keep_nan=True)
    return fill_within_groups(
        packed_df, FILLED_COLUMNS, VISIT, ROW_NO, LATER_THEN_EARLIER
    )


def fill_with_carry(sheet: DataFrame) -> DataFrame:
    """Backfill measures within each visit, then forward-fill them across visits.

    This yields more complete visits than :func:`fill_from_own_visit`, but leaks values from one
    patient to another. Flags and the age band are not filled.
    """
    return backfill_then_forward_fill(
        pack_measures(sheet, keep_nan=True), [PACKED_MEASURES], VISIT, ROW_NO
    )


def in_first_window() -> Column:
    """Return a predicate for first-window rows. Misspelt window labels do not match."""
    return col(WINDOW) == FIRST_WINDOW


def is_early_admission() -> Column:
    """Return a predicate for rows that record an ICU admission during the first window."""
    return in_first_window() & (col(LABEL) == 1)


def is_complete_row() -> Column:
    """Return a predicate for packed rows with no missing values."""
    patient_not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in PATIENT_COLUMNS
    )
    return expr(patient_not_null_sql) & all_valid_numbers(col(PACKED_MEASURES))


def outcome_aggregates() -> list[Column]:
    """Return the aggregate expressions that determine a visit's label and cohort eligibility."""
    return [
        count("*").alias("n_rows"),
        F.max(LABEL).alias("icu_anytime"),
        bool_or(is_early_admission()).alias("is_early"),
        bool_or(in_first_window()).alias("has_start"),
    ]


def is_eligible() -> Column:
    """Return a predicate for aggregated visits with a first window and no early admission."""
    return col("has_start") & ~col("is_early")


def aggregate_visits(filled: DataFrame) -> DataFrame:
    """Aggregate each visit's complete rows into its outcome and earliest first-window row.

    This is a plain ``groupBy``, so very long visits are partially aggregated before the shuffle.
    """
    first_window_row = when(
        in_first_window(), struct(ROW_NO, *PATIENT_COLUMNS, PACKED_MEASURES)
    )
    return (
        filled.where(is_complete_row())
        .select(VISIT, WINDOW, LABEL, first_window_row.alias("start"))
        .groupBy(VISIT)
        .agg(
            *outcome_aggregates(), min_by("start", col("start")[ROW_NO]).alias("start")
        )
    )


def select_cohort_rows(visits: DataFrame) -> DataFrame:
    """Select the packed first-window row and outcome label of each eligible aggregated visit."""
    return visits.where(is_eligible()).selectExpr(
        f"start.{ROW_NO}",
        VISIT,
        *(f"start.{name}" for name in (*PATIENT_COLUMNS, PACKED_MEASURES)),
        f"icu_anytime AS {LABEL}",
    )


def build_packed_own_fill_cohort(sheet: DataFrame) -> DataFrame:
    """Build the packed cohort using the :func:`fill_from_own_visit` strategy."""
    return build_cohort_from_packed(pack_measures(sheet, keep_nan=True))


def build_cohort_from_packed(
    packed_df: DataFrame, long_visit_rows: int = LARGE_GROUP_ROWS
) -> DataFrame:
    """Build the cohort with within-visit fill from rows packed into arrays of any fixed length.

    A visit that fits in one task is aggregated in that task, so its rows are shuffled once and
    only the output row is filled.
    """
    return fill_within_groups(
        packed_df,
        FILLED_COLUMNS,
        VISIT,
        ROW_NO,
        LATER_THEN_EARLIER,
        summary=GroupSummary(
            needed=~bool_or(is_early_admission()),
            of_rows=lambda filled: select_cohort_rows(aggregate_visits(filled)),
            of_runs=_first_eligible_rows,
        ),
        long_group_rows=long_visit_rows,
    ).where(is_complete_row())


def aggregate_carried_visits(sheet: DataFrame) -> DataFrame:
    """Apply the :func:`fill_with_carry` strategy, then :func:`aggregate_visits`."""
    packed_df = pack_measures(sheet, keep_nan=True)
    return aggregate_visits(
        backfill_then_forward_fill(
            packed_df, [PACKED_MEASURES], VISIT, ROW_NO, then=_prepare_for_aggregation
        )
    )


def build_packed_carried_cohort(sheet: DataFrame) -> DataFrame:
    """Build the packed cohort using the :func:`fill_with_carry` strategy."""
    return select_cohort_rows(aggregate_carried_visits(sheet))


def build_own_fill_cohort(sheet: DataFrame) -> DataFrame:
    """Build the unpacked cohort with within-visit fill and checkpoint it for reuse."""
    return checkpoint(unpack_measures(build_packed_own_fill_cohort(sheet)))


def carried_cohort(sheet: DataFrame) -> DataFrame:
    """Build the unpacked cohort with cross-visit fill and checkpoint it for reuse."""
    return checkpoint(unpack_measures(build_packed_carried_cohort(sheet)))


def validate_cohort(cohort: DataFrame, sheet: DataFrame) -> None:
    """Raise if a packed cohort has missing values or a visit admitted early according to ``sheet``."""
    early_admissions = (
        sheet.where(is_early_admission())
        .groupBy(VISIT)
        .agg(count("*").alias("n_early"))
    )
    n_incomplete, n_early = (
        cohort.select(VISIT, is_complete_row().alias("is_complete"))
        .join(early_admissions, VISIT, "left")
        .agg(count_if(~col("is_complete")), count("n_early"))
        .first()
    )
    if n_incomplete or n_early:
        raise CohortError(
            f"The cohort has {n_incomplete} incomplete and {n_early} early visits"
        )


def _prepare_for_aggregation(filled: pa.Table) -> pa.Table:
    """Drop rows with missing measures and empty the measure arrays outside the first window."""
    complete_rows = filled.filter(
        ~np.isnan(to_matrix(filled[PACKED_MEASURES])).any(axis=1)
    )
    empty_array = pa.scalar([], complete_rows[PACKED_MEASURES].type)
    measures = pc.if_else(
        pc.equal(complete_rows[WINDOW], FIRST_WINDOW),
        complete_rows[PACKED_MEASURES],
        empty_array,
    )
    return complete_rows.set_column(
        complete_rows.column_names.index(PACKED_MEASURES), PACKED_MEASURES, measures
    )


def _first_eligible_rows(visits: SortedRuns) -> pa.Table:
    """Return each eligible visit's earliest first-window row, filled and labelled with its outcome."""
    n_rows = len(visits.rows)
    labels = to_vector(visits.table[LABEL])[visits.rows]
    is_first_window = to_vector(pc.equal(visits.table[WINDOW], FIRST_WINDOW))[
        visits.rows
    ]
    first_indices = np.minimum.reduceat(
        np.where(is_first_window, np.arange(n_rows), n_rows), visits.starts
    )
    eligible = (first_indices < n_rows) & ~np.logical_or.reduceat(
        is_first_window & (labels == 1), visits.starts
    )
    outcomes = np.maximum.reduceat(labels, visits.starts)[eligible]
    first_rows = visits.filled(
        FILLED_COLUMNS, LATER_THEN_EARLIER, first_indices[eligible]
    )
    return first_rows.drop_columns(LABEL).append_column(LABEL, pa.array(outcomes))
