"""Profiling jobs for the raw sheet: shape, missing values, class balance and column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.operators import profile
from wardlens.operators.cohort import fill_from_own_visit
from wardlens.operators.distributions import describe
from wardlens.operators.presence import row_presence
from wardlens.operators.ranking import sample_rows
from wardlens.operators.reshape import (
    pad_missing_columns,
    pack_measures,
    summarise_per_column,
)
from wardlens.operators.sketches import estimate_distinct_counts, estimate_quartiles
from wardlens.runtime import checkpoint
from wardlens.schema import (
    LABEL,
    MEASURES,
    NUMERIC_COLUMNS,
    ROW_NO,
    SHEET_COLUMNS,
    VISIT,
    WINDOW,
)
from wardlens.sources.tables import read_sheet, repartition_if_small


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the sheet's shape, visit count and missing values."""
    return profile.overview(row_presence(read_sheet(spark, data_dir)))


def first_rows_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Return the first ``n_rows`` rows of the sheet.

    Row numbers are collected first, so the full-width scan can skip non-matching row groups.
    """
    sheet = read_sheet(spark, data_dir)
    row_numbers = [
        row[ROW_NO] for row in sheet.select(ROW_NO).orderBy(ROW_NO).take(n_rows)
    ]
    return pack_measures(sheet.where(col(ROW_NO).isin(row_numbers)))


def random_row_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, n_rows: int = 10
) -> DataFrame:
    """Return a random sample of imputed sheet rows for a spot check.

    Rows are sampled from the full sheet first, so only the sampled visits need to be imputed.
    """
    sheet = read_sheet(spark, data_dir)
    visit_by_row_no = dict(
        sample_rows(sheet.select(ROW_NO, VISIT), ROW_NO, n_rows, seed).collect()
    )
    sampled_visit_rows = sheet.where(col(VISIT).isin(list(visit_by_row_no.values())))
    return fill_from_own_visit(sampled_visit_rows).where(
        col(ROW_NO).isin(list(visit_by_row_no))
    )


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column: overall, in the first window and after imputation."""
    return profile.missing_counts(checkpoint(row_presence(read_sheet(spark, data_dir))))


def outcome_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ICU class balance across rows, complete visits and the cohort."""
    return profile.class_balance(row_presence(read_sheet(spark, data_dir)))


def window_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows by window and ICU status. The first window must have no ICU rows."""
    return profile.window_crosstab(
        checkpoint(row_presence(read_sheet(spark, data_dir)))
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    stats_df = summarise_per_column(
        read_sheet(spark, data_dir), NUMERIC_COLUMNS, describe
    )
    return pad_missing_columns(stats_df, NUMERIC_COLUMNS).fillna({"n": 0})


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, as a cheap first profile."""
    sheet = repartition_if_small(read_sheet(spark, data_dir), ROW_NO)
    return estimate_distinct_counts(sheet, SHEET_COLUMNS)


def approx_quartiles_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles per window and ICU status over the raw sheet."""
    sheet = repartition_if_small(read_sheet(spark, data_dir), ROW_NO)
    return estimate_quartiles(sheet, MEASURES, [WINDOW, LABEL])
