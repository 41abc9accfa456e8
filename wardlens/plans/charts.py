"""Jobs that compute exploratory chart data and normality tests for the cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.names import filter_by_substring
from wardlens.operators import distributions, normality, profile
from wardlens.operators.cohort import carried_cohort, build_own_fill_cohort
from wardlens.operators.presence import row_presence
from wardlens.operators.ranking import sample_rows
from wardlens.operators.reshape import summarise_per_column
from wardlens.schema import (
    AGE_BAND,
    AGE_BANDS,
    DISEASE_GROUPS,
    LABEL,
    MEASURES,
    PATIENT_COLUMNS,
    VISIT,
)
from wardlens.sources.tables import read_sheet

HISTOGRAM_BINS = 5
NORMALITY_TEST_MEASURES = tuple(
    filter_by_substring(MEASURES, ("_median", "_mean", "_diff"))
)

# Groups and columns for comparing patients at ICU entry with all others at hospital admission.
ENTRY_GROUPS = ("icu", "no_icu")
ENTRY_MEASURE = "respiratory_rate_median"
ENTRY_COLUMNS = (
    "age_above65",
    AGE_BAND,
    "gender",
    "immunocompromised",
    ENTRY_MEASURE,
    *DISEASE_GROUPS,
)
ENTRY_CATEGORIES = {
    name: AGE_BANDS if name == AGE_BAND else ("0", "1")
    for name in ENTRY_COLUMNS
    if name != ENTRY_MEASURE
}


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and frequency rank of each flag value, age band and outcome."""
    return shares_of(carried_cohort(read_sheet(spark, data_dir)))


def center_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's mean, median and mode in the cross-visit fill cohort."""
    return centers_of(carried_cohort(read_sheet(spark, data_dir)))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's five-bin histogram in the cross-visit fill cohort."""
    return histograms_of(carried_cohort(read_sheet(spark, data_dir)))


def box_statistics_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's box plot statistics for ICU and non-ICU visits."""
    return outcome_boxes_of(build_own_fill_cohort(read_sheet(spark, data_dir)))


def outcome_quartile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each measure separates the outcomes, so box plots can be ranked automatically."""
    summarise = partial(distributions.quartile_gaps, label=LABEL)
    return summarise_per_column(
        build_own_fill_cohort(read_sheet(spark, data_dir)),
        MEASURES,
        summarise,
        keep=[LABEL],
    )


def shapiro_wilk_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each non-constant median, mean and diff measure for normality on the full cohort."""
    return run_shapiro_wilk(
        build_own_fill_cohort(read_sheet(spark, data_dir)), NORMALITY_TEST_MEASURES
    )


def jarque_bera_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen ``NORMALITY_TEST_MEASURES`` for normality by skewness and kurtosis, avoiding a sort."""
    cohort = build_own_fill_cohort(read_sheet(spark, data_dir))
    return summarise_per_column(cohort, NORMALITY_TEST_MEASURES, normality.jarque_bera)


def entry_comparison_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each visit's row at ICU entry, or at hospital admission for non-ICU visits."""
    sheet = read_sheet(spark, data_dir)
    return profile.select_entry_rows(sheet, row_presence(sheet), ENTRY_COLUMNS)


def icu_entry_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, n_rows: int = 10
) -> DataFrame:
    """Randomly sample ICU entry rows to spot-check the comparison."""
    icu_entries = entry_comparison_rows(spark, data_dir).where("entry_group = 'icu'")
    return sample_rows(icu_entries, VISIT, n_rows, seed)


def entry_respiratory_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the respiratory rate for the two entry groups."""
    return entry_boxes_of(entry_comparison_rows(spark, data_dir))


def entry_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count age bands and flags per entry group, numbered in chart order and including zero counts."""
    return entry_counts_of(entry_comparison_rows(spark, data_dir))


def shares_of(cohort: DataFrame) -> DataFrame:
    """Compute the category shares of a cohort."""
    categorical_cols = [*PATIENT_COLUMNS, LABEL]
    return summarise_per_column(
        cohort, categorical_cols, distributions.value_shares, value_type="string"
    )


def centers_of(cohort: DataFrame) -> DataFrame:
    """Compute the mean, median and mode of each measure in a cohort."""
    return summarise_per_column(cohort, MEASURES, distributions.centers)


def histograms_of(cohort: DataFrame) -> DataFrame:
    """Compute a histogram of each measure in a cohort."""
    return summarise_per_column(
        cohort, MEASURES, partial(distributions.histograms, bins=HISTOGRAM_BINS)
    )


def outcome_boxes_of(cohort: DataFrame) -> DataFrame:
    """Compute box plot statistics of each measure in a cohort, by outcome."""
    return summarise_per_column(cohort, MEASURES, distributions.box_figures, [LABEL])


def run_shapiro_wilk(cohort: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run the Shapiro-Wilk test on the given measures of a cohort."""
    normality_test = partial(normality.shapiro_wilk, tie_breaker=VISIT)
    return summarise_per_column(cohort, measures, normality_test, keep=[VISIT])


def entry_boxes_of(entries: DataFrame) -> DataFrame:
    """Compute box plot statistics of ``ENTRY_MEASURE`` per entry group."""
    values = entries.selectExpr("entry_group", f"{ENTRY_MEASURE} AS value")
    return distributions.box_figures(values, ["entry_group"])


def entry_counts_of(entries: DataFrame) -> DataFrame:
    """Count entry rows per entry group and category."""
    return profile.count_listed_categories(
        entries, "entry_group", ENTRY_GROUPS, ENTRY_CATEGORIES
    )
