"""Correlation reports and per-column results of the two feature pruning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, struct

from wardlens.functions.expressions import columns_to_array
from wardlens.functions.names import without
from wardlens.operators import correlation
from wardlens.operators.cohort import (
    carried_cohort,
    fill_from_own_visit,
    is_complete_row,
    build_own_fill_cohort,
)
from wardlens.operators.distributions import box_figures
from wardlens.operators.feature_sets import FeatureSets, find_constant_columns
from wardlens.operators.reshape import summarise_per_column
from wardlens.plans import recipes
from wardlens.schema import FLAGS, LABEL, NUMERIC_COLUMNS, PACKED_MEASURES
from wardlens.sources.tables import read_sheet

PAIR_COLUMNS = ("earlier_column", "later_column")
NEAR_DUPLICATE_THRESHOLD = 0.95
PRUNING_THRESHOLDS = {
    "dropped_at_081": recipes.REDUCTION_CORRELATION_THRESHOLD,
    "dropped_at_090": 0.90,
}

# Two pairs of blood counts that are suspected to be redundant.
BLOOD_COUNTS = (
    "leukocytes_mean",
    "neutrophiles_mean",
    "hemoglobin_mean",
    "hematocrite_mean",
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete Pearson correlations between the raw sheet's numeric columns."""
    pairs = correlation.pearson_pairs(read_sheet(spark, data_dir), NUMERIC_COLUMNS)
    return pairs.select(*PAIR_COLUMNS, "n", "pearson")


def correlated_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List near-duplicate columns in the filled sheet, each paired with a retained later column."""
    filled = fill_from_own_visit(read_sheet(spark, data_dir)).where(is_complete_row())
    numeric_values = concat(
        columns_to_array(FLAGS), PACKED_MEASURES, columns_to_array([LABEL])
    )
    pairs = correlation.pearson_pairs(filled, NUMERIC_COLUMNS, numeric_values)
    return correlation.find_redundant_pairs(pairs, NEAR_DUPLICATE_THRESHOLD).select(
        *PAIR_COLUMNS, "pearson"
    )


def median_set_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highly correlated pairs that remain after keeping only medians and spreads."""
    feature_sets = recipes.build_full_study_sets(
        build_own_fill_cohort(read_sheet(spark, data_dir)), ["median"]
    )
    return find_redundant_feature_pairs(feature_sets, "median")


def candidate_correlation_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper triangle of the correlation matrix for the reduced study's candidates."""
    return heat_map_of(carried_cohort(read_sheet(spark, data_dir)))


def blood_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-plot statistics and the strongest correlation for each blood count.

    The ``dropped`` column flags the blood counts that are pruned manually.
    """
    cohort = carried_cohort(read_sheet(spark, data_dir))
    symmetric_pairs = array(
        struct(
            col(PAIR_COLUMNS[0]).alias("column_name"),
            col(PAIR_COLUMNS[1]).alias("partner"),
        ),
        struct(
            col(PAIR_COLUMNS[1]).alias("column_name"),
            col(PAIR_COLUMNS[0]).alias("partner"),
        ),
    )
    most_correlated = (
        correlation.pearson_pairs(cohort, BLOOD_COUNTS)
        .where(col("pearson").isNotNull())
        .select(inline(symmetric_pairs), "pearson")
        .groupBy("column_name")
        .agg(F.max(struct(F.abs("pearson"), "partner", "pearson")).alias("closest"))
        .select("column_name", "closest.partner", "closest.pearson")
    )
    return (
        summarise_per_column(cohort, BLOOD_COUNTS, box_figures)
        .join(most_correlated, "column_name", "left")
        .withColumn("dropped", col("column_name").isin(*recipes.REDUNDANT_BLOOD_COUNTS))
    )


def prune_earlier_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which correlated cohort columns the full study drops and which it retains instead."""
    cohort = build_own_fill_cohort(read_sheet(spark, data_dir))
    non_constant_columns = without(
        NUMERIC_COLUMNS, find_constant_columns(cohort, NUMERIC_COLUMNS)
    )
    pairs = correlation.pearson_pairs(cohort, non_constant_columns)
    return correlation.summarise_column_redundancy(
        pairs, non_constant_columns, recipes.PROXY_CORRELATION_THRESHOLD
    )


def prune_later_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which candidates are dropped at the reduced study's threshold and at a higher one."""
    candidates = recipes.select_reduction_candidates(
        carried_cohort(read_sheet(spark, data_dir))
    )
    pairs = correlation.pearson_pairs(candidates, recipes.REDUCED_CANDIDATES)
    drop_flags = {
        name: (col("max_abs_pearson") > threshold).eqNullSafe(True)
        for name, threshold in PRUNING_THRESHOLDS.items()
    }
    max_correlations = correlation.max_earlier_correlation(
        pairs, recipes.REDUCED_CANDIDATES
    )
    return max_correlations.withColumns(drop_flags)


def heat_map_of(cohort: DataFrame) -> DataFrame:
    """Compute pairwise correlations between a cohort's feature reduction candidates."""
    candidates = recipes.select_reduction_candidates(cohort)
    pairs = correlation.pearson_pairs(candidates, recipes.REDUCED_CANDIDATES)
    return pairs.select(*PAIR_COLUMNS, "n", "pearson")


def find_redundant_feature_pairs(feature_sets: FeatureSets, set_name: str) -> DataFrame:
    """Find pairs in a feature set and its label where the later column can replace the earlier."""
    pairs = correlation.pearson_pairs(
        feature_sets.table, [*feature_sets[set_name], feature_sets.label]
    )
    return correlation.find_redundant_pairs(
        pairs, recipes.PROXY_CORRELATION_THRESHOLD
    ).select(*PAIR_COLUMNS, "pearson")
