"""Jobs that derive and encode features and compare feature columns across studies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from wardlens.functions.expressions import columns_to_array, constant_literal
from wardlens.functions.names import (
    get_numeric_columns,
    decode_name,
    get_string_columns,
    without,
)
from wardlens.operators.cohort import (
    carried_cohort,
    build_own_fill_cohort,
    build_packed_carried_cohort,
    build_packed_own_fill_cohort,
)
from wardlens.operators.distributions import distinct_counts
from wardlens.operators.encoding import (
    MAX_LEVELS,
    collect_category_levels,
    one_hot_array,
    one_hot_names,
    ordinal_rank,
)
from wardlens.operators.joins import column_membership, match_profiles
from wardlens.operators.reshape import (
    pad_missing_columns,
    summarise_per_column,
    unpack_measures,
)
from wardlens.plans import recipes
from wardlens.runtime import run_concurrently
from wardlens.schema import (
    AGE_BAND,
    AGE_BANDS,
    HISTORY_FLAGS,
    LABEL,
    PACKED_MEASURES,
    PATIENT_COLUMNS,
    ROW_NO,
    VISIT,
    VITALS,
)
from wardlens.sources.tables import read_sheet

log = logging.getLogger(__name__)

# Columns shared by the final tables of the one-hot and reduced studies.
SHARED_PROFILE_COLUMNS = (
    *HISTORY_FLAGS,
    *(f"{vital}_diff_rel" for vital in VITALS),
    LABEL,
)


def joined_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reduced study's means and clinical features per visit, before pruning.

    Both groups of columns come from the same cohort row, so no join is needed.
    """
    cohort = unpack_measures(build_packed_carried_cohort(read_sheet(spark, data_dir)))
    return recipes.select_reduction_candidates(cohort).select(
        VISIT,
        *PATIENT_COLUMNS,
        columns_to_array(recipes.REDUCED_MEASURES).alias(PACKED_MEASURES),
        LABEL,
        *recipes.EXTRA_CLINICAL_FEATURES,
    )


def clinical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-visit clinical features with arterial pressure and neutrophil-lymphocyte ratio."""
    cohort = unpack_measures(build_packed_own_fill_cohort(read_sheet(spark, data_dir)))
    insert_index = recipes.CLINICAL_FEATURES.index("oxygen_saturation_min")
    return recipes.with_arterial_pressure(cohort).select(
        VISIT,
        *recipes.CLINICAL_FEATURES[:insert_index],
        col("p02_arterial_mean").isNotNull().cast("int").alias("gaso"),
        *recipes.CLINICAL_FEATURES[insert_index:],
        try_divide("neutrophiles_mean", "linfocitos_mean").alias(
            "neutrophil_lymphocyte_ratio"
        ),
        LABEL,
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the median feature set into one labelled numeric vector per cohort visit.

    Feature names are logged in vector order and stored in the ``features`` column's metadata.
    """
    feature_sets = recipes.build_full_study_sets(
        build_own_fill_cohort(read_sheet(spark, data_dir)), ["median"]
    )
    feature_names = list(feature_sets["median"])
    log.info("features in vector order: %s", ", ".join(feature_names))
    return feature_sets.table.select(
        VISIT,
        columns_to_array(feature_names).alias(
            "features", metadata={"feature_names": feature_names}
        ),
        col(LABEL).cast("double").alias("label"),
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each cohort column and flag constant columns."""
    cohort = build_own_fill_cohort(read_sheet(spark, data_dir))
    numeric_columns = without(get_numeric_columns(cohort), [ROW_NO, VISIT])
    string_columns = get_string_columns(cohort)
    counts = summarise_per_column(cohort, numeric_columns, distinct_counts).union(
        summarise_per_column(
            cohort, string_columns, distinct_counts, value_type="string"
        )
    )
    return (
        pad_missing_columns(counts, [*numeric_columns, *string_columns])
        .fillna({"n_distinct": 0})
        .withColumn("is_constant", col("n_distinct") == 1)
    )


def ordinal_age_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each row's age band from 0 to 9 and flag unknown bands."""
    age_band = col(AGE_BAND)
    return (
        read_sheet(spark, data_dir)
        .select(ROW_NO, age_band, ordinal_rank(age_band, AGE_BANDS).alias("age_rank"))
        .withColumn("is_unknown", age_band.isNotNull() & col("age_rank").isNull())
    )


def onehot_encoding(
    spark: SparkSession, data_dir: str, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """One-hot encode gender, age band and the over-65 flag using the levels found in the sheet."""
    sheet = read_sheet(spark, data_dir)
    levels = collect_category_levels(sheet, recipes.ONE_HOT_COLUMNS, max_levels)
    indicator_names = constant_literal(
        [decode_name(name) for name in one_hot_names(levels)], "array<string>"
    )
    active_names = F.filter(
        indicator_names, lambda _, index: col("indicators")[index] == 1
    )
    encoded = sheet.select(ROW_NO, one_hot_array(levels).alias("indicators"))
    return encoded.withColumn("active_names", active_names)


def natural_join_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two cohorts on their shared feature columns instead of the visit ID."""
    sheet = read_sheet(spark, data_dir)
    left = unpack_measures(build_packed_own_fill_cohort(sheet))
    right = unpack_measures(build_packed_carried_cohort(sheet))
    return match_profiles(left, right, VISIT, SHARED_PROFILE_COLUMNS).selectExpr(
        *SHARED_PROFILE_COLUMNS,
        "left_key AS left_visit",
        "right_key AS right_visit",
        "n_left",
        "n_right",
    )


def final_column_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which final feature tables contain each column, to catch accidental drops."""
    sheet = read_sheet(spark, data_dir)
    feature_sets, reduced_columns = run_concurrently(
        spark,
        [
            lambda: recipes.build_full_study_sets(
                build_own_fill_cohort(sheet), ["mean", "median_cut"]
            ),
            lambda: recipes.get_uncorrelated_columns(
                recipes.select_reduction_candidates(carried_cohort(sheet))
            ),
        ],
    )
    columns_by_set = {
        name: [*feature_sets[name], LABEL] for name in feature_sets.names()
    }
    return column_membership(spark, {**columns_by_set, "reduced": reduced_columns})
