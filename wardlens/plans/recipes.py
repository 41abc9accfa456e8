"""Feature set definitions for each study, and the functions that build them from a cohort.

The *full* study compares five feature sets of the cohort imputed within each visit. The *one-hot*
study repeats three of them with gender and age encoded. The *reduced* study keeps the means of the
cohort imputed across visits and prunes them by correlation. The *combined* study joins the last two.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlens.functions.names import filter_by_substring, filter_by_suffix, without
from wardlens.operators.correlation import (
    find_redundant_later_columns,
    find_redundant_earlier_columns,
)
from wardlens.operators.encoding import (
    collect_category_levels,
    one_hot_names,
    ordinal_rank,
    with_one_hot_columns,
)
from wardlens.operators.feature_sets import FeatureSets, find_constant_columns
from wardlens.operators.reshape import select_columns
from wardlens.schema import (
    AGE_BAND,
    AGE_BANDS,
    DISEASE_GROUPS,
    FLAGS,
    HISTORY_FLAGS,
    LABEL,
    LABS,
    MEASURES,
    PATIENT_COLUMNS,
    SHEET_COLUMNS,
    VISIT,
    WINDOW,
)

FULL_FEATURE_SET_NAMES = ("uncorrelated", "median", "clinical", "mean_diff", "mean")
CORE_FEATURE_SET_NAMES = ("uncorrelated", "median", "clinical")
CURATED_FEATURE_SET_NAMES = ("median_cut", "separating")

ONE_HOT_COLUMNS = ("gender", AGE_BAND, "age_above65")
ARTERIAL_PRESSURE = "bloodpressure_arterial_mean"

# Correlation thresholds for dropping a column in favour of a later or an earlier one, respectively.
PROXY_CORRELATION_THRESHOLD = 0.90
REDUCTION_CORRELATION_THRESHOLD = 0.81

# The features that clinicians consider relevant to intensive care.
CLINICAL_FEATURES = (
    "age_above65",
    "gender",
    ARTERIAL_PRESSURE,
    "respiratory_rate_max",
    "htn",
    "p02_arterial_mean",
    *DISEASE_GROUPS,
    "oxygen_saturation_min",
    "heart_rate_max",
    "pcr_mean",
    "creatinin_mean",
)

# Medians whose box plots look the same for both outcomes.
NON_DISCRIMINATIVE_MEDIANS = (
    "be_venous_median",
    "calcium_median",
    "hemoglobin_median",
    "p02_venous_median",
    "sat02_venous_median",
    "heart_rate_median",
)

# Medians whose box plots differ clearly between the outcomes.
DISCRIMINATIVE_MEDIANS = (
    "glucose_median",
    "hematocrite_median",
    "inr_median",
    "lactate_median",
    "leukocytes_median",
    "linfocitos_median",
    "neutrophiles_median",
    "pc02_venous_median",
    "pcr_median",
    "ph_venous_median",
    "platelets_median",
    "potassium_median",
    "sodium_median",
    "urea_median",
    "bloodpressure_diastolic_median",
    "bloodpressure_sistolic_median",
    "respiratory_rate_median",
    "temperature_median",
)

MEDIAN_AND_DIFF_COLUMNS = tuple(filter_by_substring(MEASURES, ("_median", "_diff")))
RISK_FEATURES = (*FLAGS, *MEDIAN_AND_DIFF_COLUMNS)
LAB_DIFF_COLUMNS = tuple(f"{lab}_diff" for lab in LABS)

# Measures for the feature sets selected by column name. All of these sets also include the flags.
MEASURES_BY_SET = {
    "median": MEDIAN_AND_DIFF_COLUMNS,
    "mean_diff": filter_by_substring(MEASURES, ("_mean", "_diff")),
    "mean": filter_by_substring(MEASURES, ("_mean",)),
    "median_cut": without(MEDIAN_AND_DIFF_COLUMNS, NON_DISCRIMINATIVE_MEDIANS),
    "separating": (*DISCRIMINATIVE_MEDIANS, *LAB_DIFF_COLUMNS),
}

# Blood counts excluded manually because they are nearly collinear with hemoglobin and neutrophils.
REDUNDANT_BLOOD_COUNTS = ("hematocrite_mean", "leukocytes_mean")
REDUCED_MEASURES = tuple(
    without(filter_by_suffix(MEASURES, ("_mean", "_diff_rel")), REDUNDANT_BLOOD_COUNTS)
)
EXTRA_CLINICAL_FEATURES = tuple(
    without(CLINICAL_FEATURES, (*PATIENT_COLUMNS, *REDUCED_MEASURES))
)
REDUCED_CANDIDATES = (
    *PATIENT_COLUMNS,
    *REDUCED_MEASURES,
    LABEL,
    *EXTRA_CLINICAL_FEATURES,
)


class StudyStep(NamedTuple):
    """A study step, defined by its upstream step and its output columns."""

    source: str
    columns: Sequence[str]


def with_arterial_pressure(cohort: DataFrame) -> DataFrame:
    """Add mean arterial pressure. Diastole has double weight because it lasts twice as long."""
    pressure = expr(
        "(bloodpressure_sistolic_mean + 2 * bloodpressure_diastolic_mean) / 3"
    )
    return cohort.withColumn(ARTERIAL_PRESSURE, pressure)


def build_full_study_sets(
    cohort: DataFrame, set_names: Sequence[str] = FULL_FEATURE_SET_NAMES
) -> FeatureSets:
    """Build the requested feature sets, leaving flags unencoded and excluding the age band."""
    return _build_feature_sets(
        with_arterial_pressure(cohort), (*FLAGS, *MEASURES), set_names
    )


def build_one_hot_sets(
    cohort: DataFrame, set_names: Sequence[str] = CORE_FEATURE_SET_NAMES
) -> FeatureSets:
    """Build the requested feature sets, one-hot encoding gender and age in all but ``clinical``."""
    levels = collect_category_levels(cohort, ONE_HOT_COLUMNS)
    encoded_df = with_one_hot_columns(with_arterial_pressure(cohort), levels)
    return _build_feature_sets(
        encoded_df, (*HISTORY_FLAGS, *MEASURES, *one_hot_names(levels)), set_names
    )


def select_reduction_candidates(cohort: DataFrame) -> DataFrame:
    """Select the visit ID and ``REDUCED_CANDIDATES``, with the age band ordinal-encoded."""
    encoded_df = cohort.withColumn(AGE_BAND, ordinal_rank(col(AGE_BAND), AGE_BANDS))
    return select_columns(
        with_arterial_pressure(encoded_df), [VISIT, *REDUCED_CANDIDATES]
    )


def get_uncorrelated_columns(candidates_df: DataFrame) -> list[str]:
    """Return the candidate columns that are not highly correlated with an earlier one.

    The label is treated like any other candidate.
    """
    redundant_columns = find_redundant_later_columns(
        candidates_df, REDUCED_CANDIDATES, REDUCTION_CORRELATION_THRESHOLD
    )
    return without(REDUCED_CANDIDATES, redundant_columns)


def build_reduction_steps(reduced_columns: Sequence[str]) -> dict[str, StudyStep]:
    """Return the reduced study's steps in order, given the columns left after pruning.

    ``joined`` adds the ``clinical`` columns to its source. The visit ID counts as a column until
    it becomes the key in the ``candidates`` step.
    """
    other_stat_columns = filter_by_suffix(
        MEASURES, ("_min", "_max", "_median", "_diff")
    )
    mean_columns = without(SHEET_COLUMNS, other_stat_columns)
    # Replace the arterial oxygen value with a flag indicating whether it was measured.
    clinical_columns = [
        VISIT,
        WINDOW,
        LABEL,
        *without(CLINICAL_FEATURES, ["p02_arterial_mean"]),
        "gaso",
    ]
    joined_columns = mean_columns + without(clinical_columns, mean_columns)
    return {
        "raw": StudyStep("raw", SHEET_COLUMNS),
        "complete": StudyStep("raw", SHEET_COLUMNS),
        "not_early": StudyStep("complete", SHEET_COLUMNS),
        "cohort": StudyStep("not_early", SHEET_COLUMNS),
        "mean_only": StudyStep("cohort", mean_columns),
        "clinical": StudyStep("cohort", clinical_columns),
        "joined": StudyStep("mean_only", joined_columns),
        "trimmed": StudyStep("joined", without(joined_columns, [WINDOW, "gaso"])),
        "candidates": StudyStep("trimmed", REDUCED_CANDIDATES),
        "reduced": StudyStep("candidates", reduced_columns),
    }


def _build_feature_sets(
    df: DataFrame, candidates: Sequence[str], set_names: Sequence[str]
) -> FeatureSets:
    non_constant_columns = without(candidates, find_constant_columns(df, candidates))

    def select_features(name: str) -> Sequence[str]:
        if name == "clinical":
            return CLINICAL_FEATURES
        if name == "uncorrelated":
            return without(
                non_constant_columns,
                find_redundant_earlier_columns(
                    df, [*non_constant_columns, LABEL], PROXY_CORRELATION_THRESHOLD
                ),
            )
        return without(non_constant_columns, without(MEASURES, MEASURES_BY_SET[name]))

    return FeatureSets(df, {name: select_features(name) for name in set_names})
