"""Jobs that build, audit and split the modelling cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    transform,
    when,
)

from wardlens.functions.expressions import is_valid_number, snap_to_zero
from wardlens.operators.cohort import (
    validate_cohort,
    build_cohort_from_packed,
    in_first_window,
    is_eligible,
    build_packed_carried_cohort,
    build_packed_own_fill_cohort,
)
from wardlens.operators.distributions import TOLERANCE
from wardlens.operators.presence import (
    find_carry_start_rows,
    has_all_columns,
    is_complete_after_carry,
    row_presence,
    visit_presence,
)
from wardlens.operators.profile import label_eligible_rows, count_by_stage
from wardlens.operators.reshape import (
    COLUMN_NO,
    resolve_column_names,
    pack_measures,
    unpack_measures,
)
from wardlens.operators.splits import fold_number, holdout_flags, split_name
from wardlens.runtime import checkpoint
from wardlens.schema import LABEL, MEASURES, PACKED_MEASURES, VISIT
from wardlens.sources.tables import read_sheet
from wardlens.sources.workspace import Workspace

# Provenance codes identifying the type of source row for each cohort value.
FROM_FIRST_WINDOW = 0.0
FROM_OTHER_WINDOW = 1.0
FROM_ICU = 2.0


def first_window_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the modelling cohort: one complete first-window row per visit, labelled by outcome.

    Missing values are filled within each visit. Visits that remain incomplete, or are already in
    the ICU during the first window, are excluded. The ``cohort`` table is saved with one column per
    measure once it passes validation, and is returned with the measures packed into an array.
    """
    workspace = Workspace.open(spark, "first_window_cohort", output_dir).tied_to(
        data_dir
    )
    return materialise_cohort(workspace, read_sheet(spark, data_dir))


def carried_fill_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reduced study's cohort, allowing missing values to be filled across visits."""
    return build_packed_carried_cohort(read_sheet(spark, data_dir))


def icu_anytime_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and first-window ICU visits, and label rows by their visit's ICU outcome."""
    return label_eligible_rows(checkpoint(row_presence(read_sheet(spark, data_dir))))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and visits remaining at each cohort selection stage, for both fill rules."""
    presence = checkpoint(row_presence(read_sheet(spark, data_dir)))
    is_raw = col("stage") == "raw"
    fill_rules = when(is_raw, lit(["within", "carried"])).otherwise(lit(["within"]))
    within_visit_counts = count_by_stage(visit_presence(presence), has_all_columns())
    complete_rows = presence.where(
        is_complete_after_carry(find_carry_start_rows(presence))
    )
    cross_visit_counts = count_by_stage(visit_presence(complete_rows), lit(True))
    return within_visit_counts.select(
        explode(fill_rules).alias("fill_rule"), "*"
    ).union(cross_visit_counts.where(~is_raw).select(lit("carried"), "*"))


def cohort_outcome_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit target leakage by counting cohort values measured in the ICU, per measure and outcome.

    The within-visit fill prefers later rows, so a first-window value may be backfilled from after
    the admission being predicted. Each value is filled together with the provenance code of its
    source row. The means show how much the leaked values differ from the rest.
    """
    icu_case = when(col(LABEL) == 1, FROM_ICU)
    row_source = icu_case.when(in_first_window(), FROM_FIRST_WINDOW).otherwise(
        FROM_OTHER_WINDOW
    )
    source_codes = transform(
        PACKED_MEASURES, lambda value: when(is_valid_number(value), col("kind"))
    )
    packed = pack_measures(read_sheet(spark, data_dir), keep_nan=True).withColumn(
        "kind", row_source
    )
    cohort = build_cohort_from_packed(
        packed.withColumn(PACKED_MEASURES, concat(PACKED_MEASURES, source_codes)).drop(
            "kind"
        )
    )

    n_measures = len(MEASURES)
    value_source = col("sources")[col(COLUMN_NO)]

    def mean_if(condition: Column) -> Column:
        return snap_to_zero(avg(when(condition, col("value"))), TOLERANCE)

    leakage_stats = (
        cohort.withColumn(
            "sources", F.slice(PACKED_MEASURES, n_measures + 1, n_measures)
        )
        .select(
            LABEL,
            "sources",
            posexplode(F.slice(PACKED_MEASURES, 1, n_measures)).alias(
                COLUMN_NO, "value"
            ),
        )
        .groupBy(COLUMN_NO, LABEL)
        .agg(
            count("*").alias("n"),
            count_if(value_source == FROM_FIRST_WINDOW).alias("n_first_window"),
            count_if(value_source == FROM_OTHER_WINDOW).alias("n_other_window"),
            count_if(value_source == FROM_ICU).alias("n_in_icu"),
            mean_if(value_source == FROM_ICU).alias("mean_in_icu"),
            mean_if(value_source != FROM_ICU).alias("mean_outside_icu"),
        )
    )
    return resolve_column_names(leakage_stats, MEASURES)


def stratified_holdout(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign a random 25% of each outcome class, rounded up, to the ``test`` split."""
    visits = _cohort_outcomes(spark, data_dir)
    return visits.withColumn(
        "split", split_name(holdout_flags(visits, VISIT, LABEL, [seed])[0])
    )


def shuffled_folds(
    spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 10
) -> DataFrame:
    """Randomly split the cohort into equal-sized folds, without stratification."""
    visits = _cohort_outcomes(spark, data_dir)
    return visits.withColumn("fold", fold_number(visits, VISIT, folds, seed))


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 5
) -> DataFrame:
    """Split the cohort into folds stratified by outcome."""
    visits = _cohort_outcomes(spark, data_dir)
    return visits.withColumn(
        "fold", fold_number(visits, VISIT, folds, seed, stratify_by=LABEL)
    )


def materialise_cohort(workspace: Workspace, sheet: DataFrame) -> DataFrame:
    """Build ``cohort`` with the within-visit fill, save it if valid, and return it packed."""
    cohort = workspace.table(
        "cohort",
        lambda: unpack_measures(build_packed_own_fill_cohort(sheet)),
        check=lambda df: validate_cohort(pack_measures(df), sheet),
    )
    return pack_measures(cohort)


def _cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's visit IDs and labels without filling missing values."""
    visits = visit_presence(row_presence(read_sheet(spark, data_dir)))
    eligible_visits = visits.where(has_all_columns() & is_eligible())
    return checkpoint(eligible_visits.select(VISIT, col("icu_anytime").alias(LABEL)))
