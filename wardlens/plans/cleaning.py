"""Jobs that fill missing values in the sheet and audit the results of the two fill strategies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    posexplode,
    size,
    when,
)

from wardlens.functions.expressions import lookup_by_index
from wardlens.operators.cohort import fill_from_own_visit, fill_with_carry
from wardlens.operators.fill import FillSource, forward_fill_table, fill_within_groups
from wardlens.operators.presence import (
    missing_columns,
    has_all_columns,
    row_presence,
    with_visit_presence,
)
from wardlens.operators.profile import count_missing_after_carry, missing_counts
from wardlens.runtime import checkpoint
from wardlens.schema import MEASURES, PATIENT_COLUMNS, ROW_NO, VISIT, WINDOW
from wardlens.sources.tables import read_sheet

BLOOD_GAS_COLUMN = "p02_arterial_mean"


def fill_within_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill, then forward-fill missing values within each visit, keeping all rows."""
    return fill_from_own_visit(read_sheet(spark, data_dir))


def fill_across_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill measures within each visit, then forward-fill across visits in row order."""
    return fill_with_carry(read_sheet(spark, data_dir))


def fill_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's filled values by source, including those taken from another patient.

    The cross-visit fill is run on visit IDs instead of values, so each cell ends up holding the
    ID of the visit that would supply its value.
    """
    sheet = read_sheet(spark, data_dir)
    visit_id_exprs = ", ".join(
        f"if(nanvl({name}, NULL) IS NULL, NULL, {VISIT})" for name in MEASURES
    )
    source_visits = sheet.selectExpr(
        ROW_NO, VISIT, f"array({visit_id_exprs}) AS donors"
    )
    backward_filled = fill_within_groups(
        source_visits, ["donors"], VISIT, ROW_NO, [FillSource.LATER]
    )
    flagged = backward_filled.withColumn("held", col("donors").cast("array<boolean>"))
    source_counts = (
        forward_fill_table(flagged, ["donors"], ROW_NO, ordered_like=sheet)
        .select(VISIT, "held", posexplode("donors").alias("place", "donor"))
        .groupBy("place")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("held")[col("place")].isNull()).alias("n_without_later"),
            count_if(col("donor") != col(VISIT)).alias("n_borrowed"),
        )
        .withColumn("column_name", lookup_by_index(MEASURES, col("place")))
    )
    return (
        missing_counts(checkpoint(row_presence(sheet)))
        .where(col("column_name").isin(*MEASURES))
        .join(source_counts, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "n_rows - n_missing AS n_present",
            "n_missing - n_without_later AS n_from_later",
            "n_without_later - n_missing_after_fill AS n_from_earlier",
            "n_missing_after_fill AS n_never_measured",
            "n_borrowed",
        )
    )


def carried_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the first-window values the cross-visit fill imputes or leaves missing.

    Each output row also reports the number of first-window rows and how many end up complete.
    """
    return count_missing_after_carry(
        checkpoint(row_presence(read_sheet(spark, data_dir)))
    )


def incomplete_rows_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that are still incomplete after within-visit fill, with their missing columns."""
    presence = checkpoint(row_presence(read_sheet(spark, data_dir)))
    return _with_missing_columns(
        with_visit_presence(presence).where(~has_all_columns()), missing_columns()
    )


def rows_missing_patient_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that are missing a patient flag or the age band.

    The cross-visit fill does not impute these columns, so such rows are dropped from its cohort.
    """
    missing_names = array([when(col(name).isNull(), name) for name in PATIENT_COLUMNS])
    has_missing = " OR ".join(f"{name} IS NULL" for name in PATIENT_COLUMNS)
    return _with_missing_columns(
        read_sheet(spark, data_dir).where(has_missing), array_compact(missing_names)
    )


def blood_gas_measured_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows at or after a visit's first arterial oxygen measurement, with the latest value."""
    rows = read_sheet(spark, data_dir).selectExpr(
        ROW_NO, VISIT, WINDOW, f"{BLOOD_GAS_COLUMN} last_p02"
    )
    forward_filled = fill_within_groups(
        rows, ["last_p02"], VISIT, ROW_NO, [FillSource.EARLIER]
    )
    return forward_filled.withColumn("gaso", col("last_p02").isNotNull().cast("int"))


def _with_missing_columns(df: DataFrame, missing_names: Column) -> DataFrame:
    return df.withColumn("gaps", missing_names).select(
        ROW_NO,
        VISIT,
        WINDOW,
        size("gaps").alias("n_missing"),
        array_join("gaps", ",").alias("missing_columns"),
    )
