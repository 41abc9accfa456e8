"""Publish the cohort as a versioned table, so that a study can reference the exact data it used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.operators.cohort import (
    FILLED_COLUMNS,
    build_cohort_from_packed,
    build_packed_own_fill_cohort,
)
from wardlens.operators.reshape import pack_measures, unpack_measures
from wardlens.operators.versions import compare_tables, corrected_visits
from wardlens.runtime import broadcast_if_small, checkpoint
from wardlens.schema import LABEL, ROW_NO, VISIT
from wardlens.sources.manifests import VersionedTable
from wardlens.sources.tables import read_sheet, read_table, table_path
from wardlens.sources.workspace import Workspace, fingerprint


def publish_cohort_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cohort before and after the feed's corrections, and return a per-visit diff.

    Versions are written to the ``cohort`` table; read them with
    :class:`wardlens.sources.manifests.VersionedTable`. Version 1 is the sheet's cohort. Each run
    with the same output directory adds a version if the feed has changed, and compares the latest
    version with version 1. Only visits that appear in the feed are reprocessed.
    """
    workspace = Workspace.open(spark, "publish_cohort_versions", output_dir).tied_to(
        data_dir
    )
    cohort_table = VersionedTable(spark, workspace.path("cohort"))
    sheet = read_sheet(spark, data_dir)
    base_version = cohort_table.publish(
        lambda: unpack_measures(build_packed_own_fill_cohort(sheet)), "sheet"
    )

    def build_corrected_cohort() -> DataFrame:
        feed = read_table(spark, data_dir, "window_feed")
        packed_dfs = (pack_measures(df, keep_nan=True) for df in (sheet, feed))
        corrected_rows = checkpoint(corrected_visits(*packed_dfs))
        feed_visits = broadcast_if_small(feed.select(VISIT).distinct())
        unaffected_rows = cohort_table.read(base_version).join(
            feed_visits, VISIT, "left_anti"
        )
        return unpack_measures(build_cohort_from_packed(corrected_rows)).unionByName(
            unaffected_rows
        )

    feed_fingerprint = fingerprint(spark, {"feed": table_path(data_dir, "window_feed")})
    latest_version = cohort_table.publish(
        build_corrected_cohort, f"sheet corrected by feed {feed_fingerprint}"
    )
    return diff_cohort_versions(
        cohort_table.read(base_version), cohort_table.read(latest_version)
    )


def diff_cohort_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two cohort versions, returning one row per visit in either.

    Each row has the ``change`` type, the old and new outcomes and the number of other changed cells.
    """
    packed_dfs = (
        pack_measures(cohort.drop(ROW_NO), keep_nan=True) for cohort in (old_df, new_df)
    )
    return compare_tables(*packed_dfs, VISIT, FILLED_COLUMNS).select(
        VISIT,
        "change",
        col("old")[LABEL].alias("old_icu"),
        col("new")[LABEL].alias("new_icu"),
        "n_changed_cells",
    )
