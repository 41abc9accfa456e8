"""Streaming tables over the message feed, unaffected by redelivery, late data or batching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    max_by,
    min_by,
    posexplode,
    struct,
)

from wardlens.functions.expressions import lookup_by_index
from wardlens.functions.names import filter_by_suffix
from wardlens.operators.cohort import in_first_window
from wardlens.operators.reshape import (
    pack_measures,
    summarise_per_column,
    unpack_measures,
)
from wardlens.operators.versions import ROW_KEY, recency
from wardlens.schema import (
    LABEL,
    MEASURES,
    MESSAGE_ID,
    PACKED_MEASURES,
    PATIENT_COLUMNS,
    RECORDED_AT,
    VISIT,
    WINDOW,
)
from wardlens.sources.tables import stream_table
from wardlens.sources.workspace import Workspace
from wardlens.streaming.runner import keep_current

MEAN_COLUMNS = tuple(filter_by_suffix(MEASURES, ["_mean"]))


def stream_window_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest message and the version count for each visit and window."""
    workspace = Workspace.open(spark, "stream_window_upsert", output_dir)
    row = struct(MESSAGE_ID, VISIT, *PATIENT_COLUMNS, PACKED_MEASURES, WINDOW, LABEL)
    latest_df = (
        pack_measures(stream_table(spark, data_dir, "window_feed"))
        .dropDuplicates([MESSAGE_ID])
        .groupBy(*ROW_KEY)
        .agg(max_by(row, recency()).alias("newest"), count("*").alias("n_versions"))
        .select("newest.*", "n_versions")
    )
    return pack_measures(
        keep_current(unpack_measures(latest_df), workspace, "windows", ROW_KEY)
    )


def stream_last_known_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest non-missing value of each mean column for each visit."""
    workspace = Workspace.open(spark, "stream_last_known_measures", output_dir)

    def get_latest(values: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        latest = F.max(struct(RECORDED_AT, MESSAGE_ID, "value")).alias("latest")
        return values.groupBy(*group_keys).agg(latest).select(*group_keys, "latest.*")

    feed = stream_table(spark, data_dir, "window_feed")
    df = summarise_per_column(
        feed, MEAN_COLUMNS, get_latest, [VISIT], keep=[RECORDED_AT, MESSAGE_ID]
    )
    keys = [VISIT, "column_name"]
    return keep_current(
        df.select(*keys, "value", MESSAGE_ID), workspace, "last_known", keys
    )


def stream_icu_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each visit's earliest ICU message and flag admissions too early to predict."""
    workspace = Workspace.open(spark, "stream_icu_entries", output_dir)
    admissions = (
        stream_table(spark, data_dir, "window_feed")
        .where(col(LABEL) == 1)
        .groupBy(VISIT)
        .agg(
            min_by(struct(MESSAGE_ID, RECORDED_AT, WINDOW), recency()).alias(
                "earliest"
            ),
            bool_or(in_first_window()).alias("is_early"),
        )
        .select(VISIT, "earliest.*", "is_early")
    )
    return keep_current(admissions, workspace, "icu_entries", [VISIT])


def stream_daily_missing_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the daily missing-value rate of each measure, to help detect source outages."""
    workspace = Workspace.open(spark, "stream_daily_missing_counts", output_dir)
    day = col(RECORDED_AT).cast("date").alias("recorded_on")
    daily_counts = (
        pack_measures(stream_table(spark, data_dir, "window_feed"))
        .select(
            MESSAGE_ID, day, col(PACKED_MEASURES).cast("array<boolean>").alias("cells")
        )
        .dropDuplicates([MESSAGE_ID])
        .select("recorded_on", posexplode("cells").alias("place", "cell"))
        .groupBy("recorded_on", "place")
        .agg(
            count("*").alias("n_messages"), count_if(isnull("cell")).alias("n_missing")
        )
        .select(
            "recorded_on",
            lookup_by_index(MEASURES, col("place")).alias("column_name"),
            "n_messages",
            "n_missing",
            (col("n_missing") / col("n_messages")).alias("missing_share"),
        )
    )
    return keep_current(
        daily_counts, workspace, "daily_missing", ["recorded_on", "column_name"]
    )
