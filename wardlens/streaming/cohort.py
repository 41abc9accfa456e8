"""Incremental updates to the modelling cohort from sheet rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, when

from wardlens.operators.cohort import (
    in_first_window,
    build_packed_own_fill_cohort,
    is_early_admission,
)
from wardlens.operators.presence import MASK_WORDS, explode_masks, row_presence
from wardlens.operators.reshape import pack_measures, unpack_measures
from wardlens.runtime import broadcast_if_small, checkpoint
from wardlens.schema import LABEL, ROW_NO, VISIT
from wardlens.sources.tables import repartition_if_small, stream_table
from wardlens.sources.upserts import REMOVED, UpsertTable
from wardlens.sources.workspace import Workspace
from wardlens.streaming.runner import keep_current

BUCKETS = 4096
# Only visits with more rows than this are worth pruning.
LONG_VISIT_ROWS = 1_000


def stream_first_window_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the cohort incrementally. A new row can insert, update or delete its visit.

    A late row may fall between any two existing rows and change which value is imputed, so a
    visit's state is its row history. This is kept in tables rather than in the state store, where a
    very long visit would have to fit in one task. Each micro-batch reads and recomputes only the
    affected visits and upserts them into ``cohort``.
    """
    workspace = Workspace.open(spark, "stream_first_window_cohort", output_dir)
    history = VisitHistory(workspace)

    def build_cohort_updates(batch_df: DataFrame, version: int) -> DataFrame:
        rows = history.extend(repartition_if_small(batch_df, ROW_NO), version)
        cohort = build_packed_own_fill_cohort(rows)
        updates = (
            rows.select(VISIT)
            .distinct()
            .join(cohort, VISIT, "left")
            .select(*cohort.columns)
        )
        return unpack_measures(updates.withColumn(REMOVED, col(ROW_NO).isNull()))

    stream = stream_table(spark, data_dir, "visit_windows")
    return pack_measures(
        keep_current(stream, workspace, "cohort", [VISIT], build_cohort_updates)
    )


class VisitHistory:
    """The rows that can still affect a visit's cohort record, indexed by visit.

    Each batch in ``arrived`` holds all such rows for the visits it updated, sorted by the visit's
    hash bucket. The ``visits`` index table maps each visit to its latest batch, so a lookup reads
    only the batches it needs and skips the Parquet pages of other buckets.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._arrived = workspace.folder("arrived")
        self._visits = UpsertTable(workspace, "visits", [VISIT])

    def extend(self, new_rows: DataFrame, version: int) -> DataFrame:
        """Store new rows together with their visits' history and return the combined rows."""
        batch_name = f"batch-{version:012d}"

        def build_batch() -> DataFrame:
            rows = new_rows
            if (
                history := self._rows_of(new_rows.select(VISIT).distinct())
            ) is not None:
                rows = rows.unionByName(_prune_visit_history(history))
            bucketed = rows.withColumns({"batch": lit(batch_name), "bucket": _bucket()})
            return bucketed.sortWithinPartitions("bucket")

        stored = self._arrived.table(batch_name, build_batch)
        self._visits.upsert(stored.select(VISIT, "batch").distinct(), version)
        return stored.drop("batch", "bucket")

    def _rows_of(self, visits: DataFrame) -> DataFrame | None:
        """Return the stored rows for the given visits, or ``None`` if all of them are new."""
        if not self._visits.versions():
            return None
        index_df = self._visits.current().join(
            broadcast_if_small(visits), VISIT, "semi"
        )
        index_df = broadcast_if_small(index_df)
        batches, buckets = index_df.agg(
            collect_set("batch"), collect_set(_bucket())
        ).first()
        if not batches:
            return None
        scan_df = self._arrived.read(*batches).where(
            f"bucket IN ({', '.join(map(str, buckets))})"
        )
        return scan_df.join(index_df, [VISIT, "batch"], "semi").drop("batch", "bucket")


def _bucket() -> Column:
    return pmod(F.hash(VISIT), lit(BUCKETS))


def _prune_visit_history(rows: DataFrame) -> DataFrame:
    """Drop rows of long visits that cannot affect the cohort, regardless of later data.

    An early admission is final, so only its row is kept. Otherwise the visit's start can only move
    to a lower row number. From the start onwards, only the first row with a value for each column
    and the first row with each label are needed: a few hundred at most, however long the visit is.
    """
    min_row_no = F.min(ROW_NO).alias(ROW_NO)
    long_visits = broadcast_if_small(
        rows.groupBy(VISIT)
        .agg(
            count("*").alias("n_rows"),
            F.min(when(in_first_window(), col(ROW_NO))).alias("start"),
            F.min(when(is_early_admission(), col(ROW_NO))).alias("early"),
        )
        .where(col("n_rows") > LONG_VISIT_ROWS)
    )
    if long_visits.isEmpty():
        return rows
    masks = row_presence(rows).join(long_visits, VISIT)
    masks = checkpoint(masks.where(f"coalesce({ROW_NO} != early, {ROW_NO} >= start)"))
    eligible = masks.where("early IS NULL")
    present = explode_masks(eligible.groupBy(VISIT, *MASK_WORDS).agg(min_row_no)).where(
        "is_present"
    )
    fill_rows = present.groupBy(VISIT, "place").agg(min_row_no).select(ROW_NO)
    label_rows = eligible.groupBy(VISIT, LABEL).agg(min_row_no).select(ROW_NO)
    redundant_rows = masks.select(ROW_NO).join(
        fill_rows.union(label_rows), ROW_NO, "anti"
    )
    return rows.join(broadcast_if_small(redundant_rows), ROW_NO, "anti")
