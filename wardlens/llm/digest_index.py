"""Exact deduplication against a persistent index of text digests, using only SQL functions.

The index is a Parquet table, bucketed and sorted by digest. Incoming digests are repartitioned to
match its buckets, filtered with a sort-merge anti join and appended, so the index is never shuffled
or rewritten, regardless of size. When a batch is much smaller than the index, a single scan first
filters the index to the matching entries, and only those are sorted and merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    unhex,
)

from wardlens.llm.columns import lower_ascii, text_or_empty
from wardlens.llm.groups import row_key, lookup_rows_by_key, with_group_aggregates
from wardlens.runtime import checkpoint
from wardlens.sources.workspace import Workspace

BUCKETS_PREFIX = "buckets-"
# A batch is considered small if the index has more than this many entries per batch row.
SMALL_BATCH_FACTOR = 8


class DigestIndex:
    """Index of seen texts, storing ``digest``, ``keep_id`` (the retained row's ID) and ``batch``.

    Reopening ``folder`` in any session loads the existing index with its original bucket count.
    Without a folder, a new index is created in the session's shared folder. ``buckets`` defaults
    to the number of shuffle partitions. Concurrent writers are not supported. Exiting the ``with``
    block drops the table from the catalog but keeps its files.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ) -> None:
        workspace = Workspace.open(spark, "digest_index", folder)
        buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        (table_dir,) = workspace.names(BUCKETS_PREFIX) or [f"{BUCKETS_PREFIX}{buckets}"]
        self.spark = spark
        self.buckets = int(table_dir.removeprefix(BUCKETS_PREFIX))
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"""CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, batch STRING)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION :location""",
            {"location": workspace.path(table_dir)},
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame, entries: DataFrame | None = None) -> DataFrame:
        """Anti-join distinct ``digests`` by bucket against the index, or ``entries`` if given."""
        entries = self.entries() if entries is None else entries
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(entries.hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame, batch: str, waves: int = 1) -> DataFrame:
        """Add a batch of ``(doc_id, text)`` rows to the index and flag the rows to keep.

        Texts are duplicates if they match after ASCII lowercasing. Earlier batches take precedence;
        among new duplicates, the row with the largest ``doc_id`` is kept. Returns ``doc_id``,
        ``keep_id``, ``group_size`` (matching texts in this batch), ``kept``, ``digest`` (SHA-256)
        and ``row_key``.

        ``waves`` splits a large batch into descending ``doc_id`` ranges, each appended separately.
        Retries are idempotent: adding a batch again under the same name appends only the missing
        entries and returns the same result. If different rows would be kept, ``ValueError`` is
        raised before anything is appended, because those texts would end up with no retained row.

        Null text is treated as empty. A null ``doc_id`` ranks below all others. Of identical rows,
        exactly one is kept. Texts are hashed in full, regardless of length. Other columns are
        ignored, and an empty batch is a no-op.
        """
        rows = checkpoint(
            docs.select(
                "doc_id",
                row_key("text"),
                unhex(sha2(lower_ascii(text_or_empty()), 256)).alias("digest"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        self._check_resumable(rows, batch)
        get_entries = self._entries_for(rows, batch)
        for sub_batch in _split_descending_id_ranges(rows, waves):
            # Checkpoint so Spark cannot push the anti join below the aggregation, onto skewed keys.
            new_entries = self.unseen(
                checkpoint(_select_keep_ids(sub_batch)), get_entries()
            )
            new_entries.withColumn("batch", lit(batch)).write.insertInto(self.table)

        grouped = with_group_aggregates(
            rows,
            ["digest"],
            "serial",
            lookup=get_entries().hint("merge"),
            group_size=(F.sum, lit(1)),
            last=(F.max, struct("doc_id", "row_key", "serial")),
        )
        is_kept = (col("batch") == batch) & (col("serial") == col("last.serial"))
        is_kept &= col("doc_id").eqNullSafe(col("keep_id"))
        return grouped.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "row_key",
        )

    def new_documents(self, docs: DataFrame, batch: str, waves: int = 1) -> DataFrame:
        """Index a batch with :meth:`add` and return the retained input rows unchanged."""
        retained_keys = self.add(docs, batch, waves).where("kept").select("row_key")
        return lookup_rows_by_key(docs, retained_keys, row_key("text"))

    def compact_into(self, folder: str, buckets: int | None = None) -> None:
        """Compact the index into a new one with a single sorted file per bucket.

        Every append adds a file to each bucket, and the buckets grow with the corpus. Compaction
        merges the files and can increase ``buckets``. This index is not modified.
        """
        with DigestIndex(self.spark, folder, buckets or self.buckets) as target:
            target.unseen(self.entries()).write.insertInto(target.table)

    def _entries_for(self, rows: DataFrame, batch: str) -> Callable[[], DataFrame]:
        """Return a callable that reads the entries a batch can match, including its own appends.

        A batch's entries are stored in separate files, so Parquet statistics let that read skip
        all other files.
        """
        if self.entries().count() <= SMALL_BATCH_FACTOR * rows.count():
            return self.entries
        in_batch = col("batch") == batch
        digests = rows.select("digest").distinct().repartition(self.buckets, "digest")
        matched = checkpoint(
            self.entries().where(~in_batch).join(digests.hint("shuffle_hash"), "digest")
        )
        return lambda: matched.union(self.entries().where(in_batch))

    def _check_resumable(self, rows: DataFrame, batch: str) -> None:
        existing = self.entries().where(col("batch") == batch).drop("batch")
        if (
            not existing.isEmpty()
            and not existing.subtract(_select_keep_ids(rows)).isEmpty()
        ):
            raise ValueError(
                f"The index holds other rows as batch {batch!r}; choose a new name"
            )


def _select_keep_ids(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))


def _split_descending_id_ranges(rows: DataFrame, n_ranges: int) -> list[DataFrame]:
    """Split rows into ``doc_id`` ranges of roughly equal size, in descending order, nulls last."""
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = quantiles and rows.agg(percentile_approx("doc_id", quantiles)).first()[0]
    ranges = []
    for bound in sorted(set(bounds or []), reverse=True):
        is_above_bound = coalesce(col("doc_id") > bound, lit(False))
        ranges.append(rows.where(is_above_bound))
        rows = rows.where(~is_above_bound)
    return [*ranges, rows]
