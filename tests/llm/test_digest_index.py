"""Test exact deduplication within a batch, across batches and after a restart."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, get_physical_plan, table
from wardlens.llm import digest_index
from wardlens.llm.digest_index import DigestIndex
from wardlens.runtime import checkpoint


def documents(spark, texts: dict[int, str]):
    return table(
        spark,
        [(doc_id, text, "en", "a") for doc_id, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )


def test_reopened_index_retains_previous_batches(spark, tmp_path):
    def add_batch(batch_name: str, texts: dict[int, str], buckets: int) -> list[tuple]:
        docs = documents(spark, texts)
        with DigestIndex(spark, str(tmp_path / "it's here"), buckets) as index:
            assert index.buckets == 3
            return sorted(row[:4] for row in index.add(docs, batch_name).collect())

    first_result = add_batch("monday", {1: "a", 2: "A", 3: "b"}, buckets=3)
    assert first_result == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    next_batch = {3: "b", 4: "a", 5: "c"}
    assert add_batch("tuesday", next_batch, 5) == [
        (3, 3, 1, False),
        (4, 2, 1, False),
        (5, 5, 1, True),
    ]
    assert add_batch("tuesday", next_batch, 5) == [
        (3, 3, 1, False),
        (4, 2, 1, False),
        (5, 5, 1, True),
    ]

    with DigestIndex(spark, str(tmp_path / "it's here")) as index:
        assert index.entries().count() == 3
        plan = get_physical_plan(
            index.unseen(spark.range(9).selectExpr("unhex(hex(id)) AS digest"))
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_small_batch_scans_large_index_once_without_sorting(spark, monkeypatch):
    plans, original_unseen = [], DigestIndex.unseen

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    with DigestIndex(spark, buckets=2) as index:
        index.add(documents(spark, {n: f"text {n}" for n in range(100)}), "monday")
        monkeypatch.setattr(
            digest_index, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        monkeypatch.setattr(
            DigestIndex, "unseen", lambda *args: record_plan(original_unseen(*args))
        )
        next_batch = documents(
            spark, {200: "new", 201: "Text 7", 202: "other", 203: "NEW"}
        )
        results = sorted(
            row[:2]
            for row in record_plan(index.add(next_batch, "tuesday", 2)).collect()
        )
        assert results == [(200, 203), (201, 7), (202, 202), (203, 203)]
        assert index.entries().count() == 102
    (full_scan_plan,) = (
        plan for plan in plans if index.table in plan and ", EqualTo(batch" not in plan
    )
    assert "Bucketed: true" in full_scan_plan and "Sort" not in full_scan_plan


def test_rejects_reused_batch_name_when_retained_rows_differ(spark):
    with DigestIndex(spark, buckets=2) as index:
        index.add(documents(spark, {1: "a"}), "monday")
        with pytest.raises(ValueError, match="choose a new name"):
            index.add(documents(spark, {1: "a", 2: "a", 3: "b"}), "monday")
        assert index.entries().count() == 1


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_entries(
    spark, tmp_path
):
    with DigestIndex(spark, buckets=2) as index:
        index.add(
            documents(spark, {n: f"text {n}" for n in range(60)}), "monday", waves=2
        )
        index.compact_into(str(tmp_path), buckets=5)
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("part*.parquet")
    ]
    assert len(file_digests) == 5 and all(
        digests == sorted(digests) for digests in file_digests
    )
    with DigestIndex(spark, str(tmp_path)) as index:
        next_batch = documents(spark, {100 + n: f"text {n}" for n in range(61)})
        assert [
            row.doc_id
            for row in index.add(next_batch, "tuesday").where("kept").collect()
        ] == [160]


def test_keeps_one_row_per_text_on_edge_cases(spark, awkward, no_documents):
    with DigestIndex(spark) as index:
        assert index.add(no_documents, "empty", waves=2).count() == 0
        deduped_df = index.new_documents(awkward, "awkward", waves=3)
    assert deduped_df.columns == awkward.columns
    id_counts = Counter(row.doc_id for row in deduped_df.collect())
    assert id_counts == Counter([2, 3, 4, 6, 7, 7, None, -8, 9, 10])
