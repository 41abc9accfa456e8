"""Test shard assignment against a row-by-row consistent hashing reference."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from wardlens.llm.jobs import shard_manifest
from wardlens.llm.sharding import (
    assign_shards,
    shard_capacities,
    build_hash_ring,
    write_shards,
)
from wardlens.operators.ranking import running_totals


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_assignments_match_clockwise_ring_traversal(spark, uncoalesced, slack):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 700)
    df = spark.range(1003).select(col("id").alias("doc_id"), skewed_key.alias("key"))
    df = df.withColumn("position", xxhash64("key"))
    assigned = assign_shards(df, 7, "key", slack, virtual_nodes=4).collect()

    ring = build_hash_ring(spark, 7, 4)
    capacities = shard_capacities(1003, 7, slack)
    load = Counter()
    key_counts = Counter(row.key for row in assigned)
    positions = [point.position for point in ring]

    def ring_index(row) -> int:
        return bisect_left(positions, row.position) % len(ring)

    def sort_key(row) -> tuple:
        return (
            key_counts[row.key] == 1,
            *ring[ring_index(row)][1:],
            row.position,
            row.doc_id,
        )

    for row in sorted(assigned, key=sort_key):
        clockwise = (
            point.shard for point in ring[ring_index(row) :] + ring[: ring_index(row)]
        )
        shard = next(shard for shard in clockwise if load[shard] < capacities[shard])
        assert (row.shard, row.slot) == (shard, load[shard])
        load[shard] += 1
    assert load.total() == 1003 and max(load.values()) <= (1 + slack) * 1003 / 7 + 1


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(assign_shards(df, n).drop("slot").collect()) for n in (24, 25)
    )
    assert sum(before[key] != after[key] for key in before) < 0.15 * len(before)


def test_shard_ranking_excludes_payload_columns(awkward, monkeypatch):
    ranked_types = set()

    def spy_running_totals(df, *args):
        ranked_types.update(dtype for _, dtype in df.dtypes)
        return running_totals(df, *args)

    monkeypatch.setattr("wardlens.llm.sharding.running_totals", spy_running_totals)
    assign_shards(awkward, 3, key="text")
    assert ranked_types == {"bigint", "int", "boolean"}


def test_all_edge_case_rows_are_written_in_slot_order(awkward, no_documents, tmp_path):
    write_shards(assign_shards(awkward, 3, key="text"), str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}") for shard in range(3)
    ]
    assert [shard["slot"].to_pylist() for shard in shards] == [
        list(range(n)) for n in (5, 5, 4)
    ]
    assert set(shards[0].column_names) >= set(awkward.columns) - {"shard"}
    assert assign_shards(no_documents, 3).count() == 0


def test_manifest_is_balanced_and_colocates_duplicates(
    spark, medium_dir, given_documents
):
    manifest = {row.doc_id: row for row in shard_manifest(spark, medium_dir).collect()}
    shards_by_text = defaultdict(set)
    for doc in given_documents:
        row, content = manifest[doc["doc_id"]], doc["text"].encode()
        assert (row.size, row.text_crc32) == (len(content) + 8, zlib.crc32(content))
        shards_by_text[content].add(row.shard)
    counts = Counter(row.shard for row in manifest.values())
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
