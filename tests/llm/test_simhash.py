"""Test SimHash against a reference implementation and the tree search against brute force."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_edge_case_documents,
    lower_ascii,
    prose,
    edge_case_texts,
    split_words,
)
from wardlens.llm import simhash, vantage
from wardlens.llm.jobs import fingerprint_clusters
from wardlens.llm.simhash import HammingSearch, SimHashJoin
from wardlens.runtime import checkpoint, create_lookup_table


def compute_reference_simhash(text: str | None, width: int) -> int:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in starts
    ]
    majority = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in majority)


def make_clustered_fingerprints() -> np.ndarray:
    """Return random points, small clusters, a chain, and a dense cluster varying only in low bits."""
    rng = np.random.default_rng(3)
    base_points = rng.integers(0, 1 << 64, 900, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3, 900), np.uint64)
    small_clusters = base_points[:30].repeat(30) ^ flips[0] ^ flips[1] ^ flips[2]
    chain = base_points[40] ^ np.array(
        [(1 << n) - 1 for n in range(0, 64, 4)], np.uint64
    )
    dense_cluster = base_points[50] ^ np.arange(700, dtype=np.uint64)
    return np.unique(
        np.concatenate([base_points, small_clusters, chain, dense_cluster])
    )


def brute_force_close_pairs(points: np.ndarray, max_distance: int) -> list[tuple]:
    distances = np.bitwise_count(points[:, None] ^ points)
    signed = points.view(np.int64)
    left, right = np.nonzero((distances <= max_distance) & (signed[:, None] < signed))
    columns = signed[left], signed[right], distances[left, right]
    return sorted(zip(*(column.tolist() for column in columns)))


def compute_reference_components(nodes, edges) -> dict:
    label = {node: node for node in nodes}
    while any(label[left] != label[right] for left, right in edges):
        for left, right in edges:
            label[left] = label[right] = min(label[left], label[right])
    return label


@pytest.fixture(scope="module")
def points(spark):
    rows = zip(make_clustered_fingerprints().view(np.int64).tolist())
    return checkpoint(
        create_lookup_table(spark, rows, "fingerprint long").repartition(2)
    )


def test_fingerprints_match_reference(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    texts = [
        "",
        " \x0b",
        "One",
        "a b c d e",
        "É\xa0x\x1cy \x85 z",
        "a b " * 9,
        prose(1, 50),
    ]
    for text in texts:
        assert simhash.simhash(text.encode(), 4) % 2**64 == compute_reference_simhash(
            text, 4
        )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(edge_case_texts, max_size=9),
    width=st.integers(1, 5),
    size=st.integers(1, 30),
)
def test_fingerprints_are_independent_of_slice_size(parts, width, size):
    text = " ".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "SPLIT_BYTES", size)
        assert simhash.simhash(
            text.encode(), width
        ) % 2**64 == compute_reference_simhash(text, width)


def test_peak_memory_is_bounded_for_long_text(monkeypatch):
    def measure_peak_memory(text: bytes) -> int:
        tracemalloc.start()
        try:
            simhash.simhash(text, 4)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(simhash, "SPLIT_BYTES", 4096)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 500)
    text = prose(1, 2000).encode()
    assert measure_peak_memory(text * 50) < 1.5 * measure_peak_memory(text)


@pytest.mark.parametrize(
    ("max_distance", "n_bands"), [(0, 1), (3, 2), (4, 1), (4, 3), (9, 5)]
)
def test_shard_index_finds_each_close_pair_once(max_distance, n_bands):
    points = make_clustered_fingerprints()
    bands = vantage.split_into_bands(max_distance, n_bands)
    actual = [
        tuple(sorted(pair))
        for band_index in range(n_bands)
        for endpoints in vantage.ShardIndex(
            points, bands, band_index, max_distance
        ).own_pairs()
        for pair in np.array(endpoints).view(np.int64).T.tolist()
    ]
    assert sorted(actual) == [
        pair[:2] for pair in brute_force_close_pairs(points, max_distance)
    ]


def test_finds_cross_shard_pairs_once_and_splits_dense_cluster(points, monkeypatch):
    monkeypatch.setattr(simhash, "ROUTED_AT_ONCE", 200)
    monkeypatch.setattr("wardlens.llm.components.BLOCK_EDGES", 5000)
    search = HammingSearch(points, max_distance=4, n_bands=3, shard_points=400)
    expected = brute_force_close_pairs(make_clustered_fingerprints(), 4)
    actual = zip(*search.pairs().toArrow().to_pydict().values())
    assert sorted(actual) == expected
    shard_sizes = (
        search.placements().where("NOT visiting").groupBy("shard").count().collect()
    )
    assert max(n_points for _, n_points in shard_sizes) < 700

    nodes = make_clustered_fingerprints().view(np.int64).tolist()
    star_edges = search.stars().collect()
    assert len(star_edges) < len(nodes) < len(expected) / 10
    edges = [pair[:2] for pair in expected]
    assert compute_reference_components(
        nodes, star_edges
    ) == compute_reference_components(nodes, edges)


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(4).integers(0, 1 << 64, 40_000, np.uint64)
    n_comparisons = 0
    for band in vantage.split_into_bands(4, 3):
        tree = vantage.build_tree(
            points, [band], vantage.MAX_LEAF_POINTS, iter(range(len(points)))
        )
        leaves = vantage.route_to_leaves(tree, points)
        n_comparisons += sum(
            len(owned) * (len(owned) + len(probes)) for _, owned, probes in leaves
        )
    assert n_comparisons < 0.05 * len(points) ** 2


def test_job_matches_brute_force_clustering(spark, medium_dir, given_documents):
    fingerprints = {
        doc["doc_id"]: compute_reference_simhash(doc["text"], 4)
        for doc in given_documents
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component = compute_reference_components(fingerprints, edges)
    actual = sorted(
        row[:3] for row in fingerprint_clusters(spark, medium_dir).collect()
    )
    assert actual == sorted(
        (n, f"{fingerprints[n]:016x}", component[n]) for n in fingerprints
    )
    assert any(fingerprints[n] != fingerprints[component[n]] for n in fingerprints)


def test_edge_case_rows_deduplicate_to_one_row_per_component(
    spark, awkward, no_documents
):
    join = SimHashJoin(awkward, max_distance=0)
    clusters = join.clusters().collect()
    assert Counter(row.doc_id for row in clusters) == Counter(
        r[0] for r in make_edge_case_documents()
    )
    assert {row.doc_id for row in clusters if row.component_id == 1} == {1, 2, 3, None}
    deduped_df = join.representatives()
    assert deduped_df.columns == awkward.columns
    assert Counter(r.doc_id for r in deduped_df.collect()) == Counter(
        [1, 4, 5, 7, 7, None, -8, 9, 10]
    )
    empty = SimHashJoin(no_documents)
    assert empty.clusters().collect() == empty.links().collect() == []
