"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, lower_ascii, prose, table, split_words
from wardlens.llm import jaccard, prefixes, shingles
from wardlens.llm.components import find_connected_components
from wardlens.llm.jaccard import JaccardJoin
from wardlens.llm.jobs import close_copy_clusters
from wardlens.runtime import create_lookup_table


def build_shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def brute_force_links(shingle_sets: dict, threshold: Fraction) -> dict:
    links = {}
    for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2):
        if min(len(x), len(y)) >= 0.3 * max(len(x), len(y), 1) and (
            overlap := len(x & y)
        ):
            if overlap >= threshold * (union_size := len(x) + len(y) - overlap):
                links[a, b] = overlap, union_size
    return links


def components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        if (low := min(labels[a], labels[b])) != (high := max(labels[a], labels[b])):
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(5)}"] * rng.randrange(
            2
        )
    return " ".join(words)


@pytest.mark.parametrize("threshold", ["1/3", "1/2", "4/5", "9/10", "1"])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    threshold, rng = Fraction(threshold), np.random.default_rng(5)
    for trial in range(1500):
        size = int(rng.integers(1, 12 if trial % 2 else 150))
        hashes = np.sort(rng.integers(0, 2**64, size, np.uint64))
        freq_buckets = rng.choice(
            [[1, 5, 9], [5, 6, 12], [9, 9, 10]][trial % 3], size
        ).astype(np.uint8)
        # Worst case for prefix filtering: the sets differ only in their rarest shingles.
        unshared = (
            np.argsort(freq_buckets, kind="stable")
            if trial % 5
            else rng.permutation(size)
        )
        membership = np.full(size, 2)
        unshared = unshared[: int(size * (1 - threshold))]
        membership[unshared] = rng.random(len(unshared)) < rng.choice([0, 0.5])
        masks = (membership != 0, membership != 1)
        a, b = (
            prefixes.compute_signatures(hashes[mask], freq_buckets[mask], threshold)
            for mask in masks
        )
        assert max(min(a[sig], b[sig]) for sig in a.keys() & b.keys()) >= size - len(
            unshared
        )


def test_frequent_shingles_are_indexed_in_combinations_only():
    hashes = np.sort(np.random.default_rng(6).integers(0, 2**64, 100, np.uint64))
    single_shingle_signatures = set((hashes >> 2).tolist())
    rare, frequent, unique = (
        prefixes.compute_signatures(
            hashes, np.full(100, freq_bucket, np.uint8), Fraction(9, 10)
        )
        for freq_bucket in (1, 9, 0)
    )
    assert len(rare) == 11 and rare.keys() <= single_shingle_signatures
    assert frequent and single_shingle_signatures.isdisjoint(frequent)
    assert not unique


@pytest.mark.parametrize(
    ("width", "threshold", "direct_counters"),
    [(3, "0.9", 4), (1, "0.6", 1000)],
    ids=str,
)
def test_links_and_clusters_match_brute_force(
    spark, monkeypatch, width, threshold, direct_counters
):
    monkeypatch.setattr(shingles, "MAX_DIRECT_COUNTERS", direct_counters)
    monkeypatch.setattr(shingles, "PACK_BYTES", 15_000)
    monkeypatch.setattr(prefixes, "CLASS_GRADES", (2, 5))
    monkeypatch.setattr(jaccard, "TILE_SIDE", 16)
    monkeypatch.setattr(jaccard, "COMPARISONS_PER_POSTING", 4)
    rng, chain = random.Random(7), [prose(1, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = chain + [apply_random_edits(rng, prose(2, 90), n % 5) for n in range(150)]
    texts += [f"{prose(3, 70)} {prose(100 + n, n % 12)}" for n in range(60)]
    texts += [prose(200 + n, n % 9, vocabulary=9) for n in range(90)]
    rng.shuffle(texts)
    shingle_sets = {n: build_shingle_set(text, width) for n, text in enumerate(texts)}
    links = brute_force_links(shingle_sets, Fraction(threshold))
    labels = components(shingle_sets, links)
    cluster_sizes = Counter(labels.values())

    docs = table(
        spark, [(n, text, "en", "a") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    join = JaccardJoin(docs, width, float(threshold))
    assert sorted(map(tuple, join.clusters().collect())) == [
        (n, len(shingle_sets[n]), labels[n], cluster_sizes[labels[n]], labels[n] == n)
        for n in shingle_sets
    ]
    min_id_by_set = {
        shingle_set: n for n, shingle_set in reversed(shingle_sets.items())
    }
    assert {row[:2]: row[2:] for row in join.links().collect()} == {
        pair: overlap
        for pair, overlap in links.items()
        if all(min_id_by_set[shingle_sets[n]] == n for n in pair)
    }
    degree = Counter(n for pair in links for n in pair)
    assert dict(join.link_counts().drop("set_id").collect()) == {
        n: degree[n] for n in shingle_sets
    }


@pytest.mark.parametrize("direct_counters", [1, 1000], ids=["relayed", "direct"])
def test_frequency_buckets_match_log2_document_frequency(
    spark, monkeypatch, direct_counters
):
    monkeypatch.setattr(shingles, "MAX_DIRECT_COUNTERS", direct_counters)
    texts = [f"the same {prose(n, n % 50, vocabulary=60)}" for n in range(300)]
    shingle_sets = [build_shingle_set(text, 2) for text in texts]
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    docs = table(
        spark, [(n, text, "en", "a") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    buckets_df = shingles.map_shingle_sets(
        docs, 2, lambda _, buckets: {"g": buckets.tolist()}, "g array<int>"
    )
    assert {row.row_key.doc_id: sorted(row.g) for row in buckets_df.collect()} == {
        n: sorted((doc_freq[shingle] - 1).bit_length() for shingle in shingle_set)
        for n, shingle_set in enumerate(shingle_sets)
    }


def test_keeps_one_row_per_cluster_on_edge_cases(awkward, no_documents):
    deduped_df = JaccardJoin(awkward).representatives()
    assert deduped_df.columns == awkward.columns
    id_counts = Counter(row.doc_id for row in deduped_df.collect())
    assert id_counts == Counter([1, 2, 3, 4, 5, 7, 7, None, None, -8, 10])
    assert JaccardJoin(no_documents).clusters().count() == 0


def test_near_duplicate_job_matches_brute_force(spark, medium_dir, given_documents):
    shingle_sets = {
        doc["doc_id"]: build_shingle_set(doc["text"], 3) for doc in given_documents
    }
    labels = components(shingle_sets, brute_force_links(shingle_sets, Fraction(9, 10)))
    clusters = close_copy_clusters(spark, medium_dir).collect()
    assert {row[0]: row[1:3] for row in clusters} == {
        n: (len(shingle_sets[n]), labels[n]) for n in shingle_sets
    }


@pytest.mark.parametrize("block_edges", [10, 1000])
def test_long_chain_resolves_to_single_root(spark, monkeypatch, block_edges):
    monkeypatch.setattr("wardlens.llm.components.BLOCK_EDGES", block_edges)
    chain = random.Random(8).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (200, 201), (201, 200), (300, 300)]
    node_roots = find_connected_components(
        create_lookup_table(spark, edges, "node long, root long").repartition(7)
    ).collect()
    assert sorted(map(tuple, node_roots)) == [
        *((n, 0) for n in range(1, 100)),
        (201, 200),
    ]
