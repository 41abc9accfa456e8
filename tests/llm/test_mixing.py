"""Test source mixing against Python references for budget redistribution and fair queuing."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table, split_words
from wardlens.llm.jobs import mix_usage, build_default_mix
from wardlens.llm.mixing import assign_cyclic_weights, mix_sources
from wardlens.runtime import create_lookup_table


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        share = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: epochs * sizes[s]
            for s in uncapped
            if uncapped[s] * share > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * share for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_source_usage_approximates_redistributed_targets(
    spark, medium_dir, given_documents
):
    doc_sizes = {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in given_documents
    }
    source_sizes, sampled = Counter(), Counter()
    for doc in given_documents:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = compute_reference_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )

    usage = mix_usage(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in usage} == doc_sizes
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled[row.source] += row.taken
    assert all(
        abs(sampled[s] - target) <= max(doc_sizes.values())
        for s, target in targets.items()
    )
    assert (
        abs(sampled.total() - 1.5 * source_sizes.total()) <= max(doc_sizes.values()) / 2
    )


def test_stream_is_ordered_by_finish_time_regardless_of_partitioning(
    spark, uncoalesced
):
    sources = ["hot", "hot", "hot", "cold", None, "unweighted"]
    rows = [(n, prose(n, 1 + n % 7), "en", sources[n % 6]) for n in range(600)]
    weights = [
        ("hot", 2.0),
        ("cold", 1.0),
        (None, 1.0),
        ("absent", 5.0),
        ("unweighted", None),
    ]
    weights = create_lookup_table(spark, weights, "source string, weight double")
    stream, repartitioned_stream = (
        mix_sources(table(spark, rows, DOCUMENTS_SCHEMA, partitions), weights, 1.0, 3)
        .stream.drop("serial")
        .orderBy("offset")
        .collect()
        for partitions in (2, 5)
    )
    assert stream == repartitioned_stream

    budget = sum(len(split_words(row[1])) for row in rows)
    emitted = Counter()
    shares = {"hot": 0.5, "cold": 0.25, None: 0.25}
    for sample in stream:
        assert sample.offset == emitted.total()
        emitted[sample.source] += sample.size
        assert sample.finish_time == pytest.approx(
            emitted[sample.source] / (shares[sample.source] * budget)
        )
        assert all(abs(emitted[s] - shares[s] * emitted.total()) <= 14 for s in shares)
    assert stream == sorted(stream, key=lambda sample: sample.finish_time)
    assert abs(emitted.total() - budget) <= 3.5
    first_epoch = [sample.doc_id for sample in stream if sample.source == "cold"][:100]
    assert first_epoch != sorted(first_epoch) == list(range(3, 600, 6))


def test_edge_case_rows_are_sampled_up_to_max_epochs(awkward, no_documents):
    weights = assign_cyclic_weights(awkward, [3, 1, 2])
    assert dict(weights.collect()) == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}
    mixed_df = mix_sources(awkward, weights, budget_share=5, max_epochs=2).documents()
    assert mixed_df.columns == awkward.columns
    assert Counter(mixed_df.collect()) == Counter(
        2 * [r for r in awkward.collect() if split_words(r.text)]
    )
    assert build_default_mix(no_documents).usage().count() == 0
