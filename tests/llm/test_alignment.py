"""Test cross-tokenizer alignment against full-text encoding and brute-force link counting."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    sha256_hex,
    table,
    edge_case_texts,
)
from wardlens.llm import jobs
from wardlens.llm.alignment import Aligner, parse_groups
from wardlens.llm.token_pairs import TokenizerFiles, TokenizerPair

TOKENIZER_FILENAMES = (jobs.COUNTING_TOKENIZER_FILE, jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def files() -> TokenizerFiles:
    return TokenizerFiles.read(*map(jobs.tokenizer_file, TOKENIZER_FILENAMES))


@pytest.fixture(scope="module")
def tokenizers(files) -> TokenizerPair:
    return TokenizerPair(files)


@pytest.fixture(scope="module")
def groups_of():
    """Return a function that computes reference alignment groups using both libraries directly."""
    a_path, b_path = (str(jobs.tokenizer_file(name)) for name in TOKENIZER_FILENAMES)
    a = Tokenizer.from_file(a_path)
    b = SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True

    def decode_piece(token_id: int) -> bytes:
        piece = b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list, list]]:
        b_ids = b.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return []
        encoded = a.encode(f" {text}", add_special_tokens=False)
        a_ids_by_end = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
        b_ids_by_end = dict(
            zip(accumulate(len(decode_piece(b_id)) for b_id in b_ids), b_ids)
        )
        aligned_groups = [([], [])]
        for end in sorted({*a_ids_by_end, *b_ids_by_end}):
            for side, ids_by_end in zip(
                aligned_groups[-1], (a_ids_by_end, b_ids_by_end)
            ):
                side += [ids_by_end[end]] if end in ids_by_end else []
            aligned_groups += (
                [([], [])] if end in a_ids_by_end and end in b_ids_by_end else []
            )
        return aligned_groups[:-1]

    return align_text


def written(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def count_links(groups: list) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for (a, n_a), (b, n_b) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a, b] += n_a * n_b
    return links


def compute_pair_stats(doc_groups: list) -> dict:
    """Return each token pair's document frequency and whether it is the maximum for its first id."""
    counts = Counter(pair for groups in doc_groups for pair in count_links(groups))
    max_counts = Counter()
    for (a, _), n in counts.items():
        max_counts[a] = max(max_counts[a], n)
    return {(a, b): (n, n == max_counts[a]) for (a, b), n in counts.items()}


def figures(groups: list, pair_stats: dict) -> tuple:
    links = count_links(groups)
    return (
        *(sum(len(group[side]) for group in groups) for side in (0, 1)),
        len(groups),
        links.total(),
        *(
            sum(n * pair_stats.get(pair, (0, 0))[i] for pair, n in links.items())
            for i in (1, 0)
        ),
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(edge_case_texts | st.text(max_size=12), min_size=1, max_size=4))
def test_chunked_alignment_matches_full_text_alignment(tokenizers, groups_of, texts):
    alignment = tokenizers.align(pa.array(texts))
    expected = list(map(groups_of, texts))
    assert alignment.notation().to_pylist() == list(map(written, expected))
    assert list(zip(*alignment.sizes())) == [
        figures(groups, {})[:4] for groups in expected
    ]


def test_text_that_does_not_round_trip_has_no_tokens(tokenizers):
    for texts in (["▁"], ["one ▁ two", ""]):
        alignment = tokenizers.align(pa.array(texts))
        assert (
            not any(alignment.notation().to_pylist())
            and not sum(alignment.sizes()).any()
        )


def test_alignment_job_matches_brute_force(
    spark, medium_dir, given_documents, groups_of
):
    doc_groups = {doc["doc_id"]: groups_of(doc["text"]) for doc in given_documents}
    pair_stats = compute_pair_stats(list(doc_groups.values()))
    assert sorted(
        map(tuple, jobs.tokenizer_alignment(spark, medium_dir).collect())
    ) == sorted(
        (
            doc_id,
            *figures(groups, pair_stats),
            sha256_hex(written(groups)) if groups else "",
        )
        for doc_id, groups in doc_groups.items()
    )


def test_broadcast_and_join_metrics_match_on_edge_cases(
    spark, files, tokenizers, groups_of, monkeypatch
):
    monkeypatch.setattr("wardlens.llm.alignment.HELD_PAIRS", 20)
    monkeypatch.setattr("wardlens.llm.batches.SLICE_BYTES", 200)
    extra_texts = [
        "a ▁ b",
        "<s> <|endoftext|> <0x41>",
        "ab" * 5000,
        "1" * 3001,
        " " * 999,
    ]
    rows = make_edge_case_documents() + [(20, text, None, None) for text in extra_texts]
    doc_groups = [groups_of(row[1]) for row in rows]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    expected = compute_pair_stats(doc_groups)
    counts = Aligner(spark, files).count_links(docs)
    assert {row[:2]: row[2:] for row in counts.table().collect()} == expected
    assert counts.twin_counts.any()
    assert not tokenizers.is_twin(counts.irregular.toPandas().pair.to_numpy()).any()
    for broadcast_limit in (1_000_000, 50):
        scored_rows = counts.rate(docs, broadcast_pairs=broadcast_limit).collect()
        assert Counter(
            (*row[:5], *row[6:], row.groups) for row in scored_rows
        ) == Counter(
            (row[0], *figures(groups, expected), written(groups))
            for row, groups in zip(rows, doc_groups)
        )


def test_groups_round_trip_and_empty_input_has_no_counts(
    spark, files, groups_of, no_documents
):
    aligner = Aligner(spark, files)
    texts = ["Unaligned naïveté, 12345.", None]
    docs = table(spark, enumerate(texts), "doc_id long, text string", partitions=1)
    parsed = dict(
        aligner.align(docs).select("doc_id", parse_groups(col("groups"))).collect()
    )
    assert [list(map(tuple, parsed[doc_id])) for doc_id in (0, 1)] == list(
        map(groups_of, texts)
    )
    empty_counts = aligner.count_links(no_documents)
    assert (
        empty_counts.table().collect()
        == empty_counts.rate(no_documents).collect()
        == []
    )
    assert {
        (row.n_best, row.count_sum) for row in empty_counts.rate(docs).collect()
    } == {(0, 0)}
