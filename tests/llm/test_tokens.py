"""Test BPE encoding and prefix token counts against tiktoken and Hugging Face tokenizers."""

from __future__ import annotations

import random
import struct
import tracemalloc
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_edge_case_documents, sha256_hex, edge_case_texts
from wardlens.llm import batches, jobs
from wardlens.llm.bpe import BpeCodec, decode_documents, encode_documents
from wardlens.llm.pieces import SPLIT_PATTERN
from wardlens.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from wardlens.llm.vocabulary import BoundedCache, Vocabulary
from wardlens.runtime import create_lookup_table


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ids.items()}
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def encoding() -> tuple[Vocabulary, BpeCodec, tiktoken.Encoding]:
    vocabulary = Vocabulary.from_ranks(jobs.tokenizer_file(jobs.ENCODING_RANKS_FILE))
    return vocabulary, BpeCodec(vocabulary), build_tiktoken_encoding(vocabulary)


@cache
def counting() -> tuple[Vocabulary, PrefixCounter, Tokenizer]:
    path = jobs.tokenizer_file(jobs.COUNTING_TOKENIZER_FILE)
    vocabulary = Vocabulary.from_tokenizer_json(path)
    return vocabulary, PrefixCounter(vocabulary), Tokenizer.from_file(str(path))


def library_count(text: str | None) -> int:
    return len(counting()[2].encode(text or "", add_special_tokens=False))


def assert_encoding_matches(
    codec: BpeCodec, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = list(map(reference.encode_ordinary, texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts, max_size=4))
def test_token_ids_match_tiktoken_and_round_trip(texts):
    assert_encoding_matches(*encoding()[1:], texts)


def test_splitting_matches_reference_tokenizers_across_unicode_versions():
    texts = [
        f"{chr(point)}'s"
        for point in range(0, 0x40000, 37)
        if not 0xD800 <= point < 0xE000
    ]
    assert_encoding_matches(*encoding()[1:], texts)
    assert counting()[1].count(pa.array(texts))[1].to_pylist() == list(
        map(library_count, texts)
    )


def test_arbitrary_merge_ranks_match_tiktoken():
    rng = random.Random(3)
    for _ in range(10):
        # Synthetic ranks, including tokens unreachable by merges and tokens ranked before their parts.
        multibyte = dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(30)
        )
        ids = {
            token: rank
            for rank, token in enumerate([*map(chr, range(256)), *multibyte])
        }
        splits = ((t[:i], t[i:]) for t in multibyte for i in range(1, len(t)))
        vocabulary = Vocabulary(ids, {pair: ids["".join(pair)] for pair in splits})
        texts = ["".join(rng.choices("ab", k=n % 40)) for n in range(200)]
        assert_encoding_matches(
            BpeCodec(vocabulary), build_tiktoken_encoding(vocabulary), texts
        )


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts, max_size=3))
def test_prefix_counts_match_encoding_each_prefix(texts):
    _, n_tokens, prefix_counts = counting()[1].count(pa.array(texts, pa.string()))
    assert n_tokens.to_pylist() == list(map(library_count, texts))
    assert prefix_counts.to_pylist() == [
        [library_count(text[: n + 1]) for n in range(len(text))] for text in texts
    ]


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4), st.integers(1, 9))
def test_counts_are_independent_of_slice_size(texts, slice_bytes):
    expected = counting()[1].count(pa.array(texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("wardlens.llm.token_counts.WORKING_BYTES", slice_bytes)
        assert counting()[1].count(pa.array(texts)) == expected


def test_long_text_is_counted_in_bounded_memory():
    sentence = " A short sentence, said again."
    repeats = 700_000
    texts = pa.array([sentence * repeats])
    counter = counting()[1]
    tracemalloc.start()
    n_bytes, n_tokens, _ = counter.count(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_tokens[0].as_py() == repeats * library_count(sentence)
    assert peak < 12 * n_bytes[0].as_py()


def test_token_budget_queries_use_stored_prefix_counts(spark):
    text = "We're  internationalizing<|endoftext|> 😀 things"
    counts = [library_count(text[:n]) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    docs = create_lookup_table(
        spark, [(n, text) for n in range(60)], "doc_id long, text string"
    )
    counts_df = count_tokens(docs, counting()[0])
    limit_col = counts_df.doc_id
    result_df = counts_df.select(
        limit_col, tokens_in_prefix(limit_col), longest_prefix_within(limit_col)
    )
    for n, prefix_tokens, longest_prefix in result_df.collect():
        assert prefix_tokens == counts[min(n, len(text))]
        assert longest_prefix == max(
            length for length, count in enumerate(counts) if count <= n
        )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(awkward, monkeypatch, packed):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    vocabulary, _, reference = encoding()
    encoded = encode_documents(awkward, vocabulary, packed)
    ids = Counter(
        (
            row.doc_id,
            tuple(np.frombuffer(row.token_ids, "<u4") if packed else row.token_ids),
        )
        for row in encoded.collect()
    )
    rows = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_documents()]
    assert ids == Counter(
        (n, tuple(reference.encode_ordinary(text))) for n, text in rows
    )
    decoded = decode_documents(encoded, vocabulary).collect()
    assert Counter((n, content.decode()) for n, content in decoded) == Counter(rows)


def test_counts_tokens_in_edge_case_rows(awkward, no_documents):
    counts = count_tokens(awkward, counting()[0]).drop("prefix_counts").collect()
    assert Counter(map(tuple, counts)) == Counter(
        (n, len((text or "").encode()), library_count(text))
        for n, text, *_ in make_edge_case_documents()
    )
    assert count_tokens(no_documents, counting()[0]).count() == 0
    assert encode_documents(no_documents, encoding()[0]).count() == 0


def test_jobs_match_reference_tokenizers(spark, medium_dir, given_documents):
    budgets = {
        row.doc_id: row for row in jobs.token_budgets(spark, medium_dir).collect()
    }
    checksums = {
        row.doc_id: row for row in jobs.encoding_checksums(spark, medium_dir).collect()
    }
    for doc in given_documents:
        text = doc["text"]
        count = library_count(doc["text"])
        assert budgets[doc["doc_id"]][1:4] == (len(text.encode()), count, count > 512)
        ids = encoding()[2].encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert checksums[doc["doc_id"]][1:] == (
            len(ids),
            sha256_hex(packed),
            sha256_hex(text),
        )


def test_rejects_unknown_ids_and_unsupported_tokenizers():
    with pytest.raises(IndexError):
        encoding()[1].decode(np.array([50_256]), np.array([0, 1]))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_tokenizer_json(jobs.tokenizer_file("word_bpe_49k.json"))


def test_bounded_cache_limits_its_size():
    squares = BoundedCache(lambda n: n * n, capacity=10)
    assert [squares[n % 25] for n in range(100)] == [(n % 25) ** 2 for n in range(100)]
    assert len(squares) <= 11
