"""Test quality signals against a pure Python reference and calibration against exact arithmetic."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from math import comb

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table, split_words
from wardlens.llm import quality
from wardlens.llm.jobs import quality_verdicts
from wardlens.llm.quality import binomial_cdf, calibrate, text_signals
from wardlens.runtime import create_lookup_table

LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_signals(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def exact_binomial_cdf(k: int, n: int) -> float:
    return float(Fraction(sum(comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n))


def test_signals_match_python_reference(spark):
    rng = random.Random(2)
    parts = ["a ", "a ", "a ", "a\n", "b ", "\n", " \n", "#", "😀\xa0", "\r", "\x0b"]
    texts = ["".join(rng.choices(parts[: 3 + n % 9], k=n % 70)) for n in range(400)]
    df = create_lookup_table(spark, [(text,) for text in texts], "text string")
    for text, *signals in df.select("text", text_signals(col("text"))).collect():
        assert tuple(signals[:5]) == compute_reference_signals(text), repr(text)


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 58),
        (0, 59),
        (3, 200),
        (200, 200),
        (170, 4000),
        (200, 4000),
    ]
    df = create_lookup_table(spark, [*cases, (5 * 10**7, 10**9)], "k long, n long")
    tails = [
        row[0] for row in df.select(binomial_cdf(col("k"), col("n"), 0.05)).collect()
    ]
    assert tails[:-1] == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases], rel=1e-11
    )
    assert tails[-1] == pytest.approx(0.5, abs=1e-4)


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_calibration_selects_best_certified_cutoff_per_stratum(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(quality, "BROADCAST_ROWS", broadcast_rows)
    # Each case is (lang, label, symbol count) for a synthetic 50-word text. Low-quality code
    # outnumbers high-quality code, and their symbol counts overlap.
    cases = [("prose", 1, 0)] * 100 + [("prose", 0, 20)] * 20
    cases += [("code", 1, n % 60) for n in range(300)] + [
        ("code", 0, n % 90) for n in range(900)
    ]
    cases += [(None, 1, 0)] * 70 + [(None, 0, 150)] * 20
    rows = [
        (n, prose(n, 50) + "#" * case[2], case[0], "a") for n, case in enumerate(cases)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    model = calibrate(
        docs,
        table(spark, [(n, case[1]) for n, case in enumerate(cases)], LABELS_SCHEMA),
    )

    cutoffs = [4.0 * (0.05 / 4.0) ** (step / 23) for step in range(24)]
    expected = {}
    for lang in ("prose", "code", None):
        good, bad = (
            [c[2] / 50 for c in cases if c[:2] == (lang, label)] for label in (1, 0)
        )
        false_rejects = {
            cutoff: sum(value > cutoff for value in good) for cutoff in cutoffs
        }
        if certified := [
            cutoff
            for cutoff in cutoffs
            if exact_binomial_cdf(false_rejects[cutoff], len(good)) <= 0.05 / 3
        ]:
            expected[lang] = min(
                certified,
                key=lambda c: false_rejects[c] + sum(value <= c for value in bad),
            )
    selected = {
        row.stratum.lang: row.cutoffs.symbols for row in model.certificates.collect()
    }
    assert (
        selected == pytest.approx(expected)
        and selected["code"] > 1 > 0.4 > selected["prose"]
    )
    # 70 clean labels certify a single stratum, but not after Bonferroni correction for three.
    assert None not in selected and exact_binomial_cdf(0, 70) < 0.05

    kept_ids = {row.doc_id for row in model.judge(docs).where("kept").collect()}
    assert kept_ids == {
        n for n, case in enumerate(cases) if case[2] / 50 <= selected.get(case[0], 99)
    }


def test_quality_job_rejects_low_quality_and_keeps_clean_text(
    spark, medium_dir, given_documents
):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, medium_dir).collect()
    }
    for doc in given_documents:
        row, signals = verdicts[doc["doc_id"]], compute_reference_signals(doc["text"])
        assert row[1:6] == signals
        assert row.base_failed == (
            signals[0] < 20 or 100 * signals[4] > 30 * signals[0]
        )
        assert row.kept == (not row.base_failed and not row.broken_rule)
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    rejected = Counter(
        row["quality"] for row in labels if verdicts[row["doc_id"]].broken_rule
    )
    assert rejected[0] >= 10 and rejected[1] <= 1


def test_base_rules_apply_to_edge_case_rows(spark, awkward, no_documents):
    labels = table(
        spark, [(5, 1), (5, 0), (7, None), (None, 1), (99, 0)], LABELS_SCHEMA
    )
    filtered_df = calibrate(awkward, labels).keep(awkward)
    assert filtered_df.columns == awkward.columns
    assert Counter(filtered_df.collect()) == Counter(
        row for row in awkward.collect() if len(split_words(row.text)) >= 20
    )
    assert calibrate(no_documents, labels.limit(0)).judge(no_documents).count() == 0
