"""Test secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    sha256_hex,
    table,
)
from wardlens.llm.jobs import secret_findings
from wardlens.llm.secret_scan import (
    ALLOW_LIST,
    ALLOWED_WORDS,
    CHARACTER_CLASSES,
    SecretScanner,
    max_window_entropy,
    scan_secrets,
)

RANDOM_KEY = "q8Zr2LmX0vB7nK4tYw9Jc5HdP1sGe6Ua"
HEX_KEY = "9f3b7c01d8e2a645f0b19c7d3e8a2654"


def found(
    text: str, allow_list=ALLOW_LIST, allowed_words=ALLOWED_WORDS
) -> list[tuple[str, str]]:
    spans = SecretScanner(allow_list, CHARACTER_CLASSES, allowed_words).scan(text)
    return [(span.kind, text[span.start : span.end]) for span in spans]


@given(st.text("abcdef", min_size=8, max_size=60), st.integers(1, 8))
def test_sliding_window_entropy_matches_brute_force(text, window):
    windows = (Counter(text[i : i + window]) for i in range(len(text) - window + 1))
    expected = max(
        sum(n / window * math.log2(window / n) for n in w.values()) for w in windows
    )
    assert max_window_entropy(text, window) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 API_KEY' : 'hunter2' x", [("assign", "API_KEY' : 'hunter2")]),
        ("token=short secret=\n123456 paſſword=123456", []),
        ("token=token: 1234567", []),
        ("AKIA" + "A" * 15, []),
        ("AKIA" + "A" * 16, [("access", "AKIA" + "A" * 16)]),
        ("0" * 23 + " z" + "0" * 24, [("hex", "0" * 24)]),
        (f"({HEX_KEY})", [("hex", HEX_KEY), ("entropy_hex", HEX_KEY)]),
        (HEX_KEY.upper(), [("entropy_hex", HEX_KEY.upper())]),
        ("z" * 300 + RANDOM_KEY, [("entropy_base64", "z" * 300 + RANDOM_KEY)]),
    ],
)
def test_findings(text, expected):
    assert found(text) == expected


def test_allow_list_suppresses_only_entropy_findings():
    path = "quick-brown/fox_jumps/lazy-dog"
    name = "jumpQuickBrownFoxLazyVest"
    for non_secret in (path, name, string.ascii_letters):
        assert found(non_secret, [], None) and not found(non_secret)
    assert found(HEX_KEY, [HEX_KEY]) == [("hex", HEX_KEY)]


def test_allowed_word_suppresses_only_overlapping_windows():
    for path in ("api/v1/", "examples/api/"):
        assert found(path + RANDOM_KEY) == [("entropy_base64", path + RANDOM_KEY)]
    assert not found(RANDOM_KEY[:16] + "EXAMPLE" + RANDOM_KEY[16:])


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + "0123456789+/",
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(4)
    assert (
        sum(bool(found("".join(rng.choices(alphabet, k=40)))) for _ in range(500))
        >= 490
    )


def test_edge_case_rows_are_scanned_without_truncation(spark, no_documents):
    leaks = {11: "é " * 200_000 + RANDOM_KEY, 12: "PASSWD=123456"}
    rows = make_edge_case_documents() + [
        (n, text, "en", "a") for n, text in leaks.items()
    ]
    scanned = scan_secrets(table(spark, rows, DOCUMENTS_SCHEMA)).collect()
    assert len(scanned) == len(rows)
    assert {(row.doc_id, *span[:3]) for row in scanned for span in row.spans} == {
        (11, "entropy_base64", 400_000, 400_032),
        (12, "assign", 0, 13),
    }
    assert scan_secrets(no_documents).count() == 0


def test_job_reports_known_secret_patterns(spark, medium_dir, given_documents):
    value = r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (f"(?ai:password|passwd|secret|token|api_?key){value}", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    findings = {row.doc_id: row for row in secret_findings(spark, medium_dir).collect()}
    for doc in given_documents:
        row = findings[doc["doc_id"]]
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, doc["text"])
            if len(match[1]) >= min_length
        ]
        serialized = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in patterns
        ]
        assert row.base_sha256 == sha256_hex(",".join(serialized))
        assert set(serialized) <= set(row.spans.split(","))
    assert 10 < sum(bool(row.spans) for row in findings.values()) < 60
