"""Detect credentials in text using known patterns and Shannon entropy.

A candidate is a long run of characters commonly used in keys. Within a candidate, the runs of each
character class are scanned with a class-specific sliding window. Character counts and entropy are
updated incrementally, so each run takes linear time, and a key is detected even when it is
concatenated with a long, low-entropy identifier.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardlens.llm.batches import map_texts


class SecretPattern(NamedTuple):
    """A known secret format: matches of ``pattern`` whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """Flags a run of ``characters`` if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


class Span(NamedTuple):
    """A finding, as end-exclusive code point offsets. ``entropy`` is set only for high-entropy runs."""

    kind: str
    start: int
    end: int
    entropy: float | None = None


SPANS_TYPE = "array<struct<kind:string,start:long,end:long,entropy:double>>"
KEYWORDS = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        rf"""(?i)({KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"
# Smallest alphabets first. Random windows average 3.6, 3.8 and 4.2 bits per character, respectively.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 32, 3.25),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.5),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0),
)
# Common false positives: UUIDs, words and paths, camel case, subresource integrity hashes.
ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[+/_-]++|\Z))++",
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+",
    r"sha(?:256|384|512)-.*",
)
# Placeholders and sequential characters. Windows that overlap a match are ignored.
ALLOWED_WORDS = (
    r"(?i)example|placeholder|changeme|x{6,}|abcdefghij|qrstuvwxyz|0123456789"
)


def scan_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed_words: str | None = ALLOWED_WORDS,
) -> DataFrame:
    """Scan ``(doc_id, text)`` rows and return ``doc_id`` and ``spans`` of ``(kind, start, end, entropy)``.

    Known patterns are always reported as full matches, leftmost first and non-overlapping per kind.
    A high-entropy run is reported in full under the first class that detects it, unless an
    ``allow_list`` pattern fully matches the run or its enclosing candidate. Windows that overlap a
    match of ``allowed_words`` are ignored. Spans are sorted by start offset, with ties broken by
    pattern and class order.

    Null and empty texts have no spans. Each row is scanned in full and independently, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    scanner = SecretScanner(allow_list, classes, allowed_words)
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        # Prefilter in Arrow so only texts with a keyword or candidate reach Python; findings need one.
        may_match = pc.match_substring_regex(
            texts, f"(?i:{KEYWORDS})|{CANDIDATE_PATTERN}"
        ).to_pylist()
        spans = [
            scanner.scan(texts[i].as_py()) if hit else []
            for i, hit in enumerate(may_match)
        ]
        return [pa.array(spans, spans_type)]

    return map_texts(docs, scan_batch, f"spans {SPANS_TYPE}")


class SecretScanner:
    """Scans text for secrets using precompiled patterns."""

    def __init__(
        self,
        allow_list: Sequence[str],
        classes: Sequence[CharacterClass],
        allowed_words: str | None,
    ) -> None:
        self._shapes = [
            (rule, re.compile(rule.pattern, re.ASCII)) for rule in SECRET_PATTERNS
        ]
        self._candidate = re.compile(CANDIDATE_PATTERN)
        self._classes = [
            (c, re.compile(f"[{c.characters}]{{{c.window},}}")) for c in classes
        ]
        self._allow_list = list(map(re.compile, allow_list))
        self._allowed_words = re.compile(allowed_words or "(?!)")

    def scan(self, text: str) -> list[Span]:
        """Return all findings in ``text``, sorted by start offset."""
        spans = [
            Span(rule.kind, *match.span())
            for rule, pattern in self._shapes
            for match in pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        ]
        for candidate in self._candidate.finditer(text):
            if not self._allowed(candidate[0]):
                spans += self._random_runs(text, *candidate.span())
        return sorted(spans, key=lambda span: span.start)

    def _random_runs(self, text: str, start: int, end: int) -> Iterator[Span]:
        reported = set()
        for character_class, pattern in self._classes:
            for run in pattern.finditer(text, start, end):
                if run.span() in reported or self._allowed(run[0]):
                    continue
                segments = self._allowed_words.sub(" ", run[0]).split(" ")
                entropy = max(
                    max_window_entropy(segment, character_class.window)
                    for segment in segments
                )
                if entropy >= character_class.min_bits:
                    reported.add(run.span())
                    yield Span(character_class.kind, *run.span(), entropy)

    def _allowed(self, string: str) -> bool:
        return any(pattern.fullmatch(string) for pattern in self._allow_list)


def max_window_entropy(text: str, window: int) -> float:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows.

    A window's entropy is ``log2(window) - sum(c * log2(c)) / window`` over its character counts.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts = defaultdict(int)
    total = 0.0
    min_total = math.inf
    for end, incoming in enumerate(text, 1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end >= window:
            min_total = min(min_total, total)
            outgoing = text[end - window]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1
    return round(math.log2(window) - min_total / window, 6)
