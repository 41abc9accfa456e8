"""URL normalisation, so that equivalent URLs match the same entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    char,
    coalesce,
    conv,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    try_reflect,
    try_url_decode,
    upper,
    url_encode,
    when,
)

from wardlens.llm.columns import let, text_or_empty

# Captures the host (group 1), path (2) and query (3). Scheme, user info and port are optional.
URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*+\]|[^/\\?#:\s]*+)(?::[^/\\?#]*+)?([^?#\s]*+)\??+([^#\s]*+)"
)
# Matches a percent escape, a run of non-ASCII characters to encode, or a run of other characters.
ENCODING_TOKEN_PATTERN = r"%[0-9A-Fa-f]{2}|\P{ASCII}++|[\p{ASCII}&&[^%]]++|%"
UNRESERVED_PATTERN = r"\A[A-Za-z0-9._~-]\z"
# The full stop and its ideographic, fullwidth and halfwidth variants.
LABEL_SEPARATOR_PATTERN = r"[.\x{3002}\x{FF0E}\x{FF61}]"


def parse_url_parts(url_col: str) -> list[Column]:
    """Parse a URL into normalised host ``labels``, path ``segments`` and query ``parameters``.

    Labels are lowercased and Punycode-encoded. Dot segments are resolved and empty ones dropped.
    Parameters are deduplicated and sorted. Letters, digits and ``-._~`` are never percent-encoded,
    non-ASCII characters always are, and escapes are uppercase (RFC 3986, section 6.2.2).
    """
    url = make_valid_utf8(text_or_empty(url_col))
    host, path, query = (regexp_extract(url, URL_PATTERN, group) for group in (1, 2, 3))
    labels = transform(
        split(coalesce(try_url_decode(host), host), LABEL_SEPARATOR_PATTERN),
        _to_ascii_label,
    )
    segments = let(
        split(_normalise_percent_encoding(path), r"[/\\]"), _remove_dot_segments
    )
    parameters = sort_array(
        array_distinct(split(_normalise_percent_encoding(query), "&"))
    )
    parts = {"labels": labels, "segments": segments, "parameters": parameters}
    return [array_remove(part, "").alias(name) for name, part in parts.items()]


def _to_ascii_label(label: Column) -> Column:
    punycode = try_reflect(lit("java.net.IDN"), lit("toASCII"), label)
    return lower(coalesce(when(label.rlike(r"\P{ASCII}"), punycode), label))


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_token(token: Column) -> Column:
        decoded = char(conv(token.substr(2, 2), 16, 10).cast("int"))
        escape = when(decoded.rlike(UNRESERVED_PATTERN), decoded).otherwise(
            upper(token)
        )
        return (
            when(token.like(r"\%__"), escape)
            .when(token.rlike(r"\A\P{ASCII}"), url_encode(token))
            .otherwise(token)
        )

    tokens = transform(
        regexp_extract_all(text, lit(ENCODING_TOKEN_PATTERN), 0), normalise_token
    )
    return when(text.rlike(r"[%\P{ASCII}]"), array_join(tokens, "")).otherwise(text)


def _remove_dot_segments(segments: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    filtered = array_remove(segments, ".")
    resolved = aggregate(filtered, array().cast("array<string>"), apply_segment)
    return when(array_contains(filtered, ".."), resolved).otherwise(filtered)
