"""Parsing of CSV sheet files with a header row, arbitrary column order and optional quoting.

Spark's CSV reader applies one schema to all files by position and accepts stray quotes. This module
resolves each file's header to the positions of the sheet columns and joins them to the file's lines,
which then go through the same validation as in :mod:`wardlens.sources.exports`. Files of any size
are read in parallel, and a malformed line or file does not affect the others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    to_json,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from wardlens.functions.expressions import evaluate_once, constant_literal
from wardlens.runtime import broadcast_if_small
from wardlens.schema import SHEET_COLUMNS, VISIT, WINDOW
from wardlens.sources.exports import cleaned, is_blank, validate_fields

# Alternative header names, mapped to their canonical column names.
HEADER_ALIASES = {"window": WINDOW}
# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
# The column positions take about 1 KB per file.
MAX_BROADCAST_FILES = 50_000


def resolve_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first non-blank line as its header, given ``line_id, file_name, line_text``.

    ``has_header`` is true if every sheet column appears exactly once; otherwise see
    ``missing_columns`` and ``repeated_columns``. ``n_fields`` is 0 if the quoting is malformed, and
    ``n_ignored`` counts unrecognised columns. ``places`` holds the zero-based field index of each
    sheet column, and ``signature`` is a hash shared by files with the same layout.
    """
    names = col("names")
    expected_names = constant_literal(SHEET_COLUMNS, "array<string>")
    parsed_names = coalesce(
        _normalize_column_names(split_record(col("first"))), array()
    )

    def is_duplicate(name: Column) -> Column:
        return size(names) - size(array_remove(names, name)) > 1

    return (
        lines.where(~is_blank())
        .groupBy("file_name")
        .agg(F.min("line_id"), min_by("line_text", "line_id"))
        .toDF("file_name", "first_line_id", "first")
        .withColumn("names", evaluate_once(parsed_names))
        .select(
            "file_name",
            "first_line_id",
            size(names).alias("n_fields"),
            size(
                F.filter(names, lambda name: ~array_contains(expected_names, name))
            ).alias("n_ignored"),
            array_except(expected_names, names).alias("missing_columns"),
            F.filter(expected_names, is_duplicate).alias("repeated_columns"),
            transform(expected_names, lambda name: array_position(names, name) - 1)
            .cast("array<int>")
            .alias("places"),
            _hash_header(names).alias("signature"),
        )
        .withColumn(
            "has_header", size("missing_columns") + size("repeated_columns") == 0
        )
    )


def classify_lines_with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each line's ``fields`` in schema order and its validation ``status``. Drops blank lines.

    The status is the first match among ``no_header`` (the file has no valid header), ``malformed``
    (invalid quoting, or a field count that differs from the header's), ``header`` (the line matches
    the header), ``missing_required``, ``bad_value`` and ``accepted``.
    """
    layouts = headers.select(
        "file_name", "has_header", "n_fields", "places", "signature"
    )
    raw_fields = col("cells")
    # Check one field first to short-circuit the full header comparison for almost every line.
    matches_header = (
        _normalize_column_name(get(raw_fields, col("places")[0])) == VISIT
    ) & (_hash_header(_normalize_column_names(raw_fields)) == col("signature"))
    status = (
        when(~col("has_header"), "no_header")
        .when(~size(raw_fields).eqNullSafe(col("n_fields")), "malformed")
        .when(matches_header, "header")
        .otherwise(validate_fields())
    )
    ordered_fields = transform(
        "places", lambda position: cleaned(get(raw_fields, position))
    )
    return (
        lines.where(~is_blank())
        .join(broadcast_if_small(layouts, MAX_BROADCAST_FILES), "file_name")
        .withColumn("cells", evaluate_once(split_record(col("line_text"))))
        .withColumn("fields", evaluate_once(ordered_fields))
        .select(*lines.columns, "fields", status.alias("status"))
    )


def split_record(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it has a stray or unclosed quote."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    simple_split = when(~line.contains('"'), split(line, ",", -1))
    return simple_split.when(line.rlike(RECORD_PATTERN), transform(fields, unquote))


def _normalize_column_name(field: Column) -> Column:
    name = translate(
        trim(field), string.ascii_uppercase + " ", string.ascii_lowercase + "_"
    )
    return coalesce(
        try_element_at(constant_literal(HEADER_ALIASES, "map<string, string>"), name),
        name,
    )


def _normalize_column_names(fields: Column) -> Column:
    return transform(fields, _normalize_column_name)


def _hash_header(names: Column) -> Column:
    return sha2(to_json(names), 256)
