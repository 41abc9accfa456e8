"""Line-level validation and type casting of CSV sheet exports.

Spark's CSV reader accepts quotes, ``inf`` and other tokens that are invalid in an export, and does
not report why it rejected a line. These expressions validate each line independently and record
the rejection reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count,
    forall,
    get,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from wardlens.functions.expressions import evaluate_once
from wardlens.runtime import broadcast_if_small, checkpoint
from wardlens.schema import (
    AGE_BAND,
    FLAGS,
    LABEL,
    MEASURES,
    PACKED_MEASURES,
    PATIENT_COLUMNS,
    SHEET_COLUMNS,
    VISIT,
    WINDOW,
)

ACCEPTED = "accepted"
SKIPPED_STATUSES = ("blank", "header")

NULL_TOKENS = ("", "na", "nan")
FLAG_TOKENS = ("0", "1", "0.0", "1.0")
IDENTIFIER_PATTERN = r"\A[0-9]{1,18}\z"
NUMBER_PATTERN = r"[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
NUMBER_LIST_PATTERN = rf"\A(?:{NUMBER_PATTERN}(?:,|\z))*+\z"


class ParsedLines(NamedTuple):
    """Accepted and rejected lines returned by :func:`parse_and_split_lines`."""

    accepted: DataFrame
    rejected: DataFrame


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into trimmed ``fields`` and add a validation ``status``.

    The status is the first match among ``blank``, ``header``, ``field_count``,
    ``missing_required`` (identifier, window or label), ``bad_value`` and ``accepted``.
    """
    fields = transform(split("line_text", ",", -1), cleaned)
    status = (
        when(is_blank(), "blank")
        .when(lower(_field(VISIT)) == VISIT, "header")
        .when(size("fields") != len(SHEET_COLUMNS), "field_count")
        .otherwise(validate_fields())
    )
    return lines.withColumn("fields", evaluate_once(fields)).withColumn(
        "status", status
    )


def is_blank() -> Column:
    """True if ``line_text`` is null, empty or all spaces."""
    return coalesce(trim("line_text"), lit("")) == ""


def cleaned(field: Column) -> Column:
    """Trim a field and convert missing-value tokens to null."""
    return when(~lower(trim(field)).isin(*NULL_TOKENS), trim(field))


def validate_fields() -> Column:
    """Return ``missing_required``, ``bad_value`` or ``accepted`` for cleaned ``fields`` in schema order."""
    missing_required = (
        _field(VISIT).isNull() | _field(WINDOW).isNull() | _field(LABEL).isNull()
    )
    return (
        when(missing_required, "missing_required")
        .when(~_is_well_formed(), "bad_value")
        .when(_has_overflow(), "bad_value")
        .otherwise(ACCEPTED)
    )


def parse_and_split_lines(classified: DataFrame) -> ParsedLines:
    """Split lines into accepted rows (typed and packed) and lines to quarantine with a ``reason``.

    Both outputs keep ``line_id`` and ``file_name``. A checkpoint ensures lines are parsed only once.
    """

    def cast_field(name: str) -> Column:
        field = _field(name)
        return (field if name == AGE_BAND else field.startswith("1").cast("int")).alias(
            name
        )

    row = struct(
        _field(VISIT).try_cast("bigint").alias(VISIT),
        *map(cast_field, PATIENT_COLUMNS),
        _measure_values().alias(PACKED_MEASURES),
        _field(WINDOW).alias(WINDOW),
        cast_field(LABEL),
    )
    is_accepted = col("status") == ACCEPTED
    is_rejected = ~col("status").isin(ACCEPTED, *SKIPPED_STATUSES)
    output_columns = {
        "row": when(is_accepted, row),
        "line_text": when(is_rejected, col("line_text")),
    }
    parsed = checkpoint(classified.withColumns(output_columns).drop("fields"))
    return ParsedLines(
        parsed.where(is_accepted).select("line_id", "file_name", "row.*"),
        parsed.where(is_rejected).selectExpr(
            "line_id", "file_name", "status AS reason", "line_text"
        ),
    )


def read_export_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the lines of all files in a directory, regardless of file count or size.

    ``file_name`` is the file's path, and ``line_id`` is the one-based line number within the file.
    """
    lines = checkpoint(
        spark.read.text(str(input_dir), recursiveFileLookup=True).selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("n"), F.max("serial").alias("last_serial"))
        .select(
            "file_name", "block", (cumulative_count - col("last_serial")).alias("shift")
        )
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(block_offsets), ["file_name", "block"]
    )
    return lines_with_offsets.selectExpr(
        "serial + shift AS line_id", "file_name", "line_text"
    )


def _field(name: str) -> Column:
    return get("fields", SHEET_COLUMNS.index(name))


def _measure_fields() -> Column:
    return F.slice("fields", SHEET_COLUMNS.index(MEASURES[0]) + 1, len(MEASURES))


def _measure_values() -> Column:
    return _measure_fields().try_cast("array<double>")


def _is_well_formed() -> Column:
    flags = array(*map(_field, (*FLAGS, LABEL)))
    return (
        _field(VISIT).rlike(IDENTIFIER_PATTERN)
        & forall(flags, lambda flag: flag.isNull() | flag.isin(*FLAG_TOKENS))
        & ~concat_ws("", _measure_fields()).contains(",")
        & array_join(_measure_fields(), ",").rlike(NUMBER_LIST_PATTERN)
    )


def _has_overflow() -> Column:
    """True if a well-formed number such as ``1e999`` overflows a double."""
    return arrays_overlap(_measure_values(), lit([float("inf"), float("-inf")]))
