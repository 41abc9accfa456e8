"""Helpers for selecting columns by type or name and encoding text as storage-safe names."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of numeric columns, which need no encoding for statistics or training."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of string columns, which must be encoded before use as features."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def filter_by_substring(names: Iterable[str], substrings: Collection[str]) -> list[str]:
    """Return names containing any substring. ``_diff`` matches ``x_diff`` and ``x_diff_rel``."""
    return [
        name for name in names if any(substring in name for substring in substrings)
    ]


def filter_by_suffix(names: Iterable[str], suffixes: Collection[str]) -> list[str]:
    """Return names ending with any suffix. ``_diff`` matches ``x_diff`` but not ``x_diff_rel``."""
    return [name for name in names if name.endswith(tuple(suffixes))]


def without(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, preserving order. Unknown exclusions are ignored."""
    excluded_set = set(excluded)
    return [name for name in names if name not in excluded_set]


def encode_name(text: str) -> str:
    """Percent-encode all characters except lower-case letters, digits and underscores.

    Spark column names and some file systems are case-insensitive, so ``60th`` and ``60TH`` would
    collide without encoding. :func:`decode_name` reverses the encoding.
    """
    return re.sub(
        r"[^a-z0-9_]",
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        text,
    )


def decode_name(name: str) -> str:
    """Decode a name encoded by :func:`encode_name`."""
    return unquote(name)
