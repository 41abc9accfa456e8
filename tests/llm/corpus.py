"""Synthetic data and comparison helpers for the text operator tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlens.runtime import create_lookup_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_key size serial digest kept shard n_words stratum cutoffs carried weight offset node "
    "part start written entry labels spans n_tokens _salt _place _task a.b"
).split()
TEXT_FRAGMENTS = (
    *"a b e s t r ll ve re the ing A É é ß ñ 中 文 ж 1 23 ٣ ½ ' ' . ! <| |> 😀".split(),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u0301",
    ),
    *("<|endoftext|>", "endoftext"),
)
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


def table(
    spark, rows: Iterable[Sequence], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns that test for name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_lookup_table(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(partitions)
    )


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate seeded random text from synthetic words of typical length."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):04x}" for _ in range(n_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and duplicate texts, ids and rows."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \n\t ", "en", None),
        (4, prose(4, 30_000), "de", "b"),
        (5, prose(5, 60), "en", "B"),
        (5, prose(5, 60), "en", "B"),
        (6, prose(5, 60).upper(), "en", None),
        (7, prose(7, 50), None, None),
        (7, prose(8, 50), "en", "a"),
        (None, prose(9, 40), "en", "é"),
        (None, None, None, None),
        (-8, "É😀 " + prose(10, 25), "fr", "b"),
        (9, "é😀 " + prose(10, 25), "fr", "b"),
        (10, "x" * 20_000, "en", "a"),
    ]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def sha256_hex(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
