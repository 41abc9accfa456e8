"""Missing-value analysis using presence bitmasks, with one bit per value.

Filling within a visit completes its rows if and only if every column is present in at least one of
them. The rows retained by cleaning can therefore be found with a bitwise OR of each visit's masks:
the measures are scanned once and never shuffled, and very large visits are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    getbit,
    lit,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from wardlens.functions.expressions import constant_literal
from wardlens.operators.cohort import outcome_aggregates
from wardlens.schema import (
    LABEL,
    MEASURES,
    PATIENT_COLUMNS,
    ROW_NO,
    SHEET_COLUMNS,
    VISIT,
    WINDOW,
)

WORD_BITS = 60
MASK_WORDS = {
    f"present_{start // WORD_BITS}": SHEET_COLUMNS[start : start + WORD_BITS]
    for start in range(0, len(SHEET_COLUMNS), WORD_BITS)
}

# Adjacent rows share a salt, so only visits spread across the sheet get many salted keys.
NUM_SALTS = 4096
SALT_RUN_BITS = 10


def row_presence(sheet_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select each row's number, visit, window, label, ``extra_columns`` and presence mask."""

    def build_bit_sql(name: str, position: int) -> str:
        value = f"nanvl({name}, NULL)" if name in MEASURES else name
        return f"if({value} IS NULL, 0L, {1 << position}L)"

    mask_exprs = (
        " | ".join(build_bit_sql(name, position) for position, name in enumerate(names))
        + f" AS {word}"
        for word, names in MASK_WORDS.items()
    )
    return sheet_df.selectExpr(
        ROW_NO, VISIT, WINDOW, LABEL, *extra_columns, *mask_exprs
    )


def visit_presence(presence_df: DataFrame, by: Sequence[str] = (VISIT,)) -> DataFrame:
    """Aggregate each visit to its outcome, first row number and the bitwise OR of its masks."""
    return presence_df.groupBy(*by).agg(
        *outcome_aggregates(),
        count_if(col(LABEL) == 1).alias("n_icu_rows"),
        F.min(ROW_NO).alias("first_row_no"),
        *(bit_or(word).alias(word) for word in MASK_WORDS),
    )


def with_visit_presence(presence_df: DataFrame) -> DataFrame:
    """Replace each row's mask with its visit's, and add ``icu_anytime`` and ``is_early``.

    The join is salted to handle skew, so a very large visit is spread over many tasks.
    ``presence_df`` is read twice.
    """
    salt = pmod(xxhash64(shiftright(ROW_NO, SALT_RUN_BITS)), lit(NUM_SALTS))
    salted_df = presence_df.withColumn("_salt", salt)
    visit_window = Window.partitionBy(VISIT)
    visit_masks_df = visit_presence(salted_df, [VISIT, "_salt"]).select(
        VISIT,
        "_salt",
        *(
            F.max(name).over(visit_window).alias(name)
            for name in ("icu_anytime", "is_early")
        ),
        *(bit_or(word).over(visit_window).alias(word) for word in MASK_WORDS),
    )
    return (
        salted_df.drop(*MASK_WORDS).join(visit_masks_df, [VISIT, "_salt"]).drop("_salt")
    )


def has_all_columns(columns: Collection[str] = SHEET_COLUMNS) -> Column:
    """Return a predicate that is true if the mask marks all ``columns`` as present."""
    conditions = (
        f"({word} & {required}L) = {required}L"
        for word, required in _build_mask(columns).items()
    )
    return expr(" AND ".join(conditions))


def count_complete_rows(
    presence_df: DataFrame, column_sets: Sequence[Collection[str]]
) -> list[int]:
    """Count the rows with no missing values for each set of columns, in one pass."""
    fields = ", ".join(f"{word}: bigint" for word in MASK_WORDS)
    masks = constant_literal(
        [_build_mask(columns) for columns in column_sets], f"array<struct<{fields}>>"
    )
    counts_df = (
        presence_df.groupBy(*MASK_WORDS)
        .count()
        .select("*", posexplode(masks).alias("list_no", "wanted"))
        .where(
            " AND ".join(
                f"({word} & wanted.{word}) = wanted.{word}" for word in MASK_WORDS
            )
        )
        .groupBy("list_no")
        .sum("count")
    )
    counts = dict(counts_df.collect())
    return [counts.get(set_idx, 0) for set_idx in range(len(column_sets))]


def missing_columns() -> Column:
    """Return an array of the column names that the mask marks as missing, in sheet order."""

    def get_missing_names(word: str) -> Column:
        names = constant_literal(MASK_WORDS[word], "array<string>")
        return F.filter(names, lambda _, position: getbit(word, position) == 0)

    return concat(*map(get_missing_names, MASK_WORDS))


def explode_masks(masks_df: DataFrame) -> DataFrame:
    """Explode masks to a row per sheet column, with zero-based ``place`` and ``is_present``."""
    position = col("place")
    word = get(array(*MASK_WORDS), (position / WORD_BITS).cast("int"))
    positions = constant_literal(list(range(len(SHEET_COLUMNS))), "array<int>")
    return masks_df.withColumn("place", explode(positions)).withColumn(
        "is_present", getbit(word, position % WORD_BITS) == 1
    )


def count_missing(masks_df: DataFrame, weight_columns: Sequence[str]) -> DataFrame:
    """Sum each weight per column index (``place``) over the masks where that column is missing."""
    totals = [F.sum(name).alias(name) for name in weight_columns]
    patterns_df = masks_df.groupBy(*MASK_WORDS).agg(*totals)
    return (
        explode_masks(patterns_df)
        .where(~col("is_present"))
        .groupBy("place")
        .agg(*totals)
    )


def find_carry_start_rows(presence_df: DataFrame) -> dict[str, int]:
    """Map each observed measure to the first ``row_no`` that has a value after the carry fill.

    The carry fill backfills a visit's value to its first row, then forward fills it through the
    rest of the sheet. Its effect can therefore be derived without running the fill.
    """
    min_row_no = F.min("first_row_no").alias("first_row_no")
    start_rows_df = (
        explode_masks(visit_presence(presence_df).groupBy(*MASK_WORDS).agg(min_row_no))
        .where(col("is_present"))
        .groupBy("place")
        .agg(min_row_no)
    )
    start_rows = {
        SHEET_COLUMNS[position]: start for position, start in start_rows_df.collect()
    }
    return {name: start_rows[name] for name in MEASURES if name in start_rows}


def apply_carry_to_masks(
    presence_df: DataFrame, start_rows: Mapping[str, int]
) -> DataFrame:
    """Update the masks to reflect the carry fill, given :func:`find_carry_start_rows` output."""

    def update_mask_word(word: str) -> Column:
        bit_starts = (
            (position, start_rows[name])
            for position, name in enumerate(MASK_WORDS[word])
            if name in start_rows
        )
        bit_exprs = (
            f"if({ROW_NO} >= {start}L, {1 << position}L, 0L)"
            for position, start in bit_starts
        )
        return expr(" | ".join([word, *bit_exprs]))

    return presence_df.withColumns(
        {word: update_mask_word(word) for word in MASK_WORDS}
    )


def is_complete_after_carry(start_rows: Mapping[str, int]) -> Column:
    """Return a predicate that is true for rows with no missing values after the carry fill.

    ``start_rows`` is the output of :func:`find_carry_start_rows`.
    """
    if len(start_rows) < len(MEASURES):
        return lit(False)
    return (col(ROW_NO) >= max(start_rows.values())) & has_all_columns(PATIENT_COLUMNS)


def _build_mask(columns: Collection[str]) -> dict[str, int]:
    return {
        word: sum(
            1 << position for position, name in enumerate(names) if name in columns
        )
        for word, names in MASK_WORDS.items()
    }
