"""Jobs for analyst-defined column lists. Names are matched exactly and deduplicated."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count_if,
    sort_array,
    when,
)

from wardlens.functions.expressions import constant_literal
from wardlens.functions.names import encode_name
from wardlens.operators.joins import MAX_COMPARED_LISTS, list_overlap
from wardlens.operators.presence import count_complete_rows, row_presence
from wardlens.operators.reshape import select_columns
from wardlens.runtime import collect_at_most, run_concurrently, create_lookup_table
from wardlens.schema import SHEET_COLUMNS
from wardlens.sources.tables import read_sheet, read_table
from wardlens.sources.workspace import Workspace

MAX_EXTRACTS = 10_000
MAX_NAME_PREFIX_LENGTH = 100


def feature_list_overlap(
    spark: SparkSession, data_dir: str, max_lists: int = MAX_COMPARED_LISTS
) -> DataFrame:
    """Compare lists pairwise, flagging each column name as in the left list, the right, or both."""
    return list_overlap(read_table(spark, data_dir, "feature_lists"), max_lists)


def feature_list_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_lists: int = MAX_EXTRACTS,
) -> DataFrame:
    """Write an extract of each list's known sheet columns, dropping incomplete and duplicate rows.

    Each extract reads only the columns it needs. Returns one summary row per list.
    """
    workspace = Workspace.open(spark, "feature_list_extracts", output_dir)
    workspace.tied_to(data_dir, ["visit_windows", "feature_lists"])
    sheet = read_sheet(spark, data_dir)

    column_name = col("column_name")
    is_known = array_contains(
        constant_literal(SHEET_COLUMNS, "array<string>"), column_name
    )
    feature_lists = (
        read_table(spark, data_dir, "feature_lists")
        .distinct()
        .groupBy("list_name")
        .agg(
            sort_array(collect_list(when(is_known, column_name))).alias("known"),
            count_if(~is_known).alias("n_unknown"),
        )
    )

    def write_and_summarise_extract(row: Row, n_complete: int) -> tuple:
        counts = (0, 0)
        if row.known:
            build_extract = select_columns(sheet, row.known).dropna().distinct
            counts = (
                n_complete,
                workspace.table(
                    extract_table_name(row.list_name), build_extract
                ).count(),
            )
        return row.list_name, ",".join(row.known), row.n_unknown, *counts

    list_rows = collect_at_most(feature_lists, max_lists, "column lists")
    complete_counts = count_complete_rows(
        row_presence(sheet), [row.known for row in list_rows]
    )
    return create_lookup_table(
        spark,
        run_concurrently(
            spark,
            (
                partial(write_and_summarise_extract, *args)
                for args in zip(list_rows, complete_counts)
            ),
        ),
        "list_name string, known_columns string, n_unknown bigint, n_complete_rows bigint, "
        "n_distinct_rows bigint",
    )


def extract_table_name(list_name: str) -> str:
    """Return an extract's table name. A hash suffix avoids collisions for long or empty names."""
    digest = hashlib.sha256(list_name.encode()).hexdigest()[:12]
    return f"extracts/list-{encode_name(list_name)[:MAX_NAME_PREFIX_LENGTH]}-{digest}"
