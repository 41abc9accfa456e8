"""Jobs that ingest observations from text exports and the message feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from wardlens.functions.expressions import columns_to_array
from wardlens.operators.ranking import top_n_per_group, running_totals
from wardlens.operators.reshape import pack_measures, unpack_measures
from wardlens.operators.versions import ROW_KEY, newest_messages, recency
from wardlens.plans.cohorts import materialise_cohort
from wardlens.runtime import checkpoint, run_concurrently, disable_broadcast, once
from wardlens.schema import (
    AGE_BAND,
    FLAGS,
    LABEL,
    MESSAGE_ID,
    PACKED_MEASURES,
    PATIENT_COLUMNS,
    RECORDED_AT,
    ROW_NO,
    VISIT,
    WINDOW,
)
from wardlens.sources.exports import (
    ACCEPTED,
    classify_lines,
    read_export_files,
    parse_and_split_lines,
)
from wardlens.sources.headed import classify_lines_with_headers, resolve_headers
from wardlens.sources.tables import read_sheet, read_table
from wardlens.sources.upserts import UpsertTable
from wardlens.sources.workspace import Workspace

PACKED_ROW_COLUMNS = (VISIT, *PATIENT_COLUMNS, PACKED_MEASURES, WINDOW, LABEL)


def export_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export lines by file and status, including each group's first line ID for debugging."""
    return (
        classify_lines(read_table(spark, data_dir, "export_lines"))
        .groupBy("file_name", "status")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def load_observation_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid export lines into a typed table and quarantine invalid ones.

    Writes ``observations`` and ``quarantine``. Rerunning with the same output directory appends
    only new lines. Returns the observations with their measures packed.
    """
    workspace = Workspace.open(spark, "load_observation_export", output_dir)
    accepted, rejected = parse_and_split_lines(
        classify_lines(read_table(spark, data_dir, "export_lines"))
    )

    def append_new_rows(table_name: str, df: DataFrame) -> DataFrame:
        table = UpsertTable(workspace, table_name, ["line_id"])
        table.upsert(
            df.join(table.current(), "line_id", "anti") if table.versions() else df
        )
        return table.current()

    observations, _ = run_concurrently(
        spark,
        [
            lambda: append_new_rows(
                "observations", unpack_measures(accepted.drop("file_name"))
            ),
            lambda: append_new_rows("quarantine", rejected),
        ],
    )
    return pack_measures(observations)


def sheet_files_to_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Combine CSV sheet files into one numbered sheet and build its modelling cohort.

    Reads the files under ``files_dir`` if given, otherwise the ``export_lines`` table. Valid lines
    are numbered from 1, ordered by file name and line. A visit may span multiple files.

    Writes ``quarantine``, ``row_sources`` (each row's source file and line), ``cohort`` and the
    sheet as ``visit_windows.parquet``, so the output directory can serve as ``data_dir`` for any
    other sheet job. Returns the packed cohort with each row's source file name.
    """
    workspace = Workspace.open(spark, "sheet_files_to_cohort", output_dir)
    read_lines = _bind_export_source(workspace, data_dir, files_dir)
    sheet = _materialise_sheet(workspace, lambda: classify_lines(read_lines()))
    row_sources = workspace.read("row_sources").select(ROW_NO, "file_name")
    return row_sources.join(
        disable_broadcast(materialise_cohort(workspace, sheet)), ROW_NO
    )


def sheet_header_report(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Report whether each sheet file has a usable header, listing missing and duplicate columns."""
    if files_dir:
        return _header_report(resolve_headers(read_export_files(spark, files_dir)))
    return _header_report(resolve_headers(read_table(spark, data_dir, "export_lines")))


def load_sheets_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load sheet files using each file's header, regardless of column order or quoting.

    Reads the files under ``files_dir`` if given, otherwise the ``export_lines`` table. Files with
    no usable header are quarantined in full; in other files, only invalid lines are quarantined.

    Writes ``headers`` (each file's validation result), ``quarantine``, ``row_sources`` and the
    sheet as ``visit_windows.parquet``, numbered from 1 by file name and line. Returns the
    ``status`` of every non-blank, non-header line, with its sheet row if it was accepted.
    """
    workspace = Workspace.open(spark, "load_sheets_by_header", output_dir)
    read_lines = _bind_export_source(workspace, data_dir, files_dir)
    get_headers = once(lambda: checkpoint(resolve_headers(read_lines())))
    workspace.table("headers", lambda: _header_report(get_headers()))
    sheet = _materialise_sheet(
        workspace, lambda: classify_lines_with_headers(read_lines(), get_headers())
    )
    packed = disable_broadcast(pack_measures(sheet, keep_nan=True))
    rows_with_source = packed.join(workspace.read("row_sources"), ROW_NO)
    accepted = rows_with_source.select(
        "line_id",
        "file_name",
        lit(ACCEPTED).alias("status"),
        *(
            ROW_NO,
            VISIT,
            AGE_BAND,
            columns_to_array(FLAGS, "int").alias("flags"),
            PACKED_MEASURES,
            WINDOW,
            LABEL,
        ),
    )
    rejected = workspace.read("quarantine").selectExpr(
        "line_id", "file_name", "reason AS status"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def merge_feed_into_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed message for each visit and window into ``observations``.

    The first run in an output directory seeds the table with the sheet's first row per key. Each
    run then writes only messages newer than the stored row, so replaying a feed is idempotent.
    ``merge_action`` is ``updated``, ``inserted`` or ``kept``, relative to the sheet.
    """
    workspace = Workspace.open(
        spark, "merge_feed_into_observations", output_dir
    ).tied_to(data_dir)
    table = UpsertTable(workspace, "observations", ROW_KEY)
    if not table.versions():
        first_rows = top_n_per_group(
            pack_measures(read_sheet(spark, data_dir)), ROW_KEY, [ROW_NO]
        )
        seed_rows = first_rows.select(
            *PACKED_ROW_COLUMNS,
            lit(None).cast("timestamp_ntz").alias(RECORDED_AT),
            lit(None).cast("bigint").alias(MESSAGE_ID),
            lit("kept").alias("merge_action"),
        )
        table.upsert(unpack_measures(seed_rows))

    existing_rows = table.current().select(
        *ROW_KEY, recency().alias("stored"), "merge_action"
    )
    previous_action = col("merge_action")
    changes = (
        newest_messages(pack_measures(read_table(spark, data_dir, "window_feed")))
        .join(existing_rows, list(ROW_KEY), "left")
        .where(
            previous_action.isNull()
            | (previous_action == "kept")
            | (recency() > col("stored"))
        )
        .withColumn(
            "merge_action",
            when(previous_action != "inserted", "updated").otherwise("inserted"),
        )
        .select(*PACKED_ROW_COLUMNS, RECORDED_AT, MESSAGE_ID, "merge_action")
    )
    table.upsert(unpack_measures(changes))
    return pack_measures(table.current().drop(RECORDED_AT, MESSAGE_ID))


def _bind_export_source(
    workspace: Workspace, data_dir: str, files_dir: str | None
) -> Callable[[], DataFrame]:
    """Bind the workspace to ``files_dir`` (``export_lines`` if unset) and return a lazy reader."""
    if files_dir:
        workspace.tied_to_paths({"files": files_dir})
        return once(lambda: read_export_files(workspace.spark, files_dir))
    workspace.tied_to(data_dir, ["export_lines"])
    return lambda: read_table(workspace.spark, data_dir, "export_lines")


def _materialise_sheet(
    workspace: Workspace, get_classified_lines: Callable[[], DataFrame]
) -> DataFrame:
    """Write ``quarantine``, ``row_sources`` and the numbered sheet, and return the sheet."""
    get_parsed_lines = once(lambda: parse_and_split_lines(get_classified_lines()))
    line_key = ["file_name", "line_id"]

    def assign_row_numbers() -> DataFrame:
        ranked = running_totals(
            get_parsed_lines().accepted.selectExpr(*line_key, "1 AS n"),
            [],
            line_key,
            ["n"],
        )
        return ranked.select((col("n_before") + 1).alias(ROW_NO), *line_key)

    def build_sheet() -> DataFrame:
        numbered_rows = disable_broadcast(get_parsed_lines().accepted).join(
            row_sources, line_key
        )
        return unpack_measures(numbered_rows.select(ROW_NO, *PACKED_ROW_COLUMNS))

    workspace.table("quarantine", lambda: get_parsed_lines().rejected)
    row_sources = workspace.table("row_sources", assign_row_numbers)
    return workspace.table("visit_windows.parquet", build_sheet)


def _header_report(headers: DataFrame) -> DataFrame:
    return headers.drop("places", "signature")
