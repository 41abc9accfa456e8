"""Reader for the observation sheet as exported from a spreadsheet application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.expressions import quoted
from wardlens.schema import FLAGS, LABEL, ROW_NO, SHEET_COLUMNS, SHEET_FIELDS
from wardlens.sources.headed import HEADER_ALIASES

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
ROW_IN_PARTITION = f"(monotonically_increasing_id() & {(1 << 33) - 1})"


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file of any size and cast it to the observation sheet schema.

    Columns are matched by header, ignoring order and case and treating spaces as underscores.
    ``row_no`` preserves line order but is not consecutive. A malformed line fails the job; see
    :mod:`wardlens.sources.headed` for multiple files or untrusted input.
    """
    raw_df = spark.read.csv(path, header=True, mode="FAILFAST")
    if len(raw_df.inputFiles()) != 1:
        raise ValueError("This reads one file; load_sheets_by_header reads any number")
    headers = {_normalize_header(header): quoted(header) for header in raw_df.columns}
    if missing_columns := [name for name in SHEET_COLUMNS if name not in headers]:
        raise ValueError(f"The sheet lacks the columns {', '.join(missing_columns)}")

    def build_cast_expr(name: str, data_type: str) -> str:
        # Spreadsheets export flag columns that contain missing values as 0.0 and 1.0.
        source_expr = (
            f"double({headers[name]})" if name in (*FLAGS, LABEL) else headers[name]
        )
        return f"CAST({source_expr} AS {data_type}) AS {name}"

    return raw_df.selectExpr(
        f"_metadata.file_block_start + {ROW_IN_PARTITION} AS {ROW_NO}",
        *(
            build_cast_expr(field.name, field.dataType.simpleString())
            for field in SHEET_FIELDS
        ),
    )


def _normalize_header(header: str) -> str:
    name = header.strip().lower().replace(" ", "_")
    return HEADER_ALIASES.get(name, name)
