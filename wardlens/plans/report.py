"""Build all exploratory analysis tables in one run."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from wardlens.functions.names import without
from wardlens.operators import profile
from wardlens.operators.cohort import carried_cohort, build_own_fill_cohort
from wardlens.operators.presence import row_presence
from wardlens.operators.reshape import melt, resolve_column_names
from wardlens.plans import charts
from wardlens.plans.correlations import heat_map_of
from wardlens.runtime import checkpoint, run_concurrently, once
from wardlens.schema import LABEL, WINDOW
from wardlens.sources.tables import read_sheet
from wardlens.sources.workspace import Workspace


def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table for each exploratory chart, reusing the cleaned data across charts.

    Returns all statistics in long format: ``chart`` (the output table name), ``subject`` (the row
    key), ``statistic`` and ``value``.
    """
    workspace = Workspace.open(spark, "exploratory_report", output_dir).tied_to(
        data_dir
    )
    sheet = read_sheet(spark, data_dir)
    get_presence = once(lambda: checkpoint(row_presence(sheet)))
    get_entry_rows = once(
        lambda: checkpoint(
            profile.select_entry_rows(sheet, get_presence(), charts.ENTRY_COLUMNS)
        )
    )
    get_own_fill_cohort = once(lambda: build_own_fill_cohort(sheet))
    get_carried_cohort = once(lambda: carried_cohort(sheet))

    # Chart name -> (input loader, transform, key columns).
    chart_specs = {
        "centers": (get_carried_cohort, charts.centers_of, ["column_name"]),
        "outcome_boxes": (
            get_own_fill_cohort,
            charts.outcome_boxes_of,
            ["column_name", LABEL],
        ),
        "shape": (get_presence, profile.overview, []),
        "gaps": (get_presence, profile.missing_counts, ["column_name"]),
        "class_balance": (get_presence, profile.class_balance, ["population", LABEL]),
        "window_crosstab": (get_presence, profile.window_crosstab, [WINDOW]),
        "entry_boxes": (get_entry_rows, charts.entry_boxes_of, ["entry_group"]),
        "entry_counts": (
            get_entry_rows,
            charts.entry_counts_of,
            ["entry_group", "column_name", "category"],
        ),
        "shares": (get_carried_cohort, charts.shares_of, ["column_name", "category"]),
        "histograms": (
            get_carried_cohort,
            charts.histograms_of,
            ["column_name", "bin_no"],
        ),
        "correlations": (
            get_carried_cohort,
            heat_map_of,
            ["earlier_column", "later_column"],
        ),
    }

    def build_chart_stats(chart: str) -> DataFrame:
        get_input, transform, key_columns = chart_specs[chart]
        chart_df = workspace.table(chart, lambda: transform(get_input()))
        keyed_df = chart_df.withColumns(
            {"chart": lit(chart), "subject": concat_ws(" / ", *key_columns)}
        )
        stat_columns = without(chart_df.columns, key_columns)
        return resolve_column_names(
            melt(keyed_df, stat_columns, ["chart", "subject"]),
            stat_columns,
            "statistic",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(build_chart_stats, name) for name in chart_specs)
        ),
    )
