"""Check ranks, distributions, correlations, normality tests and sketches against references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from wardlens.operators import correlation, distributions
from wardlens.operators.ranking import compute_range_partitions, running_totals
from wardlens.operators.sketches import estimate_distinct_counts, estimate_quartiles
from wardlens.plans import profiling
from wardlens.runtime import create_lookup_table
from wardlens.schema import MEASURES, SHEET_COLUMNS


def make_long_format_df(spark, groups: dict):
    rows = [
        (name, i, float(v))
        for name, values in groups.items()
        for i, v in enumerate(values)
    ]
    return create_lookup_table(spark, rows, "name string, no int, value double")


def collect_by_name(df) -> dict:
    return {row.name: row for row in df.collect()}


def test_running_totals_span_range_partitions_and_keep_null_keys(spark, uncoalesced):
    df = spark.range(3000).selectExpr(
        "nullif(least(id % 5, 2), 0) AS key", "id", "id % 7 AS n"
    )
    actual = running_totals(df, ["key"], ["id"], ["n"]).toPandas().sort_values("id")
    groups = actual.groupby("key", dropna=False)["n"]
    assert len(actual) == 3000
    assert (actual["n_before"] == groups.cumsum() - actual["n"]).all()
    assert (actual["n_total"] == groups.transform("sum")).all()


def test_skewed_key_is_split_into_balanced_ordered_ranges(spark):
    df = spark.range(40_000).selectExpr("if(id % 3 = 0, -1, id % 50) AS key", "id")
    n_ranges, range_id = compute_range_partitions(df, ["key", "id"])
    ranges = df.withColumn("no", range_id).toPandas().sort_values(["key", "id"])["no"]
    assert (
        ranges.is_monotonic_increasing
        and set(ranges) == set(range(n_ranges))
        and n_ranges == 8
    )
    assert ranges.value_counts().max() < 1.4 * 40_000 / n_ranges


@pytest.mark.parametrize(
    "value",
    [
        "double(element_at(array('NaN', '-Infinity', 'Infinity', '0', NULL), int(id % 5) + 1))",
        "timestamp_micros(hash(id) % 5000)",
        "struct(nullif(id % 3, 0) AS a, string(unhex(md5(string(id)))) AS b, unhex(hex(id)) AS c)",
    ],
    ids=["special numbers", "microseconds", "nested and invalid text"],
)
def test_running_totals_match_spark_sort_order(spark, value):
    df = spark.range(2500).selectExpr(
        f"{value} AS value", "id", "nullif(id % 7, 3) AS n"
    )
    expected_expr = (
        "zeroifnull(sum(n) OVER (ORDER BY value, id)) - zeroifnull(n) AS expected"
    )
    actual = running_totals(
        df.selectExpr("*", expected_expr), [], ["value", "id"], ["n"]
    )
    assert actual.where("n_before = expected").count() == actual.count() == 2500


def test_describe_handles_varying_constant_and_single_values(spark, uncoalesced):
    values = np.random.default_rng(1).normal(1e9, 1, 2001).round(2)
    groups = {"spread": values, "constant": [0.1] * 7, "single": [3]}
    actual = collect_by_name(
        distributions.describe(make_long_format_df(spark, groups), ["name"])
    )
    quartiles = [actual["spread"][name] for name in distributions.QUARTILES]
    assert quartiles == list(np.quantile(values, [0.25, 0.5, 0.75]))
    assert actual["spread"].std == pytest.approx(values.std(ddof=1))
    assert (actual["constant"].mean, actual["constant"].std, actual["single"].std) == (
        0.1,
        0.0,
        None,
    )


def test_mode_breaks_ties_by_smallest_value(spark):
    (row,) = distributions.centers(
        make_long_format_df(spark, {"a": [2, 1, 1, 2]}), ["name"]
    ).collect()
    assert (row.median, row.mode_value, row.mode_count) == (1.5, 1.0, 2)


def test_histogram_assigns_edges_to_upper_bin_and_constants_to_middle_bin(spark):
    df = make_long_format_df(
        spark, {"edges": [0, 0.2, 0.4 - 1e-12, 0.6 - 1e-6, 1], "constant": [7, 7]}
    )
    bins = sorted(distributions.histograms(df, ["name"], 5).collect())
    assert [row.n for row in bins] == [0, 0, 2, 0, 0, 1, 1, 2, 0, 1]
    assert (bins[0].range_min, bins[0].range_max) == (6.5, 7.5)


def test_correlations_use_pairwise_deletion_and_are_stable_with_large_offsets(spark):
    rng, n = np.random.default_rng(2), 900
    base = rng.normal(size=n)
    is_present = rng.random(n) < 0.5
    pdf = pd.DataFrame(
        {
            "offset": 1e8 + base,
            "partly": np.where(is_present, base + rng.normal(size=n), np.nan),
            "flat where known": np.where(is_present, 0.3, base),
            "far where unknown": np.where(is_present, base, 1e9),
            "never": np.nan,
            "once": np.where(np.arange(n) == 5, 1.0, np.nan),
            "step": np.arange(n) // 300 * 0.1,
        }
    )
    df = spark.createDataFrame(pdf).repartition(3, "step")
    pairs = correlation.pearson_pairs(df, list(pdf)).collect()
    expected_matrix = pdf.corr()
    assert len(pairs) == 21
    for pair in pairs:
        columns = [pair.earlier_column, pair.later_column]
        expected = expected_matrix.loc[*columns]
        assert pair.n == len(pdf[columns].dropna())
        assert pair.pearson == (
            None if np.isnan(expected) else pytest.approx(expected, abs=1e-6)
        )


def test_redundant_column_is_replaced_only_by_retained_column(spark):
    columns = "abcd"
    index_pairs = [(0, 1), (0, 2), (1, 2), (2, 3)]
    pairs_df = create_lookup_table(
        spark,
        [(i, j, columns[i], columns[j], -0.99) for i, j in index_pairs],
        "earlier_no int, later_no int, earlier_column string, later_column string, pearson double",
    )
    summary = sorted(
        correlation.summarise_column_redundancy(pairs_df, list(columns), 0.9).collect()
    )
    assert [(row.n_partners, row.kept_instead) for row in summary] == [
        (2, None),
        (1, None),
        (1, "d"),
        (0, None),
    ]


def test_sketches_stay_within_error_bounds_on_large_input(spark):
    n = 200_000
    df = spark.range(0, n, 1, 7).selectExpr(
        "double(id) AS all", "id % 30000 AS some", "1 AS one"
    )
    estimates = {
        row[0]: row[2] for row in estimate_distinct_counts(df, df.columns).collect()
    }
    assert estimates == pytest.approx({"all": n, "some": 30_000, "one": 1}, rel=0.03)
    (row,) = estimate_quartiles(df, ["all"], ["one"]).collect()
    assert (row.n, row.min_value, row.max_value) == (n, 0, n - 1)
    assert [row.q1 / n, row.median / n, row.q3 / n] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.002
    )


def test_sheet_sketches_ignore_missing_values(spark, odd_dir):
    sheet = pd.read_parquet(f"{odd_dir}/visit_windows.parquet")
    counts = profiling.approx_distinct_counts(spark, odd_dir).collect()
    assert [row.column_name for row in counts] == list(SHEET_COLUMNS)
    for name, n_present, estimate in counts:
        assert n_present == sheet[name].count()
        assert estimate == pytest.approx(sheet[name].nunique(), rel=0.02), name

    groups = dict(list(sheet.groupby(["time_window", "icu"])))
    quartiles = profiling.approx_quartiles_by_outcome(spark, odd_dir).collect()
    n_measured = (rows[list(MEASURES)].notna().any().sum() for rows in groups.values())
    assert len(quartiles) == sum(n_measured)
    for row in quartiles:
        values = groups[row.time_window, row.icu][row.column_name].dropna()
        exact = np.quantile(values, [0, 0.25, 0.5, 0.75, 1], method="inverted_cdf")
        assert row[3:] == (len(values), *exact)
