"""Test rank-one updates and whitening against direct eigendecompositions."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import table
from wardlens.llm.jobs import whitened_embeddings
from wardlens.llm.spectra import combine, extend, rank_one_update, spectrum_of
from wardlens.llm.whitening import Whitener, exact_squared_deviation, fit_whitener
from wardlens.sources.workspace import Workspace

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, float("nan"), 2.0],
    [float("inf"), 0.0, 0.0],
]
MAGNITUDES = st.sampled_from(
    [0, 1e-18, 1e-9, 1e-3, 1, 1, 1 + 1e-15, 1 + 1e-9, 2, 3, 1e6]
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(MAGNITUDES, MAGNITUDES, st.sampled_from([-1, 1])), min_size=1)
)
def test_rank_one_update_handles_ties_zeros_and_extreme_scales(entries):
    values, magnitudes, signs = np.array(sorted(entries), float).T
    expected = np.diag(values) + np.outer(magnitudes * signs, magnitudes * signs)
    updated_values, vectors = rank_one_update(
        values, np.eye(len(values)), magnitudes * signs
    )
    assert (np.diff(updated_values) >= 0).all()
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(
        vectors * updated_values @ vectors.T - expected
    ).max() <= 1e-13 * np.trace(expected)


@pytest.mark.parametrize("n_parts", [1, 7, 90])
def test_combined_spectra_match_full_covariance_with_large_mean(n_parts):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(90, 8)) @ rng.normal(size=(8, 12)) + 1e6
    partial_spectra = map(spectrum_of, np.array_split(rows, n_parts))
    n_rows, mean, values, vectors = reduce(combine, partial_spectra)
    assert n_rows == 90 and mean == pytest.approx(rows.mean(axis=0), abs=1e-8)
    assert vectors * values @ vectors.T / 90 == pytest.approx(
        np.cov(rows.T, bias=True), abs=1e-8
    )


def test_spectrum_extended_by_rows_or_blocks_tracks_drifting_mean():
    rows = np.random.default_rng(2).normal(size=(120, 6)).cumsum(axis=0) + 1e6
    for n_blocks in (4, 120):
        first, *rest = np.array_split(rows, n_blocks)
        n_rows, mean, values, vectors = reduce(extend, rest, spectrum_of(first))
        assert n_rows == 120 and mean == pytest.approx(rows.mean(axis=0), abs=1e-8)
        covariance = vectors * values @ vectors.T / n_rows
        assert covariance == pytest.approx(np.cov(rows.T, bias=True), abs=1e-7)


def test_multi_block_partition_matches_full_spectrum(spark, monkeypatch):
    monkeypatch.setattr("wardlens.llm.whitening.BLOCK_BYTES", 30_000)
    vectors = np.random.default_rng(3).normal(size=(1000, 20)).cumsum(axis=0)
    df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA).coalesce(1)
    variances = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))
    expected = variances[:-3:-1] / variances.sum()
    assert fit_whitener(df, n_components=2).explained() == pytest.approx(
        expected, rel=1e-11
    )


@pytest.mark.parametrize(
    ("n", "sums"), [(1, [0, 0]), (4, [2**62, -7]), (10**10, [5, 10**10])]
)
def test_squared_deviation_is_exact_or_null_on_overflow(spark, n, sums):
    int64_max_sqrt = 3_037_000_499
    vectors = [
        [int64_max_sqrt, 76_996],
        [int64_max_sqrt, 76_997],
        [2**32, 0],
        [0, 1],
        [2**60 + 1, 3],
        [-(2**63), 0],
    ]
    df = table(spark, enumerate([*vectors, None, [], [1]]), "id long, x array<long>")
    actual = dict(df.select("id", exact_squared_deviation(col("x"), n, sums)).collect())
    exact = [
        sum((n * entry - total) ** 2 for entry, total in zip(x, sums)) for x in vectors
    ]
    assert actual == dict(
        enumerate([*(e if e < 2**63 else None for e in exact), None, None, None])
    )


def test_whitener_fits_valid_rows_and_round_trips_through_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardlens.operators.tasks.FAN_IN", 2)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 2)) @ rng.normal(size=(2, 3)) + 5
    vectors[::3] = vectors[0]
    df = table(
        spark,
        enumerate([*vectors.tolist(), *INVALID_EMBEDDINGS, [1.0] * 5000]),
        EMBEDDINGS_SCHEMA,
    )
    fit_whitener(df).save(Workspace(spark, tmp_path))
    whitener = Whitener.load(Workspace(spark, tmp_path))
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:0:-1]
    assert whitener.n_rows == 700 and whitener.variances == pytest.approx(
        expected, rel=1e-12
    )
    assert whitener.identity_error(df) < 1e-12

    actual = dict(df.select("vec_id", whitener.whiten(col("embedding"))).collect())
    assert [actual[vec_id] for vec_id in range(700, 706)] == [None] * 6
    whitened = np.array([actual[vec_id] for vec_id in range(700)])
    restored = whitened * np.sqrt(expected) @ whitener.components + whitener.mean
    assert restored == pytest.approx(vectors)


def test_tied_variances_are_whitened_and_identical_vectors_yield_no_components(spark):
    unit_vectors_df = table(
        spark,
        enumerate([*np.eye(3).tolist(), *(-np.eye(3)).tolist()]),
        EMBEDDINGS_SCHEMA,
    )
    whitener = fit_whitener(unit_vectors_df, n_components=2)
    assert whitener.explained() == pytest.approx([1 / 3, 1 / 3])
    assert whitener.identity_error(unit_vectors_df) < 1e-12
    assert (
        fit_whitener(
            table(spark, [(None, [0.1, 0.7])] * 9, EMBEDDINGS_SCHEMA)
        ).explained()
        == []
    )


def test_job_matches_direct_eigendecomposition(spark, small_dir, tmp_path, uncoalesced):
    vectors = pq.read_table(f"{small_dir}/embeddings.parquet")["embedding"].to_pylist()
    vectors += vectors[:1] * 200
    rows = [*enumerate(vectors), *((None, vector) for vector in INVALID_EMBEDDINGS)]
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = (
        whitened_embeddings(spark, tmp_path)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    variances, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top_variances = variances[::-1][:4]
    expected = (
        (x - distinct.mean(axis=0))
        @ components[:, ::-1][:, :4]
        / np.sqrt(top_variances)
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 4)
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-10
    )
    deviations = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert actual.deviation.tolist() == deviations.repeat(4).tolist()
    assert actual.explained[:4].tolist() == pytest.approx(
        top_variances / variances.sum(), rel=1e-12
    )
    assert actual.component[:4].tolist() == [1, 2, 3, 4] and set(actual.n) == {
        len(distinct)
    }
    assert actual.identity_error.max() < 1e-12


@pytest.mark.parametrize(
    "vectors", [[], INVALID_EMBEDDINGS], ids=["no rows", "no usable rows"]
)
def test_job_returns_no_rows_without_valid_embeddings(spark, tmp_path, vectors):
    table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, tmp_path).collect() == []
