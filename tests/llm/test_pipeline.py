"""End-to-end pipeline tests on a synthetic corpus with injected low-quality and duplicate texts."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    prose,
    sha256_hex,
    table,
    split_words,
)
from wardlens.llm.jobs import build_default_mix
from wardlens.runtime import run_concurrently


def write_corpus(spark, data_dir, rows, labels) -> str:
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows(spark, tmp_path):
    clean = {n: prose(n, 100) for n in range(100, 220)}
    low_quality = {n: prose(n, 100).replace(" ", "$$ ") for n in range(300, 320)}
    exact_duplicates = {50: "W" + clean[100][1:]}
    near_duplicates = {400: clean[101] + " more", 401: "before " + clean[101]}
    texts = clean | low_quality | exact_duplicates | near_duplicates
    rows = [
        (n, text, "en", "ab"[n % 2]) for n, text in texts.items()
    ] + make_edge_case_documents()
    labels = [(n, int(n in clean)) for n in [*clean, *list(low_quality)[:10]]]
    data_dir = write_corpus(spark, tmp_path / "in", rows, labels)
    output_dir = tmp_path / "out"

    encoded = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()
    stage_outputs = [
        pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    columns = pq.read_table(f"{data_dir}/documents.parquet").column_names
    assert all(stage.column_names == columns for stage in stage_outputs)
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(stage["doc_id"].to_pylist()) for stage in stage_outputs
    )
    assert Counter(row[0] for row in rows) - filtered == Counter(
        [*low_quality, 1, 2, 3, None, 10]
    )
    assert filtered - exact_deduped == Counter([50, 5, 5])
    assert exact_deduped - near_deduped == Counter([400, 401, 9])
    assert (
        all(mixed[n] <= 2 * near_deduped[n] for n in mixed)
        and mixed.total() > near_deduped.total()
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row["doc_id"], sha256_hex(row["text"]))
        for row in stage_outputs[-1].to_pylist()
    )

    output_files = sorted(output_dir.rglob("*"))
    assert corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == len(encoded)
    assert sorted(output_dir.rglob("*")) == output_files


def test_encoded_rows_preserve_mix_order(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    rows = [(n, prose(n, 20 + n % 17), "en", "aaabcc"[n % 6]) for n in range(360)]
    data_dir = write_corpus(session, tmp_path / "in", rows, [])
    encoded = corpus_pipeline.run(session, data_dir, str(tmp_path / "out")).toPandas()

    stream = (
        build_default_mix(table(session, rows, DOCUMENTS_SCHEMA))
        .stream.toPandas()
        .sort_values("offset")
    )
    assert encoded.doc_id.tolist() == stream.doc_id.tolist()
    assert encoded.position.tolist() == list(range(len(stream)))
    for stage in ("mix_sources", "byte_level_bpe"):
        stage_output = pq.read_table(tmp_path / "out" / stage)
        assert stage_output["doc_id"].to_pylist() == stream.doc_id.tolist()
    sizes = stream["size"]
    for source, weight in {"a": 3, "b": 1, "c": 2}.items():
        cumulative_size = np.cumsum(sizes * (stream.source == source))
        assert (
            np.abs(cumulative_size - np.cumsum(sizes) * weight / 6).max()
            < 2 * sizes.max()
        )


def test_downstream_stages_handle_edge_cases_in_isolation(spark, awkward):
    def run_stage(stage) -> list:
        return stage(spark, awkward, "awkward").collect()

    stages = [partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES[1:]]
    exact_deduped, near_deduped, mixed, encoded = run_concurrently(spark, stages)
    input_rows = awkward.collect()
    assert {*exact_deduped, *near_deduped, *mixed} <= set(input_rows)
    assert Counter(r.doc_id for r in exact_deduped) == Counter(
        [2, 3, 4, 6, 7, 7, None, -8, 9, 10]
    )
    assert Counter(r.doc_id for r in near_deduped) == Counter(
        [1, 2, 3, 4, 5, 7, 7, None, None, -8, 10]
    )
    assert mixed and all(split_words(row.text) for row in mixed)
    assert sorted(row.position for row in encoded) == list(range(len(input_rows)))
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, sha256_hex(row.text or "")) for row in input_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
