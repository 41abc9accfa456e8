"""Test the corpus jobs against their reference SQL and through the CLI."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, lower_ascii, prose, sha256_hex, table
from tests.support import assert_tables_equal
from wardlens.llm import jobs, jobs_sql
from wardlens.llm.__main__ import main

SQL_BY_JOB = {
    jobs.exact_copy_groups: jobs_sql.EXACT_COPY_GROUPS,
    jobs.close_copy_clusters: jobs_sql.CLOSE_COPY_CLUSTERS,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, medium_dir, tmp_path_factory) -> str:
    """Write the sample corpus plus short texts and a near-duplicate chain with dissimilar ends."""
    chain_words = prose(1, 160).split()
    texts = [None, "", " ", "One", "one", "one two", "one\ttwo", "É", "é"]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    synthetic_df = table(
        spark,
        [(-n, text, None, None) for n, text in enumerate(texts, 1)],
        DOCUMENTS_SCHEMA,
    )
    docs = jobs.read_corpus_table(spark, medium_dir).unionByName(
        synthetic_df, allowMissingColumns=True
    )
    data_dir = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture
def run_command(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI job on the tables in ``tmp_path`` and reads its output."""
    monkeypatch.setattr("wardlens.command_line.build_session", lambda: spark)

    def run(*args: str):
        main([*args, f"--data={tmp_path}", f"--result={tmp_path}/result"])
        return pq.read_table(tmp_path / "result")

    return run


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_tables_equal(job(spark, corpus_dir), expected)


def test_exact_duplicate_groups_match_python_reference(spark, corpus_dir):
    ids_by_text = defaultdict(list)
    for doc in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist():
        ids_by_text[lower_ascii(doc["text"])].append(doc["doc_id"])
    assert sorted(
        map(tuple, jobs.exact_copy_groups(spark, corpus_dir).collect())
    ) == sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256_hex(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_chat_checksums_match_source_turns(spark, medium_dir):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{medium_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    turns_df = jobs.read_corpus_table(spark, medium_dir, "conversations")
    checksums = jobs.compute_chat_checksums(turns_df).collect()
    assert len(checksums) == len(conversations)
    for row in checksums:
        turns = conversations[row.conv_id]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256_hex(full_text),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_written_shards_match_manifest(spark, corpus_dir, tmp_path):
    sharded_df = jobs.sharded_documents(spark, corpus_dir, str(tmp_path), n_shards=5)
    manifest_df = jobs.shard_manifest(spark, corpus_dir, n_shards=5)
    assignments_df = manifest_df.select("doc_id", "slot", "shard")
    expected_df = (
        jobs.read_corpus_table(spark, corpus_dir)
        .drop("shard")
        .join(assignments_df, "doc_id")
    )
    assert sorted(sharded_df.collect()) == sorted(expected_df.collect())


def test_cli_formats_conversations(spark, tmp_path, run_command):
    # Synthetic conversation turns.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye")]
    schema = "conv_id long, turn int, role string, text string"
    table(spark, turns, schema).write.parquet(f"{tmp_path}/conversations.parquet")
    examples = run_command("chat_examples", "--turns-per-part=2")
    assert examples.sort_by("part")["formatted"].to_pylist() == [
        "### user: Hi</turn>\n### assistant: Hello</turn>\n",
        "### user: Bye</turn>\n",
    ]


def test_cli_checks_captures_against_blocklist(spark, tmp_path, run_command):
    captures = [
        (month, "https://a.example/page", datetime(2024, month, 1)) for month in (1, 3)
    ]
    changes = [("a.example", "block", "spam", datetime(2024, 2, 1))]
    tables = {
        "captures": table(
            spark, captures, "page_id long, url string, fetched_at timestamp"
        ),
        "list_changes": table(
            spark,
            changes,
            "pattern string, action string, category string, effective_at timestamp",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts = run_command("url_verdicts").sort_by("page_id")
    assert verdicts["blocked"].to_pylist() == [False, True]
