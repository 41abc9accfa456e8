"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Every stage
except the last returns unmodified rows of ``docs``, preserving extra columns regardless of name.
All columns are nullable, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.command_line import OUTPUT_OPTION, build_job_parser, run_job
from wardlens.llm.digest_index import DigestIndex
from wardlens.llm.jaccard import JaccardJoin
from wardlens.llm.jobs import (
    N_INDEX_BATCHES,
    encode_in_stored_order,
    read_corpus_table,
    build_default_mix,
)
from wardlens.llm.quality import calibrate
from wardlens.sources.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the base quality rules and thresholds calibrated on the corpus labels.

    Null, empty and very short texts are dropped. Duplicate rows are all kept or all dropped.
    """
    return calibrate(docs, read_corpus_table(spark, sf_dir, "labels")).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ``doc_id``.

    Null text is treated as empty. Duplicate rows are reduced to one.
    """
    with DigestIndex(spark) as index:
        return index.new_documents(docs, str(sf_dir), N_INDEX_BATCHES)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts without words never match and are always kept. Other duplicate rows are reduced to one.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the default mix.

    Rows are returned in mix order. A null source is treated as a separate source. Texts without
    words are excluded, and duplicate rows count as separate documents.
    """
    return build_default_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into packed ``token_ids``, with digests of the ids and the decoded bytes.

    The stored row order is preserved and recorded in ``position``. Null text produces no tokens.
    ``doc_id`` is the only input column retained.
    """
    return encode_in_stored_order(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized rows in mix order.

    Each stage's output is written to Parquet and read back by the next. Rerunning with the same
    ``output_dir`` resumes after the last completed stage.
    """
    workspace = Workspace.open(spark, "corpus_pipeline", output_dir)
    workspace.tied_to(sf_dir, ("documents", "labels"))
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.table(name, partial(stage, spark, docs, sf_dir))
    return docs.orderBy("position")


if __name__ == "__main__":
    run_job(
        build_job_parser(
            "corpus_pipeline.py", {"run": run}, {"output_dir": OUTPUT_OPTION}
        ).parse_args()
    )
