"""Corpus jobs. Each applies one operator to a whole table and returns per-row results."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlens.functions.expressions import lookup_by_index
from wardlens.llm.alignment import Aligner
from wardlens.llm.bpe import encode_documents
from wardlens.llm.chat import DEFAULT_TEMPLATE, format_conversations, extract_loss_text
from wardlens.llm.columns import text_or_empty
from wardlens.llm.digest_index import DigestIndex
from wardlens.llm.jaccard import JaccardJoin
from wardlens.llm.mixing import MixResult, assign_cyclic_weights, mix_sources
from wardlens.llm.ordering import select_in_stored_order
from wardlens.llm.quality import calibrate
from wardlens.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from wardlens.llm.sharding import assign_shards, write_shards
from wardlens.llm.simhash import SimHashJoin, fingerprint_to_hex
from wardlens.llm.token_counts import count_tokens, longest_prefix_within
from wardlens.llm.token_pairs import TokenizerFiles
from wardlens.llm.url_lists import classify_captures
from wardlens.llm.vocabulary import Vocabulary
from wardlens.llm.whitening import exact_squared_deviation, fit_whitener, is_finite
from wardlens.runtime import checkpoint
from wardlens.sources.tables import table_path
from wardlens.sources.workspace import Workspace

N_SHARDS = 24
RECORD_HEADER_BYTES = 8
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
CONTEXT_TOKENS = 512
N_INDEX_BATCHES = 2
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
ENCODING_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
QUANTISATION_STEPS = 256


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def chat_examples(
    spark: SparkSession, data_dir: str, turns_per_part: int | None = None
) -> DataFrame:
    """Format each conversation as a training example, with loss computed on assistant turns."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns, turns_per_part=turns_per_part)


def compute_chat_checksums(turns: DataFrame) -> DataFrame:
    """Format conversations, then checksum the parsed turns and the text the loss mask selects."""
    parsed = format_conversations(turns).withColumns(
        {
            "turns": DEFAULT_TEMPLATE.parse(col("formatted")),
            "loss_text": extract_loss_text(),
        }
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped_turns",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ``captures`` against the URL list in ``list_changes``, as of each fetch time."""
    captures = read_corpus_table(spark, data_dir, "captures")
    return classify_captures(
        captures, read_corpus_table(spark, data_dir, "list_changes")
    )


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Write the documents partitioned by shard, matching the manifest, and read them back."""
    workspace = Workspace.open(spark, "sharded_documents", output_dir)
    workspace.tied_to(data_dir, ["documents"])
    docs = read_corpus_table(spark, data_dir)
    name = f"shards-{n_shards}"
    text_hash = xxhash64(text_or_empty())
    workspace.files(
        name, lambda path: write_shards(assign_shards(docs, n_shards, text_hash), path)
    )
    schema = StructType([*docs.drop("shard", "slot").schema]).add("slot", "long")
    return spark.read.schema(schema.add("shard", "integer")).parquet(
        workspace.location(name)
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Assign documents to ``n_shards`` balanced shards, co-locating duplicates where they fit.

    ``law`` names the balancing criterion. ``grown_shard`` is null because, under a load bound, a
    row's shard depends on the other rows and cannot be derived from its key alone.
    """
    text_bytes = text_or_empty().cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(records, n_shards, key="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_default_mix(docs: DataFrame) -> MixResult:
    """Build a mix of 1.5x the corpus, with cyclic source weights 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the default mix, and its source's target."""
    return build_default_mix(read_corpus_table(spark, data_dir)).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the cutoffs calibrated per language."""
    docs = read_corpus_table(spark, data_dir)
    evaluated = calibrate(docs, read_corpus_table(spark, data_dir, "labels")).judge(
        docs
    )
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *signals, "base_failed", "kept", "broken_rule")


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the number of characters that fit in 512 tokens."""
    vocabulary = Vocabulary.from_tokenizer_json(
        tokenizer_file(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def encode_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each row to packed ``token_ids``, with checksums of the ids and the decoded text."""
    vocabulary = Vocabulary.from_ranks(
        tokenizer_file(ENCODING_RANKS_FILE, tokenizer_dir)
    )
    return encode_documents(docs, vocabulary, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def encode_in_stored_order(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`encode_with_checksums` in storage order, adding each row's ``position``."""
    ordered = select_in_stored_order(docs, "doc_id", "text")
    keyed = ordered.select(struct("doc_id", "position").alias("doc_id"), "text")
    encoded = encode_with_checksums(keyed, tokenizer_dir)
    return encoded.select("doc_id.doc_id", *encoded.columns[1:], "doc_id.position")


def encoding_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums of both results."""
    docs = read_corpus_table(spark, data_dir)
    return encode_with_checksums(docs, tokenizer_dir).drop("token_ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a checksum of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanned = scan_secrets(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "spans", "found"
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def close_copy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity (>= 0.9) of three-word shingles."""
    docs = read_corpus_table(spark, data_dir)
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).clusters()


def exact_copy_groups(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates and report, for each document, which one of its group is kept.

    With ``index_dir``, also deduplicate against texts indexed there from other corpus directories.
    """
    with DigestIndex(spark, index_dir) as index:
        results = index.add(
            read_corpus_table(spark, data_dir), str(data_dir), N_INDEX_BATCHES
        )
    text_sha256 = lower(F.hex("digest")).alias("text_sha256")
    return results.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def fingerprint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents whose SimHash of four-word shingles differs in at most four bits."""
    join = SimHashJoin(
        read_corpus_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return join.clusters().withColumn(
        "fingerprint", fingerprint_to_hex(col("fingerprint"))
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score its links by frequency."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    docs = read_corpus_table(spark, data_dir)
    scored = (
        _build_default_aligner(spark, tokenizer_dir)
        .count_links(docs)
        .rate(docs, hash_groups)
    )
    return scored.select(
        *scored.drop("groups").columns, col("groups").alias("groups_sha256")
    )


def token_dictionary(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token id mappings between the two tokenizers, with their document frequencies."""
    docs = read_corpus_table(spark, data_dir)
    return _build_default_aligner(spark, tokenizer_dir).count_links(docs).table()


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 4
) -> DataFrame:
    """Whiten the embeddings and return one row per vector and leading component.

    Values are quantised to integers by rounding down to steps of 1/256. The fit uses the ``n``
    distinct vectors, so duplicates do not bias it; vectors that the fit cannot use are dropped.
    ``deviation`` is ``n`` squared times the squared distance to the mean, an exact integer that
    is null on 64-bit overflow.
    """
    quantised = transform(
        "embedding", lambda c: floor(c.cast("double") * QUANTISATION_STEPS)
    )
    finite = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite(col("embedding"))
    )
    vectors = finite.select("vec_id", quantised.alias("x"))
    x = col("x")
    distinct = checkpoint(vectors.select("x").distinct())
    whitener = fit_whitener(distinct, "x", n_components)

    entries = distinct.where(whitener.accepts(x)).select(posexplode("x"))
    sums = [
        total
        for _, total in sorted(entries.groupBy("pos").agg(try_sum("col")).collect())
    ]
    n = lit(whitener.n_rows).cast("long")
    component_index = col("place")
    deviation = exact_squared_deviation(x, whitener.n_rows, sums)
    return (
        vectors.select(
            "vec_id",
            deviation.alias("deviation"),
            whitener.whiten(x).alias("coordinates"),
        )
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("coordinates").alias("place", "whitened"),
        )
        .where(component_index.isNotNull())
        .select(
            "vec_id",
            (component_index + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            lookup_by_index(whitener.explained(), component_index, "double").alias(
                "explained"
            ),
            lit(whitener.identity_error(distinct, "x"))
            .cast("double")
            .alias("identity_error"),
        )
    )


def _build_default_aligner(spark: SparkSession, tokenizer_dir: str | None) -> Aligner:
    paths = (
        tokenizer_file(name, tokenizer_dir)
        for name in (COUNTING_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)
    )
    return Aligner(spark, TokenizerFiles.read(*paths))
