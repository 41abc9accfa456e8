"""Align the output of two tokenizers and count aligned token ID pairs across a corpus.

A text is split into *groups* at the byte offsets where both tokenizers end a token. Each A token is
*linked* to every B token in its group. Most groups are an exact match (``twin``): one token on each
side with identical bytes, found through a lookup from A's IDs to B's. Exact matches are counted in
a dense vector indexed by A's IDs and summed with a tree reduction. Only the remaining
(``irregular``) pairs are shuffled, after pre-aggregation within each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    split,
    split_part,
    struct,
    transform,
    when,
    zeroifnull,
)

from wardlens.functions.arrow import to_matrix, to_vector
from wardlens.functions.expressions import lookup_by_index
from wardlens.llm.batches import map_texts, slice_text_batch
from wardlens.llm.columns import sanitise_utf8
from wardlens.llm.token_pairs import Alignment, TokenizerFiles, TokenizerPair
from wardlens.operators.tasks import reduce_batches
from wardlens.runtime import checkpoint

# A task buffers at most about twice this many distinct pairs before flushing them.
HELD_PAIRS = 1 << 20
# Maximum number of frequent pairs whose counts are broadcast, at 16 bytes per pair.
MAX_BROADCAST_PAIRS = 1 << 20

ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string"
PARTIAL_COUNTS_SCHEMA = "twin_counts array<long>, pairs array<long>, counts array<long>"


class Aligner:
    """Aligns ``(doc_id, text)`` rows using a byte-level BPE (A) and a SentencePiece model (B).

    Both tokenizers prepend a space and treat special token strings as ordinary text. A text has no
    tokens if it is null or empty, or if either tokenizer's output does not reproduce it. Texts are
    never truncated, so memory use is proportional to text length. Each row counts as a document,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input
    produces no rows and no counts.
    """

    def __init__(self, spark: SparkSession, files: TokenizerFiles) -> None:
        self.tokenizers = TokenizerPair(files)
        broadcast_state = spark.sparkContext.broadcast({"files": tuple(files)})

        def get_tokenizers() -> TokenizerPair:
            cache = broadcast_state.value
            if "tokenizers" not in cache:
                cache["tokenizers"] = TokenizerPair(TokenizerFiles(*cache["files"]))
            return cache["tokenizers"]

        self.in_worker = get_tokenizers

    def align(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` per row.

        ``groups`` lists the IDs in order, as in ``a1,a2|b1;a3|b2,b3``; see :func:`parse_groups`.
        """
        get_tokenizers = self.in_worker
        return map_texts(
            docs_df,
            lambda texts: _alignment_to_arrays(get_tokenizers().align(texts)),
            ALIGNMENT_SCHEMA,
        )

    def count_links(self, docs_df: DataFrame) -> LinkCounts:
        """Compute the document frequency of each linked token ID pair."""
        get_tokenizers = self.in_worker
        texts_df = docs_df.select(sanitise_utf8())
        partial_counts_df = checkpoint(
            texts_df.mapInArrow(
                lambda batches: _count_partition_links(get_tokenizers(), batches),
                PARTIAL_COUNTS_SCHEMA,
            )
        )
        exact_counts = reduce_batches(
            partial_counts_df.select("twin_counts"),
            lambda batch: to_matrix(batch[0]).sum(axis=0),
            np.add,
        )
        if exact_counts is None:
            exact_counts = np.zeros_like(self.tokenizers.twin)
        irregular_df = (
            partial_counts_df.select(inline(arrays_zip("pairs", "counts")))
            .groupBy(col("pairs").alias("pair"))
            .agg(F.sum("counts").alias("n_documents"))
        )
        return LinkCounts(self, exact_counts, checkpoint(irregular_df))


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of exact matches (indexed by A's IDs) and of all other linked pairs."""

    aligner: Aligner
    twin_counts: np.ndarray
    irregular: DataFrame

    def table(self) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``n_documents`` and ``is_best`` for each linked pair.

        Use this table to map embeddings or logits from one vocabulary to the other.
        ``is_best`` marks the most frequent pair for each ``a_id``, including ties.
        """
        tokenizers = self.aligner.tokenizers
        seen_ids = np.flatnonzero(self.twin_counts)
        pairs = seen_ids * tokenizers.stride + tokenizers.twin[seen_ids]
        exact_matches = pa.table(
            {"pair": pairs, "n_documents": self.twin_counts[seen_ids]}
        )
        return self.irregular.union(
            self.irregular.sparkSession.createDataFrame(exact_matches)
        ).select(
            self._a_id().alias("a_id"),
            (col("pair") % tokenizers.stride).cast("int").alias("b_id"),
            "n_documents",
            self._is_best(self._highest()).alias("is_best"),
        )

    def rate(
        self,
        docs_df: DataFrame,
        transform_groups: Callable[[Column], Column] = lambda groups: groups,
        broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Return the columns of :meth:`Aligner.align` plus ``n_best`` and ``count_sum``.

        ``n_best`` counts a row's ``is_best`` links, and ``count_sum`` sums the document frequencies
        of all its links. A pair missing from the counted corpus has count 0 and is never best.

        Texts are re-encoded because their links are several times larger than the texts themselves.
        Frequent pairs use a broadcast lookup. If there are more than ``broadcast_pairs`` pairs,
        only the rare ones are joined, which avoids join key skew. ``transform_groups`` can shrink
        the rows before that join.
        """
        spark = docs_df.sparkSession
        get_tokenizers = self.aligner.in_worker
        threshold = self._frequent_from(broadcast_pairs)
        max_counts = self._highest()
        frequent_table = (
            self.irregular.where(col("n_documents") >= threshold)
            .toArrow()
            .sort_by("pair")
        )
        # Append a sentinel larger than any pair to keep binary search results in bounds.
        lookup_arrays = (
            np.append(to_vector(column), np.iinfo(np.int64).max)
            for column in frequent_table
        )
        broadcast_counts = spark.sparkContext.broadcast(
            (self.twin_counts, max_counts, *lookup_arrays)
        )

        def score_texts(texts: pa.Array) -> list[pa.Array]:
            return _score_alignments(get_tokenizers(), texts, *broadcast_counts.value)

        columns = f"{ALIGNMENT_SCHEMA}, n_best long, count_sum long, rare array<struct<pair:long,n:long>>"
        scored_df = map_texts(docs_df, score_texts, columns)
        scored_df = scored_df.withColumn("groups", transform_groups(col("groups")))
        if threshold == 1:
            return scored_df.drop("rare")
        return self._with_rare_links(scored_df, threshold, max_counts)

    def _with_rare_links(
        self, scored_df: DataFrame, threshold: int, max_counts: np.ndarray
    ) -> DataFrame:
        scored_df = checkpoint(
            scored_df.withColumn("serial", monotonically_increasing_id())
        )
        rare_scores_df = (
            scored_df.select("serial", inline("rare"))
            .join(self.irregular.where(col("n_documents") < threshold), "pair")
            .groupBy("serial")
            .agg(
                F.sum(when(self._is_best(max_counts), col("n"))).alias("more_n_best"),
                F.sum(col("n") * col("n_documents")).alias("more_count_sum"),
            )
        )
        totals = {
            name: col(name) + zeroifnull(f"more_{name}")
            for name in ("n_best", "count_sum")
        }
        merged_df = (
            scored_df.drop("rare")
            .join(rare_scores_df, "serial", "left")
            .withColumns(totals)
        )
        return merged_df.drop(*rare_scores_df.columns)

    def _frequent_from(self, max_pairs: int) -> int:
        """Return the lowest power-of-two count reached by at most ``max_pairs`` irregular pairs."""
        n_bits = length(F.bin("n_documents"))
        for bits, bucket_size in sorted(
            self.irregular.groupBy(n_bits).count().collect(), reverse=True
        ):
            max_pairs -= bucket_size
            if max_pairs < 0:
                return 1 << bits
        return 1

    def _highest(self) -> np.ndarray:
        """Return the maximum pair count for each of A's token IDs."""
        irregular_max = (
            self.irregular.groupBy(self._a_id()).agg(F.max("n_documents")).toArrow()
        )
        max_counts = self.twin_counts.copy()
        np.maximum.at(max_counts, *map(to_vector, irregular_max))
        return max_counts

    def _a_id(self) -> Column:
        return expr(f"int(pair DIV {self.aligner.tokenizers.stride})")

    def _is_best(self, max_counts: np.ndarray) -> Column:
        return col("n_documents") == lookup_by_index(
            max_counts.tolist(), self._a_id(), "long"
        )


def parse_groups(groups: Column) -> Column:
    """Parse a ``groups`` string into an array of structs with token ID arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (split(split_part(group, lit("|"), lit(n)), ",") for n in (1, 2))
        return struct(
            a_ids.cast("array<int>").alias("a"), b_ids.cast("array<int>").alias("b")
        )

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _alignment_to_arrays(alignment: Alignment) -> list[pa.Array]:
    return [*map(pa.array, alignment.sizes()), alignment.notation()]


def _count_partition_links(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's link counts as one row, or as several if the pair buffer fills up."""
    exact_counts, buffer = np.zeros_like(tokenizers.twin), []
    for chunk in (chunk for batch in batches for chunk in slice_text_batch(batch)):
        alignment = tokenizers.align(chunk["text"])
        doc_idx, pairs, _ = alignment.uses(np.ones(len(alignment.pairs), bool))
        # An exact match inside a larger group is the same pair, so it shares the same counter.
        pair_doc_keys = np.sort(pairs * len(chunk) + doc_idx)
        distinct_keys = pair_doc_keys[np.diff(pair_doc_keys, prepend=-1) > 0]
        pairs, counts = np.unique(distinct_keys // len(chunk), return_counts=True)
        is_exact = tokenizers.is_twin(pairs)
        exact_counts[pairs[is_exact] // tokenizers.stride] += counts[is_exact]
        buffer.append(np.stack([pairs[~is_exact], counts[~is_exact]]))
        if sum(pair_counts.shape[1] for pair_counts in buffer[1:]) > HELD_PAIRS:
            buffer = [_merge_pair_counts(buffer)]
            if buffer[0].shape[1] > HELD_PAIRS:
                yield _build_counts_batch(exact_counts, buffer)
                exact_counts, buffer = np.zeros_like(exact_counts), []
    if buffer:
        yield _build_counts_batch(exact_counts, buffer)


def _merge_pair_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    pairs, counts = np.concatenate(partial_counts, axis=1)
    order = pairs.argsort(kind="stable")
    group_starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return np.stack(
        [pairs[order[group_starts]], np.add.reduceat(counts[order], group_starts)]
    )


def _build_counts_batch(
    exact_counts: np.ndarray, partial_counts: list[np.ndarray]
) -> pa.RecordBatch:
    columns = [
        pa.array([values], pa.list_(pa.int64()))
        for values in (exact_counts, *_merge_pair_counts(partial_counts))
    ]
    return pa.record_batch(columns, names=["twin_counts", "pairs", "counts"])


def _score_alignments(
    tokenizers: TokenizerPair,
    texts: pa.Array,
    exact_counts: np.ndarray,
    max_counts: np.ndarray,
    frequent_pairs: np.ndarray,
    frequent_counts: np.ndarray,
) -> list[pa.Array]:
    alignment = tokenizers.align(texts)
    pairs = alignment.pairs
    is_exact = tokenizers.is_twin(alignment.pairs)
    a_ids = pairs // tokenizers.stride
    lookup_idx = np.searchsorted(frequent_pairs, pairs[~is_exact])
    counts = exact_counts[a_ids]
    counts[~is_exact] = frequent_counts[lookup_idx] * (
        frequent_pairs[lookup_idx] == pairs[~is_exact]
    )
    is_best = (counts > 0) & (counts == max_counts[a_ids])
    rare_doc_idx, *rare_arrays = alignment.uses(~is_exact & (counts == 0))
    offsets = pa.array(
        np.searchsorted(rare_doc_idx, np.arange(len(texts) + 1)), pa.int32()
    )
    return [
        *_alignment_to_arrays(alignment),
        pa.array(alignment.sum_over_links(is_best)),
        pa.array(alignment.sum_over_links(counts)),
        pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(rare_arrays, ["pair", "n"])
        ),
    ]
