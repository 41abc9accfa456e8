"""Exact Jaccard similarity self-join of documents on their word shingles.

Identical shingle sets are deduplicated before the join. Distinct sets form a candidate pair if they
share a prefix signature and pass two cheap bounds. Every candidate is verified on the actual sets.

Clustering does not need every pair in a group of near-duplicates. Each set is first verified
against the centre of its largest bucket. After that, only sets in *different* clusters are
compared, exhaustively and in tiles of bounded size. No link that could merge clusters is missed.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardlens.llm.components import find_connected_components
from wardlens.llm.groups import row_key, lookup_rows_by_key, with_group_aggregates
from wardlens.llm.prefixes import compute_signatures
from wardlens.llm.shingles import map_shingle_sets
from wardlens.operators.ranking import top_n_per_group
from wardlens.runtime import broadcast_if_small, checkpoint

PARITY_WORDS = 8
TILE_SIDE = 512
# Another pass against bucket centres is only worthwhile above this many comparisons per posting.
COMPARISONS_PER_POSTING = 32
SHINGLE_SET_SCHEMA = """size long, digest binary, shared binary, parity array<long>,
    postings array<struct<signature:long,reach:long>>"""


class JaccardJoin:
    """Links ``(doc_id, text)`` rows whose shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle; a null or blank text has no shingles and matches
    nothing. Shingles are compared by 64-bit hash. Each row is a separate document, so duplicate
    rows match each other, and a null ``doc_id`` sorts last. Other columns are ignored, and empty
    input produces empty results. Each text is shingled in full within one task, regardless of
    length.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Need at least one word per shingle and 0 < threshold <= 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        build_row = partial(_build_set_row, threshold=self._threshold)
        self._sets = checkpoint(
            map_shingle_sets(docs, shingle_words, build_row, SHINGLE_SET_SCHEMA)
        )
        self._linkable = self._sets.where("digest IS NOT NULL")

    def clusters(self) -> DataFrame:
        """Assign each row to a connected component of near-duplicates.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept``.
        ``component_id`` is the smallest ``doc_id`` in the component. ``kept`` flags exactly one
        row with that ID per component.
        """
        return self._clustered().drop("row_key")

    def representatives(self) -> DataFrame:
        """Return the input rows that :meth:`clusters` flags as kept, with columns unchanged."""
        retained_keys = self._clustered().where("kept").select("row_key")
        return lookup_rows_by_key(self._docs, retained_keys, row_key("text"))

    def links(self) -> DataFrame:
        """Return every pair of distinct sets that meets the similarity threshold.

        The columns are ``doc_id``, ``other_id``, ``n_common`` and ``n_union``. Each set is
        identified by its smallest ``doc_id``. Unlike clustering, both the cost and the output size
        are quadratic in the size of a near-duplicate group.
        """
        set_ids = self._members().where("node = set_node").select("node", "set_id")
        id_cols = col("set_id"), col("other_set_id")
        return (
            self._all_links()
            .join(set_ids, "node")
            .join(set_ids.toDF("other", "other_set_id"), "other")
            .select(least(*id_cols), greatest(*id_cols), "n_common", "n_union")
            .toDF("doc_id", "other_id", "n_common", "n_union")
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``set_id`` (its ID in :meth:`links`) and ``n_links``."""
        members = checkpoint(self._members())
        links = self._all_links().select("node", "other")
        weights = members.where("node = set_node").select(
            col("node").alias("other"), "copies"
        )
        neighbour_counts = (
            links.union(links.select("other", "node"))
            .join(weights, "other")
            .groupBy(col("node").alias("set_node"))
            .agg(F.sum("copies").alias("partners"))
        )
        n_links = col("copies") - 1 + coalesce("partners", lit(0))
        linked = members.join(checkpoint(neighbour_counts), "set_node", "left")
        singletons = self._sets.where("digest IS NULL").select("row_key.doc_id")
        return linked.select(
            "row_key.doc_id", "set_id", n_links.alias("n_links")
        ).union(singletons.select("doc_id", "doc_id", lit(0)))

    def _members(self) -> DataFrame:
        """Return the linkable rows, each with the representative node of its shingle set."""
        return with_group_aggregates(
            self._linkable.select("row_key", "node", "size", "digest"),
            ["digest"],
            "node",
            set_node=(F.min, "node"),
            set_id=(F.min, "row_key.doc_id"),
            copies=(F.sum, lit(1)),
        )

    def _clustered(self) -> DataFrame:
        components = self._spanning_stars().withColumnRenamed("node", "set_node")
        members = self._members().join(components, "set_node", "left")
        cluster = coalesce("root", "set_node").alias("cluster")
        sort_key = struct(isnull("row_key.doc_id"), "row_key", "node")
        linked = with_group_aggregates(
            checkpoint(members.select("row_key", "node", "size", cluster)),
            ["cluster"],
            "node",
            first=(F.min, sort_key),
            component_size=(F.sum, lit(1)),
        ).drop("cluster")
        singletons = self._sets.where("digest IS NULL").select(
            "row_key", "node", "size", sort_key, lit(1)
        )
        return linked.union(singletons).select(
            "row_key.doc_id",
            col("size").alias("n_shingles"),
            col("first.row_key.doc_id").alias("component_id"),
            "component_size",
            (col("node") == col("first.node")).alias("kept"),
            "row_key",
        )

    def _postings(self) -> DataFrame:
        """Build signature postings for the distinct sets, pruning those no other set can match."""
        distinct_sets = top_n_per_group(
            self._linkable.drop("shared"), ["digest"], ["node"]
        )
        postings = distinct_sets.select("node", "size", inline("postings"))
        with_stats = _with_bucket_centres(postings, smallest=(F.min, "size"))
        can_match = self._suffices(col("reach"), col("size") + col("smallest"))
        return checkpoint(
            with_stats.where((col("n_sets") > 1) & can_match).drop("smallest")
        )

    def _spanning_stars(self) -> DataFrame:
        """Return the similarity graph's connected components as ``(node, root)`` star edges."""
        postings = self._postings()
        components = find_connected_components(
            self._verified(self._central_pairs(postings)).transform(_links_to_edges)
        )
        prev_comparisons = None
        while True:
            postings = checkpoint(_filter_multi_cluster_buckets(postings, components))
            n_postings, comparisons = postings.agg(
                count("*"), F.sum("n_outside")
            ).first()
            if not n_postings:
                return components
            is_stalled = (
                prev_comparisons is not None and comparisons > 0.75 * prev_comparisons
            )
            is_final_pass = (
                is_stalled or comparisons <= COMPARISONS_PER_POSTING * n_postings
            )
            if is_final_pass:
                pairs = self._tiled_pairs(postings)
            else:
                pairs = self._central_pairs(
                    _with_bucket_centres(postings.where("outside").drop("n_sets"))
                )
            components = find_connected_components(
                components.union(self._verified(pairs).transform(_links_to_edges))
            )
            if is_final_pass:
                return components
            prev_comparisons = comparisons

    def _all_links(self) -> DataFrame:
        singleton_cols = {
            "cluster": col("node"),
            "outside": lit(True),
            "n_outside": col("n_sets"),
        }
        return checkpoint(
            self._verified(
                self._tiled_pairs(self._postings().withColumns(singleton_cols))
            )
        )

    def _central_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each set with the centre of its largest bucket where a match is possible."""
        centre = col("centre")
        max_overlap = least("reach", centre["reach"])
        return (
            postings.where(col("node") != centre["node"])
            .where(self._suffices(max_overlap, col("size") + centre["size"]))
            .groupBy("node")
            .agg(F.max(struct("n_sets", "centre"))["centre"]["node"].alias("other"))
        )

    def _tiled_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate all cross-cluster candidate pairs with a tiled self-join.

        At least one set in each pair is outside the bucket's largest cluster.
        """

        def count_tiles(count_col: str) -> Column:
            return ceil(col(count_col) / TILE_SIDE)

        def assign_tiles(
            rows: DataFrame, alias: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            return rows.select(
                "signature",
                pmod(xxhash64("node"), count_tiles(count_col)).alias(
                    f"{count_col}_tile"
                ),
                explode(sequence(lit(0), count_tiles(other_count_col) - 1)).alias(
                    f"{other_count_col}_tile"
                ),
                struct("node", "cluster", "outside", "size", "reach", "parity").alias(
                    alias
                ),
            )

        postings = postings.join(self._linkable.select("node", "parity"), "node")
        a, b = col("a"), col("b")
        total_size = a["size"] + b["size"]
        # Each differing parity bit implies at least one shingle in the symmetric difference.
        hamming_distance = sum(
            bit_count(a["parity"][word].bitwiseXOR(b["parity"][word]))
            for word in range(PARITY_WORDS)
        )
        return (
            assign_tiles(postings.where("outside"), "a", "n_outside", "n_sets")
            .join(
                assign_tiles(postings, "b", "n_sets", "n_outside"),
                ["signature", "n_outside_tile", "n_sets_tile"],
            )
            .where(~b["outside"] | (a["cluster"] < b["cluster"]))
            .where(self._suffices(least(a["reach"], b["reach"]), total_size))
            .where(self._suffices(total_size - hamming_distance, 2 * total_size))
            .select(greatest(a["node"], b["node"]), least(a["node"], b["node"]))
            .toDF("node", "other")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Keep ``(node, other)`` pairs that meet the threshold; add ``n_common``, ``n_union``."""
        pairs = checkpoint(pairs)
        candidate_nodes = pairs.select(
            explode(array("node", "other")).alias("node")
        ).distinct()
        sets = self._linkable.select("node", "size", "shared").join(
            broadcast_if_small(candidate_nodes), "node", "left_semi"
        )
        overlaps = (
            pairs.join(sets, "node")
            .join(sets.toDF("other", "other_size", "other_shared"), "other")
            .selectExpr(
                "node", "other", "size + other_size AS sizes", "shared", "other_shared"
            )
            .mapInArrow(
                partial(map, _count_common_shingles),
                "node long, other long, sizes long, n_common long",
            )
        )
        links = overlaps.where(self._suffices(col("n_common"), col("sizes")))
        return links.selectExpr(
            "node", "other", "n_common", "sizes - n_common AS n_union"
        )

    def _suffices(self, n_common: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return n_common * denominator >= (total_size - n_common) * numerator


def _build_set_row(hashes: np.ndarray, grades: np.ndarray, threshold: Fraction) -> dict:
    """Build the row for a shingle set. Only the size is stored if it cannot match any set."""
    postings = compute_signatures(hashes, grades, threshold)
    if not postings:
        return {"size": len(hashes)}
    n_bits = 64 * PARITY_WORDS
    counts_per_bit = np.bincount((hashes % n_bits).astype(np.intp), minlength=n_bits)
    return {
        "size": len(hashes),
        "digest": xxhash.xxh3_128_digest(hashes),
        "shared": hashes[grades > 0].tobytes(),
        "parity": np.packbits(counts_per_bit & 1).view(np.int64),
        "postings": list(postings.items()),
    }


def _count_common_shingles(pairs: pa.RecordBatch) -> pa.RecordBatch:
    def count_intersection(*sets: pa.Scalar) -> int:
        merged = np.concatenate(
            [np.frombuffer(hashes.as_buffer(), np.uint64) for hashes in sets]
        )
        merged.sort(kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1])

    n_common = pa.array(
        map(count_intersection, pairs["shared"], pairs["other_shared"]), pa.int64()
    )
    return pairs.select(["node", "other", "sizes"]).append_column("n_common", n_common)


def _with_bucket_centres(postings: DataFrame, **extra_aggs: tuple) -> DataFrame:
    """Add each bucket's ``n_sets`` and ``centre``, the set with the highest ``reach / size``.

    The centre has the smallest fraction of shingles that are rarer than the signature.
    """
    centre = struct(
        (col("reach") / col("size")).alias("share"), "node", "size", "reach"
    )
    return with_group_aggregates(
        postings,
        ["signature"],
        "node",
        n_sets=(F.sum, lit(1)),
        centre=(F.max, centre),
        **extra_aggs,
    )


def _filter_multi_cluster_buckets(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep postings in multi-cluster buckets, flagging those ``outside`` the largest cluster."""
    labelled = postings.join(components, "node", "left").select(
        "signature", "node", "size", "reach", coalesce("root", "node").alias("cluster")
    )
    buckets = (
        labelled.groupBy("signature", "cluster")
        .count()
        .groupBy("signature")
        .agg(
            F.sum("count").alias("n_sets"),
            F.max(struct("count", "cluster")).alias("largest"),
        )
        .withColumn("n_outside", col("n_sets") - col("largest.count"))
        .where("n_outside > 0")
    )
    filtered = labelled.join(broadcast_if_small(buckets), "signature")
    return filtered.withColumn("outside", expr("cluster != largest.cluster")).drop(
        "largest"
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select("node", col("other").alias("root"))
