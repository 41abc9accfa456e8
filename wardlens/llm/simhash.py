"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Texts are read once and never shuffled. Identical fingerprints are deduplicated into one point. The
top levels of each tree are built from a sample and partition the points into shards of bounded
size; a point near a boundary is also replicated to the neighbouring shards as a query point. Each
task builds the subtree for its own shard and streams the query points through it. Sampling affects
only load balancing: every pair within the distance threshold is found.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from wardlens.functions.arrow import to_vector
from wardlens.llm.batches import map_texts
from wardlens.llm.components import contract_blocks, find_connected_components
from wardlens.llm.groups import row_key, lookup_rows_by_key, with_group_aggregates
from wardlens.llm.vantage import (
    FINGERPRINT_BITS,
    EMPTY_POINTS,
    Node,
    ShardIndex,
    split_into_bands,
    build_tree,
    route_to_leaves,
)
from wardlens.operators.tasks import buffer_batches, map_partitions
from wardlens.runtime import checkpoint

Batches = Iterator[pa.RecordBatch]

SEED = 42
SPLIT_BYTES = 1 << 18
SHINGLES_AT_ONCE = 65_535
POINTS_PER_SHARD = 1 << 18
MIN_POINTS_PER_SHARD = 4096
# Per-tree limits. Together they cap the sample at 16 MB; larger inputs get larger shards instead.
MAX_SHARDS = 1 << 15
SAMPLES_PER_SHARD = 64
ROUTED_AT_ONCE = 1 << 18
EDGE_SCHEMA = "node long, root long"


class SimHashJoin:
    """Matches ``(doc_id, text)`` rows whose fingerprints differ in at most ``max_distance`` bits.

    See :func:`simhash` for the fingerprint definition. Null texts and texts without words have
    fingerprint zero and are matched normally. Texts are never truncated, and are tokenized one
    slice at a time. Each row is a separate document, so duplicate rows match each other, and a null
    ``doc_id`` sorts last. Other columns do not affect matching. Empty input returns empty results.

    ``n_bands`` is the number of trees, by default enough to keep each search radius at most one.
    ``shard_points`` is the target number of distinct fingerprints per task. Neither affects results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        max_distance: int = 3,
        n_bands: int | None = None,
        shard_points: int = POINTS_PER_SHARD,
    ) -> None:
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        self._docs, self._width = docs, shingle_words
        self._max_distance = max_distance
        self._shard_points = shard_points
        self._n_bands = n_bands or max_distance // 2 + 1

    def fingerprints(self) -> DataFrame:
        """Return each row's ``doc_id`` and its ``fingerprint`` as a signed 64-bit integer."""
        return self._rows.select("row_key.doc_id", "fingerprint")

    def links(self) -> DataFrame:
        """Return ``fingerprint``, ``other`` and ``distance`` per matching pair of distinct fingerprints.

        Each pair appears once. Use :meth:`fingerprints` to map them back to documents.
        """
        return self._search.pairs()

    def clusters(self) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``component_size`` and ``kept``.

        ``component_id`` is the smallest ``doc_id`` in the connected component. ``kept`` is true for
        exactly one of the component's rows with that ID.
        """
        return self._members.drop("row_key")

    def representatives(self) -> DataFrame:
        """Return the representative row of each component, with all its columns unchanged."""
        return lookup_rows_by_key(
            self._docs, self._members.where("kept").select("row_key"), row_key("text")
        )

    @cached_property
    def _rows(self) -> DataFrame:
        width = self._width

        def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
            fingerprints = (
                simhash(text.as_py(), width) for text in texts.cast(pa.large_binary())
            )
            return [pa.array(fingerprints, pa.int64())]

        keyed_df = self._docs.select(row_key("text").alias("doc_id"), "text")
        hashed_df = map_texts(keyed_df, compute_fingerprints, "fingerprint long").toDF(
            "row_key", "fingerprint"
        )
        return checkpoint(hashed_df.withColumn("serial", monotonically_increasing_id()))

    @cached_property
    def _points(self) -> DataFrame:
        sort_key = struct(
            isnull("row_key.doc_id").alias("unnamed"), "row_key", "serial"
        )
        aggregates = F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        return checkpoint(self._rows.groupBy("fingerprint").agg(*aggregates))

    @cached_property
    def _search(self) -> HammingSearch:
        return HammingSearch(
            self._points, self._max_distance, self._n_bands, self._shard_points
        )

    @cached_property
    def _members(self) -> DataFrame:
        roots_df = self._search.stars().withColumnRenamed("node", "fingerprint")
        joined_df = self._points.join(roots_df, "fingerprint", "left")
        components_df = with_group_aggregates(
            joined_df.withColumn("root", coalesce("root", "fingerprint")),
            ["root"],
            "fingerprint",
            leader=(F.min, "first"),
            component_size=(F.sum, "n_rows"),
        ).select("fingerprint", "leader", "component_size")
        count_agg = (F.sum, lit(1))
        members_df = with_group_aggregates(
            self._rows, ["fingerprint"], "serial", components_df, copies=count_agg
        )
        return members_df.select(
            "row_key.doc_id",
            "fingerprint",
            col("leader.row_key.doc_id").alias("component_id"),
            "component_size",
            (col("serial") == col("leader.serial")).alias("kept"),
            "row_key",
        )


class HammingSearch:
    """Hamming distance search over the distinct ``fingerprint`` values of a materialized DataFrame."""

    def __init__(
        self,
        points: DataFrame,
        max_distance: int,
        n_bands: int,
        shard_points: int = POINTS_PER_SHARD,
    ) -> None:
        self._points = points.select("fingerprint")
        self._max_distance = max_distance
        self._bands = split_into_bands(max_distance, n_bands)
        (full_band,) = split_into_bands(max_distance, 1)
        sample = self._sample(shard_points)
        self._trees: list[Node | int] = []
        self._ends = [0]
        for band in self._bands:
            shard_ids = count(self._ends[-1])
            self._trees.append(
                build_tree(sample, [band, full_band], SAMPLES_PER_SHARD, shard_ids)
            )
            self._ends.append(next(shard_ids))

    def placements(self) -> DataFrame:
        """Return each ``fingerprint`` routed to each ``shard``; ``visiting`` marks query points."""
        trees = self._trees

        def route_to_shards(batches: Batches) -> Batches:
            for block in buffer_batches(batches, ROUTED_AT_ONCE):
                points = _to_uint64(pa.concat_batches(block)["fingerprint"])
                leaves = (
                    leaf for tree in trees for leaf in route_to_leaves(tree, points)
                )
                for shard, local_points, query_points in leaves:
                    fingerprints = np.concatenate([local_points, query_points]).view(
                        np.int64
                    )
                    yield pa.record_batch(
                        {
                            "shard": np.full(len(fingerprints), shard, np.int32),
                            "fingerprint": fingerprints,
                            "visiting": np.arange(len(fingerprints))
                            >= len(local_points),
                        }
                    )

        return map_partitions(
            self._points,
            route_to_shards,
            "shard int, fingerprint long, visiting boolean",
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair once, as ``fingerprint`` (the smaller), ``other`` and ``distance``."""
        return self._edges(lambda edges: edges).select(
            least("node", "root").alias("fingerprint"),
            greatest("node", "root").alias("other"),
            expr("bit_count(node ^ root) AS distance"),
        )

    def stars(self) -> DataFrame:
        """Return connected components as ``(node, root)`` star edges. No task emits all pairs."""
        return find_connected_components(self._edges(contract_blocks))

    def _sample(self, shard_points: int) -> np.ndarray:
        n_points = self._points.count()
        parallelism = self._points.sparkSession.sparkContext.defaultParallelism
        required_shards = math.ceil(n_points / shard_points)
        n_shards = min(
            max(required_shards, min(parallelism, n_points // MIN_POINTS_PER_SHARD)),
            MAX_SHARDS,
        )
        if n_shards <= 1:
            return EMPTY_POINTS
        sample_hash = pmod(xxhash64("fingerprint"), lit(n_points))
        sample_df = self._points.where(sample_hash < n_shards * SAMPLES_PER_SHARD)
        return np.sort(_to_uint64(sample_df.toArrow()["fingerprint"]))

    def _edges(self, postprocess: Callable[[Batches], Batches]) -> DataFrame:
        bands = self._bands
        shard_offsets = self._ends
        max_distance = self._max_distance

        def search_shard(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            index = None
            # Local points sort first, so the first block with enough query points has all local points.
            for block in buffer_batches(
                batches, ROUTED_AT_ONCE, lambda b: b["visiting"].true_count
            ):
                rows = pa.concat_batches(block)
                points = _to_uint64(rows["fingerprint"])
                is_query = to_vector(rows["visiting"])
                if index is None:
                    band_id = bisect_right(shard_offsets, rows["shard"][0].as_py()) - 1
                    index = ShardIndex(points[~is_query], bands, band_id, max_distance)
                    yield from index.own_pairs()
                yield from index.pairs_with(points[is_query])

        def build_edges(batches: Batches) -> Batches:
            return postprocess(
                pa.record_batch(
                    {"node": left.view(np.int64), "root": right.view(np.int64)}
                )
                for left, right in search_shard(batches)
                if len(left)
            )

        sharded_df = self.placements().repartitionById(shard_offsets[-1], "shard")
        return map_partitions(
            sharded_df.sortWithinPartitions("visiting"), build_edges, EDGE_SCHEMA
        )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and ASCII letters are lowercased. Each shingle is its
    words joined by spaces, weighted by its number of occurrences. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    shingles = chain.from_iterable(_shingles_by_slice(text, shingle_words))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def _shingles_by_slice(text: bytes, width: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles per slice, splitting at word boundaries and carrying over incomplete shingles."""
    words, is_short = [], True
    for match in re.finditer(rb"(?s).{1,%d}\S*" % SPLIT_BYTES, text):
        words = words[max(len(words) - width + 1, 0) :] + match[0].lower().split()
        is_short &= len(words) < width
        yield zip(*(islice(words, offset, None) for offset in range(width)))
    if words and is_short:
        yield [words]


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_vector(fingerprints).view(np.uint64)
