"""Connected components using local contraction and alternating large-star/small-star steps.

Each task first contracts the components within its own block of edges. Components that span blocks
are merged with the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond". It
never increases the edge count, and long paths shrink by a factor in each iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from wardlens.llm.groups import with_group_aggregates
from wardlens.operators.tasks import buffer_batches
from wardlens.runtime import checkpoint

BLOCK_EDGES = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce undirected ``(node, root)`` edges to one star per connected component.

    The result has exactly one row per non-root node, mapping it to the root of its component.
    """
    edges = checkpoint(edges)
    blocks = edges.coalesce(math.ceil((edges.count() + 1) / BLOCK_EDGES))
    edges = checkpoint(blocks.mapInArrow(contract_blocks, "node long, root long"))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a stream of ``(node, root)`` edges into stars, preserving connectivity.

    Small intermediate results are carried into the next block, so a dense component is reduced to
    one edge per non-root node.
    """
    stars = []
    for block in buffer_batches(batches, BLOCK_EDGES):
        stars = [
            _contract_local_edges(pa.concat_batches([*stars, *block])).cast(
                block[0].schema
            )
        ]
        if len(stars[0]) >= BLOCK_EDGES // 2:
            yield stars.pop()
    yield from stars


def _contract_local_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Contract a block into stars: hook each edge's larger root to the smaller, compress paths."""
    nodes, endpoints = np.unique(np.array(edges.columns), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    with_min = with_group_aggregates(
        symmetric_edges, ["root"], "node", lowest=(F.min, "node")
    )
    return with_min.where("node > root").select(
        "node", least("root", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, ["node"], "root", lowest=(F.min, "root"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return with_min.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", lit(True).alias("leaf")).union(
        edges.select("root", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("leaf").alias("leaf"), count("*").alias("degree")
    )
    return degrees.where("leaf AND degree > 1").isEmpty()
