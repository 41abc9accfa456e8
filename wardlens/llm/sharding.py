"""Shard rows using consistent hashing with virtual nodes and bounded loads.

Each shard owns many virtual nodes on a hash ring. A row is assigned to the first node clockwise
from its key whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing
with Bounded Loads").

That algorithm is sequential, but all rows in the arc between two nodes probe the same nodes in the
same order. Assignment therefore runs on per-arc row counts, whose number is bounded by the
configuration alone, and a row's shard and slot follow from its rank within its arc. Ranks are
computed on the keys only, so full rows are shuffled once, regardless of width. Rows are processed
only with built-in SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from wardlens.functions.expressions import constant_literal
from wardlens.llm.groups import with_group_aggregates
from wardlens.operators.ranking import running_totals
from wardlens.runtime import checkpoint

VIRTUAL_NODES = 128
RUNS_TYPE = (
    "array<struct<alone:boolean,arc:int,first_rank:long,shard:int,first_slot:long>>"
)


class VirtualNode(NamedTuple):
    """A node on the hash ring. Its index in the sorted ring identifies the arc that ends at it."""

    position: int
    replica: int
    shard: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str | Column = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the consecutive row index within that shard.

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. With zero slack,
    shard sizes differ by at most one row; with more, fewer rows move when a shard is added.

    Rows with the same ``key`` share a ring position and are assigned before rows with unique keys,
    so they are co-located unless such groups alone fill a shard. In that case the cap takes
    precedence and the rest of the group overflows clockwise. Null is treated as a regular key. Ties
    are broken by ``doc_id``, and each duplicate row gets its own slot. Existing ``shard`` and
    ``slot`` columns are replaced; all others are preserved. Load is measured in rows, regardless of
    text length. Empty input returns an empty DataFrame.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be positive, and slack not negative"
        )
    spark = df.sparkSession
    ring = build_hash_ring(spark, n_shards, virtual_nodes)
    hashed_df = checkpoint(
        df.select(
            struct("*").alias("row"),
            "doc_id",
            xxhash64(key).alias("position"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    keys_df = hashed_df.drop("row")
    arc_keys_df = with_group_aggregates(
        keys_df, ["position"], "serial", copies=(F.sum, lit(1))
    ).select(
        *keys_df.columns,
        (col("copies") == 1).alias("alone"),
        _find_arc(col("position"), ring).alias("arc"),
        lit(1).alias("n"),
    )
    ranked_df = running_totals(
        arc_keys_df, ["alone", "arc"], ["position", "doc_id", "serial"], ["n"]
    )

    counts = {
        (is_unique, arc): n
        for is_unique, arc, n in ranked_df.groupBy("alone", "arc").count().collect()
    }
    runs = list(
        _assign_arcs_to_shards(
            ring, counts, shard_capacities(sum(counts.values()), n_shards, slack)
        )
    )
    routes_df = (
        spark.range(1)
        .select(inline(constant_literal(runs, RUNS_TYPE)))
        .groupBy("alone", "arc")
        .agg(collect_list(struct("first_rank", "shard", "first_slot")).alias("runs"))
    )
    rank = col("n_before")
    run = array_max(F.filter("runs", lambda candidate: candidate["first_rank"] <= rank))
    # The routing table is safe to broadcast: it has at most two rows per virtual node.
    assignments_df = ranked_df.join(broadcast(routes_df), ["alone", "arc"]).select(
        "serial",
        run["shard"].alias("shard"),
        (run["first_slot"] + rank - run["first_rank"]).alias("slot"),
    )
    passthrough_cols = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return hashed_df.join(assignments_df, "serial").select(
        *passthrough_cols, "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to new ``shard=N`` partitions. Files read in name order give rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. A shard's positions are independent of ``n_shards``."""
    shard = floor(col("id") / virtual_nodes)
    replica = col("id") % virtual_nodes
    nodes_df = spark.range(n_shards * virtual_nodes).select(
        xxhash64(shard, replica), replica, shard
    )
    return sorted(map(VirtualNode._make, nodes_df.collect()))


def shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _find_arc(position: Column, ring: Sequence[VirtualNode]) -> Column:
    """Binary search the ring for the index of the first virtual node at or after ``position``."""
    node_positions = constant_literal([node.position for node in ring], "array<long>")
    steps = lit([1 << bit for bit in reversed(range(len(ring).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(node_positions, index + step - 1) < position, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance) % len(ring)


def _assign_arcs_to_shards(
    ring: Sequence[VirtualNode],
    counts: Mapping[tuple[bool, int], int],
    capacities: Sequence[int],
) -> Iterator[dict]:
    """Assign each arc's rows clockwise, yielding each contiguous run of rows assigned to one shard.

    Arcs are processed round-robin by replica, so shards fill evenly and the processing order stays
    stable when a shard is added.
    """
    loads = [0] * len(capacities)
    ordered_arcs = sorted(
        (is_unique, ring[arc].replica, ring[arc].shard, arc)
        for is_unique, arc in counts
    )
    for is_unique, _, _, arc in ordered_arcs:
        n_assigned, node_index = 0, arc
        while n_assigned < counts[is_unique, arc]:
            shard = ring[node_index % len(ring)].shard
            if run_length := min(
                counts[is_unique, arc] - n_assigned, capacities[shard] - loads[shard]
            ):
                run_start = {
                    "first_rank": n_assigned,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                yield {"alone": is_unique, "arc": arc, **run_start}
                n_assigned += run_length
                loads[shard] += run_length
            node_index += 1
