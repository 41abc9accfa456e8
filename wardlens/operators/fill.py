"""Forward fill and backfill of missing values, for groups of any size.

A value is missing if it is null or NaN. A column may be a fixed-length array, whose elements are
filled independently. ``order`` is a non-null integer column that is unique within a group.

A small number of scalar columns is filled with window functions. For arrays and wide tables, Spark
shuffles the groups into buckets of bounded size and an Arrow UDF picks the source row for each
value, which is several times faster than hundreds of window expressions.

Groups too large for one task are split into blocks by ``order``. The first and last non-missing
values of each block are extracted as boundary rows, which are filled like any other rows. Each
block is then filled using its edges: the filled boundary rows just before and after it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from wardlens.functions.arrow import to_contiguous_array, to_vector
from wardlens.functions.expressions import constant_literal, quoted
from wardlens.operators.tasks import TASK_ID, group_by_task
from wardlens.runtime import checkpoint

# Groups with more rows than this are split into blocks of at most 2^10 rows.
LARGE_GROUP_ROWS = 16_384
BLOCK_BITS = 10

# Target rows per bucket. Buckets are made smaller if needed to use every core.
BUNDLE_ROWS = 16_384
MIN_BUCKET_ROWS = 1_000
MAX_BUCKETS_PER_TASK = 16

# Up to this many reduce tasks, Spark streams shuffle output to disk. Above it, each map task
# buffers all its rows in memory, where they take twenty times their size in Parquet.
STREAMED_SHUFFLE_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
STREAMED_SHUFFLE_TASKS = 200

MAX_LISTED_GROUPS = 10_000
MAX_WINDOWED_COLUMNS = 24

# Each block has four boundary rows: leading nulls, first values, last values, trailing nulls.
BOUNDARY_BITS = 2
BEFORE, FIRST, LAST, AFTER = REPORT_SLOTS = range(1 << BOUNDARY_BITS)


class FillSource(Enum):
    """The row a missing value is filled from: later (backfill) or earlier (forward fill)."""

    LATER = "the nearest later row"
    EARLIER = "the nearest earlier row"


class GroupSummary(NamedTuple):
    """An aggregation of the filled groups, used to avoid filling and shuffling unused values.

    ``needed`` is an aggregate that is false for groups with no output. ``of_rows`` aggregates
    filled rows. ``of_runs`` computes the same result from a bucket of whole, unfilled groups.
    """

    needed: Column
    of_rows: Callable[[DataFrame], DataFrame]
    of_runs: Callable[[SortedRuns], pa.Table]


def fill_within_groups(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    order: str,
    sources: Sequence[FillSource],
    *,
    summary: GroupSummary | None = None,
    ordered_like: DataFrame | None = None,
    long_group_rows: int = LARGE_GROUP_ROWS,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Fill missing values from rows with the same non-null ``key``, trying ``sources`` in order.

    If ``summary`` is given, return its result instead of the filled rows. Group sizes are computed
    up front; if ``df`` is expensive to compute, pass a DataFrame with roughly the same keys and
    order as ``ordered_like``.
    """
    spec = _FillSpec(tuple(columns), (key,), order, tuple(sources))
    sizing_df = df if ordered_like is None else ordered_like
    # Large groups are counted under their own key, and all small groups together under null.
    group_sizes = (
        sizing_df.groupBy(key)
        .agg(
            count("*").alias("n"),
            (summary.needed if summary else lit(True)).alias("needed"),
        )
        .groupBy(when(col("n") > long_group_rows, col(key)).alias("key"))
        .agg(F.sum("n").alias("n"), bool_or("needed").alias("needed"))
        .take(MAX_LISTED_GROUPS + 1)
    )

    def fill_blockwise(condition: Column) -> DataFrame:
        levels = _plan_levels(
            sizing_df.where(condition), spec, long_group_rows, block_bits
        )
        filled_df = _fill_by_blocks(df.where(condition), spec, levels)
        return summary.of_rows(filled_df) if summary else filled_df

    if len(group_sizes) > MAX_LISTED_GROUPS:
        return fill_blockwise(lit(True))
    large_keys = [group.key for group in group_sizes if group.key is not None]
    small_groups_df = df.where(~col(key).isin(large_keys)) if large_keys else df
    n_small_rows = sum(group.n for group in group_sizes if group.key is None)
    if summary:
        result_df = _summarise_whole_groups(
            small_groups_df, spec, n_small_rows, summary
        )
    else:
        result_df = _fill_whole_groups(small_groups_df, spec, n_small_rows)
    needed_keys = [
        group.key for group in group_sizes if group.key is not None and group.needed
    ]
    return (
        result_df.unionByName(fill_blockwise(col(key).isin(needed_keys)))
        if needed_keys
        else result_df
    )


def forward_fill_table(
    df: DataFrame,
    columns: Sequence[str],
    order: str,
    *,
    ordered_like: DataFrame | None = None,
    long_group_rows: int = MIN_BUCKET_ROWS,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Forward fill missing values across the whole table.

    The ``order`` values are scanned once up front to size the blocks. If ``df`` is expensive to
    compute, pass a DataFrame with the same values as ``ordered_like``.
    """
    spec = _FillSpec(tuple(columns), (), order, (FillSource.EARLIER,))
    sizing_df = df if ordered_like is None else ordered_like
    return _fill_by_blocks(
        df, spec, _plan_levels(sizing_df, spec, long_group_rows, block_bits)
    )


def backfill_then_forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    order: str,
    *,
    then: Callable[[pa.Table], pa.Table] = lambda rows: rows,
    long_group_rows: int = LARGE_GROUP_ROWS,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Backfill missing values within each group, then forward fill across the whole table.

    The rows are shuffled once, into blocks by ``order``, which must be unique. Each block selects
    its *anchor rows*: the last non-missing row for each column or array element, and the first and
    last row of each group that spans several blocks. Only the anchors go through both distributed
    fills, after which every block can be filled locally. There are few anchors as long as most
    groups' rows are close together in ``order``.

    ``key`` must not be null. ``then`` may filter or trim the filled rows within the same task.
    """
    ffill_spec = _FillSpec(tuple(columns), (), order, (FillSource.EARLIER,))
    schema = df.schema.toNullable()
    (n_rows, shift), *boundary_levels = _plan_levels(
        df, ffill_spec, long_group_rows, block_bits
    )
    order_col = col(order).cast("bigint")
    block = shiftright(order_col, shift)

    def build_group_runs(rows: pa.Table) -> SortedRuns:
        return SortedRuns(
            _with_block_id(rows.select(schema.names), order, shift),
            [key, "_block"],
            [order],
        )

    def extract_anchors(rows: pa.Table, group_bounds: pa.Table) -> pa.Table:
        by_block = SortedRuns(_with_block_id(rows, order, shift), ["_block"], [order])
        by_group = build_group_runs(rows)
        is_anchor = np.isin(to_vector(rows[order]), to_vector(group_bounds[order]))
        is_anchor[
            by_block.rows[np.append(by_block.ends, by_block.last_values(columns))]
        ] = True
        positions = np.flatnonzero(is_anchor[by_group.rows])
        return by_group.filled(columns, [FillSource.LATER], positions).select(
            schema.names
        )

    def fill_bucket(rows: pa.Table, updates: pa.Table) -> pa.Table:
        is_edge = to_vector(updates[key].is_null())
        anchors = updates.filter(~is_edge)
        edges = updates.filter(is_edge).select([order, *columns])
        non_anchors = rows.filter(
            ~np.isin(to_vector(rows[order]), to_vector(anchors[order]))
        )
        by_group = build_group_runs(
            pa.concat_tables([non_anchors, anchors], promote_options="permissive")
        )
        backfilled = by_group.filled(
            columns, [FillSource.LATER], np.arange(len(rows))
        ).select(schema.names)
        return then(
            _fill_from_boundaries(backfilled, edges, ffill_spec, shift).select(
                schema.names
            )
        )

    bounds_df = checkpoint(_group_bounds_per_block(df, key, order, block))
    blocks = _group_into_buckets(df, [block], n_rows)
    bounds_by_block = _group_into_buckets(bounds_df.select(order), [block], n_rows)
    anchors_df = blocks.cogroup(bounds_by_block).applyInArrow(extract_anchors, schema)
    sizing_kwargs = {
        "ordered_like": bounds_df,
        "long_group_rows": long_group_rows,
        "block_bits": block_bits,
    }
    anchors_df = fill_within_groups(
        anchors_df, columns, key, order, [FillSource.LATER], **sizing_kwargs
    )
    anchors_by_block = _group_into_buckets(anchors_df, [block], n_rows)
    edges_df = _edges(
        anchors_by_block,
        schema,
        ffill_spec,
        shift,
        boundary_levels or [_BlockLevel(0, block_bits)],
    )
    updates_df = anchors_df.withColumn("_of", block).unionByName(
        edges_df.withColumn("_of", shiftright(order_col, BOUNDARY_BITS)),
        allowMissingColumns=True,
    )
    return blocks.cogroup(
        _group_into_buckets(updates_df, ["_of"], n_rows)
    ).applyInArrow(fill_bucket, schema)


def bucket_and_task_counts(spark: SparkSession, n_rows: int) -> tuple[int, int]:
    """Return the number of buckets and tasks for shuffling about ``n_rows`` wide rows.

    A task processes several buckets if that lets Spark use the bypass merge shuffle.
    """
    sc = spark.sparkContext
    n_cores = sc.defaultParallelism
    n_buckets = max(
        math.ceil(n_rows / BUNDLE_ROWS), min(n_cores, n_rows // MIN_BUCKET_ROWS), 1
    )
    bypass_threshold = int(
        sc.getConf().get(STREAMED_SHUFFLE_SETTING, str(STREAMED_SHUFFLE_TASKS))
    )
    buckets_per_task = min(
        math.ceil(n_buckets / max(bypass_threshold, n_cores)), MAX_BUCKETS_PER_TASK
    )
    return n_buckets, math.ceil(n_buckets / buckets_per_task)


def _group_bounds_per_block(
    df: DataFrame, key: str, order: str, block: Column
) -> DataFrame:
    """Return the min and max ``order`` per block for each group that spans several blocks."""
    bounds_df = df.groupBy(key, block).agg(
        array(F.min(order), F.max(order)).alias("_ends")
    )
    multi_block_df = bounds_df.groupBy(key).count().where("count > 1")
    return bounds_df.join(multi_block_df, key).select(
        key, explode(array_distinct("_ends")).alias(order)
    )


@dataclass(frozen=True)
class _FillSpec:
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    order: str
    donors: tuple[FillSource, ...]


class _BlockLevel(NamedTuple):
    """A level's row count and the number of low bits of ``order`` that vary within a block."""

    n_rows: int
    shift: int


def _plan_levels(
    df: DataFrame, spec: _FillSpec, long_group_rows: int, block_bits: int
) -> list[_BlockLevel]:
    """Plan blocks for the rows, then recursively for their boundary rows, until no group is large.

    If ``order`` is sparse, blocks are widened as far as the row limit per block allows.
    """
    shifts = [*range(block_bits, 63, block_bits - BOUNDARY_BITS), 63]
    shift_stats_df = (
        df.groupBy(*spec.keys, shiftright(spec.order, block_bits))
        .agg(count("*").alias("n"), F.min(spec.order).alias("low"))
        .withColumn("shift", explode(constant_literal(shifts, "array<int>")))
        .groupBy("shift", *spec.keys, expr("shiftright(bigint(low), shift)"))
        .agg(F.sum("n").alias("n"))
        .groupBy("shift")
        .agg(
            count("*").alias("blocks"),
            F.max("n").alias("largest"),
            F.sum("n").alias("n"),
        )
    )
    shift_stats = sorted(shift_stats_df.collect())
    if not shift_stats or shift_stats[0].n <= long_group_rows:
        return [_BlockLevel(shift_stats[0].n if shift_stats else 0, block_bits)]
    widest = max(stats for stats in shift_stats if stats.largest <= 1 << block_bits)
    levels = [_BlockLevel(widest.n, widest.shift)]
    for stats in shift_stats[shift_stats.index(widest) :]:
        levels.append(_BlockLevel(len(REPORT_SLOTS) * stats.blocks, block_bits))
        # At the last shift a group has at most two blocks, which bounds its block count here.
        if (
            len(REPORT_SLOTS) * (stats.blocks - shift_stats[-1].blocks + 2)
            <= long_group_rows
        ):
            break
    return levels


def _group_into_buckets(
    df: DataFrame, together: Sequence[str | Column], n_rows: int
) -> GroupedData:
    """Hash-partition about ``n_rows`` rows into buckets by the ``together`` columns."""
    n_buckets, n_tasks = bucket_and_task_counts(df.sparkSession, n_rows)
    bucket_id = pmod(xxhash64(lit(0), *together), lit(n_buckets)).cast("int")
    return group_by_task(df.withColumn(TASK_ID, bucket_id), n_tasks)


def _fill_whole_groups(df: DataFrame, spec: _FillSpec, n_rows: int) -> DataFrame:
    has_array = any(
        isinstance(df.schema[name].dataType, ArrayType) for name in spec.columns
    )
    if spec.keys and not has_array and len(spec.columns) <= MAX_WINDOWED_COLUMNS:
        return _fill_by_windows(df, spec)

    def fill_bucket(bucket: pa.Table) -> pa.Table:
        runs = SortedRuns(bucket.drop_columns(TASK_ID), spec.keys, [spec.order])
        return runs.filled(spec.columns, spec.donors, np.arange(len(bucket)))

    return _group_into_buckets(df, spec.keys, n_rows).applyInArrow(
        fill_bucket, df.schema.toNullable()
    )


def _summarise_whole_groups(
    df: DataFrame, spec: _FillSpec, n_rows: int, summary: GroupSummary
) -> DataFrame:
    schema = summary.of_rows(df).schema.toNullable()
    summarise_runs = summary.of_runs

    def summarise_bucket(bucket: pa.Table) -> pa.Table:
        runs = SortedRuns(bucket.drop_columns(TASK_ID), spec.keys, [spec.order])
        return summarise_runs(runs).select(schema.names)

    return _group_into_buckets(df, spec.keys, n_rows).applyInArrow(
        summarise_bucket, schema
    )


def _fill_by_windows(df: DataFrame, spec: _FillSpec) -> DataFrame:
    # Backfill by reversing the sort: an unbounded preceding frame is linear in the group size,
    # while an unbounded following frame is quadratic.
    sort_orders = {
        FillSource.LATER: desc(spec.order),
        FillSource.EARLIER: asc(spec.order),
    }
    running_window = Window.partitionBy(*spec.keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    windows = [running_window.orderBy(sort_orders[source]) for source in spec.donors]
    filled_columns = {}
    for name in spec.columns:
        may_be_nan = isinstance(df.schema[name].dataType, FloatType | DoubleType)
        value = expr(f"nanvl({quoted(name)}, NULL)" if may_be_nan else quoted(name))
        filled_columns[name] = coalesce(
            *map(last(value, ignorenulls=True).over, windows)
        )
    return df.withColumns(filled_columns)


def _fill_by_blocks(
    df: DataFrame, spec: _FillSpec, levels: Sequence[_BlockLevel]
) -> DataFrame:
    (n_rows, shift), *boundary_levels = levels
    if not boundary_levels:
        return _fill_whole_groups(df, spec, n_rows)
    order_col = col(spec.order).cast("bigint")
    schema = df.schema.toNullable()

    def fill_bucket(bucket: pa.Table, edges: pa.Table) -> pa.Table:
        return _fill_from_boundaries(bucket, edges, spec, shift).select(schema.names)

    blocks = _group_into_buckets(df, [*spec.keys, shiftright(order_col, shift)], n_rows)
    edges_df = _edges(blocks, schema, spec, shift, boundary_levels)
    edges_by_block = _group_into_buckets(
        edges_df, [*spec.keys, shiftright(order_col, BOUNDARY_BITS)], n_rows
    )
    return blocks.cogroup(edges_by_block).applyInArrow(fill_bucket, schema)


def _edges(
    blocks: GroupedData,
    schema: StructType,
    spec: _FillSpec,
    shift: int,
    levels: Sequence[_BlockLevel],
) -> DataFrame:
    """Return each block's filled BEFORE and AFTER rows, with ``order`` encoding block and slot."""
    boundary_schema = StructType(
        [schema[name] for name in (*spec.keys, spec.order, *spec.columns)]
    )

    def extract_boundaries(bucket: pa.Table) -> pa.Table:
        return _extract_block_boundaries(
            _with_block_id(bucket, spec.order, shift), spec
        )

    boundaries_df = _fill_by_blocks(
        blocks.applyInArrow(extract_boundaries, boundary_schema), spec, levels
    )
    return boundaries_df.where(
        pmod(spec.order, lit(len(REPORT_SLOTS))).isin(BEFORE, AFTER)
    )


def _with_block_id(rows: pa.Table, order: str, shift: int) -> pa.Table:
    return rows.append_column("_block", pa.array(to_vector(rows[order]) >> shift))


def _extract_block_boundaries(rows: pa.Table, spec: _FillSpec) -> pa.Table:
    blocks = SortedRuns(rows, [*spec.keys, "_block"], [spec.order])
    first_rows = blocks.filled(spec.columns, [FillSource.LATER], blocks.starts)
    first_and_last = pa.concat_tables(
        [first_rows, blocks.filled(spec.columns, [FillSource.EARLIER], blocks.ends)]
    )
    block_idx, slot = np.divmod(
        np.arange(len(REPORT_SLOTS) * len(first_rows)), len(REPORT_SLOTS)
    )
    source_idx = pa.array(
        block_idx + (slot == LAST) * len(first_rows),
        mask=np.isin(slot, (BEFORE, AFTER)),
    )
    order = (to_vector(first_rows["_block"])[block_idx] << BOUNDARY_BITS) + slot
    return pa.table(
        {name: first_rows[name].take(block_idx) for name in spec.keys}
        | {spec.order: pa.array(order, rows[spec.order].type)}
        | {name: first_and_last[name].take(source_idx) for name in spec.columns}
    )


def _fill_from_boundaries(
    rows: pa.Table, edges: pa.Table, spec: _FillSpec, shift: int
) -> pa.Table:
    tables = [
        _with_block_id(rows, spec.order, shift),
        _with_block_id(edges, spec.order, BOUNDARY_BITS),
    ]
    slot = np.append(
        np.full(len(rows), FIRST), to_vector(edges[spec.order]) % len(REPORT_SLOTS)
    )
    padded = pa.concat_tables(tables, promote_options="default").append_column(
        "_slot", [slot]
    )
    blocks = SortedRuns(padded, [*spec.keys, "_block"], ["_slot", spec.order])
    return blocks.filled(
        spec.columns, spec.donors, np.flatnonzero(slot[blocks.rows] == FIRST)
    )


class SortedRuns:
    """A sorted view of a bucket's rows, split into runs with equal ``keys``.

    ``rows`` maps each sorted position to its original row index, so wide values are copied once.
    """

    def __init__(
        self, table: pa.Table, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.table = table
        self.rows = np.lexsort(
            [to_vector(table[name]) for name in reversed([*keys, *order])]
        )
        is_start = np.arange(len(table)) == 0
        for name in keys:
            values = to_vector(table[name])[self.rows]
            is_start[1:] |= values[1:] != values[:-1]
        self.starts = np.flatnonzero(is_start)
        self.run_of = np.cumsum(is_start) - 1
        self.ends = np.append(self.starts[1:], len(table)) - 1

    def filled(
        self, columns: Sequence[str], sources: Sequence[FillSource], at: np.ndarray
    ) -> pa.Table:
        """Return the rows at sorted positions ``at``, with ``columns`` filled within each run."""
        return pa.table(
            {
                name: (
                    self._fill(to_contiguous_array(values), sources, at)
                    if name in columns
                    else values.take(self.rows[at])
                )
                for name, values in zip(self.table.column_names, self.table.columns)
            }
        )

    def last_values(self, columns: Sequence[str]) -> np.ndarray:
        """Return the sorted position of each run's last non-missing value per column or element."""
        positions = np.arange(len(self.rows), dtype=np.int32)[:, None]
        missing_masks = (
            self._cells_and_gaps(to_contiguous_array(self.table[name]))[1]
            for name in columns
        )
        last_pos = np.hstack(
            [
                np.maximum.reduceat(np.where(mask, -1, positions), self.starts)
                for mask in missing_masks
            ]
        )
        return last_pos[last_pos >= 0]

    def _cells_and_gaps(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        values = _flatten_arrays(column) if pa.types.is_list(column.type) else column
        is_missing = to_vector(values.is_null(nan_is_null=True))
        return (
            values,
            is_missing.reshape(len(column), len(values) // len(column))[self.rows],
        )

    def _fill(
        self, column: pa.Array, sources: Sequence[FillSource], at: np.ndarray
    ) -> pa.Array:
        values, is_missing = self._cells_and_gaps(column)
        n_rows, width = is_missing.shape
        positions = np.arange(n_rows, dtype=np.int32)[:, None]
        run_idx = self.run_of[at, None]
        source_pos = np.full((len(at), width), -1, np.int32)
        for source in reversed(sources):
            if source is FillSource.LATER:
                nearest = np.minimum.accumulate(
                    np.where(is_missing, n_rows, positions)[::-1]
                )[::-1][at]
                np.copyto(
                    source_pos,
                    nearest,
                    where=nearest <= self.ends[run_idx].astype(np.int32),
                )
            else:
                nearest = np.maximum.accumulate(np.where(is_missing, -1, positions))[at]
                np.copyto(
                    source_pos,
                    nearest,
                    where=nearest >= self.starts[run_idx].astype(np.int32),
                )

        flat_idx = (self.rows * width).astype(np.int32)[source_pos]
        flat_idx += np.arange(width, dtype=np.int32)
        filled_values = values.take(
            pa.array(flat_idx.ravel(), mask=source_pos.ravel() < 0)
        )
        if not pa.types.is_list(column.type):
            return filled_values
        return pa.ListArray.from_arrays(
            np.arange(len(at) + 1, dtype=np.int32) * width, filled_values
        )


def _flatten_arrays(column: pa.ListArray) -> pa.Array:
    """Flatten equal-length arrays, treating a null array as an array of nulls."""
    values = column.flatten()
    if column.null_count in (0, len(column)):
        return values
    is_valid = to_vector(column.is_valid())
    width = len(values) // is_valid.sum()
    flat_idx = (np.cumsum(is_valid)[:, None] - 1) * width + np.arange(width)
    return values.take(pa.array(flat_idx.ravel(), mask=np.repeat(~is_valid, width)))
