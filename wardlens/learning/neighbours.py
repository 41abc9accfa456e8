"""k-nearest neighbour search by Euclidean distance, without a cross join.

k-means clusters the rows into cells, and each row is compared only with the cells that can contain
its neighbours. Exact search scans the row's own cell first, then every cell whose bounding box and
boundary are closer than the current k-th neighbour. Approximate search probes only the few cells
with the nearest centroids.

In high dimensions a query needs a large share of the cells, so replicating it to each would exhaust
disk space. Instead, the cells are written once, to files of bounded size, and the queries are
shuffled once, into tiles of nearby rows. Each task reads the files its tile needs one at a time and
keeps only the top k matches per query.

Ties are broken by the lower ``id``. A row is never its own neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    percentile_approx,
    posexplode,
)

from wardlens.functions.arrow import (
    from_blobs,
    read_parquet_file,
    to_blobs,
    to_matrix,
    to_vector,
)
from wardlens.learning.samples import FitSpec, Samples
from wardlens.operators.ranking import top_n_per_group, sample_rows
from wardlens.operators.tasks import buffer_batches, map_batches, map_partitions
from wardlens.runtime import checkpoint, run_concurrently, create_lookup_table
from wardlens.sources.workspace import Workspace

# Approximate rows per query tile and per index file. A task compares one of each at a time.
TILE_ROWS = 8_000
MIN_TILE_ROWS = 500
CELLS_PER_REGION = 16
MAX_MATRIX_ENTRIES = 1 << 20
CACHED_DISTANCES = 1 << 17
KMEANS_ITERATIONS = 5

# Approximate search probes enough cells to reach this recall on a sample of exact searches.
TARGET_RECALL = 0.93
RECALL_SAMPLE_QUERIES = 400

# Sentinel split for queries that may match any other row.
NO_SPLIT = -1
MATCH_SCHEMA = (
    "id bigint, label int, split int, neighbour bigint, neighbour_label int, cell int, "
    "distance double, neighbour_no int"
)
MATCH_DTYPE = np.dtype(
    [("neighbour", "i8"), ("neighbour_label", "i4"), ("cell", "i4"), ("distance", "f8")]
)
NO_MATCH = np.array((np.iinfo(np.int64).max, 0, -1, np.inf), MATCH_DTYPE)

# Maps query features, query cells and current k-th distances to a mask of the cells to search.
CellSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NearestNeighbours:
    """Majority vote of the ``k`` nearest training rows. The score is their mean label."""

    k: int = 5
    threshold: float = 0.5

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Score rows, running one exact search per distinct feature set."""
        spark = samples.rows.sparkSession

        def score_feature_set(features: tuple[int, ...]) -> DataFrame:
            index = CellIndex(samples, FitSpec(features), self.k)
            fit_splits = [
                (i, fit.split) for i, fit in enumerate(fits) if fit.features == features
            ]
            queries = (
                index.points.select(
                    "*", posexplode("held_out").alias("split", "is_out")
                )
                .where(col("split").isin([split for _, split in fit_splits]))
                .where(col("is_out") | all_rows)
            )
            scores = (
                index.exact(queries).groupBy("id", "split").agg(mean_neighbour_label())
            )
            return (
                queries.join(scores, ["id", "split"], "left")
                .join(
                    broadcast(
                        create_lookup_table(spark, fit_splits, "fit int, split int")
                    ),
                    "split",
                )
                .select("fit", "id", "label", col("is_out").alias("held_out"), "score")
                .fillna({"score": 0.0})
            )

        jobs = [
            partial(score_feature_set, features)
            for features in {fit.features for fit in fits}
        ]
        return reduce(DataFrame.union, run_concurrently(spark, jobs))


def mean_neighbour_label() -> Column:
    """Return an aggregate expression that averages a row's neighbour labels into ``score``."""
    return avg("neighbour_label").alias("score")


class CellIndex:
    """A spatial index that assigns sample rows to k-means cells using one fit's features.

    Searches return ``MATCH_SCHEMA``, where ``neighbour_no`` is the 1-based rank by distance.
    ``pairs_compared`` counts the distances computed across all searches.
    """

    def __init__(
        self, samples: Samples, fit: FitSpec, k: int, tile_rows: int = TILE_ROWS
    ) -> None:
        self.k = k
        self.tile_rows = tile_rows
        self.pairs_compared = 0
        df = samples.rows.withColumn("x", fit.values())
        self.centres = _compute_centroids(
            df, samples.n_rows, len(fit.features), fit.seed
        )
        self.points = checkpoint(_assign_cells(df, self.centres))
        # Among any number of duplicates, only the k + 1 with the lowest ids can be neighbours.
        members = top_n_per_group(self.points, ["x", "held_out"], ["id"], k + 1)
        workspace = Workspace.open(df.sparkSession, "cells", None)
        self.members = workspace.table(
            "members", lambda: self._tiled(members, samples.n_rows)
        )
        cell_ranges = self.members.groupBy("_metadata.file_path").agg(
            F.min("cell"), F.max("cell")
        )
        self.files = {
            path: range(first, last + 1) for path, first, last in cell_ranges.collect()
        }
        self.sizes, self.low, self.high = _compute_cell_bounds(
            self.members, self.centres.shape
        )

    def everyone(self) -> DataFrame:
        """Return every row as a query against all other rows, ignoring splits."""
        return self.points.withColumn("split", lit(NO_SPLIT))

    def exact(self, queries: DataFrame) -> DataFrame:
        """Find the k nearest training rows for each query (a point with a ``split`` column)."""
        centroids = self.centres
        low = self.low
        high = self.high
        # Allow for rounding error in squared distances, which also affects cell assignment.
        tol = 1e-9 * (1 + (np.maximum(-low, high).max(axis=0, initial=0) ** 2).sum())

        def select_own_cell(
            _: np.ndarray, query_cells: np.ndarray, __: np.ndarray
        ) -> np.ndarray:
            return query_cells[:, None] == np.arange(len(centroids))

        def select_in_radius(
            x: np.ndarray, query_cells: np.ndarray, radii: np.ndarray
        ) -> np.ndarray:
            # A cell lies entirely beyond the bisector of its centroid and the query's centroid.
            sq_distances = _squared_distances(x, centroids)
            margin = sq_distances - np.take_along_axis(
                sq_distances, query_cells[:, None], axis=1
            )
            separation = np.sqrt(
                _squared_distances(centroids[query_cells], centroids) + tol
            )
            return margin - tol <= 2 * separation * radii[:, None]

        return self._search(queries, [select_own_cell, select_in_radius])

    def approximate(self) -> DataFrame:
        """Find k approximate nearest neighbours per row, with recall near ``TARGET_RECALL``."""
        centroids = self.centres
        sizes = self.sizes
        k = self.k
        n_probes = self._probes_needed()

        def select_nearest_cells(x: np.ndarray, *_: np.ndarray) -> np.ndarray:
            order = _squared_distances(x, centroids).argsort(axis=1, kind="stable")
            n_preceding = sizes[order].cumsum(axis=1) - sizes[order]
            mask = np.zeros(order.shape, bool)
            should_probe = (np.arange(len(centroids)) < n_probes) | (n_preceding <= k)
            np.put_along_axis(mask, order, should_probe, axis=1)
            return mask

        return self._search(self.everyone(), [select_nearest_cells])

    def _probes_needed(self) -> int:
        """Estimate from a random sample how many cells to probe to reach ``TARGET_RECALL``."""
        centroids = self.centres

        def rank_neighbour_cells(
            input_batch: pa.RecordBatch,
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches([input_batch], len(centroids)):
                distances = _squared_distances(from_blobs(batch["x"]), centroids)
                cell_distance = np.take_along_axis(
                    distances, to_vector(batch["cell"])[:, None], axis=1
                )
                yield pa.record_batch(
                    {"place": (distances <= cell_distance).sum(axis=1)}
                )

        queries = checkpoint(sample_rows(self.everyone(), "id", RECALL_SAMPLE_QUERIES))
        matches = (
            self.exact(queries)
            .select("id", "cell")
            .join(queries.select("id", "x"), "id")
        )
        cell_ranks = map_batches(matches, rank_neighbour_cells, "place bigint")
        return cell_ranks.agg(percentile_approx("place", TARGET_RECALL)).first()[0] or 1

    def _search(
        self, queries: DataFrame, selectors: Sequence[CellSelector]
    ) -> DataFrame:
        """Find each query's top k matches in the cells chosen by ``selectors``, applied in order."""
        k = self.k
        tile_rows = self.tile_rows
        cells = _CellMetadata(self.files, self.low, self.high)
        pair_counter = queries.sparkSession.sparkContext.accumulator(0)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile_batches in buffer_batches(filter(len, batches), tile_rows):
                tile = _QueryTile(pa.Table.from_batches(tile_batches), cells, k)
                for selector in selectors:
                    pair_counter.add(tile.visit(selector))
                yield from tile.matches().to_batches()

        tiled_df = self._tiled(
            queries.select("id", "label", "split", "x", "cell"), queries.count()
        )
        matches = checkpoint(map_partitions(tiled_df, search_partition, MATCH_SCHEMA))
        self.pairs_compared += pair_counter.value
        return matches

    def _tiled(self, points: DataFrame, n_rows: int) -> DataFrame:
        """Range-partition points into tiles of nearby cells, with equally many per active core."""
        cores = points.sparkSession.sparkContext.defaultParallelism
        active_cores = min(cores, n_rows // MIN_TILE_ROWS + 1)
        n_tiles = active_cores * max(
            math.ceil(n_rows / self.tile_rows / active_cores), 1
        )
        return points.repartitionByRange(n_tiles, "cell", "id")


class _CellMetadata(NamedTuple):
    """The cell range of each index file and the bounding box of each cell."""

    files: dict[str, range]
    low: np.ndarray
    high: np.ndarray


class _QueryTile:
    """A batch of queries and their top k matches in the cells visited so far."""

    def __init__(self, queries: pa.Table, cells: _CellMetadata, k: int) -> None:
        self._queries = queries
        self._cells = cells
        self._k = k
        self._x = from_blobs(queries["x"])
        self._ids = to_vector(queries["id"])
        self._splits = to_vector(queries["split"])
        self._lengths = (self._x**2).sum(axis=1)
        self._best = np.full((len(queries), k), NO_MATCH)
        self._reach = self._best["distance"][:, -1]
        self._visited = np.zeros((len(cells.low), len(queries)), bool)

    def visit(self, selector: CellSelector) -> int:
        """Search each query's selected, unvisited cells and return the number of pairs compared."""
        query_cells = to_vector(self._queries["cell"])
        n_pairs = 0
        to_visit = ~self._visited
        for chunk in _iter_chunks(
            np.arange(len(query_cells)), MAX_MATRIX_ENTRIES // len(to_visit)
        ):
            to_visit[:, chunk] &= selector(
                self._x[chunk], query_cells[chunk], self._reach[chunk]
            ).T
        self._visited |= to_visit
        for path, cells in sorted(self._cells.files.items()):
            if not to_visit[cells].any():
                continue
            members = read_parquet_file(path)
            member_cells = to_vector(members["cell"])
            for cell in np.unique(member_cells):
                if len(
                    query_indices := self._near_box(
                        np.flatnonzero(to_visit[cell]), cell
                    )
                ):
                    self._meet(
                        query_indices, members.filter(member_cells == cell), cell
                    )
                    n_pairs += len(query_indices) * int((member_cells == cell).sum())
        return n_pairs

    def matches(self) -> pa.Table:
        """Return the matches found so far, in ``MATCH_SCHEMA``."""
        query_indices, ranks = np.nonzero(self._best["cell"] != NO_MATCH["cell"])
        query_cols = {
            name: self._queries[name].take(query_indices)
            for name in ("id", "label", "split")
        }
        match_cols = {
            name: self._best[name][query_indices, ranks] for name in MATCH_DTYPE.names
        }
        return pa.table(
            query_cols | match_cols | {"neighbour_no": ranks.astype(np.int32) + 1}
        )

    def _near_box(self, query_indices: np.ndarray, cell: int) -> np.ndarray:
        """Return the indices of queries whose search radius overlaps the cell's bounding box."""
        low = self._cells.low[cell]
        high = self._cells.high[cell]
        in_range = [query_indices[:0]]
        for chunk in _iter_chunks(
            query_indices, CACHED_DISTANCES // (4 * len(low) + 1)
        ):
            gaps = self._x.take(chunk, axis=0)
            gaps -= np.minimum(np.maximum(gaps, low), high)
            in_range.append(
                chunk[np.sqrt(np.vecdot(gaps, gaps)) * (1 - 1e-9) <= self._reach[chunk]]
            )
        return np.concatenate(in_range)

    def _meet(self, query_indices: np.ndarray, members: pa.Table, cell: int) -> None:
        """Update each query's top k with the eligible cell members within its search radius."""
        ids = to_vector(members["id"])
        points = from_blobs(members["x"])
        labels = to_vector(members["label"])
        sq_norms = (points**2).sum(axis=1)
        # Append an all-False row so that indexing with NO_SPLIT (-1) holds out no members.
        held_out = np.pad(to_matrix(members["held_out"]).T, ((0, 1), (0, 0)))
        factors = -2 * points.T
        kth = min(self._k, len(ids)) - 1
        for chunk in _iter_chunks(query_indices, CACHED_DISTANCES // len(ids)):
            # The matrix product is fast but inexact, so use it only to prefilter, with a tolerance.
            approx = self._x.take(chunk, axis=0) @ factors
            approx += sq_norms
            limit = self._reach[chunk] ** 2 - self._lengths[chunk]
            tol = 1e-12 * (self._lengths[chunk] + sq_norms.max())
            if not (has_candidates := approx.min(axis=1) <= limit + tol).any():
                continue
            chunk, approx, limit, tol = (
                arr[has_candidates] for arr in (chunk, approx, limit, tol)
            )
            excluded = held_out[self._splits[chunk]] | (self._ids[chunk, None] == ids)
            approx[excluded] = np.inf
            limit = np.minimum(np.partition(approx, kth, axis=1)[:, kth], limit)
            query_pos, member_pos = np.nonzero(
                (approx <= (limit + tol)[:, None]) & ~excluded
            )

            candidates = np.empty(len(member_pos), MATCH_DTYPE)
            candidates["neighbour"], candidates["neighbour_label"] = (
                ids[member_pos],
                labels[member_pos],
            )
            candidates["cell"] = cell
            candidates["distance"] = np.sqrt(
                ((self._x[chunk[query_pos]] - points[member_pos]) ** 2).sum(axis=1)
            )
            self._keep_best(chunk, query_pos, candidates)

    def _keep_best(
        self, query_indices: np.ndarray, query_pos: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Merge candidates into the top k. ``query_pos`` maps each one into ``query_indices``."""
        positions = np.arange(len(query_indices))
        query_pos = np.append(positions.repeat(self._k), query_pos)
        candidates = np.append(self._best[query_indices], candidates)
        order = np.lexsort((candidates["neighbour"], candidates["distance"], query_pos))
        starts = np.searchsorted(query_pos[order], positions)
        self._best[query_indices] = candidates[
            order[starts[:, None] + np.arange(self._k)]
        ]


def _compute_centroids(df: DataFrame, n_rows: int, width: int, seed: int) -> np.ndarray:
    """Fit about ``2 * sqrt(n_rows)`` k-means centroids, ordered for spatial locality."""
    n_cells = min(2 * math.isqrt(n_rows), n_rows)
    if n_cells < 2 or not width:
        return np.zeros((1, width))
    kmeans = KMeans(k=n_cells, initMode="random", maxIter=KMEANS_ITERATIONS, seed=seed)
    vectors = df.select(array_to_vector(col("x")).alias("features"))
    return _order_by_region(np.array(kmeans.fit(vectors).clusterCenters()))


def _order_by_region(centroids: np.ndarray) -> np.ndarray:
    """Order centroids into regions by recursive bisection on the highest-variance feature."""
    if len(centroids) <= CELLS_PER_REGION:
        return centroids
    ordered = centroids[centroids[:, centroids.var(axis=0).argmax()].argsort()]
    mid = math.ceil(len(centroids) / (2 * CELLS_PER_REGION)) * CELLS_PER_REGION
    return np.concatenate(
        [_order_by_region(ordered[:mid]), _order_by_region(ordered[mid:])]
    )


def _assign_cells(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_batch(input_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches([input_batch], len(centroids)):
            x = to_matrix(batch["x"])
            cell = _squared_distances(x, centroids).argmin(axis=1).astype(np.int32)
            other_cols = batch.drop_columns("x")
            yield other_cols.append_column("x", to_blobs(x)).append_column("cell", cell)

    schema = "id bigint, label int, held_out array<boolean>, x binary, cell int"
    return map_batches(df, assign_batch, schema)


def _compute_cell_bounds(
    members: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, ...]:
    """Return each cell's member count and the lower and upper corners of its bounding box."""

    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("cell")
            cells, starts = np.unique(to_vector(batch["cell"]), return_index=True)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "n": np.add.reduceat(to_vector(batch["n"]), starts),
                    "low": to_blobs(
                        np.minimum.reduceat(from_blobs(batch["low"]), starts)
                    ),
                    "high": to_blobs(
                        np.maximum.reduceat(from_blobs(batch["high"]), starts)
                    ),
                }
            )

    def merge_cell_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from compute_batch_bounds(
            [pa.concat_batches(list(compute_batch_bounds(batches)))]
        )

    schema = "cell int, n bigint, low binary, high binary"
    bounds_df = (
        members.sortWithinPartitions("cell")
        .selectExpr("cell", "1L AS n", "x AS low", "x AS high")
        .mapInArrow(compute_batch_bounds, schema)
        .groupBy("cell")
        .applyInArrow(merge_cell_bounds, schema)
    )
    sizes = np.zeros(shape[0], np.int64)
    low = np.full(shape, np.inf)
    high = np.full(shape, -np.inf)
    for row in bounds_df.collect():
        sizes[row.cell] = row.n
        low[row.cell], high[row.cell] = np.frombuffer(row.low), np.frombuffer(row.high)
    return sizes, low, high


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    distances = x @ (-2 * y.T)
    distances += (y**2).sum(axis=1)
    distances += (x**2).sum(axis=1)[:, None]
    return distances


def _slice_batches(
    batches: Sequence[pa.RecordBatch], n_targets: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of their distance matrix against ``n_targets`` points."""
    step = max(1, MAX_MATRIX_ENTRIES // n_targets)
    for batch in batches:
        yield from (
            batch.slice(start, step) for start in range(0, batch.num_rows, step)
        )


def _iter_chunks(indices: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    chunk_size = max(chunk_size, 1)
    return (
        indices[start : start + chunk_size]
        for start in range(0, len(indices), chunk_size)
    )
