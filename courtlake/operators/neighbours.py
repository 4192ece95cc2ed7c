"""A k-nearest-neighbour self-join for low-dimensional vectors.

The space is partitioned into cells with equal point counts. Searching a point's own cell first
gives an upper bound on the distance to its k-th neighbour, and only the cells within that bound
are searched next. No candidates are pruned heuristically, so results are exact up to `RESOLUTION`.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.operators.cells import KDTreePartitioner, required_depth, group_by_cell
from courtlake.runtime import checkpoint

POINTS_PER_CELL = 50_000
MIN_POINTS_PER_CELL = 1_000
POINTS_PER_LEAF = 128
QUERY_BATCH_SIZE = 4_096
# Splits come from a sample of at most 2**MAX_DEPTH * SAMPLE_PER_CELL vectors for any input size.
MAX_DEPTH = 16
SAMPLE_PER_CELL = 32
# Upper bound on the jitter added to points so that splits can separate duplicate vectors.
RESOLUTION = 1e-9


def nearest_neighbours(
    points: DataFrame, num_points: int, k: int, points_per_cell: int | None = None
) -> DataFrame:
    """Find each point's `k` nearest neighbours, excluding points with the same `owner`.

    `points` must be checkpointed and have `num_points` rows, each with a unique `id`, an `owner`
    and a `vector`. Returns `id`, `place` (the rank), `neighbour` and Euclidean `distance`.
    """
    points_per_core = ceil(
        num_points / points.sparkSession.sparkContext.defaultParallelism
    )
    cell_size = points_per_cell or min(
        max(points_per_core, MIN_POINTS_PER_CELL), POINTS_PER_CELL
    )
    depth = min(required_depth(num_points, cell_size), MAX_DEPTH)

    jitter = f"xxhash64(id, i) / {2**65}D * {RESOLUTION}D / size(vector)"
    points = points.selectExpr(
        "id",
        "owner",
        "vector",
        f"transform(vector, (x, i) -> x + {jitter}) AS position",
    )
    sample_fraction = min(SAMPLE_PER_CELL * 2**depth / max(num_points, 1), 1.0)
    sample = points.select("position").sample(sample_fraction, seed=0).toArrow()
    if not sample.num_rows:
        depth = 0
    partitioner = KDTreePartitioner(_column_to_matrix(sample, "position"), depth)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", partitioner.home(_column_to_matrix(batch, "position"))
            )

    def search_own_cell(cell_points: pa.Table) -> pa.Table:
        """Add each point's neighbours in this cell, search radius and other cells to search."""
        neighbours, radius = _search_cell(
            cell_points, np.full(cell_points.num_rows, np.inf), cell_points, k
        )
        row_idx, cell_ids = partitioner.within(
            _column_to_matrix(cell_points, "position"), radius - RESOLUTION
        )
        order = np.argsort(row_idx, kind="stable")
        offsets = np.searchsorted(row_idx[order], np.arange(cell_points.num_rows + 1))
        return (
            cell_points.append_column("found", neighbours)
            .append_column("radius", pa.array(radius))
            .append_column("visits", pa.ListArray.from_arrays(offsets, cell_ids[order]))
        )

    def search_nearby_cell(queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        neighbours, _ = _search_cell(
            queries, queries["radius"].to_numpy(), cell_points, k
        )
        return queries.select(["id"]).append_column("found", neighbours)

    id_type = points.schema["id"].dataType.simpleString()
    neighbours_ddl = f"found array<struct<distance: double, neighbour: {id_type}>>"
    points_ddl = f"{points.schema.toNullable().toDDL()}, cell bigint"
    own_cell_results = checkpoint(
        _repartition_by_cell(
            points.mapInArrow(assign_cells, points_ddl), depth
        ).applyInArrow(
            search_own_cell,
            f"{points_ddl}, {neighbours_ddl}, radius double, visits array<bigint>",
        )
    )
    cross_cell_queries = own_cell_results.selectExpr(
        *points.columns, "radius", "explode(visits) AS cell"
    )
    cross_cell_results = (
        _repartition_by_cell(cross_cell_queries, depth)
        .cogroup(
            _repartition_by_cell(
                own_cell_results.select(*points.columns, "cell"), depth
            )
        )
        .applyInArrow(search_nearby_cell, f"id {id_type}, {neighbours_ddl}")
    )
    rank_window = Window.partitionBy("id").orderBy("distance", "neighbour")
    return (
        cross_cell_results.union(own_cell_results.select("id", "found"))
        .selectExpr("id", "inline(found)")
        .select(
            "id",
            F.row_number().over(rank_window).alias("place"),
            "neighbour",
            "distance",
        )
        .filter(F.col("place") <= k)
    )


def _repartition_by_cell(df: DataFrame, depth: int):
    """Group by cell, with one partition per cell.

    Cells are small but compute-heavy, so adaptive query execution must not coalesce them.
    """
    return df.repartitionById(2**depth, F.col("cell").cast("int")).groupBy("cell")


def _column_to_matrix(table: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    values = pc.list_flatten(table[column]).to_numpy()
    return values.reshape(table.num_rows, len(values) // max(table.num_rows, 1))


def _search_cell(
    queries: pa.Table, radius: np.ndarray, cell_points: pa.Table, k: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Find each query's `k` nearest `cell_points` within `radius` that have a different owner.

    The cell is indexed with a local k-d tree, and each query's own leaf is searched first. Also
    returns each query's updated radius: the distance to its k-th neighbour, if `k` were found.
    """
    best_dist = np.repeat(radius[:, None], k, axis=1)
    best_idx = np.full((queries.num_rows, k), -1)
    if queries.num_rows and cell_points.num_rows:
        owners = pc.unique(cell_points["owner"])
        query_owners, point_owners = (
            pc.index_in(table["owner"], owners).fill_null(-1).to_numpy()
            for table in (queries, cell_points)
        )
        query_pos = _column_to_matrix(queries, "position")
        point_pos = _column_to_matrix(cell_points, "position")
        query_vectors = _column_to_matrix(queries, "vector")
        point_vectors = _column_to_matrix(cell_points, "vector")
        tree = KDTreePartitioner(
            point_pos, required_depth(cell_points.num_rows, POINTS_PER_LEAF)
        )
        points_by_leaf = dict(
            group_by_cell(np.arange(cell_points.num_rows), tree.home(point_pos))
        )

        def update_top_k(query_idx: np.ndarray, candidates: np.ndarray) -> None:
            sq_dist = np.zeros((len(query_idx), len(candidates)))
            for query_coords, point_coords in zip(
                query_vectors[query_idx].T, point_vectors[candidates].T
            ):
                sq_dist += np.subtract.outer(query_coords, point_coords) ** 2
            sq_dist[
                np.equal.outer(query_owners[query_idx], point_owners[candidates])
            ] = np.inf
            distances = np.hstack([best_dist[query_idx], np.sqrt(sq_dist)])
            indices = np.hstack(
                [best_idx[query_idx], np.broadcast_to(candidates, sq_dist.shape)]
            )
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            best_dist[query_idx] = np.take_along_axis(distances, top_k, axis=1)
            best_idx[query_idx] = np.take_along_axis(indices, top_k, axis=1)

        def search_leaves(query_idx: np.ndarray, leaf_ids: np.ndarray) -> None:
            for leaf, leaf_queries in group_by_cell(query_idx, leaf_ids):
                if leaf in points_by_leaf:
                    update_top_k(leaf_queries, points_by_leaf[leaf])

        query_leaves = tree.home(query_pos)
        query_order = np.argsort(query_leaves)
        for batch_idx in np.array_split(
            query_order, 1 + queries.num_rows // QUERY_BATCH_SIZE
        ):
            search_leaves(batch_idx, query_leaves[batch_idx])
            probe_idx, nearby_leaves = tree.within(
                query_pos[batch_idx], best_dist[batch_idx].max(axis=1) - RESOLUTION
            )
            search_leaves(batch_idx[probe_idx], nearby_leaves)

    is_valid = (best_idx >= 0) & np.isfinite(best_dist)
    neighbours = pa.StructArray.from_arrays(
        [
            pa.array(best_dist[is_valid]),
            cell_points["id"].take(best_idx[is_valid]).combine_chunks(),
        ],
        ["distance", "neighbour"],
    )
    offsets = np.concatenate([[0], np.cumsum(is_valid.sum(axis=1))])
    return pa.ListArray.from_arrays(offsets, neighbours), best_dist.max(axis=1)
