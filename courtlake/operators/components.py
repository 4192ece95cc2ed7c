"""Connected components for graphs of any size or diameter.

Each task first contracts the edges in its partition into stars. Only the edges between star
centres are carried into the next pass, so the graph shrinks with each pass. Between passes, the
large-star and small-star operations from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), shorten long paths regardless of how their edges are partitioned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.lookup import Lookup
from courtlake.runtime import checkpoint, staged

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `edges` must have two non-null columns of the same type. Use self-loops for isolated nodes.
    """
    edges = edges.toDF("node", "component")
    contract = partial(_contract_edges, edges_per_chunk=edges_per_chunk)
    with staged(edges.mapInArrow(contract, edges.schema.toNullable())) as stars:
        centres = stars.groupBy("node").agg(
            F.expr("min(component) AS centre"),
            F.expr("min(component) < max(component) AS shared"),
        )
        centre_lookup = Lookup(centres, overlapping=F.expr("any(shared)"))
        if not centre_lookup.measured["overlapping"]:
            return centre_lookup.rows.selectExpr("node", "centre AS component")
        centre_edges = centre_lookup.join(stars, ["node"]).filter("component != centre")
        centre_edges = checkpoint(
            centre_edges.selectExpr(
                "component AS node", "centre AS component"
            ).distinct()
        )
    centre_components = connected_components(
        _small_star(checkpoint(_large_star(centre_edges))), edges_per_chunk
    )
    return (
        Lookup(centre_components.toDF("centre", "component"))
        .join(centre_lookup.rows, ["centre"], "left")
        .selectExpr("node", "coalesce(component, centre) AS component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed = edges.selectExpr(
        "stack(2, node, component, component, node) AS (hub, neighbour)"
    )
    return (
        _with_min_neighbour(directed)
        .filter("neighbour >= hub")
        .selectExpr("neighbour AS node", "least(hub, nearest) AS component")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    return (
        _with_min_neighbour(edges.toDF("hub", "neighbour"))
        .selectExpr("explode(array(hub, neighbour)) AS node", "nearest AS component")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("hub").agg(F.expr("min(neighbour) AS nearest"))
    return Lookup(min_neighbours).join(edges, ["hub"])


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars in bounded chunks, preserving connectivity."""
    chunk, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_chunk):
            chunk.append(batch.slice(start, edges_per_chunk))
            num_edges += chunk[-1].num_rows
            if num_edges >= edges_per_chunk:
                yield _compute_local_components(pa.Table.from_batches(chunk))
                chunk, num_edges = [], 0
    if chunk:
        yield _compute_local_components(pa.Table.from_batches(chunk))


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["component"].chunks)
    ).sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch([nodes, nodes.take(root)], ["node", "component"])
