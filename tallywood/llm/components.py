"""Connected components for arbitrarily large graphs with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywood.frames import aggregate
from tallywood.operators.joins import salted_join
from tallywood.storage import Scratch

EDGE_SCHEMA = "node bigint, parent bigint"

MAX_LINKS_IN_MEMORY = 1_000_000


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable id for each node 0 to `n_nodes` - 1 of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` with its `root`, the smallest reachable id, omitting the root nodes.

    Each iteration contracts a task's edges into stars, points every node at its grandparent, and
    repartitions the edges by their larger endpoint for the next iteration. A node's incoming edges
    are never collected in one partition, so the root of a huge component is not a hot key. Chains
    shrink geometrically. The first iteration reads the materialized `edges` without a shuffle, in
    batches that fit in a task's memory.
    """
    edges = edges.toDF("node", "parent").coalesce(
        1 + edges.count() // MAX_LINKS_IN_MEMORY
    )
    stale_tables: list[DataFrame] = []
    while True:
        stars = scratch.table(edges.mapInArrow(_contract_partition, EDGE_SCHEMA))
        parents = scratch.table(_resolve_parents(stars))
        scratch.release(*stale_tables)
        if parents.filter("NOT is_settled").isEmpty():
            scratch.release(stars)
            return parents.select("node", "root")
        grandparents = salted_join(
            stars, parents.selectExpr("node AS parent", "root"), ["parent"]
        )
        edges = grandparents.selectExpr("node", "coalesce(root, parent) AS parent")
        edges = edges.repartition("node").sortWithinPartitions("node")
        stale_tables = [stars, parents]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_LINKS_IN_MEMORY:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    roots = ids[local_connected_components(len(ids), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": ids[roots < ids], "parent": roots[roots < ids]})


def _resolve_parents(stars: DataFrame) -> DataFrame:
    """Return each node's smallest parent; `is_settled` means it has one parent and no children."""
    endpoints = stars.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    is_settled_expr = (
        "min(parent) = max(parent) AND count(parent) = count(*) AS is_settled"
    )
    return aggregate(
        endpoints, ["node"], "min(parent) AS root", is_settled_expr
    ).filter("root IS NOT NULL")
