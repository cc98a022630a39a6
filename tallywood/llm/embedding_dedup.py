"""Cluster near-duplicate embeddings with an exact epsilon grid order join.

Two vectors share an edge if they have the same label and a cosine similarity of at least
`min_cosine`. Identical vectors are deduplicated into one weighted point before the join. Points are
sorted by label and grid cell (see `grid_order`), then split into blocks of bounded size. Spark
traverses a tree of intervals over that order and prunes interval pairs that are provably too far
apart; tasks continue the same recursion within each remaining block pair. Adjacent pairs are
grouped into tiles of bounded size, and each block is shuffled once per tile that needs it. A tile
emits edge counts and a spanning forest, never the full list of matching pairs.

Invalid vectors (see `vectors`) and vectors with a null label have no edges. Duplicate rows match
each other. Valid vectors that share an id belong to the same connected component. Other columns are
ignored, and empty input produces an empty result.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallywood.frames import aggregate, only_row
from tallywood.llm.arrays import list_offsets, lists, find_runs
from tallywood.llm.components import connected_components, local_connected_components
from tallywood.llm.grid_order import Grid
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import workspace
from tallywood.llm.vectors import (
    FINGERPRINT_COLUMNS,
    IS_VALID_VECTOR,
    to_normalized_matrix,
    select_vectors,
)
from tallywood.operators.joins import lookup_join, measure_table, salted_join
from tallywood.storage import Scratch, stage_as_parquet

N_AXES = 12
MAX_ANALYSED_WIDTH = 1024
BLOCK_ROWS = 2048
FAN_OUT = 32
TILE_BYTES = 32 << 20
TILES_PER_CORE = 4


def near_duplicate_vectors(table: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Return each row's vec_id, `n_links` (edges to other rows), `component_id` and `kept`.

    `component_id` is the minimum vec_id in the connected component; `kept` flags rows with that id.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("The least cosine must be from -1 to under 1")
    vectors = select_vectors(table, "label")
    is_eligible = f"label IS NOT NULL AND {IS_VALID_VECTOR}"
    excluded = vectors.filter(f"NOT ({is_eligible})").selectExpr(
        "vec_id", "0L", "vec_id"
    )
    with workspace(table.sparkSession) as scratch:
        clustered = stage_as_parquet(
            _assign_components(vectors.filter(is_eligible), min_cosine, scratch)
        )
    return clustered.union(excluded).selectExpr("*", "vec_id <=> component_id AS kept")


def _assign_components(
    vectors: DataFrame, min_cosine: float, scratch: Scratch
) -> DataFrame:
    keys = ["label", *FINGERPRINT_COLUMNS]
    deduped = aggregate(
        vectors, [*keys, "embedding"], "min(vec_id) AS first", "count(*) AS weight"
    )
    points = scratch.table(
        deduped.selectExpr("*", "monotonically_increasing_id() AS point")
    )
    members = scratch.table(
        salted_join(
            vectors.drop("embedding"), points.drop("embedding"), keys, "inner"
        ).drop(*keys)
    )
    grid = Grid(_principal_axes(points), min_cosine)
    blocks = _with_serial_numbers(scratch.table(_build_blocks(points, grid)))
    edges = scratch.table(
        _joined(scratch.table(_candidate_block_pairs(blocks, grid)), blocks, grid)
    )
    duplicate_edges = members.filter("vec_id > first").select("vec_id", "first")
    roots = connected_components(
        edges.select("node", "parent").union(duplicate_edges), scratch
    )
    degrees = scratch.table(aggregate(edges, ["point"], "sum(n_links) AS n_links"))
    with_degrees = salted_join(members, degrees, ["point"])
    return salted_join(
        with_degrees, roots.toDF("vec_id", "root"), ["vec_id"]
    ).selectExpr(
        "vec_id",
        "weight - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
    )


def _principal_axes(points: DataFrame) -> np.ndarray:
    """Return the leading eigenvectors of the covariance matrix of the normalized embeddings."""
    width, n_points = only_row(
        points, "coalesce(max(size(embedding)), 1)", "greatest(count(*), 1)"
    )
    pca_width = min(width, MAX_ANALYSED_WIDTH)

    def sum_moments(batches: Batches) -> Batches:
        sums = np.zeros((pca_width + 1, pca_width))
        for batch in batches:
            unit_vectors = to_normalized_matrix(batch["embedding"], width)[
                :, :pca_width
            ]
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums = points.select("embedding").mapInArrow(
        sum_moments, "cell bigint, sum double"
    )
    sums = aggregate(partial_sums, ["cell"], "sum(sum) AS sum").toArrow()
    moments = np.zeros((pca_width + 1, pca_width))
    moments.flat[sums["cell"].to_numpy()] = sums["sum"].to_numpy() / n_points
    _, axes = np.linalg.eigh(moments[:-1] - np.outer(moments[-1], moments[-1]))
    return np.pad(axes[:, ::-1][:, :N_AXES], [(0, width - pca_width), (0, 0)])


def _build_blocks(points: DataFrame, grid: Grid) -> DataFrame:
    """Sort points in grid order and split them into blocks, returning one row per block.

    Each row has the partition id (`task`), the block's index in that partition (`number`), and its
    label, bounding box and points.
    """
    packed = points.selectExpr(
        "label", "struct(point, first, weight, embedding) AS point"
    )
    label_type, point_type = (field.dataType.simpleString() for field in packed.schema)

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            cells = grid.cells(batch["point"].field("embedding"))
            offsets = cells.shape[1] * np.arange(len(batch) + 1)
            yield batch.append_column("cells", lists(cells.ravel(), offsets))

    def split_into_blocks(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        block_counter = itertools.count()
        for batch in batches:
            for start, length in zip(
                *find_runs(batch["label"].dictionary_encode().indices.to_numpy())
            ):
                for offset in range(0, length, BLOCK_ROWS):
                    block = batch.slice(
                        start + offset, min(BLOCK_ROWS, length - offset)
                    )
                    sequence = grid.sequence(block["point"].field("embedding"))
                    low, high = sequence.box(range(len(block)))
                    yield pa.record_batch(
                        {
                            "task": [partition_id],
                            "number": [next(block_counter)],
                            "label": block["label"][:1],
                            "low": [low],
                            "high": [high],
                            "points": lists(block["point"], [0, len(block)]),
                        }
                    )

    with_cells = packed.mapInArrow(
        assign_cells, f"label {label_type}, point {point_type}, cells array<int>"
    )
    return with_cells.orderBy("label", "cells", "point.point").mapInArrow(
        split_into_blocks,
        f"task bigint, number bigint, label {label_type}, low array<double>, high array<double>, "
        f"points array<{point_type}>",
    )


def _with_serial_numbers(blocks: DataFrame) -> DataFrame:
    """Add a block `serial` that increases in sort order. Gaps between partitions are harmless."""
    (stride,) = only_row(blocks, "coalesce(max(number), 0) + 1")
    return blocks.selectExpr(
        f"task * {stride} + number AS serial", "* EXCEPT (task, number)"
    )


def _candidate_block_pairs(blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return the serial numbers (`one`, `other`) of block pairs that may contain an edge."""
    spark = blocks.sparkSession
    axes = range(grid.axes.shape[1])
    boxes = measure_table(blocks.drop("points"), last_serial="coalesce(max(serial), 0)")
    squared_distance = " + ".join(
        f"pow(greatest(0, a.low[{i}] - b.high[{i}], b.low[{i}] - a.high[{i}]), 2)"
        for i in axes
    )
    is_candidate = (
        f"a.last_label >= b.first_label AND {squared_distance} <= {grid.epsilon**2}D"
    )
    spans = [1]
    while spans[-1] * FAN_OUT <= boxes.facts.last_serial:
        spans.append(spans[-1] * FAN_OUT)
    pairs = spark.range(1).selectExpr("id AS one", "id AS other")
    for span in reversed(spans):
        pairs = (
            pairs.selectExpr(_explode_children("one"), "other")
            .selectExpr("one", _explode_children("other"))
            .filter("one <= other")
        )
        intervals = _interval_bounds(boxes.frame, span, axes)
        for key, alias in ("one", "a"), ("other", "b"):
            pairs = lookup_join(
                pairs, boxes.narrowed(intervals.toDF(key, alias)), [key], "inner"
            )
        pairs = pairs.filter(is_candidate).select("one", "other")
        if span > 1:
            # These small rows are about to be exploded, so don't size partitions by their bytes.
            pairs = pairs.repartition(
                spark.sparkContext.defaultParallelism, "one", "other"
            )
    return pairs


def _interval_bounds(boxes: DataFrame, span: int, axes: range) -> DataFrame:
    """Return the id, label range and bounding box of each interval of `span` serial numbers."""
    if span == 1:
        box = "struct(label AS first_label, label AS last_label, low, high)"
        return boxes.selectExpr("serial", box)
    box = f"""struct(
        min(label) AS first_label, max(label) AS last_label,
        array({", ".join(f"min(low[{i}])" for i in axes)}) AS low,
        array({", ".join(f"max(high[{i}])" for i in axes)}) AS high)"""
    return aggregate(boxes.selectExpr("*", f"serial DIV {span} AS id"), ["id"], box)


def _explode_children(interval_col: str) -> str:
    first_child = f"{interval_col} * {FAN_OUT}"
    return f"explode(sequence({first_child}, {first_child} + {FAN_OUT - 1})) AS {interval_col}"


def _tile_side(pairs: DataFrame, width: int) -> int:
    """Return the blocks per tile side: as many as fit in a task, capped to keep all cores busy."""
    point_bytes = 8 * (width + 4)
    n_tiles = TILES_PER_CORE * pairs.sparkSession.sparkContext.defaultParallelism
    max_side = TILE_BYTES // (2 * BLOCK_ROWS * point_bytes)
    return max(1, min(max_side, math.isqrt(pairs.count() // n_tiles)))


def _joined(pairs: DataFrame, blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return each matched point's count of matching rows and an edge to its root, per tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(grid, tile.sort_by("serial"))

    side = _tile_side(pairs, len(grid.axes))
    endpoints = pairs.selectExpr(
        f"one DIV {side} AS down",
        f"other DIV {side} AS across",
        "stack(2, one, other, other, NULL) AS (serial, partner)",
    )
    tile_blocks = aggregate(
        endpoints, ["down", "across", "serial"], "collect_list(partner) AS partners"
    )
    tiles = tile_blocks.join(blocks.select("serial", "points").hint("merge"), "serial")
    return tiles.groupBy("down", "across").applyInArrow(
        find_edges, "point bigint, n_links bigint, node bigint, parent bigint"
    )


def _find_tile_edges(grid: Grid, tile: pa.Table) -> pa.Table:
    blocks = tile["points"].combine_chunks()
    points = blocks.flatten()
    offsets = list_offsets(blocks)
    intervals = dict(zip(tile["serial"].to_pylist(), map(range, offsets, offsets[1:])))
    sequence = grid.sequence(points.field("embedding"))
    ids, nodes, weights = (
        points.field(name).to_numpy() for name in ("point", "first", "weight")
    )
    degrees = np.zeros(len(points), np.int64)
    union_find = _UnionFind(len(points))
    for interval, candidates in zip(intervals.values(), tile["partners"].to_pylist()):
        for candidate in candidates:
            for left, right in grid.close_pairs(
                sequence, interval, intervals[candidate]
            ):
                if len(left):
                    np.add.at(degrees, left, weights[right])
                    np.add.at(degrees, right, weights[left])
                    union_find.link(left, right)
    columns = {
        "point": ids,
        "n_links": degrees,
        "node": nodes,
        "parent": nodes[union_find.roots()],
    }
    return pa.table(columns).filter(degrees > 0)


class _UnionFind:
    """Incremental connected components, with memory bounded by the number of nodes."""

    def __init__(self, n_nodes: int):
        self._roots = np.arange(n_nodes)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Buffer edges between different components, flushing once they outnumber the nodes."""
        endpoints = self._roots[np.stack([left, right])]
        if n_new := np.count_nonzero(is_new := endpoints[0] != endpoints[1]):
            self._waiting.append(endpoints[:, is_new])
            self._n_waiting += n_new
        if self._n_waiting > len(self._roots):
            self.roots()

    def roots(self) -> np.ndarray:
        """Flush buffered edges and return the smallest node in each node's component."""
        if self._waiting:
            self._roots = local_connected_components(
                len(self._roots), *np.hstack(self._waiting)
            )[self._roots]
            self._waiting, self._n_waiting = [], 0
        return self._roots
