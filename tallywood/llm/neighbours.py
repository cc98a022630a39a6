"""Approximate nearest neighbour search by cosine similarity, using multiprobe `cross_polytope` LSH.

Every distinct vector is indexed in every hash table. The probe count is tuned by computing exact
neighbours for a bounded sample of queries by brute force, then adding probes until the target recall
is reached. Vectors and probes are grouped into cells (ranges of buckets), and all candidates are
reranked by exact cosine similarity. Cells with too many vectors or queries are split into tiles.
Vectors are hashed and materialized once. The hash tables are then searched sequentially with a
running top-k per query, so only one table's shuffle data is on disk at a time.

Invalid vectors (see `vectors`) are excluded from both queries and candidates. Duplicate rows count
once, and an id with multiple vectors uses the smallest one. Ties are broken by lowest vec_id. Extra
columns are ignored, and empty input yields empty output.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywood.frames import aggregate, only_row, union_all
from tallywood.functions.sql import array_of, column_list
from tallywood.llm.arrays import (
    bounded_slices,
    list_offsets,
    lists,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallywood.llm.cross_polytope import CrossPolytope
from tallywood.llm.shards import Batches
from tallywood.llm.tasks import workspace
from tallywood.llm.vectors import (
    FINGERPRINT_COLUMNS,
    IS_VALID_VECTOR,
    to_scaled_matrix,
    row_norms,
    to_normalized_matrix,
    select_vectors,
)
from tallywood.operators.joins import lookup_join, measure_table, salted_join
from tallywood.storage import Scratch, stage_as_parquet

BUCKET_ROWS = 8
TILE_ROWS = 32_768

# Hash tables are batched into one pass only while their total vector components fit this limit.
COMPONENTS_PER_PASS = 1 << 23

_PRODUCTS_PER_BATCH = 1 << 21
_VECTOR = "first(embedding) AS embedding"


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. `recall` is measured on up to `n_trial_queries`, sampled by hash."""

    k: int = 5
    recall: float = 0.96
    n_tables: int = 16
    n_trial_queries: int = 256


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the k nearest vectors in `table` for each query, excluding the query's own id.

    Returns query_id, `rank` (1-based), vec_id and `score` (cosine similarity). A query returns fewer
    than k rows only if the table has fewer than k eligible vectors.
    """
    with workspace(table.sparkSession) as scratch:
        points = scratch.table(_points(_deduplicate_by_id(table), config.k + 1))
        valid_queries = scratch.table(_deduplicate_by_id(queries))
        distinct_queries = scratch.table(
            aggregate(
                valid_queries, FINGERPRINT_COLUMNS, _VECTOR, "min(vec_id) AS query"
            )
        )
        neighbours = _nearest_points(
            points, distinct_queries.drop(*FINGERPRINT_COLUMNS), config, scratch
        )
        query_ids = valid_queries.selectExpr("vec_id AS query_id", *FINGERPRINT_COLUMNS)
        query_ids = salted_join(
            query_ids, distinct_queries.drop("embedding"), FINGERPRINT_COLUMNS, "inner"
        )
        pairs = salted_join(query_ids, neighbours, ["query"], "inner")
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return stage_as_parquet(
            pairs.selectExpr("query_id", "explode(ids) AS vec_id", "score")
            .filter("vec_id != query_id")
            .selectExpr("query_id", rank, "vec_id", "score")
            .filter(f"rank <= {config.k}")
        )


def _deduplicate_by_id(table: DataFrame) -> DataFrame:
    valid_vectors = select_vectors(table).filter(IS_VALID_VECTOR)
    return select_vectors(
        aggregate(valid_vectors, ["vec_id"], "min(embedding) AS embedding")
    )


def _points(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Return each distinct embedding with its lowest `ids`. Higher ids always lose the tiebreak."""
    row_number = f"row_number() OVER (PARTITION BY {column_list(FINGERPRINT_COLUMNS)} ORDER BY vec_id) AS number"
    lowest_id_rows = vectors.selectExpr("*", row_number).filter(f"number <= {max_ids}")
    ids = "array_sort(collect_list(vec_id)) AS ids"
    return aggregate(lowest_id_rows, FINGERPRINT_COLUMNS, _VECTOR, ids).drop(
        *FINGERPRINT_COLUMNS
    )


def _nearest_points(
    points: DataFrame, queries: DataFrame, config: SearchConfig, scratch: Scratch
):
    """Return `ids` and `score` of the top k + 1 points per `query`, allowing for a self-match."""
    size_exprs = "count(*)", "coalesce(max(size(embedding)), 1)"
    (n_points, dim), (_, query_dim) = only_row(points, *size_exprs), only_row(
        queries, *size_exprs
    )
    n_bits = max(1, (n_points // BUCKET_ROWS).bit_length())
    lsh = CrossPolytope(max(dim, query_dim), config.n_tables, n_bits)
    n_probes = _probes_for_recall(lsh, points, queries, config)
    top_k, results = min(config.k + 1, n_points), []
    index = scratch.table(_with_hash_keys(points, lsh))
    scratch.release(points)
    tables_per_pass = max(1, COMPONENTS_PER_PASS // max(1, n_points * dim))
    passes = [
        replace(lsh, chosen=slice(t, t + tables_per_pass))
        for t in range(0, config.n_tables, tables_per_pass)
    ]
    while True:
        results.append(_search_index(passes, index, queries, n_probes, top_k, scratch))
        completed_queries = (
            results[-1].groupBy("query").count().filter(f"count = {top_k}")
        )
        queries = queries.join(completed_queries, "query", "anti")
        if n_probes >= 1 << n_bits or queries.isEmpty():
            return union_all(results)
        results[-1] = results[-1].join(completed_queries, "query", "semi")
        n_probes *= 8


def _with_hash_keys(points: DataFrame, lsh: CrossPolytope) -> DataFrame:
    """Add a `keys` column with each point's bucket key in every hash table."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            keys = lsh.keys(to_normalized_matrix(batch["embedding"], lsh.width)).ravel()
            offsets = lsh.n_tables * np.arange(len(batch) + 1)
            yield batch.append_column("keys", lists(keys, offsets))

    return points.mapInArrow(
        hash_batches, f"{points.schema.toDDL()}, keys array<bigint>"
    )


def _search_index(
    passes: list[CrossPolytope],
    index: DataFrame,
    queries: DataFrame,
    n_probes: int,
    top_k: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the `top_k` points per query across the hash tables of all passes."""
    previous_results: list[DataFrame] = []
    for lsh in passes:
        probes = scratch.table(_build_probes(queries, lsh, n_probes))
        candidates = _rerank_tiles(
            _build_tiles(lsh, index, probes, scratch), lsh.width, top_k
        )
        top_points = scratch.table(
            _top_k_per_query(union_all([candidates, *previous_results]), top_k)
        )
        scratch.release(probes, *previous_results)
        previous_results = [top_points]
    return top_points


def _top_k_per_query(candidates: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` distinct points per query. A point scores the same in every hash table."""
    rank = "dense_rank() OVER (PARTITION BY query ORDER BY score DESC, ids[0]) AS place"
    ranked = candidates.selectExpr("*", rank).filter(f"place <= {top_k}")
    return ranked.dropDuplicates(["query", "place"]).drop("place")


def _top_k_indices(
    query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the indices of the `top_k` candidates per query."""
    order = np.lexsort((ids, -scores, query_idx))
    starts, lengths = find_runs(query_idx[order])
    return order[concat_ranges(starts, np.minimum(lengths, top_k))]


def _first_ids(ids: pa.ListArray) -> np.ndarray:
    return ids.flatten().to_numpy()[list_offsets(ids)[:-1]]


def _probes_for_recall(
    lsh: CrossPolytope, points: DataFrame, queries: DataFrame, config: SearchConfig
) -> int:
    """Find the minimum probes per table (within 25%) to reach the target recall on a query sample."""
    sample = (
        queries.orderBy(F.xxhash64("query")).limit(config.n_trial_queries).toArrow()
    )
    query_vectors = to_normalized_matrix(
        sample["embedding"].combine_chunks(), lsh.width
    )
    ground_truth = _top_k_per_query(
        _exact_neighbours(points, query_vectors, config.k + 1), config.k + 1
    ).toArrow()
    neighbours = to_normalized_matrix(
        ground_truth["embedding"].combine_chunks(), lsh.width
    )
    query_idx = ground_truth["query"].to_numpy()
    is_not_self = (neighbours != query_vectors[query_idx]).any(axis=1)
    keys, query_idx = lsh.keys(neighbours[is_not_self]), query_idx[is_not_self]

    def count_hits(n_probes: int) -> int:
        return sum(
            np.isin(keys[query_idx == query], probe_keys).any(axis=1).sum()
            for rows in lsh.slices(len(query_vectors), n_probes)
            for query, probe_keys in enumerate(
                lsh.probes(query_vectors[rows], n_probes), rows.start
            )
        )

    low, high = 0, 1
    while high < 1 << lsh.n_bits and count_hits(high) < config.recall * len(keys):
        low, high = high, 4 * high
    while high > 1.25 * low + 1:
        mid = math.ceil(math.sqrt(low * high))
        if count_hits(mid) < config.recall * len(keys):
            low = mid
        else:
            high = mid
    return high


def _exact_neighbours(
    points: DataFrame, query_vectors: np.ndarray, top_k: int
) -> DataFrame:
    """Brute-force the `top_k` points per batch for a few normalized queries, indexed from 0."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = (
                query_vectors
                @ to_normalized_matrix(batch["embedding"], query_vectors.shape[1]).T
            )
            top_idx = np.argpartition(-scores, min(top_k, len(batch)) - 1)[:, :top_k]
            query_idx = np.repeat(np.arange(len(query_vectors)), top_idx.shape[1])
            neighbours = batch.take(top_idx.ravel()).append_column(
                "query", pa.array(query_idx)
            )
            yield neighbours.append_column(
                "score", pa.array(scores[query_idx, top_idx.ravel()])
            )

    return points.mapInArrow(
        score_batches, f"{points.schema.toDDL()}, query bigint, score double"
    )


def _cell_bits(lsh: CrossPolytope) -> int:
    return min(lsh.n_bits, (TILE_ROWS // (4 * BUCKET_ROWS)).bit_length())


def _build_probes(queries: DataFrame, lsh: CrossPolytope, n_probes: int) -> DataFrame:
    """Return one row per query and probed cell, with the bucket `keys` to probe in that cell."""
    cell_bits = _cell_bits(lsh)

    def explode_by_cell(batches: Batches) -> Batches:
        for batch in batches:
            for rows in lsh.slices(len(batch), n_probes):
                keys = lsh.probes(
                    to_normalized_matrix(batch["embedding"][rows], lsh.width), n_probes
                )
                row_idx = np.repeat(np.arange(len(keys)), keys.shape[1])
                keys = keys.ravel()
                starts, _ = find_runs(keys >> cell_bits, row_idx)
                exploded = batch[rows].take(row_idx[starts])
                yield exploded.append_column(
                    "keys", lists(keys, np.append(starts, len(keys)))
                )

    return queries.mapInArrow(
        explode_by_cell, f"{queries.schema.toDDL()}, keys array<bigint>"
    )


def _build_tiles(
    lsh: CrossPolytope, index: DataFrame, probes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign points and queries, with their bucket `keys`, to tiles, replicating them as needed."""
    tables = range(lsh.n_tables)[lsh.chosen]
    keys_expr = (
        f"explode({array_of(f'array(keys[{table}])' for table in tables)}) AS keys"
    )
    combined = union_all([index.selectExpr("embedding", "ids", keys_expr), probes])
    combined = combined.selectExpr(
        "*", f"shiftright(keys[0], {_cell_bits(lsh)}) AS cell"
    )
    grid_sizes = aggregate(
        combined,
        ["cell"],
        f"int(ceil(count(ids) / {TILE_ROWS})) AS n_across",
        f"int(ceil(count(query) / {TILE_ROWS})) AS n_down",
    )
    skewed_cells = measure_table(
        scratch.table(grid_sizes.filter("n_across > 1 OR n_down > 1"))
    )
    return (
        lookup_join(combined, skewed_cells, ["cell"])
        .selectExpr("*", _partition_expr("ids[0]", "n_across", "across"))
        .selectExpr("*", _partition_expr("query", "n_down", "down"))
        .drop("n_across", "n_down")
    )


def _partition_expr(id_expr: str, n_partitions: str, alias: str) -> str:
    """Build SQL that hash-partitions one side by id and replicates the other to all partitions."""
    n = f"greatest({n_partitions}, 1)"
    partitions = f"IF({id_expr} IS NULL, sequence(0, {n} - 1), array(pmod(hash({id_expr}), {n})))"
    return f"explode({partitions}) AS {alias}"


def _rerank_tiles(tiles: DataFrame, dim: int, top_k: int) -> DataFrame:
    def rerank_tile(tile: pa.Table) -> pa.Table:
        batch = pa.concat_batches(tile.to_batches())
        points = batch.filter(batch["ids"].is_valid())
        queries = batch.filter(batch["ids"].is_null())
        points = points.take(np.argsort(points["keys"].flatten()))
        query_idx, point_idx, scores = _top_k_in_buckets(points, queries, dim, top_k)
        columns = {
            "query": queries["query"].take(query_idx),
            "ids": points["ids"].take(point_idx),
        }
        return pa.table({**columns, "score": scores})

    return tiles.groupBy("cell", "across", "down").applyInArrow(
        rerank_tile, "query bigint, ids array<bigint>, score double"
    )


def _top_k_in_buckets(
    points: pa.RecordBatch, queries: pa.RecordBatch, dim: int, top_k: int
):
    """Find the `top_k` points in each query's probed buckets.

    Returns arrays of query row indices, point row indices and cosine similarities.
    """
    keys = points["keys"].flatten().to_numpy()
    probe_keys = queries["keys"].flatten().to_numpy()
    starts = np.searchsorted(keys, probe_keys)
    offsets = list_offsets(queries["keys"])
    sizes = np.searchsorted(keys, probe_keys, "right") - starts
    probe_to_query = parent_indices(np.diff(offsets))
    point_vectors = to_scaled_matrix(points["embedding"], dim)
    query_vectors = to_scaled_matrix(queries["embedding"], dim)
    point_norms = row_norms(point_vectors)
    query_norms = row_norms(query_vectors)
    ids = _first_ids(points["ids"])
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_slice in bounded_slices(
        np.add.reduceat(sizes, offsets[:-1]), _PRODUCTS_PER_BATCH // dim
    ):
        probe_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
        query_idx = np.repeat(probe_to_query[probe_slice], sizes[probe_slice])
        point_idx = concat_ranges(starts[probe_slice], sizes[probe_slice])
        dot_products = (query_vectors[query_idx] * point_vectors[point_idx]).sum(axis=1)
        scores = dot_products / (query_norms[query_idx] * point_norms[point_idx])
        top_idx = _top_k_indices(query_idx, scores, ids[point_idx], top_k)
        results.append((query_idx[top_idx], point_idx[top_idx], scores[top_idx]))
    return map(np.concatenate, zip(*results))
