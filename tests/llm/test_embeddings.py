import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywood.llm import embedding_dedup, grid_order, neighbours, queries
from tallywood.llm.cross_polytope import CrossPolytope, hadamard
from tests.llm.samples import to_multiset, reference_connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int, score string, ids string, point string"

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def table(frame, rows):
    return frame(VECTOR_SCHEMA, [(*row, "a", "b", "c") for row in rows]).coalesce(3)


def valid_rows_and_cosines(rows):
    """Return the valid rows and their pairwise cosine similarity matrix."""
    rows = [
        (id, vector, label)
        for id, vector, label in rows
        if id is not None
        and vector
        and any(vector)
        and np.isfinite(np.array(vector, float)).all()
    ]
    width = max(len(row[1]) for row in rows)
    unit_vectors = np.array(
        [[*np.divide(v, math.hypot(*v)), *[0] * (width - len(v))] for _, v, _ in rows]
    )
    return rows, unit_vectors @ unit_vectors.T


def reference_components(all_rows):
    rows, cosines = valid_rows_and_cosines(
        [row for row in all_rows if row[2] is not None]
    )
    ids, labels = (np.array([row[i] for row in rows]) for i in (0, 2))
    adjacency = (
        (cosines >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    result = [
        (id, n, roots[id], id == roots[id])
        for id, n in zip(ids.tolist(), adjacency.sum(axis=1))
    ]
    return result + [(row[0], 0, row[0], True) for row in all_rows if row not in rows]


def reference_neighbours(all_rows, query_ids):
    rows, cosines = valid_rows_and_cosines(all_rows)
    ids = [row[0] for row in rows]
    return {
        id: sorted(
            {
                (-round(score, 12), vec_id)
                for score, vec_id in zip(scores, ids)
                if vec_id != id
            }
        )
        for id, scores in zip(ids, cosines)
        if id in query_ids
    }


def recall(actual, ground_truth):
    """Validate the ranks and scores in `actual` and return recall@5 against the ground truth."""
    n_hits = 0
    for query_id, ranking in ground_truth.items():
        top_k = sorted(
            (row for row in actual if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5][: len(ranking)]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        exact_scores = {vec_id: -score for score, vec_id in ranking}
        assert [row.score for row in top_k] == pytest.approx(
            [exact_scores[row.vec_id] for row in top_k]
        )
        n_hits += len(
            {row.vec_id for row in top_k} & {vec_id for _, vec_id in ranking[:5]}
        )
    assert {row.query_id for row in actual} == ground_truth.keys()
    return n_hits / len(actual)


def clustered_rows(n_rows, width):
    rng = np.random.default_rng(16)
    centres = rng.normal(size=(n_rows // 8, width))
    vectors = centres[rng.zipf(1.3, n_rows) % len(centres)] + rng.normal(
        0, 0.15, (n_rows, width)
    )
    rows = [(n, vector.tolist(), min(n % 5, 2)) for n, vector in enumerate(vectors)]
    edge_cases = [
        *((-1 - n, rows[0][1], 0) for n in range(30)),
        *((10_000 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)),
        (10_010, (vectors[1] * 2.0**-700).tolist(), 1),
        (10_011, (vectors[1] * 2.0**700).tolist(), 1),
        (10_020, rows[2][1][:-1], 2),
        (10_021, rows[0][1], None),
        (None, rows[0][1], 0),
        rows[3],
    ]
    return rows + edge_cases


def sample_vectors(sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")
    return [tuple(row.values()) for row in embeddings.to_pylist()]


@pytest.mark.parametrize("block_rows", [2048, 12])
def test_edges_and_components_match_brute_force(frame, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(embedding_dedup, "FAN_OUT", 4)
    monkeypatch.setattr(grid_order, "LEAF_ROWS", 8)
    rows = clustered_rows(500, 6)
    actual = embedding_dedup.near_duplicate_vectors(table(frame, rows)).collect()
    assert to_multiset(actual) == to_multiset(reference_components(rows))


def test_tiled_join_handles_large_cluster(frame, many_partitions, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 7)
    monkeypatch.setattr(embedding_dedup, "_tile_side", lambda pairs, width: 5)
    rng = np.random.default_rng(21)
    vectors = np.vstack([rng.normal(1, 0.12, (150, 16)), rng.normal(size=(300, 16))])
    rows = [(n, vector.tolist(), n // 400) for n, vector in enumerate(vectors)]
    actual = embedding_dedup.near_duplicate_vectors(table(frame, rows)).collect()
    assert to_multiset(actual) == to_multiset(reference_components(rows))
    assert sum(row.component_id == 0 for row in actual) == 150


@pytest.mark.parametrize("width", [2, 64, 1536])
def test_threshold_comparison_uses_double_precision(width):
    rng = np.random.default_rng(22)
    grid = grid_order.Grid(np.eye(width)[:, :2], 0.98)
    for cosine in [0.98 - 1e-12, 0.98 + 1e-12] * 50:
        base, orthogonal = np.linalg.qr(rng.normal(size=(width, 2)))[0].T
        pair = grid.sequence(
            pa.array([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])
        )
        n_edges = sum(
            len(indices) for indices, _ in grid.close_pairs(pair, range(1), range(1, 2))
        )
        assert n_edges == (cosine > 0.98)


def test_prunes_distant_intervals(monkeypatch):
    monkeypatch.setattr(grid_order, "LEAF_ROWS", 32)
    grid = grid_order.Grid(np.eye(3), 0.98)
    vectors = pa.array(np.random.default_rng(17).normal(size=(4096, 3)).tolist())
    ordered = grid.sequence(vectors.take(np.lexsort(grid.cells(vectors).T[::-1])))
    assert (
        len(list(grid.close_pairs(ordered, range(4096), range(4096))))
        < 0.2 * 128 * 129 / 2
    )


def test_hadamard_transform_is_orthogonal():
    matrix = np.eye(16)
    hadamard(matrix)
    assert np.allclose(matrix @ matrix.T, np.eye(16))
    assert np.allclose(np.abs(matrix), 0.25)


@pytest.mark.parametrize("width", [1, 5, 64])
def test_multiprobe_expands_from_query_bucket_to_all_buckets(width):
    lsh = CrossPolytope(width, n_tables=3, n_bits=9)
    vectors = np.random.default_rng(18).normal(size=(20, width))
    assert (lsh.probes(vectors, 1) == lsh.keys(vectors)).all()
    for fewer_probes, more_probes in zip(
        lsh.probes(vectors, 4), lsh.probes(vectors, 30)
    ):
        assert set(fewer_probes) < set(more_probes)
    assert (lsh.probes(vectors, 512) == np.arange(3 * 512)).all()
    last_two_tables = CrossPolytope(width, n_tables=3, n_bits=9, chosen=slice(1, 3))
    assert (last_two_tables.probes(vectors, 4) == lsh.probes(vectors, 4)[:, 4:]).all()


@pytest.mark.parametrize("tile_rows", [32_768, 64])
def test_neighbours_meet_target_recall_with_exact_scores(frame, monkeypatch, tile_rows):
    monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_PASS", 5000 * tile_rows)
    rows = clustered_rows(2000, 24)
    vectors_df = table(frame, rows)
    queries_df = vectors_df.filter("vec_id % 10 IN (0, 1, 3)")
    actual = neighbours.nearest_neighbours(vectors_df, queries_df).collect()
    query_ids = {
        id for id, _, _ in rows if id is not None and math.fmod(id, 10) in (0, 1, 3)
    }
    assert recall(actual, reference_neighbours(rows, query_ids)) >= 0.9
    assert sorted(row.vec_id for row in actual if row.query_id == -30) == [
        -29,
        -28,
        -27,
        -26,
        -25,
    ]


def test_small_table_returns_all_candidates(frame):
    rows = [
        (0, [1.0, 0.0], 0),
        (1, [-1.0, 0.0], 0),
        (2, [0.0, 3.0], None),
        (3, None, 0),
    ]
    vectors_df = table(frame, [*rows, (2, [5.0, 5.0], 0)])
    low_recall_config = neighbours.SearchConfig(recall=0, n_tables=1)
    actual = neighbours.nearest_neighbours(
        vectors_df, vectors_df, low_recall_config
    ).collect()
    assert recall(actual, reference_neighbours(rows, {0, 1, 2, 3})) == 1


def test_empty_tables(frame):
    empty_df = table(frame, [])
    assert embedding_dedup.near_duplicate_vectors(empty_df).collect() == []
    assert neighbours.nearest_neighbours(empty_df, empty_df).collect() == []


def test_queries_match_reference_on_full_table(spark, sample_dir):
    rows = sample_vectors(sample_dir)
    actual = queries.embedding_components(spark, sample_dir).collect()
    assert to_multiset(actual) == to_multiset(reference_components(rows))
    ground_truth = reference_neighbours(
        rows, {row[0] for row in rows if row[0] % 50 == 0}
    )
    assert (
        recall(queries.embedding_neighbours(spark, sample_dir).collect(), ground_truth)
        >= 0.9
    )
