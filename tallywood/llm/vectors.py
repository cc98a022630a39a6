"""Shared helpers for vector operators on tables with `vec_id` and `embedding` columns.

A vector is valid if it has a non-null id, all components are finite and at least one is non-zero.
Shorter vectors are treated as zero-padded. Cosine similarity is computed in double precision.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywood.llm.arrays import list_offsets

IS_VALID_VECTOR = """coalesce(
    vec_id IS NOT NULL
    AND NOT array_contains(transform(embedding, x -> x * 0 <=> 0), false)
    AND (array_max(embedding) != 0 OR array_min(embedding) != 0),
    false)"""


# Sorting by array columns is very slow in Spark, so identical vectors are matched on a 128-bit hash.
FINGERPRINT_COLUMNS = ["hash_0", "hash_1"]


def select_vectors(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select vec_id, embedding, `FINGERPRINT_COLUMNS` and `extra_columns`.

    Single-precision embeddings keep their type; all others are cast to double precision.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    embedding_expr = (
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS embedding"
    )
    hash_exprs = (
        f"xxhash64({seed}, embedding) AS {name}"
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    )
    return df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", embedding_expr, *hash_exprs, *extra_columns
    )


def to_scaled_matrix(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    """Convert valid vectors to a matrix of doubles with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow or
    underflow when squaring.
    """
    matrix = np.zeros((len(embeddings), n_dims))
    matrix[np.arange(n_dims) < np.diff(list_offsets(embeddings))[:, None]] = (
        embeddings.flatten()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def to_normalized_matrix(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    """Convert valid vectors to a matrix of L2-normalized rows."""
    matrix = to_scaled_matrix(embeddings, n_dims)
    return matrix / row_norms(matrix)[:, None]
