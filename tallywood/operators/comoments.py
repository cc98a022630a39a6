"""Per-partition pairwise column moments, computed with matrix products over Arrow batches."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"

# Below this ratio of centred to raw sum of squares, catastrophic cancellation makes a pair's
# moments unreliable.
_CANCELLATION_THRESHOLD = 1e-6


class _Moments(NamedTuple):
    """Moment matrices. Entry `[a, b]` describes column `a` over rows where neither is missing."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def merged(self, other: "_Moments") -> "_Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        weight = other.n / np.maximum(n, 1)
        delta = other.mean - self.mean
        return _Moments(
            n,
            np.where(self.n > 0, self.mean + delta * weight, other.mean),
            self.squares + other.squares + delta * delta * self.n * weight,
            self.products + other.products + delta * delta.T * self.n * weight,
        )


def _shifted_moments(values: np.ndarray) -> tuple[_Moments, np.ndarray]:
    """Compute moments shifted by each column's first non-missing value; flag unstable entries."""
    is_present = ~np.isnan(values)
    shift = np.nan_to_num(values[is_present.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(is_present, values - shift, 0.0)
    mask = is_present.astype(float)
    n = mask.T @ mask
    sums = shifted.T @ mask
    shifted_mean = sums / np.maximum(n, 1)
    raw_squares = (shifted * shifted).T @ mask
    squares = raw_squares - sums * shifted_mean
    products = shifted.T @ shifted - sums * shifted_mean.T
    is_unstable = squares < _CANCELLATION_THRESHOLD * raw_squares
    return _Moments(n, shift[:, None] + shifted_mean, squares, products), is_unstable


def _batch_moments(values: np.ndarray) -> _Moments:
    """Compute a batch's moments, recomputing numerically unstable pairs on their complete rows.

    Recomputing gives exactly zero variance for a column that is constant on those rows.
    """
    moments, is_unstable = _shifted_moments(values)
    for pair in np.argwhere(np.triu(is_unstable | is_unstable.T)):
        pair_values = values[:, pair]
        recomputed, _ = _shifted_moments(
            pair_values[~np.isnan(pair_values).any(axis=1)]
        )
        for matrix, pair_matrix in zip(moments, recomputed):
            matrix[pair, pair[::-1]] = pair_matrix[0, 1], pair_matrix[1, 0]
    return moments


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of double columns to one `SCHEMA` row per pair `a <= b` that has data."""
    total = None
    with np.errstate(invalid="ignore", over="ignore"):
        for batch in filter(len, batches):
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            moments = _batch_moments(np.stack(columns).T)
            total = moments if total is None else total.merged(moments)
    if total is not None:
        a, b = np.nonzero(np.triu(total.n))
        yield pa.record_batch(
            {
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "n": total.n[a, b].astype(np.int64),
                "mean_a": total.mean[a, b],
                "mean_b": total.mean[b, a],
                "aa": total.squares[a, b],
                "bb": total.squares[b, a],
                "ab": total.products[a, b],
            }
        )
