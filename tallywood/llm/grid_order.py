"""Epsilon grid ordering and a recursive similarity join over intervals of the sorted vectors.

Unit vectors with high cosine similarity lie within a small distance epsilon of each other, as do
their projections onto any orthonormal axes. Sorting by grid cells of width epsilon along the
highest-variance axes keeps intervals spatially compact. Two intervals can be pruned when their
bounding boxes are more than epsilon apart, since they cannot contain a similar pair.

See Böhm, Braunmüller, Krebs and Kriegel, "Epsilon Grid Order" (2001).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from tallywood.llm.vectors import to_scaled_matrix, row_norms

LEAF_ROWS = 256

_TOLERANCE = 1e-6
_FLOAT32_EPSILON = 2.0**-23


@dataclass(frozen=True)
class Grid:
    """A grid defined by orthonormal axes (matrix columns) and a cosine similarity threshold."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The Euclidean distance between unit vectors at `min_cosine`, plus a small tolerance."""
        return math.sqrt(2 - 2 * self.min_cosine) + _TOLERANCE

    def sequence(self, embeddings: pa.ListArray) -> "Sequence":
        """Normalize and project embeddings for sorting or joining."""
        vectors = to_scaled_matrix(embeddings, len(self.axes))
        norms = row_norms(vectors)
        unit_vectors = vectors / norms[:, None]
        return Sequence(
            vectors, norms, unit_vectors.astype(np.float32), unit_vectors @ self.axes
        )

    def cells(self, embeddings: pa.ListArray) -> np.ndarray:
        """Return each vector's cell coordinates, which the grid order sorts lexicographically."""
        return np.floor(self.sequence(embeddings).places / self.epsilon).astype(
            np.int32
        )

    def close_pairs(
        self, sequence: "Sequence", left: range, right: range
    ) -> Iterator[tuple]:
        """Yield batches of similar index pairs (i, j) with i in `left`, j in `right` and i < j."""
        if left.start >= right.stop - 1:
            return
        (left_min, left_max), (right_min, right_max) = sequence.box(left), sequence.box(
            right
        )
        gaps = np.maximum(0, np.maximum(left_min - right_max, right_min - left_max))
        if gaps @ gaps > self.epsilon**2:
            return
        if max(len(left), len(right)) <= LEAF_ROWS:
            yield self._compared(sequence, left, right)
        elif len(left) >= len(right):
            yield from self.close_pairs(sequence, left[: len(left) // 2], right)
            yield from self.close_pairs(sequence, left[len(left) // 2 :], right)
        else:
            yield from self.close_pairs(sequence, left, right[: len(right) // 2])
            yield from self.close_pairs(sequence, left, right[len(right) // 2 :])

    def _compared(self, sequence: "Sequence", left: range, right: range) -> tuple:
        """Prefilter pairs in float32, allowing for worst-case rounding, then verify in float64."""
        unit_vectors = sequence.units
        cutoff = self.min_cosine - (unit_vectors.shape[1] + 4) * _FLOAT32_EPSILON
        is_candidate = (
            unit_vectors[left.start : left.stop]
            @ unit_vectors[right.start : right.stop].T
            >= cutoff
        )
        left_idx = left.start + np.flatnonzero(is_candidate.any(axis=1))
        if not len(left_idx):
            return left_idx, left_idx
        right_idx = right.start + np.flatnonzero(is_candidate.any(axis=0))
        vectors, norms = sequence.rows, sequence.lengths
        cosines = (
            vectors[left_idx]
            @ vectors[right_idx].T
            / np.outer(norms[left_idx], norms[right_idx])
        )
        left_hits, right_hits = np.nonzero(
            (cosines >= self.min_cosine) & (left_idx[:, None] < right_idx)
        )
        return left_idx[left_hits], right_idx[right_hits]


@dataclass(frozen=True)
class Sequence:
    """Vectors with their norms, float32 unit vectors, and unit-vector projections on the axes."""

    rows: np.ndarray
    lengths: np.ndarray
    units: np.ndarray
    places: np.ndarray
    _boxes: dict[range, tuple] = field(default_factory=dict)

    def box(self, interval: range) -> tuple[np.ndarray, np.ndarray]:
        """Return an interval's cached bounding box: the min and max projection on each axis."""
        if interval not in self._boxes:
            projections = self.places[interval.start : interval.stop]
            self._boxes[interval] = projections.min(axis=0), projections.max(axis=0)
        return self._boxes[interval]
