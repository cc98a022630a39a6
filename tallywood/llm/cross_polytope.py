"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

Each hash applies a pseudo-random rotation and returns the nearest signed axis. The rotation is
approximated by three rounds of random sign flips and a fast Hadamard transform. A bucket id
concatenates several hashes, the last of which may use fewer axes. Queries also probe the
next-closest buckets.

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallywood.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices, concat_ranges

_PASSES = 3
_VALUES_PER_BATCH = 1 << 19


def hadamard(values: np.ndarray) -> None:
    """Apply the fast Hadamard transform in place along the first axis.

    The array must be contiguous and its length must be a power of two.
    """
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        upper, lower = halves[:, 0], halves[:, 1]
        upper[:], lower[:] = upper + lower, upper - lower
    values *= len(values) ** -0.5


@dataclass(frozen=True)
class CrossPolytope:
    """`n_tables` hash tables of 2 ** `n_bits` buckets each, for `width`-dimensional vectors.

    A key stores the table index above the bucket bits. Only tables in the `chosen` slice are used.
    """

    width: int
    n_tables: int
    n_bits: int
    seed: int = 0
    chosen: slice = slice(None)

    @property
    def _tables(self) -> np.ndarray:
        return np.arange(self.n_tables)[self.chosen]

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        keys = np.tile(self._tables, (len(unit_vectors), 1))
        for rows in self.slices(len(unit_vectors)):
            for rotated in self._rotations(unit_vectors[rows]):
                axis = np.abs(rotated).argmax(axis=2, keepdims=True)
                is_negative = np.take_along_axis(rotated, axis, 2) < 0
                n_axes = rotated.shape[2]
                keys[rows] = (
                    keys[rows] * 2 * n_axes + (axis + n_axes * is_negative)[..., 0]
                )
        return keys

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` most likely keys per table, as one sorted row per vector."""
        keys = np.tile(self._tables[:, None], (len(unit_vectors), 1, 1))
        costs = np.zeros(keys.shape, np.float32)
        for rotated in self._rotations(unit_vectors):
            signed = np.concatenate([rotated, -rotated], axis=2)
            vertices = np.argsort(-signed, axis=2, kind="stable")
            scores = np.take_along_axis(signed, vertices, 2)
            # For two sorted lists, the pair of ranks (i, j) is in the top n sums only if i * j <= n.
            n_candidates = np.minimum(
                n_probes // np.arange(1, keys.shape[2] + 1), signed.shape[2]
            )
            key_idx = parent_indices(n_candidates)
            vertex_idx = concat_ranges(0, n_candidates)
            total_costs = (
                costs[..., key_idx]
                + np.square(scores[..., :1] - scores)[..., vertex_idx]
            )
            best = np.argsort(total_costs, axis=2, kind="stable")[..., :n_probes]
            costs = np.take_along_axis(total_costs, best, 2)
            keys = np.take_along_axis(keys, key_idx[best], 2) * signed.shape[2]
            keys += np.take_along_axis(vertices, vertex_idx[best], 2)
        return np.sort(keys.reshape(len(unit_vectors), -1), axis=1)

    def slices(self, n_vectors: int, n_probes: int = 1) -> Iterator[slice]:
        """Return batch slices small enough to hash or probe in bounded memory."""
        step = max(
            1, _VALUES_PER_BATCH // (len(self._tables) * max(self.width, 2 * n_probes))
        )
        return (slice(start, start + step) for start in range(0, n_vectors, step))

    def _rotations(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rotated coordinates used by each hash, with shape (vectors, tables, axes)."""
        size = 1 << (self.width - 1).bit_length()
        for bits_left in range(self.n_bits, 0, -size.bit_length()):
            rotated = np.zeros((size, len(self._tables), len(unit_vectors)), np.float32)
            rotated[: self.width] = unit_vectors.T[:, None]
            counters = np.arange(_PASSES * size * self.n_tables, dtype=np.uint64)
            bits = mix64(mix64(counters * GOLDEN_GAMMA + self.seed) + bits_left) >> 63
            for signs in (1 - 2 * bits.astype(np.float32)).reshape(
                _PASSES, size, -1, 1
            ):
                rotated *= signs[:, self.chosen]
                hadamard(rotated)
            yield np.ascontiguousarray(rotated[: 1 << (bits_left - 1)].T)
