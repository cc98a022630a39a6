"""Task-local counting and lookup of keys, which are 64-bit integers or non-empty byte strings.

A corpus produces one integer key per byte. Sorting these keys, or looking them up in a flat array,
is several times faster than using a general-purpose hash table.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywood.llm.arrays import GOLDEN_GAMMA, flat_bytes, hash_spans, mix64, find_runs

_SLOTS_PER_KEY = 3
_PARTS_PER_BATCH = 8


def count_distinct_keys(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct keys and their occurrence counts."""
    if pa.types.is_integer(keys.type):
        sorted_keys = np.sort(keys)
        starts, counts = find_runs(sorted_keys)
        return pa.array(sorted_keys[starts]), counts
    encoded = keys.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices)


def distinct(arrays: Iterable[pa.Array]) -> pa.Array:
    """Deduplicate keys across one or more arrays, buffering only a few arrays at a time."""
    buffer = []
    for keys in arrays:
        buffer.append(count_distinct_keys(keys)[0])
        if len(buffer) == _PARTS_PER_BATCH:
            buffer = [count_distinct_keys(pa.concat_arrays(buffer))[0]]
    return count_distinct_keys(pa.concat_arrays(buffer))[0]


def hashed(keys: pa.Array) -> np.ndarray:
    """Return an unsigned hash of each key."""
    return (
        mix64(_hash_keys(keys)) if pa.types.is_integer(keys.type) else _hash_keys(keys)
    )


def _hash_keys(keys: pa.Array) -> np.ndarray:
    if pa.types.is_integer(keys.type):
        return keys.to_numpy().view(np.uint64)
    data, offsets = flat_bytes(keys)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def build_value_lookup(
    keys: pa.Array, values: pa.Array
) -> Callable[[pa.Array], np.ndarray]:
    """Build a vectorized lookup function from distinct `keys` to their finite `values`.

    Callers only query known keys, so strings can be looked up by hash if no hashes collide.
    """
    values, hashes = values.to_numpy(), _hash_keys(keys)
    if not np.diff(np.sort(hashes)).all():
        return lambda query_keys: values[pc.index_in(query_keys, keys).to_numpy()]
    table = _PerfectTable(hashes, values)
    return lambda query_keys: table[_hash_keys(query_keys)]


class _PerfectTable:
    """A perfect hash table that stores only values. Collisions go to a smaller overflow table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, depth: int = 1):
        n_bits = (_SLOTS_PER_KEY * len(keys)).bit_length()
        self._factor = mix64(np.array([depth], np.uint64) * GOLDEN_GAMMA) | 1
        self._shift = 64 - n_bits
        slots = self._slots(keys)
        collides = np.bincount(slots)[slots] > 1
        self._values = np.zeros(1 << n_bits)
        self._values[slots] = np.where(collides, np.nan, values)
        if collides.any():
            self._behind = _PerfectTable(keys[collides], values[collides], depth + 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * self._factor >> self._shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        values = self._values.take(self._slots(keys))
        if len(overflow_idx := np.flatnonzero(np.isnan(values))):
            values[overflow_idx] = self._behind[keys[overflow_idx]]
        return values
