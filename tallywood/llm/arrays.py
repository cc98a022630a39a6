"""NumPy and Arrow helpers for ragged arrays: many short lists stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 mixer with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` over all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element in any key."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `limit`, or with one oversized item."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying `data`. `offsets` are in elements, not bytes."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [
        None,
        offsets_buffer,
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the offsets into `column.flatten()` for a list array without nulls."""
    return lengths_to_offsets(column.value_lengths().to_numpy())


def integers_at(data: np.ndarray, dtype: str) -> np.ndarray:
    """View contiguous bytes as overlapping integers, one starting at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the `values` found in the ascending array `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, based only on its content."""
    words = integers_at(np.concatenate([data, np.zeros(8, np.uint8)]), "<u8")

    def hash_lanes(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - n_remaining, 0)).view(np.uint64)
        return mix64(
            (words[positions] << excess_bits)
            + n_remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = lengths.astype(np.int64, copy=False)
    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_tail_lanes = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_tail_lanes)
        lane_offsets = concat_ranges(1, n_tail_lanes) << 3
        tail_hashes = hash_lanes(
            starts[span_ids] + lane_offsets, lengths[span_ids] - lane_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_lanes)[:-1]
        )
    return hashes
