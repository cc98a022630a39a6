"""Elias-Fano encoding of sorted integers, with random access.

For n values up to u, the lowest log2(u / n) bits of each are stored verbatim. The high bits of
value i are encoded by the position of the i-th set bit in a bit vector of under 3n bits. This is
within two bits per value of optimal. The position of every 256th set bit is also stored, so
`select` scans only a few words.

See Vigna, "Quasi-succinct indices" (2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

ONES_PER_SAMPLE = 256

# Header fields: value count, low bits per value, and the lengths of the two word arrays.
_HEADER = "<4I"
_WORD, _SAMPLE = np.dtype("<u8"), np.dtype("<u4")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """An encoded non-decreasing sequence of unsigned 64-bit integers."""

    n_values: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted array, which must have fewer than a billion values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must be in ascending order")
        n_values = len(values)
        low_bits = max(
            0, (int(values.max(initial=0)) // max(n_values, 1)).bit_length() - 1
        )
        bits = np.unpackbits(
            values.astype(_WORD).view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        set_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            n_values
        )
        unary = np.zeros(set_positions.max(initial=0) + 1, np.uint8)
        unary[set_positions] = 1
        samples = set_positions[::ONES_PER_SAMPLE].astype(_SAMPLE)
        return cls(
            n_values,
            low_bits,
            _words(bits[:, :low_bits].ravel()),
            _words(unary),
            samples,
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at `indices`."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.n_values)).any():
            raise IndexError(f"The sequence has {self.n_values} values")
        highs = (self._place_of_one(indices) - indices).astype(np.uint64)
        return highs << np.uint64(self.low_bits) | self._low_parts(indices)

    def _place_of_one(self, ranks: np.ndarray) -> np.ndarray:
        sampled = self.samples[ranks // ONES_PER_SAMPLE].astype(np.int64)
        to_skip = ranks % ONES_PER_SAMPLE
        word_idx = sampled >> 6
        first_bit = (sampled & 63).astype(_WORD)
        words = self.highs[word_idx] >> first_bit << first_bit
        pending = np.flatnonzero(np.bitwise_count(words) <= to_skip)
        while len(pending):
            to_skip[pending] -= np.bitwise_count(words[pending])
            word_idx[pending] += 1
            words[pending] = self.highs[word_idx[pending]]
            pending = pending[np.bitwise_count(words[pending]) <= to_skip[pending]]
        positions = word_idx << 6
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(words & np.uint64((1 << half_width) - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip -= in_upper_half * lower_popcount
            positions += in_upper_half * half_width
            words = np.where(in_upper_half, words >> np.uint64(half_width), words)
        return positions

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(indices * self.low_bits, 64)
        shift = shift.astype(np.uint64)
        carry_bits = (
            self.lows.take(word_idx + 1, mode="clip") << (np.uint64(63) - shift) << _ONE
        )
        return (self.lows[word_idx] >> shift | carry_bits) & np.uint64(
            (1 << self.low_bits) - 1
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by the low bits, the bit vector and the samples."""
        header = struct.pack(
            _HEADER, self.n_values, self.low_bits, len(self.lows), len(self.highs)
        )
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_buffer(cls, buffer, offset: int = 0) -> "EliasFano":
        """Return a zero-copy view of the serialized sequence starting at byte `offset`."""
        n_values, low_bits, n_lows, n_highs = struct.unpack_from(
            _HEADER, buffer, offset
        )
        offset += struct.calcsize(_HEADER)
        words = np.frombuffer(buffer, _WORD, n_lows + n_highs, offset)
        n_samples = -(-n_values // ONES_PER_SAMPLE)
        samples = np.frombuffer(buffer, _SAMPLE, n_samples, offset + words.nbytes)
        return cls(n_values, low_bits, words[:n_lows], words[n_lows:], samples)


def _words(bits: np.ndarray) -> np.ndarray:
    padding = np.zeros(64 - len(bits) % 64, np.uint8)
    return np.packbits(np.concatenate([bits, padding]), bitorder="little").view(_WORD)
