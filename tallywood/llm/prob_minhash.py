"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures.

A text is modelled as a distribution over its shingles: lower-cased word n-grams, weighted by
frequency. The probability Jaccard similarity of two texts is the probability that consistent
sampling draws the same shingle from both. If no shingle repeats, it equals set Jaccard similarity.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018), and Ertl, "ProbMinHash" (2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallywood.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)
from tallywood.llm.words import hash_words

_TEXT_BITS = 14
_ARRIVALS_PER_BATCH = 1 << 16

MAX_TEXTS = 1 << _TEXT_BITS


class Shingles(NamedTuple):
    """The distinct shingle hashes of a batch of texts, with their counts and per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Shingle each text. Fewer than `n_words` words give one shingle; zero words give none."""
        if len(texts) > MAX_TEXTS:
            raise ValueError(f"At most {MAX_TEXTS} texts can be shingled at once")
        word_hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        starts = offsets[:-1] + n_words * np.arange(len(texts))
        padded = np.zeros(len(word_hashes) + n_words * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, lengths)] = word_hashes
        rolling_hashes = np.zeros(len(padded) - n_words, np.uint64)
        for shift in range(n_words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        n_shingles = np.maximum(lengths - n_words + 1, lengths > 0)
        keys = parent_indices(n_shingles).view(np.uint64) << (64 - _TEXT_BITS)
        keys |= mix64(rolling_hashes[concat_ranges(starts, n_shingles)]) >> _TEXT_BITS
        keys.sort()
        run_starts, weights = find_runs(keys)
        text_idx = (keys[run_starts] >> (64 - _TEXT_BITS)).view(np.int64)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return cls(keys[run_starts] << _TEXT_BITS, weights, offsets)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one row of registers per text. The fraction of equal registers estimates similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Each arrival is assigned to a
    random register, which keeps the shingle that arrives first. Sampling stops for a shingle once
    its time exceeds that of every register of its text, which for long texts takes one arrival.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    registers = np.zeros(n_texts * n_registers, np.uint64)
    seeds = shingles.hashes
    rates = shingles.weights
    rows = parent_indices(np.diff(shingles.offsets))
    elapsed, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        draws = (
            np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        for batch in bounded_slices(
            np.full(len(seeds), len(draws)), _ARRIVALS_PER_BATCH
        ):
            bits = mix64(seeds[batch] + draws)
            interarrival_times = np.log(((bits >> 24) + 0.5) / 2**40) / -rates[batch]
            arrival_times = elapsed[batch] + np.cumsum(interarrival_times, axis=0)
            slots = rows[batch] * n_registers + (
                (bits & 0xFFFFFF) * n_registers >> 24
            ).view(np.int64)
            np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
            draw_idx, shingle_idx = np.nonzero(arrival_times == min_times[slots])
            registers[slots[draw_idx, shingle_idx]] = seeds[batch][shingle_idx]
            elapsed[batch] = arrival_times[-1]
        active = elapsed < min_times.reshape(n_texts, -1).max(axis=1)[rows]
        seeds = seeds[active]
        rates = rates[active]
        rows = rows[active]
        elapsed = elapsed[active]
        n_drawn += len(draws)
    return registers.reshape(n_texts, n_registers)


def band_buckets(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature, together with its band index, to an LSH bucket."""
    buckets = np.arange(n_bands, dtype=np.uint64)
    for row in np.hsplit(registers, registers.shape[1] // n_bands):
        buckets = mix64(buckets + row)
    return buckets.view(np.int64)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact similarity from each distribution's probabilities of common elements."""
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    # The denominator for i is the sum over all j of max(left[j] / left[i], right[j] / right[i]).
    denominators = (1 - np.cumsum(left)) / left + (
        1 - right.sum() + np.cumsum(right)
    ) / right
    return float((1 / denominators).sum())


def similarity_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an upper bound on similarity from each side's probability mass on common elements."""
    return left * right / np.maximum(left + right - left * right, np.finfo(float).tiny)
