"""Longest previous factors (LPF) from a suffix array.

Among the suffixes of earlier documents, the one with the longest common prefix (LCP) with a given
suffix is its nearest neighbour on either side in suffix order: the previous or the next smaller
value. The LCP of the two is the minimum of the LCP array between them.

See Crochemore and Ilie, "Computing Longest Previous Factor in linear time" (2008).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_fixed_width_strings(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to binary strings that Arrow can sort and hash."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers)


def longest_previous_factors(
    suffixes: np.ndarray, ranks: np.ndarray, min_len: int = 1
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix of a smaller rank.

    Suffixes are rows of bytes, truncated or padded to a fixed width. Factors shorter than
    `min_len` are reported as 0.
    """
    suffix_array = (
        pc.array_sort_indices(to_fixed_width_strings(suffixes))
        .to_numpy()
        .view(np.int64)
    )
    sorted_suffixes = suffixes.take(suffix_array, axis=0)
    ranks = ranks[suffix_array]
    is_mismatch = np.ones(
        (len(sorted_suffixes) + 1, sorted_suffixes.shape[1] + 1), bool
    )
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=is_mismatch[1:-1, :-1])
    lcp = is_mismatch.argmax(axis=1)
    prev_lcp = _lcp_with_previous_smaller(ranks, lcp[:-1], min_len)
    next_lcp = _lcp_with_previous_smaller(ranks[::-1], lcp[:0:-1], min_len)[::-1]
    factors = np.empty(len(sorted_suffixes), np.int64)
    factors[suffix_array] = np.maximum(prev_lcp, next_lcp)
    return np.where(factors >= min_len, factors, 0)


def _lcp_with_previous_smaller(
    ranks: np.ndarray, lcp: np.ndarray, min_len: int
) -> np.ndarray:
    """Compute each suffix's LCP with the previous smaller rank by vectorised pointer jumping."""
    pointers = np.arange(len(ranks)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_len)
    while len(active := active[ranks[pointers[active]] >= ranks[active]]):
        prev = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[prev]),
            pointers[prev],
        )
        active = active[min_lcp[active] >= min_len]
    return min_lcp
