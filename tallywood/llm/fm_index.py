"""A bidirectional FM-index over a delimited vocabulary, with vectorized match extension.

The words are concatenated into one circular text, `#one#two#three`. Each substring corresponds to
a suffix array interval of the text and an interval of the same size for the reversed text. The two
are kept synchronized, so a match can be extended left or right in any order.

See Lam et al., "High Throughput Short Read Alignment via Bi-directional BWT" (2009), and Claude,
Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallywood.llm.arrays import lengths_to_offsets, concat_ranges

DELIMITER = 0
LEFT, RIGHT = -1, 1


class Matches(NamedTuple):
    """A batch of matches: search ID, forward and reverse interval starts, and interval size."""

    search: np.ndarray
    forward: np.ndarray
    reverse: np.ndarray
    size: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "Matches":
        """Select matches by index array, boolean mask or slice."""
        return Matches(*(column[selector] for column in self))

    def facing(self, direction: int) -> "Matches":
        """Swap the intervals for `RIGHT`, which is a left extension in the reversed text."""
        if direction == LEFT:
            return self
        return self._replace(forward=self.reverse, reverse=self.forward)

    @staticmethod
    def joined(*batches: "Matches") -> "Matches":
        """Concatenate batches of matches."""
        return Matches(*map(np.concatenate, zip(*batches)))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort the rotations of `text` by prefix doubling. The text must be aperiodic."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_pairs = ranks << 32 | np.roll(ranks, -prefix_length)
        unique_pairs, ranks = np.unique(rank_pairs, return_inverse=True)
        if len(unique_pairs) == len(text):
            return np.argsort(ranks)
        prefix_length *= 2


class _WaveletMatrix:
    """A wavelet matrix over the Burrows-Wheeler transform, with one rank table per bit."""

    def __init__(self, text: np.ndarray):
        symbols = text[build_suffix_array(text) - 1]
        counts = np.bincount(text)
        self._zeros_before = {}
        for bit in reversed(range(len(counts).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._zeros_before[bit] = lengths_to_offsets(is_zero).astype(np.int32)
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        self._to_rank = (
            lengths_to_offsets(counts)[:-1] - np.unique(symbols, return_index=True)[1]
        )

    def extended(self, matches: Matches, symbols: np.ndarray) -> Matches:
        for bit in self._zeros_before:
            matches = self._narrowed(matches, bit, symbols >> bit & 1 == 1)
        return self._ranked(matches, symbols).take(matches.size > 0)

    def branched(self, matches: Matches) -> tuple[Matches, np.ndarray]:
        symbols = np.zeros(len(matches.size), np.int64)
        for bit in self._zeros_before:
            matches = Matches.joined(
                *(self._narrowed(matches, bit, is_one) for is_one in (False, True))
            )
            symbols = np.concatenate([symbols, symbols | 1 << bit])[matches.size > 0]
            matches = matches.take(matches.size > 0)
        return self._ranked(matches, symbols), symbols

    def _narrowed(
        self, matches: Matches, bit: int, is_one: np.ndarray | bool
    ) -> Matches:
        """Narrow by one bit of the BWT symbol. Smaller symbols sort first in the reverse interval."""
        zeros_before = self._zeros_before[bit]
        start_rank = zeros_before[matches.forward]
        n_zeros = zeros_before[matches.forward + matches.size] - start_rank
        return Matches(
            matches.search,
            np.where(
                is_one, zeros_before[-1] + matches.forward - start_rank, start_rank
            ),
            matches.reverse + n_zeros * is_one,
            np.where(is_one, matches.size - n_zeros, n_zeros),
        )

    def _ranked(self, matches: Matches, symbols: np.ndarray) -> Matches:
        return matches._replace(forward=matches.forward + self._to_rank[symbols])


class FmIndex:
    """An index of distinct words in ascending order. The rank of `#word#` is the word's index.

    `text` holds the encoded symbols, and `starts` holds each word's start offset.
    """

    def __init__(self, words: Sequence[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.starts = lengths_to_offsets(lengths + 1)[:-1] + 1
        self.text = np.full(len(code_points) + len(words) + 1, DELIMITER, np.int32)
        self.text[concat_ranges(self.starts, lengths)] = (
            1 + np.unique(code_points, return_inverse=True)[1]
        )
        self._sides = {
            LEFT: _WaveletMatrix(self.text[:-1]),
            RIGHT: _WaveletMatrix(self.text[:0:-1]),
        }

    def empty_matches(self, n_searches: int) -> Matches:
        """Return one empty-string match per search, covering the whole suffix array."""
        zeros = np.zeros(n_searches, np.int64)
        return Matches(np.arange(n_searches), zeros, zeros, zeros + len(self.text) - 1)

    def extended(
        self, matches: Matches, symbols: np.ndarray, direction: int
    ) -> Matches:
        """Extend each match by its corresponding symbol, dropping those with no occurrences."""
        return (
            self._sides[direction]
            .extended(matches.facing(direction), symbols)
            .facing(direction)
        )

    def branched(self, matches: Matches, direction: int) -> tuple[Matches, np.ndarray]:
        """Return every one-symbol extension that occurs in the text, and the symbols added."""
        extensions, symbols = self._sides[direction].branched(matches.facing(direction))
        return extensions.facing(direction), symbols
