"""Batch word tokenization and memoization of expensive per-word computations."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywood.llm.arrays import (
    binaries,
    flat_bytes,
    hash_spans,
    list_offsets,
    lists,
    lengths_to_offsets,
)
from tallywood.llm.tasks import release_memory

MEMO_WORDS = 2_000_000
CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 10_000

_SPACE, _LINE_FEED, _TAB, _RETURN = b" \n\t\r"

# Code points of the non-ASCII whitespace characters.
_UNICODE_WHITESPACE = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def _is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | ((data >= _TAB) & (data <= _RETURN))


def _word_spans(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the lowercased bytes, each word's start and length, and each text's word offset."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    # Each mask has one entry per byte boundary, set if the byte on that side is part of a word.
    word_on_left, word_on_right = np.zeros((2, len(data) + 1), bool)
    word_on_left[1:] = word_on_right[:-1] = ~_is_ascii_whitespace(data)
    is_boundary = word_on_left != word_on_right
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & word_on_right)
    ends = np.flatnonzero(is_boundary & word_on_left)
    return data, starts, ends - starts, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and split on ASCII whitespace; return the word hashes and each text's offset."""
    data, starts, lengths, offsets = _word_spans(texts)
    return hash_spans(data, starts, lengths), offsets


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Like `hash_words`, but return collision-free dictionary codes instead of hashes."""
    data, _, lengths, offsets = _word_spans(texts)
    return (
        binaries(
            data[~_is_ascii_whitespace(data)], lengths_to_offsets(lengths)
        ).dictionary_encode(),
        offsets,
    )


def iter_word_sets(texts: pa.Array) -> Iterator[set[bytes]]:
    """Yield the set of words in each text, using the same tokenization as `hash_words`."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    return (set(text.as_py().split()) for text in lowercased)


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space or line feed that follows a non-whitespace character.

    Subword tokenizers never merge across these boundaries, so the pieces can be encoded separately.
    No characters are dropped, and each split depends only on the two adjacent characters.
    """
    data, offsets = flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == _SPACE) | (data[1:] == _LINE_FEED)
    ) & ~_is_ascii_whitespace(data[:-1])
    after_non_ascii = 1 + np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[after_non_ascii[_follows_unicode_whitespace(data, after_non_ascii)]] = (
        False
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return lists(binaries(data, boundaries), np.searchsorted(boundaries, offsets))


def _follows_unicode_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    preceding_bytes = sum(
        data.take(positions - n, mode="clip").astype(int) << 8 * (n - 1)
        for n in (1, 2, 3)
    )
    whitespace_utf8 = [
        int.from_bytes(chr(code_point).encode()) for code_point in _UNICODE_WHITESPACE
    ]
    return np.isin(preceding_bytes, whitespace_utf8) | np.isin(
        preceding_bytes & 0xFFFF, whitespace_utf8
    )


class Memo:
    """A size-bounded cache of per-word `compute` results, backed by Arrow arrays.

    A few million distinct words make up nearly all of a corpus. When the cache is full it evicts
    the newer half of its entries, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([b""])
        self._results = compute(pa.array([""]))
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.zeros(1, np.int32)

    @classmethod
    def word_by_word(
        cls, compute: Callable[[str], object], result_type: pa.DataType
    ) -> "Memo":
        """Memoize a function that takes a single word rather than an array."""
        return cls(
            lambda words: pa.array([*map(compute, words.to_numpy(False))], result_type)
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of `words`, which must be non-empty UTF-8 bytes."""
        self._make_room()
        encoded = words.dictionary_encode()
        data, offsets = flat_bytes(encoded.dictionary)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        rows = np.empty(len(order), np.int32)
        rows[order] = self._find_or_add(encoded.dictionary.take(order), hashes[order])
        release_memory()
        return self._results.take(rows).take(encoded.indices)

    def _find_or_add(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        slots = np.searchsorted(self._hashes, hashes)
        rows = self._rows[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(rows), words).to_numpy(False)
        )
        rows[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        results = [
            self._compute(new_words.slice(start, _WORDS_PER_CALL).view(pa.string()))
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, *results])
        self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
        self._rows = np.insert(self._rows, slots[misses], rows[misses])
        return rows

    def _make_room(self) -> None:
        if (
            len(self._words) > MEMO_WORDS
            or self._words.nbytes + self._results.nbytes > CACHE_BYTES
        ):
            n_retained = (len(self._words) + 1) // 2
            is_retained = self._rows < n_retained
            self._words, self._results = (
                self._words[:n_retained],
                self._results[:n_retained],
            )
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )


def regrouped(token_ids_by_word: pa.ListArray, words: pa.ListArray) -> pa.ListArray:
    """Concatenate per-word token ids into one list per text."""
    return lists(
        token_ids_by_word.flatten(),
        list_offsets(token_ids_by_word)[list_offsets(words)],
    )
