"""Classify text as toxic or ordinary by which of two Zstandard dictionaries compresses it better.

Each text is split into windows of a few words. A window's gain is its compressed size with the
ordinary dictionary minus its compressed size with the toxic one. Subword matches also count, so
the score generalizes to spellings and suffixes not seen in training.

There are two ways to train the dictionaries. Zstandard's built-in trainer keeps each class's
frequent substrings, which works when toxic text differs from ordinary text throughout. When only
one word in fifty differs, both classes share the same frequent substrings, and the few informative
bytes are lost in the window's noise. In that case, the dictionaries are built from discriminative
words and each window is a single word.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallywood.llm.arrays import (
    flat_bytes,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
)
from tallywood.llm.words import Memo, pre_tokenize, regrouped

PASSAGE_WINDOWS = 100
DICTIONARY_BYTES = 32 << 10

# Thresholds for adding a word to the toxic dictionary: the fraction of documents containing it that
# are toxic, and the log-likelihood ratio against the base rate of either the word or a prefix stem.
MIN_TOXIC_RATIO = 0.7
MIN_WORD_EVIDENCE = 6.0
MIN_STEM_EVIDENCE = 12.0
STEM_LENGTHS = range(4, 9)

_WORD = re.compile(r"[^\W_]{1,32}")
_GAINS = pa.list_(pa.int16())

# Zstandard stores very short inputs uncompressed. Padding each window forces compression.
_PADDING = b"\x01" * 24
_MARGIN = bytes(16)


def extract_words(text: str) -> list[str]:
    """Return lowercase alphanumeric tokens, splitting very long ones."""
    return _WORD.findall(text.lower())


def word_windows(text: str, n_words: int) -> list[bytes]:
    """Split text into encoded windows of up to `n_words` words, each word in angle brackets."""
    return [
        f"<{'><'.join(words)}>".encode()
        for words in batched(extract_words(text), n_words)
    ]


class Dictionaries(NamedTuple):
    """The contents of both dictionaries and the window size, in words, they were built for."""

    toxic: bytes
    ordinary: bytes
    window_words: int = 1

    @classmethod
    def from_texts(
        cls, toxic: Iterable[str], ordinary: Iterable[str], window_words: int
    ) -> "Dictionaries":
        """Train a Zstandard dictionary per class, or use its raw windows if there are too few."""

        def train_dictionary(texts: Iterable[str]) -> bytes:
            samples = [
                window for text in texts for window in word_windows(text, window_words)
            ]
            if sum(map(len, samples)) <= DICTIONARY_BYTES:
                return _MARGIN + b"".join(samples)
            return zstandard.train_dictionary(
                DICTIONARY_BYTES, samples, k=24, d=6
            ).as_bytes()

        return cls(train_dictionary(toxic), train_dictionary(ordinary), window_words)

    @classmethod
    def from_words(
        cls, words: pa.Array, counts: np.ndarray, toxic_rate: float
    ) -> "Dictionaries":
        """Build both dictionaries from each word's (ordinary, toxic) document frequencies.

        Words typical of toxic text go in the toxic dictionary. All other words seen in ordinary
        text go in the ordinary one, so harmless words that resemble toxic ones have no gain.
        """
        llr = _log_likelihood_ratio(counts, toxic_rate)
        is_toxic = llr >= MIN_WORD_EVIDENCE
        is_toxic |= _has_toxic_stem(words, counts, llr > 0, toxic_rate)
        class_scores = llr * is_toxic, counts[:, 0] * ~is_toxic
        return cls(
            *(_build_dictionary_content(words, scores) for scores in class_scores)
        )


def _log_likelihood_ratio(counts: np.ndarray, toxic_rate: float) -> np.ndarray:
    """Return the log-likelihood ratio for predominantly toxic counts, and 0 otherwise."""
    proportions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ratios = np.where(
        counts > 0, proportions / np.maximum([1 - toxic_rate, toxic_rate], 1e-12), 1
    )
    is_toxic = proportions[:, 1] >= max(MIN_TOXIC_RATIO, (1 + toxic_rate) / 2)
    return (counts * np.log(ratios)).sum(axis=1) * is_toxic


def _has_toxic_stem(
    words: pa.Array, counts: np.ndarray, is_candidate: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Flag candidate words that start with a stem whose aggregated counts are clearly toxic."""
    has_match = np.zeros(len(words), bool)
    lengths = pc.utf8_length(words).to_numpy()
    indices = np.arange(len(words))
    for length in STEM_LENGTHS:
        indices = indices[lengths[indices] >= length]
        stems = pc.utf8_slice_codeunits(
            words.take(indices), 0, length
        ).dictionary_encode()
        stem_ids = stems.indices.to_numpy()
        totals = np.zeros((len(stems.dictionary), 2), np.int64)
        np.add.at(totals, stem_ids, counts[indices])
        has_match[indices] |= (
            _log_likelihood_ratio(totals, toxic_rate) >= MIN_STEM_EVIDENCE
        )[stem_ids]
        indices = indices[np.isin(stem_ids, stem_ids[is_candidate[indices]])]
    return has_match & is_candidate


def _build_dictionary_content(words: pa.Array, scores: np.ndarray) -> bytes:
    """Concatenate words with nonzero scores, highest last, where matches cost the fewest bits."""
    selected = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)][::-1]
    delimited = pc.binary_join_element_wise("<", words.take(selected), ">\0", "")
    return _MARGIN + flat_bytes(delimited)[0].tobytes() + _MARGIN


class CompressionScorer:
    """Scores a batch of texts by compressing every window with both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes, window_words: int = 1):
        self._toxic = _build_compressor(toxic)
        self._ordinary = _build_compressor(ordinary)
        self._window_words = window_words
        self._known = Memo.word_by_word(self.gains, _GAINS)

    def gains(self, text: str) -> list[int]:
        """Return the bytes saved by the toxic dictionary for each window of the text."""
        padded = (
            _PADDING + window + _PADDING
            for window in word_windows(text, self._window_words)
        )
        compress_ordinary = self._ordinary.compress
        compress_toxic = self._toxic.compress
        return [
            len(compress_ordinary(data)) - len(compress_toxic(data)) for data in padded
        ]

    def best_gain(self, text: str) -> int:
        """Return the maximum gain over all windows, or 0 if there are none."""
        return max(self.gains(text), default=0)

    def tallies(self, texts: pa.Array, min_gains: Sequence[int]) -> np.ndarray:
        """Count windows per threshold and text: (flagged, max flagged per passage, total)."""
        gains_by_text = self._gains_by_text(texts)
        gains = gains_by_text.flatten().to_numpy()
        offsets = list_offsets(gains_by_text)
        rows = parent_indices(np.diff(offsets))
        result = np.zeros((len(min_gains), len(texts), 3), np.int64)
        for counts, min_gain in zip(result, min_gains):
            hits = np.flatnonzero(gains >= min_gain)
            counts[:, 0], counts[:, 2] = np.bincount(
                rows[hits], minlength=len(texts)
            ), np.diff(offsets)
            first_hits = np.maximum(
                np.searchsorted(hits, hits - PASSAGE_WINDOWS, "right"),
                lengths_to_offsets(counts[:, 0])[rows[hits]],
            )
            np.maximum.at(
                counts[:, 1], rows[hits], np.arange(1, len(hits) + 1) - first_hits
            )
        return result

    def _gains_by_text(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's gains. Single-word windows repeat often, so their gains are cached."""
        if self._window_words > 1:
            return pa.array(map(self.gains, texts.to_pylist()), _GAINS)
        tokens = pre_tokenize(texts)
        return regrouped(self._known(tokens.flatten()), tokens)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose match search covers the entire dictionary."""
    size_log = len(content).bit_length()
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=4,
        search_log=8,
        window_log=max(22, size_log + 1),
        hash_log=19,
        chain_log=max(21, size_log + 1),
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
