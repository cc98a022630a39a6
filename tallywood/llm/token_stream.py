"""Text normalization shared by the language models, so that their probabilities are comparable.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text's stream consists of its
words, each followed by one space, and then an end byte that never occurs in UTF-8.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywood.llm.arrays import binaries, flat_bytes, integers_at, lists

END_TOKEN = 0xFF
MAX_ORDER = 6

_SPACE, _TAB, _RETURN = b" \t\r"


def _build_token_streams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated streams of the texts, and their offsets."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    data = np.insert(
        data, np.repeat(offsets[1:], 2), np.tile([_SPACE, END_TOKEN], len(texts))
    )
    offsets = offsets + 2 * np.arange(len(offsets))
    data[(data >= _TAB) & (data <= _RETURN)] = _SPACE
    follows_word = np.append(False, data[:-1] != _SPACE)
    follows_word[offsets[:-1]] = False
    extra_spaces = np.flatnonzero((data == _SPACE) & ~follows_word)
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def tokens(texts: pa.Array) -> pa.ListArray:
    """Return each text's words, with their trailing spaces, followed by the end token."""
    data, offsets = _build_token_streams(texts)
    is_boundary = np.append(True, data == _SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return lists(binaries(data, boundaries), np.searchsorted(boundaries, offsets))


def grams(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each stream byte and the `order` bytes before it into a little-endian integer n-gram.

    The earliest byte is the least significant. Each stream is left-padded with end bytes.
    """
    data, offsets = _build_token_streams(texts)
    padded = np.pad(data, (order, 7 - order), constant_values=END_TOKEN)
    ngrams = integers_at(padded, "<i8") & (1 << 8 * (order + 1)) - 1
    for position in range(order):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] |= (1 << 8 * (order - position)) - 1
    return lists(ngrams, offsets)
