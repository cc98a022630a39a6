"""Vectorized fill-in-the-middle (FIM): one scatter formats a batch, and one gather inverts it.

All bytes in a segment have the same displacement. A difference array stores the change in
displacement at each segment boundary, so its cumulative sum gives the output position of every byte
in the batch. Writing to those positions builds the outputs; reading from them restores the texts.

2D arrays have one row per text and one column per segment: prefix, middle and suffix.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywood.llm.arrays import binaries, flat_bytes, lengths_to_offsets

FORMS = ("plain", "psm", "spm")
PLAIN = FORMS.index("plain")

# Output order of the segments for each format.
_PIECE_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])


def apply_fim_format(
    data: np.ndarray, lengths: np.ndarray, forms: np.ndarray, sentinels: Sequence[bytes]
) -> pa.Array:
    """Reorder each text's segments for its format, prefixing each with a sentinel unless plain."""
    order = _PIECE_ORDERS[forms]
    output_lengths = np.take_along_axis(
        lengths + _sentinel_widths(forms, sentinels), order, axis=1
    )
    offsets = lengths_to_offsets(output_lengths.ravel())
    output_starts = _to_piece_order(offsets[1:].reshape(-1, 3), order) - lengths
    output = np.empty(offsets[-1], np.uint8)
    output[_output_positions(lengths, output_starts)] = data
    for sentinel, starts in zip(sentinels, output_starts[forms != PLAIN].T):
        output[starts[:, None] + np.arange(-len(sentinel), 0)] = np.frombuffer(
            sentinel, np.uint8
        )
    return binaries(output, offsets[::3]).view(pa.string())


def invert_fim_format(
    outputs: pa.Array, forms: np.ndarray, sentinels: Sequence[bytes]
) -> pa.Array:
    """Invert `apply_fim_format`. Return null where expected sentinels are missing or misplaced."""
    data, offsets = flat_bytes(outputs)
    order = _PIECE_ORDERS[forms]
    widths = _sentinel_widths(forms, sentinels)
    raw = binaries(data, offsets)
    sentinel_starts = np.column_stack(
        [pc.find_substring(raw, sentinel) for sentinel in sentinels]
    )
    sentinel_starts[forms == PLAIN] = 0
    ordered_starts = np.take_along_axis(sentinel_starts, order, axis=1)
    lengths = (
        _to_piece_order(
            np.diff(ordered_starts, append=np.diff(offsets)[:, None]), order
        )
        - widths
    )
    is_valid = (ordered_starts[:, 0] == 0) & (lengths >= 0).all(axis=1)
    lengths[~is_valid] = 0
    restored = data[
        _output_positions(lengths, offsets[:-1, None] + sentinel_starts + widths)
    ]
    texts = binaries(restored, lengths_to_offsets(lengths.sum(axis=1))).view(
        pa.string()
    )
    return pc.if_else(is_valid, texts, None)


def _sentinel_widths(forms: np.ndarray, sentinels: Sequence[bytes]) -> np.ndarray:
    return np.outer(forms != PLAIN, [len(sentinel) for sentinel in sentinels])


def _to_piece_order(output_values: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.take_along_axis(output_values, np.argsort(order, axis=1), axis=1)


def _output_positions(lengths: np.ndarray, output_starts: np.ndarray) -> np.ndarray:
    """Return the output position of every input byte, given each segment's output offset."""
    offsets = lengths_to_offsets(lengths.ravel())
    deltas = np.ones(offsets[-1] + 1, np.int64)
    deltas[0] = 0
    np.add.at(
        deltas, offsets[:-1], np.diff(output_starts.ravel() - offsets[:-1], prepend=0)
    )
    return np.cumsum(deltas, out=deltas)[:-1]
