"""Minimizers: a content-defined anchor for every sliding window of a text.

A window's anchor is its fixed-length substring with the minimum hash. Identical windows have the
same anchor regardless of position, and adjacent windows usually share one. A text therefore has
few anchors, but any two texts that share a window also share an anchor.

See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np

from tallywood.llm.arrays import (
    integers_at,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
)

MIN_WINDOW_BYTES = 8

_BLOCK_BYTES = 1 << 16
_BLOCKS_PER_BATCH = 64
_LANE_FACTORS = (mix64(np.arange(1, 7, dtype=np.uint64)) | 1).astype(np.uint32)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in one text that have the same anchor."""

    row: np.ndarray
    first_byte: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "AnchorRuns":
        """Select runs by index array, boolean mask or slice."""
        return AnchorRuns(*(column[indexer] for column in self))


def anchor_bytes(window_size: int) -> int:
    """Return the anchor length in bytes, about half the window size.

    Shorter anchors recur by chance, and longer ones change too often.
    """
    return 8 * min(3, max(1, window_size // 16))


def max_run_length(window_size: int) -> int:
    """Return the maximum number of windows that can share one occurrence of an anchor."""
    return window_size - anchor_bytes(window_size) + 1


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[AnchorRuns]:
    """Yield runs covering every window of the texts in `data`, in batches of bounded size."""
    for block_starts in batched(
        range(0, len(data) - window_size + 1, _BLOCK_BYTES), _BLOCKS_PER_BATCH
    ):
        runs = (
            _joined(_runs_in_texts(data, offsets, start, window_size), window_size)
            for start in block_starts
        )
        yield AnchorRuns(*map(np.concatenate, zip(*runs)))


def _runs_in_texts(
    data: np.ndarray, offsets: np.ndarray, block_start: int, window_size: int
) -> AnchorRuns:
    start, n_windows, anchor_positions = _runs_in_block(data, block_start, window_size)
    row = np.searchsorted(offsets, anchor_positions, "right") - 1
    stop = np.minimum(start + n_windows, offsets[row + 1] - window_size + 1)
    start = np.maximum(start, offsets[row])
    anchor = np.zeros(len(start), np.uint64)
    for lane_offset in range(0, anchor_bytes(window_size), 8):
        anchor = mix64(
            anchor + integers_at(data, "<u8")[anchor_positions + lane_offset]
        )
    return AnchorRuns(row, start, stop - start, anchor).take(stop > start)


def _joined(runs: AnchorRuns, window_size: int) -> AnchorRuns:
    """Merge adjacent runs with the same row and anchor, up to the maximum run length.

    Text with a short period starts a new run with the same anchor on every repetition.
    """
    starts, _ = find_runs(runs.row, runs.anchor)
    if len(starts) == len(runs.row):
        return runs
    totals = np.add.reduceat(runs.n_windows, starts)
    max_length = max_run_length(window_size)
    n_runs = -(-totals // max_length)
    group_ids = parent_indices(n_runs)
    run_offsets = max_length * concat_ranges(0, n_runs)
    row, first_byte, _, anchor = runs.take(starts[group_ids])
    return AnchorRuns(
        row,
        first_byte + run_offsets,
        np.minimum(totals[group_ids] - run_offsets, max_length),
        anchor,
    )


def _runs_in_block(
    data: np.ndarray, block_start: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return each run's start, length and anchor position for a block, ignoring text boundaries."""
    block = data[block_start : block_start + _BLOCK_BYTES + window_size - 1]
    n_anchors = len(block) - anchor_bytes(window_size) + 1
    lanes = integers_at(block, "<u4").copy()
    hashes = np.zeros(n_anchors, np.uint32)
    for lane_offset, factor in zip(
        range(0, anchor_bytes(window_size), 4), _LANE_FACTORS
    ):
        hashes += lanes[lane_offset : lane_offset + n_anchors] * factor
    minimizers = hashes.astype(np.uint64) << 32 | np.arange(n_anchors, dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, max_run_length(window_size) - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    starts, lengths = find_runs(minimizers)
    return (
        block_start + starts,
        lengths,
        block_start + minimizers[starts].astype(np.uint32).astype(np.int64),
    )
