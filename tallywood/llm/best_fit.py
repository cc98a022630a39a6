"""Best-fit decreasing bin packing for any number of chunks, computed from a length histogram.

Chunks of equal length are interchangeable, as are windows with equal remaining capacity. One step
can therefore fill a whole range of windows, and the plan's size depends on the window length rather
than the number of chunks. Windows end up exactly as full as when chunks are placed one at a time.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class OpenWindows:
    """Ranges of consecutive windows, indexed by remaining capacity with a segment tree."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._runs: dict[int, deque[range]] = defaultdict(deque)

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None if no window does."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._n_leaves

    def put(self, free_space: int, windows: range) -> None:
        """Add a range of windows with the given remaining capacity."""
        if free_space and windows:
            self._runs[free_space].append(windows)
            self._update(free_space)

    def take(self, free_space: int) -> range:
        """Remove and return one range of windows with the given remaining capacity."""
        windows = self._runs[free_space].pop()
        self._update(free_space)
        return windows

    def _update(self, free_space: int) -> None:
        node = self._n_leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


class PackingPlan(NamedTuple):
    """Placement steps for chunks ranked from 0 in descending order of length.

    Starting at `first_rank`, each step places `per_window` chunks in each window from
    `first_window` onwards, after the `filled` tokens already in those windows.
    """

    first_rank: np.ndarray
    first_window: np.ndarray
    per_window: np.ndarray
    filled: np.ndarray

    def place(
        self, ranks: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's window index and its offset within that window."""
        step = np.searchsorted(self.first_rank, ranks, "right") - 1
        window, slot = np.divmod(ranks - self.first_rank[step], self.per_window[step])
        return self.first_window[step] + window, self.filled[step] + slot * lengths


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan for `counts[length]` chunks of each length from 1 to `capacity`."""
    open_windows = OpenWindows(capacity)
    steps = []
    n_windows = 0
    rank = 0
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            if free_space := open_windows.tightest(length):
                window_range = open_windows.take(free_space)
            else:
                n_new = -(-n_remaining // (capacity // length))
                free_space = capacity
                window_range = range(n_windows, n_windows + n_new)
                n_windows += n_new
            per_window = min(free_space // length, n_remaining)
            n_used = min(len(window_range), n_remaining // per_window)
            steps.append((rank, window_range.start, per_window, capacity - free_space))
            open_windows.put(free_space - per_window * length, window_range[:n_used])
            open_windows.put(free_space, window_range[n_used:])
            rank += n_used * per_window
            n_remaining -= n_used * per_window
    return PackingPlan(*np.array(steps, np.int64).reshape(-1, 4).T.copy())
