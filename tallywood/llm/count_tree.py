"""A segment tree that sums character and token counts over the segments of a text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_COUNT_DTYPE = np.dtype("<i4")
_CHARS, _TOKENS = 0, 1


class Edit(NamedTuple):
    """A replacement of the characters in [`start`, `end`) with `text`."""

    start: int
    end: int
    text: str


class Region(NamedTuple):
    """A contiguous range of edited leaves, and a single edit that replaces all of their text."""

    leaves: range
    edit: Edit


class CountTree:
    """Array-backed tree: root at 1, children of i at 2i and 2i + 1, leaves in the second half."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self.n_leaves = len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        """Build a tree from rows of (characters, tokens), padded with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _COUNT_DTYPE)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            children = nodes[width : 2 * width]
            np.add(children[::2], children[1::2], out=nodes[width // 2 : width])
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountTree":
        """Deserialize a tree into a writable copy."""
        return cls(np.frombuffer(bytearray(data), _COUNT_DTYPE).reshape(-1, 2))

    def to_bytes(self) -> bytes:
        """Serialize the tree."""
        return self._nodes.tobytes()

    @property
    def n_chars(self) -> int:
        """The number of characters in the text."""
        return self._nodes.item(1, _CHARS)

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the text."""
        return self._nodes.item(1, _TOKENS)

    @property
    def leaves(self) -> np.ndarray:
        """The (characters, tokens) counts of each leaf."""
        return self._nodes[self.n_leaves :]

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing `position`, clamped to the text."""
        position = max(0, min(position, self.n_chars - 1))
        node, start = 1, 0
        while node < self.n_leaves:
            node *= 2
            left_chars = self._nodes.item(node, _CHARS)
            if start + left_chars <= position:
                node, start = node + 1, start + left_chars
        return node - self.n_leaves, start, start + self._nodes.item(node, _CHARS)

    def assign(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite a contiguous range of leaves and recompute their ancestors' sums."""
        low = self.n_leaves + first_leaf
        high = low + len(leaves)
        self._nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self._nodes[2 * low : 2 * high]
            np.add(children[::2], children[1::2], out=self._nodes[low:high])

    def regions(self, text: str, edits: Iterable[Edit]) -> Iterator[Region]:
        """Expand sorted, non-overlapping edits to leaf boundaries, merging those that share a leaf.

        Each edit also includes one character on either side, because a leaf boundary depends on
        both adjacent characters. This keeps the boundaries at both ends of a region valid.
        """
        parts: list[str] = []
        first_leaf = last_leaf = start = end = cursor = 0
        for edit in edits:
            leaf, leaf_start, _ = self.leaf_at(edit.start - 1)
            if parts and leaf > last_leaf:
                new_text = "".join([*parts, text[cursor:end]])
                yield Region(
                    range(first_leaf, last_leaf + 1), Edit(start, end, new_text)
                )
                parts = []
            if not parts:
                first_leaf = leaf
                start = leaf_start
                cursor = leaf_start
            parts += [text[cursor : edit.start], edit.text]
            cursor = edit.end
            last_leaf, _, end = self.leaf_at(edit.end)
        if parts:
            new_text = "".join([*parts, text[cursor:end]])
            yield Region(range(first_leaf, last_leaf + 1), Edit(start, end, new_text))


def spliced(text: str, edits: Iterable[Edit]) -> str:
    """Apply sorted, non-overlapping edits to the text."""
    parts, cursor = [], 0
    for edit in edits:
        parts += [text[cursor : edit.start], edit.text]
        cursor = edit.end
    return "".join([*parts, text[cursor:]])
