"""Finishing a small node's subtree inside one task, so deep trees need no job for each level.

Many nodes of a level are searched together. Arrays have one row per feature or class and one column
per point, node or cut.

A task holds little more than one copy of its points and their orders by the features that vary.
Points are sorted, scored and divided a block at a time, and nodes leave in blocks as soon as they
are known.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallywood.trees.best_first import (
    select_best_first_splits,
    prune_to_max_leaves,
    compute_exact_gains,
)
from tallywood.trees.impurity import TIE_TOLERANCE
from tallywood.trees.settings import TreeSettings

BLOCK_POINTS = 32_768
BLOCK_NODES = 8192


class _Level(NamedTuple):
    """Some nodes of one depth. `orders` lists their points node by node, by each feature's value.

    `sizes` counts the listed points, and is 0 for a node that is known to be a leaf.
    """

    paths: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray
    orders: np.ndarray


class _Cuts(NamedTuple):
    """Candidate splits. `position` is that of the last left point in the feature's order."""

    node: np.ndarray
    feature: np.ndarray
    position: np.ndarray
    cost: np.ndarray
    left: np.ndarray

    def take(self, chosen: np.ndarray) -> "_Cuts":
        return _Cuts(*(column.take(chosen, axis=-1) for column in self))


class _Ranked(NamedTuple):
    """A feature as each point's rank among its `distinct` values: one byte if those are few."""

    distinct: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Ranked":
        distinct, ranks = np.unique(values, return_inverse=True)
        return cls(distinct, _narrowed(ranks))

    @classmethod
    def joined(cls, pieces: Sequence["_Ranked"]) -> "_Ranked":
        distinct = np.unique(np.concatenate([piece.distinct for piece in pieces]))
        ranks = [
            _narrowed(distinct.searchsorted(own)).take(ranks) for own, ranks in pieces
        ]
        return cls(distinct, np.concatenate(ranks))

    def take(self, points: np.ndarray) -> np.ndarray:
        return self.distinct.take(self.ranks.take(points))

    def argsort(self, kind: str) -> np.ndarray:
        """A counting sort, which needs no second array as long as its result."""
        free = np.zeros(len(self.distinct) + 1, dtype=np.int32)
        np.add.at(free[1:], self.ranks, np.int32(1))
        np.cumsum(free, out=free)
        order = np.empty(len(self.ranks), dtype=np.int32)
        for start in range(0, len(order), BLOCK_POINTS):
            block = self.ranks[start : start + BLOCK_POINTS]
            points = block.argsort(kind=kind)
            ranks, sizes = np.unique(block.take(points), return_counts=True)
            order[_segment_indices(free[ranks], sizes)] = start + points
            free[ranks] += sizes
        return order


Feature = np.ndarray | _Ranked


def _narrowed(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def read_points(
    batches: Iterable[pa.RecordBatch],
    value_columns: Sequence[str],
    count_columns: Sequence[str],
) -> tuple[list[Feature], np.ndarray]:
    """Gather the features and class counts of a node's points, without holding on to a batch."""
    values, counts = [], []
    for batch in batches:
        values.append([_Ranked.of(batch[name].to_numpy()) for name in value_columns])
        counts.append(
            _narrowed(np.stack([batch[name].to_numpy() for name in count_columns]))
        )
    return [_Ranked.joined(pieces) for pieces in zip(*values)], np.hstack(counts)


def grow_subtree(
    values: Sequence[Feature], counts: np.ndarray, root: str, settings: TreeSettings
) -> pa.Table:
    """Grow the subtree at path `root` from the features and class counts of its points."""
    nodes = pa.concat_tables(_grow_levels(values, counts, root, settings))
    if settings.max_leaves:
        return prune_to_max_leaves(nodes, root, settings.max_leaves, settings.impurity)
    return nodes


def stream_branch(
    values: Sequence[Feature], counts: np.ndarray, root: str, settings: TreeSettings
) -> Iterator[pa.Table]:
    """`grow_branch` block by block, unless a leaf limit keeps it small and may yet undo splits."""
    if settings.max_leaves:
        yield grow_subtree(values, counts, root, settings)
    else:
        yield from _grow_levels(values, counts, root, settings)


def _grow_levels(
    values: Sequence[Feature], counts: np.ndarray, root: str, settings: TreeSettings
) -> Iterator[pa.Table]:
    impurity = settings.impurity
    n_points = counts.shape[1]
    totals = counts.sum(axis=1, keepdims=True, dtype=np.int64)
    sizes = n_points * _can_split(totals, len(root), settings)
    features = np.array(
        [i for i, column in enumerate(values) if _has_multiple_values(column)] or [0]
    )
    values = [values[feature] for feature in features]
    orders = np.empty((len(values), n_points), dtype=np.int32)
    for order, column in zip(orders, values):
        order[:] = column.argsort(kind="stable")
    waiting = [
        _Level(np.array([root], dtype=object), totals, sizes, orders[:, : sizes[0]])
    ]
    gains: dict[str, int] = {}
    while waiting:
        level = waiting.pop()
        cuts = _find_best_cuts(values, counts, level, settings)
        if settings.max_leaves:
            paths, totals = level.paths[cuts.node], level.totals.T[cuts.node]
            gains |= compute_exact_gains(
                impurity, paths, totals.tolist(), cuts.left.T.tolist()
            )
            chosen = select_best_first_splits(gains, root, settings.max_leaves)
            cuts = cuts.take(np.flatnonzero([path in chosen for path in paths]))
        thresholds = _compute_thresholds(values, level.orders, cuts)
        yield _build_node_table(
            level, cuts._replace(feature=features.take(cuts.feature)), thresholds
        )
        waiting += _partition_level(_build_child_level(level, cuts, n_points, settings))


def _has_multiple_values(column: Feature) -> bool:
    values = column.distinct if isinstance(column, _Ranked) else column
    return bool((values != values[:1]).any())


def _partition_level(level: _Level) -> list[_Level]:
    """Halve a wide level until its parts are narrow. They share its orders, and are grown apart."""
    if len(level.paths) <= BLOCK_NODES:
        return [level] if len(level.paths) else []
    middle = len(level.paths) // 2
    edges = middle, middle, middle, level.sizes[:middle].sum()
    halves = zip(
        *(np.split(array, [edge], axis=-1) for array, edge in zip(level, edges))
    )
    return [block for half in halves for block in _partition_level(_Level(*half))]


def _can_split(totals: np.ndarray, depth: int, settings: TreeSettings) -> np.ndarray:
    is_impure = settings.impurity.weighted(totals) > settings.impurity_floor
    return is_impure & (depth != settings.depth_limit)


def _find_best_cuts(
    values: Sequence[Feature], counts: np.ndarray, level: _Level, settings: TreeSettings
) -> _Cuts:
    """Find the best cut of every node that has one."""
    impurity, totals = settings.impurity, level.totals
    n_rows = totals.sum(axis=0)
    in_earlier_nodes = np.cumsum(totals * (level.sizes > 0), axis=1) - totals
    owner = _narrowed(np.arange(len(n_rows))).repeat(level.sizes)
    is_within_node = owner[:-1] == owner[1:]
    ceiling = np.full(len(n_rows), np.finfo(float).max)
    shortlists = []
    for feature, order in enumerate(level.orders):
        for position, left in _iter_cut_blocks(
            values[feature], counts, order, is_within_node
        ):
            node = owner.take(position).astype(np.intp)
            left -= in_earlier_nodes.take(node, axis=1)
            right = totals.take(node, axis=1) - left
            cost = impurity.weighted(left) + impurity.weighted(right)
            cost[
                np.minimum(left.sum(axis=0), right.sum(axis=0)) < settings.min_leaf_rows
            ] = np.inf
            np.minimum.at(ceiling, node, cost + TIE_TOLERANCE * n_rows.take(node))
            cuts = _Cuts(node, np.full(len(node), feature), position, cost, left)
            shortlists.append(cuts.take(np.flatnonzero(cost <= ceiling.take(node))))

    cuts = _Cuts(*(np.concatenate(parts, axis=-1) for parts in zip(*shortlists)))
    near = np.flatnonzero(cuts.cost <= ceiling[cuts.node])
    cuts = cuts.take(near[np.argsort(cuts.node[near], kind="stable")])
    nodes, winners, n_near = np.unique(cuts.node, return_index=True, return_counts=True)
    for i in np.flatnonzero((n_near > 1) & ~impurity.close_means_equal(n_rows[nodes])):
        left = cuts.left[:, winners[i] : winners[i] + n_near[i]]
        winners[i] += impurity.first_best(left, totals[:, [nodes[i]]] - left)
    return cuts.take(winners)


def _iter_cut_blocks(
    column: Feature, counts: np.ndarray, order: np.ndarray, is_within_node: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of a feature's cuts and the class counts up to each, in at least one block."""
    passed = 0
    for start in range(0, max(len(order), 1), BLOCK_POINTS):
        end = start + BLOCK_POINTS
        ordered = column.take(order[start : end + 1])
        position = np.flatnonzero(
            is_within_node[start:end] & (ordered[:-1] < ordered[1:])
        )
        running = counts.take(order[start:end], axis=1).cumsum(axis=1, dtype=np.int64)
        yield start + position, passed + running.take(position, axis=1)
        passed = passed + running[:, -1:]


def _build_child_level(
    level: _Level, cuts: _Cuts, n_points: int, settings: TreeSettings
) -> _Level:
    """Divide the points without sorting them again, and drop those of children that are leaves.

    The children's orders overwrite those of `level`.
    """
    paths = np.concatenate([level.paths[cuts.node] + step for step in "LR"])
    totals = np.hstack([cuts.left, level.totals.take(cuts.node, axis=1) - cuts.left])
    ends = np.cumsum(level.sizes)[cuts.node]
    starts = np.concatenate([ends - level.sizes[cuts.node], cuts.position + 1])
    sizes = np.concatenate([cuts.position + 1, ends]) - starts
    sizes *= _can_split(totals, len(level.paths[0]) + 1, settings)

    kept = _concat_segments(level.orders, np.tile(cuts.feature, 2), starts, sizes)
    left, right = np.split(kept, [sizes[: len(cuts.node)].sum()])
    side = np.zeros(n_points, dtype=np.int8)
    side[left], side[right] = 1, 2
    for order in level.orders:
        _partition_in_place(order, side, spare=right)
    return _Level(paths, totals, sizes, level.orders[:, : len(kept)])


def _partition_in_place(order: np.ndarray, side: np.ndarray, spare: np.ndarray) -> None:
    """Move the points of side 1 to the front. Those of side 2 wait in `spare`, and then follow."""
    n_left = n_right = 0
    for start in range(0, len(order), BLOCK_POINTS):
        block = order[start : start + BLOCK_POINTS]
        sides = side.take(block)
        left = block.compress(sides == 1)
        right = block.compress(sides == 2)
        order[n_left : n_left + len(left)], spare[n_right : n_right + len(right)] = (
            left,
            right,
        )
        n_left = n_left + len(left)
        n_right = n_right + len(right)
    order[n_left : n_left + n_right] = spare


def _concat_segments(
    orders: np.ndarray, features: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Put stretches of points end to end, each from the order of its own feature."""
    return orders[_narrowed(features).repeat(sizes), _segment_indices(starts, sizes)]


def _segment_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    places = (starts - (np.cumsum(sizes) - sizes)).astype(np.int32).repeat(sizes)
    places += np.arange(len(places), dtype=np.int32)
    return places


def _compute_thresholds(
    values: Sequence[Feature], orders: np.ndarray, cuts: _Cuts
) -> np.ndarray:
    low, high = np.empty((2, len(cuts.node)))
    for feature in np.unique(cuts.feature):
        column, own = values[feature], cuts.feature == feature
        low[own], high[own] = (
            column.take(orders[feature, cuts.position[own] + i]) for i in (0, 1)
        )
    with np.errstate(invalid="ignore"):
        midpoint = low / 2 + high / 2
    return np.where(midpoint < high, midpoint, low)


def _build_node_table(level: _Level, cuts: _Cuts, thresholds: np.ndarray) -> pa.Table:
    cut_of_node = np.full(len(level.paths), -1)
    cut_of_node[cuts.node] = np.arange(len(cuts.node))
    own_cut = pa.array(cut_of_node, mask=cut_of_node < 0)
    return pa.table(
        {
            "node_path": pa.array(level.paths, pa.string()),
            "feature": pa.array(cuts.feature, pa.int32()).take(own_cut),
            "threshold": pa.array(thresholds).take(own_cut),
            "class_counts": _counts_to_list_array(level.totals),
            "left_counts": _counts_to_list_array(cuts.left).take(own_cut),
        }
    )


def _counts_to_list_array(counts: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, counts.size + 1, len(counts), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, counts.T.ravel())
