"""Enforce a maximum number of leaves per tree.

A node's best split does not depend on the order in which nodes are split, so trees are grown level
by level and best-first growth is simulated on the resulting nodes.
"""

import heapq
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tallywood.functions.sql import Sql
from tallywood.trees.impurity import GAIN_SCALE, Criterion
from tallywood.trees.nodes import SPLIT_COLUMNS


def compute_exact_gains(
    criterion: Criterion,
    paths: Iterable[str],
    class_counts: Iterable[list],
    left_counts: Iterable[list | None],
) -> dict[str, int]:
    """Return the exact gain of each split node, keyed by node path."""
    return {
        path: criterion.exact_gain(
            left, [n_total - n_left for n_total, n_left in zip(total, left)]
        )
        for path, total, left in zip(paths, class_counts, left_counts)
        if left is not None
    }


def compute_table_gains(criterion: Criterion, nodes: pa.Table) -> dict[str, int]:
    """Apply `compute_exact_gains` to the rows of a node table."""
    columns = ("node_path", "class_counts", "left_counts")
    return compute_exact_gains(
        criterion, *(nodes[name].to_pylist() for name in columns)
    )


def select_best_first_splits(
    gains: dict[str, int], root: str, max_leaves: int
) -> set[str]:
    """Select the paths to split by repeatedly taking the highest-gain leaf (leftmost on ties)."""
    split_paths: set[str] = set()
    heap = [(0.0, root)] if root in gains else []
    while heap and len(split_paths) + 1 < max_leaves:
        _, path = heapq.heappop(heap)
        split_paths.add(path)
        for child_path in (path + "L", path + "R"):
            if child_path in gains:
                heapq.heappush(heap, (-gains[child_path] / GAIN_SCALE, child_path))
    return split_paths


def prune_to_max_leaves(
    nodes: pa.Table, root: str, max_leaves: int, criterion: Criterion
) -> pa.Table:
    """Keep the nodes reached by best-first growth, converting unselected splits to leaves."""
    split_paths = select_best_first_splits(
        compute_table_gains(criterion, nodes), root, max_leaves
    )
    paths = nodes["node_path"].to_pylist()
    split_indices = pa.array(
        [i if path in split_paths else None for i, path in enumerate(paths)], pa.int64()
    )
    for name in SPLIT_COLUMNS:
        nodes = nodes.set_column(
            nodes.column_names.index(name), name, nodes[name].take(split_indices)
        )
    return nodes.filter([path == root or path[:-1] in split_paths for path in paths])


def limit_leaves(
    nodes: DataFrame, keys: Sequence[str], max_leaves: Sql, criterion: Criterion
) -> DataFrame:
    """Prune each tree, identified by `keys`, to at most `max_leaves` leaves in best-first order.

    Each tree is processed in a single task, so it must have been grown with a depth or leaf limit.
    """

    def prune_tree(tree: pa.Table) -> pa.Table:
        return prune_to_max_leaves(
            tree.drop_columns("__leaves"), "", tree["__leaves"][0].as_py(), criterion
        )

    nodes_with_limit = nodes.selectExpr("*", f"{max_leaves} AS __leaves")
    return nodes_with_limit.groupBy(*keys).applyInArrow(prune_tree, nodes.schema)
