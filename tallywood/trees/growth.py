"""Grow trees, splitting large nodes across the cluster and each small node in a single task.

The upper levels are split one level at a time by `SplitSearch`. Once a node's point count is known
to fit in one task, the node is set aside with its points, and all such subtrees are grown in one
parallel stage (as in PLANET: Panda, Herbach, Basu and Bayardo, 2009). Neither points nor nodes are
collected to the driver; the main loop reads only a few counts per level.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tallywood.frames import aggregate, only_row, union_all
from tallywood.functions.sql import Sql, array_of, literal, inline_rows
from tallywood.operators.joins import Measured, lookup_join, measure_table
from tallywood.session import run_concurrently
from tallywood.storage import Scratch, checkpoint
from tallywood.trees.best_first import limit_leaves
from tallywood.trees.branches import read_points, stream_branch
from tallywood.trees.nodes import IS_LEAF, NODE_FIELDS, NODE_KEY, SPLIT_COLUMNS, Trees
from tallywood.trees.points import Points
from tallywood.trees.settings import TreeSettings
from tallywood.trees.splits import ParentLevelStats, SplitSearch

# Points are divided evenly across cores, within these per-task bounds on cells (points * features).
MIN_TASK_CELLS = 1_000_000
MAX_TASK_CELLS = 8_000_000
MAX_TASK_POINTS = 1_000_000

# A single task processes an entire training set only if aggregation has already reduced it by this
# factor. Otherwise at least the top levels are distributed, regardless of the dataset's size.
MIN_ROWS_PER_POINT = 4
MIN_DISTRIBUTED_LEVELS = 2

# Points are rematerialized when small nodes are set aside, or after this many joins in the lineage.
MAX_RECOMPUTED_LEVELS = 4
MAX_INLINE_SPLITS = 16

# In the distributed levels, `node` encodes the path in binary after a leading 1, because Spark
# groups and joins much faster on numeric keys. Nodes too deep for a bigint use the path string.
MAX_NUMBERED_DEPTH = 62

_UPPER_NODE_KEY = ("tree", "node")


def grow_trees(points: Points, settings: TreeSettings = TreeSettings()) -> Trees:
    """Grow one tree for each `tree` value in `points`. A tree without points has no nodes."""
    task_points = settings.task_points or _target_points_per_task(points)
    max_tree_points = _max_points_per_tree(points, task_points)
    has_low_reduction = points.is_one_set and points.rows_per_point < MIN_ROWS_PER_POINT
    if settings.tolerance:
        min_levels = math.inf
    else:
        min_levels = (
            MIN_DISTRIBUTED_LEVELS
            if has_low_reduction and not settings.task_points
            else 0
        )

    if min_levels or max_tree_points > task_points:
        with Scratch(points.frame.sparkSession) as scratch:
            grown_nodes = _grow_distributed(
                points, settings, task_points, min_levels, scratch
            )
            nodes = checkpoint(grown_nodes)
    else:
        root_points = points.frame.selectExpr("*", "'' AS node_path")
        n_partitions = 1 if points.is_one_set else _subtree_partition_count(points)
        nodes = _grow_subtrees(root_points, n_partitions, points, settings)

    leaf_limits = [settings.max_leaves, settings.max_depth and 2**settings.max_depth]
    max_nodes = 2 * min([max_tree_points, *filter(None, leaf_limits)])
    return Trees(
        nodes,
        points.features,
        points.classes,
        points.label_type,
        settings.criterion,
        max_nodes,
    )


def _target_points_per_task(points: Points) -> int:
    points_per_core = (
        points.max_points // points.frame.sparkSession.sparkContext.defaultParallelism
    )
    n_features = len(points.features)
    target_points = max(points_per_core, MIN_TASK_CELLS // n_features)
    return min(target_points, MAX_TASK_CELLS // n_features, MAX_TASK_POINTS)


def _subtree_partition_count(points: Points) -> int:
    """Return a partition count high enough that large subtrees rarely share a partition.

    By default Spark would coalesce partitions by byte size, a poor estimate of the work involved.
    """
    cores = points.frame.sparkSession.sparkContext.defaultParallelism
    n_full_tasks = points.max_points // _target_points_per_task(points)
    return max(cores, n_full_tasks, 8 * min(n_full_tasks, cores))


def _max_points_per_tree(points: Points, task_points: int) -> int:
    """Return an upper bound on the points per tree, running a count only when necessary."""
    if points.is_one_set or points.max_points <= task_points:
        return points.max_points
    sizes = aggregate(points.frame, ["tree"], "count(*) AS n_points")
    return only_row(sizes, "coalesce(max(n_points), 0)")[0]


def _grow_distributed(
    points: Points,
    settings: TreeSettings,
    task_points: int,
    min_levels: float,
    scratch: Scratch,
) -> DataFrame:
    """Split at least `min_levels` levels, until each node fits in a task, then grow subtrees."""
    search = SplitSearch(points, _UPPER_NODE_KEY, settings, scratch)
    routed = materialized = points.frame.selectExpr("*", "1L AS node")
    upper_levels = []
    subtree_inputs = []
    materialized_depth = 0
    parent_stats = None
    for depth in itertools.count():
        splits = search.run(routed, parent_stats)
        splits = splits.narrowed(
            splits.frame.selectExpr("*", f"{_path(depth)} AS node_path")
        )
        upper_levels.append(
            splits.frame.select(*NODE_KEY, "class_counts", *SPLIT_COLUMNS)
        )
        if depth + 1 == settings.depth_limit:
            upper_levels.append(_children_as_leaves(splits.frame))
            break
        if settings.max_leaves and 2 ** (depth + 1) > settings.max_leaves:
            splits = _apply_leaf_limit(splits, union_all(upper_levels), settings)
        if splits.facts.largest_child is None:
            break
        limit = task_points if depth + 1 >= min_levels else 0
        routed, parent_stats = _route_to_children(routed, splits, depth, points, limit)
        small_node_points = routed.filter(f"node_points <= {limit}").selectExpr(
            *points.frame.columns, f"{_path(depth + 1)} AS node_path"
        )
        routed = routed.filter(f"node_points > {limit}").drop("node_points")
        if splits.facts.largest_child <= limit:
            subtree_inputs.append(small_node_points)
            break
        new_inputs = [small_node_points] if splits.facts.smallest_child <= limit else []
        if (
            new_inputs
            or depth + 1 - materialized_depth == MAX_RECOMPUTED_LEVELS
            or not splits.is_small
        ):
            writes = (partial(scratch.table, df) for df in [routed, *new_inputs])
            routed, *materialized_inputs = run_concurrently(
                routed.sparkSession, *writes
            )
            subtree_inputs += materialized_inputs
            scratch.release(materialized)
            materialized = routed
            materialized_depth = depth + 1

    nodes = union_all(upper_levels).selectExpr("*", "string(NULL) AS branch")
    if subtree_inputs:
        subtree_nodes = _grow_subtrees(
            union_all(subtree_inputs),
            _subtree_partition_count(points),
            points,
            settings,
        )
        nodes = union_all([nodes, subtree_nodes])
    if settings.max_leaves:
        nodes = limit_leaves(
            nodes, ["tree"], str(settings.max_leaves), settings.impurity
        )
    return nodes


def _path(depth: int) -> Sql:
    return (
        "translate(substr(bin(node), 2), '01', 'LR')"
        if depth <= MAX_NUMBERED_DEPTH
        else "node"
    )


def _children_as_leaves(splits: DataFrame) -> DataFrame:
    right_counts = "zip_with(class_counts, left_counts, (total, part) -> total - part)"
    children = inline_rows(
        {"path": f"concat(node_path, '{direction}')", "counts": counts}
        for direction, counts in (("L", "left_counts"), ("R", right_counts))
    )
    leaves = splits.filter(f"NOT {IS_LEAF}").selectExpr("tree", children)
    return leaves.toDF(*NODE_KEY, "class_counts")


def _apply_leaf_limit(
    splits: Measured, upper_nodes: DataFrame, settings: TreeSettings
) -> Measured:
    """Drop splits that best-first growth already excludes; deeper nodes cannot restore them."""
    pruned_nodes = limit_leaves(
        upper_nodes, ["tree"], str(settings.max_leaves), settings.impurity
    )
    selected_splits = splits.frame.join(
        pruned_nodes.filter(f"NOT {IS_LEAF}"), list(NODE_KEY), "left_semi"
    )
    return measure_table(
        checkpoint(selected_splits),
        smallest_child="min(least(left_points, right_points))",
        largest_child="max(greatest(left_points, right_points))",
        all_children="sum(left_points + right_points)",
    )


def _route_to_children(
    routed: DataFrame, splits: Measured, depth: int, points: Points, task_points: int
) -> tuple[DataFrame, ParentLevelStats]:
    """Route points from their nodes at `depth` to the child nodes, dropping points in leaves."""
    rules = splits.frame.filter(f"NOT {IS_LEAF}").drop(
        "node_path", "class_counts", "left_counts"
    )
    rules = rules.withColumnRenamed("feature", "split_feature")
    is_inline = points.is_one_set and splits.n_rows <= MAX_INLINE_SPLITS
    inline_rule = _rule_lookup_expr(rules.drop("tree")) if is_inline else None

    def attach_split_rules(df: DataFrame) -> DataFrame:
        if inline_rule:
            return df.selectExpr("*", inline_rule)
        return lookup_join(df, splits.narrowed(rules), _UPPER_NODE_KEY, "inner")

    def child_node_expr(is_right: Sql) -> Sql:
        if depth < MAX_NUMBERED_DEPTH:
            return f"2 * node + int({is_right}) AS node"
        return f"concat({_path(depth)}, IF({is_right}, 'R', 'L')) AS node"

    goes_right = f"({array_of(points.value_columns)}[split_feature] > threshold)"
    right_is_larger = "(right_points >= left_points)"
    both_exceed_limit = f"least(left_points, right_points) > {task_points}"

    def route_to_larger_child(df: DataFrame) -> DataFrame:
        other_columns = [name for name in df.columns if name != "node"]
        return (
            attach_split_rules(df)
            .filter(both_exceed_limit)
            .selectExpr(*other_columns, child_node_expr(right_is_larger))
        )

    child_points = attach_split_rules(routed).selectExpr(
        *points.frame.columns,
        child_node_expr(goes_right),
        f"{both_exceed_limit} AND {goes_right} = {right_is_larger} AS is_larger",
        f"IF({goes_right}, right_points, left_points) AS node_points",
    )
    sibling_path = (
        "concat(left(node, length(node) - 1), translate(right(node, 1), 'LR', 'RL'))"
    )
    sibling = "node ^ 1" if depth < MAX_NUMBERED_DEPTH else sibling_path
    sizes = splits.facts.largest_child, splits.facts.all_children
    return child_points, ParentLevelStats(route_to_larger_child, sibling, *sizes)


def _rule_lookup_expr(rules: DataFrame) -> Sql:
    """Inline a few split rules as a CASE expression. A join would add a job per recomputation."""
    cases = []
    for rule in map(Row.asDict, rules.collect()):
        node = literal(rule.pop("node"))
        fields = ", ".join(
            f"{literal(value)} AS {name}" for name, value in rule.items()
        )
        cases.append(f"WHEN {node} THEN array(struct({fields}))")
    return f"inline(CASE node {' '.join(cases)} END)"


def _grow_subtrees(
    routed: DataFrame, n_partitions: int, points: Points, settings: TreeSettings
) -> DataFrame:
    value_columns = points.value_columns
    count_columns = points.count_columns

    def grow_group_subtree(
        node_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        values, counts = read_points(batches, value_columns, count_columns)
        for nodes in stream_branch(values, counts, node_key[-1].as_py(), settings):
            tree, branch = (pa.repeat(key, len(nodes)) for key in node_key)
            keyed_nodes = nodes.add_column(0, "tree", tree).append_column(
                "branch", branch
            )
            yield from keyed_nodes.to_batches()

    schema = f"tree {routed.schema['tree'].dataType.simpleString()}, {NODE_FIELDS}"
    return (
        routed.repartition(n_partitions, *NODE_KEY)
        .groupBy(*NODE_KEY)
        .applyInArrow(grow_group_subtree, schema)
    )
