"""Minimal cost-complexity pruning for node tables of any size.

Weakest-link pruning removes splits in *blocks*: a split plus any descendant splits that remain
when it is pruned. A block's alpha is the mean gain of its splits per training row. Blocks are
built bottom-up: each split merges its descendant blocks in descending alpha order, as long as
they don't lower its mean gain. Once every split's alpha is known, pruning only needs filters and
sums, so a tree is grown once regardless of how many alphas are evaluated.
"""

import heapq
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywood.frames import aggregate, only_row, union_all
from tallywood.functions.sql import Sql, literal
from tallywood.operators.joins import Measured, lookup_join, measure_table
from tallywood.operators.ranking import running_totals
from tallywood.storage import Scratch, checkpoint, preserve_single_partition
from tallywood.trees.best_first import compute_table_gains
from tallywood.trees.growth import grow_trees
from tallywood.trees.impurity import GAIN_SCALE, get_criterion
from tallywood.trees.nodes import IS_LEAF, Trees, collapse_to_leaves
from tallywood.trees.points import Points
from tallywood.trees.settings import TreeSettings

MAX_TASK_NODES = 250_000

# Alphas within this relative tolerance are treated as equal to allow for floating-point rounding.
ALPHA_TOLERANCE = 1e-12

_TOLERANCE_FACTOR = 1 - ALPHA_TOLERANCE
_INFINITE_ALPHA = literal(float("inf"))
_SUBTREE_KEY = ["tree", "top"]


def survives_pruning(node_alpha: Sql, alpha: Sql) -> Sql:
    """Return a predicate for whether a split with `node_alpha` is kept when pruning at `alpha`.

    An `alpha` of zero prunes nothing.
    """
    exceeds_alpha = f"{node_alpha} > {alpha} * {literal(1 + ALPHA_TOLERANCE)}"
    return f"({node_alpha} IS NOT NULL AND ({alpha} = 0 OR {exceeds_alpha}))"


@dataclass(frozen=True)
class Prunable:
    """Trees whose nodes are annotated with pruning thresholds.

    A split is pruned at `alpha` as part of a `block`, identified by the block's root path. A node
    is removed at `parent_alpha`. `tree_rows` is the training row count of the node's tree.
    """

    trees: Trees

    @classmethod
    def of(cls, trees: Trees) -> "Prunable":
        """Compute the pruning blocks.

        Small trees are each processed in one task. Large trees are processed per branch, then
        the nodes above the branches are processed in Spark SQL.
        """
        if trees.max_nodes <= MAX_TASK_NODES:
            root_rows = (
                f"max({trees.counts.n_rows}) OVER (PARTITION BY tree) AS tree_rows"
            )
            nodes = _find_blocks_per_subtree(
                trees.nodes.selectExpr("*", root_rows), ["tree"], trees
            )
        else:
            with Scratch(trees.nodes.sparkSession) as scratch:
                nodes = checkpoint(_find_blocks_distributed(trees.stored(), scratch))
        return cls(replace(trees, nodes=nodes))

    def path(self) -> DataFrame:
        """Return the pruning path: `alpha`, `impurity` and `node_count` at each `step`.

        The path runs from the full tree to its root. Blocks with equal alphas are separate steps,
        in preorder.
        """
        trees = self.trees
        deltas = trees.nodes.selectExpr(
            "tree",
            "coalesce(alpha, 0D) AS alpha",
            "block",
            f"coalesce(alpha, {trees.counts.weighted_impurity} / tree_rows) AS impurity",
            f"IF({IS_LEAF}, 1, -1) AS leaves",
        )
        steps = aggregate(
            deltas,
            ["tree", "alpha", "block"],
            "1 AS one",
            "sum(impurity) AS added",
            "sum(leaves) AS gained",
        )
        totals = {"n_steps": "one", "impurity": "added", "n_leaves": "gained"}
        path = running_totals(
            steps, ["tree"], ["alpha", "block"], totals, trees.max_nodes
        )
        return path.selectExpr(
            "tree",
            "int(n_steps - 1) AS step",
            "alpha",
            "impurity",
            "2 * n_leaves - 1 AS node_count",
        )

    def at(self, alpha: float) -> Trees:
        """Return the smallest trees that minimise total leaf impurity plus `alpha` per leaf."""
        if alpha < 0:
            raise ValueError(f"alpha must not be negative, not {alpha}")
        alpha_expr = literal(float(alpha))
        retained_nodes = self.trees.nodes.filter(
            survives_pruning("parent_alpha", alpha_expr)
        )
        nodes = collapse_to_leaves(
            retained_nodes, f"NOT {survives_pruning('alpha', alpha_expr)}"
        )
        return replace(
            self.trees, nodes=nodes.drop("tree_rows", "alpha", "parent_alpha", "block")
        )


def grow_pruned(
    points: Points, alpha: float, settings: TreeSettings = TreeSettings()
) -> Trees:
    """Grow trees and prune them at `alpha`, skipping splits that are certain to be pruned.

    The total gain of a subtree cannot exceed its root's impurity, so a node whose weighted
    impurity per training row is below `alpha` need not be split. This bounds the number of nodes
    per level regardless of data size.
    """
    if alpha == 0:
        return grow_trees(points, settings)
    row_counts = aggregate(
        points.frame, ["tree"], f"sum({' + '.join(points.count_columns)}) AS n_rows"
    )
    (min_rows,) = only_row(row_counts, "coalesce(min(n_rows), 0)")
    floor = max(settings.impurity_floor, alpha * min_rows)
    return Prunable.of(grow_trees(points, replace(settings, impurity_floor=floor))).at(
        alpha
    )


def _find_pruning_blocks(gains: dict[str, int]) -> dict[str, tuple[str, float]]:
    """Map each split in a subtree to its block's root path and mean gain."""
    heaps: dict[str, list] = {}
    heap: list = []
    for path in sorted(gains, reverse=True):
        smaller_heap, heap = sorted(
            (heaps.pop(path + step, []) for step in "LR"), key=len
        )
        for block in smaller_heap:
            heapq.heappush(heap, block)
        total_gain, size = gains[path], 1
        while heap and -heap[0][0] >= _TOLERANCE_FACTOR * (
            total_gain / (size * GAIN_SCALE)
        ):
            _, _, block_gain, block_size = heapq.heappop(heap)
            total_gain = total_gain + block_gain
            size = size + block_size
        heapq.heappush(
            heap, (-total_gain / (size * GAIN_SCALE), path, total_gain, size)
        )
        heaps[path] = heap
    blocks = {path: (path, abs(negated_mean)) for negated_mean, path, _, _ in heap}
    for path in sorted(gains.keys() - blocks.keys()):
        blocks[path] = blocks[path[:-1]]
    return blocks


def _find_blocks_per_subtree(
    nodes: DataFrame, keys: list[str], trees: Trees
) -> DataFrame:
    """Find the pruning blocks of each subtree, grouped by `keys`, ignoring its ancestors."""
    criterion = get_criterion(trees.criterion)

    def add_pruning_columns(subtree: pa.Table) -> pa.Table:
        blocks = _find_pruning_blocks(compute_table_gains(criterion, subtree))
        tree_rows = subtree["tree_rows"][0].as_py()
        block_roots = {path: root for path, (root, _) in blocks.items()}
        alphas = {
            path: mean_gain / tree_rows for path, (_, mean_gain) in blocks.items()
        }
        paths = subtree["node_path"].to_pylist()
        parent_alphas = [
            alphas.get(path[:-1] if path else None, float("inf")) for path in paths
        ]
        return (
            subtree.append_column(
                "alpha", pa.array(map(alphas.get, paths), pa.float64())
            )
            .append_column("parent_alpha", pa.array(parent_alphas, pa.float64()))
            .append_column("block", pa.array(map(block_roots.get, paths), pa.string()))
        )

    schema = StructType(list(nodes.schema))
    schema.add("alpha", "double").add("parent_alpha", "double").add("block", "string")
    return nodes.groupBy(*keys).applyInArrow(add_pruning_columns, schema)


def _find_blocks_distributed(trees: Trees, scratch: Scratch) -> DataFrame:
    """Find the pruning blocks of trees that are too large for a single task.

    Compute blocks per branch, derive the alphas of the upper nodes (those above the branches)
    from the block totals, then update all nodes in one pass.
    """

    def materialize(df: DataFrame, **stat_exprs: Sql) -> Measured:
        return measure_table(preserve_single_partition(scratch.table(df)), **stat_exprs)

    roots = trees.nodes.filter("node_path = ''")
    tree_rows = materialize(
        roots.selectExpr("tree", f"{trees.counts.n_rows} AS tree_rows")
    )
    joined_nodes = lookup_join(trees.nodes, tree_rows, ["tree"])
    branch_nodes = _find_blocks_per_subtree(
        joined_nodes.filter("branch IS NOT NULL"), ["tree", "branch"], trees
    )
    upper_nodes = joined_nodes.filter("branch IS NULL").selectExpr(
        "*",
        f"IF({IS_LEAF}, NULL, {_INFINITE_ALPHA}) AS alpha",
        f"{_INFINITE_ALPHA} AS parent_alpha",
    )
    nodes = scratch.table(
        union_all([branch_nodes, upper_nodes]).selectExpr(
            "*", "coalesce(branch, node_path) AS top"
        )
    )
    blocks = aggregate(
        nodes.filter(f"NOT {IS_LEAF}"),
        [*_SUBTREE_KEY, "alpha"],
        f"sum({trees.counts.gain} / tree_rows) AS gain",
        "count(*) AS size",
    )
    max_depth = f"coalesce(max(IF(alpha = {_INFINITE_ALPHA}, length(top), NULL)), 0)"
    upper_alphas = materialize(
        _compute_upper_alphas(materialize(blocks, deepest=max_depth), scratch)
    )
    alpha_bounds = materialize(
        _compute_alpha_bounds(nodes.filter("top = node_path"), upper_alphas)
    )

    def cap_alpha(alpha: Sql, bound: Sql) -> Sql:
        return f"IF({alpha} >= {bound}.alpha * {literal(_TOLERANCE_FACTOR)}, {bound}.alpha, {alpha})"

    updates = {
        "alpha": cap_alpha("alpha", "inside"),
        "block": f"IF(alpha >= inside.alpha * {literal(_TOLERANCE_FACTOR)}, inside.block, block)",
        "parent_alpha": f"IF(top = node_path, above.alpha, {cap_alpha('parent_alpha', 'inside')})",
    }
    updated_nodes = lookup_join(nodes, alpha_bounds, _SUBTREE_KEY).withColumns(
        {name: F.expr(sql) for name, sql in updates.items()}
    )
    return updated_nodes.drop("top", "inside", "above")


def _compute_upper_alphas(blocks: Measured, scratch: Scratch) -> DataFrame:
    """Return each upper split's path (as `block`) and `alpha`, ignoring its ancestors.

    The alpha is the maximum running mean gain over the split and its descendant blocks, in
    descending alpha order. Each level reads only the block totals, merges the blocks that are
    pruned with the split, and passes the result to the level above.
    """
    level_alphas: list[DataFrame] = []
    child_blocks: list[DataFrame] = []
    for depth in range(blocks.facts.deepest, -1, -1):
        new_blocks = blocks.frame.filter(
            f"length(top) = IF(alpha = {_INFINITE_ALPHA}, {depth}, {depth + 1})"
        )
        candidates = union_all([new_blocks, *child_blocks]).selectExpr(
            "tree", f"left(top, {depth}) AS top", "-alpha AS weakness", "gain", "size"
        )
        sums = aggregate(
            candidates,
            [*_SUBTREE_KEY, "weakness"],
            "sum(gain) AS gain",
            "sum(size) AS size",
        )
        totals = {"gains": "gain", "sizes": "size"}
        running_sums = scratch.table(
            running_totals(sums, _SUBTREE_KEY, ["weakness"], totals, blocks.n_rows)
        )
        running_sums = preserve_single_partition(running_sums)
        level_alphas.append(
            aggregate(running_sums, _SUBTREE_KEY, "max(gains / sizes) AS best")
        )
        alpha = f"IF(-weakness >= best * {literal(_TOLERANCE_FACTOR)}, best, -weakness) AS alpha"
        max_means = (
            blocks.narrowed(level_alphas[-1])
            if blocks.is_small
            else measure_table(level_alphas[-1])
        )
        child_blocks = [
            lookup_join(running_sums, max_means, _SUBTREE_KEY).selectExpr(
                *_SUBTREE_KEY, alpha, "gain", "size"
            )
        ]
    return union_all(level_alphas).toDF("tree", "block", "alpha")


def _compute_alpha_bounds(
    subtree_roots: DataFrame, upper_alphas: Measured
) -> DataFrame:
    """Find the upper block that is pruned first on the path to each subtree root.

    `above` considers only the root's ancestors, while `inside` also includes the root. A node is
    pruned no later than its ancestors. When alphas tie, the descendant joins the ancestor's block.
    """
    path_prefixes = "transform(sequence(0, length(top)), depth -> left(top, depth))"
    ancestors = subtree_roots.selectExpr(
        *_SUBTREE_KEY, f"explode({path_prefixes}) AS block"
    )
    paths = aggregate(
        lookup_join(ancestors, upper_alphas, ["tree", "block"]),
        _SUBTREE_KEY,
        "sort_array(collect_list(struct(block, alpha)), false) AS upwards",
    )

    def find_min_alpha_block(splits: Sql) -> Sql:
        return f"""aggregate(
            {splits},
            CAST(struct(NULL, {_INFINITE_ALPHA}) AS struct<block: string, alpha: double>),
            (lower, upper) -> IF(lower.alpha >= upper.alpha * {literal(_TOLERANCE_FACTOR)}, upper, lower))"""

    return paths.selectExpr(
        *_SUBTREE_KEY,
        f"{find_min_alpha_block('upwards')} AS inside",
        f"{find_min_alpha_block('slice(upwards, 2, size(upwards))')} AS above",
    )
