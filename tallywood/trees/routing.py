"""Route rows through a tree to their leaf nodes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from tallywood.frames import aggregate, with_columns_evaluated_once, union_all
from tallywood.functions.sql import Sql, array_of, literal, quoted
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.storage import checkpoint
from tallywood.trees.nodes import IS_LEAF, MAJORITY_CLASS, Trees
from tallywood.trees.points import SINGLE_TREE

MAX_INLINE_NODES = 127
PAGE_LEVELS = 8

_POSITION_COLUMNS = ["__tree", "__path"]

_PATH_BELOW_PAGE = f"""IF(__page IS NULL, __path, aggregate(
    sequence(1, {PAGE_LEVELS}),
    0,
    (place, step) -> CASE
        WHEN place < 0 THEN place
        WHEN __values[__page[place].feature] <= __page[place].threshold THEN __page[place].if_left
        ELSE __page[place].if_right
    END,
    place -> concat(__path, translate(substr(bin(-place), 2), '01', 'LR'))
))"""


def predict(
    df: DataFrame, tree: Trees, feature_exprs: Sequence[Sql], **leaf_counts: Sql
) -> DataFrame:
    """Add `leaf_path`, `prediction` and the `leaf_counts` columns (null if the tree has no nodes).

    Small trees are inlined as nested IF expressions, which avoids a join and also works on
    streaming DataFrames.
    """
    rules = tree.nodes.selectExpr(
        "node_path",
        "feature",
        "threshold",
        f"{MAJORITY_CLASS} AS majority",
        *(f"bigint({sql}) AS {name}" for name, sql in leaf_counts.items()),
    )
    node_rows = rules.take(MAX_INLINE_NODES + 1)
    if len(node_rows) <= MAX_INLINE_NODES:
        nodes_by_path = {node.node_path: node for node in node_rows}

        def build_leaf_expr(column: str) -> Sql:
            return _build_if_expr(
                nodes_by_path, "", feature_exprs, lambda leaf: literal(leaf[column])
            )

        majority_class = f"int({build_leaf_expr('majority')})"
        return df.selectExpr(
            "*",
            f"string({build_leaf_expr('node_path')}) AS leaf_path",
            f"{tree.label(majority_class)} AS prediction",
            *(f"bigint({build_leaf_expr(name)}) AS {name}" for name in leaf_counts),
        )
    leaves = rules.filter(IS_LEAF).selectExpr(
        "node_path AS leaf_path",
        f"{tree.label('majority')} AS prediction",
        *leaf_counts,
    )
    return lookup_join(
        with_leaf_path(df, tree, feature_exprs), measure_table(leaves), ["leaf_path"]
    )


def _build_if_expr(
    nodes: Mapping[str, Row],
    path: str,
    feature_exprs: Sequence[Sql],
    leaf_to_sql: Callable[[Row], Sql],
) -> Sql:
    node = nodes.get(path)
    if node is None or node.feature is None:
        return "NULL" if node is None else leaf_to_sql(node)
    left, right = (
        _build_if_expr(nodes, path + step, feature_exprs, leaf_to_sql) for step in "LR"
    )
    return f"IF({feature_exprs[node.feature]} <= {literal(node.threshold)}, {left}, {right})"


def with_leaf_path(
    df: DataFrame, trees: Trees, feature_exprs: Sequence[Sql], tree: Sql = SINGLE_TREE
) -> DataFrame:
    """Add each row's `leaf_path` in the tree identified by `tree`, for node tables of any size.

    Splits are packed into pages, so each join advances a row by up to `PAGE_LEVELS` levels. If the
    page table is too large to broadcast, the join strategy is chosen by size at each depth, and
    rows that have already reached a leaf skip any join that requires a shuffle.
    """
    pages = measure_table(
        checkpoint(_build_pages(trees)), deepest="coalesce(max(length(__path)), -1)"
    )
    active_df = df.selectExpr(
        "*",
        f"{tree} AS __tree",
        f"{array_of(feature_exprs)} AS __values",
        "'' AS __path",
    )
    passthrough_columns = [quoted(name) for name in active_df.columns[:-1]]
    finished_dfs = []
    for depth in range(0, pages.facts.deepest + 1, PAGE_LEVELS):
        is_at_depth = f"(length(__path) = {depth})"
        level_pages = (
            pages if pages.is_small else measure_table(pages.frame.filter(is_at_depth))
        )
        if not level_pages.is_small and not active_df.isStreaming:
            active_df = checkpoint(active_df)
            finished_dfs.append(active_df.filter(f"NOT {is_at_depth}"))
            active_df = active_df.filter(is_at_depth)
        active_df = lookup_join(active_df, level_pages, _POSITION_COLUMNS).selectExpr(
            *passthrough_columns, f"{_PATH_BELOW_PAGE} AS __path"
        )
    routed_df = union_all([*finished_dfs, active_df]).drop("__tree", "__values")
    return routed_df.withColumnRenamed("__path", "leaf_path")


def _build_pages(trees: Trees) -> DataFrame:
    """Group splits into one array per page, keyed by the page's root, which is its first element.

    A node's `slot` is its path within the page, encoded in binary with a leading 1. A split's
    `if_left` and `if_right` hold the child's array index, or its negated slot if the child is not
    in the array.
    """
    depth_in_page = f"length(node_path) % {PAGE_LEVELS}"
    slot = f"int(conv(concat('1', translate(right(node_path, {depth_in_page}), 'LR', '01')), 2, 10))"
    splits = trees.nodes.filter(f"NOT {IS_LEAF}").selectExpr(
        "tree AS __tree",
        f"left(node_path, length(node_path) - {depth_in_page}) AS __path",
        f"struct({slot} AS slot, feature, threshold) AS split",
    )
    if_left, if_right = (
        f"int(IF(array_contains(slots, {child}), array_position(slots, {child}) - 1, -({child})))"
        for child in ("2 * split.slot", "2 * split.slot + 1")
    )
    rule = f"""struct(
        split.feature AS feature, split.threshold AS threshold,
        {if_left} AS if_left, {if_right} AS if_right
    )"""
    pages = aggregate(
        splits, _POSITION_COLUMNS, "sort_array(collect_list(split)) AS splits"
    )
    return with_columns_evaluated_once(pages, slots="splits.slot").selectExpr(
        *_POSITION_COLUMNS, f"transform(splits, split -> {rule}) AS __page"
    )
