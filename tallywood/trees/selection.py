"""Select a tree's size using training, held-out and cross-validated accuracy.

Each study grows one large tree and routes the held-out rows through it once. Every smaller tree
is a subset of its nodes, so accuracy is computed by summing counts at the nodes that become leaves.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallywood.frames import aggregate, create_small_df, sort_report, union_all
from tallywood.functions.numeric import safe_ratio
from tallywood.functions.sql import Sql, array_of, constant_array, inline_rows
from tallywood.session import run_concurrently
from tallywood.trees.best_first import limit_leaves
from tallywood.trees.growth import grow_trees
from tallywood.trees.nodes import (
    IS_LEAF,
    MAJORITY_CLASS,
    NODE_KEY,
    Trees,
    collapse_to_leaves,
)
from tallywood.trees.points import Points
from tallywood.trees.pruning import MAX_TASK_NODES, Prunable, survives_pruning
from tallywood.trees.routing import with_leaf_path
from tallywood.trees.settings import TreeSettings

MAX_STUDY_NODES = 2048

_SCORE_COLUMNS = ("train_rows", "train_correct", "test_rows", "test_correct")
_ACCURACY_EXPRS = (
    f"{safe_ratio('train_correct', 'train_rows')} AS train_accuracy",
    f"{safe_ratio('test_correct', 'test_rows')} AS test_accuracy",
)


def score_nodes(
    trees: Trees, held_out: Points | None = None, inner: bool = True
) -> DataFrame:
    """Add training and held-out counts of rows and correct predictions, scoring each node as a leaf.

    If `held_out` is None, the training counts are used instead. If `inner` is false, held-out rows
    are counted only at the leaves.
    """
    train_exprs = [
        f"{trees.counts.n_rows} AS train_rows",
        "array_max(class_counts) AS train_correct",
    ]
    if held_out is None:
        scored_nodes = trees.nodes.selectExpr("*", *train_exprs)
        return scored_nodes.selectExpr(
            "*", "train_rows AS test_rows", "train_correct AS test_correct"
        )
    trees = trees.stored()
    count_columns = held_out.count_columns
    sum_exprs = [f"sum({column}) AS {column}" for column in count_columns]
    routed_df = with_leaf_path(held_out.frame, trees, held_out.value_columns, "tree")
    test_counts = aggregate(
        routed_df.withColumnRenamed("leaf_path", "node_path"), NODE_KEY, *sum_exprs
    )
    if inner:
        path_prefixes = (
            "transform(sequence(0, length(node_path)), depth -> left(node_path, depth))"
        )
        exploded_df = test_counts.selectExpr(
            "tree", f"explode({path_prefixes}) AS node_path", *count_columns
        )
        test_counts = aggregate(exploded_df, NODE_KEY, *sum_exprs)
    return trees.nodes.join(test_counts, list(NODE_KEY), "left").selectExpr(
        *trees.nodes.columns,
        *train_exprs,
        f"coalesce({' + '.join(count_columns)}, 0) AS test_rows",
        f"coalesce({array_of(count_columns)}[{MAJORITY_CLASS}], 0) AS test_correct",
    )


def _aggregate_scores(nodes: DataFrame, keys: Sequence[str], is_leaf: Sql) -> DataFrame:
    sum_exprs = (
        f"coalesce(sum(IF({is_leaf}, {name}, 0)), 0) AS {name}"
        for name in _SCORE_COLUMNS
    )
    return aggregate(
        nodes, keys, "count(node_path) AS node_count", *sum_exprs
    ).selectExpr("*", *_ACCURACY_EXPRS)


def score(trees: Trees, held_out: Points | None = None) -> DataFrame:
    """Return a single row with the node count and the training and held-out metrics.

    The metrics are row count, number of correct predictions and accuracy.
    """
    return _aggregate_scores(score_nodes(trees, held_out, inner=False), [], IS_LEAF)


def sweep_alphas(
    trees: Trees, alphas: Sequence[float], held_out: Points | None = None
) -> DataFrame:
    """Score the trees pruned at each alpha. `step` is the index into `alphas`."""
    alphas = [float(alpha) for alpha in alphas]
    steps_expr = f"posexplode({constant_array(alphas, 'double')}) AS (step, cost)"
    nodes = score_nodes(Prunable.of(trees).trees, held_out).selectExpr("*", steps_expr)
    all_steps = create_small_df(
        nodes.sparkSession, enumerate(alphas), "step int, cost double"
    )
    retained_nodes = union_all(
        [nodes.filter(survives_pruning("parent_alpha", "cost")), all_steps]
    )
    scores = _aggregate_scores(
        retained_nodes, ["step", "cost"], f"NOT {survives_pruning('alpha', 'cost')}"
    )
    return sort_report(scores, "step").withColumnRenamed("cost", "alpha")


def _sweep_pruning_path(
    path_points: Points, settings: TreeSettings, train: Points, held_out: Points | None
) -> tuple[DataFrame, Trees]:
    """Grow full trees on `train` and score them at each alpha of a pruning path.

    The path comes from a size-limited tree grown on `path_points`. Return the scores and the
    full trees.
    """

    def compute_pruning_path() -> list:
        limited_tree = grow_trees(path_points, settings)
        if limited_tree.max_nodes > MAX_STUDY_NODES:
            raise ValueError(
                f"Limit the tree that gives the alphas to {MAX_STUDY_NODES} nodes"
            )
        return sorted(
            Prunable.of(limited_tree)
            .path()
            .select("step", "alpha", "impurity")
            .collect()
        )

    path, trees = run_concurrently(
        train.frame.sparkSession,
        compute_pruning_path,
        lambda: grow_trees(train, settings.unlimited).stored(),
    )
    impurities = constant_array([step.impurity for step in path], "double")
    scores = sweep_alphas(trees, [step.alpha for step in path], held_out)
    return scores.selectExpr("*", f"{impurities}[step] AS path_impurity"), trees


def pruning_study(
    train: Points, settings: TreeSettings, held_out: Points | None = None
) -> DataFrame:
    """Score the full tree at each alpha on the pruning path of the tree limited by `settings`.

    `path_impurity` is the size-limited tree's impurity after each step.
    """
    return _sweep_pruning_path(train, settings, train, held_out)[0]


class PruningSelection(NamedTuple):
    """A pruning study with the selected step flagged `is_best`, plus its alpha and pruned tree."""

    study: DataFrame
    alpha: float
    tree: Trees


def choose_pruning(
    train: Points, settings: TreeSettings, held_out: Points
) -> PruningSelection:
    """Run a pruning study and select the smallest tree with the highest held-out accuracy.

    The study's full tree is reused for pruning to avoid retraining. If there are no training rows,
    the study has no steps and the tree has no nodes.
    """
    scores, full_tree = _sweep_pruning_path(train, settings, train, held_out)
    # Safe to collect: there are fewer than MAX_STUDY_NODES steps.
    steps = scores.collect()
    _, best_step, alpha = max(
        ((s.test_correct, s.step, s.alpha) for s in steps), default=(0, 0, 0.0)
    )
    study = create_small_df(scores.sparkSession, steps, scores.schema.toDDL())
    flagged_study = study.selectExpr("*", f"step = {best_step} AS is_best")
    return PruningSelection(flagged_study, alpha, Prunable.of(full_tree).at(alpha))


def cross_validate_alphas(
    folds: Points, n_folds: int, settings: TreeSettings
) -> DataFrame:
    """Score the alphas of `pruning_study` on each fold with a tree grown on the other folds.

    The `tree` column of `folds` is the fold index, from 0 to `n_folds - 1`. The best step has the
    most correct predictions. Ties go to the last step, which has the smallest tree.
    """
    other_folds = f"filter(sequence(0L, {n_folds - 1}L), fold -> fold != tree)"
    all_points, train_sets = run_concurrently(
        folds.frame.sparkSession, folds.pooled, partial(folds.regrouped, other_folds)
    )
    scores, _ = _sweep_pruning_path(all_points, settings, train_sets, folds)
    steps = scores.selectExpr(
        "struct(step, alpha, test_rows AS n_rows, test_correct AS n_correct,"
        " test_accuracy AS cv_accuracy) AS entry"
    )
    summary = steps.selectExpr(
        "sort_array(collect_list(entry)) AS entries",
        "max(struct(entry.n_correct, entry.step)).step AS best",
    )
    cv_scores = summary.selectExpr("inline(entries)", "best")
    return cv_scores.selectExpr("*", "step = best AS is_best").drop("best")


def search_limits(
    train: Points,
    held_out: Points,
    max_depths: Sequence[int],
    min_leaf_rows: Sequence[int],
    max_leaves: Sequence[int],
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run a grid search that scores every combination of the three size limits.

    Only the minimum leaf size affects which splits are found, so one deep tree is grown per leaf
    size and then truncated to each depth and leaf count.
    """
    max_depth = max(max_depths)
    if 2 ** (max_depth + 1) > MAX_TASK_NODES:
        raise ValueError(
            f"Depth {max_depth} is too deep to search; prune such trees instead"
        )

    def grow_and_score(leaf_rows: int) -> DataFrame:
        deep_settings = replace(
            settings, max_depth=max_depth, min_leaf_rows=leaf_rows, max_leaves=None
        )
        combinations = inline_rows(
            {
                "max_depth": str(depth),
                "min_leaf_rows": str(leaf_rows),
                "max_leaves": str(n_leaves),
            }
            for depth, n_leaves in product(max_depths, max_leaves)
        )
        return score_nodes(grow_trees(train, deep_settings), held_out).selectExpr(
            "*", combinations
        )

    spark = train.frame.sparkSession
    param_columns = ["max_depth", "min_leaf_rows", "max_leaves"]
    nodes = union_all(
        run_concurrently(spark, *(partial(grow_and_score, n) for n in min_leaf_rows))
    )
    nodes_within_depth = nodes.filter("length(node_path) <= max_depth")
    truncated_nodes = collapse_to_leaves(
        nodes_within_depth, "length(node_path) = max_depth"
    )
    retained_nodes = limit_leaves(
        truncated_nodes, param_columns, "max_leaves", settings.impurity
    )
    param_grid = create_small_df(
        spark,
        product(max_depths, min_leaf_rows, max_leaves),
        ", ".join(f"{column} int" for column in param_columns),
    )
    return sort_report(
        _aggregate_scores(
            union_all([retained_nodes, param_grid]), param_columns, IS_LEAF
        ),
        *param_columns,
    )
