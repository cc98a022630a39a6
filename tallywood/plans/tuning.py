"""Hyperparameter tuning for the survival tree: pruning strength and size limits."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.passengers import (
    ID_COLUMN,
    SMALL_TREE_SETTINGS,
    SURVIVAL_TARGET,
    SURVIVAL_ALL_FEATURES_TARGET,
    read_passengers,
    report_survival_nodes,
)
from tallywood.trees import selection
from tallywood.trees.growth import grow_trees
from tallywood.trees.model import Target
from tallywood.trees.points import Points
from tallywood.trees.pruning import Prunable, grow_pruned

# Split by ID so the holdout set is deterministic across runs on the same data.
IS_HOLDOUT = f"{ID_COLUMN} % 7 = 0"
N_FOLDS = 5

_SIZE_AND_ACCURACY_COLUMNS = ("node_count", "train_accuracy", "test_accuracy")


def _split_train_holdout(
    passengers: DataFrame, target: Target
) -> tuple[Points, Points]:
    """Split rows into training and holdout sets in one scan.

    Imputation values and category codes are fitted on the training set only.
    """
    preprocessor = target.prepare(passengers.filter(f"NOT ({IS_HOLDOUT})"))
    points = target.points(passengers, preprocessor, tree=IS_HOLDOUT)
    return points.part(False), points.part(True)


def pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size-limited tree's pruning path: effective alphas with impurity and size."""
    points = SURVIVAL_TARGET.points(read_passengers(spark, data_dir))
    return Prunable.of(grow_trees(points, SMALL_TREE_SETTINGS)).path().drop("tree")


def unlimited_pruning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully grown tree's pruning path, which lists every candidate alpha."""
    return (
        Prunable.of(
            grow_trees(SURVIVAL_TARGET.points(read_passengers(spark, data_dir)))
        )
        .path()
        .drop("tree")
    )


def pruned_tree(spark: SparkSession, data_dir: str, alpha: float = 0.0001) -> DataFrame:
    """Return the fully grown tree's nodes after cost-complexity pruning at `alpha` per leaf."""
    return report_survival_nodes(
        grow_pruned(SURVIVAL_TARGET.points(read_passengers(spark, data_dir)), alpha)
    )


def alpha_sweep_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, training and holdout accuracy of the fully grown tree pruned at each alpha."""
    train, holdout = _split_train_holdout(
        read_passengers(spark, data_dir), SURVIVAL_TARGET
    )
    scores = selection.pruning_study(train, SMALL_TREE_SETTINGS, holdout)
    return scores.select("step", "alpha", *_SIZE_AND_ACCURACY_COLUMNS)


def alpha_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation accuracy for each alpha and flag the best one."""
    folds = SURVIVAL_TARGET.points(
        read_passengers(spark, data_dir), tree=f"pmod({ID_COLUMN}, {N_FOLDS})"
    )
    return selection.cross_validate_alphas(folds, N_FOLDS, SMALL_TREE_SETTINGS)


def tree_limit_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search twelve sets of limits for the seven-feature tree, reporting size and accuracy."""
    train, holdout = _split_train_holdout(
        read_passengers(spark, data_dir), SURVIVAL_ALL_FEATURES_TARGET
    )
    scores = selection.search_limits(
        train, holdout, max_depths=(2, 4, 8), min_leaf_rows=(5, 50), max_leaves=(8, 32)
    )
    return scores.select(
        "max_depth", "min_leaf_rows", "max_leaves", *_SIZE_AND_ACCURACY_COLUMNS
    )


def unlimited_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overfitting of the fully grown seven-feature tree: training vs. holdout accuracy."""
    train, holdout = _split_train_holdout(
        read_passengers(spark, data_dir), SURVIVAL_ALL_FEATURES_TARGET
    )
    scores = selection.score(grow_trees(train), holdout)
    return scores.select("train_rows", "test_rows", *_SIZE_AND_ACCURACY_COLUMNS)
