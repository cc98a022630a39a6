"""Decision tree queries on the passenger table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallywood.functions.numeric import safe_ratio
from tallywood.functions.sql import constant_array
from tallywood.passengers import (
    CLASS_NAMES,
    ID_COLUMN,
    SMALL_TREE_SETTINGS,
    SURVIVAL_TARGET,
    SURVIVAL_ALL_FEATURES_TARGET,
    read_passengers,
    report_survival_nodes,
)
from tallywood.storage import new_output_path
from tallywood.trees import splits
from tallywood.trees.growth import grow_trees
from tallywood.trees.model import Target, TreeModel
from tallywood.trees.rules import extract_leaf_rules

TRAVEL_CLASS_TARGET = Target("pclass", ("fare", "age", "sibsp", "parch"))

# Maximum fraction by which an approximate split's impurity may exceed that of the optimal split.
SPLIT_TOLERANCE = 0.002


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the size-limited survival tree trained on age and sex."""
    points = SURVIVAL_TARGET.points(read_passengers(spark, data_dir))
    return report_survival_nodes(grow_trees(points, SMALL_TREE_SETTINGS), "class_name")


def tree_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the size-limited survival tree using entropy instead of Gini impurity."""
    points = SURVIVAL_TARGET.points(read_passengers(spark, data_dir))
    return report_survival_nodes(
        grow_trees(points, replace(SMALL_TREE_SETTINGS, criterion="entropy"))
    )


def tree_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, then return each passenger's leaf and predicted class."""
    model_dir = output_dir or new_output_path(spark, "survival_model")
    passengers = read_passengers(spark, data_dir)
    TreeModel.fit(passengers, SURVIVAL_TARGET, SMALL_TREE_SETTINGS).save(model_dir)
    predictions = TreeModel.load(spark, model_dir).predict(passengers)
    return predictions.selectExpr(
        ID_COLUMN, "leaf_path", "int(prediction) AS prediction"
    )


def tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival tree's confusion matrix and accuracy on the training set."""
    points = SURVIVAL_TARGET.points(read_passengers(spark, data_dir))
    outcomes = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "true_neg": (0, 0),
        "false_neg": (0, 1),
    }
    count_exprs = (
        f"coalesce(sum(IF(prediction = {predicted} AND label = {label}, n_rows, 0)), 0) AS {name}"
        for name, (predicted, label) in outcomes.items()
    )
    confusion = grow_trees(points, SMALL_TREE_SETTINGS).training_confusion()
    totals = confusion.selectExpr("coalesce(sum(n_rows), 0) AS n_rows", *count_exprs)
    return totals.selectExpr(
        "*", f"{safe_ratio('true_pos + true_neg', 'n_rows')} AS accuracy"
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best single split for predicting survival on each of the seven features."""
    points = SURVIVAL_ALL_FEATURES_TARGET.points(read_passengers(spark, data_dir))
    return splits.best_split_per_feature(points, SMALL_TREE_SETTINGS).selectExpr(
        "feature",
        "threshold",
        "gain",
        "left_rows",
        "left_counts[1] AS left_survived",
        "right_rows",
        "right_counts[1] AS right_survived",
    )


def tree_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the size-limited survival tree on seven features with exact split thresholds."""
    points = SURVIVAL_ALL_FEATURES_TARGET.points(read_passengers(spark, data_dir))
    return report_survival_nodes(grow_trees(points, SMALL_TREE_SETTINGS))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-feature tree as decision rules listing each leaf's feature conditions."""
    model = TreeModel.fit(
        read_passengers(spark, data_dir),
        SURVIVAL_ALL_FEATURES_TARGET,
        SMALL_TREE_SETTINGS,
    )
    class_name_expr = (
        f"{constant_array(CLASS_NAMES, 'string')}[int(prediction)] AS class_name"
    )
    rules = extract_leaf_rules(model).selectExpr(
        "*", "class_counts[1] AS n_survived", class_name_expr
    )
    return rules.drop("class_counts", "prediction")


def approx_split_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the seven-feature tree with error-bounded splits, shuffling only bin counts."""
    points = SURVIVAL_ALL_FEATURES_TARGET.points(
        read_passengers(spark, data_dir), collapse=False
    )
    return report_survival_nodes(
        grow_trees(points, replace(SMALL_TREE_SETTINGS, tolerance=SPLIT_TOLERANCE))
    )


def tree_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a size-limited tree to predict travel class from fare, age and family size."""
    points = TRAVEL_CLASS_TARGET.points(read_passengers(spark, data_dir))
    return grow_trees(points, SMALL_TREE_SETTINGS).report().drop("tree", "class_name")


def tree_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one size-limited survival tree per route."""
    points = SURVIVAL_TARGET.points(read_passengers(spark, data_dir), tree="route_id")
    nodes = report_survival_nodes(grow_trees(points, SMALL_TREE_SETTINGS), "tree")
    return nodes.selectExpr("tree AS route_id", "*").drop("tree")


def unlimited_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the fully grown seven-feature survival tree."""
    return report_survival_nodes(
        grow_trees(
            SURVIVAL_ALL_FEATURES_TARGET.points(read_passengers(spark, data_dir))
        )
    )
