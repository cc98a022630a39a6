"""Schemas, settings and helpers for the passenger dataset used by the jobs and plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallywood.functions.binning import Bins
from tallywood.sources.tables import read_table
from tallywood.trees.model import Target
from tallywood.trees.nodes import Trees
from tallywood.trees.settings import TreeSettings

ID_COLUMN = "passenger_id"
LABEL_COLUMN = "survived"

LABELLED_SCHEMA = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("survived", LongType()),
        StructField("pclass", LongType()),
        StructField("full_name", StringType()),
        StructField("sex", StringType()),
        StructField("age", DoubleType()),
        StructField("sibsp", LongType()),
        StructField("parch", LongType()),
        StructField("ticket", StringType()),
        StructField("fare", DoubleType()),
        StructField("cabin", StringType()),
        StructField("embarked", StringType()),
        StructField("route_id", LongType()),
    ]
)
UNLABELLED_SCHEMA = StructType(
    [field for field in LABELLED_SCHEMA if field.name != LABEL_COLUMN]
)
FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *LABELLED_SCHEMA,
        StructField("recorded_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

COLUMNS = tuple(LABELLED_SCHEMA.names)
ATTRIBUTE_COLUMNS = tuple(
    name for name in COLUMNS if name not in (ID_COLUMN, LABEL_COLUMN)
)
TEXT_COLUMNS = tuple(
    field.name for field in LABELLED_SCHEMA if field.dataType == StringType()
)
NUMERIC_COLUMNS = tuple(name for name in COLUMNS if name not in TEXT_COLUMNS)

# A passenger's latest feed record is the one that sorts highest by these columns.
FEED_RECENCY_COLUMNS = ("recorded_at", "record_id")

# Columns used for correlations, and the ten-year age bins used in reports.
MEASURE_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")
AGE_BINS = Bins([0, 10, 20, 30, 40, 50, 60, 70, 80])

# Survival model settings: class names, features and size limits that keep the tree interpretable.
CLASS_NAMES = ("Not Survived", "Survived")
SURVIVAL_TARGET = Target(LABEL_COLUMN, ("age", "sex"), classes=(0, 1))
SURVIVAL_ALL_FEATURES_TARGET = Target(
    LABEL_COLUMN,
    ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"),
    classes=(0, 1),
    modes=("embarked",),
)
SMALL_TREE_SETTINGS = TreeSettings(max_depth=4, min_leaf_rows=5, max_leaves=8)


def make_target(
    label: str = LABEL_COLUMN, features: Sequence[str] = SURVIVAL_TARGET.features
) -> Target:
    """Build a `Target` for any label and features, using the survival trees' preprocessing."""
    classes = SURVIVAL_TARGET.classes if label == LABEL_COLUMN else None
    mode_columns = tuple(
        name for name in SURVIVAL_ALL_FEATURES_TARGET.modes if name in features
    )
    return Target(label, tuple(features), classes, mode_columns)


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled passenger table."""
    return read_table(spark, data_dir, "passengers", LABELLED_SCHEMA)


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled (test) passenger table."""
    return read_table(spark, data_dir, "test_passengers", UNLABELLED_SCHEMA)


def rename_survival_columns(rates_df: DataFrame) -> DataFrame:
    """Rename an outcome report's generic columns to their survival and age equivalents."""
    column_mapping = {
        "positives": "survived",
        "rate": "survival_rate",
        "bin": "age_bin",
    }
    return rates_df.withColumnsRenamed(column_mapping)


def report_survival_nodes(trees: Trees, *extra_columns: str) -> DataFrame:
    """Report the nodes of survival trees, with any `extra_columns` from `Trees.report`."""
    return trees.report(CLASS_NAMES).selectExpr(
        "node_path",
        "depth",
        "feature",
        "threshold",
        "n_rows",
        "class_counts[1] AS n_survived",
        "impurity",
        "int(prediction) AS prediction",
        *extra_columns,
    )
