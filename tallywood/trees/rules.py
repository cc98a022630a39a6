"""Extract human-readable rules from a fitted tree, with value ranges and decoded categories."""

from pyspark.sql import DataFrame

from tallywood.frames import aggregate, only_row, create_small_df, union_all
from tallywood.functions.sql import constant_array, quoted
from tallywood.operators.encoding import Categories
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.storage import checkpoint
from tallywood.trees.model import TreeModel
from tallywood.trees.nodes import IS_LEAF, MAJORITY_CLASS, Trees


def extract_leaf_rules(model: TreeModel) -> DataFrame:
    """Return one condition per `leaf_path` and `feature` tested on the path to that leaf.

    Numeric features must satisfy `value_above < value <= value_at_most`; null means unbounded.
    Encoded features have no bounds and must be in `categories`, which may be as large as the
    encoding dictionary. `takes_missing` indicates whether a missing value meets the condition
    after imputation or encoding. `n_rows`, `class_counts` and `prediction` describe the leaf.
    A tree without splits has no rules.
    """
    tree = model.tree
    imputed = f"{constant_array(_imputed_feature_values(model), 'double')}[feature]"
    matches_missing = f"({imputed} > value_above AND {imputed} <= value_at_most) IS NOT FALSE AS takes_missing"
    ranges = checkpoint(_compute_feature_ranges(tree).selectExpr("*", matches_missing))
    encodings = {
        tree.features.index(name): c for name, c in model.preparation.categories.items()
    }
    numeric = ranges.filter(
        f"NOT array_contains({constant_array(encodings, 'int')}, feature)"
    )
    categorical = (
        _decode_categories(ranges.filter(f"feature = {i}"), encoding)
        for i, encoding in encodings.items()
    )
    rules = union_all(
        [numeric.selectExpr("*", "NULL::array<string> AS categories"), *categorical]
    )
    return rules.selectExpr(
        "leaf_path",
        f"{constant_array(tree.features, 'string')}[feature] AS feature",
        "value_above",
        "value_at_most",
        "categories",
        "takes_missing",
        f"{tree.counts.n_rows} AS n_rows",
        "class_counts",
        f"{tree.label(MAJORITY_CLASS)} AS prediction",
    )


def _compute_feature_ranges(tree: Trees) -> DataFrame:
    """Join each leaf to its ancestor splits and keep the tightest bounds on each feature."""
    to_ancestor_step = "(step, i) -> struct(left(node_path, i) AS node_path, step)"
    steps = tree.nodes.filter(f"{IS_LEAF} AND node_path != ''").selectExpr(
        "node_path AS leaf_path",
        "class_counts",
        f"inline(transform(split(node_path, ''), {to_ancestor_step}))",
    )
    splits = tree.nodes.filter(f"NOT {IS_LEAF}").select(
        "node_path", "feature", "threshold"
    )
    return aggregate(
        lookup_join(steps, measure_table(splits), ["node_path"], "inner"),
        ["leaf_path", "class_counts", "feature"],
        "max(IF(step = 'R', threshold, NULL)) AS value_above",
        "min(IF(step = 'L', threshold, NULL)) AS value_at_most",
    )


def _decode_categories(ranges: DataFrame, categories: Categories) -> DataFrame:
    """Decode each code range into `categories`, which is empty if only missing values match."""
    min_code = "greatest(floor(value_above) + 1, 0)"
    max_code = f"least(floor(value_at_most), {categories.size - 1})"
    group_keys = ranges.drop("value_above", "value_at_most").columns
    codes = f"explode_outer(IF({min_code} <= {max_code}, sequence({min_code}, {max_code}), NULL)) AS code"
    decoded_df = categories.decode(
        ranges.selectExpr(*group_keys, codes), "code", "category"
    )
    categories_expr = "sort_array(collect_list(category))::array<string> AS categories"
    return aggregate(decoded_df, group_keys, categories_expr)


def _imputed_feature_values(model: TreeModel) -> list[float]:
    """Return each feature's value after preprocessing an all-null row."""
    preparation = model.preparation
    features = model.tree.features
    types = {
        name: encoding.category_type
        for name, encoding in preparation.categories.items()
    }
    schema = ", ".join(
        f"{quoted(name)} {types.get(name, 'double')}" for name in features
    )
    null_df = create_small_df(
        model.tree.nodes.sparkSession, [[None] * len(features)], schema
    )
    feature_exprs = (f"double({preparation.feature(name)})" for name in features)
    return list(only_row(preparation.apply(null_df), *feature_exprs))
