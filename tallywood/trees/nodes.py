"""Fitted trees stored as a node table, which may be as large as the training data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallywood.frames import aggregate, create_small_df, union_all
from tallywood.functions.numeric import safe_ratio
from tallywood.functions.sql import Sql, constant_array
from tallywood.storage import checkpoint
from tallywood.trees.impurity import Criterion, get_criterion

NODE_KEY = ("tree", "node_path")
SPLIT_COLUMNS = ("feature", "threshold", "left_counts")
NODE_FIELDS = (
    "node_path string, feature int, threshold double, "
    "class_counts array<bigint>, left_counts array<bigint>, branch string"
)

IS_LEAF = "(feature IS NULL)"
MAJORITY_CLASS = "int(array_position(class_counts, array_max(class_counts)) - 1)"


def collapse_to_leaves(nodes: DataFrame, condition: Sql) -> DataFrame:
    """Convert nodes matching `condition` to leaves by setting their split columns to null."""
    return nodes.selectExpr(
        *(
            (
                f"IF({condition}, NULL, {name}) AS {name}"
                if name in SPLIT_COLUMNS
                else name
            )
            for name in nodes.columns
        )
    )


class CountColumns:
    """SQL expressions derived from a node's `class_counts` and `left_counts`.

    `gain` is the split's decrease in weighted impurity, or null for a leaf.
    """

    def __init__(self, n_classes: int, criterion: Criterion):
        class_counts = [f"class_counts[{i}]" for i in range(n_classes)]
        self.left = [f"left_counts[{i}]" for i in range(n_classes)]
        self.right = [
            f"({total} - {left})" for total, left in zip(class_counts, self.left)
        ]
        self.n_rows, self.n_left, self.n_right = (
            f"({' + '.join(counts)})"
            for counts in (class_counts, self.left, self.right)
        )
        self.weighted_impurity = criterion.weighted_sql(class_counts, self.n_rows)
        gain = criterion.gain_sql(self.left, self.n_left, self.right, self.n_right)
        self.gain = f"IF({IS_LEAF}, NULL, {gain})"


@dataclass(frozen=True)
class Trees:
    """One or more trees that share the same features and classes.

    Attributes:
        nodes: One row per `tree` and `node_path` (the L and R steps from the root). `class_counts`
            holds the node's training row count per class. Split nodes have a `feature` index, a
            `threshold` and the left child's class counts in `left_counts`. `branch` is the root
            path of the single-task subtree containing the node, or null for the large nodes
            above those subtrees.
        max_nodes: A guaranteed upper bound on the node count of any one tree.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    classes: tuple
    label_type: str
    criterion: str
    max_nodes: int

    def stored(self) -> "Trees":
        """Return a copy with checkpointed nodes, for trees that are read more than once."""
        return replace(self, nodes=checkpoint(self.nodes))

    @property
    def counts(self) -> CountColumns:
        """SQL expressions derived from a node's class counts."""
        return CountColumns(len(self.classes), get_criterion(self.criterion))

    def label(self, class_index: Sql) -> Sql:
        """Return a SQL expression for the label at `class_index` in `classes`."""
        return f"{constant_array(self.classes, self.label_type)}[{class_index}]"

    def report(self, class_names: Sequence[str] | None = None) -> DataFrame:
        """Return each node's split, counts, impurity and majority class (smallest label on ties)."""
        names = class_names or [str(value) for value in self.classes]
        return self.nodes.selectExpr(
            *NODE_KEY,
            "length(node_path) AS depth",
            f"{constant_array(self.features, 'string')}[feature] AS feature",
            "threshold",
            f"{self.counts.n_rows} AS n_rows",
            "class_counts",
            f"{self.counts.weighted_impurity} / {self.counts.n_rows} AS impurity",
            f"{self.label(MAJORITY_CLASS)} AS prediction",
            f"{constant_array(names, 'string')}[{MAJORITY_CLASS}] AS class_name",
        )

    def importance(self) -> DataFrame:
        """Return each feature's split count and fraction of total gain (0 if there is no gain)."""
        all_features = create_small_df(
            self.nodes.sparkSession,
            enumerate(self.features),
            "feature int, name string",
        )
        splits = self.nodes.selectExpr(
            "feature", f"{self.counts.gain} AS gain"
        ).dropna()
        feature_totals = aggregate(
            union_all([splits, all_features]),
            ["feature"],
            "struct(feature, max(name) AS name, count(gain) AS n, sum(gain) AS gain) AS entry",
        )
        summary = feature_totals.selectExpr(
            "sort_array(collect_list(entry)) AS entries", "sum(entry.gain) AS total"
        )
        return summary.selectExpr("inline(entries)", "total").selectExpr(
            "name AS feature",
            "int(n) AS n_splits",
            f"coalesce({safe_ratio('gain', 'total')}, 0D) AS importance",
        )

    def training_confusion(self) -> DataFrame:
        """Count training rows per `tree`, `label` and `prediction` using the leaf class counts."""
        leaf_counts = self.nodes.filter(IS_LEAF).selectExpr(
            "tree",
            f"{self.label(MAJORITY_CLASS)} AS prediction",
            "posexplode(class_counts) AS (i, n)",
        )
        labelled_counts = leaf_counts.selectExpr("*", f"{self.label('i')} AS label")
        return aggregate(
            labelled_counts, ["tree", "label", "prediction"], "sum(n) AS n_rows"
        )

    def training_score(self) -> DataFrame:
        """Return a single row with `node_count` and `train_accuracy`."""
        n_correct = f"sum(IF({IS_LEAF}, array_max(class_counts), 0))"
        n_rows = f"sum(IF({IS_LEAF}, {self.counts.n_rows}, 0))"
        return self.nodes.selectExpr(
            "count(*) AS node_count",
            f"{safe_ratio(n_correct, n_rows)} AS train_accuracy",
        )
