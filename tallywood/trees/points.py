"""Training data aggregated into class counts per distinct feature vector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tallywood.frames import aggregate, get_field, only_row
from tallywood.functions.missing import value_or_null
from tallywood.functions.sql import Sql, array_of, literal, quoted
from tallywood.storage import checkpoint

SINGLE_TREE = "0"
MAX_CLASSES = 1000


@dataclass(frozen=True)
class Points:
    """One row per `tree` and feature vector `x0, x1, ...`, with class counts `c0, c1, ...`.

    Duplicates are aggregated before the shuffle, so they add no downstream cost. Unless
    `is_one_set` is true, `tree` identifies the training set of each of several trees grown
    together. `max_points` is an upper bound on the row count of `frame`, and `rows_per_point` is
    the average number of input rows per point.
    """

    frame: DataFrame
    features: tuple[str, ...]
    classes: tuple
    label_type: str
    max_points: int
    is_one_set: bool = True
    rows_per_point: float = 1.0

    @classmethod
    def gather(
        cls,
        df: DataFrame,
        features: Sequence[str] | Mapping[str, Sql],
        label: str,
        classes: Sequence | None = None,
        tree: Sql = SINGLE_TREE,
        collapse: bool = True,
    ) -> "Points":
        """Aggregate the rows whose label is in `classes` (by default, all non-missing labels).

        `features` lists column names or maps names to SQL expressions. Feature values must not be
        missing. Rows with a null `tree` are dropped. If `collapse` is false, each row becomes a
        point with no shuffle or checkpoint, which suits a split search that only uses bin counts.
        """
        if not isinstance(features, Mapping):
            features = {name: quoted(name) for name in features}
        if not features:
            raise ValueError("A tree needs at least one feature")
        label_field = get_field(df, label)
        classes = (
            tuple(sorted(classes))
            if classes is not None
            else _distinct_labels(df, label_field)
        )
        labelled_df = df.selectExpr(
            f"{tree} AS tree",
            *(f"double({expr}) AS x{i}" for i, expr in enumerate(features.values())),
            f"{value_or_null(label_field)} AS label",
        ).filter(f"tree IS NOT NULL AND label IN ({', '.join(map(literal, classes))})")
        count_fn = "count_if" if collapse else "bigint"
        keys = labelled_df.columns[:-1]
        count_exprs = [
            f"{count_fn}(label = {literal(value)}) AS c{i}"
            for i, value in enumerate(classes)
        ]
        if collapse:
            points_df = checkpoint(aggregate(labelled_df, keys, *count_exprs))
        else:
            points_df = labelled_df.selectExpr(*keys, *count_exprs)
        n_points, n_rows = _validate_and_count(points_df, list(features), len(classes))
        return cls(
            points_df,
            tuple(features),
            classes,
            label_field.dataType.simpleString(),
            max_points=n_points,
            is_one_set=tree == SINGLE_TREE,
            rows_per_point=n_rows / max(n_points, 1),
        )

    @property
    def value_columns(self) -> list[str]:
        """Names of the feature columns."""
        return [f"x{i}" for i in range(len(self.features))]

    @property
    def count_columns(self) -> list[str]:
        """Names of the class count columns."""
        return [f"c{i}" for i in range(len(self.classes))]

    def part(self, tree: object) -> "Points":
        """Return one tree's points as a standalone dataset."""
        tree_df = self.frame.filter(f"tree = {literal(tree)}")
        columns = [f"{SINGLE_TREE} AS tree", *self.value_columns, *self.count_columns]
        return replace(self, frame=tree_df.selectExpr(*columns), is_one_set=True)

    def regrouped(self, tree_ids: Sql) -> "Points":
        """Assign each point to every tree in the array `tree_ids`, which may reference `tree`."""
        exploded_df = self.frame.selectExpr(
            f"explode({tree_ids}) AS new_tree", *self.value_columns, *self.count_columns
        ).withColumnRenamed("new_tree", "tree")
        sum_exprs = (f"sum({column}) AS {column}" for column in self.count_columns)
        points_df = checkpoint(
            aggregate(exploded_df, ["tree", *self.value_columns], *sum_exprs)
        )
        return replace(
            self, frame=points_df, max_points=points_df.count(), is_one_set=False
        )

    def pooled(self) -> "Points":
        """Merge the points of all trees into a single dataset."""
        return replace(self.regrouped(f"array({SINGLE_TREE})"), is_one_set=True)


def _validate_and_count(
    df: DataFrame, features: Sequence[str], n_classes: int
) -> tuple[int, int]:
    """Return the point and input row counts. Raise on missing values, which a tree cannot route."""
    missing_flags = array_of(
        f"x{i} IS NULL OR isnan(x{i})" for i in range(len(features))
    )
    n_rows = f"coalesce(sum({' + '.join(f'c{i}' for i in range(n_classes))}), 0)"
    *counts, missing_pos = only_row(
        df, "count(*)", n_rows, f"max(array_position({missing_flags}, true))"
    )
    if missing_pos:
        raise ValueError(
            f"Feature {features[missing_pos - 1]} has missing values; fill them first"
        )
    return tuple(counts)


def _distinct_labels(df: DataFrame, label_field: StructField) -> tuple:
    """Return the sorted non-missing labels, or one empty placeholder class if there are none."""
    labels = df.selectExpr(f"{value_or_null(label_field)} AS label").dropna().distinct()
    label_rows = labels.orderBy("label").take(MAX_CLASSES + 1)
    if len(label_rows) > MAX_CLASSES:
        raise ValueError(
            f"{label_field.name} has over {MAX_CLASSES} values, so it is no class label"
        )
    return tuple(value for (value,) in label_rows) or (None,)
