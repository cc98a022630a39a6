"""A fitted classifier: a decision tree and its feature preprocessing."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywood.frames import aggregate, get_field
from tallywood.functions.missing import value_or_null
from tallywood.functions.numeric import safe_ratio
from tallywood.functions.sql import Sql
from tallywood.operators.preparation import Preparation
from tallywood.session import run_concurrently
from tallywood.sources.tables import write_table
from tallywood.storage import (
    join_path,
    escape_glob,
    find_latest_snapshot,
    new_snapshot_path,
    read_manifest,
    get_size_bytes,
    write_manifest,
)
from tallywood.trees import routing
from tallywood.trees.nodes import NODE_FIELDS, Trees
from tallywood.trees.points import SINGLE_TREE, Points
from tallywood.trees.pruning import grow_pruned
from tallywood.trees.settings import TreeSettings

MANIFEST = "model.json"

_MODEL_PARTS = ("nodes", "preparation")


@dataclass(frozen=True)
class Target:
    """The label column to predict and the raw feature columns to train on.

    Numeric features are imputed with their mean and the others are encoded; those in `modes` are
    first imputed with their mode. Training uses only rows whose label is in `classes`, which
    defaults to all non-missing labels.
    """

    label: str
    features: tuple[str, ...]
    classes: tuple | None = None
    modes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns required for training."""
        return (self.label, *self.features)

    def prepare(self, df: DataFrame) -> Preparation:
        """Fit imputation values and encodings on all rows of `df`, including unlabelled rows."""
        return Preparation.for_features(df, self.features, self.modes)

    def points(
        self,
        df: DataFrame,
        preparation: Preparation | None = None,
        tree: Sql = SINGLE_TREE,
        collapse: bool = True,
    ) -> Points:
        """Preprocess `df` into training points, fitting `preparation` on `df` if none is given."""
        preparation = preparation or self.prepare(df)
        features = {name: preparation.feature(name) for name in self.features}
        prepared = preparation.apply(df)
        return Points.gather(
            prepared, features, self.label, self.classes, tree, collapse
        )


@dataclass(frozen=True)
class TreeModel:
    """A decision tree model that predicts from raw rows and can be saved and loaded.

    `settings` and `label`, if known, and `alpha` record how the tree was grown and pruned.
    """

    preparation: Preparation
    tree: Trees
    settings: TreeSettings | None = None
    alpha: float = 0.0
    label: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: Target,
        settings: TreeSettings = TreeSettings(),
        alpha: float = 0.0,
    ) -> "TreeModel":
        """Fit a tree, applying cost-complexity pruning if `alpha` is positive."""
        preparation = target.prepare(df)
        tree = grow_pruned(target.points(df, preparation), alpha, settings)
        return cls(preparation, tree.stored(), settings, alpha, target.label)

    def predict(self, df: DataFrame, **leaf_exprs: Sql) -> DataFrame:
        """Preprocess `df` without refitting, and add the `leaf_path` and `prediction` columns.

        `leaf_exprs` defines additional columns computed from the leaf's `class_counts`.
        """
        feature_exprs = [
            f"double({self.preparation.feature(name)})" for name in self.tree.features
        ]
        return routing.predict(
            self.preparation.apply(df), self.tree, feature_exprs, **leaf_exprs
        )

    def accuracy(self, df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
        """Compute `n_rows`, `n_correct` and `accuracy` over rows labelled with a known class."""
        is_known_class = " OR ".join(
            f"{value_or_null(get_field(df, label))} = {self.tree.label(str(class_index))}"
            for class_index in range(len(self.tree.classes))
        )
        is_correct = f"prediction = {value_or_null(get_field(df, label))}"
        return aggregate(
            self.predict(df.filter(is_known_class)),
            by,
            "count(*) AS n_rows",
            f"count_if({is_correct}) AS n_correct",
            f"{safe_ratio(f'count_if({is_correct})', 'count(*)')} AS accuracy",
        )

    def save(self, folder: str) -> str:
        """Write the model as a new snapshot in `folder` and return the snapshot's name.

        Until the write completes, `load` returns the previous snapshot.
        """
        spark = self.tree.nodes.sparkSession
        snapshot_path = new_snapshot_path(spark, folder)
        run_concurrently(
            spark,
            lambda: self.preparation.save(
                spark, join_path(snapshot_path, "preparation")
            ),
            lambda: write_table(self.tree.nodes, snapshot_path, "nodes"),
        )
        manifest = {
            name: value for name, value in vars(self.tree).items() if name != "nodes"
        }
        manifest |= {
            "settings": self.settings and asdict(self.settings),
            "alpha": self.alpha,
        }
        sizes = {
            part: get_size_bytes(spark, join_path(snapshot_path, part))
            for part in _MODEL_PARTS
        }
        manifest |= {"label": self.label, "sizes": sizes}
        write_manifest(spark, join_path(snapshot_path, MANIFEST), manifest)
        return snapshot_path.rpartition("/")[2]

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether `folder` contains a completed model snapshot."""
        return find_latest_snapshot(spark, folder, MANIFEST) is not None

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, edition: str | None = None
    ) -> "TreeModel":
        """Load the snapshot named by `edition`, or the latest completed snapshot by default.

        Raises `FileNotFoundError` if any of its files are missing, e.g. after an interrupted copy.
        """
        if edition is None:
            path, manifest = find_latest_snapshot(spark, folder, MANIFEST) or (
                folder,
                None,
            )
        else:
            path = join_path(folder, edition)
            manifest = read_manifest(spark, join_path(path, MANIFEST))
        if manifest is None:
            raise FileNotFoundError(f"No saved model in {path}")
        for part, n_bytes in manifest.pop("sizes", {}).items():
            if get_size_bytes(spark, join_path(path, part)) < n_bytes:
                raise FileNotFoundError(
                    f"The model in {path} is incomplete: it lacks some {part}"
                )
        settings = manifest.pop("settings", None)
        alpha = manifest.pop("alpha", 0.0)
        label = manifest.pop("label", None)
        manifest |= {name: tuple(manifest[name]) for name in ("features", "classes")}
        reader = spark.read.schema(f"tree int, {NODE_FIELDS}")
        tree = Trees(reader.parquet(join_path(escape_glob(path), "nodes")), **manifest)
        preparation = Preparation.load(spark, join_path(path, "preparation"))
        return cls(
            preparation, tree, settings and TreeSettings(**settings), alpha, label
        )
